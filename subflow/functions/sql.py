"""The parsing and rounding rules written as DuckDB SQL text.

These mirror ``subflow.functions.expressions`` so that the SQL statements
kept beside each operator state the same results independently of Spark;
the test suite runs both and compares them.
"""

from __future__ import annotations

from subflow.functions.expressions import DATE_PART, DATE_SHAPE, NUMBER_SHAPE


def sql_date(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{DATE_SHAPE}') THEN "
        f"try_cast(replace(regexp_extract({t}, '{DATE_PART}', 1), '/', '-') AS DATE) END"
    )


def sql_number(col: str) -> str:
    t = f"trim({col})"
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER_SHAPE}') THEN try_cast({t} AS DOUBLE) END"


def sql_flag(col: str) -> str:
    return f"(lower({col}) = 'true')"


def sql_round(expr: str, digits: int) -> str:
    scale = f"{float(10**digits)!r}"
    return f"(round(CAST({expr} AS DOUBLE) * {scale}) / {scale})"


def sql_pct(num: str, den: str, digits: int = 2) -> str:
    return sql_round(f"100.0 * ({num}) / NULLIF({den}, 0)", digits)


def sql_money_sum(x: str) -> str:
    return f"CAST(sum(TRY_CAST({x} AS DECIMAL(28,10))) AS DOUBLE)"


def sql_money_avg(x: str) -> str:
    return f"({sql_money_sum(x)} / NULLIF(count({x}), 0))"
