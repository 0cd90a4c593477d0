"""Column expressions shared by every layer: lenient parsing and rounding."""

from subflow.functions.expressions import (
    COUNT,
    DATE_SHAPE,
    NUMBER_SHAPE,
    MONEY,
    money,
    money_avg,
    money_sum,
    month_start,
    parse_date,
    parse_flag,
    parse_number,
    pct,
    round_half_away,
)

__all__ = [
    "COUNT",
    "DATE_SHAPE",
    "NUMBER_SHAPE",
    "MONEY",
    "money",
    "money_avg",
    "money_sum",
    "month_start",
    "parse_date",
    "parse_flag",
    "parse_number",
    "pct",
    "round_half_away",
]
