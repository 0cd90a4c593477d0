"""Validation of the raw exports: value problems, key health, dangling
references, partner-name conflicts, schema drift and late payments.

Each check reduces its table with partial aggregation (per column, per key,
per subscriber or per partner) before any shuffle or join, so a hot key or
a hot inbox costs a handful of rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.functions import parse_date, parse_number
from subflow.functions.sql import sql_date, sql_number
from subflow.operators.combine import side_by_side
from subflow.operators.joins import dealt, small_side
from subflow.operators.silver import REQUIRED_RAW_COLUMNS, SILVER_CTES

DATE_COLUMNS = {"acquisition_date", "conversion_date", "churn_date", "sent_date", "transaction_date"}
NUMBER_COLUMNS = {"monthly_amount", "amount"}
FLAG_COLUMNS = {"opened", "clicked", "unsubscribed", "is_retry"}
LOWER_CASE_COLUMNS = {"status", "plan_type", "acquisition_channel", "email_type", "payment_method"}
UPPER_CASE_COLUMNS = {"country"}
FLAG_TEXTS = ["True", "False"]
ISSUES = ["missing", "bad_date", "bad_number", "bad_flag", "not_canonical"]

# Key column of each raw export.
RAW_KEYS = {
    "subscribers_raw": "subscriber_id",
    "email_events_raw": "event_id",
    "transactions_raw": "transaction_id",
}


def _possible_issues(column: str) -> list[str]:
    kinds = ["missing"]
    if column in DATE_COLUMNS:
        kinds.append("bad_date")
    if column in NUMBER_COLUMNS:
        kinds.append("bad_number")
    if column in FLAG_COLUMNS:
        kinds.append("bad_flag")
    if column in LOWER_CASE_COLUMNS or column in UPPER_CASE_COLUMNS:
        kinds.append("not_canonical")
    return kinds


def _is_missing(column: str) -> Column:
    return F.col(column).isNull() | (F.trim(column) == "")


def value_issue(column: str) -> Column:
    """The first problem of a raw text value, or NULL when it is clean."""
    c = F.col(column)
    expr = F.when(_is_missing(column), "missing")
    if column in DATE_COLUMNS:
        expr = expr.when(parse_date(c).isNull(), "bad_date")
    if column in NUMBER_COLUMNS:
        expr = expr.when(parse_number(c).isNull(), "bad_number")
    if column in FLAG_COLUMNS:
        expr = expr.when(~c.isin(*FLAG_TEXTS), "bad_flag")
    if column in LOWER_CASE_COLUMNS:
        expr = expr.when(F.lower(F.trim(c)) != c, "not_canonical")
    if column in UPPER_CASE_COLUMNS:
        expr = expr.when(F.upper(F.trim(c)) != c, "not_canonical")
    return expr


def quality_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, issue, rows) for one raw table, rows > 0.

    All columns are checked in a single pass: one global aggregate with a
    conditional count per column and issue, unpivoted afterwards.
    """
    aggs = []
    for column in raw.columns:
        issue = value_issue(column)
        for kind in _possible_issues(column):
            # Missing values are counted without looking for other problems again.
            found = _is_missing(column) if kind == "missing" else issue == kind
            aggs.append(F.count_if(found).alias(f"{column}\u0001{kind}"))
    wide = raw.agg(*aggs)
    long = wide.unpivot([], [a for a in wide.columns], "_key", "rows")
    parts = F.split(F.col("_key"), "\u0001")
    return long.where(F.col("rows") > 0).select(
        F.lit(table_name).alias("table_name"),
        parts.getItem(0).alias("column_name"),
        parts.getItem(1).alias("issue"),
        F.col("rows").cast("long").alias("rows"),
    )


def raw_quality_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Problem counts of every raw table, column and issue kind."""
    return reduce(DataFrame.unionByName, [quality_counts(df, name) for name, df in raws.items()])


def key_health(raw: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct and repeated keys, surplus verbatim copies and keys
    whose rows disagree, for one raw table.

    Rows go to tasks by key, once, with a 128-bit digest instead of their text.
    Those without a key are told apart by the digest alone, which spreads them.
    """
    # Each value with its length, so that no two different rows read alike.
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in raw.columns]
    digest = F.unhex(F.md5(F.concat(*parts)))
    rows = raw.select(F.col(key).isNotNull().alias("_has_key"), F.coalesce(F.col(key).cast("binary"), digest).alias("_key"), digest.alias("_row"))
    whole = dealt(rows, "_key").groupBy("_has_key", "_key", "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy("_has_key", "_key").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    has_key = F.col("_has_key")
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("_rows") > 1)).alias("repeated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0)))
        .cast("long")
        .alias("surplus_copies"),
        F.count_if(has_key & (F.col("_variants") > 1)).alias("conflicting_keys"),
    )


def duplicate_key_report(raws: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [key_health(df, name, RAW_KEYS[name]) for name, df in raws.items()],
    )


def orphan_references(raws: dict[str, DataFrame], partners: DataFrame) -> DataFrame:
    """Rows naming unknown subscribers or unknown partners, per raw table."""
    known_subscribers = raws["subscribers_raw"].select("subscriber_id").distinct()
    known_partners = small_side(partners.select("partner_id").distinct())
    rows = []
    for name, df in raws.items():
        per_partner = df.groupBy("partner_id").agg(F.count(F.lit(1)).alias("_n"))
        unknown = per_partner.join(known_partners, "partner_id", "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("unknown_partner_rows")
        )
        if name == "subscribers_raw":
            orphans = df.limit(0).agg(
                F.lit(None).cast("long").alias("orphan_rows"),
                F.lit(None).cast("long").alias("orphan_ids"),
            )
        else:
            per_sub = df.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("_n"))
            orphans = per_sub.join(known_subscribers, "subscriber_id", "left_anti").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count("subscriber_id").alias("orphan_ids"),
            )
        rows.append(
            side_by_side(orphans, unknown).select(
                F.lit(name).alias("table_name"), "orphan_rows", "orphan_ids", "unknown_partner_rows"
            )
        )
    return reduce(DataFrame.unionByName, rows)


def partner_name_conflicts(subs_raw: DataFrame, partners: DataFrame) -> DataFrame:
    """(partner_id, partner_name) pairs that disagree with the catalog, with
    their rows, subscribers and subscribers shown under several names."""
    catalog = small_side(
        partners.select("partner_id", F.col("partner_name").alias("catalog_name"))
    )
    names_per_sub = (
        subs_raw.select("subscriber_id", "partner_name")
        .distinct()
        .groupBy("subscriber_id")
        .agg(F.count(F.lit(1)).alias("_names"))
    )
    pairs = (
        subs_raw.groupBy("partner_id", "partner_name", "subscriber_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(catalog, "partner_id", "left")
        .where(F.col("catalog_name").isNull() | ~F.col("partner_name").eqNullSafe(F.col("catalog_name")))
    )
    return (
        pairs.join(names_per_sub, "subscriber_id", "left")
        .groupBy("partner_id", "partner_name", "catalog_name")
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count("subscriber_id").alias("subscribers"),
            F.count_if(F.col("_names") > 1).alias("fan_out_subscribers"),
        )
    )


def schema_states(columns: list[str], table_name: str) -> list[tuple[str, str, str]]:
    expected = REQUIRED_RAW_COLUMNS[table_name]
    rows = [(table_name, c, "ok" if c in columns else "missing") for c in expected]
    rows += [(table_name, c, "extra") for c in columns if c not in expected]
    return rows


def raw_schema_check(spark: SparkSession, raws: dict[str, DataFrame]) -> DataFrame:
    """Expected columns present ('ok'), absent ('missing') or unexpected
    ('extra') in each raw export; only schemas are read."""
    rows = [r for name, df in raws.items() for r in schema_states(df.columns, name)]
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("table_name", "column_name", "state")]
    )
    return spark.createDataFrame(rows, schema)


class MissingColumns(ValueError):
    """A raw export lacks columns that its silver table needs."""


def require_columns(raw: DataFrame, table_name: str) -> None:
    missing = [c for c in REQUIRED_RAW_COLUMNS[table_name] if c not in raw.columns]
    if missing:
        raise MissingColumns(f"{table_name} lacks {', '.join(missing)}")


def payments_after_churn(tx: DataFrame, subs: DataFrame) -> DataFrame:
    """Collected payments dated after the payer's latest churn date."""
    churn = (
        subs.where(F.col("churn_date").isNotNull())
        .groupBy("subscriber_id")
        .agg(F.max("churn_date").alias("churn_date"))
    )
    paid = tx.where((F.col("revenue") > 0) & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "subscriber_id", "transaction_date", "revenue"
    )
    return (
        paid.join(churn, "subscriber_id", "inner")
        .where(F.col("transaction_date") > F.col("churn_date"))
        .select(
            "transaction_id", "subscriber_id", "transaction_date", "churn_date",
            F.datediff("transaction_date", "churn_date").cast("long").alias("days_after"),
            "revenue",
        )
    )


# --- The same checks as DuckDB SQL over the raw views.

def _sql_issue(column: str) -> str:
    parts = [f"WHEN {column} IS NULL OR trim({column}) = '' THEN 'missing'"]
    if column in DATE_COLUMNS:
        parts.append(f"WHEN ({sql_date(column)}) IS NULL THEN 'bad_date'")
    if column in NUMBER_COLUMNS:
        parts.append(f"WHEN ({sql_number(column)}) IS NULL THEN 'bad_number'")
    if column in FLAG_COLUMNS:
        parts.append(f"WHEN {column} NOT IN ('True', 'False') THEN 'bad_flag'")
    if column in LOWER_CASE_COLUMNS:
        parts.append(f"WHEN lower(trim({column})) <> {column} THEN 'not_canonical'")
    if column in UPPER_CASE_COLUMNS:
        parts.append(f"WHEN upper(trim({column})) <> {column} THEN 'not_canonical'")
    return "CASE " + " ".join(parts) + " END"


_RAW_COLUMNS = {
    "subscribers_raw": REQUIRED_RAW_COLUMNS["subscribers_raw"] + ["updated_at"],
    "email_events_raw": REQUIRED_RAW_COLUMNS["email_events_raw"],
    "transactions_raw": REQUIRED_RAW_COLUMNS["transactions_raw"],
}

RAW_QUALITY_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, issue, CAST(count(*) AS BIGINT) AS rows "
    f"FROM (SELECT {_sql_issue(c)} AS issue FROM {t}) WHERE issue IS NOT NULL GROUP BY issue"
    for t, cols in _RAW_COLUMNS.items()
    for c in cols
) + "\n)"

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS surplus_copies,
  CAST((SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM {t}"""
    for t, k in RAW_KEYS.items()
)

ORPHAN_REFERENCES_SQL = """
SELECT 'subscribers_raw' AS table_name, CAST(NULL AS BIGINT) AS orphan_rows, CAST(NULL AS BIGINT) AS orphan_ids,
  CAST(count(*) FILTER (WHERE partner_id NOT IN (SELECT partner_id FROM partners) OR partner_id IS NULL) AS BIGINT) AS unknown_partner_rows
FROM subscribers_raw
""" + "".join(
    f"""UNION ALL
SELECT '{t}', CAST(count(*) FILTER (WHERE subscriber_id IS NULL OR subscriber_id NOT IN (SELECT subscriber_id FROM subscribers_raw WHERE subscriber_id IS NOT NULL)) AS BIGINT),
  CAST(count(DISTINCT subscriber_id) FILTER (WHERE subscriber_id NOT IN (SELECT subscriber_id FROM subscribers_raw WHERE subscriber_id IS NOT NULL)) AS BIGINT),
  CAST(count(*) FILTER (WHERE partner_id NOT IN (SELECT partner_id FROM partners) OR partner_id IS NULL) AS BIGINT)
FROM {t}
"""
    for t in ("email_events_raw", "transactions_raw")
)

PARTNER_NAME_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT partner_id, partner_name, subscriber_id, count(*) AS n FROM subscribers_raw GROUP BY 1, 2, 3)
, k AS (
  SELECT subscriber_id, count(*) AS names
  FROM (SELECT DISTINCT subscriber_id, partner_name FROM subscribers_raw) GROUP BY 1)
SELECT p.partner_id, p.partner_name, c.partner_name AS catalog_name, CAST(sum(p.n) AS BIGINT) AS rows,
  CAST(count(DISTINCT p.subscriber_id) AS BIGINT) AS subscribers,
  CAST(count(DISTINCT CASE WHEN k.names > 1 THEN p.subscriber_id END) AS BIGINT) AS fan_out_subscribers
FROM pairs p LEFT JOIN partners c ON p.partner_id = c.partner_id
LEFT JOIN k ON p.subscriber_id = k.subscriber_id
WHERE c.partner_name IS NULL OR p.partner_name IS DISTINCT FROM c.partner_name
GROUP BY 1, 2, 3"""

RAW_SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, coalesce(e.column_name, d.column_name) AS column_name,
  CASE WHEN e.column_name IS NULL THEN 'extra' WHEN d.column_name IS NULL THEN 'missing' ELSE 'ok' END AS state
FROM (SELECT unnest([{', '.join(repr(c) for c in cols)}]) AS column_name) e
FULL OUTER JOIN (SELECT column_name FROM (DESCRIBE {t})) d ON e.column_name = d.column_name"""
    for t, cols in REQUIRED_RAW_COLUMNS.items()
)

PAYMENTS_AFTER_CHURN_SQL = SILVER_CTES + """
, churn AS (SELECT subscriber_id, max(churn_date) AS churn_date FROM silver_subscribers
            WHERE churn_date IS NOT NULL GROUP BY 1)
SELECT t.transaction_id, t.subscriber_id, t.transaction_date, c.churn_date,
  CAST(datediff('day', c.churn_date, t.transaction_date) AS BIGINT) AS days_after, t.revenue
FROM silver_transactions t JOIN churn c ON t.subscriber_id = c.subscriber_id
WHERE t.revenue > 0 AND t.transaction_date > c.churn_date"""
