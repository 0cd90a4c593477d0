"""Monitoring counts and executive KPIs read from the silver and gold tables.

Each KPI is a small lazy DataFrame (one or a few rows); nothing is
collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions import money_sum, pct, round_half_away
from subflow.functions.sql import sql_money_sum, sql_pct, sql_round
from subflow.operators.combine import side_by_side
from subflow.operators.gold import GOLD_CTES
from subflow.operators.silver import SILVER_CTES


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def segment_distribution(subs: DataFrame) -> DataFrame:
    """Subscriber rows per value segment, leads included."""
    return subs.groupBy("segment").agg(F.count(F.lit(1)).alias("subscribers"))


def avg_engagement(emails: DataFrame) -> DataFrame:
    """Mean engagement score over all e-mails, 3 decimals."""
    return emails.agg(round_half_away(F.avg("engagement_score"), 3).alias("avg_engagement_score"))


def payment_failure_rate(tx: DataFrame) -> DataFrame:
    """Failed attempts as a percentage of all attempts."""
    return tx.agg(
        pct(F.count_if(F.col("is_failed")), F.count(F.lit(1))).alias("failure_rate_pct")
    )


def total_revenue(mrr: DataFrame) -> DataFrame:
    """Sum of monthly revenue over all months and partners."""
    return mrr.agg(round_half_away(money_sum("mrr"), 2).alias("total_revenue"))


def latest_month_mrr(mrr: DataFrame) -> DataFrame:
    """Newest month (NULL only if alone) and its revenue across partners."""
    return (
        mrr.groupBy("month")
        .agg(round_half_away(money_sum("mrr"), 2).alias("mrr"))
        .orderBy(F.col("month").desc_nulls_last())
        .limit(1)
    )


def global_churn(churn: DataFrame) -> DataFrame:
    """Converted base, churned and churn rate as a ratio of sums."""
    return churn.agg(
        F.sum("total_subscribers").cast("long").alias("total"),
        F.sum("churned_count").cast("long").alias("churned"),
    ).withColumn("churn_rate_pct", pct("churned", "total"))


def best_ltv_channel(ltv: DataFrame) -> DataFrame:
    """Channel with the highest mean lifetime value (ties to the smaller name)."""
    return (
        ltv.orderBy(
            F.col("avg_ltv").desc_nulls_last(),
            F.col("acquisition_channel").asc_nulls_last(),
        )
        .limit(1)
        .select("acquisition_channel", "avg_ltv", "subscribers")
    )


def engagement_churn_gap(corr: DataFrame) -> DataFrame:
    """Churn of the lowest against the highest open-rate quartile."""
    q = F.col("open_rate_quartile")
    return corr.agg(
        F.max(F.when(q == 1, F.col("churn_rate_pct"))).alias("q1_churn_pct"),
        F.max(F.when(q == 4, F.col("churn_rate_pct"))).alias("q4_churn_pct"),
    ).withColumn(
        "churn_gap_pts", round_half_away(F.col("q1_churn_pct") - F.col("q4_churn_pct"), 2)
    )


def top_partners(mrr: DataFrame, k: int = 3) -> DataFrame:
    """The k partner names with the most collected revenue, ranked from 1."""
    order = [F.col("total_mrr").desc_nulls_last(), F.col("partner_name").asc_nulls_last()]
    top = (
        mrr.groupBy("partner_name")
        .agg(round_half_away(money_sum("mrr"), 2).alias("total_mrr"))
        .orderBy(*order)
        .limit(k)
    )
    # The ranking window sees at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("partner_rank"),
        "partner_name",
        "total_mrr",
    )


def executive_summary(mrr: DataFrame, churn: DataFrame, ltv: DataFrame, corr: DataFrame) -> DataFrame:
    """One row with revenue, latest month, churn, best channel and the
    engagement churn gap; NULL wherever a source has no row."""
    latest = latest_month_mrr(mrr).select(
        F.col("month").alias("latest_month"),
        F.date_format("month", "MMM yyyy").alias("latest_month_label"),
        F.col("mrr").alias("latest_month_mrr"),
    )
    churned = global_churn(churn).select(
        F.col("total").alias("converted"), "churned", "churn_rate_pct"
    )
    best = best_ltv_channel(ltv).select(
        F.col("acquisition_channel").alias("best_channel"),
        F.col("avg_ltv").alias("best_channel_avg_ltv"),
        F.col("subscribers").alias("best_channel_subscribers"),
    )
    gap = engagement_churn_gap(corr).select(
        "q1_churn_pct", "q4_churn_pct", "churn_gap_pts"
    )
    return side_by_side(total_revenue(mrr), latest, churned, best, gap).select(
        "total_revenue", "latest_month", "latest_month_label", "latest_month_mrr",
        "converted", "churned", "churn_rate_pct", "best_channel",
        "best_channel_avg_ltv", "best_channel_subscribers", "q1_churn_pct",
        "q4_churn_pct", "churn_gap_pts",
    )


# --- The same KPIs as DuckDB SQL over the raw views.

_RAW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {raw}"
    for name, raw in [
        ("bronze_subscribers", "subscribers_raw"),
        ("bronze_email_events", "email_events_raw"),
        ("bronze_transactions", "transactions_raw"),
        ("silver_subscribers", "subscribers_raw"),
        ("silver_email_events", "email_events_raw"),
        ("silver_transactions", "transactions_raw"),
    ]
)
_GOLD_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["gold_mrr_monthly", "gold_churn_by_segment", "gold_ltv_by_channel", "gold_email_churn_correlation"]
)
TABLE_ROW_COUNTS_SQL = GOLD_CTES + f"\n{_RAW_COUNTS} UNION ALL {_GOLD_COUNTS}"

SEGMENT_DISTRIBUTION_SQL = SILVER_CTES + """
SELECT segment, CAST(count(*) AS BIGINT) AS subscribers FROM silver_subscribers GROUP BY 1"""

AVG_ENGAGEMENT_SQL = SILVER_CTES + f"""
SELECT {sql_round('avg(engagement_score)', 3)} AS avg_engagement_score FROM silver_email_events"""

PAYMENT_FAILURE_RATE_SQL = SILVER_CTES + f"""
SELECT {sql_pct('count(*) FILTER (WHERE is_failed)', 'count(*)')} AS failure_rate_pct
FROM silver_transactions"""

_KPI_CTES = GOLD_CTES + f"""
, k_total AS (SELECT {sql_round(sql_money_sum('mrr'), 2)} AS total_revenue FROM gold_mrr_monthly)
, k_latest AS (
  SELECT month, {sql_round(sql_money_sum('mrr'), 2)} AS mrr FROM gold_mrr_monthly
  GROUP BY 1 ORDER BY month DESC NULLS LAST LIMIT 1)
, k_churn AS (
  SELECT CAST(sum(total_subscribers) AS BIGINT) AS total, CAST(sum(churned_count) AS BIGINT) AS churned,
    {sql_pct('sum(churned_count)', 'sum(total_subscribers)')} AS churn_rate_pct
  FROM gold_churn_by_segment)
, k_best AS (
  SELECT acquisition_channel, avg_ltv, subscribers FROM gold_ltv_by_channel
  ORDER BY avg_ltv DESC NULLS LAST, acquisition_channel ASC NULLS LAST LIMIT 1)
, k_gap AS (
  SELECT max(CASE WHEN open_rate_quartile = 1 THEN churn_rate_pct END) AS q1_churn_pct,
    max(CASE WHEN open_rate_quartile = 4 THEN churn_rate_pct END) AS q4_churn_pct,
    {sql_round('max(CASE WHEN open_rate_quartile = 1 THEN churn_rate_pct END) - max(CASE WHEN open_rate_quartile = 4 THEN churn_rate_pct END)', 2)} AS churn_gap_pts
  FROM gold_email_churn_correlation)"""

TOTAL_REVENUE_SQL = _KPI_CTES + "\nSELECT * FROM k_total"
LATEST_MONTH_MRR_SQL = _KPI_CTES + "\nSELECT * FROM k_latest"
GLOBAL_CHURN_SQL = _KPI_CTES + "\nSELECT * FROM k_churn"
BEST_LTV_CHANNEL_SQL = _KPI_CTES + "\nSELECT * FROM k_best"
ENGAGEMENT_CHURN_GAP_SQL = _KPI_CTES + "\nSELECT * FROM k_gap"

TOP_PARTNERS_SQL = GOLD_CTES + f"""
, totals AS (
  SELECT partner_name, {sql_round(sql_money_sum('mrr'), 2)} AS total_mrr FROM gold_mrr_monthly GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_mrr DESC NULLS LAST, partner_name ASC NULLS LAST) AS BIGINT)
    AS partner_rank, partner_name, total_mrr
FROM totals ORDER BY total_mrr DESC NULLS LAST, partner_name ASC NULLS LAST LIMIT 3"""

EXECUTIVE_SUMMARY_SQL = _KPI_CTES + """
SELECT t.total_revenue, l.month AS latest_month, strftime(l.month, '%b %Y') AS latest_month_label,
  l.mrr AS latest_month_mrr, c.total AS converted, c.churned, c.churn_rate_pct,
  b.acquisition_channel AS best_channel, b.avg_ltv AS best_channel_avg_ltv,
  b.subscribers AS best_channel_subscribers, g.q1_churn_pct, g.q4_churn_pct, g.churn_gap_pts
FROM (SELECT 1 AS one) d
LEFT JOIN k_total t ON true LEFT JOIN k_latest l ON true LEFT JOIN k_churn c ON true
LEFT JOIN k_best b ON true LEFT JOIN k_gap g ON true"""
