"""Monthly report that each media partner gets about its own subscribers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.functions import month_start, pct, round_half_away
from subflow.functions.sql import sql_pct, sql_round
from subflow.operators import gold, lifecycle
from subflow.operators.joins import small_side
from subflow.operators.silver import SILVER_CTES


def monthly_share(df: DataFrame, day: str, flag: Column, known: Column, out_col: str) -> DataFrame:
    """Per ``partner_id`` and month of ``day``: rows with ``flag`` as a percentage of ``known`` rows."""
    counts = df.groupBy("partner_id", month_start(day).alias("month")).agg(F.count_if(flag).alias("_part"), F.count_if(known).alias("_all"))
    return counts.select("partner_id", "month", pct("_part", "_all").alias(out_col))


def partner_monthly_report(
    current: DataFrame, subs: DataFrame, tx: DataFrame, emails: DataFrame, partners: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Base, churn, collected revenue and its change, failed payments and
    e-mail opens of each catalog partner, from its first month to the one
    before ``as_of``.

    Churn is measured against the base at the end of the month before, revenue
    against the month before; both are NULL in the first month and where the
    month before has nothing to compare with.  Payments and e-mails count for
    the partner that they name.
    """
    names = small_side(partners.select("partner_id", "partner_name"))
    base = lifecycle.active_base_monthly(current, as_of).join(names, "partner_id")
    revenue = gold.mrr_monthly(tx, subs).select("partner_id", "month", "mrr")
    failures = monthly_share(tx, "transaction_date", F.col("is_failed"), F.lit(True), "failure_rate_pct")
    opens = monthly_share(emails, "sent_date", F.col("opened"), F.col("opened").isNotNull(), "open_rate_pct")
    rows = base
    for facts in (revenue, failures, opens):
        rows = rows.join(facts, ["partner_id", "month"], "left")
    rows = rows.withColumn("collected", F.coalesce("mrr", F.lit(0.0)))
    before = Window.partitionBy("partner_id").orderBy("month")
    earned = F.lag("collected").over(before)
    rows = rows.withColumns({"_active": F.lag("active_at_month_end").over(before), "_earned": earned, "_gain": F.col("collected") - earned})
    return rows.select(
        "partner_id", "month", "partner_name", "new_conversions", "churns", "active_at_month_end",
        pct("churns", "_active").alias("churn_rate_pct"), round_half_away("collected", 2).alias("collected"),
        round_half_away(F.try_divide(100.0 * F.col("_gain"), F.col("_earned")), 2).alias("collected_change_pct"),
        "failure_rate_pct", "open_rate_pct",
    )


PARTNER_MONTHLY_REPORT_SQL = f"""
WITH base AS ({lifecycle.ACTIVE_BASE_MONTHLY_SQL}),
revenue AS ({gold.MRR_MONTHLY_SQL}),
failures AS ({SILVER_CTES}
  SELECT partner_id, date_trunc('month', transaction_date) AS month, {sql_pct('count(*) FILTER (is_failed)', 'count(*)')} AS failure_rate_pct
  FROM silver_transactions GROUP BY 1, 2),
opens AS ({SILVER_CTES}
  SELECT partner_id, date_trunc('month', sent_date) AS month, {sql_pct('count(*) FILTER (opened)', 'count(opened)')} AS open_rate_pct
  FROM silver_email_events GROUP BY 1, 2),
joined AS (
  SELECT b.*, p.partner_name, coalesce(r.mrr, 0.0) AS collected, f.failure_rate_pct, o.open_rate_pct
  FROM base b JOIN partners p USING (partner_id)
  LEFT JOIN revenue r ON r.partner_id = b.partner_id AND r.month = b.month
  LEFT JOIN failures f ON f.partner_id = b.partner_id AND f.month = b.month
  LEFT JOIN opens o ON o.partner_id = b.partner_id AND o.month = b.month)
SELECT partner_id, month, partner_name, new_conversions, churns, active_at_month_end,
  {sql_pct('churns', 'lag(active_at_month_end) OVER w')} AS churn_rate_pct, {sql_round('collected', 2)} AS collected,
  {sql_pct('collected - lag(collected) OVER w', 'lag(collected) OVER w')} AS collected_change_pct, failure_rate_pct, open_rate_pct
FROM joined WINDOW w AS (PARTITION BY partner_id ORDER BY month)"""
