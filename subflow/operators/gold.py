"""Gold layer: monthly revenue, churn by segment, lifetime value by channel
and churn by e-mail engagement.

Every aggregate runs before the join that needs it, so joins see one row
per subscriber instead of one per payment or e-mail, and every grouping
gets Spark's partial (map-side) aggregation, which absorbs hot keys such as
a partner holding a third of all subscribers or one inbox receiving a tenth
of all e-mails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.functions import COUNT, money, money_avg, money_sum, month_start, pct, round_half_away
from subflow.functions.sql import sql_money_avg, sql_money_sum, sql_pct, sql_round
from subflow.operators.joins import join_null_safe
from subflow.operators.silver import SILVER_CTES
from subflow.operators.ranking import equal_count_buckets
from subflow.operators.stats import exact_median

# Labels of the four open-rate quartiles, lowest engagement first.
ENGAGEMENT_TIERS = {
    1: "Q1 - Très faible engagement (0–25 %)",
    2: "Q2 - Faible engagement (25–50 %)",
    3: "Q3 - Bon engagement (50–75 %)",
    4: "Q4 - Fort engagement (75–100 %)",
}


def subscriber_names(subs: DataFrame) -> DataFrame:
    """Per subscriber_id: how many distinct (exact text) partner names it
    shows, NULL counting as one name, and the greatest of them."""
    pairs = subs.select("subscriber_id", "partner_name").distinct()
    return pairs.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.max("partner_name").alias("max_name"),
    )


def paid_per_subscriber(tx: DataFrame) -> DataFrame:
    """Revenue > 0 summed (exactly, as decimal) per month, billed partner
    and payer: the input of the monthly revenue table."""
    return (
        tx.where(F.col("revenue") > 0)
        .groupBy(
            month_start("transaction_date").alias("month"),
            "partner_id",
            "subscriber_id",
        )
        .agg(money(F.sum(money("revenue"))).alias("revenue"))
    )


def mrr_from_paid(paid: DataFrame, subs: DataFrame) -> DataFrame:
    """Monthly revenue per partner from per-payer sums.

    Each payer joins a single row carrying how many distinct partner names
    it has (a payment counts once per name, an unknown payer once with no
    name) and the greatest name.
    """
    joined = paid.join(subscriber_names(subs), "subscriber_id", "left")
    weight = F.coalesce(F.col("name_count"), F.lit(1)).cast(COUNT)
    # Group by name first: the big aggregate has only numeric buffers and
    # stays hash-based; the string maximum runs over the few distinct
    # (month, partner, name) rows.
    per_name = joined.groupBy("month", "partner_id", "max_name").agg(
        F.count("subscriber_id").alias("_payers"),
        F.sum(F.col("revenue") * weight).alias("_revenue"),
    )
    return (
        per_name.groupBy("month", "partner_id")
        .agg(
            F.max("max_name").alias("partner_name"),
            F.sum("_payers").cast("long").alias("active_subscribers"),
            money_sum("_revenue").alias("mrr"),
        )
        .withColumn(
            "arpu",
            round_half_away(F.try_divide("mrr", "active_subscribers"), 2),
        )
        .select("month", "partner_id", "partner_name", "active_subscribers", "mrr", "arpu")
    )


def mrr_monthly(tx: DataFrame, subs: DataFrame) -> DataFrame:
    """Cash collected per month and billed partner.

    Payments are summed per (month, partner, payer) before the join, so the
    join sees one row per payer and month instead of one per payment.
    """
    return mrr_from_paid(paid_per_subscriber(tx), subs)


def churn_by_segment(subs: DataFrame) -> DataFrame:
    """Churn of converted rows by value segment and plan (raw text)."""
    return (
        subs.where(F.col("is_converted"))
        .groupBy("segment", "plan_type")
        .agg(
            F.count(F.lit(1)).alias("total_subscribers"),
            F.count_if(F.col("status") == "churned").alias("churned_count"),
            money_avg("monthly_amount").alias("_avg"),
        )
        .select(
            "segment", "plan_type", "total_subscribers", "churned_count",
            pct("churned_count", "total_subscribers").alias("churn_rate_pct"),
            round_half_away("_avg", 2).alias("avg_monthly_amount"),
        )
    )


def subscriber_ltv(tx: DataFrame) -> DataFrame:
    """Revenue summed over every payment row of each payer, unfiltered:
    failures add 0 and refunds subtract."""
    return tx.groupBy("subscriber_id").agg(money_sum("revenue").alias("lifetime_revenue"))


def ltv_by_channel(subs: DataFrame, ltv: DataFrame) -> DataFrame:
    """Lifetime value of converted subscribers per acquisition channel.

    Every joined subscriber row is one value, so a subscriber with two
    converted rows weighs twice in the statistics and once in the count.
    """
    joined = (
        subs.where(F.col("is_converted"))
        .select("subscriber_id", "acquisition_channel")
        .join(ltv, "subscriber_id", "inner")
    )
    stats = joined.groupBy("acquisition_channel").agg(
        F.count_distinct("subscriber_id").alias("subscribers"),
        money_avg("lifetime_revenue").alias("_avg"),
        F.max("lifetime_revenue").alias("_max"),
        F.min("lifetime_revenue").alias("_min"),
    )
    values = joined.select("acquisition_channel", money("lifetime_revenue").alias("v"))
    median = exact_median(values, ["acquisition_channel"], "v", "_median").select(
        "acquisition_channel", F.col("_median").cast("double").alias("_median")
    )
    return join_null_safe(stats, median, ["acquisition_channel"], "left").select(
        "acquisition_channel", "subscribers",
        round_half_away("_avg", 2).alias("avg_ltv"),
        round_half_away("_median", 2).alias("median_ltv"),
        round_half_away("_max", 2).alias("max_ltv"),
        round_half_away("_min", 2).alias("min_ltv"),
    )


def email_sums(emails: DataFrame) -> DataFrame:
    """Additive per-recipient counts behind ``email_stats``: rows, opened
    true / non-NULL, clicked true / non-NULL and the score total.  Sums of
    these over any split of the rows give the same statistics."""
    return emails.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("opened").cast("int")).alias("o"),
        F.count("opened").alias("on"),
        F.sum(F.col("clicked").cast("int")).alias("c"),
        F.count("clicked").alias("cn"),
        F.sum("engagement_score").alias("s"),
    )


def email_stats_from_sums(sums: DataFrame) -> DataFrame:
    """``email_stats`` from (possibly re-summed) ``email_sums`` rows."""
    return sums.select(
        "subscriber_id",
        F.col("n").cast("long").alias("emails_received"),
        round_half_away(F.try_divide(F.col("o").cast("double"), F.col("on")), 4).alias("open_rate"),
        round_half_away(F.try_divide(F.col("c").cast("double"), F.col("cn")), 4).alias("click_rate"),
        round_half_away(F.col("s").cast("double") / F.col("n"), 4).alias("avg_engagement_score"),
    )


def ltv_sums(tx: DataFrame) -> DataFrame:
    """Additive per-payer revenue total (exact) and count of non-NULL
    revenues behind ``subscriber_ltv``."""
    return tx.groupBy("subscriber_id").agg(
        money(F.sum(money("revenue"))).alias("revenue"),
        F.count("revenue").alias("priced"),
    )


def ltv_from_sums(sums: DataFrame) -> DataFrame:
    """``subscriber_ltv`` from (possibly re-summed) ``ltv_sums`` rows."""
    return sums.select(
        "subscriber_id",
        F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("lifetime_revenue"),
    )


def email_stats(emails: DataFrame) -> DataFrame:
    """Per recipient: e-mails received, open and click rates per e-mail sent
    (NULL flags skipped) and mean engagement score, all at 4 decimals."""
    return emails.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("emails_received"),
        round_half_away(F.avg(F.col("opened").cast("int")), 4).alias("open_rate"),
        round_half_away(F.avg(F.col("clicked").cast("int")), 4).alias("click_rate"),
        round_half_away(F.avg("engagement_score"), 4).alias("avg_engagement_score"),
    )


def engagement_quartiles(subs: DataFrame, stats: DataFrame, buckets: int = 4) -> DataFrame:
    """Converted subscribers with e-mail history in equal-count buckets by
    ascending open rate (NULL last, ties by subscriber id)."""
    joined = (
        subs.where(F.col("is_converted"))
        .select("subscriber_id", "status", "segment", "plan_type")
        .join(stats, "subscriber_id", "inner")
    )
    return equal_count_buckets(joined, "open_rate", "subscriber_id", buckets, "open_rate_quartile").select(
        "subscriber_id", "status", "segment", "plan_type", "open_rate",
        "click_rate", "avg_engagement_score", "emails_received", "open_rate_quartile",
    )


def tier_label(quartile, labels: dict[int, str] | None = None):
    labels = labels or ENGAGEMENT_TIERS
    expr = None
    for q, text in labels.items():
        expr = F.when(quartile == q, text) if expr is None else expr.when(quartile == q, text)
    return expr


def email_churn_correlation(quartiles: DataFrame, labels: dict[int, str] | None = None) -> DataFrame:
    """Churn rate and engagement means per open-rate quartile."""
    return (
        quartiles.groupBy("open_rate_quartile")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.avg("open_rate").alias("_open"),
            F.avg("click_rate").alias("_click"),
            F.avg("avg_engagement_score").alias("_score"),
            F.avg("emails_received").alias("_emails"),
            F.count_if(F.col("status") == "churned").alias("churned_count"),
        )
        .select(
            "open_rate_quartile",
            tier_label(F.col("open_rate_quartile"), labels).alias("engagement_tier"),
            "subscribers",
            round_half_away(F.col("_open") * 100.0, 2).alias("avg_open_rate_pct"),
            round_half_away(F.col("_click") * 100.0, 2).alias("avg_click_rate_pct"),
            round_half_away("_score", 3).alias("avg_engagement_score"),
            round_half_away("_emails", 1).alias("avg_emails_received"),
            "churned_count",
            pct("churned_count", "subscribers").alias("churn_rate_pct"),
        )
    )


# --- The same tables as DuckDB SQL over the raw views.  Each ``*_CTE``
# appends one named table to ``SILVER_CTES``; the ``*_SQL`` constants are
# complete statements.

MRR_CTE = f"""
, names AS (SELECT DISTINCT subscriber_id, partner_name FROM silver_subscribers)
, gold_mrr_monthly AS (
  SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, t.partner_id,
    max(n.partner_name) AS partner_name,
    CAST(count(DISTINCT t.subscriber_id) AS BIGINT) AS active_subscribers,
    {sql_money_sum('t.revenue')} AS mrr,
    {sql_round(sql_money_sum('t.revenue') + ' / count(DISTINCT t.subscriber_id)', 2)} AS arpu
  FROM silver_transactions t LEFT JOIN names n ON t.subscriber_id = n.subscriber_id
  WHERE t.revenue > 0
  GROUP BY 1, 2)"""

CHURN_CTE = f"""
, gold_churn_by_segment AS (
  SELECT segment, plan_type, CAST(count(*) AS BIGINT) AS total_subscribers,
    CAST(count(*) FILTER (WHERE status = 'churned') AS BIGINT) AS churned_count,
    {sql_pct("count(*) FILTER (WHERE status = 'churned')", 'count(*)')} AS churn_rate_pct,
    {sql_round(sql_money_avg('monthly_amount'), 2)} AS avg_monthly_amount
  FROM silver_subscribers WHERE is_converted GROUP BY 1, 2)"""

SUBSCRIBER_LTV_CTE = f"""
, subscriber_ltv AS (
  SELECT subscriber_id, {sql_money_sum('revenue')} AS lifetime_revenue
  FROM silver_transactions GROUP BY 1)"""

LTV_CHANNEL_CTE = SUBSCRIBER_LTV_CTE + f"""
, ltv_joined AS (
  SELECT s.subscriber_id, s.acquisition_channel, l.lifetime_revenue
  FROM silver_subscribers s JOIN subscriber_ltv l ON s.subscriber_id = l.subscriber_id
  WHERE s.is_converted)
, gold_ltv_by_channel AS (
  SELECT acquisition_channel, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS subscribers,
    {sql_round(sql_money_avg('lifetime_revenue'), 2)} AS avg_ltv,
    {sql_round('CAST(median(TRY_CAST(lifetime_revenue AS DECIMAL(28,10))) AS DOUBLE)', 2)} AS median_ltv,
    {sql_round('max(lifetime_revenue)', 2)} AS max_ltv,
    {sql_round('min(lifetime_revenue)', 2)} AS min_ltv
  FROM ltv_joined GROUP BY 1)"""

EMAIL_STATS_CTE = f"""
, email_stats AS (
  SELECT subscriber_id, CAST(count(*) AS BIGINT) AS emails_received,
    {sql_round('avg(CAST(opened AS INTEGER))', 4)} AS open_rate,
    {sql_round('avg(CAST(clicked AS INTEGER))', 4)} AS click_rate,
    {sql_round('avg(engagement_score)', 4)} AS avg_engagement_score
  FROM silver_email_events GROUP BY 1)"""

QUARTILES_CTE = EMAIL_STATS_CTE + """
, engagement_quartiles AS (
  SELECT s.subscriber_id, s.status, s.segment, s.plan_type, e.open_rate, e.click_rate,
    e.avg_engagement_score, e.emails_received,
    CAST(ntile(4) OVER (ORDER BY e.open_rate ASC NULLS LAST, s.subscriber_id ASC NULLS LAST) AS BIGINT)
      AS open_rate_quartile
  FROM silver_subscribers s JOIN email_stats e ON s.subscriber_id = e.subscriber_id
  WHERE s.is_converted)"""

CORRELATION_CTE = QUARTILES_CTE + f"""
, gold_email_churn_correlation AS (
  SELECT open_rate_quartile,
    CASE open_rate_quartile WHEN 1 THEN '{ENGAGEMENT_TIERS[1]}' WHEN 2 THEN '{ENGAGEMENT_TIERS[2]}'
      WHEN 3 THEN '{ENGAGEMENT_TIERS[3]}' WHEN 4 THEN '{ENGAGEMENT_TIERS[4]}' END AS engagement_tier,
    CAST(count(*) AS BIGINT) AS subscribers,
    {sql_round('100.0 * avg(open_rate)', 2)} AS avg_open_rate_pct,
    {sql_round('100.0 * avg(click_rate)', 2)} AS avg_click_rate_pct,
    {sql_round('avg(avg_engagement_score)', 3)} AS avg_engagement_score,
    {sql_round('avg(emails_received)', 1)} AS avg_emails_received,
    CAST(count(*) FILTER (WHERE status = 'churned') AS BIGINT) AS churned_count,
    {sql_pct("count(*) FILTER (WHERE status = 'churned')", 'count(*)')} AS churn_rate_pct
  FROM engagement_quartiles GROUP BY 1)"""

GOLD_CTES = SILVER_CTES + MRR_CTE + CHURN_CTE + LTV_CHANNEL_CTE + CORRELATION_CTE

MRR_MONTHLY_SQL = SILVER_CTES + MRR_CTE + "\nSELECT * FROM gold_mrr_monthly"
CHURN_BY_SEGMENT_SQL = SILVER_CTES + CHURN_CTE + "\nSELECT * FROM gold_churn_by_segment"
SUBSCRIBER_LTV_SQL = SILVER_CTES + SUBSCRIBER_LTV_CTE + "\nSELECT * FROM subscriber_ltv"
LTV_BY_CHANNEL_SQL = SILVER_CTES + LTV_CHANNEL_CTE + "\nSELECT * FROM gold_ltv_by_channel"
EMAIL_STATS_SQL = SILVER_CTES + EMAIL_STATS_CTE + "\nSELECT * FROM email_stats"
ENGAGEMENT_QUARTILES_SQL = SILVER_CTES + QUARTILES_CTE + "\nSELECT * FROM engagement_quartiles"
EMAIL_CHURN_CORRELATION_SQL = SILVER_CTES + CORRELATION_CTE + "\nSELECT * FROM gold_email_churn_correlation"
