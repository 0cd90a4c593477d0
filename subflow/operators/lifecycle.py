"""Subscriber-base analytics over the current state of each subscriber:
movement, cohorts, survival, churn reasons, conversion lag, engagement by
lifecycle, revenue at risk and scorecards.

Every report first reduces the subscriber base to small per-group tables
(per month, cohort, plan or partner) with partial aggregation; calendars
and horizons are expanded from those small tables, never from rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.functions import money_avg, money_sum, pct, round_half_away
from subflow.functions.sql import sql_money_avg, sql_money_sum, sql_pct, sql_round
from subflow.operators.gold import EMAIL_STATS_CTE, SUBSCRIBER_LTV_CTE
from subflow.operators.joins import join_null_safe
from subflow.operators.rules import RISK_SQL, lifecycle, risk_expr
from subflow.operators.silver import SILVER_CTES
from subflow.operators.stats import exact_median

# Stated churn reasons kept as they are; other text is 'other'.
CHURN_REASONS = ["price", "content", "competitor", "inactive", "payment_failed"]
# Tenures, in days, at which the survival curve is read.
SURVIVAL_HORIZONS = [30, 90, 180, 365, 730]



def _lifecycle() -> Column:
    return lifecycle(F.col("is_converted"), F.col("churn_date"))


def _converted_with_date(current: DataFrame) -> DataFrame:
    return current.where(F.col("is_converted") & F.col("conversion_date").isNotNull())


def churn_reason_mix(current: DataFrame) -> DataFrame:
    """Churned subscribers per plan and normalised reason, with each
    reason's share of the plan's churn."""
    text = F.lower(F.trim(F.col("churn_reason")))
    reason = (
        F.when(F.col("churn_reason").isNull() | (text == ""), "unknown")
        .when(text.isin(*CHURN_REASONS), text)
        .otherwise("other")
    )
    counts = (
        current.where(_lifecycle() == "churned")
        .groupBy("plan_type", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    # The window runs over the grouped table: one row per plan and reason.
    plan_total = F.sum("churned").over(Window.partitionBy("plan_type"))
    return counts.select("plan_type", "reason", "churned", pct(F.col("churned"), plan_total).alias("share_pct"))


def churn_by_country(current: DataFrame) -> DataFrame:
    """Churn of converted subscribers per normalised country code."""
    return (
        current.where(F.col("is_converted"))
        .groupBy(F.upper(F.trim(F.col("country"))).alias("country"))
        .agg(
            F.count(F.lit(1)).alias("converted"),
            F.count_if(F.col("churn_date").isNotNull()).alias("churned"),
        )
        .withColumn("churn_rate_pct", pct("churned", "converted"))
    )


def conversion_lag_by_channel(current: DataFrame) -> DataFrame:
    """Days from acquisition to conversion per channel: mean, exact median
    and share within a week."""
    lagged = current.where(
        F.col("acquisition_date").isNotNull() & F.col("conversion_date").isNotNull()
    ).select(
        "acquisition_channel",
        F.datediff("conversion_date", "acquisition_date").alias("lag"),
    )
    stats = lagged.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.avg("lag").alias("_avg"),
        F.count_if(F.col("lag") <= 7).alias("_week"),
    )
    median = exact_median(lagged, ["acquisition_channel"], "lag", "_median")
    return join_null_safe(stats, median, ["acquisition_channel"], "left").select(
        "acquisition_channel",
        "conversions",
        round_half_away("_avg", 2).alias("avg_lag_days"),
        round_half_away(F.col("_median").cast("double"), 2).alias("median_lag_days"),
        pct("_week", "conversions").alias("pct_within_7_days"),
    )


def _month_spine(keys: DataFrame, key: str, first_col: str, last_month: Column) -> DataFrame:
    """One row per key and month from the earliest ``first_col`` over all
    keys to ``last_month``; ``keys`` has one row per key."""
    start = F.col("_start")
    return keys.withColumn("_start", F.min(first_col).over(Window.partitionBy())).select(
        key,
        F.explode(
            F.when(start <= last_month, F.sequence(start, last_month, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("month"),
    )


def active_base_monthly(current: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """New conversions, churns and month-end active base per partner and
    month, from the first conversion month to the month before ``as_of``.

    Each subscriber becomes at most three dated events (conversion, churn
    and the month it leaves the base); the base is a running sum of those
    events per partner over a calendar of months.
    """
    base = _converted_with_date(current).select(
        "partner_id",
        F.trunc("conversion_date", "month").alias("conv_m"),
        F.trunc("churn_date", "month").alias("churn_m"),
    )

    def event(month: Column, new: int, churn: int, delta: int) -> Column:
        return F.struct(
            month.alias("month"), F.lit(new).alias("new"), F.lit(churn).alias("churn"), F.lit(delta).alias("delta")
        )

    events = (
        base.select(
            "partner_id",
            F.explode(
                F.array(
                    event(F.col("conv_m"), 1, 0, 1),
                    event(F.col("churn_m"), 0, 1, 0),
                    event(F.when(F.col("churn_m").isNotNull(), F.greatest("conv_m", "churn_m")), 0, 0, -1),
                )
            ).alias("e"),
        )
        .where(F.col("e.month").isNotNull())
        .groupBy("partner_id", F.col("e.month").alias("month"))
        .agg(
            F.sum("e.new").alias("new_conversions"),
            F.sum("e.churn").alias("churns"),
            F.sum("e.delta").alias("delta"),
        )
    )
    partners = base.groupBy("partner_id").agg(F.min("conv_m").alias("first"))
    last_month = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    spine = _month_spine(partners, "partner_id", "first", last_month)
    running = Window.partitionBy("partner_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spine.join(events, ["partner_id", "month"], "left")
        .select(
            "partner_id",
            "month",
            F.coalesce("new_conversions", F.lit(0)).cast("long").alias("new_conversions"),
            F.coalesce("churns", F.lit(0)).cast("long").alias("churns"),
            F.coalesce(F.sum(F.coalesce("delta", F.lit(0))).over(running), F.lit(0))
            .cast("long")
            .alias("active_at_month_end"),
        )
    )


def cohort_retention(current: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Share of each monthly conversion cohort still subscribed at the end
    of each following month before ``as_of``'s month."""
    as_of_month = F.trunc(F.lit(as_of), "month")
    base = current.where(
        F.col("is_converted") & (F.col("conversion_date") < F.lit(as_of))
    ).select(
        F.trunc("conversion_date", "month").alias("cohort_month"),
        F.trunc("churn_date", "month").alias("churn_m"),
    )
    # Index of the first month end at which the subscriber is gone.
    lost = F.greatest(
        F.lit(0), F.months_between("churn_m", "cohort_month").cast("int")
    )
    losses = (
        base.where(F.col("churn_m").isNotNull())
        .groupBy("cohort_month", lost.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("_lost"))
    )
    cohorts = base.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    horizon = F.months_between(as_of_month, F.col("cohort_month")).cast("int") - 1
    spine = cohorts.select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.when(horizon >= 0, F.sequence(F.lit(0), horizon)).otherwise(F.array().cast("array<int>"))
        ).alias("months_since"),
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spine.join(losses, ["cohort_month", "months_since"], "left")
        .withColumn("retained", F.col("cohort_size") - F.sum(F.coalesce("_lost", F.lit(0))).over(running))
        .select(
            "cohort_month",
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            F.col("retained").cast("long").alias("retained"),
            pct("retained", "cohort_size").alias("retention_pct"),
        )
    )


def survival_steps(current: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Churns ``e`` among the ``n`` subscribers still there at each tenure
    ``dur`` (days) of a plan, and the share ``factor`` that stays.

    Durations are first counted per (plan, day), so the window runs over that
    small table.
    """
    end = F.coalesce(F.col("churn_date"), F.lit(as_of))
    durations = (
        _converted_with_date(current)
        .select(
            "plan_type",
            F.datediff(end, "conversion_date").alias("dur"),
            F.col("churn_date").isNotNull().alias("event"),
        )
        .where(F.col("dur") >= 0)
    )
    per_day = durations.groupBy("plan_type", "dur").agg(
        F.count(F.lit(1)).alias("c"), F.count_if("event").alias("e")
    )
    at_or_after = Window.partitionBy("plan_type").orderBy(F.col("dur").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.withColumn("n", F.sum("c").over(at_or_after)).withColumn(
        "factor", F.lit(1.0) - F.col("e") / F.col("n")
    )


def retention_curve_by_plan(
    current: DataFrame, as_of: date = AS_OF, horizons: list[int] = SURVIVAL_HORIZONS
) -> DataFrame:
    """Kaplan-Meier survival per plan, censoring subscribers still active
    at ``as_of``, read at fixed tenures."""
    per_day = survival_steps(current, as_of)
    h = F.col("horizon_days")
    counts_event = (F.col("e") > 0) & (F.col("dur") <= h)
    curve = (
        per_day.select("*", F.explode(F.array(*[F.lit(x) for x in horizons])).alias("horizon_days"))
        .groupBy("plan_type", "horizon_days")
        .agg(
            F.sum(F.when(F.col("dur") >= h, F.col("c")).otherwise(0)).alias("at_risk"),
            F.sum(F.when(counts_event & (F.col("factor") > 0), F.log(F.col("factor")))).alias("_log"),
            F.max(F.when(counts_event & (F.col("factor") <= 0), F.lit(1))).alias("_zero"),
        )
    )
    return curve.select(
        "plan_type",
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.when(F.col("_zero") == 1, F.lit(0.0))
        .otherwise(F.exp(F.coalesce(F.col("_log"), F.lit(0.0))))
        .alias("survival"),
    )


def ltv_by_cohort(current: DataFrame, ltv: DataFrame) -> DataFrame:
    """Mean and total lifetime revenue of paying subscribers per conversion
    month."""
    return (
        _converted_with_date(current)
        .select("subscriber_id", F.trunc("conversion_date", "month").alias("cohort_month"))
        .join(ltv, "subscriber_id", "inner")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            round_half_away(money_avg("lifetime_revenue"), 2).alias("avg_ltv"),
            round_half_away(money_sum("lifetime_revenue"), 2).alias("total_ltv"),
        )
    )


def engagement_by_status(current: DataFrame, stats: DataFrame) -> DataFrame:
    """E-mail engagement of leads, active and churned subscribers."""
    return (
        current.select("subscriber_id", _lifecycle().alias("lifecycle"))
        .join(stats, "subscriber_id", "inner")
        .groupBy("lifecycle")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            round_half_away(F.avg("open_rate"), 4).alias("avg_open_rate"),
            round_half_away(F.avg("click_rate"), 4).alias("avg_click_rate"),
            round_half_away(F.avg("emails_received"), 1).alias("avg_emails_received"),
        )
    )


def revenue_at_risk_by_partner(current: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Active subscribers, billed amount and risk-weighted amount per partner."""
    active = current.where(_lifecycle() == "active").select(
        "partner_id", "monthly_amount", risk_expr(as_of).alias("risk")
    )
    return active.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("active_subscribers"),
        round_half_away(money_sum("monthly_amount"), 2).alias("billed_amount"),
        round_half_away(money_sum(F.col("monthly_amount") * F.col("risk")), 2).alias("revenue_at_risk"),
    )


def channel_scorecard(current: DataFrame, ltv: DataFrame) -> DataFrame:
    """Subscribers, conversion, churn and mean lifetime value per channel."""
    converted = F.col("is_converted")
    return (
        current.select("subscriber_id", "acquisition_channel", "is_converted", "churn_date")
        .join(ltv, "subscriber_id", "left")
        .groupBy("acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.count_if(converted).alias("converted"),
            F.count_if(converted & F.col("churn_date").isNotNull()).alias("churned"),
            money_avg(F.when(converted, F.col("lifetime_revenue"))).alias("_ltv"),
        )
        .select(
            "acquisition_channel", "subscribers", "converted",
            pct("converted", "subscribers").alias("conversion_rate_pct"),
            "churned",
            pct("churned", "converted").alias("churn_rate_pct"),
            round_half_away("_ltv", 2).alias("avg_ltv"),
        )
    )


def partner_scorecard(
    partners: DataFrame, current: DataFrame, tx: DataFrame, emails: DataFrame
) -> DataFrame:
    """One line per catalog partner.  Each fact table is reduced to one row
    per partner_id before it meets the catalog."""
    base = (
        current.where(F.col("is_converted"))
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("converted"),
            F.count_if(F.col("churn_date").isNotNull()).alias("churned"),
        )
    )
    pay = tx.groupBy("partner_id").agg(
        money_sum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("_revenue"),
        F.count_if(F.col("is_failed")).alias("_failed"),
        F.count(F.lit(1)).alias("_attempts"),
    )
    mail = emails.groupBy("partner_id").agg(
        F.count_if(F.col("opened")).alias("_opened"),
        F.count(F.col("opened")).alias("_flagged"),
    )
    return (
        partners.select("partner_id", "partner_name")
        .join(base, "partner_id", "left")
        .join(pay, "partner_id", "left")
        .join(mail, "partner_id", "left")
        .select(
            "partner_id", "partner_name",
            F.coalesce("converted", F.lit(0)).cast("long").alias("converted"),
            F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
            pct("churned", "converted").alias("churn_rate_pct"),
            round_half_away(F.coalesce("_revenue", F.lit(0.0)), 2).alias("revenue"),
            pct("_failed", "_attempts").alias("failure_rate_pct"),
            pct("_opened", "_flagged").alias("open_rate_pct"),
        )
    )


# --- The same reports as DuckDB SQL over the raw views.

_AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"
_LIFECYCLE_SQL = "CASE WHEN NOT is_converted THEN 'lead' WHEN churn_date IS NOT NULL THEN 'churned' ELSE 'active' END"
_REASONS_SQL = ", ".join(f"'{r}'" for r in CHURN_REASONS)

CHURN_REASON_MIX_SQL = SILVER_CTES + f"""
, r AS (
  SELECT plan_type,
    CASE WHEN churn_reason IS NULL OR trim(churn_reason) = '' THEN 'unknown'
         WHEN lower(trim(churn_reason)) IN ({_REASONS_SQL}) THEN lower(trim(churn_reason))
         ELSE 'other' END AS reason
  FROM current_subscribers WHERE {_LIFECYCLE_SQL} = 'churned')
, c AS (SELECT plan_type, reason, CAST(count(*) AS BIGINT) AS churned FROM r GROUP BY 1, 2)
SELECT plan_type, reason, churned,
  {sql_pct('churned', 'sum(churned) OVER (PARTITION BY plan_type)')} AS share_pct
FROM c"""

CHURN_BY_COUNTRY_SQL = SILVER_CTES + f"""
SELECT upper(trim(country)) AS country, CAST(count(*) AS BIGINT) AS converted,
  CAST(count(*) FILTER (WHERE churn_date IS NOT NULL) AS BIGINT) AS churned,
  {sql_pct('count(*) FILTER (WHERE churn_date IS NOT NULL)', 'count(*)')} AS churn_rate_pct
FROM current_subscribers WHERE is_converted GROUP BY 1"""

CONVERSION_LAG_BY_CHANNEL_SQL = SILVER_CTES + f"""
, l AS (
  SELECT acquisition_channel, datediff('day', acquisition_date, conversion_date) AS lag
  FROM current_subscribers WHERE acquisition_date IS NOT NULL AND conversion_date IS NOT NULL)
SELECT acquisition_channel, CAST(count(*) AS BIGINT) AS conversions,
  {sql_round('avg(lag)', 2)} AS avg_lag_days,
  {sql_round('median(lag)', 2)} AS median_lag_days,
  {sql_pct('count(*) FILTER (WHERE lag <= 7)', 'count(*)')} AS pct_within_7_days
FROM l GROUP BY 1"""

ACTIVE_BASE_MONTHLY_SQL = SILVER_CTES + f"""
, b AS (SELECT partner_id, conversion_date, churn_date FROM current_subscribers
        WHERE is_converted AND conversion_date IS NOT NULL)
, months AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', (SELECT min(conversion_date) FROM b)) AS DATE),
    CAST(date_trunc('month', {_AS_OF_SQL}) - INTERVAL 1 MONTH AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month)
, p AS (SELECT DISTINCT partner_id FROM b)
SELECT p.partner_id, m.month,
  CAST(count(b.partner_id) FILTER (WHERE date_trunc('month', b.conversion_date) = m.month) AS BIGINT) AS new_conversions,
  CAST(count(b.partner_id) FILTER (WHERE date_trunc('month', b.churn_date) = m.month) AS BIGINT) AS churns,
  CAST(count(b.partner_id) FILTER (WHERE b.conversion_date <= last_day(m.month)
    AND (b.churn_date IS NULL OR b.churn_date > last_day(m.month))) AS BIGINT) AS active_at_month_end
FROM p CROSS JOIN months m LEFT JOIN b ON b.partner_id = p.partner_id
GROUP BY 1, 2"""

COHORT_RETENTION_SQL = SILVER_CTES + f"""
, b AS (SELECT CAST(date_trunc('month', conversion_date) AS DATE) AS cohort_month, churn_date
        FROM current_subscribers WHERE is_converted AND conversion_date < {_AS_OF_SQL})
, k AS (
  SELECT cohort_month, CAST(unnest(generate_series(0, datediff('month', cohort_month, {_AS_OF_SQL}) - 1)) AS INTEGER) AS months_since
  FROM (SELECT DISTINCT cohort_month FROM b))
SELECT k.cohort_month, k.months_since, CAST(count(*) AS BIGINT) AS cohort_size,
  CAST(count(*) FILTER (WHERE b.churn_date IS NULL OR b.churn_date > last_day(k.cohort_month + to_months(k.months_since))) AS BIGINT) AS retained,
  {sql_pct("count(*) FILTER (WHERE b.churn_date IS NULL OR b.churn_date > last_day(k.cohort_month + to_months(k.months_since)))", 'count(*)')} AS retention_pct
FROM k JOIN b ON b.cohort_month = k.cohort_month
GROUP BY 1, 2"""

_HORIZONS_SQL = ", ".join(str(h) for h in SURVIVAL_HORIZONS)

RETENTION_CURVE_BY_PLAN_SQL = SILVER_CTES + f"""
, d AS (
  SELECT plan_type, datediff('day', conversion_date, coalesce(churn_date, {_AS_OF_SQL})) AS dur,
    churn_date IS NOT NULL AS ev
  FROM current_subscribers WHERE is_converted AND conversion_date IS NOT NULL)
, d2 AS (SELECT * FROM d WHERE dur >= 0)
, days AS (SELECT plan_type, dur, count(*) FILTER (WHERE ev) AS e FROM d2 GROUP BY 1, 2)
, risk AS (
  SELECT x.plan_type, x.dur, x.e,
    (SELECT count(*) FROM d2 y WHERE y.plan_type IS NOT DISTINCT FROM x.plan_type AND y.dur >= x.dur) AS n
  FROM days x WHERE x.e > 0)
, plans AS (SELECT DISTINCT plan_type FROM d2)
, h AS (SELECT unnest([{_HORIZONS_SQL}]) AS horizon_days)
SELECT p.plan_type, CAST(h.horizon_days AS INTEGER) AS horizon_days,
  CAST((SELECT count(*) FROM d2 WHERE d2.plan_type IS NOT DISTINCT FROM p.plan_type AND d2.dur >= h.horizon_days) AS BIGINT) AS at_risk,
  CAST(coalesce((SELECT product(1.0 - r.e / r.n) FROM risk r
    WHERE r.plan_type IS NOT DISTINCT FROM p.plan_type AND r.dur <= h.horizon_days), 1.0) AS DOUBLE) AS survival
FROM plans p CROSS JOIN h"""

LTV_BY_COHORT_SQL = SILVER_CTES + SUBSCRIBER_LTV_CTE + f"""
SELECT CAST(date_trunc('month', c.conversion_date) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS subscribers,
  {sql_round(sql_money_avg('l.lifetime_revenue'), 2)} AS avg_ltv,
  {sql_round(sql_money_sum('l.lifetime_revenue'), 2)} AS total_ltv
FROM current_subscribers c JOIN subscriber_ltv l ON c.subscriber_id = l.subscriber_id
WHERE c.is_converted AND c.conversion_date IS NOT NULL
GROUP BY 1"""

ENGAGEMENT_BY_STATUS_SQL = SILVER_CTES + EMAIL_STATS_CTE + f"""
SELECT {_LIFECYCLE_SQL} AS lifecycle, CAST(count(*) AS BIGINT) AS subscribers,
  {sql_round('avg(e.open_rate)', 4)} AS avg_open_rate,
  {sql_round('avg(e.click_rate)', 4)} AS avg_click_rate,
  {sql_round('avg(e.emails_received)', 1)} AS avg_emails_received
FROM current_subscribers c JOIN email_stats e ON c.subscriber_id = e.subscriber_id
GROUP BY 1"""

REVENUE_AT_RISK_BY_PARTNER_SQL = SILVER_CTES + f"""
, a AS (SELECT partner_id, monthly_amount, {RISK_SQL} AS risk FROM current_subscribers
        WHERE {_LIFECYCLE_SQL} = 'active')
SELECT partner_id, CAST(count(*) AS BIGINT) AS active_subscribers,
  {sql_round(sql_money_sum('monthly_amount'), 2)} AS billed_amount,
  {sql_round(sql_money_sum('monthly_amount * risk'), 2)} AS revenue_at_risk
FROM a GROUP BY 1"""

CHANNEL_SCORECARD_SQL = SILVER_CTES + SUBSCRIBER_LTV_CTE + f"""
SELECT acquisition_channel, CAST(count(*) AS BIGINT) AS subscribers,
  CAST(count(*) FILTER (WHERE is_converted) AS BIGINT) AS converted,
  {sql_pct('count(*) FILTER (WHERE is_converted)', 'count(*)')} AS conversion_rate_pct,
  CAST(count(*) FILTER (WHERE is_converted AND churn_date IS NOT NULL) AS BIGINT) AS churned,
  {sql_pct('count(*) FILTER (WHERE is_converted AND churn_date IS NOT NULL)', 'count(*) FILTER (WHERE is_converted)')} AS churn_rate_pct,
  {sql_round(sql_money_avg('CASE WHEN is_converted THEN l.lifetime_revenue END'), 2)} AS avg_ltv
FROM current_subscribers c LEFT JOIN subscriber_ltv l ON c.subscriber_id = l.subscriber_id
GROUP BY 1"""

PARTNER_SCORECARD_SQL = SILVER_CTES + f"""
, b AS (SELECT partner_id, count(*) AS converted, count(*) FILTER (WHERE churn_date IS NOT NULL) AS churned
        FROM current_subscribers WHERE is_converted GROUP BY 1)
, t AS (SELECT partner_id, {sql_money_sum('CASE WHEN revenue > 0 THEN revenue END')} AS revenue,
          count(*) FILTER (WHERE is_failed) AS failed, count(*) AS attempts
        FROM silver_transactions GROUP BY 1)
, e AS (SELECT partner_id, count(*) FILTER (WHERE opened) AS opened, count(opened) AS flagged
        FROM silver_email_events GROUP BY 1)
SELECT p.partner_id, p.partner_name, CAST(coalesce(b.converted, 0) AS BIGINT) AS converted,
  CAST(coalesce(b.churned, 0) AS BIGINT) AS churned,
  {sql_pct('b.churned', 'b.converted')} AS churn_rate_pct,
  {sql_round('coalesce(t.revenue, 0.0)', 2)} AS revenue,
  {sql_pct('t.failed', 't.attempts')} AS failure_rate_pct,
  {sql_pct('e.opened', 'e.flagged')} AS open_rate_pct
FROM partners p LEFT JOIN b ON p.partner_id = b.partner_id
LEFT JOIN t ON p.partner_id = t.partner_id LEFT JOIN e ON p.partner_id = e.partner_id"""
