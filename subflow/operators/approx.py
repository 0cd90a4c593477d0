"""Sketch-based versions of the heavier distinct-count and quantile reports.

``percentile_approx`` and ``approx_count_distinct`` keep a bounded sketch
per group that Spark merges map-side, so their memory does not grow with
the group, unlike an exact median or an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.functions import month_start
from subflow.operators.joins import join_null_safe

# Relative rank accuracy of quantile sketches: 1 / 10000 of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01


def approx_ltv_quantiles_by_channel(subs: DataFrame, ltv: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of lifetime value per channel
    (population as the gold lifetime-value table, NULL values left out)."""
    joined = (
        subs.where(F.col("is_converted"))
        .select("subscriber_id", "acquisition_channel")
        .join(ltv, "subscriber_id", "inner")
        .where(F.col("lifetime_revenue").isNotNull())
    )
    q = F.percentile_approx(
        "lifetime_revenue", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY
    )
    # Kept apart from the distinct count: in one aggregate Spark would group
    # by (channel, subscriber) first and build one sketch per subscriber.
    sketches = joined.groupBy("acquisition_channel").agg(q.alias("_q"))
    counts = joined.groupBy("acquisition_channel").agg(
        F.count_distinct("subscriber_id").alias("subscribers")
    )
    return join_null_safe(counts, sketches, ["acquisition_channel"]).select(
        "acquisition_channel", "subscribers",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25_ltv", "p50_ltv", "p75_ltv", "p90_ltv"])],
    )


def approx_monthly_payers(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct payers per month and billed partner."""
    return (
        tx.where(F.col("revenue") > 0)
        .groupBy(month_start("transaction_date").alias("month"), "partner_id")
        .agg(F.approx_count_distinct("subscriber_id", rsd).cast("double").alias("approx_payers"))
    )


def approx_open_rate_quartile_cuts(subs: DataFrame, stats: DataFrame) -> DataFrame:
    """Approximate open rates splitting converted subscribers with e-mail
    into four equal parts."""
    rates = (
        subs.where(F.col("is_converted"))
        .select("subscriber_id")
        .join(stats, "subscriber_id", "inner")
        .where(F.col("open_rate").isNotNull())
    )
    q = F.percentile_approx("open_rate", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rates.agg(F.count(F.lit(1)).alias("population"), q.alias("_q")).select(
        "population",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25_open_rate", "q50_open_rate", "q75_open_rate"])],
    )


def heavy_recipients(emails_raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Inboxes receiving at least ``share`` of all e-mails.

    Counts per recipient are combined map-side, so the hot inbox costs one
    row per task; the total is a single number.  The counts returned are
    exact, which satisfies any approximation bound.
    """
    total = emails_raw.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = emails_raw.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("approx_emails"))
    return counts.where(F.col("approx_emails") >= F.lit(share * total)).select(
        "subscriber_id",
        "approx_emails",
        (F.col("approx_emails") / F.lit(float(total))).alias("share"),
    )


APPROX_HEAVY_RECIPIENTS_SQL = f"""
WITH c AS (SELECT subscriber_id, count(*) AS n FROM email_events_raw GROUP BY 1),
t AS (SELECT count(*) AS total FROM email_events_raw)
SELECT subscriber_id, CAST(n AS BIGINT) AS approx_emails, n / t.total AS share
FROM c, t WHERE n >= {HEAVY_SHARE!r} * t.total"""
