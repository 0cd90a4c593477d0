"""Payment health: failure rates, retry recovery, missed charges and the
billing schedule against collected cash.

Matching "a payment within N days after a date" is done without pairing
rows: each payment is expanded into the N + 1 dates it can settle, the
candidates are de-duplicated per subscriber and date, and the match is an
equi-join on (subscriber, date).  The work is linear in the rows and a
subscriber with many payments never produces a cross product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.functions import money_sum, month_start, pct, round_half_away
from subflow.functions.sql import sql_money_sum, sql_pct, sql_round
from subflow.operators.gold import MRR_CTE
from subflow.operators.rules import BILLING_SCHEDULE_CTE
from subflow.operators.silver import SILVER_CTES

RECOVERY_WINDOW_DAYS = 7
GRACE_DAYS = 7


def failure_rate_by_method(tx: DataFrame) -> DataFrame:
    """Attempts, failures, failure rate and retries per payment method."""
    return (
        tx.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("is_failed")).alias("failed"),
            F.count_if(F.col("is_retry")).alias("retry_attempts"),
        )
        .select(
            "payment_method", "attempts", "failed",
            pct("failed", "attempts").alias("failure_rate_pct"),
            "retry_attempts",
        )
    )


def with_payment_after(
    rows: DataFrame, day: str, payments: DataFrame, first: int, last: int, flag: str
) -> DataFrame:
    """Adds ``flag``: does a payment of the subscriber follow ``first``..``last``
    days after ``day``?

    Time is cut into blocks as long as that span, so the span of a row lies in
    the block where it starts and the next one.  It holds a payment if the last
    one of its first block is late enough or the first one of the next block is
    early enough.  Only those two days of each subscriber and block are shuffled.
    """
    length = last - first + 1
    paid = F.col("_paid")
    blocks = (
        payments.select(
            "subscriber_id", F.unix_date("transaction_date").alias("_paid"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_back")
        )
        .groupBy("subscriber_id", (F.floor(paid / length) - F.col("_back")).alias("_block"))
        .agg(
            F.max(F.when(F.col("_back") == 0, paid)).alias("_last_here"),
            F.min(F.when(F.col("_back") == 1, paid)).alias("_first_next"),
        )
    )
    start = F.unix_date(day) + first
    found = (F.col("_last_here") >= start) | (F.col("_first_next") < start + length)
    return (
        rows.withColumn("_block", F.floor(start / length))
        .join(blocks, ["subscriber_id", "_block"], "left")
        .withColumn(flag, F.coalesce(found, F.lit(False)))
        .drop("_block", "_last_here", "_first_next")
    )


def retry_recovery(tx: DataFrame, window_days: int = RECOVERY_WINDOW_DAYS) -> DataFrame:
    """Failed first attempts per month and the share recovered by a
    successful retry 1..window_days later."""
    failures = tx.where(
        F.col("is_failed")
        & ~F.coalesce(F.col("is_retry"), F.lit(False))
        & F.col("transaction_date").isNotNull()
    ).select("subscriber_id", "transaction_date")
    retries = tx.where(
        F.col("is_retry")
        & (F.col("is_failed") == F.lit(False))
        & (F.col("revenue") > 0)
        & F.col("transaction_date").isNotNull()
    )
    return (
        with_payment_after(failures, "transaction_date", retries, 1, window_days, "_hit")
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("failed_first_attempts"),
            F.count_if(F.col("_hit")).alias("recovered"),
        )
        .withColumn("recovery_rate_pct", pct("recovered", "failed_first_attempts"))
    )


def dunning_funnel(tx: DataFrame, window_days: int = RECOVERY_WINDOW_DAYS) -> DataFrame:
    """Per month of failure: failed first attempts, those followed by any
    retry of the same subscriber 1..window_days later, those recovered by a
    successful retry in that window, and the amount written off (failed
    first attempts not recovered)."""
    failures = tx.where(
        F.col("is_failed")
        & ~F.coalesce(F.col("is_retry"), F.lit(False))
        & F.col("transaction_date").isNotNull()
    ).select("subscriber_id", "transaction_date", "amount")
    dated_retries = tx.where(F.col("is_retry") & F.col("transaction_date").isNotNull())
    successes = dated_retries.where((F.col("is_failed") == F.lit(False)) & (F.col("revenue") > 0))
    retried = with_payment_after(failures, "transaction_date", dated_retries, 1, window_days, "_retried")
    return (
        with_payment_after(retried, "transaction_date", successes, 1, window_days, "_recovered")
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("failed_first_attempts"),
            F.count_if(F.col("_retried")).alias("retried"),
            F.count_if(F.col("_recovered")).alias("recovered"),
            F.coalesce(
                money_sum(F.when(~F.col("_recovered"), F.col("amount"))), F.lit(0.0)
            ).alias("written_off_amount"),
        )
    )


def expected_charges(schedule: DataFrame) -> DataFrame:
    """Distinct (subscriber_id, charge_date) of a billing schedule with the
    greatest non-NULL amount."""
    return schedule.groupBy("subscriber_id", "charge_date").agg(F.max("amount").alias("amount"))


def missed_charges(
    schedule: DataFrame, tx: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Expected charges with no collected payment of the subscriber from the
    charge date to ``grace_days`` later."""
    paid = tx.where((F.col("revenue") > 0) & F.col("transaction_date").isNotNull())
    charges = with_payment_after(expected_charges(schedule), "charge_date", paid, 0, grace_days, "_paid_up")
    return charges.where(~F.col("_paid_up")).drop("_paid_up")


def billing_vs_collected_monthly(schedule: DataFrame, mrr: DataFrame) -> DataFrame:
    """Expected charges and amount per month against collected revenue."""
    expected = (
        expected_charges(schedule)
        .groupBy(month_start("charge_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("expected_charges"),
            money_sum("amount").alias("expected_amount"),
        )
    )
    collected = (
        mrr.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(money_sum("mrr").alias("collected"))
    )
    return expected.join(collected, "month", "full_outer").select(
        "month",
        F.coalesce("expected_charges", F.lit(0)).cast("long").alias("expected_charges"),
        F.coalesce("expected_amount", F.lit(0.0)).alias("expected_amount"),
        F.coalesce("collected", F.lit(0.0)).alias("collected"),
        pct(F.coalesce("collected", F.lit(0.0)), F.coalesce("expected_amount", F.lit(0.0))).alias(
            "collection_rate_pct"
        ),
    )


def mrr_by_plan(tx: DataFrame) -> DataFrame:
    """Cash collected and paying subscribers per month and plan of the
    payment (raw text); payers are not joined to subscribers, so no
    partner-name fan-out applies."""
    return (
        tx.where(F.col("revenue") > 0)
        .groupBy(month_start("transaction_date").alias("month"), "plan_type")
        .agg(
            F.count_distinct("subscriber_id").alias("payers"),
            money_sum("revenue").alias("revenue"),
        )
    )


def net_revenue_monthly(tx: DataFrame) -> DataFrame:
    """Per month: cash collected, refunds paid back (negative revenue, as a
    positive amount), net revenue and the attempts that failed."""
    revenue = F.col("revenue")
    sums = tx.groupBy(month_start("transaction_date").alias("month")).agg(
        money_sum(F.when(revenue > 0, revenue)).alias("_in"),
        money_sum(F.when(revenue < 0, -revenue)).alias("_out"),
        F.count_if(F.col("is_failed")).alias("failed_attempts"),
    )
    collected = F.coalesce(F.col("_in"), F.lit(0.0))
    refunded = F.coalesce(F.col("_out"), F.lit(0.0))
    return sums.select(
        "month",
        round_half_away(collected, 2).alias("collected"),
        round_half_away(refunded, 2).alias("refunded"),
        round_half_away(collected - refunded, 2).alias("net_revenue"),
        "failed_attempts",
    )


# --- The same reports as DuckDB SQL over the raw views.

FAILURE_RATE_BY_METHOD_SQL = SILVER_CTES + f"""
SELECT payment_method, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE is_failed) AS BIGINT) AS failed,
  {sql_pct('count(*) FILTER (WHERE is_failed)', 'count(*)')} AS failure_rate_pct,
  CAST(count(*) FILTER (WHERE is_retry) AS BIGINT) AS retry_attempts
FROM silver_transactions GROUP BY 1"""

RETRY_RECOVERY_SQL = SILVER_CTES + f"""
, f AS (
  SELECT f.subscriber_id, f.transaction_date,
    EXISTS (SELECT 1 FROM silver_transactions r
            WHERE r.subscriber_id = f.subscriber_id AND r.is_retry AND r.is_failed = false
              AND r.revenue > 0
              AND r.transaction_date BETWEEN f.transaction_date + 1 AND f.transaction_date + {RECOVERY_WINDOW_DAYS}) AS hit
  FROM silver_transactions f
  WHERE f.is_failed AND NOT coalesce(f.is_retry, false) AND f.transaction_date IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS failed_first_attempts,
  CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS recovered,
  {sql_pct('count(*) FILTER (WHERE hit)', 'count(*)')} AS recovery_rate_pct
FROM f GROUP BY 1"""

_EXPECTED_CTE = BILLING_SCHEDULE_CTE + """
, expected AS (SELECT subscriber_id, charge_date, max(amount) AS amount FROM billing_schedule GROUP BY 1, 2)"""

MISSED_CHARGES_SQL = SILVER_CTES + _EXPECTED_CTE + f"""
SELECT e.subscriber_id, e.charge_date, e.amount FROM expected e
WHERE NOT EXISTS (
  SELECT 1 FROM silver_transactions t
  WHERE t.subscriber_id = e.subscriber_id AND t.revenue > 0
    AND t.transaction_date BETWEEN e.charge_date AND e.charge_date + {GRACE_DAYS})"""

BILLING_VS_COLLECTED_MONTHLY_SQL = SILVER_CTES + _EXPECTED_CTE + MRR_CTE + f"""
, x AS (SELECT CAST(date_trunc('month', charge_date) AS DATE) AS month, count(*) AS n,
          {sql_money_sum('amount')} AS amount
        FROM expected GROUP BY 1)
, c AS (SELECT month, {sql_money_sum('mrr')} AS collected FROM gold_mrr_monthly
        WHERE month IS NOT NULL GROUP BY 1)
SELECT coalesce(x.month, c.month) AS month, CAST(coalesce(x.n, 0) AS BIGINT) AS expected_charges,
  coalesce(x.amount, 0.0) AS expected_amount, coalesce(c.collected, 0.0) AS collected,
  {sql_pct('coalesce(c.collected, 0.0)', 'coalesce(x.amount, 0.0)')} AS collection_rate_pct
FROM x FULL OUTER JOIN c ON x.month = c.month"""

MRR_BY_PLAN_SQL = SILVER_CTES + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, plan_type,
  CAST(count(DISTINCT subscriber_id) AS BIGINT) AS payers, {sql_money_sum('revenue')} AS revenue
FROM silver_transactions WHERE revenue > 0 GROUP BY 1, 2"""

_IN = sql_money_sum("CASE WHEN revenue > 0 THEN revenue END")
_OUT = sql_money_sum("CASE WHEN revenue < 0 THEN -revenue END")

NET_REVENUE_MONTHLY_SQL = SILVER_CTES + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  {sql_round(f'coalesce({_IN}, 0.0)', 2)} AS collected,
  {sql_round(f'coalesce({_OUT}, 0.0)', 2)} AS refunded,
  {sql_round(f'coalesce({_IN}, 0.0) - coalesce({_OUT}, 0.0)', 2)} AS net_revenue,
  CAST(count(*) FILTER (WHERE is_failed) AS BIGINT) AS failed_attempts
FROM silver_transactions GROUP BY 1"""

DUNNING_FUNNEL_SQL = SILVER_CTES + f"""
, f AS (
  SELECT f.transaction_date, f.amount,
    EXISTS (SELECT 1 FROM silver_transactions r
            WHERE r.subscriber_id = f.subscriber_id AND r.is_retry
              AND r.transaction_date BETWEEN f.transaction_date + 1 AND f.transaction_date + {RECOVERY_WINDOW_DAYS}) AS retried,
    EXISTS (SELECT 1 FROM silver_transactions r
            WHERE r.subscriber_id = f.subscriber_id AND r.is_retry AND r.is_failed = false AND r.revenue > 0
              AND r.transaction_date BETWEEN f.transaction_date + 1 AND f.transaction_date + {RECOVERY_WINDOW_DAYS}) AS recovered
  FROM silver_transactions f
  WHERE f.is_failed AND NOT coalesce(f.is_retry, false) AND f.transaction_date IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS failed_first_attempts,
  CAST(count(*) FILTER (WHERE retried) AS BIGINT) AS retried,
  CAST(count(*) FILTER (WHERE recovered) AS BIGINT) AS recovered,
  coalesce({sql_money_sum('CASE WHEN NOT recovered THEN amount END')}, 0.0) AS written_off_amount
FROM f GROUP BY 1"""
