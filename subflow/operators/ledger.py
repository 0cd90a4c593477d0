"""The payment ledger, one settled row per transaction, and what rests on it:
the queue of failed charges to try again and revenue spread over the days it
pays for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.functions import month_start, parse_date, parse_number
from subflow.functions.sql import sql_date, sql_number
from subflow.operators.joins import join_null_safe, small_side
from subflow.operators.rules import lifecycle
from subflow.operators.silver import SILVER_CTES

VALUES = ["subscriber_id", "partner_id", "transaction_date", "amount", "status", "payment_method", "plan_type", "is_retry"]

# Dates that the silver rule leaves out: DD/MM/YYYY and YYYYMMDD.
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})"
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})"

FIRST_DELAY_DAYS = 3
LONGEST_DELAY_DAYS = 48
OTHER_PLAN_DAYS = 365


def repair_date(c: str) -> Column:
    day_first = F.regexp_replace(F.trim(c), DAY_FIRST, "$3-$2-$1")
    return parse_date(F.regexp_replace(day_first, COMPACT, "$1-$2-$3"))


def repair_amount(c: str) -> Column:
    """A number that may follow ``EUR`` and have a decimal comma."""
    return parse_number(F.translate(F.regexp_replace(F.trim(c), "^EUR", ""), ",", "."))


def _category(c: str) -> Column:
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def repaired_payments(raw: DataFrame) -> DataFrame:
    """Typed payment rows, with values in other forms than the exchange format's
    read too; one row out per row in."""
    retry = F.lower(F.trim("is_retry"))
    return raw.select(
        "transaction_id", "subscriber_id", "partner_id",
        repair_date("transaction_date").alias("transaction_date"),
        repair_amount("amount").alias("amount"),
        *[_category(c).alias(c) for c in ("status", "payment_method", "plan_type")],
        F.when(retry.isin("true", "1", "yes"), True).when(retry.isin("false", "0", "no"), False).alias("is_retry"),
    )


def payment_ledger(raw: DataFrame) -> DataFrame:
    """One row per transaction, with the ``issue`` that keeps it from being settled.

    Rows with an outcome replace pending ones, and those replace rows without a
    status.  If the rows left disagree, the issue is ``conflict`` and the values
    are NULL; else it names the first of date, amount and status that is missing.

    Rows agree if the least and the greatest are equal, so a transaction that is
    exported often costs two rows per task in the shuffle.
    """
    rank = F.when(F.col("status").isNull(), 0).when(F.col("status") == "pending", 1).otherwise(2)
    values = F.struct(*VALUES).alias("values")
    ends = repaired_payments(raw).groupBy("transaction_id").agg(
        F.max(F.struct(rank.alias("rank"), values)).alias("greatest"),
        F.min(F.struct((-rank).alias("rank"), values)).alias("least"),
    )
    agree = F.col("greatest.values").eqNullSafe(F.col("least.values"))
    missing = F.when(F.col("transaction_date").isNull(), "date").when(F.col("amount").isNull(), "amount").when(F.col("status").isNull(), "status")
    return (
        ends.select("transaction_id", agree.alias("_agree"), F.when(agree, F.col("greatest.values")).alias("_values"))
        .select("transaction_id", "_agree", "_values.*")
        .select("transaction_id", *VALUES, F.when(~F.col("_agree"), "conflict").otherwise(missing).alias("issue"))
    )


def settled(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("issue").isNull())


def quarantined(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """The raw rows of every transaction with an issue, and that issue."""
    issues = ledger.where(F.col("issue").isNotNull()).select("transaction_id", "issue")
    return join_null_safe(raw, issues, ["transaction_id"])


def payment_retry_queue(ledger: DataFrame, current: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Active subscribers with failed charges since their last payment, and the
    day of the next attempt: the delay doubles with each failure."""
    paid = (F.col("status") == "success") & (F.col("amount") > 0)
    last_paid = F.max(F.when(paid, F.col("transaction_date"))).over(Window.partitionBy("subscriber_id"))
    outcomes = settled(ledger).where((F.col("transaction_date") < F.lit(as_of)) & F.col("status").isin("failed", "success"))
    failures = (
        outcomes.select("subscriber_id", "transaction_id", "transaction_date", "amount", "status", last_paid.alias("last_paid"))
        .where((F.col("status") == "failed") & (F.col("last_paid").isNull() | (F.col("transaction_date") > F.col("last_paid"))))
        .groupBy("subscriber_id")
        .agg(
            F.count(F.lit(1)).alias("failed_attempts"),
            F.min("transaction_date").alias("first_failed_on"),
            F.max("transaction_date").alias("last_failed_on"),
            F.max_by("amount", F.struct("transaction_date", "transaction_id")).alias("amount"),
        )
    )
    delay = F.least(F.lit(float(LONGEST_DELAY_DAYS)), FIRST_DELAY_DAYS * F.pow(F.lit(2.0), F.col("failed_attempts") - 1))
    active = current.where(lifecycle(F.col("is_converted"), F.col("churn_date")) == "active")
    return active.select("subscriber_id", "partner_id").join(failures, "subscriber_id").withColumn(
        "next_attempt_on", F.greatest(F.lit(as_of), F.date_add("last_failed_on", delay.cast("int")))
    )


def _earned_by(day: str) -> Column:
    """Whole cents earned by the end of a payment's ``day``-th day, half cents
    rounded away from zero."""
    return F.expr(f"if(cents < 0, -1L, 1L) * ((2 * abs(cents) * {day} + days) div (2 * days))")


def revenue_recognition_monthly(ledger: DataFrame, plans: DataFrame) -> DataFrame:
    """Collected, earned and deferred revenue per month and partner.

    A payment is earned evenly over the billing period of its plan.  Payments of
    one partner, day, period and amount are earned alike, so they are counted
    before they are laid out over months.  Amounts from 10^13 euros up are left out.
    """
    periods = small_side(plans.select(F.col("plan_type").alias("_plan"), "billing_days"))
    cents = F.round(F.col("amount") * 100).try_cast("decimal(15,0)").cast("bigint")
    payments = (
        settled(ledger).where(F.col("status") != "failed")
        .join(periods, F.col("plan_type") == F.col("_plan"), "left")
        .groupBy("partner_id", "transaction_date", F.coalesce("billing_days", F.lit(OTHER_PLAN_DAYS)).alias("days"), cents.alias("cents"))
        .agg(F.count(F.lit(1)).alias("payments"))
        .where(F.col("cents").isNotNull())
    )
    first, last = month_start("transaction_date"), month_start(F.date_add("transaction_date", F.col("days") - 1))
    by_month = (
        payments.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
        .withColumn("before", F.greatest(F.lit(0), F.datediff("month", "transaction_date")))
        .withColumn("through", F.least("days", F.datediff(F.last_day("month"), "transaction_date") + 1))
        .groupBy("month", "partner_id")
        .agg(
            F.sum(F.when(F.col("month") == first, F.col("cents") * F.col("payments")).otherwise(0)).alias("collected"),
            F.sum((_earned_by("through") - _earned_by("before")) * F.col("payments")).alias("earned"),
        )
    )
    # A partner has one row a month here, so its running total stays small.
    so_far = Window.partitionBy("partner_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    owed = F.sum(F.col("collected") - F.col("earned")).over(so_far)
    return by_month.select(
        "month", "partner_id", (F.col("collected") / 100.0).alias("collected"), (F.col("earned") / 100.0).alias("earned"),
        (owed / 100.0).alias("deferred"),
    )


# --- The same results as DuckDB SQL over the raw views.

_DATE_SQL = (
    f"regexp_replace(regexp_replace(trim(transaction_date), '{DAY_FIRST}', '\\3-\\2-\\1'), '{COMPACT}', '\\1-\\2-\\3')"
)
_AMOUNT_SQL = "replace(regexp_replace(trim(amount), '^EUR', ''), ',', '.')"

LEDGER_CTES = SILVER_CTES + f"""
, repaired AS (
  SELECT DISTINCT transaction_id, subscriber_id, partner_id, {sql_date(_DATE_SQL)} AS transaction_date,
    {sql_number(_AMOUNT_SQL)} AS amount, nullif(lower(trim(status)), '') AS status,
    nullif(lower(trim(payment_method)), '') AS payment_method, nullif(lower(trim(plan_type)), '') AS plan_type,
    CASE WHEN lower(trim(is_retry)) IN ('true', '1', 'yes') THEN true
         WHEN lower(trim(is_retry)) IN ('false', '0', 'no') THEN false END AS is_retry
  FROM transactions_raw)
, final_rows AS (
  SELECT * FROM repaired r
  WHERE NOT EXISTS (SELECT 1 FROM repaired o WHERE o.transaction_id = r.transaction_id AND (
    (coalesce(r.status, 'pending') = 'pending' AND o.status <> 'pending') OR (r.status IS NULL AND o.status IS NOT NULL))))
, counted AS (
  SELECT transaction_id, count(*) AS versions FROM final_rows GROUP BY 1)
, ledger AS (
  SELECT f.transaction_id, subscriber_id, partner_id, transaction_date, amount, status, payment_method, plan_type, is_retry,
    CASE WHEN transaction_date IS NULL THEN 'date' WHEN amount IS NULL THEN 'amount' WHEN status IS NULL THEN 'status' END AS issue
  FROM final_rows f JOIN counted c ON f.transaction_id = c.transaction_id AND c.versions = 1
  UNION ALL
  SELECT transaction_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'conflict' FROM counted WHERE versions > 1)"""

PAYMENT_LEDGER_SQL = LEDGER_CTES + "\nSELECT * FROM ledger"

PAYMENT_RETRY_QUEUE_SQL = LEDGER_CTES + f"""
, dated AS (SELECT * FROM ledger WHERE issue IS NULL AND transaction_date < DATE '{AS_OF.isoformat()}')
, open AS (
  SELECT * FROM dated f WHERE status = 'failed' AND NOT EXISTS (
    SELECT 1 FROM dated p WHERE p.subscriber_id = f.subscriber_id AND p.status = 'success' AND p.amount > 0
      AND p.transaction_date >= f.transaction_date))
SELECT s.subscriber_id, s.partner_id, count(*) AS failed_attempts, min(transaction_date) AS first_failed_on,
  max(transaction_date) AS last_failed_on, arg_max(amount, (transaction_date, transaction_id)) AS amount,
  greatest(DATE '{AS_OF.isoformat()}', max(transaction_date)
    + CASE count(*) WHEN 1 THEN 3 WHEN 2 THEN 6 WHEN 3 THEN 12 WHEN 4 THEN 24 ELSE 48 END) AS next_attempt_on
FROM open JOIN current_subscribers s USING (subscriber_id)
WHERE s.is_converted AND s.churn_date IS NULL GROUP BY 1, 2"""

REVENUE_RECOGNITION_MONTHLY_SQL = LEDGER_CTES + """
, charges AS (
  SELECT partner_id, transaction_date, round(amount * 100) AS cents, coalesce(billing_days, 365) AS days
  FROM ledger LEFT JOIN plan_catalog USING (plan_type) WHERE issue IS NULL AND status <> 'failed')
, daily AS (
  SELECT *, unnest(generate_series(1, days)) AS k FROM charges)
, monthly AS (
  SELECT CAST(date_trunc('month', transaction_date + CAST(k - 1 AS INTEGER)) AS DATE) AS month, partner_id,
    sum(CASE WHEN k = 1 THEN cents ELSE 0 END) AS collected,
    sum(round(cents * k / days) - round(cents * (k - 1) / days)) AS earned
  FROM daily GROUP BY 1, 2)
SELECT month, partner_id, collected / 100 AS collected, earned / 100 AS earned,
  sum(collected - earned) OVER (PARTITION BY partner_id ORDER BY month) / 100 AS deferred
FROM monthly"""
