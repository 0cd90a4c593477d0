"""Business rules applied to subscriber and payment rows: catalog lookup,
lifecycle, rule-based churn risk, expected billing dates and retries.

All are row-local expressions (plus a broadcast lookup of a checked,
fixed-size catalog), so none of them shuffles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.functions import money_sum, parse_number, round_half_away
from subflow.functions.sql import sql_money_sum, sql_number, sql_round
from subflow.operators.combine import side_by_side
from subflow.operators.joins import small_side
from subflow.operators.silver import SILVER_CTES

# Monthly churn hazard of each plan before channel and country factors.
PLAN_HAZARD = {"monthly": 0.08, "quarterly": 0.04, "annual": 0.015}
# Hazard multiplier per acquisition channel; any other channel is 1.0.
CHANNEL_FACTOR = {"paid_social": 1.4, "email_campaign": 0.8, "referral": 0.7}
# Hazard multiplier outside the home market.
HOME_COUNTRY = "FR"
ABROAD_FACTOR = 1.1
RISK_CAP = 0.85
# Days between expected charges; any other plan is billed yearly.
PLAN_INTERVAL_DAYS = {"monthly": 30, "quarterly": 90, "semiannual": 182}
OTHER_INTERVAL_DAYS = 365
RETRY_DELAY_DAYS = 3


def _lookup(col: Column, table: dict, default=None) -> Column:
    expr = None
    for key, value in table.items():
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def enrich_catalog(subs: DataFrame, partners: DataFrame, plans: DataFrame) -> DataFrame:
    """Canonical partner name and plan price and billing period.

    Leads get no plan, a 0.0 price and no billing period; converted rows
    take the catalog price of their exact plan text (NULL if unlisted).
    """
    names = small_side(
        partners.select("partner_id", F.col("partner_name").alias("catalog_partner_name"))
    )
    prices = small_side(
        plans.select(
            F.col("plan_type").alias("_plan"),
            F.col("list_price").cast("double").alias("_price"),
            F.col("billing_days").cast("int").alias("_days"),
        )
    )
    converted = F.col("is_converted")
    return (
        subs.join(names, "partner_id", "left")
        .join(prices, F.col("plan_type") == F.col("_plan"), "left")
        .select(
            "subscriber_id", "partner_id", "catalog_partner_name",
            F.when(converted, F.col("plan_type")).alias("plan_type"),
            F.when(converted, F.col("_price")).otherwise(F.lit(0.0)).alias("plan_price"),
            F.when(converted, F.col("_days")).alias("billing_days"),
        )
    )


def lifecycle(subs_is_converted: Column, churn_date: Column) -> Column:
    """lead if never converted, churned if converted with a churn date,
    else active; the raw status text is not used."""
    return (
        F.when(~subs_is_converted, "lead")
        .when(churn_date.isNotNull(), "churned")
        .otherwise("active")
    )


def lifecycle_status(subs: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Lifecycle and contact window (acquisition to churn or ``as_of``)."""
    end = F.coalesce(F.col("churn_date"), F.lit(as_of))
    start = F.col("acquisition_date")
    return subs.select(
        "subscriber_id",
        lifecycle(F.col("is_converted"), F.col("churn_date")).alias("lifecycle"),
        start.alias("window_start"),
        end.alias("window_end"),
        (start < end).alias("has_window"),
    )


def monthly_hazard(plan: Column, channel: Column, country: Column) -> Column:
    base = _lookup(plan, PLAN_HAZARD)
    ch = _lookup(channel, CHANNEL_FACTOR, 1.0)
    co = F.when(country == HOME_COUNTRY, F.lit(1.0)).otherwise(F.lit(ABROAD_FACTOR))
    return base * ch * co


def tenure_months(as_of: date = AS_OF) -> Column:
    """Fractional months from acquisition to ``as_of``, at least 1."""
    days = F.datediff(F.lit(as_of), F.col("acquisition_date"))
    return F.when(days.isNotNull(), F.greatest(F.lit(1.0), days / F.lit(30.0)))


def risk_expr(as_of: date = AS_OF, cap: float = RISK_CAP) -> Column:
    """1 - (1 - h)^months, capped at ``cap`` and rounded to 6 decimals; NULL
    without a hazard or tenure."""
    h = monthly_hazard(F.col("plan_type"), F.col("acquisition_channel"), F.col("country"))
    risk = F.lit(1.0) - F.pow(F.lit(1.0) - h, tenure_months(as_of))
    return round_half_away(F.when(risk.isNotNull(), F.least(risk, F.lit(cap))), 6)


def churn_risk(subs: DataFrame, as_of: date = AS_OF, cap: float = RISK_CAP) -> DataFrame:
    """Cumulative churn risk of converted rows from plan, channel, country
    and tenure."""
    h = monthly_hazard(F.col("plan_type"), F.col("acquisition_channel"), F.col("country"))
    return subs.where(F.col("is_converted")).select(
        "subscriber_id",
        h.alias("monthly_hazard"),
        tenure_months(as_of).alias("months"),
        risk_expr(as_of, cap).alias("churn_risk"),
    )


def billing_interval(plan: Column) -> Column:
    return _lookup(plan, PLAN_INTERVAL_DAYS, OTHER_INTERVAL_DAYS)


def billing_schedule(subs: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Expected charge dates every fixed number of days from conversion to
    churn or ``as_of``, both inclusive.

    Each row expands on its own (``explode`` of a bounded integer range),
    so the work is spread with the input partitions and never shuffled.
    """
    start = F.col("conversion_date")
    end = F.coalesce(F.col("churn_date"), F.lit(as_of))
    step = billing_interval(F.col("plan_type"))
    charges = F.floor(F.datediff(end, start) / step).cast("int")
    return (
        subs.where(F.col("is_converted") & start.isNotNull() & (start <= end))
        .select(
            "subscriber_id", "partner_id", "plan_type", "monthly_amount",
            start.alias("_start"), step.alias("_step"),
            F.explode(F.sequence(F.lit(0), charges)).alias("_k"),
        )
        .select(
            "subscriber_id", "partner_id", "plan_type",
            F.date_add("_start", F.col("_k") * F.col("_step")).alias("charge_date"),
            F.col("monthly_amount").alias("amount"),
        )
    )


def retry_schedule(tx: DataFrame, delay_days: int = RETRY_DELAY_DAYS) -> DataFrame:
    """One planned retry ``delay_days`` after each failed first attempt."""
    first_failure = F.col("is_failed") & ~F.coalesce(F.col("is_retry"), F.lit(False))
    return tx.where(first_failure).select(
        F.col("transaction_id").alias("source_transaction_id"),
        "subscriber_id", "partner_id",
        F.date_add("transaction_date", delay_days).alias("transaction_date"),
        "amount", "payment_method", "plan_type",
        F.lit(True).alias("is_retry"),
    )


def status_profile(subs_raw: DataFrame, tx_raw: DataFrame) -> DataFrame:
    """Raw status counts, payment attempts and the amount of payments whose
    status is exactly 'success'."""
    status = F.col("status")
    known = status.isin("lead", "active", "churned")
    people = subs_raw.agg(
        F.count_if(status == "lead").alias("leads"),
        F.count_if(status == "active").alias("active"),
        F.count_if(status == "churned").alias("churned"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other_status"),
    )
    payments = tx_raw.agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        money_sum(F.when(status == "success", parse_number("amount"))).alias("success_amount"),
    )
    return side_by_side(people, payments)


# --- The same rules as DuckDB SQL over the raw views.

def _sql_case(col: str, table: dict, default=None) -> str:
    def lit(v):
        return f"CAST({v!r} AS DOUBLE)" if isinstance(v, float) else repr(v)

    whens = " ".join(f"WHEN {col} = '{k}' THEN {lit(v)}" for k, v in table.items())
    tail = f" ELSE {lit(default)}" if default is not None else ""
    return f"CASE {whens}{tail} END"


_AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"

ENRICH_CATALOG_SQL = SILVER_CTES + """
SELECT s.subscriber_id, s.partner_id, p.partner_name AS catalog_partner_name,
  CASE WHEN s.is_converted THEN s.plan_type END AS plan_type,
  CASE WHEN s.is_converted THEN CAST(c.list_price AS DOUBLE) ELSE 0.0 END AS plan_price,
  CASE WHEN s.is_converted THEN CAST(c.billing_days AS INTEGER) END AS billing_days
FROM silver_subscribers s
LEFT JOIN partners p ON s.partner_id = p.partner_id
LEFT JOIN plan_catalog c ON s.plan_type = c.plan_type"""

LIFECYCLE_STATUS_SQL = SILVER_CTES + f"""
SELECT subscriber_id,
  CASE WHEN NOT is_converted THEN 'lead' WHEN churn_date IS NOT NULL THEN 'churned' ELSE 'active' END AS lifecycle,
  acquisition_date AS window_start, coalesce(churn_date, {_AS_OF_SQL}) AS window_end,
  acquisition_date < coalesce(churn_date, {_AS_OF_SQL}) AS has_window
FROM silver_subscribers"""

_HAZARD_SQL = (
    f"({_sql_case('plan_type', PLAN_HAZARD)} * {_sql_case('acquisition_channel', CHANNEL_FACTOR, 1.0)}"
    f" * CASE WHEN country = '{HOME_COUNTRY}' THEN CAST(1.0 AS DOUBLE) ELSE CAST({ABROAD_FACTOR!r} AS DOUBLE) END)"
)
_MONTHS_SQL = (
    f"CASE WHEN acquisition_date IS NOT NULL THEN "
    f"greatest(CAST(1.0 AS DOUBLE), datediff('day', acquisition_date, {_AS_OF_SQL}) / CAST(30.0 AS DOUBLE)) END"
)

RISK_SQL = (
    f"CASE WHEN {_HAZARD_SQL} IS NOT NULL AND {_MONTHS_SQL} IS NOT NULL THEN "
    + sql_round(f"least(1.0 - pow(1.0 - {_HAZARD_SQL}, {_MONTHS_SQL}), {RISK_CAP!r})", 6)
    + " END"
)

CHURN_RISK_SQL = SILVER_CTES + f"""
SELECT subscriber_id, {_HAZARD_SQL} AS monthly_hazard, CAST({_MONTHS_SQL} AS DOUBLE) AS months,
  {RISK_SQL} AS churn_risk
FROM silver_subscribers WHERE is_converted"""

INTERVAL_SQL = _sql_case("plan_type", PLAN_INTERVAL_DAYS, OTHER_INTERVAL_DAYS)

BILLING_SCHEDULE_CTE = f"""
, billing_rows AS (
  SELECT subscriber_id, partner_id, plan_type, monthly_amount, conversion_date,
    {INTERVAL_SQL} AS step, coalesce(churn_date, {_AS_OF_SQL}) AS end_date
  FROM silver_subscribers
  WHERE is_converted AND conversion_date IS NOT NULL
    AND conversion_date <= coalesce(churn_date, {_AS_OF_SQL}))
, billing_schedule AS (
  SELECT subscriber_id, partner_id, plan_type,
    CAST(conversion_date + CAST(k * step AS INTEGER) AS DATE) AS charge_date, monthly_amount AS amount
  FROM (SELECT *, unnest(generate_series(0, CAST(floor(datediff('day', conversion_date, end_date) / step) AS BIGINT))) AS k
        FROM billing_rows))"""

BILLING_SCHEDULE_SQL = SILVER_CTES + BILLING_SCHEDULE_CTE + "\nSELECT * FROM billing_schedule"

RETRY_SCHEDULE_SQL = SILVER_CTES + f"""
SELECT transaction_id AS source_transaction_id, subscriber_id, partner_id,
  CAST(transaction_date + {RETRY_DELAY_DAYS} AS DATE) AS transaction_date, amount, payment_method, plan_type,
  true AS is_retry
FROM silver_transactions WHERE is_failed AND NOT coalesce(is_retry, false)"""

STATUS_PROFILE_SQL = f"""
SELECT * FROM
 (SELECT CAST(count(*) FILTER (WHERE status = 'lead') AS BIGINT) AS leads,
    CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active,
    CAST(count(*) FILTER (WHERE status = 'churned') AS BIGINT) AS churned,
    CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('lead', 'active', 'churned')) AS BIGINT) AS other_status
  FROM subscribers_raw) a,
 (SELECT CAST(count(*) AS BIGINT) AS payment_attempts,
    {sql_money_sum(f"CASE WHEN status = 'success' THEN {sql_number('amount')} END")} AS success_amount
  FROM transactions_raw) b"""
