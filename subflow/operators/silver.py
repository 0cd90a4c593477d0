"""Silver layer: typed copies of the raw exports, one row out per row in.

Each cleaner is a single ``select`` over the raw text, so it runs as one
narrow, shuffle-free stage next to the scan.  Raw identifiers and categories
pass through unchanged; dates, amounts and flags follow the lenient rules of
``subflow.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.functions import parse_date, parse_flag, parse_number
from subflow.defaults import RUN_STAMP
from subflow.functions.sql import sql_date, sql_flag, sql_number

SUBSCRIBER_COLUMNS = [
    "subscriber_id", "partner_id", "partner_name", "acquisition_channel",
    "acquisition_date", "conversion_date", "churn_date", "plan_type",
    "monthly_amount", "status", "churn_reason", "country", "segment",
    "is_converted",
]
EMAIL_COLUMNS = [
    "event_id", "subscriber_id", "partner_id", "sent_date", "email_type",
    "opened", "clicked", "unsubscribed", "engagement_score",
]
TRANSACTION_COLUMNS = [
    "transaction_id", "subscriber_id", "partner_id", "transaction_date",
    "amount", "status", "payment_method", "plan_type", "is_retry",
    "is_failed", "revenue",
]

# Columns each raw export must carry for its silver table to be built.
REQUIRED_RAW_COLUMNS = {
    "subscribers_raw": [
        "subscriber_id", "partner_id", "partner_name", "acquisition_channel",
        "acquisition_date", "conversion_date", "plan_type", "monthly_amount",
        "status", "churn_date", "churn_reason", "country",
    ],
    "email_events_raw": [
        "event_id", "subscriber_id", "partner_id", "sent_date", "email_type",
        "opened", "clicked", "unsubscribed",
    ],
    "transactions_raw": [
        "transaction_id", "subscriber_id", "partner_id", "transaction_date",
        "amount", "status", "payment_method", "plan_type", "is_retry",
    ],
}

PREMIUM_FROM = 30.0
STANDARD_FROM = 15.0


def _stamp(ingested_at: str | None):
    return [F.lit(ingested_at).cast("string").alias("_ingested_at")] if ingested_at is not None else []


def value_segment(amount, premium: float = PREMIUM_FROM, standard: float = STANDARD_FROM):
    """premium from ``premium`` up, standard from ``standard`` up, else basic
    (a NULL amount is basic)."""
    return (
        F.when(amount >= F.lit(premium), "premium")
        .when(amount >= F.lit(standard), "standard")
        .otherwise("basic")
    )


def clean_subscribers(
    raw: DataFrame,
    ingested_at: str | None = None,
    premium: float = PREMIUM_FROM,
    standard: float = STANDARD_FROM,
    extra: list | None = None,
) -> DataFrame:
    """Typed subscriber rows with value segment and conversion flag.

    ``is_converted`` looks at the raw conversion text, so an unparseable
    conversion date still marks a conversion.  Extra raw columns (such as
    ``updated_at``) are dropped.
    """
    amount = parse_number("monthly_amount")
    raw_conv = F.col("conversion_date")
    return raw.select(
        "subscriber_id", "partner_id", "partner_name", "acquisition_channel",
        parse_date("acquisition_date").alias("acquisition_date"),
        parse_date("conversion_date").alias("conversion_date"),
        parse_date("churn_date").alias("churn_date"),
        "plan_type",
        amount.alias("monthly_amount"),
        "status", "churn_reason", "country",
        value_segment(amount, premium, standard).alias("segment"),
        (raw_conv.isNotNull() & (raw_conv != F.lit(""))).alias("is_converted"),
        *_stamp(ingested_at),
        *(extra or []),
    )


def clean_email_events(raw: DataFrame, ingested_at: str | None = None) -> DataFrame:
    """Typed e-mail sends with flags and an engagement score of 2 for a
    click, 1 for an open, else 0 (never NULL)."""
    opened = parse_flag("opened")
    clicked = parse_flag("clicked")
    score = F.when(clicked, 2).when(opened, 1).otherwise(0).cast("int")
    return raw.select(
        "event_id", "subscriber_id", "partner_id",
        parse_date("sent_date").alias("sent_date"),
        "email_type",
        opened.alias("opened"),
        clicked.alias("clicked"),
        parse_flag("unsubscribed").alias("unsubscribed"),
        score.alias("engagement_score"),
        *_stamp(ingested_at),
    )


def clean_transactions(raw: DataFrame, ingested_at: str | None = None, extra: list | None = None) -> DataFrame:
    """Typed payment attempts.  ``revenue`` is 0.0 for a failed attempt and
    the amount otherwise, so pending, refunded and NULL-status rows keep it."""
    amount = parse_number("amount")
    failed = F.lower(F.col("status")) == F.lit("failed")
    return raw.select(
        "transaction_id", "subscriber_id", "partner_id",
        parse_date("transaction_date").alias("transaction_date"),
        amount.alias("amount"),
        "status", "payment_method", "plan_type",
        parse_flag("is_retry").alias("is_retry"),
        failed.alias("is_failed"),
        F.when(failed, F.lit(0.0)).otherwise(amount).alias("revenue"),
        *_stamp(ingested_at),
        *(extra or []),
    )


# --- The same rules as DuckDB SQL over the raw views, used as test oracles.

_AMOUNT_SQL = sql_number("monthly_amount")
SUBSCRIBER_SELECT_SQL = f"""subscriber_id, partner_id, partner_name, acquisition_channel,
    {sql_date('acquisition_date')} AS acquisition_date,
    {sql_date('conversion_date')} AS conversion_date,
    {sql_date('churn_date')} AS churn_date,
    plan_type, {_AMOUNT_SQL} AS monthly_amount, status, churn_reason, country,
    CASE WHEN {_AMOUNT_SQL} >= 30 THEN 'premium' WHEN {_AMOUNT_SQL} >= 15 THEN 'standard' ELSE 'basic' END AS segment,
    (conversion_date IS NOT NULL AND conversion_date <> '') AS is_converted"""

def silver_sql_ctes(ingested_at: str | None = None) -> str:
    """``WITH`` clause defining silver_subscribers, silver_email_events and
    silver_transactions over the raw views."""
    stamp = f", '{ingested_at}' AS _ingested_at" if ingested_at is not None else ""
    return f"""WITH silver_subscribers AS (
  SELECT {SUBSCRIBER_SELECT_SQL}{stamp}
  FROM subscribers_raw
), subscriber_states AS (
  SELECT {SUBSCRIBER_SELECT_SQL}, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM subscribers_raw
), current_subscribers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY updated_at DESC) AS _rn
    FROM subscriber_states) WHERE _rn = 1
), silver_email_events AS (
  SELECT event_id, subscriber_id, partner_id, {sql_date('sent_date')} AS sent_date, email_type,
    {sql_flag('opened')} AS opened, {sql_flag('clicked')} AS clicked,
    {sql_flag('unsubscribed')} AS unsubscribed,
    CAST(CASE WHEN {sql_flag('clicked')} THEN 2 WHEN {sql_flag('opened')} THEN 1 ELSE 0 END AS INTEGER) AS engagement_score{stamp}
  FROM email_events_raw
), silver_transactions AS (
  SELECT transaction_id, subscriber_id, partner_id, {sql_date('transaction_date')} AS transaction_date,
    {sql_number('amount')} AS amount, status, payment_method, plan_type,
    {sql_flag('is_retry')} AS is_retry, (lower(status) = 'failed') AS is_failed,
    CASE WHEN lower(status) = 'failed' THEN 0.0 ELSE {sql_number('amount')} END AS revenue{stamp}
  FROM transactions_raw
)"""


SILVER_CTES = silver_sql_ctes(RUN_STAMP)

SILVER_SUBSCRIBERS_SQL = SILVER_CTES + "\nSELECT * FROM silver_subscribers"
SILVER_EMAIL_EVENTS_SQL = SILVER_CTES + "\nSELECT * FROM silver_email_events"
SILVER_TRANSACTIONS_SQL = SILVER_CTES + "\nSELECT * FROM silver_transactions"
