"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
raw exports (``subscribers_raw*``, ``email_events_raw*`` and
``transactions_raw*`` Parquet files, one per delivery or a single one, and
``partners`` and ``plan_catalog``) and returns a DataFrame.

Jobs that publish a table write it under their own folder of
``subflow.session.output_root`` and return what was written, read back
from storage.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from subflow.defaults import AS_OF, RUN_STAMP, WARNING_DAY
from subflow.operators import approx, current, engagement, gold, history, kpis, ledger, lifecycle, models, partners, payments, quality, recurring, rules, silver, warning
from subflow.plans import incremental, purge, refresh
from subflow.session import output_root, qualified_path
from subflow.sources import Run, read_catalog, read_raw, read_table, write_table
from subflow.sources.tables import exports_state, read_text_columns
from subflow.streaming import feeds

# Raise it when gold tables change their meaning: reports then build them anew.
GOLD_LAYOUT = 2


class Inputs:
    """Lazy raw, catalog and silver frames of one input folder."""

    def __init__(self, spark: SparkSession, folder: str, ingested_at: str = RUN_STAMP):
        self.spark = spark
        self.folder = folder
        self.ingested_at = ingested_at

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def needed(self, name: str) -> DataFrame:
        """A raw export for silver; MissingColumns if it lacks some."""
        raw = self.raw(name)
        quality.require_columns(raw, name)
        return raw

    def catalog(self, name: str) -> DataFrame:
        return read_catalog(self.spark, self.folder, name)

    @property
    def subscribers(self) -> DataFrame:
        return silver.clean_subscribers(self.needed("subscribers_raw"), self.ingested_at)

    @property
    def emails(self) -> DataFrame:
        return silver.clean_email_events(self.needed("email_events_raw"), self.ingested_at)

    @property
    def current(self) -> DataFrame:
        """Latest exported state of each subscriber."""
        return current.current_subscribers(self.needed("subscribers_raw"))

    @property
    def transactions(self) -> DataFrame:
        return silver.clean_transactions(self.needed("transactions_raw"), self.ingested_at)


def job_root(spark: SparkSession, folder: str, job: str) -> str:
    """Each job publishes under its own folder, so two jobs running at the
    same time never write to the same table."""
    return f"{output_root(spark, folder)}/{job}"


def _publish(spark: SparkSession, folder: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the ``<layer>_<name>`` table of this input and return
    it read back."""
    return refresh.published(df, _table_path(spark, folder, layer, name))


def _table_path(spark: SparkSession, folder: str, layer: str, name: str) -> str:
    """Where a table of this input is published.  Gold tables belong to one
    state of the raw exports, so that reports never read an outdated one."""
    root = job_root(spark, folder, f"{layer}_{name}")
    return refresh.layer_path(f"{root}/{GOLD_LAYOUT}-{exports_state(spark, folder)}" if layer == "gold" else root, layer, name)


def _gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A gold table as last published for the raw exports as they are now; it
    is built first where there is none."""
    published = read_table(spark, _table_path(spark, folder, "gold", name))
    build = {
        "mrr_monthly": mrr_monthly,
        "churn_by_segment": churn_by_segment,
        "ltv_by_channel": ltv_by_channel,
        "email_churn_correlation": email_churn_correlation,
    }[name]
    return build(spark, folder) if published is None else published


# --- silver ---------------------------------------------------------------

def silver_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed subscriber rows, written as the silver subscribers table."""
    return _publish(spark, folder, "silver", "subscribers", Inputs(spark, folder).subscribers)


def silver_email_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed e-mail sends, written as the silver e-mail table."""
    return _publish(spark, folder, "silver", "email_events", Inputs(spark, folder).emails)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment attempts, written as the silver transactions table."""
    return _publish(spark, folder, "silver", "transactions", Inputs(spark, folder).transactions)


# --- gold -----------------------------------------------------------------

def mrr_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cash collected per partner, written as gold_mrr_monthly."""
    src = Inputs(spark, folder)
    return _publish(spark, folder, "gold", "mrr_monthly", gold.mrr_monthly(src.transactions, src.subscribers))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn by value segment and plan, written as gold_churn_by_segment."""
    src = Inputs(spark, folder)
    return _publish(spark, folder, "gold", "churn_by_segment", gold.churn_by_segment(src.subscribers))


def subscriber_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime revenue per payer."""
    return gold.subscriber_ltv(Inputs(spark, folder).transactions)


def ltv_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value by acquisition channel, written as gold_ltv_by_channel."""
    src = Inputs(spark, folder)
    df = gold.ltv_by_channel(src.subscribers, gold.subscriber_ltv(src.transactions))
    return _publish(spark, folder, "gold", "ltv_by_channel", df)


def email_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-recipient e-mail engagement over all history."""
    return gold.email_stats(Inputs(spark, folder).emails)


def _stored_email_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-recipient statistics as a table, for jobs that read them several times."""
    return _publish(spark, folder, "work", "email_stats", email_stats(spark, folder))


def engagement_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Converted subscribers with e-mail in four equal-count open-rate buckets."""
    return gold.engagement_quartiles(Inputs(spark, folder).subscribers, _stored_email_stats(spark, folder))


def email_churn_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Churn and engagement per open-rate quartile, written as
    gold_email_churn_correlation."""
    quartiles = engagement_quartiles(spark, folder)
    return _publish(
        spark, folder, "gold", "email_churn_correlation", gold.email_churn_correlation(quartiles)
    )


# --- KPIs -----------------------------------------------------------------

def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber rows per value segment."""
    return kpis.segment_distribution(Inputs(spark, folder).subscribers)


def avg_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean engagement score of all e-mails."""
    return kpis.avg_engagement(Inputs(spark, folder).emails)


def payment_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Failed share of all payment attempts."""
    return kpis.payment_failure_rate(Inputs(spark, folder).transactions)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total cash collected, from the monthly revenue table."""
    return kpis.total_revenue(_gold(spark, folder, "mrr_monthly"))


def latest_month_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Newest month and its revenue."""
    return kpis.latest_month_mrr(_gold(spark, folder, "mrr_monthly"))


def global_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn of the whole converted base."""
    return kpis.global_churn(_gold(spark, folder, "churn_by_segment"))


def best_ltv_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel with the highest mean lifetime value."""
    return kpis.best_ltv_channel(_gold(spark, folder, "ltv_by_channel"))


def engagement_churn_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Churn gap between the lowest and highest open-rate quartiles."""
    return kpis.engagement_churn_gap(_gold(spark, folder, "email_churn_correlation"))


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The three partner names with the most collected revenue."""
    return kpis.top_partners(_gold(spark, folder, "mrr_monthly"), 3)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row KPI report from gold tables that this run writes and reads back."""
    src = Inputs(spark, folder)
    root = job_root(spark, folder, "executive_summary")
    run = Run(spark, root)
    refresh.write_gold(run, src.subscribers, src.emails, src.transactions)
    run.publish()
    return refresh.stored_summary(spark, root)


# --- rules ----------------------------------------------------------------

def enrich_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog partner name, plan price and billing period per subscriber row."""
    src = Inputs(spark, folder)
    return rules.enrich_catalog(src.subscribers, src.catalog("partners"), src.catalog("plan_catalog"))


def lifecycle_status(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle and contact window per subscriber row."""
    return rules.lifecycle_status(Inputs(spark, folder).subscribers, AS_OF)


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based churn risk of converted subscribers."""
    return rules.churn_risk(Inputs(spark, folder).subscribers, AS_OF)


def billing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Expected charge dates of converted subscribers."""
    return rules.billing_schedule(Inputs(spark, folder).subscribers, AS_OF)


def retry_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Planned retries of failed first attempts."""
    return rules.retry_schedule(Inputs(spark, folder).transactions)


def status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status counts, attempts and strictly successful amount."""
    src = Inputs(spark, folder)
    return rules.status_profile(src.raw("subscribers_raw"), src.raw("transactions_raw"))


# --- current subscriber state and base analytics ---------------------------

def subscriber_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state subscriber table keyed by subscriber_id.

    The exports are merged into the table already published for this input
    (if any), so replaying the same exports leaves it unchanged.
    """
    src = Inputs(spark, folder)
    path = refresh.layer_path(job_root(spark, folder, "subscriber_upsert"), "silver", "current_subscribers")
    incoming = current.subscriber_states(src.needed("subscribers_raw"))
    existing = read_table(spark, path)
    merged = current.latest_state(incoming) if existing is None else current.merge_states(existing, incoming)
    return refresh.published(merged, path)


def subscriber_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each subscriber with its validity period.

    The exports are merged into the states already kept for this input, so a
    late older state takes its place in the past.
    """
    src = Inputs(spark, folder)
    path = refresh.layer_path(job_root(spark, folder, "subscriber_history"), "silver", "subscriber_states")
    merged = history.merge_history(read_table(spark, path), current.subscriber_states(src.needed("subscribers_raw")))
    states = refresh.published(merged, path)
    return _publish(spark, folder, "silver", "subscriber_history", history.validity_periods(states))


def churn_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Churned subscribers per plan and stated reason."""
    return lifecycle.churn_reason_mix(Inputs(spark, folder).current)


def churn_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Churn of converted subscribers per country."""
    return lifecycle.churn_by_country(Inputs(spark, folder).current)


def conversion_lag_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Days from first contact to conversion per channel."""
    return lifecycle.conversion_lag_by_channel(Inputs(spark, folder).current)


def partner_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Base, churn, revenue, failed payments and e-mail opens per partner and
    month, written with a folder for each partner that holds only its own rows."""
    src = Inputs(spark, folder)
    report = partners.partner_monthly_report(src.current, src.subscribers, src.transactions, src.emails, src.catalog("partners"))
    path = refresh.layer_path(job_root(spark, folder, "partner_monthly_report"), "gold", "partner_monthly_report")
    return spark.read.parquet(write_table(report, path, folders="partner_id")).select(report.columns)


def active_base_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly conversions, churns and active base per partner."""
    return lifecycle.active_base_monthly(Inputs(spark, folder).current, AS_OF)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of monthly conversion cohorts."""
    return lifecycle.cohort_retention(Inputs(spark, folder).current, AS_OF)


def retention_curve_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier survival per plan at fixed tenures."""
    return lifecycle.retention_curve_by_plan(Inputs(spark, folder).current, AS_OF)


def ltv_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime revenue per conversion month."""
    src = Inputs(spark, folder)
    return lifecycle.ltv_by_cohort(src.current, gold.subscriber_ltv(src.transactions))


def engagement_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail engagement per lifecycle stage."""
    src = Inputs(spark, folder)
    return lifecycle.engagement_by_status(src.current, gold.email_stats(src.emails))


def revenue_at_risk_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Active base and risk-weighted revenue per partner."""
    return lifecycle.revenue_at_risk_by_partner(Inputs(spark, folder).current, AS_OF)


def channel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion, churn and lifetime value per acquisition channel."""
    src = Inputs(spark, folder)
    return lifecycle.channel_scorecard(src.current, gold.subscriber_ltv(src.transactions))


def partner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Base, churn, revenue, failures and opens per catalog partner."""
    src = Inputs(spark, folder)
    return lifecycle.partner_scorecard(src.catalog("partners"), src.current, src.transactions, src.emails)


# --- raw data checks ------------------------------------------------------

def _raws(src: Inputs) -> dict[str, DataFrame]:
    return {name: src.raw(name) for name in ("subscribers_raw", "email_events_raw", "transactions_raw")}


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unparseable and non-canonical values per raw column."""
    return quality.raw_quality_report(_raws(Inputs(spark, folder)))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, copied and conflicting keys per raw export."""
    return quality.duplicate_key_report(_raws(Inputs(spark, folder)))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows naming unknown subscribers or partners."""
    src = Inputs(spark, folder)
    return quality.orphan_references(_raws(src), src.catalog("partners"))


def partner_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Partner names that differ from the catalog."""
    src = Inputs(spark, folder)
    return quality.partner_name_conflicts(src.raw("subscribers_raw"), src.catalog("partners"))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expected, missing and extra columns of each raw export."""
    return quality.raw_schema_check(spark, _raws(Inputs(spark, folder)))


def payments_after_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Collected payments dated after the payer churned."""
    src = Inputs(spark, folder)
    return quality.payments_after_churn(src.transactions, src.subscribers)


# --- payments and e-mail ----------------------------------------------------

def failure_rate_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per payment method."""
    return payments.failure_rate_by_method(Inputs(spark, folder).transactions)


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Failed first attempts recovered by a retry within a week, per month."""
    return payments.retry_recovery(Inputs(spark, folder).transactions)


def missed_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Expected charges with no collected payment within the grace period."""
    src = Inputs(spark, folder)
    return payments.missed_charges(rules.billing_schedule(src.subscribers, AS_OF), src.transactions)


def billing_vs_collected_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Expected billing against collected cash per month."""
    src = Inputs(spark, folder)
    return payments.billing_vs_collected_monthly(
        rules.billing_schedule(src.subscribers, AS_OF),
        gold.mrr_monthly(src.transactions, src.subscribers),
    )


def dunning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Failed first attempts, retries, recoveries and written-off amount per month."""
    return payments.dunning_funnel(Inputs(spark, folder).transactions)


def mrr_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Cash collected and payers per month and plan."""
    return payments.mrr_by_plan(Inputs(spark, folder).transactions)


def net_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Collected, refunded and net revenue per month."""
    return payments.net_revenue_monthly(Inputs(spark, folder).transactions)


def payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One repaired row per transaction.  Settled ones are written as the silver
    payment ledger, the raw rows of all others to a quarantine table; both
    become visible together."""
    raw = Inputs(spark, folder).needed("transactions_raw")
    outcomes = _publish(spark, folder, "work", "payment_outcomes", ledger.payment_ledger(raw))
    run = Run(spark, job_root(spark, folder, "payment_ledger"))
    run.write("silver_payment_ledger", ledger.settled(outcomes).drop("issue"))
    run.write("silver_payment_quarantine", ledger.quarantined(raw, outcomes))
    run.publish()
    return outcomes


def payment_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Active subscribers with an unpaid failed charge and when to try again."""
    src = Inputs(spark, folder)
    return ledger.payment_retry_queue(ledger.payment_ledger(src.needed("transactions_raw")), src.current, AS_OF)


def revenue_recognition_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Collected, earned and deferred revenue per month and partner."""
    src = Inputs(spark, folder)
    return ledger.revenue_recognition_monthly(ledger.payment_ledger(src.needed("transactions_raw")), src.catalog("plan_catalog"))


def mrr_movement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """New, expansion, contraction and churned recurring revenue per month."""
    src = Inputs(spark, folder)
    changes = read_text_columns(spark, f"{folder.rstrip('/')}/plan_changes.parquet")
    return recurring.mrr_movement_monthly(src.current, changes, src.catalog("plan_catalog"), AS_OF)


def mrr_reconciliation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Reported monthly revenue split into double counts, unconfirmed and confirmed payments."""
    src = Inputs(spark, folder)
    return recurring.mrr_reconciliation_monthly(src.needed("transactions_raw"), src.subscribers)


def revenue_forecast_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Charges of the next twelve months, weighted by the chance of staying."""
    return recurring.revenue_forecast_monthly(Inputs(spark, folder).current, AS_OF)


def email_conversion_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and revenue per type of the last e-mail the lead engaged with."""
    src = Inputs(spark, folder)
    return engagement.email_conversion_attribution(src.current, src.emails, gold.subscriber_ltv(src.transactions))


def reengagement_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Active subscribers whose e-mail engagement has dropped."""
    src = Inputs(spark, folder)
    return engagement.reengagement_targets(src.current, src.emails, AS_OF)


def email_frequency_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement, unsubscribes and churn by how many e-mails came just before."""
    src = Inputs(spark, folder)
    return engagement.email_frequency_effect(src.emails, src.current, AS_OF)


def email_engagement_by_type_month(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail performance per month and type."""
    return engagement.email_engagement_by_type_month(Inputs(spark, folder).emails)


def unsubscribe_rate_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Unsubscribe pressure per sending partner."""
    return engagement.unsubscribe_rate_by_partner(Inputs(spark, folder).emails)


# --- approximate reports and models ---------------------------------------

def approx_ltv_quantiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lifetime-value quantiles per channel."""
    src = Inputs(spark, folder)
    return approx.approx_ltv_quantiles_by_channel(src.subscribers, gold.subscriber_ltv(src.transactions))


def approx_monthly_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct payers per month and partner."""
    return approx.approx_monthly_payers(Inputs(spark, folder).transactions)


def approx_open_rate_quartile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate open-rate quartile cut points."""
    src = Inputs(spark, folder)
    return approx.approx_open_rate_quartile_cuts(src.subscribers, gold.email_stats(src.emails))


def approx_heavy_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Inboxes with at least 1 % of all e-mails."""
    return approx.heavy_recipients(Inputs(spark, folder).raw("email_events_raw"))


def churn_hazard_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Poisson re-estimate of the plan, channel and country hazard factors."""
    return models.churn_hazard_calibration(Inputs(spark, folder).current, AS_OF)


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic churn score of converted subscribers with e-mail history."""
    src = Inputs(spark, folder)
    return models.churn_propensity_model(src.current, gold.email_stats(src.emails), AS_OF)


def churn_early_warning(spark: SparkSession, folder: str, as_of: date = WARNING_DAY) -> DataFrame:
    """Chance of each active subscriber to leave within 90 days of ``as_of``.  How
    well the period before was foretold is written as gold_churn_warning_quality."""
    src = Inputs(spark, folder)
    snapshots = _publish(spark, folder, "work", "churn_snapshots", warning.churn_snapshots(src.current, src.emails, src.transactions, as_of))
    _publish(spark, folder, "gold", "churn_warning_quality", warning.warning_quality(snapshots))
    return warning.churn_early_warning(snapshots)


# --- multi-table runs -----------------------------------------------------

def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three raw exports as bronze tables; rows per table."""
    src = Inputs(spark, folder)
    run = Run(spark, job_root(spark, folder, "bronze_ingest"))
    refresh.bronze_ingest(run, _raws(src), src.ingested_at)
    return run.publish().selectExpr("substr(table_name, 8) as table_name", "row_count")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all bronze, silver and gold tables; rows per written table."""
    src = Inputs(spark, folder)
    return refresh.full_refresh(spark, _raws(src), job_root(spark, folder, "full_refresh"), src.ingested_at)


def purge_stale_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables, then remove leads without a response for two years from
    this run and the earlier ones; rows and leads removed per table."""
    src, root = Inputs(spark, folder), job_root(spark, folder, "purge_stale_leads")
    refresh.full_refresh(spark, _raws(src), root, src.ingested_at)
    return purge.purge_stale_leads(spark, root, AS_OF)


def refresh_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables from the CSV exports in ``folder`` and report the KPIs."""
    return refresh.refresh_from_csv(spark, folder, job_root(spark, folder, "refresh_from_csv"), RUN_STAMP)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the ten tables a run writes, computed without writing."""
    src = Inputs(spark, folder)
    subs, emails, tx = src.subscribers, src.emails, src.transactions
    tables = {f"bronze_{short}": src.raw(raw) for raw, short in refresh.RAW_TABLES.items()}
    tables.update({"silver_subscribers": subs, "silver_email_events": emails, "silver_transactions": tx})
    tables.update({f"gold_{n}": df for n, df in refresh.gold_tables(subs, emails, tx).items()})
    return kpis.table_row_counts(tables)


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw tables as CSV folders; rows read back per table.  Each run
    exports to a new folder."""
    root = f"{job_root(spark, folder, 'export_raw_csv')}/{uuid.uuid4().hex}"
    return refresh.export_raw_csv(spark, _raws(Inputs(spark, folder)), root)


def export_silver_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed silver tables as CSV folders, flags as True and False;
    flags read back per table and column.  Each run exports to a new folder."""
    src = Inputs(spark, folder)
    tables = {"silver_subscribers": src.subscribers, "silver_email_events": src.emails, "silver_transactions": src.transactions}
    return refresh.export_silver_csv(tables, f"{job_root(spark, folder, 'export_silver_csv')}/{uuid.uuid4().hex}")


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries in ``folder`` as successive batches on top of
    earlier loads and return the monthly revenue over everything loaded.

    ``<table><key>.parquet`` of the three tables are one delivery, loaded in
    key order.  A table of a delivery that was loaded before is skipped, one
    that arrives later is loaded then.
    """
    root = f"{job_root(spark, folder, 'incremental')}/v{incremental.LAYOUT_VERSION}"
    tag = hashlib.sha1(qualified_path(spark, folder).encode()).hexdigest()[:16]
    for key in incremental.deliveries(spark, folder):
        raws = incremental.delivery_frames(spark, folder, key)
        incremental.apply_batch(spark, raws, root, f"export-{tag}{key}", datetime.now(UTC).isoformat())
    return incremental.gold_table(spark, root, "mrr_monthly")


# --- streaming ---------------------------------------------------------------

def _stream_root(spark: SparkSession, folder: str) -> str:
    return f"{job_root(spark, folder, 'streams')}/v{feeds.STATE_VERSION}"


def streaming_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw exports into bronze; rows landed per table."""
    return kpis.table_row_counts(feeds.bronze_ingest_stream(spark, folder, _stream_root(spark, folder)))


def streaming_mrr_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per partner maintained from streamed payments."""
    subs = Inputs(spark, folder).subscribers
    return feeds.mrr_monthly_stream(spark, folder, subs, _stream_root(spark, folder))


def streaming_email_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-recipient e-mail statistics maintained from streamed sends."""
    return feeds.email_stats_stream(spark, folder, _stream_root(spark, folder))


def streaming_daily_payment_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Daily payment attempts and failures maintained from streamed payments."""
    return feeds.daily_payment_failures_stream(spark, folder, _stream_root(spark, folder))


def streaming_email_engagement_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sends, opens and clicks per partner from streamed sends."""
    return feeds.email_engagement_daily_stream(spark, folder, _stream_root(spark, folder))


def streaming_subscriber_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state subscriber table maintained from streamed exports."""
    return feeds.subscriber_upsert_stream(spark, folder, _stream_root(spark, folder))


def streaming_dedup_email_events(spark: SparkSession, folder: str) -> DataFrame:
    """Silver e-mail rows with re-delivered events dropped."""
    return feeds.dedup_email_events_stream(spark, folder, _stream_root(spark, folder))
