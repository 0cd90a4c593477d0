"""Deletion of leads who never subscribed and no longer respond.

Each stored run gets new tables without their rows and a manifest in the place
of its own.  A stopped purge leaves every run as it was or purged, never between.
The newest run tells who is stale and comes last, so the next purge does the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.defaults import AS_OF
from subflow.operators.silver import SILVER_CTES
from subflow.plans.concurrency import run_all
from subflow.session import checkpoint_dir
from subflow.sources import Run, run_table
from subflow.sources.runs import manifest, runs

KEPT_MONTHS = 24
PURGED_TABLES = ["bronze_subscribers", "bronze_email_events", "silver_subscribers", "silver_email_events"]


def stale_leads(subs: DataFrame, emails: DataFrame, tx: DataFrame, as_of: date = AS_OF, months: int = KEPT_MONTHS) -> DataFrame:
    """Ids of leads acquired over ``months`` ago without a conversion, a payment
    row or an opened e-mail since.  Without any acquisition date a lead stays; an
    opened e-mail without a date counts as recent."""
    limit = F.add_months(F.lit(as_of), -months)
    leads = (
        subs.groupBy("subscriber_id")
        .agg(F.max("acquisition_date").alias("acquired"), F.max("is_converted").alias("converted"))
        .where((F.col("acquired") < limit) & ~F.col("converted"))
    )
    recent = F.coalesce(F.col("sent_date") >= limit, F.lit(True))
    responses = emails.where((F.col("engagement_score") >= 1) & recent)
    return (
        leads.select("subscriber_id")
        .join(tx.select("subscriber_id"), "subscriber_id", "left_anti")
        .join(responses.select("subscriber_id"), "subscriber_id", "left_anti")
    )


def purge_run(spark: SparkSession, root: str, number: int, leads: DataFrame) -> list[tuple[str, int, int, int]]:
    """Replace the tables of a run by ones without ``leads``; returns the name,
    rows, removed rows and removed leads of each."""
    run = Run(spark, root)
    rows = {r.table_name: r.row_count for r in manifest(spark, root, number).collect()}

    def purge_table(name: str) -> tuple[str, int, int, int]:
        stored = run_table(spark, root, name, number)
        found = stored.select("subscriber_id").join(leads, "subscriber_id", "left_semi")
        removed = found.agg(F.count(F.lit(1)), F.count_distinct("subscriber_id")).first()
        if removed[0]:
            run.write(name, stored.join(leads, "subscriber_id", "left_anti").select(stored.columns))
        return name, rows[name], *removed

    report = list(run_all({name: (lambda name=name: purge_table(name)) for name in PURGED_TABLES if name in rows}).values())
    if run.tables:
        run.keep(number)
        run.publish(replaces=number)
    return report


def purge_stale_leads(spark: SparkSession, root: str, as_of: date = AS_OF, months: int = KEPT_MONTHS) -> DataFrame:
    """Remove the leads that are stale by the newest run from the tables of every
    run under ``root``; reports the newest run.

    The folders of the tables before are named by no run any more:
    ``outdated_folders`` lists them for deletion.
    """
    subs, emails, tx = (run_table(spark, root, f"silver_{name}") for name in ("subscribers", "email_events", "transactions"))
    checkpoint_dir(spark)
    leads = stale_leads(subs, emails, tx, as_of, months).checkpoint()
    reports = [purge_run(spark, root, number, leads) for number in runs(spark, root)]
    return spark.createDataFrame(reports[-1], "table_name string, rows_before bigint, rows_removed bigint, leads_removed bigint")


# --- The same report as DuckDB SQL over the raw views.

_STALE_SQL = SILVER_CTES + f"""
, bounds AS (SELECT CAST(DATE '{AS_OF.isoformat()}' - INTERVAL {KEPT_MONTHS} MONTH AS DATE) AS bound)
, stale AS (
  SELECT subscriber_id FROM silver_subscribers, bounds GROUP BY subscriber_id, bound
  HAVING NOT bool_or(is_converted) AND max(acquisition_date) < bound
  EXCEPT SELECT subscriber_id FROM transactions_raw
  EXCEPT SELECT subscriber_id FROM silver_email_events, bounds WHERE engagement_score >= 1 AND (sent_date IS NULL OR sent_date >= bound))"""

PURGE_STALE_LEADS_SQL = _STALE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(s.subscriber_id) AS rows_removed, "
    f"count(DISTINCT s.subscriber_id) AS leads_removed FROM {table.replace('bronze_', '')}{'_raw' if 'bronze' in table else ''} t "
    "LEFT JOIN stale s ON t.subscriber_id = s.subscriber_id"
    for table in PURGED_TABLES
)
