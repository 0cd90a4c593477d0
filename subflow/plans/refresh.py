"""Full refresh of the bronze, silver and gold tables.

Layer by layer, each table is written and read back before the next layer
uses it: the raw exports are parsed once, silver is typed once, and every
gold table starts from stored silver instead of re-running the lineage.
All ten tables become visible together when the last one is written, so a
stopped run leaves the tables of the run before in force, and one that is
started again with the same input and ingestion time ends with exactly the
tables of an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.operators import gold, silver
from subflow.operators.kpis import executive_summary, table_row_counts
from subflow.operators.quality import raw_quality_report, require_columns
from subflow.operators.silver import SILVER_CTES
from subflow.plans.concurrency import run_all
from subflow.sources import RAW_TABLES, Run, header_separator, read_raw_csv, run_table, stamp_ingestion, write_raw_csv, write_table
from subflow.sources.runs import manifest

SILVER_BUILDERS = {
    "subscribers_raw": silver.clean_subscribers,
    "email_events_raw": silver.clean_email_events,
    "transactions_raw": silver.clean_transactions,
}
GOLD_TABLES = ["mrr_monthly", "churn_by_segment", "ltv_by_channel", "email_churn_correlation"]


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{layer}_{name}"


def published(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the table at ``path`` and return it read back."""
    return df.sparkSession.read.parquet(write_table(df, path))


def quality_path(root: str) -> str:
    return f"{root.rstrip('/')}/quality/raw_quality_report"


def bronze_ingest(run: Run, raws: dict[str, DataFrame], ingested_at: str) -> dict[str, DataFrame]:
    """Land each raw export unchanged, plus ``_ingested_at``; returns the
    bronze tables by their short names."""
    return run_all({
        short: (lambda raw_name=raw_name, short=short: run.write(f"bronze_{short}", stamp_ingestion(raws[raw_name], ingested_at)))
        for raw_name, short in RAW_TABLES.items()
    })


def gold_builders(subs: DataFrame, stats: Callable[[], DataFrame], tx: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The four gold tables as builders, so that each is planned (and the
    ends of the quartiles found) inside its own concurrent job.  ``stats``
    gives the e-mail statistics, which the quartiles read more than once."""
    return {
        "mrr_monthly": lambda: gold.mrr_monthly(tx, subs),
        "churn_by_segment": lambda: gold.churn_by_segment(subs),
        "ltv_by_channel": lambda: gold.ltv_by_channel(subs, gold.subscriber_ltv(tx)),
        "email_churn_correlation": lambda: gold.email_churn_correlation(gold.engagement_quartiles(subs, stats())),
    }


def gold_tables(subs: DataFrame, emails: DataFrame, tx: DataFrame) -> dict[str, DataFrame]:
    return {name: build() for name, build in gold_builders(subs, lambda: gold.email_stats(emails), tx).items()}


def write_gold(run: Run, subs: DataFrame, emails: DataFrame, tx: DataFrame) -> dict[str, DataFrame]:
    """Write the four gold tables of a run; returns them by name."""
    def stats() -> DataFrame:
        return published(gold.email_stats(emails), email_stats_path(run.root))

    builders = gold_builders(subs, stats, tx)
    return run_all({name: (lambda name=name: run.write(f"gold_{name}", builders[name]())) for name in GOLD_TABLES})


def email_stats_path(root: str) -> str:
    """Where the statistics of each recipient are kept while quartiles are built."""
    return f"{root.rstrip('/')}/work/email_stats"


def full_refresh(
    spark: SparkSession, raws: dict[str, DataFrame], root: str, ingested_at: str
) -> DataFrame:
    """Rebuild all ten tables under ``root``; returns each written table's
    row count.  A raw export missing a column that silver needs stops the
    run before anything is written; the raw value-problem report is written
    after bronze and before silver."""
    for name, df in raws.items():
        require_columns(df, name)
    run = Run(spark, root)
    bronze = bronze_ingest(run, raws, ingested_at)
    # The value-problem report is published before any silver table.
    landed = {raw: bronze[short].drop("_ingested_at") for raw, short in RAW_TABLES.items()}
    write_table(raw_quality_report(landed), quality_path(root))

    def build_silver(raw_name: str, short: str) -> DataFrame:
        # _ingested_at of bronze is the run's stamp; silver re-stamps it.
        typed = SILVER_BUILDERS[raw_name](bronze[short].drop("_ingested_at"), ingested_at)
        return run.write(f"silver_{short}", typed)

    stored = run_all({
        short: (lambda raw_name=raw_name, short=short: build_silver(raw_name, short))
        for raw_name, short in RAW_TABLES.items()
    })
    write_gold(run, stored["subscribers"], stored["email_events"], stored["transactions"])
    return run.publish().select("table_name", "row_count")


def register_views(spark: SparkSession, root: str, run: int | None = None) -> list[str]:
    """Expose the tables of a run (the newest unless given) as temporary views
    named bronze_*, silver_* and gold_*; returns the view names."""
    tables = manifest(spark, root, run).orderBy("table_name").collect()
    for table in tables:
        spark.read.parquet(table.path).createOrReplaceTempView(table.table_name)
    return [table.table_name for table in tables]


def read_csv_exports(spark: SparkSession, folder: str, multi_line: bool = True) -> dict[str, DataFrame]:
    """The three raw exports as CSV folders or files ``<folder>/<name>``, each
    with its own separator; an empty text counts as NULL.  Without
    ``multi_line``, large files split, but no value may hold a line break."""
    frames = {}
    for name in RAW_TABLES:
        path = f"{folder.rstrip('/')}/{name}"
        raw = read_raw_csv(spark, path, separator=header_separator(spark, path), multi_line=multi_line)
        frames[name] = raw.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])
    return frames


def stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-row KPI report from the gold tables stored under ``root``."""
    tables = (run_table(spark, root, f"gold_{name}") for name in GOLD_TABLES)
    return executive_summary(*tables)


def refresh_from_csv(spark: SparkSession, folder: str, root: str, ingested_at: str, multi_line: bool = True) -> DataFrame:
    """Rebuild all tables under ``root`` from the CSV exports in ``folder`` and
    report the KPIs."""
    full_refresh(spark, read_csv_exports(spark, folder, multi_line), root, ingested_at)
    return stored_summary(spark, root)


def export_raw_csv(spark: SparkSession, raws: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each raw table as a CSV folder and count what reads back."""
    paths = {name: f"{root.rstrip('/')}/csv/{name}" for name in raws}
    run_all({name: (lambda n=name: write_raw_csv(raws[n], paths[n])) for name in raws})
    return table_row_counts({name: read_raw_csv(spark, paths[name], df.columns) for name, df in raws.items()})


def export_silver_csv(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each typed table as a CSV folder below ``root`` and count, for each
    flag, the fields that read back as ``True``, as ``False`` and as empty."""
    paths = {name: f"{root.rstrip('/')}/csv/{name}" for name in tables}
    run_all({name: (lambda n=name: write_raw_csv(tables[n], paths[n])) for name in tables})
    counts = []
    for name, df in tables.items():
        flags = [column for column, kind in df.dtypes if kind == "boolean"]
        back = read_raw_csv(df.sparkSession, paths[name], df.columns)
        counted = back.agg(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(flag).alias("column_name"), F.count_if(F.col(flag) == "True").alias("true_rows"),
                F.count_if(F.col(flag) == "False").alias("false_rows"), F.count_if(F.col(flag).isNull()).alias("empty_rows"),
            ).alias(flag)
            for flag in flags
        ])
        counts.append(counted.select(F.inline(F.array(*flags))))
    return reduce(DataFrame.unionByName, counts)


# --- Row counts of the same runs as DuckDB SQL over the raw views.

BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{short}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {raw}"
    for raw, short in RAW_TABLES.items()
)
EXPORT_RAW_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {raw}"
    for raw in RAW_TABLES
)

_FLAGS = {
    "silver_subscribers": ["is_converted"], "silver_email_events": ["opened", "clicked", "unsubscribed"],
    "silver_transactions": ["is_retry", "is_failed"],
}
EXPORT_SILVER_CSV_SQL = SILVER_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{flag}' AS column_name, count(*) FILTER ({flag}) AS true_rows, "
    f"count(*) FILTER (NOT {flag}) AS false_rows, count(*) FILTER ({flag} IS NULL) AS empty_rows FROM {table}"
    for table, flags in _FLAGS.items() for flag in flags
)
