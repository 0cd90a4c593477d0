"""Incremental loading: new batches of raw rows on top of earlier loads.

Bronze and silver are partitioned by ``batch_id`` and ``load_id``.  Every
attempt to load a table of a batch has a new ``load_id``; it only adds files,
and what a stopped attempt left behind is never read.

The large fact tables are not rescanned to refresh gold.  Each batch also
writes additive partial aggregates of its own rows, per batch partition:
e-mail counts per recipient, revenue totals per payer and paid revenue per
(month, partner, payer).  Gold is rebuilt from the sum of those deltas and
the subscriber dimension, which equals a full refresh over every row
loaded so far (sums are exact decimals and counts), late rows for old
months included.  Every ``COMPACT_AFTER`` batches the deltas are folded
into a snapshot, so a rebuild reads one snapshot and a bounded number of
deltas however long the history.

The ``loaded_tables`` ledger records the load of each table of a batch once its
rows and deltas are written.  Only recorded rows count, in gold as in snapshots.  A
recorded table is skipped when its batch comes again, one that was missing or
interrupted is loaded then.

The gold tables become visible together, with the records that they were built
from; they are brought up to date when the ledger has more.  Monthly revenue is
kept in a part for each month, and only the months that new rows change are
written again.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.functions import money
from subflow.operators import gold
from subflow.operators.quality import REQUIRED_RAW_COLUMNS, require_columns
from subflow.plans.concurrency import run_all
from subflow.plans.refresh import SILVER_BUILDERS, email_stats_path, layer_path, published
from subflow.sources import RAW_TABLES, Run, read_table, run_table, stamp_ingestion, write_table
from subflow.sources.runs import runs
from subflow.sources.tables import newest_version, raw_deliveries, read_text_columns

LEDGER = "loaded_tables"
# The ledger as it was when the gold tables were built.
GOLD_BUILT = "ledger_of_gold"
COMPACTIONS = "compactions"
# Loose batch deltas tolerated before they are folded into a snapshot.
COMPACT_AFTER = 16
# Additive delta tables: key columns and summed columns.
DELTA_SPECS = {
    "email_sums": (["subscriber_id"], ["n", "o", "on", "c", "cn", "s"]),
    "ltv_sums": (["subscriber_id"], ["revenue", "priced"]),
    "paid": (["month", "partner_id", "subscriber_id"], ["revenue"]),
}
# The table whose rows each delta sums up.
DELTA_SOURCES = {"email_sums": "email_events", "ltv_sums": "transactions", "paid": "transactions"}
DELTA_BUILDERS = {"email_sums": gold.email_sums, "ltv_sums": gold.ltv_sums, "paid": gold.paid_per_subscriber}
# Layout of the stored deltas; a new layout starts a new folder so that a
# ledger written by an older layout is never trusted.
LAYOUT_VERSION = 4
LEDGER_COLUMNS = "ingested_at string, batch_id string, table_name string, load_id string"


def _add_load(df: DataFrame, path: str, batch_id: str, load_id: str) -> None:
    rows = df.withColumns({"batch_id": F.lit(batch_id), "load_id": F.lit(load_id)})
    rows.write.mode("append").partitionBy("batch_id", "load_id").parquet(path)


def _read(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A stored table, or no rows of ``schema`` before its first write; any
    other trouble with it is an error."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    if own.getFileSystem(spark._jsc.hadoopConfiguration()).exists(own):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def loaded_tables(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id``, ``table_name``, ``load_id`` and ``ingested_at`` of everything loaded."""
    return _read(spark, f"{root.rstrip('/')}/{LEDGER}", LEDGER_COLUMNS)


def bronze_table(spark: SparkSession, root: str, short: str) -> DataFrame:
    """All loaded raw rows of a table, with the columns of every batch."""
    loads = loaded_tables(spark, root).where(F.col("table_name") == short).select("load_id")
    rows = spark.read.option("mergeSchema", "true").parquet(layer_path(root, "bronze", short))
    return rows.join(loads, "load_id", "left_semi").drop("load_id")


def apply_batch(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    root: str,
    batch_id: str,
    ingested_at: str,
    compact_after: int = COMPACT_AFTER,
) -> bool:
    """Load one batch of raw rows and bring silver and gold up to date.

    ``raws`` holds the tables that have arrived; others may follow under the
    same ``batch_id``.  Returns False when there was nothing to do.
    """
    known = {r.table_name for r in loaded_tables(spark, root).where(F.col("batch_id") == batch_id).collect()}
    new = {name: df for name, df in raws.items() if RAW_TABLES[name] not in known}
    for name, df in new.items():
        require_columns(df, name)

    load_id = f"load-{uuid.uuid4().hex}"

    def load(raw_name: str, short: str) -> None:
        bronze_path, silver_path = layer_path(root, "bronze", short), layer_path(root, "silver", short)
        _add_load(stamp_ingestion(new[raw_name], ingested_at), bronze_path, batch_id, load_id)
        columns = new[raw_name].columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "load_id"]])
        bronze = spark.read.schema(schema).parquet(bronze_path).where(F.col("load_id") == load_id)
        typed = SILVER_BUILDERS[raw_name](bronze.drop("batch_id", "load_id"), ingested_at)
        _add_load(typed, silver_path, batch_id, load_id)
        rows = _read(spark, silver_path, _silver_schema(spark, raw_name)).where(F.col("load_id") == load_id)
        for name in [n for n, source in DELTA_SOURCES.items() if source == short]:
            _add_load(DELTA_BUILDERS[name](rows), delta_path(root, name), batch_id, load_id)

    run_all({RAW_TABLES[name]: (lambda r=name: load(r, RAW_TABLES[r])) for name in new})
    if new:
        record = spark.createDataFrame(
            [(ingested_at, batch_id, RAW_TABLES[name], load_id) for name in new], LEDGER_COLUMNS
        )
        record.write.mode("append").parquet(f"{root.rstrip('/')}/{LEDGER}")
    if runs(spark, root) and new_loads(spark, root).isEmpty():
        return False
    write_gold(spark, root)
    if _loose(spark, root).select("batch_id").distinct().count() > compact_after:
        compact(spark, root)
    return True


def deliveries(spark: SparkSession, folder: str) -> list[str]:
    """Keys of all deliveries in ``folder``, of whichever tables, in order."""
    return sorted({key for table in RAW_TABLES for key in raw_deliveries(spark, folder, table)})


def delivery_frames(spark: SparkSession, folder: str, key: str) -> dict[str, DataFrame]:
    """The raw exports of one delivery that are there."""
    paths = {table: raw_deliveries(spark, folder, table).get(key) for table in RAW_TABLES}
    return {table: read_text_columns(spark, path) for table, path in paths.items() if path}


def delta_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/deltas/{name}"


def snapshot_path(root: str, name: str, seq: int) -> str:
    return f"{root.rstrip('/')}/snapshots/{name}/snapshot-{seq:06d}"


def _silver_schema(spark: SparkSession, raw_name: str) -> T.StructType:
    """Columns of a silver table, with the load that each row came in."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REQUIRED_RAW_COLUMNS[raw_name]])
    typed = SILVER_BUILDERS[raw_name](spark.createDataFrame([], schema), "")
    return typed.withColumn("load_id", F.lit("")).schema


def _latest_compaction(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """Number of the newest compaction (0 before the first) and the loads
    folded into its snapshot."""
    seq, version = newest_version(spark, f"{root.rstrip('/')}/{COMPACTIONS}")
    return seq, spark.read.parquet(version) if version else spark.createDataFrame([], LEDGER_COLUMNS)


def _loose(spark: SparkSession, root: str) -> DataFrame:
    """Loads that no snapshot holds yet."""
    return loaded_tables(spark, root).join(_latest_compaction(spark, root)[1], ["load_id", "table_name"], "left_anti")


def _summed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A delta table added up: the newest snapshot and the deltas loaded since."""
    keys, columns = DELTA_SPECS[name]
    source = next(raw for raw, short in RAW_TABLES.items() if short == DELTA_SOURCES[name])
    empty = spark.createDataFrame([], _silver_schema(spark, source))
    schema = DELTA_BUILDERS[name](empty).withColumn("load_id", F.lit("")).schema
    loose = _loose(spark, root).where(F.col("table_name") == DELTA_SOURCES[name]).select("load_id")
    live = _read(spark, delta_path(root, name), schema).join(loose, "load_id", "left_semi").drop("batch_id", "load_id")
    seq, _ = _latest_compaction(spark, root)
    if seq:
        live = read_table(spark, snapshot_path(root, name, seq)).unionByName(live)
    return live.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def compact(spark: SparkSession, root: str) -> int:
    """Fold the newest snapshot and all loaded deltas into a new snapshot and
    commit it; earlier files stay in place but are no longer read.  An
    interrupted compaction is redone under the same number."""
    seq = _latest_compaction(spark, root)[0] + 1
    run_all({
        name: (lambda n=name: write_table(_summed(spark, root, n), snapshot_path(root, n, seq)))
        for name in DELTA_SPECS
    })
    write_table(loaded_tables(spark, root), f"{root.rstrip('/')}/{COMPACTIONS}")
    return seq


def new_loads(spark: SparkSession, root: str) -> DataFrame:
    """Ledger records that the gold tables don't hold yet."""
    ledger = loaded_tables(spark, root)
    return ledger.join(run_table(spark, root, GOLD_BUILT), ["load_id", "table_name"], "left_anti") if runs(spark, root) else ledger


def changed_months(spark: SparkSession, root: str, subs: DataFrame, paid: DataFrame) -> list[date | None]:
    """Months whose revenue new loads change: those with new payments, and
    those in which a subscriber paid who shows a new partner name.

    ``subs`` has the ``load_id`` of its rows, ``paid`` is the revenue per month,
    partner and payer over all loads."""
    fresh = new_loads(spark, root).select("load_id").distinct()
    deltas = _read(spark, delta_path(root, "paid"), paid.withColumn("load_id", F.lit("")).schema)
    months = deltas.join(fresh, "load_id", "left_semi").select("month")
    names = subs.join(fresh.withColumn("new", F.lit(True)), "load_id", "left").groupBy("subscriber_id", "partner_name")
    renamed = names.agg(F.count_if(F.col("new").isNull()).alias("known")).where("known = 0").select("subscriber_id")
    months = months.union(paid.join(renamed, "subscriber_id", "left_semi").select("month"))
    return [row.month for row in months.distinct().collect()]


def write_gold(spark: SparkSession, root: str) -> None:
    """Bring the four gold tables up to date from the summed deltas and silver
    subscribers."""
    ledger = loaded_tables(spark, root)
    loaded = ledger.where("table_name = 'subscribers'").select("load_id")
    rows = _read(spark, layer_path(root, "silver", "subscribers"), _silver_schema(spark, "subscribers_raw"))
    rows = rows.join(loaded, "load_id", "left_semi")
    subs = rows.drop("batch_id", "load_id")
    ltv = gold.ltv_from_sums(_summed(spark, root, "ltv_sums").withColumn("revenue", money("revenue")))
    paid = _summed(spark, root, "paid").withColumn("revenue", money("revenue"))
    run = Run(spark, root)

    def write_revenue() -> None:
        months = changed_months(spark, root, rows, paid)
        own = F.col("month").isin([m for m in months if m]) | (F.col("month").isNull() & F.lit(None in months))
        run.write_parts("gold_mrr_monthly", gold.mrr_from_paid(paid.where(own), subs), "month")
        if not runs(spark, root):
            # A table without any month yet.
            run.write("gold_mrr_monthly", gold.mrr_from_paid(paid.limit(0), subs))

    def write_correlation() -> None:
        stats = published(gold.email_stats_from_sums(_summed(spark, root, "email_sums")), email_stats_path(root))
        run.write("gold_email_churn_correlation", gold.email_churn_correlation(gold.engagement_quartiles(subs, stats)))

    run_all({
        "mrr_monthly": write_revenue,
        "churn_by_segment": lambda: run.write("gold_churn_by_segment", gold.churn_by_segment(subs)),
        "ltv_by_channel": lambda: run.write("gold_ltv_by_channel", gold.ltv_by_channel(subs, ltv)),
        "email_churn_correlation": write_correlation,
    })
    run.write(GOLD_BUILT, ledger)
    if runs(spark, root):
        run.keep()
    run.publish()


def gold_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return run_table(spark, root, f"gold_{name}")
