"""Streaming jobs over the raw exports.

Each raw table is read as a file stream from its folder; every query keeps
its progress in a checkpoint folder, so a stop followed by a restart
resumes where the last committed micro-batch ended and no row is lost or
counted twice.  Appends go to Spark's file sink, whose commit log makes
them exactly-once.  Aggregates keep their state in Spark's state store
with no watermark, so a row is never dropped for arriving late.  Small tables
are published anew from the full state after each micro-batch.  Tables with a
row for each subscriber lie in buckets, and a micro-batch merges the rows that
it changed into their buckets.  Either makes re-running a batch harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subflow.functions import pct
from subflow.functions.sql import sql_pct
from subflow.operators import gold, silver
from subflow.operators.current import subscriber_states
from subflow.operators.joins import dealt
from subflow.operators.silver import SILVER_CTES
from subflow.sources import RAW_TABLES, Run, read_raw, read_table, run_table, write_table
from subflow.sources.runs import manifest, outdated_folders, runs

BATCH_STAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
# Layout of the streaming state; checkpoints of another layout cannot be
# resumed, so callers keep each layout in its own folder.
STATE_VERSION = 3
KEPT_VERSIONS = 3
# Buckets of the tables with a row for each subscriber.  With more of them, a
# small micro-batch writes less.
BUCKETS = 64


def raw_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the rows of every delivery of a raw export in ``folder``, files
    or folders of part files, all columns as text; those added later arrive as
    new micro-batches."""
    reader = spark.readStream.schema(read_raw(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, out: str, checkpoint: str) -> None:
    _run(
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _publish_state(state: DataFrame, finish: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> DataFrame:
    """Run a stateful aggregate and publish a new version of ``out`` from the
    whole state after every micro-batch; returns the newest.

    A long run removes its own older versions and keeps ``KEPT_VERSIONS``, so
    that readers can finish.
    """
    spark = state.sparkSession
    made = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        made.append(spark._jvm.org.apache.hadoop.fs.Path(write_table(finish(batch), out)))
        if len(made) > KEPT_VERSIONS:
            oldest = made.pop(0)
            oldest.getFileSystem(spark._jsc.hadoopConfiguration()).delete(oldest, True)

    _run(
        state.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return read_table(spark, out)


def _merge_state(state: DataFrame, finish: Callable[[DataFrame], DataFrame], key: str, root: str, name: str, checkpoint: str) -> DataFrame:
    """Run a stateful aggregate by ``key`` and merge the rows that each
    micro-batch changes into the table ``name``; returns the table.

    Only buckets with changed rows are written again.  A long run removes its
    own folders that none of the last ``KEPT_VERSIONS`` versions needs.
    """
    spark = state.sparkSession
    made = set()

    def remove(folder: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def merge(rows: DataFrame) -> None:
        touched = [f"{name}/{r.bucket}" for r in rows.select("bucket").distinct().collect()]
        run, merged = Run(spark, root), rows
        known = [r.path for r in manifest(spark, root).where(F.col("table_name").isin(touched)).collect()]
        if known:
            own = rows.select(F.col(key).alias("_key"))
            stored = spark.read.schema(rows.schema).parquet(*known)
            merged = stored.join(own, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(rows)
        run.write_parts(name, merged.repartition("bucket"), "bucket")
        if runs(spark, root):
            run.keep()
        else:
            run.write(name, rows.limit(0))
        run.publish()
        made.add(run.version)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Several steps read the changed rows, which must not run the stream's state again.
        changes = f"{root}/changes/{uuid.uuid4().hex}"
        finish(batch).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")).write.parquet(changes)
        merge(spark.read.parquet(changes))
        remove(changes)
        for folder in outdated_folders(spark, root, KEPT_VERSIONS):
            if folder.rpartition("/")[2].removesuffix("-parts") in made:
                remove(folder)

    _run(
        state.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return run_table(spark, root, name).drop("bucket")


def bronze_ingest_stream(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Append every arriving raw row, unchanged, to its bronze table with
    the micro-batch time as ``_ingested_at``."""
    tables = {}
    # current_timestamp() is the micro-batch time; shift it so that it
    # renders as UTC whatever the session time zone is.
    utc_now = F.to_utc_timestamp(F.current_timestamp(), spark.conf.get("spark.sql.session.timeZone"))
    for raw_name, short in RAW_TABLES.items():
        out = f"{root}/bronze/{short}"
        stamped = raw_stream(spark, folder, raw_name).withColumn(
            "_ingested_at", F.date_format(utc_now, BATCH_STAMP)
        )
        _append(stamped, out, f"{root}/checkpoints/bronze_{short}")
        tables[short] = spark.read.parquet(out)
    return tables


def mrr_monthly_stream(spark: SparkSession, folder: str, subs: DataFrame, root: str) -> DataFrame:
    """Monthly revenue per partner kept current from streamed payments;
    subscribers are a static table."""
    tx = silver.clean_transactions(raw_stream(spark, folder, "transactions_raw"))
    out = f"{root}/gold/mrr_monthly"
    return _publish_state(
        gold.paid_per_subscriber(tx),
        lambda paid: gold.mrr_from_paid(paid, subs),
        out,
        f"{root}/checkpoints/mrr_monthly",
    )


def email_stats_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per-recipient e-mail statistics kept current from streamed sends."""
    emails = silver.clean_email_events(raw_stream(spark, folder, "email_events_raw"))
    return _merge_state(
        gold.email_sums(emails),
        gold.email_stats_from_sums,
        "subscriber_id",
        f"{root}/email_stats",
        "gold_email_stats",
        f"{root}/checkpoints/email_stats",
    )


def daily_payment_failures_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Attempts, failures and failure rate per payment day."""
    tx = silver.clean_transactions(raw_stream(spark, folder, "transactions_raw"))
    counts = tx.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("is_failed")).alias("failed")
    )
    out = f"{root}/gold/daily_payment_failures"
    return _publish_state(
        counts,
        lambda s: s.select("transaction_date", "attempts", "failed", pct("failed", "attempts").alias("failure_rate_pct")),
        out,
        f"{root}/checkpoints/daily_payment_failures",
    )


def email_engagement_daily_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Sends, opens and clicks per send day and partner."""
    emails = silver.clean_email_events(raw_stream(spark, folder, "email_events_raw"))
    counts = emails.groupBy("sent_date", "partner_id").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("opened")).alias("opened"),
        F.count_if(F.col("clicked")).alias("clicked"),
    )
    out = f"{root}/gold/email_engagement_daily"
    return _publish_state(counts, lambda s: s, out, f"{root}/checkpoints/email_engagement_daily")


def subscriber_upsert_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Current state per subscriber from streamed exports; an older state
    arriving after a newer one never wins."""
    states = subscriber_states(raw_stream(spark, folder, "subscribers_raw"))
    cols = [c for c in states.columns if c != "subscriber_id"]
    latest = states.groupBy("subscriber_id").agg(
        F.max_by(F.struct(*cols), F.col("updated_at")).alias("_s")
    )
    return _merge_state(
        latest,
        lambda s: s.select("subscriber_id", *[F.col(f"_s.{c}").alias(c) for c in cols]),
        "subscriber_id",
        f"{root}/current_subscribers",
        "silver_current_subscribers",
        f"{root}/checkpoints/current_subscribers",
    )


def dedup_email_events_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Silver e-mail rows with each event_id emitted once, the first time it arrives.

    The ids seen so far are those in the table itself, so they need no memory
    between micro-batches.  Each micro-batch adds a part to the table; run again
    after a stop, it replaces its own part.
    """
    root, name = f"{root}/email_events_once", "silver_email_events"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"{name}/{batch_id}"
        arrived = dealt(batch, "event_id").dropDuplicates(["event_id"])
        earlier = [r.path for r in manifest(spark, root).where(F.col("table_name") != part).collect()]
        if earlier:
            seen = batch.sparkSession.read.schema("event_id string").parquet(*earlier).select(F.col("event_id").alias("_seen"))
            arrived = arrived.join(seen, F.col("event_id").eqNullSafe(F.col("_seen")), "left_anti")
        run = Run(spark, root)
        run.write(name, silver.clean_email_events(arrived), str(batch_id))
        run.keep()
        run.publish()

    _run(
        raw_stream(spark, folder, "email_events_raw").writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return run_table(spark, root, name)


# --- Final states of the streamed tables as DuckDB SQL over the raw views.
STREAMING_DAILY_PAYMENT_FAILURES_SQL = SILVER_CTES + f"""
SELECT transaction_date, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE is_failed) AS BIGINT) AS failed,
  {sql_pct('count(*) FILTER (WHERE is_failed)', 'count(*)')} AS failure_rate_pct
FROM silver_transactions GROUP BY 1"""

STREAMING_EMAIL_ENGAGEMENT_DAILY_SQL = SILVER_CTES + """
SELECT sent_date, partner_id, CAST(count(*) AS BIGINT) AS sent,
  CAST(count(*) FILTER (WHERE opened) AS BIGINT) AS opened,
  CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicked
FROM silver_email_events GROUP BY 1, 2"""

STREAMING_DEDUP_EMAIL_EVENTS_SQL = SILVER_CTES + """
SELECT DISTINCT event_id, subscriber_id, partner_id, sent_date, email_type, opened, clicked,
  unsubscribed, engagement_score
FROM silver_email_events"""
