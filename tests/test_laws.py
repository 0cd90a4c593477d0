"""Upsert, incremental loading, refresh restart and CSV round-trip laws."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from subflow import jobs
from subflow.operators import current, gold, silver
from subflow.plans import incremental, refresh
from subflow.sources import RAW_TABLES, read_raw, read_table, write_table
from tests.helpers import text_frame
from tests.oracle import rows


def as_rows(df):
    return rows(df.toPandas())


def split(df, parts, seed=7):
    bucket = F.abs(F.hash(*[F.col(c) for c in df.columns], F.lit(seed))) % parts
    return [df.where(bucket == i) for i in range(parts)]


def test_upsert_independent_of_batches_and_replay(spark, odd):
    raw = read_raw(spark, odd, "subscribers_raw")
    whole = as_rows(current.subscriber_upsert(raw))
    batches = [current.subscriber_states(b) for b in split(raw, 3)]
    state = current.latest_state(batches[2])
    for b in [batches[0], batches[1], batches[0]]:
        state = current.merge_states(state, b)
    assert as_rows(state) == whole


def test_older_state_never_wins(spark):
    # Made-up subscriber states for the test.
    cols = ["subscriber_id", "partner_id", "partner_name", "acquisition_channel", "acquisition_date",
            "conversion_date", "plan_type", "monthly_amount", "status", "churn_date", "churn_reason",
            "country", "updated_at"]
    newer = ("S1", "P1", "A", "direct", "2024-01-01", "2024-01-02", "monthly", "9.9", "churned",
             "2024-03-01", "price", "FR", "2024-03-01 10:00:00")
    older = ("S1", "P1", "A", "direct", "2024-01-01", "2024-01-02", "monthly", "9.9", "active",
             None, None, "FR", "2024-01-02 10:00:00")
    state = current.latest_state(current.subscriber_states(text_frame(spark, cols, [newer])))
    state = current.merge_states(state, current.subscriber_states(text_frame(spark, cols, [older])))
    assert [r["status"] for r in state.collect()] == ["churned"]


def test_incremental_equals_full_refresh(spark, odd):
    raws = {n: read_raw(spark, odd, n) for n in RAW_TABLES}
    root = tempfile.mkdtemp(prefix="incr-")
    parts = {n: split(df, 2) for n, df in raws.items()}
    assert incremental.apply_batch(spark, {n: p[1] for n, p in parts.items()}, root, "b2", "T2")
    # A batch stopped after its bronze rows were written is written again.
    partial = raws["transactions_raw"].limit(10).withColumn("_ingested_at", F.lit("T1")).withColumns(
        {"batch_id": F.lit("b1"), "load_id": F.lit("load-stopped")})
    partial.write.mode("append").partitionBy("batch_id", "load_id").parquet(
        refresh.layer_path(root, "bronze", "transactions"))
    assert incremental.apply_batch(spark, {n: p[0] for n, p in parts.items()}, root, "b1", "T1")
    assert not incremental.apply_batch(spark, {n: p[0] for n, p in parts.items()}, root, "b1", "T1")
    subs = silver.clean_subscribers(raws["subscribers_raw"])
    tx = silver.clean_transactions(raws["transactions_raw"])
    emails = silver.clean_email_events(raws["email_events_raw"])
    for name, want in refresh.gold_tables(subs, emails, tx).items():
        assert as_rows(incremental.gold_table(spark, root, name)) == as_rows(want), name
    assert incremental.bronze_table(spark, root, "transactions").count() == raws["transactions_raw"].count()


def test_missing_column_stops_silver(spark, odd):
    raws = {n: read_raw(spark, odd, n) for n in RAW_TABLES}
    raws["transactions_raw"] = raws["transactions_raw"].drop("amount")
    root = tempfile.mkdtemp(prefix="missing-")
    with pytest.raises(ValueError):
        refresh.full_refresh(spark, raws, root, "T")
    assert not os.path.exists(refresh.layer_path(root, "silver", "transactions"))


def test_export_raw_csv_round_trip(spark, odd):
    out = jobs.export_raw_csv(spark, odd)
    counts = {r["table_name"]: r["row_count"] for r in out.collect()}
    for name in RAW_TABLES:
        raw = read_raw(spark, odd, name)
        assert counts[name] == raw.count()


def test_csv_exports_to_gold_round_trip(spark, odd):
    raws = {n: read_raw(spark, odd, n) for n in RAW_TABLES}
    root = tempfile.mkdtemp(prefix="csv-gold-")
    refresh.export_raw_csv(spark, raws, root).collect()
    from_csv = refresh.read_csv_exports(spark, f"{root}/csv")
    out = tempfile.mkdtemp(prefix="csv-gold-out-")
    counts = {r["table_name"]: r["row_count"] for r in refresh.full_refresh(spark, from_csv, out, "T").collect()}
    assert counts["bronze_email_events"] == raws["email_events_raw"].count()
    views = refresh.register_views(spark, out)
    assert len(views) == 10
    subs = silver.clean_subscribers(raws["subscribers_raw"])
    tx = silver.clean_transactions(raws["transactions_raw"])
    got = spark.table("gold_mrr_monthly")
    assert as_rows(got) == as_rows(gold.mrr_monthly(tx, subs))


def test_equal_time_prefers_incoming(spark):
    # Made-up subscriber states for the test.
    cols = ["subscriber_id", "partner_id", "partner_name", "acquisition_channel", "acquisition_date",
            "conversion_date", "plan_type", "monthly_amount", "status", "churn_date", "churn_reason",
            "country", "updated_at"]
    stored = ("S1", "P1", "A", "direct", "2024-01-01", None, None, "0.0", "lead", None, None, "FR",
              "2024-01-02 10:00:00")
    again = ("S1", "P1", "A", "direct", "2024-01-01", None, None, "0.0", "lead", None, None, "BE",
             "2024-01-02 10:00:00")
    state = current.latest_state(current.subscriber_states(text_frame(spark, cols, [stored])))
    merged = current.merge_states(state, current.subscriber_states(text_frame(spark, cols, [again])))
    assert [r["country"] for r in merged.collect()] == ["BE"]


def test_incremental_with_compaction_equals_full(spark, odd):
    raws = {n: read_raw(spark, odd, n) for n in RAW_TABLES}
    root = tempfile.mkdtemp(prefix="incr-compact-")
    parts = {n: split(df, 3, seed=11) for n, df in raws.items()}
    for i in (0, 1, 2):
        batch = {n: p[i] for n, p in parts.items()}
        assert incremental.apply_batch(spark, batch, root, f"b{i}", f"T{i}", compact_after=1)
    assert not incremental.apply_batch(spark, {n: p[0] for n, p in parts.items()}, root, "b0", "T0", compact_after=1)
    seq, folded = incremental._latest_compaction(spark, root)
    assert seq == 1 and {r.batch_id for r in folded.collect()} == {"b0", "b1"}
    assert {r.batch_id for r in incremental._loose(spark, root).collect()} == {"b2"}
    subs = silver.clean_subscribers(raws["subscribers_raw"])
    tx = silver.clean_transactions(raws["transactions_raw"])
    emails = silver.clean_email_events(raws["email_events_raw"])
    for name, want in refresh.gold_tables(subs, emails, tx).items():
        assert as_rows(incremental.gold_table(spark, root, name)) == as_rows(want), name


def test_incremental_job_loads_each_delivery(spark, odd):
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="deliveries-")
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        step = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:04d}.parquet"))
    assert incremental.deliveries(spark, folder) == ["-0000", "-0001", "-0002"]
    got = jobs.incremental_gold_refresh(spark, folder)
    subs = silver.clean_subscribers(read_raw(spark, odd, "subscribers_raw"))
    tx = silver.clean_transactions(read_raw(spark, odd, "transactions_raw"))
    assert as_rows(got) == as_rows(gold.mrr_monthly(tx, subs))
    assert as_rows(jobs.incremental_gold_refresh(spark, folder)) == as_rows(got)
    # Batch jobs read every delivery file of a table.
    assert as_rows(jobs.mrr_monthly(spark, folder)) == as_rows(got)


def test_delivery_without_a_table_loads_the_others(spark, odd):
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="deliveries-gap-")
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, f"{name}-a.parquet"))
        if name != "transactions_raw":
            pq.write_table(table.slice(half), os.path.join(folder, f"{name}-b.parquet"))
        else:
            pq.write_table(table.slice(half), os.path.join(folder, f"{name}-a2.parquet"))
    frames = incremental.delivery_frames(spark, folder, "-b")
    assert sorted(frames) == ["email_events_raw", "subscribers_raw"]
    got = jobs.incremental_gold_refresh(spark, folder)
    subs = silver.clean_subscribers(read_raw(spark, odd, "subscribers_raw"))
    tx = silver.clean_transactions(read_raw(spark, odd, "transactions_raw"))
    assert as_rows(got) == as_rows(gold.mrr_monthly(tx, subs))
