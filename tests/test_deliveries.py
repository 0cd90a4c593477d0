"""Raw exports in any layout, deliveries in any order, and stopped writes."""

import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subflow import jobs
from subflow.operators import gold
from subflow.operators.quality import MissingColumns
from subflow.plans import incremental, refresh
from subflow.sources import RAW_TABLES, read_raw, read_table, write_table
from subflow.sources.tables import raw_deliveries
from tests.test_laws import as_rows


def put(odd, folder, name, key="", rows=slice(None), rename=None):
    table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
    table = table.slice(rows.start or 0, None if rows.stop is None else rows.stop - (rows.start or 0))
    if rename:
        table = table.rename_columns([rename.get(c, c) for c in table.column_names])
    pq.write_table(table, os.path.join(folder, f"{name}{key}.parquet"))


def full(spark, folder):
    src = jobs.Inputs(spark, folder)
    return refresh.gold_tables(src.subscribers, src.emails, src.transactions)


def test_late_table_of_a_delivery_is_loaded(spark, odd):
    folder, root = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    for name in ("subscribers_raw", "email_events_raw"):
        put(odd, folder, name, "-1")

    def load():
        for key in incremental.deliveries(spark, folder):
            incremental.apply_batch(spark, incremental.delivery_frames(spark, folder, key), root, f"b{key}", "T", compact_after=1)

    load()
    assert incremental.gold_table(spark, root, "mrr_monthly").count() == 0
    put(odd, folder, "transactions_raw", "-1", slice(0, 900))
    load()
    put(odd, folder, "transactions_raw", "-2", slice(900, None))
    load()
    for name, want in full(spark, folder).items():
        assert as_rows(incremental.gold_table(spark, root, name)) == as_rows(want), name


def test_stopped_batch_counts_once_after_compaction_and_retry(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="stopped-")
    raws = {n: read_raw(spark, odd, n) for n in RAW_TABLES}
    parts = {n: df.randomSplit([1.0, 1.0, 1.0], seed=3) for n, df in raws.items()}
    batches = [{n: p[i] for n, p in parts.items()} for i in range(3)]
    with monkeypatch.context() as m:
        # Stopped when all rows are written but not yet recorded.
        m.setattr(incremental, "LEDGER", "\0")
        with pytest.raises(Exception):
            incremental.apply_batch(spark, batches[0], root, "b0", "T")
    for i in (1, 2, 0):
        assert incremental.apply_batch(spark, batches[i], root, f"b{i}", "T", compact_after=1)
    want = gold.mrr_monthly(jobs.silver.clean_transactions(raws["transactions_raw"]), jobs.silver.clean_subscribers(raws["subscribers_raw"]))
    assert as_rows(incremental.gold_table(spark, root, "mrr_monthly")) == as_rows(want)


def test_folders_of_part_files_and_exact_names(spark, odd):
    folder = tempfile.mkdtemp(prefix="folders-")
    for name in RAW_TABLES:
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    pq.write_table(pa.table({"x": [1]}), os.path.join(folder, "transactions_raw_backup.parquet"))
    assert list(raw_deliveries(spark, folder, "transactions_raw")) == [""]
    assert as_rows(jobs.mrr_monthly(spark, folder)) == as_rows(jobs.mrr_monthly(spark, odd))
    assert as_rows(jobs.streaming_daily_payment_failures(spark, folder)) == as_rows(jobs.streaming_daily_payment_failures(spark, odd))


def test_columns_of_all_deliveries(spark, odd):
    folder = tempfile.mkdtemp(prefix="columns-")
    put(odd, folder, "transactions_raw", "-1", slice(0, 10), rename={"payment_method": "currency"})
    put(odd, folder, "transactions_raw", "-2", slice(10, 30))
    raw = read_raw(spark, folder, "transactions_raw")
    assert {"currency", "payment_method"} <= set(raw.columns)
    assert raw.where("currency is null").count() >= 20 > raw.where("currency is not null").count()
    other = tempfile.mkdtemp(prefix="missing-")
    put(odd, other, "transactions_raw", rename={"amount": "Amount"})
    with pytest.raises(MissingColumns):
        jobs.silver_transactions(spark, other)


def test_reports_read_only_the_columns_they_need(spark, odd):
    query = jobs.churn_by_country(spark, odd)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    columns = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert "country" in columns and "churn_reason" not in columns and "partner_name" not in columns


def test_stopped_write_leaves_the_last_version_in_force(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/t"
    assert read_table(spark, path) is None
    write_table(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/version-2-stopped")  # complete files, but no mark
    assert read_table(spark, path).count() == 3
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5


def test_reports_read_published_gold_until_the_exports_change(spark, odd):
    folder = tempfile.mkdtemp(prefix="kpis-")
    for name in ("subscribers_raw", "email_events_raw"):
        put(odd, folder, name)
    put(odd, folder, "transactions_raw", "-1", slice(0, 500))
    before = jobs.total_revenue(spark, folder).first()
    report = jobs.total_revenue(spark, folder)
    assert all("gold_mrr_monthly" in file for file in report.inputFiles())
    assert report.first() == before
    put(odd, folder, "transactions_raw", "-2", slice(500, None))
    assert jobs.total_revenue(spark, folder).first() == jobs.total_revenue(spark, odd).first() != before
