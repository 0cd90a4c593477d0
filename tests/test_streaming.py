"""Streaming jobs: restart after new files arrive, no loss and no double count."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from subflow.operators import current, gold, silver
from subflow.sources import read_raw
from subflow.streaming import feeds
from tests.oracle import rows


def write_parts(src_folder: str, dst_folder: str, name: str, parts: int, which: list[int]) -> None:
    """Copy row slices of one export as ``<name>-<i>.parquet`` files."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * step, step), os.path.join(dst_folder, f"{name}-{i}.parquet"))


def test_restart_picks_up_only_new_files(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    shutil.copy(os.path.join(odd, "subscribers_raw.parquet"), folder)
    for name in ("transactions_raw", "email_events_raw"):
        write_parts(odd, folder, name, 3, [0])
    subs = silver.clean_subscribers(read_raw(spark, folder, "subscribers_raw"))
    feeds.mrr_monthly_stream(spark, folder, subs, root)
    feeds.dedup_email_events_stream(spark, folder, root)
    feeds.email_stats_stream(spark, folder, root)
    for name in ("transactions_raw", "email_events_raw"):
        write_parts(odd, folder, name, 3, [1, 2])
    mrr = feeds.mrr_monthly_stream(spark, folder, subs, root)
    dedup = feeds.dedup_email_events_stream(spark, folder, root)
    stats = feeds.email_stats_stream(spark, folder, root)

    tx = silver.clean_transactions(read_raw(spark, odd, "transactions_raw"))
    emails = silver.clean_email_events(read_raw(spark, odd, "email_events_raw"))
    assert rows(mrr.toPandas()) == rows(gold.mrr_monthly(tx, subs).toPandas())
    assert rows(stats.toPandas()) == rows(gold.email_stats(emails).toPandas())
    assert dedup.count() == emails.select("event_id").distinct().count()
    assert dedup.groupBy("event_id").count().where("count > 1").count() == 0


def test_upsert_stream_ignores_arrival_order(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-subs-")
    root = tempfile.mkdtemp(prefix="stream-subs-out-")
    write_parts(odd, folder, "subscribers_raw", 4, [3, 1])
    feeds.subscriber_upsert_stream(spark, folder, root)
    write_parts(odd, folder, "subscribers_raw", 4, [0, 2])
    got = feeds.subscriber_upsert_stream(spark, folder, root)
    want = current.subscriber_upsert(read_raw(spark, odd, "subscribers_raw"))
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_long_stream_keeps_few_versions(spark, odd, monkeypatch):
    folder, root = tempfile.mkdtemp(prefix="stream-many-"), tempfile.mkdtemp(prefix="stream-many-out-")
    write_parts(odd, folder, "transactions_raw", 5, range(5))
    stream = feeds.raw_stream
    monkeypatch.setattr(feeds, "raw_stream", lambda *args: stream(*args, files_per_batch=1))
    got = feeds.daily_payment_failures_stream(spark, folder, root)
    tx = silver.clean_transactions(read_raw(spark, odd, "transactions_raw"))
    assert got.agg({"attempts": "sum"}).first()[0] == tx.count()
    versions = [name for name in os.listdir(f"{root}/gold/daily_payment_failures") if name.startswith("version-")]
    assert len(versions) == feeds.KEPT_VERSIONS


def test_events_are_emitted_once_without_state(spark, odd, monkeypatch):
    """A micro-batch whose end was not recorded before a stop is run again."""
    folder, root = tempfile.mkdtemp(prefix="stream-once-"), tempfile.mkdtemp(prefix="stream-once-out-")
    write_parts(odd, folder, "email_events_raw", 3, range(3))
    shutil.copy(os.path.join(folder, "email_events_raw-0.parquet"), os.path.join(folder, "email_events_raw-3.parquet"))
    stream = feeds.raw_stream
    monkeypatch.setattr(feeds, "raw_stream", lambda *args: stream(*args, files_per_batch=1))
    want = read_raw(spark, odd, "email_events_raw").select("event_id").distinct().count()
    assert feeds.dedup_email_events_stream(spark, folder, root).count() == want
    checkpoint = f"{root}/email_events_once/checkpoint"
    assert not os.path.exists(f"{checkpoint}/state")
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    again = feeds.dedup_email_events_stream(spark, folder, root)
    assert again.count() == again.select("event_id").distinct().count() == want
