"""Shards against a plain recursive split."""

import pytest
from pyspark.sql import functions as F

from subflow.llm import sharding


def split(rows, limit, depth, prefix=""):
    """``rows``: hash bits and bytes; the shard of each hash."""
    if sum(n for _, n in rows) <= limit or len({bits for bits, _ in rows}) == 1:
        if len(prefix) >= depth:
            return {bits: "b" + prefix for bits, _ in rows}
    out = {}
    for bit in "01":
        if own := [r for r in rows if r[0][len(prefix)] == bit]:
            out |= split(own, limit, depth, prefix + bit)
    return out


@pytest.mark.parametrize("limit", [60, 700, 10**6])
def test_shards_fit_and_split_only_where_needed(spark, tmp_path, limit):
    rows = [(i, "é" * (i * 37 % 45), "x") for i in range(300)] + [(900, None, "x"), (None, "", None), (901, "y" * 5000, "x")]
    rows += [(7, "same row", "x")] * 30
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    hashed = docs.select(F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0").alias("h"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()
    total = sum(r.n for r in hashed)
    depth = max(0, (total // limit).bit_length() - 1)
    expected = split([(r.h, r.n) for r in hashed], limit, depth)
    sharding.write_shards(docs, str(tmp_path / "s"), limit)
    found = sharding.read_shards(spark, str(tmp_path / "s"))
    assert found.count() == len(rows)
    for r in found.select(F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0").alias("h"), "shard").collect():
        assert r.shard == expected[r.h]
    assert all(len(list(p.glob("*.parquet"))) == 1 for p in (tmp_path / "s").glob("shard=*"))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    rows, shards = sharding.assign_shards(docs, 100)
    assert (rows.count(), shards) == (0, 0)


def test_a_column_named_shard_stays(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * i, f"old {i}") for i in range(50)], "doc_id bigint, text string, Shard string")
    sharding.write_shards(docs, str(tmp_path / "s"), 100)
    found = sharding.read_shards(spark, str(tmp_path / "s"))
    assert {(r.doc_id, r.Shard) for r in found.collect()} == {(i, f"old {i}") for i in range(50)}
    assert found.select("shard_").distinct().count() > 5
