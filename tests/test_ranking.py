"""Parallel equal-count buckets against SQL NTILE, with ties and NULLs."""

import random

import duckdb
import pandas as pd
import pytest

from subflow.operators import ranking
from subflow.operators.ranking import equal_count_buckets


def ntile_reference(pdf: pd.DataFrame, k: int) -> list[tuple]:
    con = duckdb.connect()
    con.register("t", pdf)
    return con.execute(
        f"SELECT id, rate, CAST(ntile({k}) OVER (ORDER BY rate ASC NULLS LAST, id ASC) AS BIGINT) AS b FROM t"
    ).fetchall()


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 6, 7, 1001])
@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_buckets_equal_ntile(spark, n, partitions):
    rng = random.Random(n * 31 + int(partitions))
    ids = [f"S{i:05d}" for i in rng.sample(range(100000), n)]
    rates = [rng.choice([None, 0.0, 0.25, 0.5, 0.3333, 1.0]) for _ in range(n)]
    pdf = pd.DataFrame({"id": ids, "rate": pd.array(rates, dtype="Float64")})
    df = spark.createDataFrame(list(zip(ids, rates)), "id string, rate double")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(tuple(r) for r in equal_count_buckets(df, "rate", "id", 4, "b").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    want = sorted((i, None if pd.isna(r) else r, b) for i, r, b in ntile_reference(pdf, 4))
    assert got == want
    sizes = pd.Series([b for _, _, b in got]).value_counts()
    assert sizes.empty or sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("buckets", [1, 2, 4, 7])
def test_repeated_rows_fill_buckets_evenly(spark, buckets):
    rng = random.Random(buckets)
    rows = [(f"S{rng.randrange(12)}", rng.choice([None, 0.0, 0.0, 0.5]), rng.choice("ab")) for _ in range(230)]
    found = equal_count_buckets(spark.createDataFrame(rows, "id string, rate double, status string"), "rate", "id", buckets, "b").collect()
    assert sorted(map(str, rows)) == sorted(str(tuple(r)[:3]) for r in found)
    order = sorted(found, key=lambda r: (r.rate is None, r.rate or 0, r.id, r.b))
    size, more = divmod(len(rows), buckets)
    assert [r.b for r in order] == [k + 1 for k in range(buckets) for _ in range(size + (k < more))]


def test_only_rows_at_the_ends_of_buckets_are_put_in_order(spark, monkeypatch):
    seen = []
    positions = ranking.global_positions
    monkeypatch.setattr(ranking, "global_positions", lambda df, order: seen.append(df.count()) or positions(df, order))
    df = spark.range(10_000).selectExpr("concat('S', id) as id", "id % 100 / 100 as rate")
    assert equal_count_buckets(df, "rate", "id", 4, "b").groupBy("b").count().where("count <> 2500").isEmpty()
    assert not seen  # every bucket ends where a rate does
    equal_count_buckets(df.where("id <> 'S7'"), "rate", "id", 4, "b")
    assert seen == [300]
