"""Global equal-count buckets (``NTILE``) computed in parallel.

``ntile(k).over(Window.orderBy(...))`` without a partition moves every row into
a single task.  A rounded rate has few values, though, so counting the rows of
each value tells where the buckets end, nearly always inside a value.  Only the
rows of these values are put in order to find the last row of each bucket; all
others are placed by comparing them with these ends.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.session import checkpoint_dir


def global_positions(df: DataFrame, order: list[Column], out_col: str = "_pos") -> DataFrame:
    """Adds the zero-based position of each row in the total ``order``.

    Rows are range-partitioned, each task numbers its own, and one row per
    partition (broadcast safely) turns local numbers into global positions.
    The numbered rows are checkpointed first: range bounds come from a sample,
    and pinning the partition contents keeps counts and positions consistent
    even when a stage is recomputed after an executor loss.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn(
            "_local",
            F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33),
        )
        .drop("_mid")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Persisting first lets the checkpoint write the rows computed once
    # instead of recomputing the sort for the write.
    numbered = staged.checkpoint(eager=True)
    staged.unpersist()
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        out_col, F.col("_offset") + F.col("_local")
    )
    return out.drop("_part", "_local", "_offset")


def bucket_ends(total: int, buckets: int) -> list[int]:
    """Rows up to the end of each bucket but the last: with q = n div k and
    r = n mod k, the first r buckets take q + 1 rows and the others q."""
    size, more = divmod(total, buckets)
    return [k * size + min(k, more) for k in range(1, buckets)]


def bucket_cuts(keys: DataFrame, buckets: int) -> list[tuple]:
    """The greatest ``value``, ``tie`` and ``nth`` of each bucket but the last;
    only the value where the bucket takes all rows of it.

    Returns few rows to the driver: one for each value, and the cuts.
    """
    counts = keys.groupBy("value").agg(F.count(F.lit(1)).alias("n")).collect()
    counts.sort(key=lambda r: (r.value is None, r.value))
    cuts, split, before, skipped = [], {}, 0, 0
    ends = [end for end in bucket_ends(sum(r.n for r in counts), buckets) if end]
    for value, n in counts:
        inside = [end - before for end in ends if before < end <= before + n]
        cuts += [(value,)] * inside.count(n)
        partial = [skipped + place - 1 for place in inside if place < n]
        if partial:
            split[value] = partial
            skipped += n
        before += n
    if split:
        known = [value for value in split if value is not None]
        ordered = keys.where(F.col("value").isin(known) | (F.col("value").isNull() if None in split else F.lit(False)))
        placed = global_positions(ordered, [F.col("value").asc_nulls_last(), F.col("tie").asc_nulls_last(), F.col("nth")])
        wanted = [place for places in split.values() for place in places]
        last = {r._pos: (r.value, r.tie, r.nth) for r in placed.where(F.col("_pos").isin(wanted)).collect()}
        cuts += [last[place] for place in wanted]
    return cuts


def equal_count_buckets(df: DataFrame, value: str, tie: str, buckets: int, out_col: str) -> DataFrame:
    """Adds ``out_col`` in 1..``buckets``: consecutive runs of the rows ordered
    by ``value``, then ``tie`` (both ascending, NULL last), whose sizes differ
    by at most one, larger runs first.

    ``value`` must have few distinct values, such as a rate rounded to four
    decimals.  Rows equal in both columns are told apart by their number among
    the rows of their ``tie``, which costs no shuffle where ``df`` comes from a
    join or grouping by it.
    """
    rest = F.xxhash64(F.lit(0), *[c for c in df.columns if c not in (value, tie)])

    def numbered(order: list[Column]) -> Column:
        return F.row_number().over(Window.partitionBy(tie).orderBy(*order))

    keys = df.select(F.col(value).alias("value"), F.col(tie).alias("tie"), numbered([F.col(value).asc_nulls_last()]).alias("nth"))
    keys.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = bucket_cuts(keys, buckets)
    finally:
        keys.unpersist()
    kinds = dict(keys.dtypes)

    def place(columns: dict[str, Column]) -> Column:
        """Values that compare in the order of the rows, NULLs last."""
        parts = []
        for name, column in columns.items():
            parts += [column.isNull().alias(f"no_{name}"), column.alias(name)]
        return F.struct(*parts)

    own = {"value": F.col(value), "tie": F.col(tie), "nth": F.col("_nth")}
    bucket = F.lit(1).cast("long")
    for cut in cuts:
        end = {name: F.lit(part).cast(kinds[name]) for name, part in zip(own, cut, strict=False)}
        bucket += (place({name: own[name] for name in end}) > place(end)).cast("long")
    return df.withColumn("_nth", numbered([F.col(value).asc_nulls_last(), rest])).withColumn(out_col, bucket).drop("_nth")
