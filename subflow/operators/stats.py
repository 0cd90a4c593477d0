"""Exact order statistics that scale with distinct values, not rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.operators.joins import join_null_safe

# Bins of about equally many distinct values that a group is cut into.
BINS = 64


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values
    for an even count; NULLs ignored).

    Rows are first collapsed to (group, value, count) with a partial
    aggregation, so a hot group or a hot value costs one row per map task.  A
    coarse histogram of these values, with exact counts, shows the bin of each
    middle value, and only the values of that bin are put in order.  Where the
    bins end is estimated, which changes the work but never the result.
    """
    v = F.col(value_col)
    counts = df.where(v.isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ends = counts.groupBy(*group_cols).agg(
        F.percentile_approx(v.cast("double"), [k / BINS for k in range(1, BINS)]).alias("_ends"), F.sum("_c").alias("_n")
    )
    bin_of = F.size(F.filter("_ends", lambda end: end < v.cast("double")))
    binned = join_null_safe(counts, ends, group_cols).withColumn("_bin", bin_of).drop("_ends")
    in_order = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = binned.groupBy(*group_cols, "_bin", "_n").agg(F.sum("_c").alias("_size")).withColumn("_below", F.sum("_size").over(in_order) - F.col("_size"))

    def holds(rank, below, size):
        return (below < rank) & (rank <= below + size)

    # Ranks of the two middle values; the same one for an odd count.
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = bins.where(holds(lower, F.col("_below"), F.col("_size")) | holds(upper, F.col("_below"), F.col("_size")))
    few = join_null_safe(binned, middle.select(*group_cols, "_bin", "_below"), [*group_cols, "_bin"])
    by_value = Window.partitionBy(*group_cols, "_bin").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = few.withColumn("_below", F.col("_below") + F.sum("_c").over(by_value) - F.col("_c"))
    ends_of_middle = [F.max(F.when(holds(rank, F.col("_below"), F.col("_c")), v)) for rank in (lower, upper)]
    return placed.groupBy(*group_cols).agg((sum(ends_of_middle[1:], ends_of_middle[0]) / F.lit(2.0)).alias(out_col))
