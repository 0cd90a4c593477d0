"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys that can be
    NULL, such as a missing channel, stay joinable); keeps one copy of each
    key column."""
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking its row count.

    Used for reference catalogs (partners, plans).  The count runs on the
    catalog alone; a catalog that outgrows ``limit`` is joined with a
    regular shuffle join instead of being shipped to every task.
    """
    return F.broadcast(df) if df.count() <= limit else df


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one task, dealt to all shuffle
    partitions.  Without a number, Spark merges partitions that are small when
    compressed, and their rows fill the memory of one task when grouped."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
