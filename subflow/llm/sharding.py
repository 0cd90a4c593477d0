"""Shards of limited size by extendible hashing.

Documents are placed by the leading bits of a hash.  A shard over the byte
limit is split on one more bit, the others stay, so a corpus that grows moves
only the documents of the shards that overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.llm.storage import stored


def leading_bits(hashed: str, depth: str | int) -> Column:
    """The first ``depth`` bits of a hash as a number; 0 for none."""
    return F.expr(f"if({depth} = 0, 0L, shiftrightunsigned({hashed}, 64 - {depth}))")


def split_shards(sizes: DataFrame, shard_bytes: int) -> tuple[int, DataFrame]:
    """The directory: its least depth, and for each value of so many leading
    bits the shards below it as ``shards``, an array of (depth, prefix, bytes).

    ``sizes`` has ``hash`` and ``bytes``.  The first directory has as many
    entries as full shards would need; then only shards over the limit split.
    One whose rows share one hash cannot be split and stays as it is.
    """
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    least = depth = max(0, math.floor(math.log2(max(total, 1) / shard_bytes)))
    done, rows = [], sizes
    while True:
        found = rows.groupBy(leading_bits("hash", depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("one")
        )
        found = stored(found.select(F.lit(depth).alias("depth"), "prefix", "bytes", (F.expr(f"bytes <= {shard_bytes}") | F.col("one")).alias("fits")), "shards")
        done.append(found.where("fits"))
        over = found.where("not fits").select("prefix")
        if over.isEmpty():
            break
        rows = sizes.withColumn("prefix", leading_bits("hash", depth)).join(over, "prefix", "left_semi").drop("prefix")
        depth += 1
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.unionByName(more)
    first = F.expr(f"shiftrightunsigned(prefix, depth - {least})")
    return least, leaves.groupBy(first.alias("entry")).agg(F.collect_list(F.struct("depth", "prefix", "bytes")).alias("shards"))


def shard_column(docs: DataFrame) -> str:
    """``shard``, with underscores behind it if ``docs`` has such a column."""
    name, taken = "shard", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with the column ``shard_column(docs)``, and the number of shards.

    A shard is named ``b`` and the leading hash bits of its documents, such as
    ``b0110``.  A document counts the bytes of its text.  The hash covers
    ``doc_id`` and ``text``, so only copies under the same id always stay
    together.  A single document over the limit gets a shard of its own.
    """
    hashed = F.xxhash64(F.col("doc_id"), F.col("text"))
    sizes = stored(docs.select(hashed.alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes")), "document-sizes")
    least, directory = split_shards(sizes, shard_bytes)
    shards = directory.agg(F.sum(F.size("shards"))).first()[0] or 0
    rows = docs.select(F.struct(*docs.columns).alias("row"), hashed.alias("hash"))
    rows = rows.withColumn("entry", leading_bits("hash", least)).join(directory, "entry")
    own = F.expr("filter(shards, s -> s.prefix = if(s.depth = 0, 0L, shiftrightunsigned(hash, 64 - s.depth)))[0]")
    bits = F.expr("if(own.depth = 0, '', lpad(bin(own.prefix), own.depth, '0'))")
    return rows.withColumn("own", own).select("row.*", F.concat(F.lit("b"), bits).alias(shard_column(docs))), shards


def write_shards(docs: DataFrame, path: str, shard_bytes: int) -> None:
    """Write ``docs`` as Parquet with a folder and one file for each shard.

    There are as many tasks as shards, so a task writes a few shards however
    large the corpus."""
    rows, shards = assign_shards(docs, shard_bytes)
    name = shard_column(docs)
    rows.repartition(max(shards, 1), name).write.partitionBy(name).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
