"""Raw exports and layer tables stored as Parquet."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw exports and the bronze table each one lands in.
RAW_TABLES = {
    "subscribers_raw": "subscribers",
    "email_events_raw": "email_events",
    "transactions_raw": "transactions",
}


def raw_deliveries(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Path of each delivery of a raw export by its key, in key order.

    ``<name>.parquet`` has the empty key, ``<name>-0003.parquet`` the key
    ``-0003``; each is a file or a folder of part files.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}*.parquet")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = {status.getPath().getName(): status.getPath().toString() for status in found}
    keys = {m[1]: path for n, path in names.items() if (m := re.fullmatch(rf"{re.escape(name)}(-.+)?\.parquet", n))}
    return {key or "": keys[key] for key in sorted(keys, key=lambda k: k or "")}


def read_text_columns(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet tables together, with the columns of all of them, as text.

    The exports are text already; the cast only guards against a writer
    that typed a column, so that silver always parses text.
    """
    df = spark.read.option("mergeSchema", str(len(paths) > 1).lower()).parquet(*paths)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export: all its deliveries in ``folder``."""
    paths = raw_deliveries(spark, folder, name).values()
    return read_text_columns(spark, *(paths or [f"{folder.rstrip('/')}/{name}.parquet"]))


def read_catalog(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A small typed reference table (``partners`` or ``plan_catalog``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stamp_ingestion(raw: DataFrame, ingested_at: str) -> DataFrame:
    """Keep every column as it is and add the run's ``_ingested_at`` text."""
    return raw.withColumn("_ingested_at", F.lit(ingested_at).cast("string"))


def exports_state(spark: SparkSession, folder: str) -> str:
    """A name for the raw exports in ``folder`` as they are now; it changes
    when a file comes, goes or is written anew."""
    paths = [path for name in RAW_TABLES for path in raw_deliveries(spark, folder, name).values()]
    files = spark.read.format("binaryFile").load(paths)
    row = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, digest = files.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{count}-{digest}"


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of each complete version of a published table by its number."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/complete-*")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    names = sorted(status.getPath().getName().removeprefix("complete-") for status in found)
    return {int(name.partition("-")[0]): f"{path}/version-{name}" for name in names}


def newest_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version of a published table;
    0 and None before the first."""
    return max(versions(spark, path).items(), default=(0, None))


def write_table(df: DataFrame, path: str, folders: str | None = None, replaces: int | None = None) -> str:
    """Publish ``df`` as the newest version of the table at ``path``; returns
    the folder of that version.

    Readers see it once an empty file marks it complete, so a stopped write
    leaves the version before in force, and nothing is ever overwritten.
    Earlier versions are kept; delete them when no reader needs them.  With
    ``folders``, each value of that column gets a folder of its own, whose files
    have all columns.  With ``replaces``, ``df`` takes the place of the version of
    that number instead.
    """
    spark = df.sparkSession
    # Of the folders with one number the last by name is in force; "r" sorts after hexadecimal digits.
    number = f"{newest_version(spark, path)[0] + 1}" if replaces is None else f"{replaces}-r{time.time_ns()}"
    name = f"{number}-{uuid.uuid4().hex[:8]}"
    if folders:
        df.withColumn("folder", F.col(folders)).repartition("folder").write.partitionBy("folder").parquet(f"{path}/version-{name}")
    else:
        df.write.parquet(f"{path}/version-{name}")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/complete-{name}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
    return f"{path}/version-{name}"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a published table; None before the first."""
    version = newest_version(spark, path)[1]
    return spark.read.parquet(version) if version else None
