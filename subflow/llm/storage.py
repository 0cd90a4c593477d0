"""Tables and binary files in the folder that a cluster's machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that does not exist yet, below the shared checkpoint
    folder, so that it outlives any executor."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it as a table and return the written table.

    Later steps read the table, so a lost executor costs them nothing but the
    tasks that it was running.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_binary_files(df: DataFrame, path: str, end: str) -> None:
    """Write each value of the binary column ``content`` as one file.

    Spark's text writer puts bytes down as they are, through any file system
    that Spark reaches and with its usual commit, so a task that runs twice
    leaves one file.  It closes each value with ``end``, which the file format
    has to allow for.  Names sort by partition, then by order inside it.
    """
    (
        df.select(F.col("content").cast("string").alias("value"))
        .write.option("lineSep", end)
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(path)
    )


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file in a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
