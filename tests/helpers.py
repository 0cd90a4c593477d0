"""Small DataFrames of raw text built inside the tests."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_frame(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.createDataFrame(rows, schema)


def csv_frame(spark: SparkSession, text: str) -> DataFrame:
    """Rows of a small CSV literal; an empty field becomes NULL."""
    reader = csv.reader(io.StringIO(text.strip()))
    header = next(reader)
    rows = [tuple(v if v != "" else None for v in r) for r in reader]
    return text_frame(spark, header, rows)
