"""Readers and writers: raw exports, layer tables and CSV exchange files."""
from subflow.sources.tables import (
    RAW_TABLES,
    read_catalog,
    read_raw,
    read_table,
    stamp_ingestion,
    write_table,
)

__all__ = [
    "RAW_TABLES",
    "read_catalog",
    "read_raw",
    "read_table",
    "stamp_ingestion",
    "write_table",
]
