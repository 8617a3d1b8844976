"""Readers and writers: parquet tables, delimited text, JSON, and landed file lines."""

from tableshape.sources.tables import read_table, table_path

__all__ = [
    "read_table",
    "table_path",
]
