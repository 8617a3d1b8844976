"""Named parquet tables in a folder: ``<root>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from folder ``root``; ``columns`` prunes the scan up front."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
