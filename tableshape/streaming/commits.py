"""A ledger of finished micro-batches, so that a replayed batch is neither lost nor doubled.

A micro-batch writes its rows under a new attempt id and then appends one row to
``<output>/_ledger``. That one-row file is the commit: readers see only attempts in the ledger. A
batch that stopped before its commit is written anew beside the old attempt, which nobody reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.sources.paths import path_exists

_SCHEMA = "batch_id long, attempt string, clock long"


def ledger(spark: SparkSession, output: str) -> DataFrame:
    """``(batch_id, attempt, clock)`` of every finished micro-batch."""
    if not path_exists(spark, f"{output}/_ledger"):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(f"{output}/_ledger")


def progress(spark: SparkSession, output: str) -> tuple[int, int]:
    """The last finished micro-batch (-1 before the first) and the clock it left."""
    last, clock = ledger(spark, output).agg(F.max("batch_id"), F.max("clock")).first()
    return (-1, 0) if last is None else (last, clock)


def commit(spark: SparkSession, output: str, batch_id: int, attempt: str, clock: int = 0) -> None:
    (spark.range(1).coalesce(1).select(F.lit(batch_id).cast("long").alias("batch_id"),
                                       F.lit(attempt).alias("attempt"), F.lit(clock).cast("long").alias("clock"))
     .write.mode("append").parquet(f"{output}/_ledger"))


def committed_rows(spark: SparkSession, output: str, table: str, schema=None) -> DataFrame:
    """Rows of ``<output>/<table>`` that finished micro-batches wrote. Give ``schema`` (DDL) where
    the table may not exist yet."""
    if schema and not path_exists(spark, f"{output}/{table}"):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(f"{schema}, attempt string") if schema else spark.read
    return (reader.parquet(f"{output}/{table}")
            .join(ledger(spark, output).select("attempt"), "attempt", "left_semi").drop("attempt"))
