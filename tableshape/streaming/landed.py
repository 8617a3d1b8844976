"""Parse landed delimited files into typed tables as they land.

Each micro-batch of landed lines ``(file_name, line_no, line, landed_at)`` is parsed with
the same parsers as the batch ingest (``tableshape.sources.landed``) into six tables:
``readings``, ``patients``, ``diagnoses`` and a quarantine of bad lines for each. Lines
loaded by an earlier batch are skipped, so a file delivered again later is loaded once,
and a file whose lines arrive in several batches is loaded whole.

Output layout::

    <output>/<table>/batch_id=<id>/   rows parsed by one micro-batch
    <output>/_lines/batch_id=<id>/    the lines that batch loaded: its commit record

A batch writes its tables first and its ``_lines`` record last, each folder replaced when
the batch is replayed after a restart, and readers only see batches with a record. The
record keeps the header of each reading file for lines that arrive later; lines that
arrive before their header are quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableshape.sources import landed as L
from tableshape.sources.paths import path_exists

LEDGER = "_lines"


def _loaded_lines(spark: SparkSession, output: str) -> DataFrame:
    path = f"{output}/{LEDGER}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], "file_name string, line_no long, header string, batch_id long")


def not_loaded(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """``lines`` without those that ``earlier`` batches loaded.

    The record names every line ever loaded. It is small on disk but many times larger in memory, so
    it is shuffled and sorted, however small its files look; a broadcast would put all of it in every task.
    """
    return lines.join(earlier.hint("merge"), ["file_name", "line_no"], "left_anti")


def ingest_batch(lines: DataFrame, batch_id: int, output: str) -> None:
    """Parse one micro-batch of landed lines and write its tables and commit record."""
    spark = lines.sparkSession
    earlier = _loaded_lines(spark, output).where(F.col("batch_id") < batch_id)
    fresh = not_loaded(lines, earlier).persist()
    headers = (earlier.where(F.col("header").isNotNull())
               .join(fresh.select("file_name").distinct(), "file_name", "left_semi")
               .select("file_name", "line_no", F.col("header").alias("line")))
    known = fresh.unionByName(headers, allowMissingColumns=True)
    try:
        for table, (checker, columns) in L.CHECKERS.items():
            checked = checker(known).persist()
            try:
                good, bad = L.split_checked(checked, columns)
                good.write.mode("overwrite").parquet(f"{output}/{table}/batch_id={batch_id}")
                bad.write.mode("overwrite").parquet(
                    f"{output}/{table}_quarantine/batch_id={batch_id}")
            finally:
                checked.unpersist()
        header = F.when((F.col("line_no") == 1) & F.col("file_name").startswith(L.READINGS_PREFIX),
                        F.col("line"))
        (fresh.select("file_name", "line_no", header.alias("header"))
         .write.mode("overwrite").parquet(f"{output}/{LEDGER}/batch_id={batch_id}"))
    finally:
        fresh.unpersist()


def landed_file_ingest_stream(lines: DataFrame, output: str, checkpoint: str,
                              trigger: dict | None = None,
                              name: str | None = None) -> StreamingQuery:
    """Start parsing landed lines into typed tables and quarantines under ``output``."""
    writer = (lines.writeStream
              .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, output))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Rows of ``table`` (``readings``, ``patients_quarantine``, ...) from committed batches."""
    committed = _loaded_lines(spark, output).select("batch_id").distinct()
    rows = spark.read.parquet(f"{output}/{table}")
    return rows.join(committed, "batch_id", "left_semi").drop("batch_id")
