"""Clean readings file by file as files arrive; safe to stop and restart at any point.

Layout of an output folder::

    <output>/data/batch_id=<id>/     cleaned rows written by one run
    <output>/_claims/batch_id=<id>/  the source files that run took on
    <output>/_ledger/                one file with the batch id of each committed run

A run claims the source files not in the ledger (oldest arrival first), writes their
cleaned, de-duplicated readings under a new batch id, and only then appends that id to the
ledger. The ledger's one-row file is the commit, so it happens whole or not at all: readers
see a batch's rows only once its id is in the ledger. A run that stops before committing leaves rows nobody
reads, and its files are claimed again by the next run, so every reading lands exactly
once. Nothing is deleted.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.operators.readings import dedup_readings
from tableshape.sources.paths import path_exists
from tableshape.operators.rules import SAMPLE_SPEC, apply_rules, plan_rules


def committed_files(spark: SparkSession, output: str) -> DataFrame:
    """``(source_file, batch_id)`` of every committed run."""
    if not path_exists(spark, f"{output}/_ledger"):
        return spark.createDataFrame([], "source_file string, batch_id string")
    claims = spark.read.schema("source_file string, batch_id string").parquet(f"{output}/_claims")
    return claims.join(spark.read.parquet(f"{output}/_ledger"), "batch_id", "left_semi").select(
        "source_file", "batch_id")


def run_once(spark: SparkSession, readings: DataFrame, output: str, spec=SAMPLE_SPEC,
             max_files: int | None = None) -> int:
    """Process the files not yet committed; returns how many files were committed.

    ``max_files`` takes only the oldest arrivals. Every run looks for pending files in all of
    ``readings``, so limit runs only where one must end early.
    """
    plan_rules(spec, readings.columns)
    batch_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]
    pending = (readings.groupBy("source_file").agg(F.min("ingested_at").alias("first_seen"))
               .join(committed_files(spark, output).select("source_file"), "source_file",
                     "left_anti"))
    if max_files:
        pending = pending.orderBy("first_seen", "source_file").limit(max_files)
    claims_path = f"{output}/_claims/batch_id={batch_id}"
    pending.select("source_file").write.mode("errorifexists").parquet(claims_path)
    claimed = spark.read.parquet(claims_path)
    n = claimed.count()
    if n == 0:
        return 0
    batch = dedup_readings(readings.join(claimed, "source_file", "left_semi")
                           .select(*readings.columns))
    (apply_rules(batch, spec).write.mode("errorifexists")
     .parquet(f"{output}/data/batch_id={batch_id}"))
    (spark.range(1).coalesce(1).select(F.lit(batch_id).alias("batch_id"))
     .write.mode("append").parquet(f"{output}/_ledger"))
    return n


def run_until_done(spark: SparkSession, readings: DataFrame, output: str, spec=SAMPLE_SPEC,
                   files_per_run: int | None = None) -> int:
    """Repeat ``run_once`` until no file is pending; returns the number of runs that did work."""
    runs = 0
    while run_once(spark, readings, output, spec, files_per_run) > 0:
        runs += 1
    return runs


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """The committed cleaned readings (rows of uncommitted runs are left out)."""
    data = spark.read.option("basePath", f"{output}/data").parquet(f"{output}/data")
    return data.join(spark.read.parquet(f"{output}/_ledger"), "batch_id", "left_semi").drop("batch_id")


def incremental_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean all pending files, run after run until none is left; read the result."""
    from tableshape.plans._runtime import fresh_folder
    from tableshape.sources.tables import read_table
    out = fresh_folder(spark, "incremental_readings")
    readings = read_table(spark, root, "readings")
    run_until_done(spark, readings, out)
    return read_output(spark, out)
