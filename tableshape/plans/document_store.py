"""A stored table of per-patient event documents, kept current one load day at a time.

Diagnoses arrive in daily loads (the UTC calendar day of ``loaded_at``). Applying a load day pairs its
rows with the demographics, nests them per (patient_id, birth_date, gender) and merges them into the
stored documents: a new key gets a document, a key that gained events gets the old events plus the new
ones, and every other document stays.

The table is plain parquet, partitioned by a hash of the patient id, so any Spark job can read it. A run
rewrites only the partitions that its patients fall in, by dynamic partition overwrite::

    <store>/documents/bucket=<b>/   the documents
    <store>/merged/bucket=<b>/      what the latest run puts there
    <store>/batch/                  its load days, written when ``merged`` is complete
    <store>/applied/                the load days applied so far

A run that stopped before ``batch`` was written has changed nothing and is done again. One that stopped
later is completed from ``merged``, however far it came. Days are applied in order; rows loaded on a day
before the last applied one are not looked at again, so re-applying a day changes nothing.
"""

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.functions.time import utc_day
from tableshape.operators.cohort import valid_patient_events
from tableshape.plans._runtime import fresh_folder, input_bytes
from tableshape.sources.paths import path_exists
from tableshape.sources.tables import read_table

KEYS = ["patient_id", "birth_date", "gender"]
EVENTS_TYPE = "array<struct<date:date,system:string,code:string>>"
DOCUMENTS = f"patient_id string, birth_date date, gender string, events {EVENTS_TYPE}, bucket int"
# Bytes of diagnoses files for each task that merges documents; a bucket with more is split.
PART_BYTES = 32 * 1024 * 1024


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet table at ``path``, empty where nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def current_documents(spark: SparkSession, store: str) -> DataFrame:
    """The stored documents, one row per (patient_id, birth_date, gender)."""
    return _stored(spark, f"{store}/documents", DOCUMENTS).select(*KEYS, "events")


def _day_start(day) -> Column:
    """Midnight UTC at the start of ``day`` (a date), as a timestamp."""
    return F.timestamp_seconds(F.unix_date(F.lit(day)).cast("long") * 86400)


def pending_days(spark: SparkSession, diagnoses: DataFrame, store: str) -> DataFrame:
    """``load_day`` values of ``diagnoses`` later than every applied day.

    The bound on ``loaded_at`` is pushed down to the scan, which skips the row groups of applied days.
    """
    last = _stored(spark, f"{store}/applied", "load_day date").agg(F.max("load_day")).first()[0]
    rows = diagnoses if last is None else diagnoses.where(
        F.col("loaded_at") >= _day_start(last + datetime.timedelta(days=1)))
    return rows.where("loaded_at is not null").select(utc_day("loaded_at").alias("load_day")).distinct()


def _publish(spark: SparkSession, store: str) -> int:
    """Put the merged documents of the latest batch in place unless that was done; returns its days."""
    batch = _stored(spark, f"{store}/batch", "load_day date")
    days = batch.join(_stored(spark, f"{store}/applied", "load_day date"), "load_day", "left_anti").count()
    if days:
        (_stored(spark, f"{store}/merged", DOCUMENTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{store}/documents"))
        batch.coalesce(1).write.mode("append").parquet(f"{store}/applied")
    return days


def _merged(documents: DataFrame, buckets: int, parts: int) -> DataFrame:
    """One document per key with the events of all its ``documents``.

    Whole documents are shuffled, once: a task gets one of the ``parts`` of a bucket, merges what has
    equal keys there and writes it.
    """
    task = F.col("bucket") * parts + F.pmod(F.xxhash64("patient_id"), F.lit(parts)).cast("int")
    return (documents.withColumn("task", task).repartitionById(buckets * parts, F.col("task"))
            .groupBy("task", "bucket", *KEYS).agg(F.sort_array(F.flatten(F.collect_list("events"))).alias("events"))
            .select(*KEYS, "events", "bucket"))


def _pending(spark: SparkSession, diagnoses: DataFrame, store: str, most: int | None = None) -> list[datetime.date]:
    """The earliest pending load days in order, at most ``most``."""
    days = pending_days(spark, diagnoses, store).orderBy("load_day")
    return [r.load_day for r in (days.limit(most) if most else days).collect()]


def _new_events(patients: DataFrame, diagnoses: DataFrame, days: list[datetime.date]) -> DataFrame:
    """Events of valid patients loaded from the first to the last of ``days``, with their ``load_day``."""
    batch = diagnoses.where((F.col("loaded_at") >= _day_start(days[0]))
                            & (F.col("loaded_at") < _day_start(days[-1] + datetime.timedelta(days=1))))
    return valid_patient_events(patients, batch.withColumn("load_day", utc_day("loaded_at")),
                                distinct_patients=True, keep=("load_day",))


def _apply(spark: SparkSession, events: DataFrame, days: list[datetime.date], store: str, buckets: int, parts: int) -> int:
    """Merge the ``events`` of ``days`` into the stored documents; returns the number of days."""
    bucket = F.pmod(F.hash("patient_id"), F.lit(buckets)).alias("bucket")
    # Each event is a document of its own until the merge: few patients have many in one batch.
    new = events.select(*KEYS, F.array(F.struct("date", "system", "code")).alias("events"), bucket).persist()
    try:
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        old = _stored(spark, f"{store}/documents", DOCUMENTS).where(F.col("bucket").isin(touched))
        (_merged(old.unionByName(new), buckets, parts)
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/merged"))
    finally:
        new.unpersist()
    spark.createDataFrame([(d,) for d in days], "load_day date").coalesce(1).write.mode("overwrite").parquet(f"{store}/batch")
    return _publish(spark, store)


def _parts(diagnoses: DataFrame, buckets: int) -> int:
    """Over how many tasks a bucket is split."""
    return max(1, math.ceil(input_bytes(diagnoses) / buckets / PART_BYTES))


def apply_next(spark: SparkSession, patients: DataFrame, diagnoses: DataFrame, store: str,
               days_per_run: int | None = 1, buckets: int = 64) -> int:
    """Apply the earliest pending load days (at most ``days_per_run``; all when None).

    Returns how many load days were applied (0 when nothing was pending); completing a run that had
    stopped counts as a run of its own. ``buckets``, the number of partitions, must stay the same for a
    store; choose it so that a partition fits a few tasks.
    """
    finished = _publish(spark, store)
    if finished:
        return finished
    days = _pending(spark, diagnoses, store, days_per_run)
    if not days:
        return 0
    return _apply(spark, _new_events(patients, diagnoses, days), days, store, buckets, _parts(diagnoses, buckets))


def apply_all(spark: SparkSession, patients: DataFrame, diagnoses: DataFrame, store: str,
              days_per_run: int | None = 1, buckets: int = 64) -> int:
    """Apply all pending load days, ``days_per_run`` at a time; returns the number of runs that did work.

    Where that takes several runs, the events of all of them are joined to the demographics once and kept
    in order of load day, so that each run reads little more than its own.
    """
    runs = int(_publish(spark, store) > 0)
    days = _pending(spark, diagnoses, store)
    if not days:
        return runs
    events, step = _new_events(patients, diagnoses, days), days_per_run or len(days)
    if len(days) > step:
        folder = fresh_folder(spark, "new-events")
        events.sortWithinPartitions("load_day").write.parquet(folder)
        events = spark.read.parquet(folder)
    for at in range(0, len(days), step):
        some = days[at:at + step]
        _apply(spark, events.where(F.col("load_day").between(some[0], some[-1])), some, store, buckets, _parts(diagnoses, buckets))
        runs += 1
    return runs


def upsert_patient_documents(spark: SparkSession, root: str) -> DataFrame:
    """Build the per-patient document table by merging the diagnoses load by load day, a year of
    pending load days per run, then return the stored table."""
    store = fresh_folder(spark, "patient_document_store")
    patients = read_table(spark, root, "patients", KEYS)
    diagnoses = read_table(spark, root, "diagnoses",
                           ["patient_id", "date", "icd_version", "icd_code", "loaded_at"])
    apply_all(spark, patients, diagnoses, store, days_per_run=366, buckets=16)
    return current_documents(spark, store)
