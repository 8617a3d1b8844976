"""Streaming jobs over sensor readings as they arrive, in any order.

Copies of a reading come from a file delivered twice and are identical in every column,
``ingested_at`` included. Whether a reading is new is therefore decided by the rows already
written for the same span of arrival times: no state grows with the feed, and no reading is ever
too late to be taken.

Recorded instants are Honolulu wall-clock text; hours and their closing times are plain
epoch arithmetic and never depend on the session time zone.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableshape.operators.readings import recorded_epoch
from tableshape.operators.rules import SAMPLE_SPEC, apply_rules, plan_rules
from tableshape.sources.paths import path_exists
from tableshape.streaming.commits import commit, committed_rows, progress

HOUR_SECONDS = 3600
CLOSE_AFTER_SECONDS = 2 * HOUR_SECONDS


def _append_new(readings: DataFrame, prepare: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                trigger: dict | None, name: str | None) -> StreamingQuery:
    """Write ``prepare(readings)`` of each micro-batch, each ``reading_id`` once."""
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= progress(spark, output)[0]:
            return
        attempt = uuid.uuid4().hex
        new = batch.dropDuplicates(["reading_id"])
        if path_exists(spark, f"{output}/data"):
            first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
            written = committed_rows(spark, output, "data").where(F.col("ingested_at").between(first, last))
            new = new.join(written.select("reading_id"), "reading_id", "left_anti").select(*batch.columns)
        prepare(new).write.parquet(f"{output}/data/attempt={attempt}")
        commit(spark, output, batch_id, attempt)

    writer = readings.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The rows that ``clean_readings_stream`` or ``late_reading_quarantine_stream`` wrote so far."""
    return committed_rows(spark, output, "data")


def clean_readings_stream(readings: DataFrame, output: str, checkpoint: str, spec=SAMPLE_SPEC,
                          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Clean readings as they arrive, each reading once; ``read_stream_output`` gives the result.

    The spec is checked against the stream's columns before the query starts. Stops and restarts
    neither lose nor repeat a reading. ``trigger`` is passed to ``DataStreamWriter.trigger``
    (e.g. ``{"availableNow": True}``).
    """
    plan_rules(spec, readings.columns)
    return _append_new(readings, lambda new: apply_rules(new, spec), output, checkpoint, trigger, name)


def hour_close_seconds(epoch: Column, close_after: int = CLOSE_AFTER_SECONDS) -> Column:
    """When the UTC hour holding ``epoch`` closes: its end plus ``close_after`` seconds."""
    return epoch - F.pmod(epoch, F.lit(HOUR_SECONDS)) + HOUR_SECONDS + close_after


def late_reading_quarantine_stream(readings: DataFrame, output: str, checkpoint: str,
                                   close_after: int = CLOSE_AFTER_SECONDS,
                                   trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Divert readings that hourly aggregation cannot use into a quarantine table.

    Reason ``no_instant`` when the recorded date and time do not give an instant, ``late``
    when the reading arrived more than ``close_after`` seconds after the end of its UTC
    hour. Each reading is quarantined once; output columns ``reading_id, source_file,
    ingested_at, reason``.
    """
    epoch = recorded_epoch()
    arrived = F.unix_micros(F.col("ingested_at"))
    reason = (F.when(epoch.isNull(), "no_instant")
              .when(arrived > hour_close_seconds(epoch, close_after) * 1000000, "late"))
    flagged = (readings.select("reading_id", "source_file", "ingested_at", reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    return _append_new(flagged, lambda new: new, output, checkpoint, trigger, name)
