"""Hourly mean temperature per station over a stream, each hour written once when it closes.

Every micro-batch is reduced to partial sums per (station, hour) and these are stored. Once the
arrival clock passes an hour's closing time, its partial sums are added up and written. Nothing
but native aggregations runs, and an hour costs one row per micro-batch that touched it.

Output layout::

    <output>/sums/attempt=<id>/    partial sums of one micro-batch
    <output>/hours/attempt=<id>/   the hours that closed with it
    <output>/_ledger/              finished micro-batches and the clock each left (see ``commits``)
"""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableshape.functions.measures import f_to_c, is_plausible_f
from tableshape.functions.text import station_key
from tableshape.operators.readings import recorded_epoch
from tableshape.sources.paths import path_exists
from tableshape.streaming.commits import commit, committed_rows, ledger, progress
from tableshape.streaming.readings import CLOSE_AFTER_SECONDS, HOUR_SECONDS, hour_close_seconds

# How far out of order readings may arrive. Copies of a reading arrive at the same instant, so
# telling them apart needs state for this time only.
DEFAULT_SLACK = "10 minutes"
_SUMS = "station string, window_start timestamp, closes long, readings long, sum_c double, n_c long, arrived long"
# The clock, in epoch seconds, once the feed has ended: later than any hour's close.
_ENDED = 1 << 60


def _close_hours(spark: SparkSession, output: str, batch_id: int, attempt: str, since: int, clock: int) -> None:
    """Write the hours that close after ``since`` and by ``clock``, then commit the attempt."""
    if clock > since and path_exists(spark, f"{output}/sums"):
        attempts = ledger(spark, output).select("attempt").union(spark.createDataFrame([(attempt,)], "attempt string"))
        sums = (spark.read.schema(f"{_SUMS}, attempt string").parquet(f"{output}/sums")
                .where((F.col("closes") > since) & (F.col("closes") <= clock)))
        (sums.join(attempts, "attempt", "left_semi").groupBy("station", "window_start")
         .agg(F.sum("readings").alias("readings"), F.try_divide(F.sum("sum_c"), F.sum("n_c")).alias("avg_c"))
         .write.parquet(f"{output}/hours/attempt={attempt}"))
    commit(spark, output, batch_id, attempt, clock)


def station_hourly_temperature_stream(readings: DataFrame, output: str, checkpoint: str,
                                      close_after: int = CLOSE_AFTER_SECONDS,
                                      slack: str = DEFAULT_SLACK, trigger: dict | None = None,
                                      name: str | None = None) -> StreamingQuery:
    """Start the job; ``read_hourly_temperature`` gives the hours closed so far.

    A reading counts for the UTC hour holding its recorded instant when it arrives at most
    ``close_after`` seconds after that hour ends. An hour is written when every arrival up to its
    close has been seen, with ``slack`` for arrivals out of order. When the feed ends, call
    ``close_open_hours``.
    """
    epoch = recorded_epoch()
    closes = hour_close_seconds(epoch, close_after)
    rows = (readings.withWatermark("ingested_at", slack).select(
        "reading_id", "ingested_at", station_key("RecordLocation").alias("station"),
        F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(HOUR_SECONDS))).alias("window_start"),
        closes.alias("closes"),
        F.when(is_plausible_f(F.col("Temperature")), f_to_c("Temperature")).alias("c"))
        .dropDuplicatesWithinWatermark(["reading_id"]))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, since = progress(spark, output)
        if batch_id <= last:
            return
        attempt = uuid.uuid4().hex
        counts = (F.col("station").isNotNull() & F.col("closes").isNotNull()
                  & (F.unix_micros("ingested_at") <= F.col("closes") * 1000000))
        # Rows that count for no hour still move the clock; they share one group without a station.
        key = [F.when(counts, F.col(k)).alias(k) for k in ("station", "window_start", "closes")]
        behind = F.unix_seconds(F.timestamp_seconds(F.max("arrived")) - F.expr(f"INTERVAL {slack}"))
        seen = Observation()  # the clock is read off the sums while they are written
        (batch.groupBy(*key).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("c").alias("sum_c"), F.count("c").alias("n_c"),
            F.max(F.unix_seconds("ingested_at")).alias("arrived"))
         .observe(seen, behind.alias("clock")).write.parquet(f"{output}/sums/attempt={attempt}"))
        _close_hours(spark, output, batch_id, attempt, since, max(since, seen.get["clock"] or 0))

    writer = rows.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def close_open_hours(spark: SparkSession, output: str) -> None:
    """The feed has ended: write all hours still open. Call it while the job is stopped.

    Calling it again changes nothing. Readings that come later count for no hour.
    """
    last, since = progress(spark, output)
    if since < _ENDED:
        _close_hours(spark, output, last, uuid.uuid4().hex, since, _ENDED)


def read_hourly_temperature(spark: SparkSession, output: str) -> DataFrame:
    """``(station, window_start, readings, avg_c)`` of all closed hours.

    ``avg_c`` averages plausible temperatures only and is NULL when there are none.
    """
    return committed_rows(spark, output, "hours",
                          "station string, window_start timestamp, readings long, avg_c double")
