"""Stream jobs over files landed in arrival order, stopped and restarted halfway, against
batch computations of the same answers."""

import glob

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag
from tableshape.functions.codes import code_system
from tableshape.functions.measures import f_to_c, is_plausible_f
from tableshape.functions.text import station_key
from tableshape.functions.time import local_to_epoch, utc_day
from tableshape.operators.readings import dedup_readings
from tableshape.operators.rules import SAMPLE_SPEC, apply_rules
from tableshape.sources.tables import read_table
from tableshape.streaming import diagnoses as SD
from tableshape.streaming import hourly as SH
from tableshape.streaming import landed as SL
from tableshape.streaming import readings as SR

ONCE = {"availableNow": True}


def land_and_run(spark, df, order, folder, start, chunks=3):
    """Land ``df`` in ``chunks`` files cut at quantiles of ``order``; run ``start(stream)``
    over the first chunk, stop, land the rest, and run it again."""
    t = order.cast("double")
    cuts = df.select(t.alias("t")).approxQuantile("t", [i / chunks for i in range(1, chunks)], 0.0)
    bounds = [None] + cuts + [None]
    landing = f"{folder}/landing"

    def land(i):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (t > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (t <= bounds[i + 1])
        df.where(cond).coalesce(1).write.mode("append").parquet(landing)

    def stream():
        return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    land(0)
    start(stream()).awaitTermination()
    for i in range(1, chunks):
        land(i)
    start(stream()).awaitTermination()


@pytest.fixture(scope="module")
def readings(spark):
    return read_table(spark, data_dir("odd"), "readings")


def arrival(col="ingested_at"):
    return F.unix_micros(F.col(col))


def test_clean_stream(spark, readings, scratch_dir):
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    land_and_run(spark, readings, arrival(), scratch_dir,
                 lambda s: SR.clean_readings_stream(s, out, cp, trigger=ONCE))
    assert bag(SR.read_stream_output(spark, out).collect()) == \
        bag(apply_rules(dedup_readings(readings), SAMPLE_SPEC).collect())


def test_quarantine_stream(spark, readings, scratch_dir):
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    land_and_run(spark, readings, arrival(), scratch_dir,
                 lambda s: SR.late_reading_quarantine_stream(s, out, cp, trigger=ONCE))
    e = local_to_epoch("RecordedDate", "RecordedTime")
    close = (e - F.pmod(e, F.lit(3600)) + 3 * 3600) * 1000000
    reason = F.when(e.isNull(), "no_instant").when(arrival() > close, "late")
    expected = (dedup_readings(readings)
                .select("reading_id", "source_file", "ingested_at", reason.alias("reason"))
                .where("reason IS NOT NULL"))
    got = SR.read_stream_output(spark, out)
    assert {r.reason for r in got.collect()} == {"no_instant", "late"}
    assert bag(got.collect()) == bag(expected.collect())


def test_no_reading_is_too_late_for_the_clean_stream(spark, readings, scratch_dir):
    """The newest readings land first, the others and copies of all days later."""
    out, cp, landing = (f"{scratch_dir}/{name}" for name in ("out", "cp", "landing"))
    cut = F.lit("2017-01-01").cast("timestamp")
    for part in (readings.where(F.col("ingested_at") >= cut), readings):
        assert part.count()
        part.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(readings.schema).parquet(landing)
        SR.clean_readings_stream(stream, out, cp, trigger=ONCE).awaitTermination()
    assert bag(SR.read_stream_output(spark, out).collect()) == \
        bag(apply_rules(dedup_readings(readings), SAMPLE_SPEC).collect())


def test_hourly_temperature_stream(spark, readings, scratch_dir):
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"

    land_and_run(spark, readings, arrival(), scratch_dir,
                 lambda s: SH.station_hourly_temperature_stream(s, out, cp, trigger=ONCE))
    closed = SH.read_hourly_temperature(spark, out).count()
    SH.close_open_hours(spark, out)
    SH.close_open_hours(spark, out)
    e = local_to_epoch("RecordedDate", "RecordedTime")
    start = e - F.pmod(e, F.lit(3600))
    expected = (dedup_readings(readings)
                .select(station_key("RecordLocation").alias("station"),
                        F.timestamp_seconds(start).alias("window_start"),
                        F.when(is_plausible_f(F.col("Temperature")), f_to_c("Temperature")).alias("c"),
                        (arrival() <= (start + 3 * 3600) * 1000000).alias("on_time"))
                .where("station IS NOT NULL AND window_start IS NOT NULL AND on_time")
                .groupBy("station", "window_start")
                .agg(F.count(F.lit(1)).alias("readings"), F.avg("c").alias("avg_c")))
    got = SH.read_hourly_temperature(spark, out)
    assert 0 < closed <= got.count() == got.select("station", "window_start").distinct().count()
    assert bag(got.collect()) == bag(expected.collect())


def test_hours_stay_open_until_they_close_or_the_feed_ends(spark, readings, scratch_dir):
    """Made-up readings: the second hour's readings arrive while the first has closed."""
    out, cp, landing = (f"{scratch_dir}/{name}" for name in ("out", "cp", "landing"))
    rows = [(1, "Reef", 50.0, "1/1/17", "00:10:00", "2017-01-01 10:11:00"),
            (2, "reef ", 500.0, "1/1/17", "00:20:00", "2017-01-01 12:59:00"),
            (3, "Reef", 50.0, "1/1/17", "00:30:00", "2017-01-01 13:11:00"),
            (4, "Reef", 32.0, "1/1/17", "03:00:00", "2017-01-01 13:12:00")]
    made = (spark.createDataFrame(rows, "reading_id long, RecordLocation string, Temperature double, "
                                        "RecordedDate string, RecordedTime string, at string")
            .withColumn("ingested_at", F.col("at").cast("timestamp")).drop("at"))
    made.coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(made.schema).parquet(landing)
    SH.station_hourly_temperature_stream(stream, out, cp, trigger=ONCE).awaitTermination()

    def hours():
        return sorted((str(r.window_start), r.readings, r.avg_c) for r in SH.read_hourly_temperature(spark, out).collect())

    first = ("2017-01-01 10:00:00", 2, pytest.approx(10.0))
    assert hours() == [first]
    # The last micro-batch has no readings, so the clock stands still and the sums are not looked at again.
    assert [len(glob.glob(f"{out}/{table}/attempt=*")) for table in ("sums", "hours")] == [2, 1]
    SH.close_open_hours(spark, out)
    assert hours() == [first, ("2017-01-01 13:00:00", 1, 0.0)]


def test_code_counts_stream(spark, scratch_dir):
    diagnoses = read_table(spark, data_dir("odd"), "diagnoses")
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    land_and_run(spark, diagnoses, arrival("loaded_at"), scratch_dir,
                 lambda s: SD.code_counts_by_load_day_stream(s, out, cp, trigger=ONCE))
    expected = (diagnoses.groupBy(utc_day("loaded_at").alias("load_day"),
                                  code_system("icd_version").alias("system"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_distinct("patient_id").alias("patients")))
    assert bag(SD.read_code_counts(spark, out).collect()) == bag(expected.collect())


def test_record_of_loaded_lines_is_not_broadcast(spark, scratch_dir):
    lines = spark.range(1, 9).selectExpr(
        "'landing/demo/a.psv' AS file_name", "id AS line_no", "'P' || id || '|1950-01-01|F' AS line", "timestamp_seconds(id) AS landed_at")
    SL.ingest_batch(lines.where("line_no <= 5"), 0, scratch_dir)
    fresh = SL.not_loaded(lines, spark.read.parquet(f"{scratch_dir}/{SL.LEDGER}"))
    assert sorted(r.line_no for r in fresh.collect()) == [6, 7, 8]
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()
