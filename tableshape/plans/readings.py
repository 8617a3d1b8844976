"""Queries and jobs over the sensor ``readings`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tableshape.functions.text import concat_columns as concat_text
from tableshape.functions.text import station_key
from tableshape.functions.time import local_date, local_to_utc_text
from tableshape.operators import readings as RD
from tableshape.operators.nested import attach_header
from tableshape.operators.rules import SAMPLE_SPEC, apply_rules, plan_rules
from tableshape.plans._runtime import fresh_folder, partitions_for
from tableshape.plans._sql import honolulu_date, honolulu_epoch, station
from tableshape.sources.files import NULL_TEXT, preview, query, read_delimited, write_csv
from tableshape.sources.tables import read_table

HST_OUTPUTS = ["HST_COL1", "HST_COL2", "HST_COL3"]


def _readings(spark, root, columns=None):
    return read_table(spark, root, "readings", columns)


def cleaned_schema(readings_schema: StructType, outputs=HST_OUTPUTS) -> StructType:
    return StructType(list(readings_schema.fields) + [StructField(n, LongType()) for n in outputs])


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading cleaned with the five-rule sample spec: one projection, no shuffle."""
    return apply_rules(_readings(spark, root), SAMPLE_SPEC)


def clean_csv_job(spark: SparkSession, spec, readings: DataFrame, output: str,
                  compression: str = "gzip") -> None:
    """Validate ``spec`` against the input's columns, apply it once, and write a headerless
    CSV folder (gzip by default). Fails before any data is read when the spec is unusable,
    and at write time when ``output`` already exists."""
    plan_rules(spec, readings.columns)
    write_csv(apply_rules(readings, spec), output, header=False, mode="errorifexists",
              compression=compression)


def clean_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean every reading with the five-rule sample spec into a gzip CSV folder; read it back."""
    readings = _readings(spark, root)
    out = fresh_folder(spark, "clean_readings")
    clean_csv_job(spark, SAMPLE_SPEC, readings, out)
    return read_delimited(spark, out, header=False, schema=cleaned_schema(readings.schema),
                          null_value=NULL_TEXT, multiline=True)


def reading_utc_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct reading's Honolulu recorded date and time as UTC wall-clock text."""
    r = _readings(spark, root, ["reading_id", "RecordedDate", "RecordedTime"])
    return r.select("reading_id", local_to_utc_text("RecordedDate", "RecordedTime")
                    .alias("recorded_utc")).dropDuplicates(["reading_id"])


READING_UTC_TEXT_SQL = f"""
SELECT DISTINCT reading_id,
       strftime(make_timestamp(CAST({honolulu_epoch('RecordedDate', 'RecordedTime')} AS BIGINT) * 1000000),
                '%Y-%m-%d %H:%M:%S') AS recorded_utc
FROM readings
"""


def concat_columns(spark: SparkSession, root: str) -> DataFrame:
    """RecordedDate immediately followed by RecordedTime for each distinct reading."""
    r = _readings(spark, root, ["reading_id", "RecordedDate", "RecordedTime"])
    return (r.select("reading_id", concat_text("RecordedDate", "RecordedTime").alias("joined"))
            .dropDuplicates(["reading_id"]))


CONCAT_COLUMNS_SQL = """
SELECT DISTINCT reading_id, RecordedDate || RecordedTime AS joined FROM readings
"""


def preview_readings(spark: SparkSession, root: str) -> DataFrame:
    """The first ten readings rows by reading id."""
    return preview(_readings(spark, root), 10, order_by="reading_id")


PREVIEW_READINGS_SQL = """
SELECT * FROM readings ORDER BY reading_id LIMIT 10
"""


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each reading once, all columns unchanged."""
    return RD.dedup_readings(_readings(spark, root))


DEDUP_READINGS_SQL = """
SELECT DISTINCT * FROM readings
"""


def repeated_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered more than once, with how many copies arrived."""
    return RD.repeated_readings(_readings(spark, root, ["reading_id", "source_file"]))


REPEATED_READINGS_SQL = """
SELECT reading_id, any_value(source_file) AS source_file, count(*) AS copies
FROM readings GROUP BY 1 HAVING count(*) > 1
"""


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrived more than an hour after they were recorded, with the delay."""
    return RD.late_readings(_readings(spark, root, ["reading_id", "RecordedDate", "RecordedTime",
                                                    "ingested_at"]))


LATE_READINGS_SQL = f"""
SELECT DISTINCT reading_id, CAST(trunc((epoch_us(ingested_at) - e * 1000000) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e FROM readings)
WHERE e IS NOT NULL AND epoch_us(ingested_at) - e * 1000000 > 3600000000
"""


def reading_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed source file: readings and counts of each kind of defect."""
    return RD.quality_report(_readings(spark, root))


READING_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e FROM readings),
     d AS (SELECT DISTINCT * FROM r)
SELECT source_file, (SELECT count(*) FROM r WHERE r.source_file = d.source_file) AS rows,
       count(*) AS readings,
       count(*) FILTER (WHERE RecordLocation IS NULL) AS location_missing,
       count(*) FILTER (WHERE Temperature IS NULL) AS temperature_missing,
       count(*) FILTER (WHERE Temperature IS NOT NULL AND NOT (Temperature BETWEEN -60 AND 140)) AS temperature_implausible,
       count(*) FILTER (WHERE e IS NULL) AS instant_unparsed,
       count(*) FILTER (WHERE epoch_us(ingested_at) - e * 1000000 > 3600000000) AS late
FROM d GROUP BY source_file
"""


def station_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, max and mean Celsius per station from deduplicated plausible readings."""
    return RD.station_daily_temperature(_readings(spark, root, [
        "reading_id", "RecordLocation", "RecordedDate", "Temperature"]))


STATION_DAILY_TEMPERATURE_SQL = f"""
SELECT station, local_date, count(*) AS readings, count(c) AS measured,
       min(c) AS min_c, max(c) AS max_c, avg(c) AS avg_c
FROM (SELECT DISTINCT reading_id, {station('RecordLocation')} AS station,
             {honolulu_date('RecordedDate')} AS local_date,
             CASE WHEN Temperature BETWEEN -60 AND 140 THEN (Temperature - 32) / 1.8 END AS c
      FROM readings)
WHERE station IS NOT NULL AND local_date IS NOT NULL GROUP BY 1, 2
"""


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """How many different raw spellings each station has, with its distinct readings."""
    return RD.station_name_variants(_readings(spark, root, ["reading_id", "RecordLocation"]))


STATION_NAME_VARIANTS_SQL = f"""
SELECT {station('RecordLocation')} AS station, count(DISTINCT RecordLocation) AS spellings,
       count(DISTINCT reading_id) AS readings
FROM readings WHERE RecordLocation IS NOT NULL GROUP BY 1
"""


def station_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    """Every raw spelling of each station with its readings and the station's canonical
    spelling, to feed a correction table back to the loggers."""
    return RD.station_spelling_map(_readings(spark, root, ["reading_id", "RecordLocation"]))


STATION_SPELLING_MAP_SQL = f"""
WITH s AS (SELECT {station('RecordLocation')} AS station, RecordLocation AS spelling,
                  count(DISTINCT reading_id) AS readings
           FROM readings WHERE RecordLocation IS NOT NULL GROUP BY 1, 2)
SELECT station, spelling, readings,
       first_value(spelling) OVER (PARTITION BY station ORDER BY readings DESC, spelling
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS canonical
FROM s
"""


# The sample spec's time rules alone: recorded time, sunrise and sunset to epoch seconds.
TIME_SPEC = {"spec_version": SAMPLE_SPEC["spec_version"],
             "transforms": [r for r in SAMPLE_SPEC["transforms"] if r["operation"] == "hst-to-unix"]}


def station_daylight_radiation(spark: SparkSession, root: str) -> DataFrame:
    """Per station: readings by day and by night (between the day's sunrise and sunset) and
    the mean radiation of each, to spot sensors that report sunlight in the dark."""
    r = _readings(spark, root, ["reading_id", "RecordLocation", "RecordedDate", "RecordedTime",
                                "TimeSunRise", "TimeSunSet", "Radiation"])
    keyed = r.withColumn("station", station_key("RecordLocation"))
    return RD.daylight_radiation(apply_rules(keyed, TIME_SPEC))


STATION_DAYLIGHT_RADIATION_SQL = f"""
SELECT station, count(*) AS readings, count(*) FILTER (WHERE day) AS daylight,
       avg(CASE WHEN day THEN Radiation END) AS day_radiation,
       avg(CASE WHEN NOT day THEN Radiation END) AS night_radiation
FROM (SELECT DISTINCT reading_id, station, Radiation, e >= rise AND e < sett AS day
      FROM (SELECT reading_id, Radiation, {station('RecordLocation')} AS station,
                   {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e,
                   {honolulu_epoch('RecordedDate', 'TimeSunRise')} AS rise,
                   {honolulu_epoch('RecordedDate', 'TimeSunSet')} AS sett
            FROM readings)
      WHERE station IS NOT NULL AND e IS NOT NULL AND rise IS NOT NULL AND sett IS NOT NULL)
GROUP BY 1
"""


def hourly_radiation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean solar radiation per station and local hour of day."""
    return RD.hourly_radiation_profile(_readings(spark, root, [
        "reading_id", "RecordLocation", "RecordedDate", "RecordedTime", "Radiation"]))


HOURLY_RADIATION_PROFILE_SQL = f"""
SELECT station, hour, count(*) AS readings, avg(Radiation) AS avg_radiation, max(Radiation) AS max_radiation
FROM (SELECT DISTINCT reading_id, {station('RecordLocation')} AS station,
             CAST(((e - 36000) % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour, Radiation
      FROM (SELECT *, {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e FROM readings))
WHERE station IS NOT NULL AND hour IS NOT NULL AND Radiation IS NOT NULL GROUP BY 1, 2
"""


def temperature_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose temperature is missing or physically implausible."""
    return RD.temperature_violations(_readings(spark, root, ["reading_id", "Temperature"]))


TEMPERATURE_RANGE_VIOLATIONS_SQL = """
SELECT DISTINCT reading_id, Temperature,
       CASE WHEN Temperature IS NULL THEN 'missing' ELSE 'implausible' END AS reason
FROM readings WHERE Temperature IS NULL OR NOT (Temperature BETWEEN -60 AND 140)
"""


def station_reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each station's longest silence between consecutive recorded instants."""
    return RD.station_gaps(_readings(spark, root, ["RecordLocation", "RecordedDate", "RecordedTime"]))


STATION_READING_GAPS_SQL = f"""
SELECT station, count(*) AS instants, max(gap) AS max_gap_seconds
FROM (SELECT station, e, e - lag(e) OVER (PARTITION BY station ORDER BY e) AS gap
      FROM (SELECT DISTINCT {station('RecordLocation')} AS station,
                   {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e FROM readings)
      WHERE station IS NOT NULL AND e IS NOT NULL)
GROUP BY 1
"""


def readings_per_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct readings, distinct files and late readings arriving in each UTC hour."""
    return RD.arrivals_per_hour(_readings(spark, root, [
        "reading_id", "source_file", "ingested_at", "RecordedDate", "RecordedTime"]))


READINGS_PER_ARRIVAL_HOUR_SQL = f"""
SELECT make_timestamp(epoch_us(ingested_at) // 3600000000 * 3600000000) AS arrival_hour,
       count(*) AS rows, count(DISTINCT reading_id) AS readings, count(DISTINCT source_file) AS files,
       count(DISTINCT reading_id) FILTER (WHERE epoch_us(ingested_at) - e * 1000000 > 3600000000) AS late
FROM (SELECT *, {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e FROM readings) GROUP BY 1
"""


def attach_spec_header(spark: SparkSession, root: str) -> DataFrame:
    """Every reading row with the version of a one-row spec header attached."""
    header = spark.createDataFrame([(str(SAMPLE_SPEC["spec_version"]),)], "spec_version string")
    return attach_header(_readings(spark, root), header)


ATTACH_SPEC_HEADER_SQL = """
SELECT *, '1.0' AS spec_version FROM readings
"""


# A caller's spec: the sample rules, except that readings keep a readable station name
# (a caller-written ``station-key`` rule) instead of a slug.
CUSTOM_SPEC = {
    "spec_version": "custom",
    "transforms": [{"operation": "station-key", "column": "RecordLocation"}]
    + [r for r in SAMPLE_SPEC["transforms"] if r["operation"] != "slugify"],
}


def custom_transform(spark: SparkSession, root: str) -> DataFrame:
    """Readings cleaned by a spec that mixes a caller-written rule with the built-in ones,
    run as one ``transform`` stage between reading and writing."""
    readings = _readings(spark, root)
    return readings.transform(lambda df: apply_rules(df, CUSTOM_SPEC, {"station-key": station_key}))


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """User SQL over named tables: diagnosis events per patient gender, as an example."""
    views = {"patients": read_table(spark, root, "patients"),
             "diagnoses": read_table(spark, root, "diagnoses")}
    return query(spark, views, """
        SELECT p.gender, count(*) AS events, count(DISTINCT d.patient_id) AS patients
        FROM diagnoses d JOIN patients p ON d.patient_id = p.patient_id
        GROUP BY p.gender""")


SQL_OVER_VIEWS_SQL = """
SELECT p.gender, count(*) AS events, count(DISTINCT d.patient_id) AS patients
FROM diagnoses d JOIN patients p ON d.patient_id = p.patient_id GROUP BY p.gender
"""


def publish_frame(readings: DataFrame, spec=SAMPLE_SPEC) -> DataFrame:
    """Deduplicated, cleaned readings with ``recorded_date`` (local date) for partitioning.

    One range shuffle on (recorded_date, reading_id) serves both the de-duplication (copies
    share both keys) and the partitioned write: each task holds a contiguous run of dates,
    so it writes few files, and a date with many readings is split across tasks. The number
    of ranges follows the input size (``partitions_for``). The rules
    run after the shuffle, once per distinct reading, and the range boundaries are sampled
    from the raw rows with only the cheap date key computed.
    """
    plan_rules(spec, readings.columns)
    keyed = readings.withColumn("recorded_date", local_date("RecordedDate"))
    deduped = (keyed.repartitionByRange(partitions_for(readings), "recorded_date", "reading_id")
               .dropDuplicates(["recorded_date", "reading_id"]))
    cleaned = apply_rules(deduped, spec)
    return cleaned.select(*[c for c in cleaned.columns if c != "recorded_date"], "recorded_date")


def publish_clean_readings_job(readings: DataFrame, output: str, spec=SAMPLE_SPEC) -> None:
    """Write cleaned readings partitioned by ``recorded_date``, replacing only the partitions
    present in this run (NULL dates get a partition of their own). Rerunning gives the same
    table."""
    (publish_frame(readings, spec).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("recorded_date").parquet(output))


def publish_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate and clean all readings and publish them partitioned by local date."""
    out = fresh_folder(spark, "published_readings")
    publish_clean_readings_job(_readings(spark, root), out)
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c != "recorded_date"] + ["recorded_date"]
    return df.select(*cols)


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile Celsius temperature per station."""
    return RD.temperature_quantiles(_readings(spark, root, ["reading_id", "RecordLocation",
                                                            "Temperature"]))


def report_last_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each station report with the station's last logger reading before it."""
    return RD.last_reading_before(
        _readings(spark, root, ["reading_id", "RecordLocation", "RecordedDate", "RecordedTime",
                                "Temperature", "Radiation"]),
        read_table(spark, root, "sensor_reports", ["report_id", "station", "received_at"]))


REPORT_LAST_READING_SQL = f"""
WITH r AS (SELECT {station('RecordLocation')} AS station,
                  {honolulu_epoch('RecordedDate', 'RecordedTime')} AS e, max(reading_id) AS reading_id,
                  arg_max({{'t': Temperature, 'r': Radiation}}, reading_id) AS v
           FROM readings GROUP BY 1, 2 HAVING e IS NOT NULL),
     s AS (SELECT report_id, {station('station.name')} AS station, epoch_us(received_at) AS at
           FROM sensor_reports)
SELECT s.report_id, r.reading_id, make_timestamp(CAST(r.e AS BIGINT) * 1000000) AS recorded_at,
       r.v.t AS temperature_f, r.v.r AS radiation
FROM s ASOF LEFT JOIN r ON s.station = r.station AND s.at >= r.e * 1000000
"""


def station_feed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature per station from its logger files and from its nested reports."""
    return RD.feed_agreement(
        _readings(spark, root, ["reading_id", "RecordLocation", "RecordedDate", "Temperature"]),
        read_table(spark, root, "sensor_reports", ["station", "samples", "received_at"]))


STATION_FEED_AGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT reading_id, {station('RecordLocation')} AS station,
                  {honolulu_date('RecordedDate')} AS local_date, Temperature AS f FROM readings),
     s AS (SELECT {station('station.name')} AS station,
                  CAST(make_timestamp(epoch_us(received_at) - 36000000000) AS DATE) AS local_date,
                  unnest(samples).temperature_f AS f FROM sensor_reports),
     u AS (SELECT station, local_date, (f - 32) / 1.8 AS a, NULL AS b FROM r WHERE f BETWEEN -60 AND 140
           UNION ALL
           SELECT station, local_date, NULL, (f - 32) / 1.8 FROM s WHERE f BETWEEN -60 AND 140)
SELECT station, local_date, count(a) AS readings, count(b) AS samples, avg(a) AS readings_c, avg(b) AS samples_c
FROM u WHERE station IS NOT NULL AND local_date IS NOT NULL GROUP BY 1, 2
"""


def station_daily_insolation(spark: SparkSession, root: str) -> DataFrame:
    """Solar energy per station and local day, from the radiation readings."""
    return RD.daily_insolation(_readings(
        spark, root, ["reading_id", "RecordLocation", "RecordedDate", "RecordedTime", "Radiation"]))


_RECORDED_SQL = f"""
SELECT DISTINCT reading_id, {station('RecordLocation')} AS station, {honolulu_epoch('RecordedDate', 'RecordedTime')} AS t,
       Temperature, Radiation, Pressure, Humidity, Speed FROM readings
WHERE RecordLocation IS NOT NULL AND {honolulu_epoch('RecordedDate', 'RecordedTime')} IS NOT NULL
"""

STATION_DAILY_INSOLATION_SQL = f"""
WITH i AS (SELECT station, t, avg(Radiation) AS r FROM ({_RECORDED_SQL}) WHERE Radiation IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT *, DATE '1970-01-01' + ((t - 36000) // 86400)::INTEGER AS local_date FROM i),
     g AS (SELECT *, t - lag(t) OVER w AS gap, (r + lag(r) OVER w) / 2 AS mean FROM d
           WINDOW w AS (PARTITION BY station, local_date ORDER BY t))
SELECT station, local_date, count(*) AS instants,
       coalesce(sum(gap) FILTER (gap <= 3600), 0)::BIGINT AS covered_seconds,
       coalesce(sum(mean * gap / 3600) FILTER (gap <= 3600), 0) AS energy_wh
FROM g GROUP BY 1, 2
"""


def report_outage_readings(spark: SparkSession, root: str) -> DataFrame:
    """For each silence of more than a day in a station's reports, what its logger recorded meanwhile."""
    return RD.readings_in_outages(
        _readings(spark, root, ["reading_id", "RecordLocation", "RecordedDate", "RecordedTime", "Temperature", "Radiation"]),
        RD.report_outages(read_table(spark, root, "sensor_reports", ["station", "received_at"])))


REPORT_OUTAGE_READINGS_SQL = f"""
WITH s AS (SELECT DISTINCT {station('station.name')} AS station, received_at FROM sensor_reports
           WHERE station.name IS NOT NULL),
     l AS (SELECT station, lag(received_at) OVER (PARTITION BY station ORDER BY received_at) AS outage_start,
                  received_at AS outage_end FROM s),
     o AS (SELECT * FROM l WHERE epoch_us(outage_end) - epoch_us(outage_start) > 86400000000)
SELECT o.station, outage_start, outage_end, count(t) AS readings,
       avg((Temperature - 32) / 1.8) FILTER (Temperature BETWEEN -60 AND 140) AS avg_c, avg(Radiation) AS avg_radiation
FROM o LEFT JOIN ({_RECORDED_SQL}) AS r ON r.station = o.station
     AND t * 1000000 > epoch_us(outage_start) AND t * 1000000 < epoch_us(outage_end)
GROUP BY 1, 2, 3
"""


def seasonal_sensor_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Measured values far from what the station normally shows in that month and hour."""
    def store(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "seasonal-outliers")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    return RD.seasonal_outliers(_readings(
        spark, root, ["reading_id", "RecordLocation", "RecordedDate", "RecordedTime", *RD.SEASONAL_FIELDS]), store)


SEASONAL_SENSOR_OUTLIERS_SQL = f"""
WITH u AS (UNPIVOT (SELECT reading_id, station, month(DATE '1970-01-01' + ((t - 36000) // 86400)::INTEGER) AS month,
                           (t - 36000) % 86400 // 3600 AS hour, Temperature, Radiation, Pressure,
                           Humidity::DOUBLE AS Humidity, Speed FROM ({_RECORDED_SQL}))
           ON Temperature, Radiation, Pressure, Humidity, Speed INTO NAME field VALUE value),
     n AS (SELECT station, month, hour, field, quantile_disc(value, 0.5) AS normal, count(*) AS n FROM u GROUP BY ALL),
     d AS (SELECT *, abs(value - normal) AS distance FROM u JOIN n USING (station, month, hour, field)),
     s AS (SELECT station, month, hour, field, quantile_disc(distance, 0.5) AS spread FROM d GROUP BY ALL)
SELECT reading_id, field, value, normal, spread FROM d JOIN s USING (station, month, hour, field)
WHERE n >= 10 AND spread > 0 AND distance > 6 * spread + 0.000001
"""
