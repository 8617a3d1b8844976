"""Queries over nested ``sensor_reports`` (station struct, tag and sample arrays, battery)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.operators import nested as N
from tableshape.sources.tables import read_table


def _reports(spark, root):
    return read_table(spark, root, "sensor_reports")


def flatten_structs(spark: SparkSession, root: str) -> DataFrame:
    """Every struct leaf of the reports lifted to a column; arrays left as they are."""
    return N.flatten_structs(_reports(spark, root))


FLATTEN_STRUCTS_SQL = """
SELECT report_id, station.name AS station_name, station.code AS station_code,
       station.geo.lat AS station_geo_lat, station.geo.lon AS station_geo_lon,
       station.geo.elevation_m AS station_geo_elevation_m, sensor_tags, samples,
       battery.volts AS battery_volts, battery.charging AS battery_charging, received_at
FROM sensor_reports
"""


def explode_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample of each report, numbered; an empty or NULL list gives one empty row."""
    r = read_table(spark, root, "sensor_reports", ["report_id", "samples"])
    e = N.explode_array(r, "samples", position="sample_no")
    return e.select("report_id", "sample_no", "samples.offset_s", "samples.temperature_f",
                    "samples.radiation", "samples.flags")


EXPLODE_SAMPLES_SQL = """
SELECT report_id, CAST(n AS INTEGER) AS sample_no, s.offset_s, s.temperature_f, s.radiation, s.flags
FROM (SELECT report_id, unnest(samples) AS s, generate_subscripts(samples, 1) AS n
      FROM sensor_reports WHERE len(samples) > 0)
UNION ALL
SELECT report_id, NULL, NULL, NULL, NULL, NULL FROM sensor_reports
WHERE samples IS NULL OR len(samples) = 0
"""


def flatten_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports flattened completely: every struct opened, every array exploded per row."""
    return N.flatten(_reports(spark, root))


def report_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per station code: reports, samples, mean sample temperature and peak radiation."""
    r = (read_table(spark, root, "sensor_reports", ["report_id", "station", "samples"])
         .where(F.col("station.code").isNotNull())
         .select(F.col("station.code").alias("station_code"), "samples"))
    temps = F.filter(F.transform(F.coalesce("samples", F.array()), lambda s: s["temperature_f"]),
                     lambda t: t.isNotNull())
    rads = F.filter(F.transform(F.coalesce("samples", F.array()), lambda s: s["radiation"]),
                    lambda t: t.isNotNull())
    per_report = r.select(
        "station_code", F.coalesce(F.size("samples"), F.lit(0)).alias("n"),
        F.aggregate(temps, F.lit(0.0), lambda acc, t: acc + t).alias("t_sum"),
        F.size(temps).alias("t_n"), F.array_max(rads).alias("r_max"))
    return (per_report.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("n").cast("long").alias("samples"),
        F.try_divide(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature_f"),
        F.max("r_max").alias("max_radiation")))


REPORT_STATION_STATS_SQL = """
WITH r AS (SELECT report_id, station.code AS code, samples FROM sensor_reports WHERE station.code IS NOT NULL),
     s AS (SELECT code, unnest(samples) AS x FROM r)
SELECT r.code AS station_code, count(*) AS reports, sum(coalesce(len(samples), 0)) AS samples,
       (SELECT avg(x.temperature_f) FROM s WHERE s.code = r.code) AS avg_temperature_f,
       (SELECT max(x.radiation) FROM s WHERE s.code = r.code) AS max_radiation
FROM r GROUP BY r.code
"""


def sample_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many samples, and in how many reports, carry each quality flag."""
    r = read_table(spark, root, "sensor_reports", ["report_id", "samples"])
    samples = r.select("report_id", F.explode("samples").alias("s"))
    flags = (samples.select("report_id", F.explode(F.array_distinct("s.flags")).alias("flag"))
             .where(F.col("flag").isNotNull()))
    return flags.groupBy("flag").agg(F.count(F.lit(1)).alias("samples"),
                                     F.count_distinct("report_id").alias("reports"))


SAMPLE_FLAG_COUNTS_SQL = """
SELECT flag, count(*) AS samples, count(DISTINCT report_id) AS reports
FROM (SELECT report_id, unnest(list_distinct(s.flags)) AS flag
      FROM (SELECT report_id, unnest(samples) AS s FROM sensor_reports))
WHERE flag IS NOT NULL GROUP BY 1
"""
