"""Sensor readings: de-duplication, recorded instants, feed quality and station summaries.

Readings repeat only when a whole file arrived twice, and copies are identical in every
column. Filters therefore commute with de-duplication and run first, before any shuffle;
aggregates over distinct readings first reduce to one row per ``reading_id`` (a hash
shuffle on that id, which spreads even a station holding a large share of the rows).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshape.functions.measures import f_to_c, is_plausible_f
from tableshape.functions.text import station_key
from tableshape.functions.time import local_date, local_day, local_hour, local_to_epoch, utc_hour

LATE_AFTER_SECONDS = 3600


def recorded_epoch() -> Column:
    """Epoch seconds of RecordedDate + RecordedTime on the Honolulu clock, NULL if unusable."""
    return local_to_epoch(F.col("RecordedDate"), F.col("RecordedTime"))


def lag_micros(epoch: Column) -> Column:
    """Microseconds from a recorded instant (epoch seconds) to ``ingested_at``."""
    return F.unix_micros(F.col("ingested_at")) - epoch * 1000000


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id`` (copies are identical, so any copy is the answer)."""
    return readings.dropDuplicates(["reading_id"])


def late_readings(readings: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``(reading_id, lag_seconds)`` for readings ingested more than ``after_seconds`` after
    they were recorded; the lag is truncated to whole seconds."""
    lag = lag_micros(recorded_epoch())
    return (readings.select("reading_id", lag.alias("lag"))
            .where(F.col("lag") > after_seconds * 1000000)
            .select("reading_id", (F.col("lag") / 1000000).cast("long").alias("lag_seconds"))
            .dropDuplicates(["reading_id"]))


def quality_report(readings: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per source file: rows, distinct readings and counts of each defect over distinct readings."""
    epoch = recorded_epoch()
    temp = F.col("Temperature")
    flags = readings.select(
        "source_file", "reading_id",
        F.col("RecordLocation").isNull().cast("int").alias("location_missing"),
        temp.isNull().cast("int").alias("temperature_missing"),
        (temp.isNotNull() & ~is_plausible_f(temp)).cast("int").alias("temperature_implausible"),
        epoch.isNull().cast("int").alias("instant_unparsed"),
        F.coalesce(lag_micros(epoch) > after_seconds * 1000000, F.lit(False)).cast("int").alias("late"))
    defects = ["location_missing", "temperature_missing", "temperature_implausible",
               "instant_unparsed", "late"]
    per_reading = flags.groupBy("source_file", "reading_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in defects])
    return per_reading.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("readings"),
        *[F.sum(c).cast("long").alias(c) for c in defects])


def station_daily_temperature(readings: DataFrame) -> DataFrame:
    """Per station and local date: readings, plausible measurements and their Celsius range."""
    r = (readings.select("reading_id", station_key("RecordLocation").alias("station"),
                         local_date("RecordedDate").alias("local_date"), "Temperature")
         .where(F.col("station").isNotNull() & F.col("local_date").isNotNull())
         .dropDuplicates(["reading_id"]))
    c = F.when(is_plausible_f(F.col("Temperature")), f_to_c("Temperature"))
    return (r.withColumn("c", c).groupBy("station", "local_date").agg(
        F.count(F.lit(1)).alias("readings"), F.count("c").alias("measured"),
        F.min("c").alias("min_c"), F.max("c").alias("max_c"), F.avg("c").alias("avg_c")))


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Per station key: distinct raw spellings and distinct readings.

    Three partial aggregations, each keyed more coarsely than the last, instead of one
    aggregate with two distinct counts (which would duplicate every row).
    """
    r = (readings.select("reading_id", "RecordLocation",
                         station_key("RecordLocation").alias("station"))
         .where(F.col("station").isNotNull()))
    per_spelling = (r.distinct()
                    .groupBy("station", "RecordLocation").agg(F.count(F.lit(1)).alias("n")))
    return per_spelling.groupBy("station").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("readings"))


def station_spelling_map(readings: DataFrame) -> DataFrame:
    """Per station key and raw spelling: its distinct readings and the station's canonical
    spelling, the one with the most distinct readings (ties to the smallest text).

    Spellings are counted first (one row per station and spelling), so the ranking window
    per station sees one row per spelling, however many readings a station has.
    """
    r = (readings.select("reading_id", "RecordLocation",
                         station_key("RecordLocation").alias("station"))
         .where(F.col("station").isNotNull()).distinct())
    per_spelling = r.groupBy("station", "RecordLocation").agg(F.count(F.lit(1)).alias("readings"))
    best = Window.partitionBy("station").orderBy(F.col("readings").desc(), F.col("RecordLocation"))
    return per_spelling.select(
        "station", F.col("RecordLocation").alias("spelling"), "readings",
        F.first("RecordLocation").over(best.rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing))
        .alias("canonical"))


def daylight_radiation(cleaned: DataFrame, recorded: str = "HST_COL1",
                       sunrise: str = "HST_COL2", sunset: str = "HST_COL3") -> DataFrame:
    """Per station: distinct readings whose recorded, sunrise and sunset instants all parse,
    how many fall between sunrise (inclusive) and sunset (exclusive), and the mean radiation
    by day and by night. Radiation at night is a sign of a faulty or misplaced sensor.

    Takes readings cleaned with the sample spec (epoch seconds of the recorded time, sunrise
    and sunset on the recorded date) and keys stations by ``station_key`` of the raw name.
    """
    day = (F.col(recorded) >= F.col(sunrise)) & (F.col(recorded) < F.col(sunset))
    r = (cleaned.where(F.col("station").isNotNull() & F.col(recorded).isNotNull()
                       & F.col(sunrise).isNotNull() & F.col(sunset).isNotNull())
         .dropDuplicates(["reading_id"])
         .select("station", day.alias("day"), "Radiation"))
    return r.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("day"), 1)).alias("daylight"),
        F.avg(F.when(F.col("day"), F.col("Radiation"))).alias("day_radiation"),
        F.avg(F.when(~F.col("day"), F.col("Radiation"))).alias("night_radiation"))


def hourly_radiation_profile(readings: DataFrame) -> DataFrame:
    """Mean and maximum radiation per station and local hour of day over distinct readings."""
    r = (readings.select("reading_id", station_key("RecordLocation").alias("station"),
                         local_hour(recorded_epoch()).alias("hour"), "Radiation")
         .where(F.col("station").isNotNull() & F.col("hour").isNotNull()
                & F.col("Radiation").isNotNull())
         .dropDuplicates(["reading_id"]))
    return r.groupBy("station", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("Radiation").alias("avg_radiation"),
        F.max("Radiation").alias("max_radiation"))


def temperature_violations(readings: DataFrame) -> DataFrame:
    """Distinct readings whose temperature is missing or outside -60..140 F, with a reason."""
    t = F.col("Temperature")
    reason = F.when(t.isNull(), "missing").when(~is_plausible_f(t), "implausible")
    return (readings.select("reading_id", "Temperature", reason.alias("reason"))
            .where(F.col("reason").isNotNull()).dropDuplicates(["reading_id"]))


def station_gaps(readings: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Per station: distinct recorded instants and the largest gap between consecutive ones.

    Two levels keep every window small even when one station holds a large share of all
    readings: instants are bucketed by ``bucket_seconds`` and the gaps inside a bucket come
    from a window over (station, bucket), which holds at most ``bucket_seconds`` distinct
    instants; gaps across buckets come from a window over the per-bucket (first, last)
    summaries, one row per bucket.
    """
    inst = (readings.select(station_key("RecordLocation").alias("station"),
                            recorded_epoch().alias("t"))
            .where(F.col("station").isNotNull() & F.col("t").isNotNull())
            .withColumn("bucket", F.floor(F.col("t") / bucket_seconds))
            .distinct())
    w_in = Window.partitionBy("station", "bucket").orderBy("t")
    per_bucket = (inst.withColumn("gap", F.col("t") - F.lag("t").over(w_in))
                  .groupBy("station", "bucket")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"),
                       F.max("t").alias("last"), F.max("gap").alias("inner_gap")))
    w_across = Window.partitionBy("station").orderBy("bucket")
    joined = per_bucket.withColumn("cross_gap", F.col("first") - F.lag("last").over(w_across))
    return joined.groupBy("station").agg(
        F.sum("n").alias("instants"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).cast("long").alias("max_gap_seconds"))


def arrivals_per_hour(readings: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC arrival hour: rows, distinct readings, distinct source files, and distinct
    readings ingested more than ``after_seconds`` after they were recorded.

    Copies share their arrival time and file, so counting is done in three partial
    aggregations (per reading, per file, per hour) rather than with distinct aggregates.
    """
    late = F.coalesce(lag_micros(recorded_epoch()) > after_seconds * 1000000, F.lit(False))
    r = readings.select(utc_hour("ingested_at").alias("arrival_hour"), "source_file", "reading_id",
                        late.cast("int").alias("late"))
    per_reading = r.groupBy("arrival_hour", "source_file", "reading_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("late").alias("late"))
    per_file = per_reading.groupBy("arrival_hour", "source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("readings"), F.sum("late").alias("late"))
    return per_file.groupBy("arrival_hour").agg(
        F.sum("rows").alias("rows"), F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("files"), F.sum("late").alias("late"))


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once, with their source file and number of copies."""
    return (readings.groupBy("reading_id", "source_file").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile Celsius per station (plausible values only).

    Per-station quantile sketches are partially aggregated before the shuffle, so a
    dominant station costs one mergeable sketch per task, not one task's worth of rows.
    """
    r = (readings.select("reading_id", station_key("RecordLocation").alias("station"), "Temperature")
         .where(F.col("station").isNotNull() & is_plausible_f(F.col("Temperature")))
         .dropDuplicates(["reading_id"]))
    q = F.percentile_approx(f_to_c("Temperature"), [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("station").agg(q.alias("q"))
            .select("station", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def last_reading_before(readings: DataFrame, reports: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each report with its station's latest reading recorded at or before ``received_at``.

    One row per report: ``report_id, reading_id, recorded_at, temperature_f, radiation``, all
    but the first NULL when the station has no earlier reading. Ties go to the largest
    ``reading_id``; a report or reading without a station never matches.

    Readings and reports are laid on one time line and cut into (station, bucket) windows, so a
    station holding a large share of the rows is spread over many tasks. What earlier buckets
    leave behind is one reading per bucket, carried forward in a window over those alone.
    """
    bucket = F.floor(F.col("at") / (bucket_seconds * 1000000))
    epoch = recorded_epoch()
    recorded = (readings.select(
        station_key("RecordLocation").alias("station"), (epoch * 1000000).alias("at"),
        F.lit(None).cast("long").alias("report_id"),
        F.struct(epoch.alias("t"), "reading_id", "Temperature", "Radiation").alias("reading"))
        .where(F.col("station").isNotNull() & F.col("at").isNotNull()))
    received = reports.select(
        station_key("station.name").alias("station"), F.unix_micros("received_at").alias("at"),
        "report_id").withColumn("reading", F.lit(None).cast(recorded.schema["reading"].dataType))
    line = recorded.unionByName(received).withColumn("bucket", bucket)
    # RANGE frames take equal instants together, so a reading at the report's instant counts.
    within = (Window.partitionBy("station", "bucket").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy("station").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (line.where(F.col("station").isNotNull()).groupBy("station", "bucket")
               .agg(F.max("reading").alias("latest"))
               .select("station", "bucket", F.max("latest").over(earlier).alias("carried")))
    found = (line.withColumn("reading", F.max("reading").over(within))
             .where(F.col("report_id").isNotNull())
             .join(carried, ["station", "bucket"], "left")
             .select("report_id", F.coalesce("reading", "carried").alias("r")))
    return found.select("report_id", "r.reading_id", F.timestamp_seconds("r.t").alias("recorded_at"),
                        F.col("r.Temperature").alias("temperature_f"),
                        F.col("r.Radiation").alias("radiation"))


def feed_agreement(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Per station and local date: how many plausible temperatures the logger files and the
    nested reports hold, and the mean Celsius of each feed.

    Both feeds go through one aggregation, so no join is needed and a feed without values on a
    day gives a count of 0 and a NULL mean.
    """
    logged = (readings.select("reading_id", station_key("RecordLocation").alias("station"),
                              local_date("RecordedDate").alias("local_date"),
                              F.col("Temperature").alias("f"))
              .where(F.col("station").isNotNull() & F.col("local_date").isNotNull()
                     & is_plausible_f(F.col("f")))
              .dropDuplicates(["reading_id"])
              .select("station", "local_date", f_to_c("f").alias("reading_c"),
                      F.lit(None).cast("double").alias("sample_c")))
    sampled = (reports.select(station_key("station.name").alias("station"),
                              local_day("received_at").alias("local_date"),
                              F.explode("samples.temperature_f").alias("f"))
               .where(F.col("station").isNotNull() & is_plausible_f(F.col("f")))
               .select("station", "local_date", F.lit(None).cast("double").alias("reading_c"),
                       f_to_c("f").alias("sample_c")))
    return logged.unionByName(sampled).groupBy("station", "local_date").agg(
        F.count("reading_c").alias("readings"), F.count("sample_c").alias("samples"),
        F.avg("reading_c").alias("readings_c"), F.avg("sample_c").alias("samples_c"))


def _local_date_of(epoch: Column) -> Column:
    """The Honolulu calendar day of an instant in epoch seconds."""
    return F.date_from_unix_date(F.floor((epoch - 36000) / 86400).cast("int"))


def daily_insolation(readings: DataFrame, longest_gap: int = 3600) -> DataFrame:
    """Solar energy received per station and local day, by the trapezoid rule.

    Readings of one station at one instant count as one with their mean. Consecutive instants are joined
    when at most ``longest_gap`` seconds apart; ``covered_seconds`` says how much of the day that is.
    Windows hold one station's instants of one day.
    """
    at = (readings.select("reading_id", station_key("RecordLocation").alias("station"), recorded_epoch().alias("t"), "Radiation")
          .where("station is not null and t is not null and Radiation is not null").dropDuplicates(["reading_id"])
          .groupBy("station", "t").agg(F.avg("Radiation").alias("radiation"))
          .withColumn("local_date", _local_date_of(F.col("t"))))
    before = Window.partitionBy("station", "local_date").orderBy("t")
    gap = F.col("t") - F.lag("t").over(before)
    mean = (F.col("radiation") + F.lag("radiation").over(before)) / 2
    joined = at.withColumns({"gap": gap, "mean": mean}).withColumn("gap", F.when(F.col("gap") <= longest_gap, F.col("gap")))
    return joined.groupBy("station", "local_date").agg(
        F.count(F.lit(1)).alias("instants"), F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("covered_seconds"),
        F.coalesce(F.sum(F.col("mean") * F.col("gap") / 3600), F.lit(0.0)).alias("energy_wh"))


def report_outages(reports: DataFrame, longest_hours: int = 24) -> DataFrame:
    """``(station, outage_start, outage_end)`` where a station sent no report for over ``longest_hours``.

    Reports are first reduced to the first and last of each station and bucket of that many hours: an
    outage always lies between two buckets. The window then holds one row per bucket.
    """
    width = longest_hours * 3600 * 1000000
    micros = F.unix_micros("received_at")
    ends = (reports.select(station_key("station.name").alias("station"), micros.alias("at"))
            .where("station is not null and at is not null")
            .groupBy("station", F.floor(F.col("at") / width).alias("bucket"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    before = F.lag("last").over(Window.partitionBy("station").orderBy("bucket"))
    return (ends.withColumn("before", before).where(F.col("first") - F.col("before") > width)
            .select("station", F.timestamp_micros("before").alias("outage_start"), F.timestamp_micros("first").alias("outage_end")))


def readings_in_outages(readings: DataFrame, outages: DataFrame) -> DataFrame:
    """What each station's logger recorded during each of its outages; outages without readings stay.

    Outages and readings meet by station and UTC day, so a long outage, or a station with a large share of
    the readings, is spread over many tasks; sums are taken before the results come together.
    """
    day = 86400
    start, end = F.unix_micros("outage_start"), F.unix_micros("outage_end")
    days = outages.select("station", start.alias("start"), end.alias("end"), F.explode(F.sequence(
        F.floor(start / 1000000 / day), F.floor(end / 1000000 / day))).alias("day"))
    recorded = (readings.select("reading_id", station_key("RecordLocation").alias("station"), recorded_epoch().alias("t"),
                                "Temperature", "Radiation")
                .where("station is not null and t is not null").withColumn("day", F.floor(F.col("t") / day)))
    inside = (recorded.join(days, ["station", "day"])
              .where((F.col("t") * 1000000 > F.col("start")) & (F.col("t") * 1000000 < F.col("end")))
              .dropDuplicates(["reading_id"]))
    found = inside.groupBy("station", "start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(is_plausible_f(F.col("Temperature")), f_to_c("Temperature"))).alias("avg_c"),
        F.avg("Radiation").alias("avg_radiation"))
    return (outages.withColumn("start", start).join(found, ["station", "start"], "left")
            .select("station", "outage_start", "outage_end", F.coalesce("readings", F.lit(0)).alias("readings"),
                    "avg_c", "avg_radiation"))


SEASONAL_FIELDS = ("Temperature", "Radiation", "Pressure", "Humidity", "Speed")


def seasonal_outliers(readings: DataFrame, store: Callable[[DataFrame], DataFrame], fields=SEASONAL_FIELDS,
                      times: float = 6, least: int = 10) -> DataFrame:
    """Values farther from normal than ``times`` the usual distance, by station, month and local hour.

    Normal is the median of a group, the usual distance (``spread``) the median distance from it; both are
    exact and not moved by the outliers themselves. Groups with fewer than ``least`` values or no spread
    are left out. Returns ``reading_id, field, value, normal, spread``.

    All fields share one pass for the medians and one for the spreads, over value counts that are summed
    before the shuffle; the groups are few (288 per station) and joined back to the readings. ``store``
    writes a table and reads it back, so that readings are parsed once and Spark knows the sizes.
    """
    t = recorded_epoch()
    group = ["station", "month", "hour"]
    rows = store(readings.select(
        "reading_id", station_key("RecordLocation").alias("station"), F.month(_local_date_of(t)).alias("month"),
        local_hour(t).alias("hour"), *[F.col(f).cast("double").alias(f) for f in fields])
        .where("station is not null and hour is not null").dropDuplicates(["reading_id"]))

    def median(value: str) -> Column:
        return F.expr(f"percentile_disc(0.5) within group (order by {value})")

    normal = store(rows.groupBy(*group).agg(*[median(f).alias(f"{f}_normal") for f in fields],
                                            *[F.count(f).alias(f"{f}_count") for f in fields]))
    placed = rows.join(normal, group)
    spread = store(placed.groupBy(*group).agg(*[median(f"abs({f} - {f}_normal)").alias(f"{f}_spread") for f in fields]))
    found = [F.when((F.col(f"{f}_count") >= least) & (F.col(f"{f}_spread") > 0)
                    & (F.abs(F.col(f) - F.col(f"{f}_normal")) > times * F.col(f"{f}_spread") + 1e-6),
                    F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.col(f"{f}_normal").alias("normal"),
                             F.col(f"{f}_spread").alias("spread"))) for f in fields]
    return placed.join(spread, group).select("reading_id", F.inline(F.array_compact(F.array(*found))))
