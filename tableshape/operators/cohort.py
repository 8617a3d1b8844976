"""Patients, diagnosis events, timelines, ages and event documents.

Inputs are the raw ``patients (patient_id, birth_date, gender)`` and
``diagnoses (patient_id, date, icd_version, icd_code, ...)`` tables, with dates as text.
A date counts only when it is exactly ``yyyy-MM-dd`` naming a real day.

Diagnoses are skewed: a few patients hold a large share of the rows. Every per-patient
aggregate here is a ``groupBy`` (partial aggregation before the shuffle), and the joins
of events to patients are plain equi-joins that adaptive execution may split when one
key dominates a partition.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshape.functions.codes import code_system
from tableshape.functions.time import age_years, days_between, strict_date, utc_day


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every one of ``columns`` is non-NULL (``''`` passes)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_non_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every one of ``columns`` is neither NULL nor ``''`` (no trimming, so
    ``' '`` passes). Compares lengths of the text form, so it works on any column type."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.length(F.col(c).cast("string")) > 0)
    return df.where(cond)


def timelines(diagnoses: DataFrame) -> DataFrame:
    """``(patient_id, first_date, last_date, length_days)`` per non-NULL diagnoses id.

    First and last valid event date and the days between (0 for one date, NULL when the
    id has no valid date). Repeated rows do not change anything.
    """
    d = diagnoses.where(F.col("patient_id").isNotNull()).select(
        "patient_id", strict_date("date").alias("event_date"))
    return (d.groupBy("patient_id")
            .agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
            .withColumn("length_days", days_between("last_date", "first_date")))


def patient_records_with_age(patients: DataFrame, diagnoses: DataFrame,
                             patient_timelines: DataFrame | None = None) -> DataFrame:
    """Each distinct patients row whose id occurs in diagnoses, with ``age`` at the last event.

    ``age`` is (last valid event date - birth date) days / 365 rounded half away from zero;
    NULL when either date is missing or invalid. Columns: ``patient_id, birth_date`` (raw
    text), ``gender`` (raw), ``age``. Pass ``patient_timelines`` (from ``timelines``) when
    it is already computed.
    """
    tl = patient_timelines if patient_timelines is not None else timelines(diagnoses)
    last = tl.select("patient_id", "last_date")
    records = patients.select("patient_id", "birth_date", "gender").distinct()
    return (records.join(last, "patient_id", "inner")
            .select("patient_id", "birth_date", "gender",
                    age_years(days_between("last_date", strict_date("birth_date"))).alias("age")))


def patient_ages(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """``(patient_id, birth_date, age)`` per distinct ``(patient_id, birth_date text)``.

    Records differing only in gender collapse; the age depends only on id and birth date.
    """
    last = timelines(diagnoses).select("patient_id", "last_date")
    records = patients.select("patient_id", "birth_date").distinct()
    return (records.join(last, "patient_id", "inner")
            .select("patient_id", "birth_date",
                    age_years(days_between("last_date", strict_date("birth_date"))).alias("age")))


def valid_patient_events(patients: DataFrame, diagnoses: DataFrame,
                         distinct_patients: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Diagnoses rows paired with patients rows of equal id, for patients with known demographics.

    Keeps pairs whose birth date parses and whose raw gender is non-NULL (``''`` is a
    gender of its own). With ``distinct_patients`` an exactly repeated patients row pairs
    once; otherwise repeats on either side repeat the pair. Columns: ``patient_id,
    birth_date`` (date), ``gender, date`` (event date, NULL if invalid), ``system, code`` and
    those of diagnoses named in ``keep``.
    """
    p = require_not_null(
        patients.select("patient_id", strict_date("birth_date").alias("birth_date"), "gender"),
        ["birth_date", "gender"])
    if distinct_patients:
        p = p.distinct()
    e = diagnoses.where(F.col("patient_id").isNotNull()).select(
        "patient_id", strict_date("date").alias("date"),
        code_system("icd_version").alias("system"), F.col("icd_code").alias("code"), *keep)
    return e.join(p, "patient_id", "inner").select(
        "patient_id", "birth_date", "gender", "date", "system", "code", *keep)


def nest_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``events``: its ``(date, system, code)`` structs, repeats kept,
    sorted ascending by (date, system, code) with NULLs first.
    """
    ev = F.struct("date", "system", "code")
    return events.groupBy(*keys).agg(F.sort_array(F.collect_list(ev)).alias("events"))


def patient_documents(patients: DataFrame, diagnoses: DataFrame,
                      by_patient: bool = False) -> DataFrame:
    """Event documents of valid patients.

    Grouped by ``(birth_date, gender)`` as the original export does (patients sharing both
    are merged), or with ``by_patient`` one document per distinct
    ``(patient_id, birth_date, gender)`` record. Per-patient documents keep each group to one
    person's history and are the form to use at scale.
    """
    ev = valid_patient_events(patients, diagnoses, distinct_patients=by_patient)
    keys = ["patient_id", "birth_date", "gender"] if by_patient else ["birth_date", "gender"]
    return nest_events(ev, keys)


# Characters of a birth date that stay at each level, from day to decade, and what follows them.
BIRTH_LEVELS = [(10, ""), (7, ""), (4, ""), (3, "0s")]


def coarsened_births(records: DataFrame, at_least: int = 5) -> DataFrame:
    """``records`` (patient_id, birth_date text, gender) with ``birth``, shared by enough patients.

    ``birth`` is the day if ``at_least`` patients share it and the gender, else the month, year or
    decade, counted each time over the records that are still left. Records without enough
    company in their decade are left out.
    """
    released, left = [], records
    for kept, end in BIRTH_LEVELS:
        named = left.withColumn("birth", F.concat(F.substring("birth_date", 1, kept), F.lit(end)))
        groups = named.groupBy("birth", "gender").agg(F.count_distinct("patient_id").alias("sharing"))
        # Each level reads the one before twice, so its rows are stored.
        named = named.join(groups, ["birth", "gender"]).checkpoint()
        released.append(named.where(F.col("sharing") >= at_least).drop("sharing"))
        left = named.where(F.col("sharing") < at_least).drop("sharing", "birth")
    return reduce(DataFrame.unionByName, released)


def deidentified_documents(patients: DataFrame, diagnoses: DataFrame, at_least: int = 5) -> DataFrame:
    """``(birth, gender, events)`` per releasable patient record, without ids or exact event dates.

    Takes distinct patients rows with a real birth date, a gender and at least one diagnoses row.
    ``events`` holds (year, system, code) of each diagnoses row, sorted, NULLs first.
    """
    diagnosed = diagnoses.select("patient_id").distinct()
    records = (patients.select("patient_id", "birth_date", "gender")
               .where(strict_date("birth_date").isNotNull() & F.col("gender").isNotNull())
               .distinct().join(diagnosed, "patient_id", "left_semi"))
    events = diagnoses.select("patient_id", F.struct(
        F.year(strict_date("date")).alias("year"), code_system("icd_version").alias("system"),
        F.col("icd_code").alias("code")).alias("event"))
    return (events.join(coarsened_births(records, at_least), "patient_id")
            .groupBy("patient_id", "birth_date", "gender", "birth")
            .agg(F.sort_array(F.collect_list("event")).alias("events"))
            .select("birth", "gender", "events"))


def _month_number(day) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _monthly_summary(states: DataFrame, value: str, last_month: Column) -> DataFrame:
    """``(month, rows, min, max, median)`` of the values that hold in each month.

    ``states`` (value, month, until) says from which month a value holds and when it ends. Starts
    and ends are summed for each value and month first, so what follows grows with the months and
    the distinct values, not with the patients.
    """
    steps = (states.where(F.col(value).isNotNull()).select(value, F.inline(F.array(
        F.struct(F.col("month"), F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n")))))
        .where("month is not null").groupBy(value, "month").agg(F.sum("n").alias("n")))
    order = Window.partitionBy(value).orderBy("month")
    held = (steps.select(value, F.sum("n").over(order).alias("rows"), "month",
                         F.coalesce(F.lead("month").over(order) - 1, last_month).alias("end"))
            .where("rows > 0").select(value, "rows", F.explode(F.sequence("month", "end")).alias("month")))
    month = Window.partitionBy("month")
    upto = month.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (held.select("month", value, "rows", F.sum("rows").over(upto).alias("cum"), F.sum("rows").over(month).alias("total"))
            .groupBy("month").agg(
                F.sum("rows").alias("rows"), F.min(value).alias("min"), F.max(value).alias("max"),
                F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col(value))).alias("median")))


def report_history(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """What the timeline and age figures of the cohort report were at the end of each load month.

    A row for every UTC month from the first to the last ``loaded_at`` of ``diagnoses``, over the rows
    loaded by its end and all of ``patients``. Figures without values are NULL. A patient counts with
    a new timeline only from months that load some of their events, so no month is computed anew.
    """
    loaded = diagnoses.select("patient_id", _month_number(utc_day("loaded_at")).alias("month"),
                              strict_date("date").alias("day"))
    last_month = loaded.agg(F.max("month")).scalar()
    so_far = Window.partitionBy("patient_id").orderBy("month")
    states = (loaded.where("patient_id is not null and month is not null and day is not null")
              .groupBy("patient_id", "month").agg(F.min("day").alias("first"), F.max("day").alias("last"))
              .select("patient_id", "month", F.lead("month").over(so_far).alias("until"),
                      F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last")))
    lengths = states.select("month", "until", days_between("last", "first").alias("length"))
    records = patients.select("patient_id", "birth_date", "gender").distinct()
    ages = states.join(records, "patient_id").select(
        "month", "until", age_years(days_between("last", strict_date("birth_date"))).alias("age"))
    months = loaded.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("month"))
    timeline = _monthly_summary(lengths, "length", last_month).select("month", F.col("rows").alias("timelines"), *[
        F.col(c).alias(f"timeline_{c}") for c in ("min", "max", "median")])
    age = _monthly_summary(ages, "age", last_month).select("month", *[
        F.col(c).alias(f"age_{c}") for c in ("min", "max", "median")])
    return (months.join(timeline, "month", "left").join(age, "month", "left")
            .withColumn("timelines", F.coalesce("timelines", F.lit(0)).cast("long"))
            .withColumn("month", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))))


def rows_to_json(df: DataFrame, name: str = "value") -> DataFrame:
    """Each row as compact JSON text, NULL fields omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(name))
