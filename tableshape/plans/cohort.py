"""Cohort queries over ``patients`` and ``diagnoses``: timelines, ages, ranks, documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.operators import cohort as C
from tableshape.operators import ranking as R
from tableshape.plans._runtime import fresh_folder
from tableshape.plans._sql import icd_system, iso_date
from tableshape.sources.files import write_jsonl
from tableshape.sources.tables import read_table

PATIENT_COLUMNS = ["patient_id", "birth_date", "gender"]
DIAGNOSIS_COLUMNS = ["patient_id", "date", "icd_version", "icd_code"]


def _patients(spark, root):
    return read_table(spark, root, "patients", PATIENT_COLUMNS)


def _diagnoses(spark, root, columns=DIAGNOSIS_COLUMNS):
    return read_table(spark, root, "diagnoses", columns)


# DuckDB building blocks shared by the reference queries below.
_TIMELINES_SQL = f"""
    SELECT patient_id, min(d) AS first_date, max(d) AS last_date,
           CAST(max(d) - min(d) AS INTEGER) AS length
    FROM (SELECT patient_id, {iso_date('date')} AS d FROM diagnoses WHERE patient_id IS NOT NULL)
    GROUP BY patient_id"""
_AGES_SQL = f"""
    SELECT r.patient_id, r.birth_date, r.gender,
           round(CAST(t.last_date - {iso_date('r.birth_date')} AS DOUBLE) / 365.0) AS age
    FROM (SELECT DISTINCT patient_id, birth_date, gender FROM patients) r
    JOIN ({_TIMELINES_SQL}) t USING (patient_id)"""


def patient_timelines(spark: SparkSession, root: str) -> DataFrame:
    """First and last valid diagnosis date and the days between, per diagnosed patient id."""
    return C.timelines(_diagnoses(spark, root, ["patient_id", "date"]))


PATIENT_TIMELINES_SQL = f"""
SELECT patient_id, first_date, last_date, length AS length_days FROM ({_TIMELINES_SQL})
"""


def patient_ages(spark: SparkSession, root: str) -> DataFrame:
    """Age in whole years at the last diagnosis, per distinct (patient id, birth date text)."""
    return C.patient_ages(_patients(spark, root), _diagnoses(spark, root, ["patient_id", "date"]))


PATIENT_AGES_SQL = f"""
SELECT DISTINCT patient_id, birth_date, age FROM ({_AGES_SQL})
"""


def rank_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Every timeline length with its rank from the shortest and from the longest."""
    tl = C.timelines(_diagnoses(spark, root, ["patient_id", "date"])).select(
        "patient_id", F.col("length_days").alias("length"))
    return R.dual_rank(tl, "length")


RANK_TIMELINES_SQL = f"""
SELECT patient_id, length,
       rank() OVER (ORDER BY length ASC NULLS FIRST) AS min_rnk,
       rank() OVER (ORDER BY length DESC NULLS LAST) AS max_rnk
FROM ({_TIMELINES_SQL})
"""


def rank_ages(spark: SparkSession, root: str) -> DataFrame:
    """Every patient record's age at last event with its rank from both ends."""
    return R.dual_rank(patient_ages(spark, root), "age")


RANK_AGES_SQL = f"""
SELECT patient_id, birth_date, age,
       rank() OVER (ORDER BY age ASC NULLS FIRST) AS min_rnk,
       rank() OVER (ORDER BY age DESC NULLS LAST) AS max_rnk
FROM (SELECT DISTINCT patient_id, birth_date, age FROM ({_AGES_SQL}))
"""


def _lengths(spark, root):
    return C.timelines(_diagnoses(spark, root, ["patient_id", "date"])).select(
        "patient_id", F.col("length_days").alias("length"))


def longest_timelines(spark: SparkSession, root: str) -> DataFrame:
    """All patients tied for the longest diagnosis timeline."""
    return R.extremes(_lengths(spark, root), "length", largest=True)


LONGEST_TIMELINES_SQL = f"""
SELECT patient_id, length FROM ({_TIMELINES_SQL})
WHERE length = (SELECT max(length) FROM ({_TIMELINES_SQL}))
"""


def shortest_timelines(spark: SparkSession, root: str) -> DataFrame:
    """All patients tied for the shortest diagnosis timeline (their count is the tie count)."""
    return R.extremes(_lengths(spark, root), "length", largest=False)


SHORTEST_TIMELINES_SQL = f"""
SELECT patient_id, length FROM ({_TIMELINES_SQL})
WHERE length = (SELECT min(length) FROM ({_TIMELINES_SQL}))
"""


def oldest_patients(spark: SparkSession, root: str) -> DataFrame:
    """All patient records tied for the highest age at last event."""
    return R.extremes(patient_ages(spark, root), "age", largest=True)


OLDEST_PATIENTS_SQL = f"""
WITH a AS (SELECT DISTINCT patient_id, birth_date, age FROM ({_AGES_SQL}))
SELECT * FROM a WHERE age = (SELECT max(age) FROM a)
"""


def youngest_patients(spark: SparkSession, root: str) -> DataFrame:
    """All patient records tied for the lowest age; records without an age never qualify."""
    return R.extremes(patient_ages(spark, root), "age", largest=False)


YOUNGEST_PATIENTS_SQL = f"""
WITH a AS (SELECT DISTINCT patient_id, birth_date, age FROM ({_AGES_SQL}))
SELECT * FROM a WHERE age = (SELECT min(age) FROM a)
"""


def timeline_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many patients have each timeline length (NULL length is its own row)."""
    tl = C.timelines(_diagnoses(spark, root, ["patient_id", "date"]))
    return tl.groupBy("length_days").agg(F.count(F.lit(1)).alias("patients"))


TIMELINE_LENGTH_HISTOGRAM_SQL = f"""
SELECT length AS length_days, count(*) AS patients FROM ({_TIMELINES_SQL}) GROUP BY 1
"""


def age_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patient records per raw gender and age at last event."""
    rec = C.patient_records_with_age(_patients(spark, root),
                                     _diagnoses(spark, root, ["patient_id", "date"]))
    return rec.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("records"))


AGE_BY_GENDER_SQL = f"""
SELECT gender, age, count(*) AS records FROM ({_AGES_SQL}) GROUP BY 1, 2
"""


def count_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Patient rows per raw gender, ascending by code point with NULL first."""
    p = read_table(spark, root, "patients", ["gender"])
    return (p.groupBy("gender").agg(F.count(F.lit(1)).alias("patients"))
            .orderBy(F.col("gender").asc_nulls_first()))


COUNT_BY_GENDER_SQL = """
SELECT gender, count(*) AS patients FROM patients GROUP BY 1 ORDER BY gender ASC NULLS FIRST
"""


def approx_median_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median timeline length in days, from a bounded-memory quantile sketch."""
    tl = C.timelines(_diagnoses(spark, root, ["patient_id", "date"]))
    return R.approx_median(tl.where(F.col("length_days").isNotNull()), "length_days").select(
        F.col("median").cast("int").alias("median_days"))


def approx_median_age(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median age at last event over patient records, from a quantile sketch."""
    rec = C.patient_records_with_age(_patients(spark, root),
                                     _diagnoses(spark, root, ["patient_id", "date"]))
    return R.approx_median(rec.where(F.col("age").isNotNull()), "age").select(
        F.col("median").cast("double").alias("median_age"))


def count_valid_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients with a non-empty birth date and gender and at least one event."""
    # Distinct first: one patient's many events then shrink before the shuffle.
    ids = _diagnoses(spark, root, ["patient_id"]).where(F.col("patient_id").isNotNull()).distinct()
    p = _patients(spark, root)
    return (C.require_non_empty(p, ["birth_date", "gender"])
            .select("patient_id").join(ids, "patient_id", "left_semi")
            .agg(F.count_distinct("patient_id").alias("valid_patients")))


COUNT_VALID_PATIENTS_SQL = """
SELECT count(DISTINCT patient_id) AS valid_patients FROM patients
WHERE length(birth_date) > 0 AND length(gender) > 0
  AND patient_id IN (SELECT patient_id FROM diagnoses WHERE patient_id IS NOT NULL)
"""


def median_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Exact median timeline length: the smallest length with half the lengths at or below."""
    tl = C.timelines(_diagnoses(spark, root, ["patient_id", "date"]))
    return R.exact_median(tl, "length_days").select(F.col("median").cast("int").alias("median_days"))


MEDIAN_TIMELINE_SQL = f"""
SELECT CAST(quantile_disc(length, 0.5) AS INTEGER) AS median_days FROM ({_TIMELINES_SQL})
WHERE length IS NOT NULL
"""


def median_age(spark: SparkSession, root: str) -> DataFrame:
    """Exact median age at last event over distinct patient records."""
    rec = C.patient_records_with_age(_patients(spark, root),
                                     _diagnoses(spark, root, ["patient_id", "date"]))
    return R.exact_median(rec, "age").select(F.col("median").alias("median_age"))


MEDIAN_AGE_SQL = f"""
SELECT quantile_disc(age, 0.5) AS median_age FROM ({_AGES_SQL}) WHERE age IS NOT NULL
"""


def count_shortest_timelines(spark: SparkSession, root: str) -> DataFrame:
    """The shortest timeline length and how many patients are tied at it."""
    lengths = _lengths(spark, root).where(F.col("length").isNotNull())
    return (R.extremes(lengths, "length", largest=False)
            .groupBy("length").agg(F.count(F.lit(1)).alias("patients")))


COUNT_SHORTEST_TIMELINES_SQL = f"""
SELECT length, count(*) AS patients FROM ({_TIMELINES_SQL})
WHERE length = (SELECT min(length) FROM ({_TIMELINES_SQL})) GROUP BY 1
"""


def cohort_statistics(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """All cohort statistics as ``(metric, label, value)`` rows.

    ``valid_patients``; one ``gender_count`` per raw gender (label = gender); timeline
    ``min``, ``max``, exact ``median`` and ``min_ties``; age ``min``, ``max`` and exact
    ``median``. A median is the smallest value with at least half the values at or below it.

    Timelines are computed once and checkpointed (one row per patient), then shared by the
    timeline and age statistics; each set of statistics is one pass over a value histogram.
    """
    def metric(name, value_col, label=None):
        return F.struct(F.lit(name).alias("metric"),
                        (label if label is not None else F.lit(None).cast("string")).alias("label"),
                        value_col.cast("double").alias("value"))

    ids = diagnoses.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    valid = (C.require_non_empty(patients, ["birth_date", "gender"]).select("patient_id")
             .join(ids, "patient_id", "left_semi")
             .agg(F.count_distinct("patient_id").alias("n"))
             .select(F.inline(F.array(metric("valid_patients", F.col("n"))))))
    genders = (patients.groupBy("gender").agg(F.count(F.lit(1)).alias("n"))
               .select(F.inline(F.array(metric("gender_count", F.col("n"), F.col("gender"))))))
    tl = C.timelines(diagnoses).checkpoint()
    lengths = R.value_summary(tl, "length_days").select(F.inline(F.array(
        metric("timeline_min", F.col("min")), metric("timeline_max", F.col("max")),
        metric("timeline_median", F.col("median")),
        metric("timeline_min_ties", F.col("min_ties")))))
    ages = C.patient_records_with_age(patients, diagnoses, tl)
    age_stats = R.value_summary(ages, "age").select(F.inline(F.array(
        metric("age_min", F.col("min")), metric("age_max", F.col("max")),
        metric("age_median", F.col("median")))))
    return valid.unionByName(genders).unionByName(lengths).unionByName(age_stats)


def cohort_report_job(spark: SparkSession, root: str) -> DataFrame:
    """All cohort statistics in one table: valid patients, genders, timeline and age summaries."""
    return cohort_statistics(_patients(spark, root),
                             _diagnoses(spark, root, ["patient_id", "date"]))


COHORT_REPORT_JOB_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMELINES_SQL}) WHERE length IS NOT NULL),
     a AS (SELECT * FROM ({_AGES_SQL}) WHERE age IS NOT NULL)
SELECT 'valid_patients' AS metric, CAST(NULL AS VARCHAR) AS label,
       CAST(count(DISTINCT p.patient_id) AS DOUBLE) AS value
FROM patients p
WHERE length(p.birth_date) > 0 AND length(p.gender) > 0
  AND p.patient_id IN (SELECT patient_id FROM diagnoses WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'gender_count', gender, count(*) FROM patients GROUP BY gender
UNION ALL SELECT 'timeline_min', NULL, min(length) FROM t
UNION ALL SELECT 'timeline_max', NULL, max(length) FROM t
UNION ALL SELECT 'timeline_median', NULL, quantile_disc(length, 0.5) FROM t
UNION ALL SELECT 'timeline_min_ties', NULL, count(*) FROM t WHERE length = (SELECT min(length) FROM t)
UNION ALL SELECT 'age_min', NULL, min(age) FROM a
UNION ALL SELECT 'age_max', NULL, max(age) FROM a
UNION ALL SELECT 'age_median', NULL, quantile_disc(age, 0.5) FROM a
"""


def valid_patient_events(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis events joined to demographics, for patients with known birth date and gender."""
    return C.valid_patient_events(_patients(spark, root), _diagnoses(spark, root))


VALID_PATIENT_EVENTS_SQL = f"""
SELECT d.patient_id, {iso_date('p.birth_date')} AS birth_date, p.gender,
       {iso_date('d.date')} AS date, {icd_system('d.icd_version')} AS system, d.icd_code AS code
FROM diagnoses d JOIN patients p ON d.patient_id = p.patient_id
WHERE {iso_date('p.birth_date')} IS NOT NULL AND p.gender IS NOT NULL
"""


def export_patient_documents(patients: DataFrame, diagnoses: DataFrame, output: str,
                             by_patient: bool = False, compression: str = "gzip") -> None:
    """Write event documents as a JSON-lines folder, replacing earlier output."""
    docs = C.patient_documents(patients, diagnoses, by_patient=by_patient)
    write_jsonl(docs, output, mode="overwrite", compression=compression)


def _documents_schema(by_patient: bool) -> str:
    events = "events array<struct<date:date,system:string,code:string>>"
    keys = "patient_id string, birth_date date, gender string" if by_patient else \
        "birth_date date, gender string"
    return f"{keys}, {events}"


def _export_and_read(spark, root, by_patient):
    out = fresh_folder(spark, "patient_documents")
    export_patient_documents(_patients(spark, root), _diagnoses(spark, root), out, by_patient)
    return spark.read.schema(_documents_schema(by_patient)).json(out)


def patient_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Nest valid patients' events into one document per (birth date, gender); write JSON lines."""
    return _export_and_read(spark, root, by_patient=False)


def patient_documents_by_patient_job(spark: SparkSession, root: str) -> DataFrame:
    """One JSON-lines document per patient record rather than per shared demographics."""
    return _export_and_read(spark, root, by_patient=True)


def flatten_patient_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient documents flattened back to one row per event.

    A patient's events are nested in parts, so that no row has to hold a whole long history.
    """
    from tableshape.operators.nested import flatten
    events = C.valid_patient_events(_patients(spark, root), _diagnoses(spark, root), distinct_patients=True)
    parts = events.withColumn("part", F.pmod(F.xxhash64("date", "system", "code"), F.lit(256)))
    return flatten(C.nest_events(parts, ["patient_id", "birth_date", "gender", "part"]).drop("part"))


FLATTEN_PATIENT_DOCUMENTS_SQL = f"""
SELECT d.patient_id, {iso_date('p.birth_date')} AS birth_date, p.gender,
       {iso_date('d.date')} AS events_date, {icd_system('d.icd_version')} AS events_system,
       d.icd_code AS events_code
FROM diagnoses d JOIN (SELECT DISTINCT patient_id, birth_date, gender FROM patients) p
  ON d.patient_id = p.patient_id
WHERE {iso_date('p.birth_date')} IS NOT NULL AND p.gender IS NOT NULL
"""


def export_deidentified_documents(patients: DataFrame, diagnoses: DataFrame, output: str, at_least: int = 5) -> None:
    """Write documents fit for release as gzip JSON lines, replacing earlier output.

    No patient id is written, and each birth and gender value stands for ``at_least`` patients.
    """
    docs = C.deidentified_documents(patients, diagnoses, at_least)
    write_jsonl(docs, output, mode="overwrite", compression="gzip")


def deidentified_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Patients' diagnosis documents for research, without ids and with coarsened birth dates."""
    out = fresh_folder(spark, "deidentified_documents")
    export_deidentified_documents(_patients(spark, root), _diagnoses(spark, root), out)
    return spark.read.schema(
        "birth string, gender string, events array<struct<year:int,system:string,code:string>>").json(out)


def _sharing_sql(birth: str, rows: str) -> str:
    return (f"SELECT patient_id, birth_date, gender, {birth} AS birth, "
            f"count(DISTINCT patient_id) OVER (PARTITION BY {birth}, gender) AS n FROM {rows}")


DEIDENTIFIED_DOCUMENTS_JOB_SQL = f"""
WITH r AS (SELECT DISTINCT patient_id, birth_date, gender FROM patients
           WHERE {iso_date('birth_date')} IS NOT NULL AND gender IS NOT NULL
             AND patient_id IN (SELECT patient_id FROM diagnoses WHERE patient_id IS NOT NULL)),
     days AS ({_sharing_sql("birth_date", "r")}),
     months AS ({_sharing_sql("birth_date[:7]", "days WHERE n < 5")}),
     years AS ({_sharing_sql("birth_date[:4]", "months WHERE n < 5")}),
     decades AS ({_sharing_sql("birth_date[:3] || '0s'", "years WHERE n < 5")}),
     released AS (FROM days UNION ALL FROM months UNION ALL FROM years UNION ALL FROM decades),
     e AS (SELECT patient_id, year({iso_date('date')}) AS y, {icd_system('icd_version')} AS s, icd_code AS c FROM diagnoses)
SELECT birth, gender, list({{'year': y, 'system': s, 'code': c}} ORDER BY y NULLS FIRST, s, c NULLS FIRST) AS events
FROM released JOIN e USING (patient_id) WHERE n >= 5 GROUP BY patient_id, birth_date, birth, gender
"""


def cohort_report_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Timeline and age figures of the cohort report as they stood at the end of each load month."""
    return C.report_history(_patients(spark, root), _diagnoses(spark, root, ["patient_id", "date", "loaded_at"]))


COHORT_REPORT_HISTORY_JOB_SQL = f"""
WITH d AS (SELECT patient_id, {iso_date('date')} AS d, loaded_at FROM diagnoses),
     m AS (SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH)) AS m FROM d),
     t AS (SELECT m, patient_id, max(d) AS last, CAST(max(d) - min(d) AS INTEGER) AS length
           FROM m JOIN d ON loaded_at < m + INTERVAL 1 MONTH WHERE patient_id IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
     a AS (SELECT m, round(CAST(last - {iso_date('birth_date')} AS DOUBLE) / 365.0) AS age
           FROM t JOIN (SELECT DISTINCT patient_id, birth_date, gender FROM patients) USING (patient_id)
           WHERE {iso_date('birth_date')} IS NOT NULL)
SELECT CAST(m AS DATE) AS month, coalesce(timelines, 0), l0, l1, l2, a0, a1, a2 FROM m
LEFT JOIN (SELECT m, count(*) AS timelines, min(length) AS l0, max(length) AS l1, quantile_disc(length, 0.5) AS l2
           FROM t GROUP BY m) USING (m)
LEFT JOIN (SELECT m, min(age) AS a0, max(age) AS a1, quantile_disc(age, 0.5) AS a2 FROM a GROUP BY m) USING (m)
"""
