"""Queries and jobs over the diagnosis events and demographics tables."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.functions.time import strict_date
from tableshape.operators import diagnoses as D
from tableshape.plans._runtime import fresh_folder
from tableshape.plans._sql import icd_system, iso_date, norm_code
from tableshape.sources.tables import read_table


def _diagnoses(spark, root, columns=("patient_id", "date", "icd_version", "icd_code")):
    return read_table(spark, root, "diagnoses", list(columns))


def _patients(spark, root, columns=("patient_id", "birth_date", "gender")):
    return read_table(spark, root, "patients", list(columns))


def diagnosis_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct patients per coding system and raw code."""
    return D.code_frequency(_diagnoses(spark, root, ["patient_id", "icd_version", "icd_code"]))


DIAGNOSIS_CODE_FREQUENCY_SQL = f"""
SELECT {icd_system('icd_version')} AS system, icd_code, count(*) AS events,
       count(DISTINCT patient_id) AS patients
FROM diagnoses GROUP BY 1, 2
"""


def top_codes_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten normalised codes reaching the most patients in each year, ties included."""
    return D.top_codes_per_year(_diagnoses(spark, root, ["patient_id", "date", "icd_code"]))


TOP_CODES_PER_YEAR_SQL = f"""
SELECT * FROM (
  SELECT year, code, patients, CAST(rank() OVER (PARTITION BY year ORDER BY patients DESC) AS INTEGER) AS rnk
  FROM (SELECT CAST(year({iso_date('date')}) AS INTEGER) AS year, {norm_code('icd_code')} AS code,
               count(DISTINCT patient_id) AS patients
        FROM diagnoses
        WHERE {iso_date('date')} IS NOT NULL AND patient_id IS NOT NULL AND {norm_code('icd_code')} IS NOT NULL
        GROUP BY 1, 2))
WHERE rnk <= 10
"""


def orphan_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis events whose patient id has no demographics row, per missing id."""
    return D.orphan_events(_patients(spark, root, ["patient_id"]),
                           _diagnoses(spark, root, ["patient_id", "date"]))


ORPHAN_DIAGNOSES_SQL = f"""
SELECT patient_id, count(*) AS events, min({iso_date('date')}) AS first_date,
       max({iso_date('date')}) AS last_date
FROM diagnoses WHERE patient_id IS NOT NULL
  AND patient_id NOT IN (SELECT patient_id FROM patients)
GROUP BY 1
"""


def diagnosis_load_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per load year, how many diagnosis rows arrived and how many were backfilled more than
    a year after the event, to watch the feed's latency."""
    return D.load_lag_by_year(_diagnoses(spark, root, ["date", "loaded_at"]))


DIAGNOSIS_LOAD_LAG_SQL = f"""
SELECT CAST(year(CAST(loaded_at AS DATE)) AS INTEGER) AS load_year, count(*) AS events,
       count(lag) AS dated, count(*) FILTER (WHERE lag > 365) AS backfilled,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT loaded_at, CAST(CAST(loaded_at AS DATE) - {iso_date('date')} AS INTEGER) AS lag
      FROM diagnoses)
GROUP BY 1
"""


def patients_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Patients with demographics but no diagnosis event at all."""
    return D.patients_without_events(_patients(spark, root), _diagnoses(spark, root, ["patient_id"]))


PATIENTS_WITHOUT_EVENTS_SQL = """
SELECT patient_id, count(*) AS records
FROM (SELECT DISTINCT patient_id, birth_date, gender FROM patients)
WHERE patient_id NOT IN (SELECT patient_id FROM diagnoses WHERE patient_id IS NOT NULL)
GROUP BY 1
"""


def conflicting_patient_records(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids that appear with more than one different demographics record."""
    return D.conflicting_records(_patients(spark, root))


CONFLICTING_PATIENT_RECORDS_SQL = """
SELECT patient_id, count(*) AS records, sum(n) AS rows
FROM (SELECT patient_id, birth_date, gender, count(*) AS n FROM patients GROUP BY ALL)
GROUP BY 1 HAVING count(*) >= 2
"""


def code_system_mix_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per year and raw coding-version value."""
    d = _diagnoses(spark, root, ["date", "icd_version"])
    return (d.select(F.year(strict_date("date")).alias("year"), "icd_version")
            .groupBy("year", "icd_version").agg(F.count(F.lit(1)).alias("events")))


CODE_SYSTEM_MIX_PER_YEAR_SQL = f"""
SELECT CAST(year({iso_date('date')}) AS INTEGER) AS year, icd_version, count(*) AS events
FROM diagnoses GROUP BY 1, 2
"""


def first_diagnosis_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's earliest valid diagnosis date and the codes recorded on it."""
    return D.first_diagnoses(_diagnoses(spark, root, ["patient_id", "date", "icd_code"]))


FIRST_DIAGNOSIS_PER_PATIENT_SQL = f"""
WITH d AS (SELECT patient_id, {iso_date('date')} AS d, icd_code FROM diagnoses
           WHERE patient_id IS NOT NULL AND {iso_date('date')} IS NOT NULL),
     f AS (SELECT patient_id, min(d) AS first_date FROM d GROUP BY 1)
SELECT f.patient_id, f.first_date,
       coalesce(list_sort(list_distinct(list(d.icd_code) FILTER (WHERE d.icd_code IS NOT NULL))), []) AS codes
FROM f JOIN d ON d.patient_id = f.patient_id AND d.d = f.first_date
GROUP BY 1, 2
"""


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's diagnosis history split into episodes at gaps of more than 180 days."""
    return D.care_episodes(_diagnoses(spark, root, ["patient_id", "date"]))


CARE_EPISODES_SQL = f"""
WITH days AS (SELECT patient_id, {iso_date('date')} AS d, count(*) AS events FROM diagnoses
              WHERE patient_id IS NOT NULL AND {iso_date('date')} IS NOT NULL GROUP BY 1, 2),
     flagged AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY patient_id ORDER BY d) > 180
                           THEN 1 ELSE 0 END AS new FROM days),
     numbered AS (SELECT *, CAST(1 + sum(new) OVER (PARTITION BY patient_id ORDER BY d
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no FROM flagged)
SELECT patient_id, episode_no, min(d) AS start_date, max(d) AS end_date,
       count(*) AS event_days, sum(events) AS events
FROM numbered GROUP BY 1, 2
"""


def code_pair_top(spark: SparkSession, root: str) -> DataFrame:
    """The hundred code pairs most often found in the same patient, ties included."""
    return D.top_code_pairs(_diagnoses(spark, root, ["patient_id", "icd_code"]))


CODE_PAIR_TOP_SQL = f"""
WITH pc AS (SELECT DISTINCT patient_id, {norm_code('icd_code')} AS code FROM diagnoses
            WHERE patient_id IS NOT NULL AND {norm_code('icd_code')} IS NOT NULL),
     pairs AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients
               FROM pc a JOIN pc b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY 1, 2),
     r AS (SELECT *, CAST(rank() OVER (ORDER BY patients DESC) AS INTEGER) AS rnk FROM pairs)
SELECT * FROM r WHERE rnk <= 100
"""


def validate_diagnoses_job(patients: DataFrame, diagnoses: DataFrame, clean_path: str,
                           quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write failing diagnoses rows (with their reason) to a quarantine table and the rest
    to a clean table, both as parquet. By default an existing output fails the job; pass
    ``mode="overwrite"`` to replace it. The checks run once: the checked rows are kept
    (memory, then disk) while both tables are written from them."""
    checked = D.validate_diagnoses(patients, diagnoses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
        checked.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(clean_path)
    finally:
        checked.unpersist()


def diagnosis_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine diagnosis rows failing basic checks, each with the first failing reason."""
    base = fresh_folder(spark, "diagnosis_validation")
    validate_diagnoses_job(_patients(spark, root, ["patient_id"]),
                           read_table(spark, root, "diagnoses"),
                           f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


DIAGNOSIS_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT d.*, CASE WHEN d.patient_id IS NULL THEN 'missing_patient'
                   WHEN {iso_date('d.date')} IS NULL THEN 'bad_date'
                   WHEN d.icd_version IS NULL OR d.icd_version NOT IN ('9', '10') THEN 'unknown_version'
                   WHEN d.icd_code IS NULL OR trim(d.icd_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'missing_code'
                   WHEN d.patient_id NOT IN (SELECT patient_id FROM patients) THEN 'orphan' END AS reason
  FROM diagnoses d)
WHERE reason IS NOT NULL
"""


def diagnosis_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct diagnoses row with the number of copies loaded."""
    d = read_table(spark, root, "diagnoses")
    return d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("copies"))


DIAGNOSIS_DEDUP_SQL = """
SELECT patient_id, date, icd_version, icd_code, loaded_at, count(*) AS copies FROM diagnoses GROUP BY ALL
"""


def patient_master(spark: SparkSession, root: str) -> DataFrame:
    """One demographics record per patient id, flagging ids whose records disagree."""
    return D.patient_master(_patients(spark, root))


PATIENT_MASTER_SQL = f"""
SELECT patient_id,
       CASE WHEN count(*) = 1 THEN {iso_date('any_value(birth_date)')} END AS birth_date,
       CASE WHEN count(*) = 1 THEN nullif(trim(upper(any_value(gender)), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') END AS gender,
       count(*) >= 2 AS conflict
FROM (SELECT DISTINCT patient_id, birth_date, gender FROM patients) GROUP BY 1
"""


def events_per_patient_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many patient ids have each number of diagnosis events."""
    d = _diagnoses(spark, root, ["patient_id"]).where(F.col("patient_id").isNotNull())
    per_id = d.groupBy("patient_id").agg(F.count(F.lit(1)).alias("events"))
    return per_id.groupBy("events").agg(F.count(F.lit(1)).alias("patients"))


EVENTS_PER_PATIENT_HISTOGRAM_SQL = """
SELECT events, count(*) AS patients
FROM (SELECT patient_id, count(*) AS events FROM diagnoses WHERE patient_id IS NOT NULL GROUP BY 1)
GROUP BY 1
"""


def approx_patients_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per normalised code, from mergeable Theta sketches."""
    return D.patients_per_code_estimate(_diagnoses(spark, root, ["patient_id", "icd_code"]))


def cohort_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """How many patients of each first-diagnosis year still have events in each later year."""
    return D.follow_up(_diagnoses(spark, root, ["patient_id", "date"]))


COHORT_FOLLOW_UP_SQL = f"""
WITH d AS (SELECT DISTINCT patient_id, CAST(year({iso_date('date')}) AS INTEGER) AS y FROM diagnoses
           WHERE patient_id IS NOT NULL AND {iso_date('date')} IS NOT NULL),
     c AS (SELECT patient_id, min(y) AS cohort_year FROM d GROUP BY 1)
SELECT cohort_year, y AS event_year, count(*) AS patients,
       count(*) / (SELECT count(*) FROM c AS k WHERE k.cohort_year = c.cohort_year)::DOUBLE AS share
FROM d JOIN c USING (patient_id) GROUP BY 1, 2
"""


def next_episode_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of patients still free of a second care episode, by days since the end of the first."""
    return D.return_survival(_diagnoses(spark, root, ["patient_id", "date"]))


NEXT_EPISODE_SURVIVAL_SQL = f"""
WITH d AS (SELECT DISTINCT patient_id, {iso_date('date')} AS d FROM diagnoses
           WHERE patient_id IS NOT NULL AND {iso_date('date')} IS NOT NULL),
     n AS (SELECT *, lead(d) OVER (PARTITION BY patient_id ORDER BY d) AS nxt FROM d),
     p AS (SELECT patient_id, min(CASE WHEN nxt - d > 180 THEN d END) AS gap_end,
                  min(CASE WHEN nxt - d > 180 THEN nxt END) AS back, max(d) AS last FROM n GROUP BY 1),
     w AS (SELECT coalesce(back, (SELECT max(d) FROM d)) - coalesce(gap_end, last) AS day, back FROM p),
     r AS (SELECT day, count(*) AS returned FROM w WHERE back IS NOT NULL GROUP BY 1),
     a AS (SELECT day, (SELECT count(*) FROM w WHERE w.day >= r.day) AS at_risk, returned FROM r)
SELECT day::INTEGER AS day, at_risk, returned,
       product(1 - returned / at_risk::DOUBLE) OVER (ORDER BY day) AS survival FROM a
"""


def frequent_diagnosis_paths(spark: SparkSession, root: str) -> DataFrame:
    """Orders in which diagnoses first appear in at least one patient in a hundred."""
    def store(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "diagnosis-paths")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    return D.frequent_paths(_diagnoses(spark, root, ["patient_id", "date", "icd_code"]), 1, store)
