"""Ingest jobs over raw landed file lines (``landed_lines``) and a file inventory."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tableshape.operators.rules import SAMPLE_SPEC, apply_rules, plan_rules
from tableshape.plans._runtime import fresh_folder
from tableshape.sources import landed as L
from tableshape.sources.files import NULL_TEXT, read_delimited, write_csv
from tableshape.sources.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "landed_lines", ["file_name", "line_no", "line", "landed_at"])


def ingest(kind: str, lines: DataFrame, good_path: str, quarantine_path: str,
           mode: str = "errorifexists") -> None:
    """Parse the landed lines of one ``kind`` (``readings``, ``patients``, ``diagnoses``) and
    write typed good rows and quarantined bad lines (``file_name, line_no, line, reason``)
    as parquet tables. By default an existing output fails the job; pass
    ``mode="overwrite"`` to replace it.

    Lines are checked once: the checked lines are kept (memory, then disk) while both
    tables are written from them.
    """
    checker, columns = L.CHECKERS[kind]
    checked = checker(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = L.split_checked(checked, columns)
        good.write.mode(mode).parquet(good_path)
        bad.write.mode(mode).parquet(quarantine_path)
    finally:
        checked.unpersist()


def _run(spark, root, kind):
    base = fresh_folder(spark, f"ingest_{kind}")
    ingest(kind, _lines(spark, root), f"{base}/good", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/good")


def ingest_reading_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed reading CSV files parsed by each file's header into typed rows."""
    return _run(spark, root, "readings")


def ingest_patient_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed pipe-separated demographics files parsed into typed patient rows."""
    return _run(spark, root, "patients")


def ingest_diagnosis_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed pipe-separated diagnosis files parsed into typed event rows, codes kept exact."""
    return _run(spark, root, "diagnoses")


def clean_landed_files(lines: DataFrame, spec, output: str, quarantine_path: str) -> None:
    """Clean landed reading files with a rule spec: raw CSV lines in, gzip CSV without header out.

    The spec is checked before any line is read. Bad lines go to a parquet table with their
    reason; an existing output of either kind fails the job.
    """
    columns = ["file_name", "line_no", *L.READING_COLUMNS]
    plan_rules(spec, columns)
    checked = L.check_reading_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = L.split_checked(checked, L.READING_COLUMNS)
        write_csv(apply_rules(good, spec), output, compression="gzip")
        bad.write.parquet(quarantine_path)
    finally:
        checked.unpersist()


def clean_landed_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed reading files cleaned by the sample spec into a gzip CSV folder; read it back."""
    base = fresh_folder(spark, "clean_landed_files")
    clean_landed_files(_lines(spark, root), SAMPLE_SPEC, f"{base}/clean", f"{base}/quarantine")
    schema = "file_name string, line_no long, " + ", ".join(
        f"{name} {kind}" for name, kind in [*L.READING_FIELDS, *[(f"HST_COL{n}", "long") for n in (1, 2, 3)]])
    return read_delimited(spark, f"{base}/clean", header=False, schema=schema, null_value=NULL_TEXT,
                          multiline=True)


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: kind, lines, deliveries, header and first arrival."""
    return L.file_inventory(_lines(spark, root))


LANDED_FILE_INVENTORY_SQL = """
SELECT file_name,
       CASE WHEN file_name LIKE 'landing/readings/csv/%' THEN 'readings'
            WHEN file_name LIKE 'landing/demo/%' THEN 'demo'
            WHEN file_name LIKE 'landing/events/%' THEN 'events' ELSE 'other' END AS kind,
       count(DISTINCT line_no) AS lines, count(*) FILTER (WHERE line_no = 1) AS deliveries,
       max(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')) FILTER (WHERE line_no = 1) AS header,
       min(landed_at) AS first_landed_at
FROM landed_lines GROUP BY 1
"""

INGEST_PATIENT_FILES_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
           FROM landed_lines WHERE file_name LIKE 'landing/demo/%'),
     f AS (SELECT *, string_split(line, '|') AS p FROM l
           WHERE line <> '' AND NOT starts_with(line, '#') AND line <> 'patient_id|birth_date|gender')
SELECT file_name, line_no, p[1] AS patient_id,
       CASE WHEN p[2] <> '' THEN try_strptime(p[2], '%Y-%m-%d')::DATE END AS birth_date,
       nullif(p[3], '') AS gender
FROM f
WHERE len(p) = 3 AND p[1] <> ''
  AND (p[2] = '' OR (regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[2], '%Y-%m-%d') IS NOT NULL))
"""

INGEST_DIAGNOSIS_FILES_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
           FROM landed_lines WHERE file_name LIKE 'landing/events/%'),
     f AS (SELECT *, string_split(line, '|') AS p FROM l
           WHERE line <> '' AND NOT starts_with(line, '#') AND line <> 'patient_id|date|icd_version|icd_code')
SELECT file_name, line_no, p[1] AS patient_id, try_strptime(p[2], '%Y-%m-%d')::DATE AS date,
       nullif(p[3], '') AS icd_version, nullif(p[4], '') AS icd_code
FROM f
WHERE len(p) = 4 AND p[1] <> ''
  AND regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[2], '%Y-%m-%d') IS NOT NULL
"""
