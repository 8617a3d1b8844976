"""Physical plans: scans read only what a query uses, and no query sorts or windows every
row in one task or evaluates Python row by row."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tableshape.operators.diagnoses import validate_diagnoses
from tableshape.plans import cohort, diagnoses, readings, reports


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan schemas in full rather than cut after 100 characters."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize("query,columns", [
    (readings.hourly_radiation_profile,
     {"reading_id", "RecordLocation", "RecordedDate", "RecordedTime", "Radiation"}),
    (readings.late_readings, {"reading_id", "RecordedDate", "RecordedTime", "ingested_at"}),
    (readings.station_daily_temperature,
     {"reading_id", "RecordLocation", "RecordedDate", "Temperature"}),
    (diagnoses.diagnosis_code_frequency, {"patient_id", "icd_version", "icd_code"}),
    (cohort.patient_timelines, {"patient_id", "date"}),
])
def test_scans_read_only_used_columns(spark, query, columns):
    schemas = read_schemas(plan_of(query(spark, data_dir("sf0.001"))))
    assert schemas
    for s in schemas:
        got = {f.split(":")[0] for f in s.split(",")}
        assert got <= columns, got - columns


def test_filters_reach_the_scan(spark):
    d = spark.read.parquet(f"{data_dir('sf0.001')}/diagnoses.parquet")
    plan = plan_of(d.where(F.col("patient_id").isNotNull()).select("patient_id"))
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
    plan = plan_of(diagnoses.orphan_diagnoses(spark, data_dir("sf0.001")))
    assert "IsNotNull(patient_id)" in plan


def single_task_windows_over_raw_rows(plan):
    """Window operators without PARTITION BY whose input is not an aggregate."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if re.search(r"Window \[", line) and "windowspecdefinition(" in line:
            spec = line[line.index("windowspecdefinition("):]
            if re.match(r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", spec):
                below = "\n".join(lines[i + 1:i + 8])
                if "HashAggregate" not in below:
                    bad.append(line)
    return bad


@pytest.mark.parametrize("query", [
    readings.hourly_radiation_profile, readings.station_reading_gaps,
    readings.reading_quality_report, diagnoses.care_episodes, diagnoses.top_codes_per_year,
    cohort.rank_timelines, cohort.rank_ages, cohort.longest_timelines, reports.flatten_reports,
])
def test_no_python_and_no_unpartitioned_window_over_raw_rows(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert "Python" not in plan
    # A window without PARTITION BY is only allowed over an aggregate (a value histogram).
    assert not single_task_windows_over_raw_rows(plan)


def test_window_check_flags_a_global_rank(spark):
    from pyspark.sql import Window
    d = spark.read.parquet(f"{data_dir('sf0.001')}/diagnoses.parquet")
    ranked = d.select("patient_id", F.rank().over(Window.orderBy("date")).alias("r"))
    assert single_task_windows_over_raw_rows(plan_of(ranked))


def test_explicit_partition_count_follows_input_size(spark):
    from tableshape.plans._runtime import partitions_for
    readings = spark.read.parquet(f"{data_dir('sf0.1')}/readings.parquet")
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = int(str(readings._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    assert partitions_for(readings) == floor
    assert partitions_for(readings, partition_bytes=64 * 1024) == max(floor, -(-size // (64 * 1024)))
    assert partitions_for(readings, partition_bytes=64 * 1024) > floor


def test_validation_splits_a_patient_with_very_many_events(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    old = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        # Made-up events: every second one is of the same patient.
        events = spark.range(0, 40_000, 1, 8).selectExpr(
            "if(id % 2 = 0, 'P0', concat('P', id)) AS patient_id", "'2016-01-01' AS date",
            "'9' AS icd_version", "cast(id AS string) AS icd_code")
        patients = spark.range(20_000).selectExpr("concat('P', id) AS patient_id")
        checked = validate_diagnoses(patients, events)
        rows = checked.collect()
        assert len(rows) == 40_000 and sum(r.reason == "orphan" for r in rows) == 10_000
        assert "skew=true" in plan_of(checked)
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
