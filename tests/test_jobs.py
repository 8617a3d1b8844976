"""Jobs that write files: sinks, reruns, restarts and the stored document table."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tableshape.functions.time import local_date
from tableshape.operators import cohort as C
from tableshape.operators.readings import dedup_readings
from tableshape.operators.rules import SAMPLE_SPEC, SpecError, apply_rules
from tableshape.plans import document_store as DS
from tableshape.plans import incremental as INC
from tableshape.plans.cohort import export_patient_documents
from tableshape.plans.diagnoses import validate_diagnoses_job
from tableshape.plans.readings import clean_csv_job, publish_clean_readings_job
from tableshape.sources.tables import read_table


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd(spark):
    return {t: read_table(spark, data_dir("odd"), t)
            for t in ["readings", "patients", "diagnoses"]}


def test_clean_csv_job_rejects_spec_before_writing(spark, odd, scratch_dir):
    out = f"{scratch_dir}/never"
    bad = {"transforms": [{"operation": "c-to-f", "column": "Temperature"}]}
    with pytest.raises(SpecError):
        clean_csv_job(spark, bad, odd["readings"], out)
    assert not os.path.exists(out)


def test_publish_partitions_and_reruns(spark, odd, scratch_dir):
    out = f"{scratch_dir}/published"
    publish_clean_readings_job(odd["readings"], out)
    first = spark.read.parquet(out)
    expected = odd["readings"].select("reading_id").distinct().count()
    assert first.count() == expected
    assert os.path.isdir(f"{out}/recorded_date=__HIVE_DEFAULT_PARTITION__")
    before = bag(first)
    # Publishing one day again replaces that partition only; publishing everything again
    # gives the same table.
    day = first.where("recorded_date IS NOT NULL").first().recorded_date
    publish_clean_readings_job(odd["readings"].where(local_date("RecordedDate") == F.lit(day)), out)
    assert bag(spark.read.parquet(out)) == before
    publish_clean_readings_job(odd["readings"], out)
    assert bag(spark.read.parquet(out)) == before


def test_incremental_cleaning_survives_a_half_written_run(spark, odd, scratch_dir):
    out = f"{scratch_dir}/incremental"
    readings = odd["readings"]
    assert INC.run_once(spark, readings, out, max_files=3) == 3
    # A run that wrote rows but stopped before committing: its rows must never be read.
    readings.limit(5).transform(lambda df: apply_rules(df, SAMPLE_SPEC)).write.parquet(
        f"{out}/data/batch_id=unfinished")
    readings.select("source_file").distinct().write.parquet(f"{out}/_claims/batch_id=unfinished")
    INC.run_until_done(spark, readings, out, files_per_run=16)
    got = INC.read_output(spark, out)
    expected = apply_rules(dedup_readings(readings), SAMPLE_SPEC)
    assert got.count() == got.select("reading_id").distinct().count()
    assert bag(got.select(*expected.columns)) == bag(expected)
    assert INC.run_once(spark, readings, out) == 0
    assert all(len(spark.read.parquet(f).collect()) == 1 for f in glob.glob(f"{out}/_ledger/part-*"))


def test_document_store_matches_full_build_and_reapplies_nothing(spark, odd, scratch_dir):
    store = f"{scratch_dir}/documents"
    p, d = odd["patients"], odd["diagnoses"]
    assert DS.apply_next(spark, p, d, store, days_per_run=200) == 200
    # A run that stopped while it wrote merged documents: nothing of it counts.
    C.patient_documents(p, d.limit(3), by_patient=True).withColumn("bucket", F.lit(1)).write.mode("overwrite").partitionBy(
        "bucket").parquet(f"{store}/merged")
    DS.apply_all(spark, p, d, store, days_per_run=1500)
    expected = bag(C.patient_documents(p, d, by_patient=True))
    assert bag(DS.current_documents(spark, store)) == expected
    assert DS.apply_next(spark, p, d, store) == 0
    assert bag(DS.current_documents(spark, store)) == expected


def test_document_store_completes_a_run_that_stopped_while_publishing(spark, odd, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/documents"
    p, d = odd["patients"], odd["diagnoses"]
    DS.apply_next(spark, p, d, store, days_per_run=800)
    with monkeypatch.context() as stopped:
        stopped.setattr(DS, "_publish", lambda *_: 0)
        DS.apply_next(spark, p, d, store, days_per_run=300)
    # Some partitions were lost on the way.
    DS.current_documents(spark, store).limit(0).withColumn("bucket", F.lit(0)).write.mode("append").partitionBy(
        "bucket").parquet(f"{store}/documents")
    lost = spark.read.parquet(f"{store}/merged").select(F.min("bucket")).first()[0]
    for part in glob.glob(f"{store}/documents/bucket={lost}/*.parquet"):
        os.remove(part)
    assert DS.apply_next(spark, p, d, store) == 300
    DS.apply_all(spark, p, d, store, days_per_run=1500)
    assert bag(DS.current_documents(spark, store)) == bag(C.patient_documents(p, d, by_patient=True))


def test_document_store_rewrites_only_partitions_of_new_events(spark, odd, scratch_dir):
    store = f"{scratch_dir}/documents"
    p, d = odd["patients"], odd["diagnoses"]
    DS.apply_all(spark, p, d, store, days_per_run=None)
    before = set(glob.glob(f"{store}/documents/bucket=*/*.parquet"))
    some = DS.current_documents(spark, store).first().patient_id
    late = d.where(F.col("patient_id") == some).limit(1).withColumn("loaded_at", F.lit("2031-01-01").cast("timestamp"))
    assert DS.apply_next(spark, p, d.unionByName(late), store) == 1
    assert len(before - set(glob.glob(f"{store}/documents/bucket=*/*.parquet"))) == 1
    assert bag(DS.current_documents(spark, store)) == bag(C.patient_documents(p, d.unionByName(late), by_patient=True))


def test_document_store_reads_its_input_once_for_all_runs(spark, odd, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/documents"
    p, d = odd["patients"], odd["diagnoses"]
    calls, find, join = [], DS.pending_days, DS.valid_patient_events
    monkeypatch.setattr(DS, "pending_days", lambda *a: calls.append("days") or find(*a))
    monkeypatch.setattr(DS, "valid_patient_events", lambda *a, **k: calls.append("events") or join(*a, **k))
    days = d.where("loaded_at is not null").select(F.to_date("loaded_at")).distinct().count()
    assert DS.apply_all(spark, p, d, store, days_per_run=-(-days // 3)) == 3
    assert calls == ["days", "events"]
    assert bag(DS.current_documents(spark, store)) == bag(C.patient_documents(p, d, by_patient=True))
    assert DS.apply_all(spark, p, d, store) == 0


def test_document_merge_shuffles_documents_once(spark):
    docs = spark.sql("""SELECT patient_id, DATE'1950-01-01' AS birth_date, 'F' AS gender,
        array(named_struct('date', day, 'system', 'NA', 'code', 'x')) AS events, bucket
        FROM VALUES ('a', DATE'2020-02-02', 0), ('b', NULL, 1), ('a', NULL, 0), ('a', DATE'2020-01-01', 0) AS t(patient_id, day, bucket)""")
    merged = DS._merged(docs, buckets=2, parts=3)
    days = {r.patient_id: [e.date and e.date.isoformat() for e in r.events] for r in merged.collect()}
    assert days == {"a": [None, "2020-01-01", "2020-02-02"], "b": [None]}
    assert merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1


def test_validation_job_splits_every_row_once(spark, odd, scratch_dir):
    clean, quarantine = f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    validate_diagnoses_job(odd["patients"], odd["diagnoses"], clean, quarantine)
    c, q = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert "reason" not in c.columns and q.where("reason IS NULL").count() == 0
    assert c.count() + q.count() == odd["diagnoses"].count()


def test_document_export_is_gzip_json_lines(spark, odd, scratch_dir):
    out = f"{scratch_dir}/docs"
    export_patient_documents(odd["patients"], odd["diagnoses"], out)
    parts = glob.glob(f"{out}/part-*")
    assert parts and all(p.endswith(".json.gz") for p in parts)
    lines = []
    for p in parts:
        with gzip.open(p, "rt") as f:
            lines += [x.rstrip("\n") for x in f]
    expected = C.rows_to_json(C.patient_documents(odd["patients"], odd["diagnoses"]))
    assert sorted(lines) == sorted(r.value for r in expected.collect())
    export_patient_documents(odd["patients"], odd["diagnoses"], out)  # replaces, no error
