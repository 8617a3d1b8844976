"""Approximate queries checked against exact answers within their stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tableshape.functions.measures import f_to_c, is_plausible_f
from tableshape.functions.text import normalize_code, station_key
from tableshape.operators import cohort as C
from tableshape.plans import cohort, diagnoses, readings
from tableshape.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def within_rank(values, answer, target, slack):
    """True when ``answer`` occupies some 1-based position of sorted ``values`` within
    ``slack`` of ``target`` (ties occupy every position they span)."""
    ordered = sorted(values)
    lo, hi = max(1, target - slack), min(len(ordered), target + slack)
    return any(ordered[p - 1] == answer for p in range(lo, hi + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_timeline(spark, folder):
    root = data_dir(folder)
    lengths = [r[0] for r in C.timelines(read_table(spark, root, "diagnoses"))
               .where("length_days IS NOT NULL").select("length_days").collect()]
    got = cohort.approx_median_timeline(spark, root).collect()
    assert len(got) == 1 and isinstance(got[0].median_days, int)
    n = len(lengths)
    assert within_rank(lengths, got[0].median_days, math.ceil(n / 2), math.ceil(0.01 * n))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_age(spark, folder):
    root = data_dir(folder)
    ages = [r[0] for r in C.patient_records_with_age(read_table(spark, root, "patients"),
                                                     read_table(spark, root, "diagnoses"))
            .where("age IS NOT NULL").select("age").collect()]
    got = cohort.approx_median_age(spark, root).first().median_age
    n = len(ages)
    assert within_rank(ages, got, math.ceil(n / 2), math.ceil(0.01 * n))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_patients_per_code(spark, folder):
    root = data_dir(folder)
    d = read_table(spark, root, "diagnoses")
    exact = {r.code: r.n for r in d.select(normalize_code("icd_code").alias("code"), "patient_id")
             .where("code IS NOT NULL AND patient_id IS NOT NULL")
             .groupBy("code").agg(F.count_distinct("patient_id").alias("n")).collect()}
    got = diagnoses.approx_patients_per_code(spark, root).collect()
    assert len(got) == len({r.code for r in got}) == len(exact)
    for r in got:
        n = exact[r.code]
        assert abs(r.patients_est - n) <= (1 if n < 20 else 0.05 * n), (r.code, n, r.patients_est)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_temperature_quantiles(spark, folder):
    root = data_dir(folder)
    r = (read_table(spark, root, "readings").dropDuplicates(["reading_id"])
         .select(station_key("RecordLocation").alias("station"), "Temperature")
         .where(F.col("station").isNotNull() & is_plausible_f(F.col("Temperature"))))
    values = {}
    for row in r.select("station", f_to_c("Temperature").alias("c")).collect():
        values.setdefault(row.station, []).append(row.c)
    got = readings.approx_temperature_quantiles(spark, root).collect()
    assert {g.station for g in got} == set(values) and len(got) == len(values)
    for g in got:
        vals = values[g.station]
        n = len(vals)
        for q, answer in ((0.05, g.p05), (0.5, g.p50), (0.95, g.p95)):
            assert within_rank(vals, answer, math.ceil(q * n), math.ceil(0.01 * n)), (g.station, q)
