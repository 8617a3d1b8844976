"""Cohort operators on a six-patient example whose answers are worked out by hand.

The patients and events are made up for this test.

p1 and p3 share demographics, p4 has no birth date, p5 no gender, p6 has no events and
p9 has events but no demographics row.
"""

import json

import pytest

from tableshape.operators import cohort as C
from tableshape.operators import ranking as R
from tableshape.plans.cohort import cohort_statistics

PATIENTS = [("p1", "1980-01-15", "F"), ("p2", "1950-06-30", "M"), ("p3", "1980-01-15", "F"),
            ("p4", None, "M"), ("p5", "2000-12-01", None), ("p6", "1975-03-03", "M")]
DIAGNOSES = [("p1", "2016-03-01", "10", "E11.9"), ("p1", "2015-03-01", "9", "008.45"),
             ("p2", "2014-01-10", "9", "250.00"), ("p2", "2015-01-11", None, "V70.0"),
             ("p3", "2016-08-20", "11", None), ("p4", "2016-05-05", "10", "I10"),
             ("p5", "2016-01-01", "10", "J45.909"), ("p5", "2016-01-31", "10", "R05"),
             ("p9", "2016-02-01", "10", "I10"), ("p9", "2016-02-11", "10", "I10")]


@pytest.fixture
def tables(spark):
    p = spark.createDataFrame(PATIENTS, "patient_id string, birth_date string, gender string")
    d = spark.createDataFrame(DIAGNOSES, "patient_id string, date string, icd_version string, "
                                         "icd_code string")
    return p, d


def test_valid_events_and_documents(tables):
    p, d = tables
    assert C.valid_patient_events(p, d).count() == 5
    docs = C.rows_to_json(C.patient_documents(p, d)).collect()
    assert sorted(r.value for r in docs) == sorted([
        json.dumps({"birth_date": "1950-06-30", "gender": "M", "events": [
            {"date": "2014-01-10", "system": "http://hl7.org/fhir/sid/icd-9-cm", "code": "250.00"},
            {"date": "2015-01-11", "system": "NA", "code": "V70.0"}]}, separators=(",", ":")),
        json.dumps({"birth_date": "1980-01-15", "gender": "F", "events": [
            {"date": "2015-03-01", "system": "http://hl7.org/fhir/sid/icd-9-cm", "code": "008.45"},
            {"date": "2016-03-01", "system": "http://hl7.org/fhir/sid/icd-10", "code": "E11.9"},
            {"date": "2016-08-20", "system": "NA"}]}, separators=(",", ":"))])
    assert C.patient_documents(p, d, by_patient=True).count() == 3


def test_timeline_ranks_and_extremes(tables):
    _, d = tables
    tl = C.timelines(d).selectExpr("patient_id", "length_days AS length")
    got = {r.patient_id: (r.length, r.min_rnk, r.max_rnk)
           for r in R.dual_rank(tl, "length").collect()}
    assert got == {"p1": (366, 5, 1), "p2": (366, 5, 1), "p3": (0, 1, 5), "p4": (0, 1, 5),
                   "p5": (30, 4, 3), "p9": (10, 3, 4)}
    assert sorted(r.patient_id for r in R.extremes(tl, "length", largest=True).collect()) == ["p1", "p2"]
    assert sorted(r.patient_id for r in R.extremes(tl, "length", largest=False).collect()) == ["p3", "p4"]
    assert R.exact_median(tl, "length").first().median == 10


def test_age_ranks_keep_null_first_but_extremes_ignore_it(tables):
    p, d = tables
    ages = C.patient_ages(p, d)
    got = {r.patient_id: (r.age, r.min_rnk, r.max_rnk) for r in R.dual_rank(ages, "age").collect()}
    assert got == {"p1": (36.0, 3, 3), "p2": (65.0, 5, 1), "p3": (37.0, 4, 2),
                   "p4": (None, 1, 5), "p5": (15.0, 2, 4)}
    assert [r.patient_id for r in R.extremes(ages, "age", largest=True).collect()] == ["p2"]
    assert [r.patient_id for r in R.extremes(ages, "age", largest=False).collect()] == ["p5"]
    assert R.exact_median(ages, "age").first().median == 36.0


def test_cohort_statistics(tables):
    p, d = tables
    got = {(r.metric, r.label): r.value for r in cohort_statistics(p, d).collect()}
    assert got == {
        ("valid_patients", None): 3.0,
        ("gender_count", None): 1.0, ("gender_count", "F"): 2.0, ("gender_count", "M"): 3.0,
        ("timeline_min", None): 0.0, ("timeline_max", None): 366.0,
        ("timeline_median", None): 10.0, ("timeline_min_ties", None): 2.0,
        ("age_min", None): 15.0, ("age_max", None): 65.0, ("age_median", None): 36.0,
    }


def test_median_is_never_interpolated(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "v int")
    assert R.exact_median(df, "v").first().median == 2
    assert R.approx_median(df, "v").first().median == 2


def test_ranks_do_not_sort_every_row_in_one_task(tables):
    _, d = tables
    tl = C.timelines(d).selectExpr("patient_id", "length_days AS length")
    plan = R.dual_rank(tl, "length")._jdf.queryExecution().executedPlan().toString()
    # The only single-partition window is over the value histogram, which is aggregated first.
    assert "HashAggregate" in plan
