"""Diagnosis paths, returns and report outages on small histories made up for the tests."""

import datetime as dt
from itertools import permutations

import numpy as np
import pytest

from tableshape.operators.diagnoses import frequent_paths, return_survival
from tableshape.operators.readings import readings_in_outages, report_outages, seasonal_outliers

RNG = np.random.default_rng(2)
SCHEMA = "patient_id string, date string, icd_code string"


def plain_paths(rows, percent):
    """Every order of every set of codes, counted one by one."""
    starts = {}
    for patient, date, code in rows:
        if patient and code and code.strip() and date and "-02-30" not in date:
            mine, code = starts.setdefault(patient, {}), code.strip().upper()
            mine[code] = min(mine.get(code, date), date)
    counts = {}
    for mine in starts.values():
        for n in range(2, len(mine) + 1):
            for path in permutations(mine, n):
                if all(mine[a] < mine[b] for a, b in zip(path, path[1:])):
                    counts[path] = counts.get(path, 0) + 1
    return {p: (n, n / len(starts)) for p, n in counts.items() if 100 * n >= percent * len(starts)}


@pytest.mark.parametrize("percent", [5, 30, 100])
def test_frequent_paths_equal_a_plain_count(spark, percent):
    rows = [(f"p{k % 40}", f"2015-01-{RNG.integers(1, 9):02d}", str(RNG.choice(list("abcdeF"), p=[.4, .2, .2, .1, .05, .05])))
            for k in range(220)]
    rows += [*rows[:30], (None, "2015-01-01", "a"), ("p1", "2015-02-30", "b"), ("p2", None, "c"), ("p3", "2015-01-01", " "),
             ("alone", "2015-01-01", " A ")]
    got = frequent_paths(spark.createDataFrame(rows, SCHEMA), percent, lambda df: df.cache())
    assert {tuple(r.path): (r.patients, r.share) for r in got.collect()} == plain_paths(rows, percent)


def test_no_events_give_no_paths_and_no_returns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert frequent_paths(none, 1, lambda df: df).count() == 0 and return_survival(none).count() == 0


def test_survival_of_a_worked_example(spark):
    """Two return after 200 and 300 days; one is watched for 250 days and one for 400, without a return."""
    first = dt.date(2010, 1, 1)
    days = {"a": [0, 200], "b": [0, 10, 310], "c": [150], "d": [0, 0]}
    rows = [(p, str(first + dt.timedelta(days=n)), "x") for p, ns in days.items() for n in ns]
    rows += [("e", str(first + dt.timedelta(days=400)), "x"), ("f", None, "x")]
    got = [tuple(r) for r in return_survival(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()]
    assert got == [(200, 4, 1, 0.75), (300, 2, 1, 0.375)]


def test_outages_and_their_readings(spark):
    start = dt.datetime(2017, 3, 1, 12, tzinfo=dt.timezone.utc)
    hours = {"Top": [0, 1, 25, 49.5, 2000], "Low": [0, 24], None: [0, 90]}
    reports = spark.createDataFrame([((s,), start + dt.timedelta(hours=h)) for s, hs in hours.items() for h in hs],
                                    "station struct<name: string>, received_at timestamp")
    outages = report_outages(reports)
    assert sorted((r.station, (r.outage_end - r.outage_start).total_seconds() / 3600) for r in outages.collect()) == [
        ("top", 24.5), ("top", 1950.5)]
    # 2:00 on the Honolulu clock is noon UTC: the first reading is as old as a report, and so not inside.
    rows = [(1, " TOP", "3/2/17", "3:00:00", 50.0, 1.0), (2, "top", "3/2/17", "3:00:01", 500.0, None), (3, "top", "4/2/2017", "9:00:00", 32.0, 4.0),
            (3, "top", "4/2/2017", "9:00:00", 32.0, 4.0), (4, "Low", "3/2/17", "3:00:01", 50.0, 1.0), (5, "top", None, "9:00:00", 50.0, 1.0)]
    readings = spark.createDataFrame(rows, "reading_id long, RecordLocation string, RecordedDate string, RecordedTime string, "
                                           "Temperature double, Radiation double")
    got = readings_in_outages(readings, outages).orderBy("outage_start").collect()
    assert [(r.readings, r.avg_c, r.avg_radiation) for r in got] == [(1, None, None), (1, 0.0, 4.0)]


def test_planted_spikes_are_found(spark):
    rows = [(k, "Hilo", "6/1/17", f"12:{k % 60:02d}:00", 70 + k % 5 / 10) for k in range(100)]
    rows += [(200, "Hilo", "6/3/2016", "12:30:00", 99.0), (201, "Hilo", "7/3/16", "12:30:00", 99.0), (202, None, "6/3/16", "12:30:00", 99.0)]
    readings = spark.createDataFrame(rows, "reading_id long, RecordLocation string, RecordedDate string, RecordedTime string, Speed double")
    got = seasonal_outliers(readings, lambda df: df, fields=["Speed"]).collect()
    assert [tuple(r) for r in got] == [(200, "Speed", 99.0, 70.2, pytest.approx(0.1))]


def test_frequent_paths_store_no_more_than_the_starts_of_codes(spark):
    rows = [(f"p{k}", f"2020-01-{day + 1:02d}", f"C{code}")
            for k in range(40) for day, code in enumerate(RNG.permutation(12))]
    stored = []

    def store(df):
        stored.append(df.cache().count())
        return df

    frequent_paths(spark.createDataFrame(rows, SCHEMA), 70, store).collect()
    assert max(stored) == len(rows)
