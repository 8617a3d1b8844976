"""Cleaning jobs driven by submitted specs and by landed files, against plain Python."""

import datetime
import re

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import bag
from tableshape.operators.rules import  apply_rule_list
from tableshape.plans.landed import clean_landed_files_job

NUMBERS = ("Temperature", "Radiation", "Pressure", "Humidity", "WindDirection", "Speed")


def slug(text):
    return None if text is None else re.sub(r"[ \t\n\r\f\v]+", "-", text.lower())


def epoch(*parts):
    text = " ".join(str(p) for p in parts if p is not None)
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text)
    if not m:
        return None
    month, day, year, *clock = map(int, m.groups())
    try:
        t = datetime.datetime(year + 2000 * (len(m[3]) == 2), month, day, *clock, tzinfo=datetime.UTC)
    except ValueError:
        return None
    return int(t.timestamp()) + 36000


def apply(row, rules):
    """One reading after the rules, one at a time, and its list of times."""
    row, times = dict(row), []
    for operation, column in rules:
        value = row[column]
        if operation == "hst-to-unix":
            times.append(epoch(row["RecordedDate"], value))
        elif operation == "f-to-c":
            row[column] = None if value is None else (value - 32) / 1.8
        elif column not in NUMBERS:
            row[column] = slug(value)
    return (*row.values(), times)


# Made-up rule lists: repeats, rules on any column, and a very long one.
RULE_LISTS = [
    [("hst-to-unix", "RecordedTime"), ("slugify", "RecordedTime"), ("hst-to-unix", "RecordedTime"),
     ("hst-to-unix", "Speed"), ("hst-to-unix", "RecordedTime")],
    [("slugify", "RecordedDate"), ("hst-to-unix", "TimeSunRise"), ("slugify", "Pressure")],
    [("f-to-c", "Humidity")] * 3 + [("slugify", "RecordLocation")] * 2000,
]


@pytest.mark.parametrize("rules", RULE_LISTS)
def test_rule_lists(spark, rules):
    readings = pq.read_table(f"{data_dir('odd')}/readings.parquet").to_pylist()
    got = apply_rule_list(spark.read.parquet(f"{data_dir('odd')}/readings.parquet"), rules)
    assert bag(got.collect()) == bag(apply(r, rules) for r in readings)
