"""Rule specs applied to readings: golden rows, spec checks and the shape of the plan."""

import re

import pytest
from pyspark.sql import functions as F

from tableshape.functions.text import station_key
from tableshape.operators.rules import SAMPLE_SPEC, SpecError, apply_rules, plan_rules

# Made-up readings for this test, including missing and unparseable values.
READINGS_SCHEMA = ("RecordLocation string, Temperature double, RecordedDate string, "
                   "RecordedTime string, TimeSunRise string, TimeSunSet string")
ROWS = [
    ("Mauna Loa", 50.0, "9/29/16", "23:55:26", "06:13:00", "18:13:00"),
    ("North  Ridge #2", 212.0, "9/29/2016", "12:30:00", "6:13:00", "18:13:00"),
    (" Base Camp ", -40.0, "12/31/16", "14:00:00", "06:57:00", "17:54:00"),
    (None, None, "9/29/16", None, "junk", "02:00:00"),
]
EXPECTED = [
    ("mauna-loa", 10.0, 1475229326, 1475165580, 1475208780),
    ("north-ridge-#2", 100.0, 1475188200, 1475165580, 1475208780),
    ("-base-camp-", -40.0, 1483228800, 1483203420, 1483242840),
    (None, None, None, None, 1475150400),
]


@pytest.fixture
def readings(spark):
    return spark.createDataFrame(ROWS, READINGS_SCHEMA)


def test_sample_spec_golden_rows(readings):
    out = apply_rules(readings, SAMPLE_SPEC)
    assert out.columns == readings.columns + ["HST_COL1", "HST_COL2", "HST_COL3"]
    got = [(r.RecordLocation, r.Temperature, r.HST_COL1, r.HST_COL2, r.HST_COL3)
           for r in out.collect()]
    for g, e in zip(got, EXPECTED):
        assert g[0] == e[0] and g[2:] == e[2:]
        assert (g[1] is None and e[1] is None) or g[1] == pytest.approx(e[1])
    # The date and time columns are left as they were.
    assert [tuple(r) for r in out.select(*readings.columns[2:]).collect()] == \
        [r[2:] for r in ROWS]


def test_spec_as_json_text_and_rules_apply_once(readings):
    text = ('{"spec_version": 1.0, "transforms": ['
            '{"operation": "f-to-c", "column": "Temperature"}]}')
    out = apply_rules(readings, text)
    assert out.columns == readings.columns
    assert out.first().Temperature == pytest.approx(10.0)


def test_rules_see_earlier_results(readings):
    spec = {"transforms": [{"operation": "f-to-c", "column": "Temperature"},
                           {"operation": "f-to-c", "column": "Temperature"}]}
    assert apply_rules(readings, spec).first().Temperature == pytest.approx((10 - 32) / 1.8)


@pytest.mark.parametrize("spec,match", [
    ({"transforms": [{"operation": "c-to-f", "column": "Temperature"}]}, "unknown operation"),
    ({"transforms": [{"operation": "F-TO-C", "column": "Temperature"}]}, "unknown operation"),
    ({"transforms": [{"operation": "slugify", "column": "recordlocation"}]}, "unknown column"),
    ({"transforms": [{"column": "Temperature"}]}, "unknown operation"),
    ({"transforms": []}, "no rules"),
    ({"spec_version": 1}, "no rules"),
    ("{'transforms': []}", "not valid JSON"),
    ("[1, 2]", "JSON object"),
])
def test_bad_specs_fail_before_reading(readings, spec, match):
    with pytest.raises(SpecError, match=match):
        plan_rules(spec, readings.columns)


def test_output_names_and_date_column(spark):
    df = spark.createDataFrame([("1/2/17", "3:04:05", "1/3/17")], "RecordedDate string, t string, d2 string")
    spec = {"transforms": [{"operation": "hst-to-unix", "column": "t", "output": "at"},
                           {"operation": "hst-to-unix", "column": "t", "date_column": "d2"}]}
    r = apply_rules(df, spec).first()
    assert r.at == 1483362245 and r.HST_COL2 == r.at + 86400


def test_caller_rules(readings):
    spec = {"transforms": [{"operation": "station-key", "column": "RecordLocation"}]}
    out = readings.transform(lambda df: apply_rules(df, spec, {"station-key": station_key}))
    assert [r[0] for r in out.select("RecordLocation").collect()] == \
        ["mauna loa", "north ridge #2", "base camp", None]


def test_unrelated_column_does_not_change_results(readings):
    plain = apply_rules(readings, SAMPLE_SPEC).collect()
    extra = apply_rules(readings.withColumn("Other", F.lit("x")), SAMPLE_SPEC).drop("Other").collect()
    assert plain == extra


def test_plan_is_one_projection_without_python(readings):
    plan = apply_rules(readings, SAMPLE_SPEC)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_custom_transform_query(spark):
    from conftest import data_dir
    from tableshape.functions.text import slugify
    from tableshape.plans.readings import custom_transform
    root = data_dir("odd")
    raw = spark.read.parquet(f"{root}/readings.parquet")
    got = custom_transform(spark, root)
    cleaned = apply_rules(raw.withColumn("_key", station_key("RecordLocation")), SAMPLE_SPEC)
    expected = cleaned.select(*[F.col("_key").alias(c) if c == "RecordLocation" else F.col(c)
                                for c in got.columns])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.where(slugify("RecordLocation") != F.col("RecordLocation")).count() > 0


def test_cleaning_projection_is_compiled(spark):
    from conftest import data_dir
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet")
    plan = apply_rules(raw, SAMPLE_SPEC)._jdf.queryExecution().executedPlan().toString()
    # A leading "*(n)" marks an operator inside a whole-stage generated code block.
    assert re.search(r"\*\(\d+\) Project", plan), plan
