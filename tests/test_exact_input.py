"""Odd input that must neither be accepted by mistake nor lost. All rows here are made up."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tableshape.functions import f_to_c, strict_date
from tableshape.plans.cohort import count_by_gender
from tableshape.sources.tables import read_table
from tableshape.streaming.landed import ingest_batch, read_ingested

LINE = "file_name string, line_no long, line string"


def test_dates_do_not_take_line_breaks(spark):
    df = spark.createDataFrame([("2016-01-01",), ("2016-01-01\n",), ("2016-01-01\r",)], "d string")
    assert [r[0] is not None for r in df.select(strict_date("d")).collect()] == [True, False, False]


def test_temperatures_do_not_take_type_suffixes(spark):
    df = spark.createDataFrame([("50",), ("50F",), ("50d",), ("5e1",)], "t string")
    got = [r[0] for r in df.select(f_to_c("t")).collect()]
    assert got == [pytest.approx(10.0), None, None, pytest.approx(10.0)]
    assert spark.range(1).select(f_to_c(F.lit(50.0))).first()[0] == pytest.approx(10.0)


def test_gender_counts_come_in_order(spark):
    got = [r.gender for r in count_by_gender(spark, data_dir("sf0.001")).collect()]
    assert got == sorted(got, key=lambda g: (g is not None, g or ""))
    assert len(got) > 1
