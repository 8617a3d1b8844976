"""Column functions on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from tableshape import functions as T
from tableshape.functions.text import trim_ascii


def one(spark, expr, schema="a string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()[0]


@pytest.mark.parametrize("text,slug", [
    ("Mauna Loa", "mauna-loa"),
    ("North  Ridge #2", "north-ridge-#2"),
    (" Base Camp ", "-base-camp-"),
    ("Tab\tand\nnew line", "tab-and-new-line"),
    ("Kaʻū  Ranch", "kaʻū-ranch"),
    (None, None),
])
def test_slugify(spark, text, slug):
    assert one(spark, T.slugify("a"), value=text) == slug


def test_slugify_is_idempotent(spark):
    df = spark.createDataFrame([("  A  b\tC ",), ("x",)], "a string")
    once = df.select(T.slugify("a").alias("a"))
    assert once.collect() == once.select(T.slugify("a").alias("a")).collect()


@pytest.mark.parametrize("f,c", [(50.0, 10.0), (212.0, 100.0), (-40.0, -40.0), (None, None)])
def test_f_to_c(spark, f, c):
    got = one(spark, T.f_to_c("a"), "a double", f)
    assert got == pytest.approx(c) if c is not None else got is None


# Honolulu date and time text -> epoch seconds (UTC-10, no daylight saving).
@pytest.mark.parametrize("date,time,epoch", [
    ("9/29/16", "23:55:26", 1475229326),
    ("9/29/2016", "12:30:00", 1475188200),
    ("12/31/16", "14:00:00", 1483228800),
    ("9/29/16", "6:13:00", 1475165580),
    ("9/29/16", "02:00:00", 1475150400),
    ("9/29/16", None, None),
    (None, "02:00:00", None),
    ("9/29/16", "junk", None),
    ("2/30/17", "10:00:00", None),
    ("1/1/17", "24:00:00", None),
    ("1/1/17", "12:61:00", None),
    ("2016-09-29", "10:00:00", None),
    ("n/a", "10:00:00", None),
    ("9/29/16", "", None),
])
def test_local_to_epoch(spark, date, time, epoch):
    df = spark.createDataFrame([(date, time)], "d string, t string")
    assert df.select(T.local_to_epoch("d", "t")).first()[0] == epoch


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_local_time_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [("7/4/17", f"{h}:05:09") for h in range(24)]
        df = spark.createDataFrame(rows, "d string, t string")
        got = df.select(T.local_to_epoch("d", "t").alias("e"),
                        T.local_to_utc_text("d", "t").alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for h, r in enumerate(got):
        # 2017-07-04 00:00:00 UTC is 1499126400; Honolulu is ten hours behind UTC.
        assert r.e == 1499126400 + (h + 10) * 3600 + 5 * 60 + 9
        hh = (h + 10) % 24
        day = 4 if h + 10 < 24 else 5
        assert r.u == f"2017-07-0{day} {hh:02d}:05:09"


def test_utc_text_example(spark):
    df = spark.createDataFrame([("7/4/17", "1:05:09"), ("9/29/16", "23:55:26")], "d string, t string")
    got = [r[0] for r in df.select(T.local_to_utc_text("d", "t")).collect()]
    assert got == ["2017-07-04 11:05:09", "2016-09-30 09:55:26"]


@pytest.mark.parametrize("text,ok", [
    ("2016-02-29", True), ("2016-02-30", False), ("20160229", False), ("", False),
    (" 2016-02-29", False), ("2016-2-9", False), ("unknown", False), (None, False),
])
def test_strict_date(spark, text, ok):
    assert (one(spark, T.strict_date("a"), value=text) is not None) == ok


@pytest.mark.parametrize("text,iso", [
    ("9/29/16", "2016-09-29"), ("9/29/2016", "2016-09-29"), ("2/30/17", None),
    ("2016-09-29", None), ("n/a", None), (None, None),
])
def test_local_date(spark, text, iso):
    got = one(spark, T.local_date("a"), value=text)
    assert (got.isoformat() if got else None) == iso


@pytest.mark.parametrize("days,age", [(0, 0.0), (13322, 36.0), (13323, 37.0), (-182, -0.0),
                                      (-183, -1.0), (365 * 36 + 182, 36.0)])
def test_age_years_rounds_half_away_from_zero(spark, days, age):
    # 13322.5 / 365 = 36.5 exactly is not reachable with whole days; 13323 / 365 = 36.501.
    assert one(spark, T.age_years("a"), "a int", days) == age


def test_age_half_year_cases(spark):
    df = spark.createDataFrame([(730,), (-730,)], "d int")
    got = [r[0] for r in df.select(T.age_years(F.col("d") / 4)).collect()]
    assert got == [1.0, -1.0]  # 182.5 days is exactly half a year


@pytest.mark.parametrize("text,key", [
    ("Pali Summit Array", "pali summit array"),
    ("  PALI\tSummit  array ", "pali summit array"),
    ("Pali Summit Array\x0b", "pali summit array"),
    ("Kaʻū Ranch", "kaʻū ranch"),
    (None, None),
])
def test_station_key(spark, text, key):
    assert one(spark, T.station_key("a"), value=text) == key


@pytest.mark.parametrize("code,norm", [("e11.9 ", "E11.9"), ("E119", "E119"), ("  ", None),
                                       ("", None), (None, None), ("\t008.45", "008.45")])
def test_normalize_code(spark, code, norm):
    assert one(spark, T.normalize_code("a"), value=code) == norm


def test_trim_ascii_keeps_no_break_space(spark):
    assert one(spark, trim_ascii(F.col("a")), value=" x\t") == " x"


@pytest.mark.parametrize("version,system", [
    ("9", "http://hl7.org/fhir/sid/icd-9-cm"), ("10", "http://hl7.org/fhir/sid/icd-10"),
    (" 10", "NA"), ("10.0", "NA"), ("ICD10", "NA"), ("11", "NA"), (None, "NA"),
])
def test_code_system(spark, version, system):
    assert one(spark, T.code_system("a"), value=version) == system


def test_concat_and_label(spark):
    df = spark.createDataFrame([("a", "b"), ("", "b"), (None, "b")], "x string, y string")
    got = df.select(T.concat_columns("x", "y"), T.rule_label("x", "y")).collect()
    assert [tuple(r) for r in got] == [("ab", "ab"), ("b", "b"), (None, "b")]


def test_utc_hour_and_day(spark):
    df = spark.createDataFrame([("2016-01-01 23:59:59.5",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    r = df.select(T.utc_hour("ts").cast("string"), T.utc_day("ts").cast("string")).first()
    assert tuple(r) == ("2016-01-01 23:00:00", "2016-01-01")
