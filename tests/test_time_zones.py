"""Query results do not depend on the session time zone."""

import datetime

import pytest

from conftest import data_dir
from tableshape.plans import diagnoses, landed, readings


def instants(rows):
    def norm(v):
        return v.timestamp() if isinstance(v, datetime.datetime) else v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("query", [
    readings.readings_per_arrival_hour, readings.late_readings, readings.reading_utc_text,
    readings.hourly_radiation_profile, diagnoses.diagnosis_load_lag,
    diagnoses.code_system_mix_per_year, landed.landed_file_inventory,
])
def test_same_results_in_another_session_zone(spark, query):
    root = data_dir("odd")
    base = instants(query(spark, root).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = instants(query(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == base
