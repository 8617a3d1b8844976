"""Flattening the nested sensor reports against a plain-Python expansion of the same rows."""

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import bag
from tableshape.operators.nested import flatten
from tableshape.plans import reports

COLUMNS = ["report_id", "station_name", "station_code", "station_geo_lat", "station_geo_lon",
           "station_geo_elevation_m", "battery_volts", "battery_charging", "received_at",
           "sensor_tags", "samples_offset_s", "samples_temperature_f", "samples_radiation",
           "samples_flags"]


def expand(report):
    st = report["station"] or {}
    geo = st.get("geo") or {}
    bat = report["battery"] or {}
    head = (report["report_id"], st.get("name"), st.get("code"), geo.get("lat"), geo.get("lon"),
            geo.get("elevation_m"), bat.get("volts"), bat.get("charging"), report["received_at"])
    out = []
    for tag in report["sensor_tags"] or [None]:
        for s in report["samples"] or [None]:
            s = s or {}
            for flag in s.get("flags") or [None]:
                out.append(head + (tag, s.get("offset_s"), s.get("temperature_f"),
                                   s.get("radiation"), flag))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_reports(spark, folder):
    rows = pq.read_table(f"{data_dir(folder)}/sensor_reports.parquet").to_pylist()
    expected = [r for report in rows for r in expand(report)]
    got = reports.flatten_reports(spark, data_dir(folder))
    assert got.columns == COLUMNS
    assert bag(got.collect()) == bag(expected)
    assert flatten(got) is got


def test_flatten_has_no_join_or_shuffle(spark):
    plan = reports.flatten_reports(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and "Generate" in plan
