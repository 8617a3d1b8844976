"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
from collections import Counter

import duckdb

TABLES = ["patients", "diagnoses", "readings", "landed_lines", "transform_specs", "sensor_reports"]


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        return v.timestamp()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def assert_same(df, sql, root):
    got = bag(df.collect())
    exp = bag(duck(root).execute(sql).fetchall())
    only_got = list((got - exp).items())[:3]
    only_exp = list((exp - got).items())[:3]
    assert got == exp, f"spark only: {only_got}; duckdb only: {only_exp}"
