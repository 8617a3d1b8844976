"""Flattening and nesting on hand-made nested rows."""

import json

import pytest
from pyspark.sql import Row

from tableshape.operators.nested import attach_header, explode_array, flatten, flatten_structs

# Made-up nested rows for this test.
NESTED_SCHEMA = ("id int, tags array<string>, site struct<name string, geo struct<lat double>>, "
                 "items array<struct<qty int>>")
NESTED_ROWS = [
    {"id": 1, "tags": ["x", "y"], "site": {"name": "a", "geo": {"lat": 19.5}},
     "items": [{"qty": 10}, {"qty": 20}]},
    {"id": 2, "tags": [], "site": None, "items": None},
]


@pytest.fixture
def nested(spark):
    rdd_rows = [json.dumps(r) for r in NESTED_ROWS]
    return spark.read.schema(NESTED_SCHEMA).json(spark.sparkContext.parallelize(rdd_rows))


def test_flatten_opens_arrays_within_each_row(nested):
    out = flatten(nested)
    assert out.columns == ["id", "site_name", "site_geo_lat", "tags", "items_qty"]
    got = sorted(tuple(r) for r in out.collect() if r.id == 1)
    assert got == [(1, "a", 19.5, "x", 10), (1, "a", 19.5, "x", 20),
                   (1, "a", 19.5, "y", 10), (1, "a", 19.5, "y", 20)]
    assert [tuple(r) for r in out.collect() if r.id == 2] == [(2, None, None, None, None)]


def test_flatten_is_idempotent_and_flat_tables_pass(nested, spark):
    once = flatten(nested)
    assert flatten(once) is once
    flat = spark.createDataFrame([(1, {"k": "v"})], "a int, m map<string,string>")
    assert flatten(flat) is flat


def test_flatten_structs_leaves_arrays(nested):
    out = flatten_structs(nested)
    assert out.columns == ["id", "tags", "site_name", "site_geo_lat", "items"]
    assert out.where("id = 2").first().site_name is None


def test_array_of_arrays(spark):
    df = spark.createDataFrame([(1, [[1, 2], [3]]), (2, [[]])], "id int, a array<array<int>>")
    got = sorted((r.id, r.a) for r in flatten(df).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, None)]


def test_dotted_field_name(spark):
    df = spark.createDataFrame([Row(s=Row(**{"a.b": 1}))])
    assert flatten_structs(df).columns == ["s_a.b"]
    assert flatten_structs(df).first()[0] == 1


def test_name_collision_raises(spark):
    df = spark.createDataFrame([(Row(b=1), 2)], "a struct<b int>, a_b int")
    with pytest.raises(ValueError, match="duplicate"):
        flatten_structs(df)


def test_explode_with_positions(spark):
    df = spark.createDataFrame([(1, ["p", "p"]), (2, None), (3, [])], "id int, a array<string>")
    got = sorted(tuple(r) for r in explode_array(df, "a", position="n").collect())
    assert got == [(1, 1, "p"), (1, 2, "p"), (2, None, None), (3, None, None)]


def test_attach_header(spark):
    detail = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    header = spark.createDataFrame([("1.0",)], "spec_version string")
    out = attach_header(detail, header)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "1.0"), (1, "1.0"), (2, "1.0")]
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert attach_header(detail, header.limit(0)).count() == 0
