"""JSON column functions: the documented edge cases and a brute-force comparison
with the plain-Python rules over whole tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starloom.functions.json import (
    canonical_json, classify_json_text, decode_layers, parse_json_or_null, repair_json, serialize_if_nested,
    text_kind, unwrap_json,
)
from tests import plain_json_rules as ref

# Inputs -> (unwrap, repair, parse kind). Made-up values covering each rule.
EDGE_CASES = [
    ('{"a": 1}', '{"a":1}', '{"a":1}', "object"),
    ('"{\\"a\\": 1}"', '{"a":1}', '{"a":1}', "string"),
    (json.dumps(json.dumps('{"a": 1}')), '{"a":1}', '"{\\"a\\": 1}"', "string"),
    ('{"b": 1, "a": 2}', '{"a":2,"b":1}', '{"a":2,"b":1}', "object"),
    ("[1, 2]", "[1,2]", "[1,2]", "array"),
    ('"123"', "123", "123", "string"),
    ('"abc"', "{}", '"\\"abc\\""', "string"),
    ("{bad", "{}", '"{bad"', None),
    ("123 Main St", "{}", '"123 Main St"', None),
    ('{"a":1} x', "{}", '"{\\"a\\":1} x"', None),
    ("", "{}", '""', None),
    ("null", "null", "null", None),
    ("NaN", "null", "null", None),
    (None, "null", "null", None),
    ('{"a": 1, "a": 2}', "{}", '"{\\"a\\": 1, \\"a\\": 2}"', None),
    ('{"x": 1.0, "y": 2.50, "z": "é"}', '{"x":1,"y":2.5,"z":"é"}', '{"x":1,"y":2.5,"z":"é"}', "object"),
    ('  {"a": [1, {"c": null, "b": true}]}  ', '{"a":[1,{"b":true,"c":null}]}',
     '{"a":[1,{"b":true,"c":null}]}', "object"),
    ('{"a": 1e3, "b": 1000.0, "c": 1000}', '{"a":1000,"b":1000,"c":1000}', '{"a":1000,"b":1000,"c":1000}', "object"),
    ("[1E-5, 0.00001, -2.5e-7, 12.5e1, 1.25e1]", "[0.00001,0.00001,-0.00000025,125,12.5]",
     "[0.00001,0.00001,-0.00000025,125,12.5]", "array"),
    ("[1e22, -1.5e20, 0e0, -0.0, 10.50]", "[10000000000000000000000,-150000000000000000000,0,0,10.5]",
     "[10000000000000000000000,-150000000000000000000,0,0,10.5]", "array"),
    ('{"x 1.0": "1e3, \\" 1.0E5 -2.0", "y": 1e3}', '{"x 1.0":"1e3, \\" 1.0E5 -2.0","y":1000}',
     '{"x 1.0":"1e3, \\" 1.0E5 -2.0","y":1000}', "object"),
    ("1.7e-60", "0." + "0" * 59 + "17", "0." + "0" * 59 + "17", "number"),
]


@pytest.fixture(scope="module")
def edge_df(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(EDGE_CASES)], "i int, t string")


def test_edge_cases(edge_df):
    v = parse_json_or_null(F.col("t"))
    got = {r.i: r for r in edge_df.select(
        "i", unwrap_json("t").alias("u"), repair_json("t").alias("r"),
        F.when(v.isNotNull(), text_kind(F.col("t"))).alias("k")).collect()}
    for i, (text, unwrapped, repaired, kind) in enumerate(EDGE_CASES):
        assert got[i].u == unwrapped, text
        assert got[i].r == repaired, text
        assert got[i].k == kind, text


def test_python_rules_agree_with_edge_cases():
    for text, unwrapped, repaired, _ in EDGE_CASES:
        assert ref.unwrap(text) == unwrapped, text
        assert ref.repair(text) == repaired, text


def test_unwrap_is_idempotent(edge_df):
    once = edge_df.select(unwrap_json("t").alias("u"))
    twice = once.select("u", unwrap_json("u").alias("uu")).collect()
    assert all(r.u == r.uu for r in twice)


def test_serialize_if_nested(spark):
    df = spark.createDataFrame([('{"f": {"b": 1.0, "a": "x"}}',), ('{"f": "{\\"x\\": 1}"}',),
                                ('{"f": null}',), ("{}",), ('{"f": [1]}',)], "t string")
    out = [r.s for r in df.select(serialize_if_nested(
        F.try_variant_get(F.parse_json("t"), "$.f", "variant")).alias("s")).collect()]
    assert out == ['{"a":"x","b":1}', '{"x": 1}', None, None, "[1]"]


@pytest.mark.parametrize("column", ["features", "taxAssessments", "propertyTaxes", "history", "owner", "hoa"])
def test_whole_table_against_python_rules(spark, data_dir, column):
    """Every nested value of a whole table, classified and cleaned both ways."""
    records = spark.read.parquet(f"{data_dir}/sf0.01/property_records.parquet")
    v = parse_json_or_null(F.col(column))
    layers = decode_layers(F.col(column), None)
    got = records.select(
        F.col(column).alias("t"), classify_json_text(F.col(column)).alias("c"),
        unwrap_json(F.col(column)).alias("u"), repair_json(F.col(column)).alias("r"),
        F.when(v.isNotNull(), text_kind(F.col(column))).alias("k"), canonical_json(v).alias("p"),
        layers["state"].alias("ds"), layers["parses"].alias("dp")).collect()
    assert got
    for row in got:
        t = row.t
        assert row.c == ref.classify(t), t
        assert row.u == ref.unwrap(t), t
        assert row.r == ref.repair(t), t
        assert (row.k, row.p) == ref.parse_once(t), t
        state, depth = ref.depth(t)
        assert (row.ds, row.dp) == (state, depth), t


def test_depth_has_no_limit(spark):
    """Quotes and backslashes written as unicode escapes keep many layers short."""
    text = "1"
    for _ in range(70):
        text = '"' + text.replace("\\", "\\u005c").replace('"', "\\u0022") + '"'
    row = spark.createDataFrame([(text,)], "t string").select(decode_layers("t", None).alias("d")).first().d
    assert (row.state, row.parses, row.json) == ("ok", 71, "1")
