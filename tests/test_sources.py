"""Sources and sinks: exact round trips, write-if-absent, safe column drops, JDBC."""

from __future__ import annotations

import os
import tempfile
import uuid
from starloom.sources.files import (
    drop_stored_columns, read_csv_table, read_csv_text, read_json_records, read_or_fallback,
    write_csv, write_csv_if_absent, write_json_records,
)
from starloom.sources.warehouse import Warehouse
from tests.conftest import rows

# Made-up text with quotes, separators, line breaks, spaces and leading zeros.
TRICKY = [("a", "", ' lead', 'q"uote', "x,y", "line\nbreak", "0012", "cr\r\nlf", "trail "),
          ("b", None, "", "", "", "", "", "", "")]
SCHEMA = "k string, c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string, c8 string"


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="starloom-src-") + "/out"


def test_csv_text_round_trip(spark):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    path = _fresh()
    write_csv(df, path)
    back = read_csv_text(spark, path, df.columns)
    assert rows(back) == rows(df)


def test_write_if_absent_keeps_first(spark):
    path = _fresh()
    first = spark.createDataFrame([(1, "first")], "a int, b string")
    second = spark.createDataFrame([(2, "second")], "a int, b string")
    assert write_csv_if_absent(first, path)
    assert not write_csv_if_absent(second, path)
    assert rows(read_csv_table(spark, path, first.schema)) == [(1, "first")]


def test_read_or_fallback(spark):
    fallback = spark.createDataFrame([(7, "x")], "a int, b string")
    missing = _fresh()
    assert read_or_fallback(spark, missing, fallback) is fallback
    write_csv(spark.createDataFrame([(8, "y")], "a int, b string"), missing)
    assert rows(read_or_fallback(spark, missing, fallback)) == [(8, "y")]


def test_drop_stored_columns_never_overwrites_input(spark):
    path, new_path = _fresh(), _fresh() + "2"
    df = spark.createDataFrame([(1, "keep", "drop")], "a int, b string, hoa string")
    write_csv(df, path)
    out = drop_stored_columns(spark, path, ["hoa", "absent"], new_path)
    assert out.columns == ["a", "b"]
    assert rows(out) == [("1", "keep")]
    assert rows(read_csv_text(spark, path)) == [("1", "keep", "drop")]


def test_json_lines_round_trip_with_positions(spark):
    df = spark.createDataFrame([(i, f"r{i}", None if i % 3 else 1.5) for i in range(50)],
                               "n long, s string, d double").repartition(4)
    path = _fresh()
    write_json_records(df.orderBy("n").coalesce(1), path)
    back = read_json_records(spark, path, df.schema, position_col="pos")
    got = back.collect()
    assert sorted((r.n, r.s, r.d) for r in got) == sorted(tuple(r) for r in df.collect())
    assert all(r.pos == r.n for r in got)


def test_warehouse_recreate_and_insert_only(spark):
    root = tempfile.mkdtemp(prefix="starloom-wh-")
    wh = Warehouse(spark, f"wh_{uuid.uuid4().hex[:8]}", root)
    schema = spark.createDataFrame([], "id string, v int").schema
    wh.create({"t": schema})
    batch = spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("b", 3, 2)], "id string, v int, pos long")
    wh.append_new("t", batch, "id", "pos")
    wh.append_new("t", batch, "id", "pos")
    assert rows(wh.table("t")) == [("a", 1), ("b", 3)]
    assert [r.tableName for r in wh.list_tables().collect()] == ["t"]
    wh.create({"t": schema})
    assert wh.table("t").count() == 0
    assert os.listdir(f"{root}/t")  # the earlier location is left in place
