"""Value conversion and key operators: edge cases and invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.convert import (
    flag_from_text, parse_iso_date, text_to_date, truncate_double, truncate_number_text,
)
from starloom.operators.keys import (
    attach_dimension_key, build_dimension, first_row_per_key, insert_ignore, number_in_order,
    resolve_foreign_keys,
)
from tests.conftest import rows


def test_number_text(spark):
    df = spark.createDataFrame([(t,) for t in ["3.0", "2.5", "-2.5", "007", "abc", "1.2.3", "1e5",
                                               "1.5d", "", None, "12345678901234567"]], "t string")
    got = [r.n for r in df.select(truncate_number_text("t").alias("n")).collect()]
    assert got == [3, 2, -2, 7, None, None, None, None, None, None, 12345678901234567]


def test_double_truncation_and_flags(spark):
    df = spark.createDataFrame([(2.5, "True"), (-2.5, "False"), (float("nan"), "1.0"),
                                (123456.78, "0.0"), (None, "yes")], "d double, t string")
    got = df.select(truncate_double("d").alias("n"), flag_from_text("t", "int").alias("f")).collect()
    assert [r.n for r in got] == [2, -2, None, 123456, None]
    assert [r.f for r in got] == [1, 0, 1, 0, None]


def test_dates(spark):
    texts = ["2022-05-03T23:30:00.5Z", "2022-05-03T00:00:00Z", "05/03/2022", "2022-05-03",
             "2022-02-30T00:00:00.000Z", "2022", "5/3/2022", "2022-05-03T00:00:00.000Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(text_to_date("t").alias("d"), parse_iso_date("t").alias("iso")).collect()
    d = dt.date(2022, 5, 3)
    assert [r.d for r in got] == [d, d, d, d, None, None, d, d]
    assert [r.iso for r in got] == [d, None, None, None, None, None, None, d]


def test_first_seen_numbering(spark):
    # Cities in landing order B, A, B, NULL, NULL get keys 1, 2, 1, 3, 3.
    df = spark.createDataFrame([(0, "B"), (1, "A"), (2, "B"), (3, None), (4, None)],
                               "src_ord long, city string")
    dim = build_dimension(df, ["city"], "location_id")
    assert rows(dim) == sorted([(1, "B"), (2, "A"), (3, None)], key=lambda r: r[0])
    keyed = attach_dimension_key(df, dim, ["city"], "location_id")
    assert [r.location_id for r in keyed.orderBy("src_ord").collect()] == [1, 2, 1, 3, 3]


def test_numbering_is_dense_and_split_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("src_ord"),
                                       (F.col("id") % 613).alias("k"))
    one = build_dimension(base.repartition(1), ["k"], "key", bucket_width=64)
    many = build_dimension(base.repartition(13, "k"), ["k"], "key", bucket_width=64)
    assert rows(one) == rows(many)
    keys = [r.key for r in one.collect()]
    assert sorted(keys) == list(range(1, 614))


def test_number_in_order_matches_global_rank(spark):
    df = spark.range(0, 3000).select((F.col("id") * 3 + 11).alias("o"))
    got = number_in_order(df, "n", "o", bucket_width=100)
    assert all(r.n == (r.o - 11) // 3 + 1 for r in got.collect())


def test_resolve_foreign_keys(spark):
    fact = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    dim = spark.createDataFrame([(1,), (2,)], "k long")
    out = resolve_foreign_keys(fact, {"k": dim})
    assert sorted([r.k for r in out.collect()], key=lambda x: (x is None, x)) == [1, None, None]


def test_insert_ignore(spark):
    existing = spark.createDataFrame([(1, "old")], "id long, v string")
    incoming = spark.createDataFrame([(1, "new", 0), (2, "a", 1), (2, "b", 2)], "id long, v string, pos long")
    new = insert_ignore(incoming, existing, "id", "pos")
    assert rows(new, "id", "v") == [(2, "a")]


def test_first_row_per_key_with_hot_key(spark):
    # One key holds most rows; the earliest row per key is kept.
    df = spark.range(0, 2000).select(
        F.col("id").alias("pos"), F.when(F.col("id") % 10 < 8, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("key"))
    got = first_row_per_key(df.repartition(5), "key", "pos")
    first = {}
    for r in df.collect():
        first[r.key] = min(first.get(r.key, r.pos), r.pos)
    assert rows(got, "key", "pos") == sorted(first.items())
