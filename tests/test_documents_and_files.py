"""Documents, typed JSON text, CSV refusals, fixed names and bucketed appends."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, DoubleType, StringType, StructField, StructType

from starloom.functions.json import canonical_json, to_json_text, unwrap_json
from starloom.plans import documents, etl_jobs, history_jobs
from starloom.plans.jobs_common import read_records
from starloom.plans.replacements import replace_staged_files
from starloom.session import new_work_dir
from starloom.sources.files import read_csv_refusals, read_csv_table, read_csv_text, write_csv
from starloom.sources.warehouse import Warehouse


def test_values_of_every_type_become_json_text(spark):
    row = spark.sql("""SELECT 'a"b' s, 3 i, 2.50 d, double('NaN') n, 1e-7 small, -0.0D zero, true b, date'2020-01-02' day, CAST(NULL AS string) missing,
        named_struct('z', 1.0D, 'a', CAST(NULL AS int)) st, map('k', array(1, 2)) m, array('x', NULL) ar, parse_json('{"b": 1.0, "a": "1.0 E5"}') v""")
    found = to_json_text(row, row.columns).first().asDict()
    assert found == {"s": '"a\\"b"', "i": "3", "d": "2.5", "n": "null", "small": "0.0000001", "zero": "0", "b": "true", "day": '"2020-01-02"',
                     "missing": "null", "st": '{"a":null,"z":1}', "m": '{"k":[1,2]}', "ar": '["x",null]', "v": '{"a":"1.0 E5","b":1}'}


def test_whole_numbers_become_json_text_quickly(spark):
    """They read as by the rules for any number, which take far longer."""
    by_rule = lambda name: canonical_json(F.col(name).cast("variant"))
    values = [0.0, -0.0, 1.0, -7.0, 245000.0, 9999999.0, 16777216.0, 999999986991104.0, 999999999999999.0, 1e15, 1e16, -1.5, 0.25]
    rows = spark.createDataFrame([(v,) for v in values], "d double").withColumn("f", F.col("d").cast("float"))
    for found, expected in zip(to_json_text(rows, ["d", "f"]).collect(), rows.select(by_rule("d"), by_rule("f")).collect()):
        assert tuple(found) == tuple(expected)

    prices = spark.range(0, 40000, 1, 4).select((F.col("id") * 500).cast("double").alias("price"))
    took = {}
    for _ in range(2):  # the first time includes compiling
        for name, texts in (("typed", to_json_text(prices, ["price"])), ("rule", prices.select(by_rule("price")))):
            began = time.perf_counter()
            texts.write.format("noop").mode("overwrite").save()
            took[name] = time.perf_counter() - began
    assert took["typed"] < took["rule"] / 2


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents_hold_the_current_record_with_its_history(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = {r.id: r.document for r in documents.property_documents_export(spark, folder).collect()}
    records, sales, taxes = {}, defaultdict(list), defaultdict(list)
    for r in spark.read.parquet(f"{folder}/property_records.parquet").collect():
        if r.id not in records or (r.fetched_at, r.src_ord) > (records[r.id].fetched_at, records[r.id].src_ord):
            records[r.id] = r
    for r in sorted(history_jobs.property_sale_history(spark, folder).collect(), key=lambda r: r.sale_date):
        sales[r.id].append({"date": str(r.sale_date), "price": r.price})
    for r in sorted(history_jobs.property_tax_history(spark, folder).collect(), key=lambda r: r.tax_year):
        taxes[r.src_ord].append({"year": r.tax_year, "assessed": r.assessed_value, "total": r.tax_total})
    assert set(found) == set(records)
    for key, text in found.items():
        document, record = json.loads(text), records[key]
        assert text == json.dumps(json.loads(text, parse_float=Decimal), ensure_ascii=False, sort_keys=True, separators=(",", ":"), default=float)
        plain = {c: None if isinstance(v := record[c], float) and math.isnan(v) else v for c in documents.PLAIN_FIELDS}
        assert {c: document[c] for c in plain} == plain
        assert document["sales"] == sales[key] and document["taxes"] == taxes[record.src_ord]
        assert set(document) == {*plain, "features", "owner", "hoa", "sales", "taxes"}


def test_csv_values_that_do_not_fit_are_reported(spark, tmp_path):
    rows = [("1", "3.0", "x"), ("2", "2.5", "\0"), ("3", None, ""), ("4", "many", "y\n\"z\""), ("five", "-7.", "NA")]
    path, schema = str(tmp_path / "table"), StructType([StructField("a", LongType()), StructField("b", LongType()), StructField("c", StringType())])
    write_csv(spark.createDataFrame(rows, "a string, b string, c string"), path)
    assert sorted(map(tuple, read_csv_text(spark, path, ["a", "b", "c"]).collect())) == sorted(rows)
    assert sorted(map(tuple, read_csv_table(spark, path, schema).collect()), key=str) == sorted(
        [(1, 3, "x"), (2, None, "\0"), (3, None, ""), (4, None, "y\n\"z\""), (None, -7, "NA")], key=str)
    refused = {(r.column_name, r.value, r.data_type, json.loads(r.source_row)["a"]) for r in read_csv_refusals(spark, path, schema).collect()}
    assert refused == {("b", "2.5", "bigint", "2"), ("b", "many", "bigint", "4"), ("a", "five", "bigint", "five")}
    assert read_csv_refusals(spark, path, schema, na_values=("many", "five", "2.5")).count() == 0


def test_a_view_shows_the_newest_files(spark):
    root, schema = f"{new_work_dir(spark, 'views')}/set", f"views_{uuid.uuid4().hex[:8]}"
    for n in (3, 5):
        replace_staged_files(spark, {"numbers": spark.range(n).select("id", F.lit("é, \"").alias("t"))}, root, schema)
        assert sorted(map(tuple, spark.table(f"{schema}.numbers").collect())) == [(i, "é, \"") for i in range(n)]


def test_a_new_process_appends_one_file_per_bucket(spark):
    name, location = f"old_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "old")
    Warehouse(spark, name, location).create({"t": StructType([StructField("k", LongType()), StructField("v", DoubleType())])}, {"t": "k"}, 3)
    reopened = Warehouse(spark, name, location)
    assert reopened.bucketing("t") == ("k", 3)
    reopened.append_new("t", spark.range(1000).repartition(7).select(F.col("id").alias("k"), F.lit(1.0).alias("v")), "k")
    assert reopened.table("t").count() == 1000 and len(reopened.table("t").inputFiles()) <= 3


@pytest.mark.parametrize("scale", ["odd"])
def test_fact_keys_name_the_dimension_rows_of_the_record(spark, data_dir, scale):
    """Every column of the fact build against the records, key by key."""
    folder = f"{data_dir}/{scale}"
    records = {r.src_ord: r for r in read_records(spark, folder).collect()}
    dims = [{r[0]: tuple(r)[1:] for r in job(spark, folder).collect()}
            for job in (etl_jobs.dim_location_build, etl_jobs.dim_sale_build, etl_jobs.dim_features_build)]
    clean = {r.src_ord: r.f for r in read_records(spark, folder).select("src_ord", unwrap_json("features").alias("f")).collect()}
    facts = etl_jobs.fact_property_build(spark, folder).collect()
    assert len(facts) == len(records)
    text = lambda v: "unknown" if v is None else v
    number = lambda v: 0.0 if v is None or math.isnan(v) else v
    for f in facts:
        r = records[f.src_ord]
        assert dims[0][f.location_id] == (r.city, r.state, r.zipCode, text(r.county))
        assert dims[1][f.sales_id] == (text(r.lastSaleDate), number(r.lastSalePrice)) and dims[2][f.features_id] == (clean[f.src_ord],)
        assert tuple(f)[5:] == (*[number(r[c]) for c in ("bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt")],
                                *[text(r[c]) for c in ("assessorID", "legalDescription", "subdivision", "zoning", "lastSaleDate")],
                                number(r.lastSalePrice), int(bool(r.ownerOccupied)))
