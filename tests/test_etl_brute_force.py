"""The star-schema ETL against a plain-Python implementation of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pytest

from starloom.plans import etl_jobs
from tests import plain_json_rules as ref

TEXT_DEFAULTS = ["addressLine2", "county", "propertyType", "assessorID", "legalDescription",
                 "subdivision", "zoning", "lastSaleDate"]
NUMBER_DEFAULTS = ["bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt", "lastSalePrice"]
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?)?")
US = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _fill(rec: dict) -> dict:
    out = dict(rec)
    for c in TEXT_DEFAULTS:
        if out[c] is None:
            out[c] = "unknown"
    for c in NUMBER_DEFAULTS:
        if _missing(out[c]):
            out[c] = 0.0
    return out


def _date(text):
    """(ok, date) for the fact load's date rule."""
    if text in ("", "unknown"):
        return True, None
    try:
        if ISO.fullmatch(text):
            return True, dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
        m = US.fullmatch(text)
        if m:
            return True, dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return False, None
    return False, None


def _text(v):
    return None if v in ("", "unknown") else v


def _number(key):
    key = tuple(None if _missing(x) else x for x in key)
    return key


def expected_tables(records: list[dict]):
    filled = [_fill(r) for r in sorted(records, key=lambda r: r["src_ord"])]
    dims = {"location": {}, "sale": {}, "features": {}}
    keys = []
    for r in filled:
        nk = {"location": _number((r["city"], r["state"], r["zipCode"], r["county"])),
              "sale": (r["lastSaleDate"], r["lastSalePrice"]),
              "features": (ref.unwrap(r["features"]),)}
        ids = {}
        for name, value in nk.items():
            table = dims[name]
            if value not in table:
                table[value] = len(table) + 1
            ids[name] = table[value]
        keys.append(ids)
    fact, seen = {}, set()
    for r, ids in zip(filled, keys):
        ok, date = _date(r["lastSaleDate"])
        if not ok or r["id"] in seen:
            continue
        seen.add(r["id"])
        fact[r["id"]] = (
            r["id"], ids["location"], ids["sale"], ids["features"],
            int(r["bedrooms"]), int(r["bathrooms"]), Decimal(int(r["squareFootage"])),
            Decimal(int(r["lotSize"])), int(r["yearBuilt"]), _text(r["assessorID"]),
            _text(r["legalDescription"]), _text(r["subdivision"]), _text(r["zoning"]), date,
            Decimal(int(r["lastSalePrice"])), Decimal(1 if r["ownerOccupied"] else 0))
    return dims, fact


def _normal_row(row):
    return tuple(Decimal(v).normalize() if isinstance(v, Decimal) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    records = [r.asDict() for r in spark.read.parquet(f"{folder}/property_records.parquet").collect()]
    return folder, expected_tables(records)


def test_dimension_builds(spark, case):
    folder, (dims, _) = case
    loc = {tuple(r)[1:]: r.location_id for r in etl_jobs.dim_location_build(spark, folder).collect()}
    assert loc == dims["location"]
    sale = {(r.lastSaleDate, r.lastSalePrice): r.sales_id for r in etl_jobs.dim_sale_build(spark, folder).collect()}
    assert sale == dims["sale"]
    feats = {(r.features,): r.features_id for r in etl_jobs.dim_features_build(spark, folder).collect()}
    assert feats == dims["features"]


def test_property_etl_run(spark, case):
    folder, (_, fact) = case
    got = {r.id: _normal_row(tuple(r)) for r in etl_jobs.property_etl_run(spark, folder).collect()}
    assert got == {k: _normal_row(v) for k, v in fact.items()}


def test_features_usage_and_unreferenced_rows(spark, case):
    folder, (dims, fact) = case
    used = {}
    for row in fact.values():
        used[row[3]] = used.get(row[3], 0) + 1
    usage = {r.features_id: r.properties for r in etl_jobs.features_usage(spark, folder).collect()}
    assert usage == {fid: used.get(fid, 0) for fid in dims["features"].values()}
    unref = {(r.table_name, r.key_value) for r in etl_jobs.unreferenced_dimension_rows(spark, folder).collect()}
    referenced = {"dim_location": {row[1] for row in fact.values()},
                  "dim_features": {row[3] for row in fact.values()}}
    for table, name in (("dim_location", "location"), ("dim_features", "features")):
        assert {k for t, k in unref if t == table} == set(dims[name].values()) - referenced[table]


def test_stream_load_equals_batch_load_apart_from_keys(spark, case):
    from starloom.streaming import jobs as stream_jobs
    folder, (_, fact) = case
    streamed = {r.id: tuple(r)[4:] for r in stream_jobs.property_stream_load(spark, folder).collect()}
    assert set(streamed) == set(fact)
    assert {k: _normal_row(v) for k, v in streamed.items()} == {k: _normal_row(v[4:]) for k, v in fact.items()}


def test_etl_quarantine_report(spark, case):
    folder, _ = case
    records = [r.asDict() for r in spark.read.parquet(f"{folder}/property_records.parquet").collect()]
    expected = set()
    for r in records:
        filled = _fill(r)
        if not _date(filled["lastSaleDate"])[0]:
            expected.add(("property_records", r["src_ord"], r["id"], "lastSaleDate", filled["lastSaleDate"], "no such day"))
    got = {tuple(r) for r in etl_jobs.etl_quarantine_report(spark, folder).collect()}
    assert {g for g in got if g[0] == "property_records"} == expected
    sale_texts = {g[4] for g in got if g[0] == "dim_sale"}
    assert sale_texts == {e[4] for e in expected if e[4].lower() != "unknown"}
