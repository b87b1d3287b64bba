"""Version, sale and tax histories against plain-Python versions over the same rows."""

from __future__ import annotations

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.plans import history_jobs
from starloom.plans.property_model import RECORD_FIELD_NAMES
from tests import plain_json_rules as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/property_records.parquet").collect()]


def _entries(text):
    try:
        value = ref.strict_loads(ref.repair(text))
    except ref.ParseError:
        return {}
    return value if isinstance(value, dict) else {}


def _number(entry, name):
    value = entry.get(name) if isinstance(entry, dict) else None
    return float(value) if ref.kind(value) == "number" else None


def _day(text):
    try:
        return date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
    except ValueError:
        return None


def _versions(records):
    content = [c for c in RECORD_FIELD_NAMES if c != "id"]
    plain = lambda r: tuple("NaN" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in content)
    histories: dict[str, list] = {}
    for r in sorted(records, key=lambda r: (r["fetched_at"], r["src_ord"])):
        own = histories.setdefault(r["id"], [])
        if not own or own[-1][2] != plain(r):
            own.append((r["fetched_at"], r["src_ord"], plain(r)))
        else:
            own[-1] = (*own[-1][:2], plain(r))
    return {(i, k + 1, v[0], own[k + 1][0] if k + 1 < len(own) else None, v[1])
            for i, own in histories.items() for k, v in enumerate(own)}


def test_versions(spark, folder, records):
    got = history_jobs.property_version_history(spark, folder).collect()
    assert {tuple(r[:5]) for r in got} == _versions(records) and len(got) == len(_versions(records))


def test_versions_of_one_busy_id(spark, folder):
    """Made-up history: one id whose records keep coming back to older content for days."""
    rows = spark.read.parquet(f"{folder}/property_records.parquet").limit(1).drop("src_ord", "fetched_at", "bedrooms")
    busy = rows.crossJoin(spark.range(300).select(
        F.col("id").alias("src_ord"), F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 997 % 40_000).alias("fetched_at"),
        F.floor(F.col("id") % 9 / 3).cast("double").alias("bedrooms")))
    got = {tuple(r[:5]) for r in history_jobs.version_history(busy).collect()}
    assert got == _versions([r.asDict() for r in busy.collect()]) and len(got) > 50


def test_sales(spark, folder, records):
    sales: dict[tuple, tuple] = {}
    for r in records:
        for key, entry in _entries(r["history"]).items():
            price = _number(entry, "price")
            if _day(key) and isinstance(entry, dict) and entry.get("event") == "Sale" and price and price > 0:
                at = r["id"], _day(key)
                sales[at] = max(sales.get(at, (-1, 0.0)), (r["src_ord"], price))
    expected, last = [], (None, None, None)
    for (own, day), (_, price) in sorted(sales.items()):
        before = last[1:] if last[0] == own else (None, None)
        expected.append((own, day, price, *before, price / before[1] - 1 if before[1] else None))
        last = own, day, price
    assert sorted(map(tuple, history_jobs.property_sale_history(spark, folder).collect()), key=lambda r: r[:2]) == expected
    assert expected


def test_taxes(spark, folder, records):
    expected = []
    for r in records:
        assessed, taxes = _entries(r["taxAssessments"]), _entries(r["propertyTaxes"])
        for year in {*assessed, *taxes}:
            if re.fullmatch("[0-9]{4}", year):
                own = assessed.get(year)
                expected.append((r["src_ord"], r["id"], int(year), _number(own, "value"), _number(own, "land"),
                                 _number(own, "improvements"), _number(taxes.get(year), "total")))
    key = lambda r: (r[0], r[2])
    assert sorted(map(tuple, history_jobs.property_tax_history(spark, folder).collect()), key=key) == sorted(expected, key=key)
    assert expected
