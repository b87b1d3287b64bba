"""Merging dimension rows and refreshing the warehouse, against plain versions over the same tables."""

from __future__ import annotations

import json
import re

import pytest

from starloom.functions.json import unwrap_json
from starloom.plans import merging
from starloom.plans.jobs_common import read_records
from starloom.plans.report_jobs import converted_records


def _known(text):
    text = None if text is None else re.sub(r"^\s+|\s+$", "", text)
    return None if text is None or text == "" or text.lower() == "unknown" else text


def _place(row):
    zip5 = (_known(row.zip_code) or "")[:5] or None
    lower = [None if _known(v) is None else _known(v).lower() for v in (row.city, row.state, row.county)]
    return *lower, zip5.zfill(5) if zip5 and re.fullmatch("[0-9]{1,4}", zip5) else zip5


def _document(row):
    try:
        return "json", json.dumps(json.loads(row.features, parse_float=lambda t: int(float(t)) if float(t).is_integer() else float(t)), sort_keys=True)
    except (TypeError, ValueError):
        return "text", row.features


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_refreshed_warehouse_has_the_last_fetched_records(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = {r.id: r for r in merging.warehouse_refresh(spark, folder).collect()}
    stored = {r.id: r for r in merging.wide_view(*[spark.read.parquet(f"{folder}/warehouse_{n}.parquet")
                                                   for n in ("properties", "locations", "sales", "features")]).collect()}
    records = {r.src_ord: r for r in read_records(spark, folder).withColumn("clean", unwrap_json("features")).collect()}
    last = {}
    for f in converted_records(read_records(spark, folder)).filter("NOT _bad").collect():
        order = records[f._pos].fetched_at, f._pos
        if f.id not in last or order > last[f.id][0]:
            last[f.id] = order, f
    assert set(found) == set(stored) | set(last)
    for key, row in found.items():
        if key not in last:
            assert tuple(row)[:7] + tuple(row)[8:] == tuple(stored[key])[:7] + tuple(stored[key])[8:]
            continue
        (_, place), fact = last[key]
        record = records[place]
        assert (row.city, row.state, row.zip_code) == tuple(v or None for v in (record.city, record.state, record.zipCode))
        assert row.features == record.clean and row.sale_date == fact.lastSaleDate and int(row.sale_price) == int(fact.lastSalePrice)
        assert (row.bedrooms, row.bathrooms, row.lot_size, row.ownerOccupied) == (fact.bedrooms, fact.bathrooms, fact.lot_size, fact.ownerOccupied)
