"""Landing API pages against a plain-Python reading of the same pages."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import report_jobs
from starloom.plans.property_model import NESTED_FIELDS
from tests import plain_json_rules as ref


def _elements(page):
    if page.status_code != 200:
        return None
    try:
        body = ref.strict_loads(page.body)
    except ref.ParseError:
        return None
    return body if isinstance(body, list) else None


def _field(obj, name, dtype):
    value = obj.get(name)
    if value is None:
        return None
    if name in NESTED_FIELDS:
        return ref.canonical(value)
    if dtype == "double":
        return float(value)
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    return value if isinstance(value, str) else ref.canonical(value)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, spark.read.parquet(f"{folder}/landing_pages.parquet").collect()


def test_landing_page_status_summary(spark, pages):
    folder, rows = pages
    expected = {}
    for page in rows:
        day = page.fetched_at.astimezone(dt.timezone.utc).date() if page.fetched_at.tzinfo else page.fetched_at.date()
        elements = _elements(page)
        key = (day, page.status_code)
        pages_n, usable, records, size = expected.get(key, (0, 0, 0, 0))
        expected[key] = (pages_n + 1, usable + (elements is not None),
                         records + sum(isinstance(e, dict) for e in (elements or [])),
                         size + len(page.body.encode("utf-8")))
    got = {(r.fetch_day, r.status_code): (r.pages, r.usable_pages, r.records, r.body_bytes)
           for r in report_jobs.landing_page_status_summary(spark, folder).collect()}
    assert got == expected
