"""Report queries without a SQL statement: estimates within their stated error, and
brute-force versions of the exact ones."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import quality_jobs, report_jobs
from tests import plain_json_rules as ref
from tests.test_etl_brute_force import _date, _fill, _text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/property_records.parquet").collect()]


def _value_key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_approx_distinct_within_five_percent(spark, folder, records):
    got = {r.column_name: r.approx_distinct for r in quality_jobs.approx_distinct_by_column(spark, folder).collect()}
    assert set(got) == set(records[0])
    for column in records[0]:
        exact = len({_value_key(r[column]) for r in records if r[column] is not None})
        assert abs(got[column] - exact) <= 0.05 * exact, column


def test_approx_daily_distinct_ids(spark, folder, records):
    days = {}
    for r in records:
        day = r["fetched_at"].date()
        n, ids = days.get(day, (0, set()))
        ids.add(r["id"])
        days[day] = (n + 1, ids)
    got = {r.fetch_day: (r.records, r.approx_ids) for r in report_jobs.approx_daily_distinct_ids(spark, folder).collect()}
    assert set(got) == set(days)
    for day, (n, ids) in days.items():
        assert got[day][0] == n
        assert abs(got[day][1] - len(ids)) <= 0.05 * len(ids)


def test_quantiles_within_rank_error(spark, folder, records):
    prices = {}
    for r in records:
        p = r["lastSalePrice"]
        if p is not None and not math.isnan(p) and p > 0:
            prices.setdefault(r["state"], []).append(p)
    got = {r.state: r for r in report_jobs.sale_price_quantiles_by_state(spark, folder).collect()}
    assert set(got) == set(prices)
    for state, values in prices.items():
        values.sort()
        n = len(values)
        assert got[state].sales == n
        for q, est in ((0.5, got[state].p50), (0.9, got[state].p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (state, q)


def test_json_report_queries(spark, folder, records):
    depth = {}
    for r in records:
        key = ref.depth(r["features"])
        depth[key] = depth.get(key, 0) + 1
    got = {(r.state, r.depth): r.row_count for r in quality_jobs.features_encoding_depth(spark, folder).collect()}
    assert got == depth
    parsed = {r.src_ord: (r.kind, r.value) for r in quality_jobs.features_json_parse(spark, folder).collect()}
    assert parsed == {r["src_ord"]: ref.parse_once(r["features"]) for r in records}
    census = {}
    for r in records:
        for c in ("features", "taxAssessments", "propertyTaxes", "history", "owner", "hoa"):
            key = (c, ref.classify(r[c]))
            census[key] = census.get(key, 0) + 1
    got = {(r.column_name, r.kind): r.row_count for r in quality_jobs.nested_type_census(spark, folder).collect()}
    assert got == census
    repaired = {r.src_ord: tuple(r)[1:] for r in quality_jobs.nested_json_repair(spark, folder).collect()}
    assert repaired == {r["src_ord"]: tuple(ref.repair(r[c]) for c in
                                            ("taxAssessments", "propertyTaxes", "history", "owner", "hoa"))
                        for r in records}


def test_features_text_variants(spark, folder):
    rows = spark.read.parquet(f"{folder}/warehouse_features.parquet").collect()
    groups = {}
    for r in rows:
        if r.features is None:
            continue
        try:
            canon = ref.canonical(ref.strict_loads(r.features))
        except ref.ParseError:
            continue
        groups.setdefault(canon, []).append(r.features_id)
    expected = {c: sorted(ids) for c, ids in groups.items() if len(ids) >= 2}
    got = {r.canonical: list(r.keys) for r in report_jobs.features_text_variants(spark, folder).collect()}
    assert got == expected


def _converted(r):
    ok, date = _date(r["lastSaleDate"])
    if not ok:
        return None
    return {"bedrooms": int(r["bedrooms"]), "bathrooms": int(r["bathrooms"]),
            "square_footage": Decimal(int(r["squareFootage"])), "lot_size": Decimal(int(r["lotSize"])),
            "year_built": int(r["yearBuilt"]), "assessor_id": _text(r["assessorID"]),
            "legal_description": _text(r["legalDescription"]), "subdivision": _text(r["subdivision"]),
            "zoning": _text(r["zoning"]), "lastSaleDate": date, "lastSalePrice": Decimal(int(r["lastSalePrice"])),
            "ownerOccupied": Decimal(1 if r["ownerOccupied"] else 0)}


def test_loaded_vs_refetched_changes(spark, folder, records):
    firsts = {}
    for r in sorted(records, key=lambda r: r["src_ord"]):
        if r["id"] in firsts:
            continue
        conv = _converted(_fill(r))
        if conv is not None:
            firsts[r["id"]] = conv
    expected = {}
    for s in spark.read.parquet(f"{folder}/warehouse_properties.parquet").collect():
        fresh = firsts.get(s.id)
        if fresh is None:
            continue
        changed = [c for c in report_jobs.COMPARED_FACT_COLUMNS if fresh[c] != getattr(s, c)]
        if changed:
            expected[s.id] = changed
    got = {r.id: list(r.changed) for r in report_jobs.loaded_vs_refetched_changes(spark, folder).collect()}
    assert got == expected


def test_near_duplicate_groups_are_consistent(spark, folder):
    rows = report_jobs.near_duplicate_properties(spark, folder).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.signature, []).append(r)
    for members in by_group.values():
        assert len({m.group_id for m in members}) == 1
        assert members[0].group_id == min(m.src_ord for m in members)
        assert members[0].records == len(members)
        assert members[0].ids > 1 or members[0].spellings > 1
        assert members[0].ids == len({m.id for m in members})


def test_property_signature_tells_units_apart(spark):
    """Made-up addresses: spellings of one flat agree, flats of one building do not."""
    rows = [(1, "12 Elm St", "Apt 4A"), (1, "12 ELM ST.", "#4a"), (1, "12 Elm St Unit 4A", None), (1, "12 Elm St", "4A"),
            (2, "12 Elm St", "Apt 5"), (3, "12 Elm St", None), (3, "12 elm st", "unknown")]
    signed = spark.createDataFrame(rows, "flat int, a string, b string").select("flat", report_jobs.property_signature(
        F.col("a"), F.col("b"), F.lit(None).cast("string"), F.lit("01234"), F.lit("MA")).alias("s")).collect()
    assert len({tuple(r) for r in signed}) == len({r.s for r in signed}) == 3
