"""Comparable sales against a search through all pairs."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from starloom.plans.comparables import _first_radius, _on_sphere, comparable_sales, nearest_comparable_sales


def plain_search(records) -> dict:
    """id -> [(distance, comparable id, price)] by the distance to every sale of the type."""
    last = {}
    for r in records:
        if r.id not in last or (r.fetched_at, r.src_ord) > (last[r.id].fetched_at, last[r.id].src_ord):
            last[r.id] = r
    places = [r for r in last.values() if r.propertyType is not None and r.latitude is not None and r.longitude is not None
              and -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180]
    sales = {}
    for r in sorted(places, key=lambda r: r.id.encode()):
        if r.lastSalePrice is not None and r.lastSalePrice > 0:
            sales.setdefault(r.propertyType, []).append(r)
    out = {}
    for kind, sold in sales.items():
        lat, lon = np.radians([r.latitude for r in sold]), np.radians([r.longitude for r in sold])
        for r in places:
            if r.propertyType == kind:
                a, b = math.radians(r.latitude), math.radians(r.longitude)
                h = np.sin((lat - a) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2
                km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))
                near = [i for i in np.argsort(km, kind="stable")[:6] if sold[i].id != r.id][:5]
                if near:
                    out[r.id] = [(km[i], sold[i].id, sold[i].lastSalePrice) for i in near]
    return out


def check(found, expected) -> None:
    rows = {}
    for r in sorted(found, key=lambda r: (r.id, r["rank"])):
        rows.setdefault(r.id, []).append(r)
        assert r["rank"] == len(rows[r.id])
    assert set(rows) == set(expected)
    for key, near in expected.items():
        assert [(r.comparable_id, r.comparable_price) for r in rows[key]] == [n[1:] for n in near]
        assert np.allclose([r.distance_km for r in rows[key]], [n[0] for n in near], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_comparables_of_the_records(spark, data_dir, scale):
    records = spark.read.parquet(f"{data_dir}/{scale}/property_records.parquet").collect()
    check(nearest_comparable_sales(spark, f"{data_dir}/{scale}").collect(), plain_search(records))


def test_poles_meridian_towers_and_missing_places(spark):
    """Invented places: around the 180th meridian and a pole, many flats at one place, and rare types."""
    rng, rows = np.random.default_rng(2), []
    add = lambda kind, lat, lon, price: rows.append((f"p{len(rows) * 7919 % 1000:03d}", kind, lat, lon, price))
    for _ in range(60):
        add("a", float(rng.uniform(-3, 3)), float(rng.choice([-1, 1]) * rng.uniform(177, 180)), 1.0)
        add("a", float(rng.uniform(88, 90)), float(rng.uniform(-180, 180)), 2.0)
    for n in range(40):
        add("a", 10.0, 20.0, float(n % 3))
    for kind, lat, lon, price in [("b", 0.0, 0.0, 5.0), ("b", 0.0, 179.0, 6.0), ("b", 1.0, 1.0, None), ("c", 5.0, 5.0, 1.0), (None, 1.0, 1.0, 1.0),
                                  ("b", None, 1.0, 1.0), ("b", float("nan"), 1.0, 1.0), ("b", 91.0, 1.0, 1.0), ("b", 1.0, 2.0, float("nan"))]:
        add(kind, lat, lon, price)
    day = datetime.datetime(2024, 1, 1)
    table = spark.createDataFrame([(*r, day, n) for n, r in enumerate(rows)],
                                  "id string, propertyType string, latitude double, longitude double, lastSalePrice double, fetched_at timestamp, src_ord long")
    check(comparable_sales(spark, table).collect(), plain_search(table.collect()))
    assert comparable_sales(spark, table.limit(0)).count() == 0


def test_first_radius_fits_where_sales_lie(spark):
    """Sales of one town are searched a street at a time, though the rest of the earth is empty."""
    rng = np.random.default_rng(3)
    town = [("a", float(lat), float(lon)) for lat, lon in rng.uniform([40.0, -80.0], [40.1, -79.9], (4000, 2))]
    schema = "propertyType string, latitude double, longitude double"
    radius = _first_radius(_on_sphere(spark.createDataFrame(town, schema)), 6)
    met = np.median([sum(math.hypot(lat - a, (lon - b) * math.cos(math.radians(40))) < math.degrees(radius) for _, a, b in town) for _, lat, lon in town[:50]])
    assert 2 <= met <= 40
    pole = [("a", 90.0, float(lon)) for lon in range(100)]  # places that differ, and yet are one point
    assert _first_radius(_on_sphere(spark.createDataFrame(pole, schema)), 6) > 0
