"""The nearest sold properties of the same type, which valuers compare a property with.

The search runs over places, not records: the flats of a building share one search, and of
the sales at one place only the few with the smallest ids can ever be among the nearest.
Places lie in a grid of cubes around the unit sphere, so that neither the poles nor the 180th
meridian need care. Each sale is known in all cubes within a radius of it, so a place finds the
sales within that radius in its own cube. If they are enough, none outside can be nearer;
otherwise the search goes on with a wider radius. The first radius fits the dense areas, which
are then done, and few places are left for the wide ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.documents import current_records
from starloom.plans.jobs_common import read_records
from starloom.session import new_work_dir

EARTH_KM = 6371.0
NEAREST = 5
#: Each round looks this many times as far as the one before.
WIDER = 3.0
#: The first radius is never below this; 6 cm on the ground.
SMALLEST = 1e-8
_PLACE = ["propertyType", "latitude", "longitude"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the sphere between two places in degrees, exact also for near ones."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(places: DataFrame) -> DataFrame:
    """Places with their coordinates x, y and z on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(axis: str, radius: float, shift: float = 0.0) -> Column:
    """The number along one axis of the cube that holds a place; a cube is twice the radius wide."""
    return F.floor((F.col(axis) + shift) / (2 * radius))


def _first_radius(sales: DataFrame, wanted: int) -> float:
    """A radius at which sales share their cube with a few others on average.

    The average is over sales, so dense areas count as much as they would cost.
    """
    radius = min(2 * math.sqrt(wanted / max(sales.count(), 1)), 2.0)  # right if they lay all over the sphere
    while radius > SMALLEST:
        cubes = sales.groupBy("propertyType", *[_cube(c, radius).alias(c) for c in "xyz"]).agg(F.count(F.lit(1)).cast("double").alias("n"))
        shared = cubes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0
        if shared <= 3 * wanted:
            break
        radius = max(radius * math.sqrt(2 * wanted / shared), SMALLEST)
    return radius


def _search(open_places: DataFrame, sales: DataFrame, radius: float, wanted: int) -> DataFrame:
    """The ``wanted`` nearest sales of each place among those within the radius, a straight line through the sphere.

    ``done`` tells whether there are so many.
    """
    cubes = [f"cube_{c}" for c in "xyz"]
    asked = open_places.withColumns({f"cube_{c}": _cube(c, radius) for c in "xyz"})
    held = sales.select("propertyType", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                        *[F.col(c).alias(f"sale_{c}") for c in "xyz"], "sold")
    for c in "xyz":
        touched = F.array_distinct(F.array(_cube(f"sale_{c}", radius, -radius), _cube(f"sale_{c}", radius, radius)))
        held = held.withColumn(f"cube_{c}", F.explode(touched))
    apart = sum(((F.col(c) - F.col(f"sale_{c}")) * (F.col(c) - F.col(f"sale_{c}")) for c in "xyz"), F.lit(0.0))
    near = asked.join(held, ["propertyType", *cubes])
    if radius < 2:
        near = near.filter(apart <= radius * radius)
    near = near.select(*_PLACE, *cubes, great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("distance_km"),
                       F.explode("sold").alias("sale"))
    # A place has one cube; with it among the keys, its sales are ranked where they met.
    place = F.row_number().over(Window.partitionBy("propertyType", *cubes, "latitude", "longitude").orderBy("distance_km", "sale.id"))
    best = near.withColumn("place", place).filter(F.col("place") <= wanted)
    # The distance on the sphere that the radius spans, less what rounding may cost.
    reach = 2 * EARTH_KM * math.asin(min(radius / 2, 1.0)) * (1 - 1e-6)
    return best.groupBy("propertyType", *cubes, "latitude", "longitude").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "sale.id", "sale.price"))).alias("nearest"),
        ((F.count(F.lit(1)) == wanted) & (F.max("distance_km") <= reach)).alias("done")).drop(*cubes)


def comparable_sales(spark: SparkSession, records: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(id, rank, comparable_id, distance_km, comparable_price) of the nearest sales for each property.

    The current record of each id counts, if it has a type and a valid place. Comparables have
    the same type, another id and a price above 0; equal distances rank by id. A property has
    fewer if there are fewer.
    """
    work = new_work_dir(spark, "comparables")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # NaN is larger than any number, so the bounds leave it out.
    current = kept(current_records(records).filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND propertyType IS NOT NULL")
        .select("id", *_PLACE, F.when(~F.isnan("lastSalePrice"), F.col("lastSalePrice")).alias("price")), "current")
    wanted = nearest + 1  # a property may find itself
    rank = F.row_number().over(Window.partitionBy(*_PLACE).orderBy("id"))
    sales = kept(_on_sphere(current.filter("price > 0").withColumn("n", rank).filter(F.col("n") <= wanted)
                            .groupBy(*_PLACE).agg(F.collect_list(F.struct("id", "price")).alias("sold"))), "sales")
    open_places = _on_sphere(current.select(*_PLACE).distinct())
    radius, found, number = _first_radius(sales, wanted), [], 0
    while True:
        result = kept(_search(open_places, sales, radius, wanted), f"round-{number}")
        last = radius >= 2  # the whole sphere
        found.append(result if last else result.filter("done"))
        if last:
            break
        open_places = kept(open_places.join(result.filter("done").select(*_PLACE), _PLACE, "left_anti"), f"open-{number}")
        if open_places.isEmpty():
            break
        radius, number = min(radius * WIDER, 2.0), number + 1
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    others = F.slice(F.filter("nearest", lambda sale: sale["id"] != F.col("id")), 1, nearest)
    return (current.select("id", *_PLACE).join(results, _PLACE).select("id", F.posexplode(others).alias("place", "sale"))
            .select("id", (F.col("place") + 1).alias("rank"), F.col("sale.id").alias("comparable_id"), "sale.distance_km",
                    F.col("sale.price").alias("comparable_price")))


def nearest_comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest comparable sales of every landed property."""
    return comparable_sales(spark, read_records(spark, tables_dir))
