"""Keep a loaded warehouse in order: merge equal dimension rows, refresh it from the records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.json import canonical_json, strict_parse_json, unwrap_json
from starloom.operators.keys import attach_dimension_key
from starloom.plans.incremental import refresh_records
from starloom.plans.jobs_common import read_records
from starloom.plans.load_jobs import seeded_warehouse
from starloom.plans.loading import stage
from starloom.plans.property_model import FACT_REFERENCES
from starloom.plans.report_jobs import normal_location, wide_view
from starloom.sources.warehouse import Warehouse


def _meanings() -> dict[str, list[Column]]:
    """For each dimension, the columns in which rows that mean the same are equal."""
    document = canonical_json(strict_parse_json("features"))
    return {
        "dim_location": normal_location(*[F.col(c) for c in ("city", "state", "zip_code", "county")]),
        "dim_sale": [F.col("lastSaleDate"), F.col("lastSalePrice")],
        # Text that is not JSON only equals itself.
        "dim_features": [document.alias("document"), F.when(document.isNull(), F.col("features")).alias("other_text")],
    }


def repeated_keys(dim: DataFrame, key: str, meaning: list[Column]) -> DataFrame:
    """(old, kept): the keys of rows that mean the same as the row with a smaller key."""
    rows = dim.select(F.col(key).alias("old"), *meaning)
    columns = rows.columns[1:]
    smallest = rows.groupBy(*columns).agg(F.min("old").alias("kept"))
    return attach_dimension_key(rows, smallest, columns, "kept").filter("old != kept").select("old", "kept")


def merge_dimension_rows(wh: Warehouse) -> None:
    """Keep one row, that with the smallest key, of dimension rows that mean the same.

    Facts move to the rows that stay before the others are removed, so that a run that stops
    in between leaves no fact without its row; running again then ends the work.
    """
    fact, repeats = wh.table("fact_property"), {}
    for column, (table, key) in FACT_REFERENCES.items():
        repeats[table] = stage(wh.spark, repeated_keys(wh.table(table), key, _meanings()[table]), wh.location, f"{table}_repeats")
        fact = (fact.join(repeats[table], F.col(column) == F.col("old"), "left")
                .withColumn(column, F.coalesce("kept", column)).drop("old", "kept"))
    wh.replace_rows("fact_property", fact)
    for table, key in FACT_REFERENCES.values():
        wh.replace_rows(table, wh.table(table).join(repeats[table], F.col(key) == F.col("old"), "left_anti"))


def warehouse_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of all facts after equal dimension rows were merged."""
    wh = seeded_warehouse(spark, tables_dir, "merged")
    merge_dimension_rows(wh)
    return wh.table("fact_property").select("id", *FACT_REFERENCES)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per property after the warehouse was brought up to date with the records."""
    wh = seeded_warehouse(spark, tables_dir, "refreshed")
    refresh_records(spark, wh, read_records(spark, tables_dir))
    features = wh.table("dim_features").withColumn("features", unwrap_json("features"))
    return wide_view(wh.table("fact_property"), wh.table("dim_location"), wh.table("dim_sale"), features)
