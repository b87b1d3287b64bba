"""Append newly landed records to a loaded warehouse, or bring it up to date with them.

Dimension rows are reused by natural key; each new natural key gets one new row
whose key is above the dimension's current maximum, numbered in order of first
appearance. Dimension rows are written before the fact rows that use them.
Intermediate results are written under the warehouse folder before any append,
so the appends never change what is being appended.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.convert import nullify_sentinels
from starloom.functions.json import unwrap_json
from starloom.operators.keys import attach_dimension_key, first_row_per_key, number_in_order
from starloom.plans.loading import (
    DEC, convert_fact_rows, quarantine_rows, stage, valid_rows,
)
from starloom.plans.property_model import FACT_COLUMNS, QUARANTINE_KEY
from starloom.plans.star_schema import fill_records
from starloom.sources.warehouse import Warehouse


@dataclass
class DimensionSpec:
    """How a dimension is matched: its table, key and natural-key columns."""

    table: str
    key: str
    # natural-key column of the candidate rows -> dimension column
    columns: dict[str, str]
    # dimension column -> how its stored value is brought to the candidates' form
    stored: dict[str, Callable[[], Column]] | None = None


LOCATION = DimensionSpec("dim_location", "location_id", {
    "_loc_city": "city", "_loc_state": "state", "_loc_zip": "zip_code", "_loc_county": "county"})
SALE = DimensionSpec("dim_sale", "sales_id", {"_sale_date": "lastSaleDate", "_sale_price": "lastSalePrice"})
FEATURES = DimensionSpec("dim_features", "features_id", {"_features": "features"},
                         stored={"features": lambda: unwrap_json(F.col("features"))})


#: Columns of a record's natural keys beside those of the fact row.
NATURAL_KEYS = ["_loc_city", "_loc_state", "_loc_zip", "_loc_county", "_sale_price", "_features"]


def _record_rows(records: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Records shaped as fact source rows plus their natural keys as loaded."""
    filled = fill_records(records)
    empty_null = [nullify_sentinels(F.col(c), ("",)) for c in ("city", "state", "zipCode", "county")]
    return filled.select(
        "src_ord", "id", *[F.lit(None).cast("bigint").alias(k) for k in ("location_id", "sales_id", "features_id")],
        "bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt", "assessorID",
        "legalDescription", "subdivision", "zoning", "lastSaleDate", "lastSalePrice",
        F.when(F.col("ownerOccupied"), F.lit(1)).otherwise(F.lit(0)).alias("ownerOccupied"),
        empty_null[0].alias("_loc_city"), empty_null[1].alias("_loc_state"),
        empty_null[2].alias("_loc_zip"), empty_null[3].alias("_loc_county"),
        F.col("lastSalePrice").try_cast(DEC).alias("_sale_price"),
        unwrap_json(F.col("features")).alias("_features"), *keep)


def _resolve_dimension(spark: SparkSession, wh: Warehouse, candidates: DataFrame,
                       spec: DimensionSpec) -> DataFrame:
    """Natural key -> key for every candidate value; appends the new dimension rows."""
    natural = list(spec.columns)
    values = candidates.groupBy(*natural).agg(F.min("_pos").alias("_first"))
    stored = wh.table(spec.table)
    stored_cols = [((spec.stored or {}).get(dc) or (lambda dc=dc: F.col(dc)))().alias(cc)
                   for cc, dc in spec.columns.items()]
    existing = stored.select(F.col(spec.key), *stored_cols).groupBy(*natural).agg(
        F.min(spec.key).alias(spec.key))
    matched = attach_dimension_key(values, existing, natural, spec.key)
    # One-row table of the current maximum key, broadcast by construction.
    top = stored.agg(F.coalesce(F.max(spec.key), F.lit(0)).alias("_top")).withColumn("_one", F.lit(1))
    fresh = number_in_order(matched.filter(F.col(spec.key).isNull()).drop(spec.key), "_n", "_first")
    fresh = (fresh.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one")
             .select(*natural, (F.col("_top") + F.col("_n")).alias(spec.key), F.lit(True).alias("_new")))
    mapping = matched.filter(F.col(spec.key).isNotNull()).select(
        *natural, spec.key, F.lit(False).alias("_new")).unionByName(fresh)
    mapping = stage(spark, mapping, wh.location, f"{spec.table}_mapping")
    new_rows = mapping.filter("_new").select(
        F.col(spec.key), *[F.col(cc).alias(dc) for cc, dc in spec.columns.items()])
    wh.insert(spec.table, new_rows)
    return mapping.drop("_new")


def append_records(spark: SparkSession, wh: Warehouse, records: DataFrame) -> DataFrame:
    """Append records whose id the warehouse lacks; returns the appended fact rows."""
    shaped = _record_rows(records)
    firsts = first_row_per_key(_valid_records(wh, shaped, NATURAL_KEYS), "id", "_pos")
    stored_ids = wh.table("fact_property").select(F.col("id").alias("_stored"))
    candidates = firsts.join(stored_ids, F.col("id") == F.col("_stored"), "left_anti")
    appended = _keyed_facts(spark, wh, candidates)
    wh.insert("fact_property", appended)
    return appended


def refresh_records(spark: SparkSession, wh: Warehouse, records: DataFrame) -> None:
    """Let the last fetched valid record of each id replace the id's stored fact row, or add one.

    Of records fetched at the same time the one landed last counts. Other stored rows stay,
    and dimension rows are only added. Running again changes nothing.
    """
    shaped = _record_rows(records, ["fetched_at"])
    valid = _valid_records(wh, shaped, [*NATURAL_KEYS, "fetched_at"])
    last = valid.groupBy("id").agg(F.max(F.struct("fetched_at", "_pos")).alias("_last"))
    current = valid.join(last.select(F.col("_last._pos").alias("_pos")), "_pos", "left_semi")
    fresh = _keyed_facts(spark, wh, current.drop("fetched_at"))
    others = wh.table("fact_property").join(fresh.select("id"), "id", "left_anti")
    wh.replace_rows("fact_property", others.unionByName(fresh))


def _valid_records(wh: Warehouse, shaped: DataFrame, keep: list[str]) -> DataFrame:
    """The converted rows that are valid; the others go to the quarantine."""
    converted = stage(wh.spark, convert_fact_rows(shaped, shaped.columns[1:17], "src_ord", keep), wh.location, "records_converted")
    wh.append_new("quarantine", quarantine_rows(converted, "property_records"), QUARANTINE_KEY)
    return valid_rows(converted)


def _keyed_facts(spark: SparkSession, wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Fact rows of the candidates; dimension rows that they need and the warehouse lacks are added first."""
    candidates = candidates.withColumn("_sale_date", F.col("lastSaleDate"))
    candidates = stage(spark, candidates, wh.location, "append_candidates")
    keyed = candidates.drop("location_id", "sales_id", "features_id")
    for spec in (LOCATION, SALE, FEATURES):
        mapping = _resolve_dimension(spark, wh, candidates, spec)
        keyed = attach_dimension_key(keyed, mapping, list(spec.columns), spec.key)
    return stage(spark, keyed.select(*FACT_COLUMNS), wh.location, "keyed_facts")
