"""Build the property star schema from landed records.

Plan shape, per dimension: a scan of only the natural-key columns and ``src_ord``,
a map-side combined aggregate to the first position of each distinct key, and the
bucketed numbering of ``number_in_order``. The fact is the records with three
null-safe many-to-one joins to the dimensions; AQE broadcasts a dimension whose
measured size is small and splits skewed partitions of a hot key otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.json import text_digest, unwrap_json
from starloom.operators.columns import fill_defaults, select_columns
from starloom.operators.keys import attach_dimension_key, build_dimension
from starloom.plans.property_model import (
    FACT_MEASURES, FACT_TEXT, FILL_DEFAULTS, LOCATION_KEY, SALE_KEY,
)

FEATURES_MAX_PARSES = 8


def fill_records(records: DataFrame) -> DataFrame:
    """Fill missing values with the record defaults (NULL and NaN alike)."""
    return fill_defaults(records, FILL_DEFAULTS)


def with_clean_features(records: DataFrame, max_parses: int = FEATURES_MAX_PARSES) -> DataFrame:
    """Add ``features_clean``: the features JSON in one canonical encoding."""
    return records.withColumn("features_clean", unwrap_json(F.col("features"), max_parses))


def build_dim_location(filled: DataFrame) -> DataFrame:
    """location_id, city, state, zipCode, county; numbered in order of first appearance."""
    return build_dimension(select_columns(filled, ["src_ord", *LOCATION_KEY]), LOCATION_KEY, "location_id")


def build_dim_sale(filled: DataFrame) -> DataFrame:
    """sales_id, lastSaleDate (text), lastSalePrice; numbered in order of first appearance."""
    return build_dimension(select_columns(filled, ["src_ord", *SALE_KEY]), SALE_KEY, "sales_id")


def build_dim_features(records: DataFrame, max_parses: int = FEATURES_MAX_PARSES) -> DataFrame:
    """features_id, features (cleaned text); numbered in order of first appearance."""
    cleaned = records.select("src_ord", unwrap_json(F.col("features"), max_parses).alias("features"))
    return build_dimension(cleaned, ["features"], "features_id")


@dataclass
class Dimensions:
    """The three dimensions of one build."""

    location: DataFrame
    sale: DataFrame
    features: DataFrame


def build_dimensions(filled: DataFrame) -> Dimensions:
    """Location, sale and features dimensions of filled records."""
    return Dimensions(build_dim_location(filled), build_dim_sale(filled), build_dim_features(filled))


def build_fact(filled: DataFrame, dims: Dimensions, carry: list[str] | None = None) -> DataFrame:
    """One row per record: src_ord, id, the three keys, measures and descriptive fields.

    ``ownerOccupied`` becomes 1 for true and 0 for false or missing. ``carry`` adds
    further record columns at the end (the staging export carries ``hoa``).
    """
    carry = carry or []
    # The features text can be long. Only its digest takes part in the joins.
    cleaned = with_clean_features(
        filled.select("src_ord", "id", *LOCATION_KEY, *SALE_KEY, *FACT_MEASURES, *FACT_TEXT,
                      "ownerOccupied", "features", *carry))
    base = cleaned.withColumn("features_digest", text_digest("features_clean")).drop("features", "features_clean")
    features = dims.features.select("features_id", text_digest("features").alias("features_digest"))
    keyed = attach_dimension_key(base, dims.location, LOCATION_KEY, "location_id")
    keyed = attach_dimension_key(keyed, dims.sale, SALE_KEY, "sales_id")
    keyed = attach_dimension_key(keyed, features, ["features_digest"], "features_id")
    return keyed.select(
        "src_ord", "id", "location_id", "sales_id", "features_id", *FACT_MEASURES, *FACT_TEXT,
        "lastSaleDate", "lastSalePrice",
        F.when(F.col("ownerOccupied"), F.lit(1)).otherwise(F.lit(0)).alias("ownerOccupied"),
        *carry)
