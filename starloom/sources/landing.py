"""Landed API response pages: split usable pages into property records.

A page is usable when its status is 200 and its whole body is one JSON array;
each object element becomes one record. Unusable pages go to a quarantine with
their status and the reason. Parsing uses the ``variant`` type, so a page's
records are read without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from starloom.functions.json import canonical_json, serialize_if_nested, strict_parse_json
from starloom.plans.property_model import NESTED_FIELDS, RECORD_FIELDS

PAGE_ELEMENTS = "_elements"


def with_page_elements(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the page's array elements (NULL unless the whole body is one JSON array)."""
    parsed = strict_parse_json(F.col(body_col))
    return pages.withColumn(PAGE_ELEMENTS, F.try_variant_get(parsed, "$", "array<variant>"))


def usable_page(status_col: str = "status_code") -> Column:
    """A page is usable when its status is 200 and its body is one JSON array."""
    return F.coalesce(F.col(status_col) == 200, F.lit(False)) & F.col(PAGE_ELEMENTS).isNotNull()


def page_quarantine(pages_with_elements: DataFrame) -> DataFrame:
    """page_id, status_code, reason for every page that yields no records."""
    reason = (F.when(F.col("status_code").isNull(), F.lit("no status"))
              .when(F.col("status_code") != 200, F.concat(F.lit("status "), F.col("status_code").cast("string")))
              .otherwise(F.lit("body is not one JSON array")))
    return pages_with_elements.filter(~usable_page()).select("page_id", "status_code", reason.alias("reason"))


def page_elements(pages_with_elements: DataFrame) -> DataFrame:
    """page_id, fetched_at, position and element for each object element of usable pages."""
    exploded = pages_with_elements.filter(usable_page()).select(
        "page_id", "fetched_at", F.posexplode(PAGE_ELEMENTS).alias("position", "_e"))
    return exploded.filter(F.schema_of_variant("_e").startswith("OBJECT"))


def record_field(element: Column, name: str, data_type) -> Column:
    """One record field of an element: text as is, numbers as double, nested as canonical JSON."""
    path = f"$.{name}"
    if name in NESTED_FIELDS:
        v = F.try_variant_get(element, path, "variant")
        return F.when(~F.is_variant_null(v), canonical_json(v)).alias(name)
    if isinstance(data_type, DoubleType):
        return F.try_variant_get(element, path, "double").alias(name)
    if isinstance(data_type, BooleanType):
        return F.try_variant_get(element, path, "boolean").alias(name)
    return F.try_variant_get(element, path, "string").alias(name)


def land_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from raw pages (page_id, fetched_at, status_code, body)."""
    with_elements = with_page_elements(pages)
    elements = page_elements(with_elements)
    records = elements.select("page_id", "fetched_at", F.col("position").cast("int"),
                              *[record_field(F.col("_e"), n, t) for n, t in RECORD_FIELDS])
    return records, page_quarantine(with_elements)


def serialized_features(pages: DataFrame) -> DataFrame:
    """page_id, position, features: object features serialised, strings unchanged."""
    elements = page_elements(with_page_elements(pages))
    return elements.select("page_id", F.col("position").cast("int"),
                           serialize_if_nested(F.try_variant_get("_e", "$.features", "variant"))
                           .alias("features"))
