"""The property data model: record schema, fill defaults and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

DEC = DecimalType(38, 6)

# Fields of a landed property record, in landing order (src_ord and fetched_at are
# added at landing).
RECORD_FIELDS = [
    ("id", StringType()), ("formattedAddress", StringType()), ("addressLine1", StringType()),
    ("addressLine2", StringType()), ("city", StringType()), ("state", StringType()),
    ("zipCode", StringType()), ("county", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("propertyType", StringType()), ("bedrooms", DoubleType()),
    ("bathrooms", DoubleType()), ("squareFootage", DoubleType()), ("lotSize", DoubleType()),
    ("yearBuilt", DoubleType()), ("assessorID", StringType()), ("legalDescription", StringType()),
    ("subdivision", StringType()), ("zoning", StringType()), ("lastSaleDate", StringType()),
    ("lastSalePrice", DoubleType()), ("ownerOccupied", BooleanType()), ("features", StringType()),
    ("taxAssessments", StringType()), ("propertyTaxes", StringType()), ("history", StringType()),
    ("owner", StringType()), ("hoa", StringType()),
]
RECORD_FIELD_NAMES = [n for n, _ in RECORD_FIELDS]

RECORD_SCHEMA = StructType(
    [StructField("src_ord", LongType())]
    + [StructField(n, t) for n, t in RECORD_FIELDS]
    + [StructField("fetched_at", TimestampType())])

# Nested values kept as JSON text.
NESTED_FIELDS = ["features", "taxAssessments", "propertyTaxes", "history", "owner", "hoa"]
# Nested values that are repaired but never looked into.
OPAQUE_NESTED_FIELDS = ["taxAssessments", "propertyTaxes", "history", "owner", "hoa"]

# Defaults for missing values before the dimensions are built. city, state and
# zipCode are not filled; empty text stays empty.
FILL_DEFAULTS = {
    "addressLine2": "unknown", "county": "unknown", "propertyType": "unknown",
    "bedrooms": 0.0, "bathrooms": 0.0, "squareFootage": 0.0, "lotSize": 0.0, "yearBuilt": 0.0,
    "assessorID": "unknown", "legalDescription": "unknown", "subdivision": "unknown",
    "zoning": "unknown", "lastSaleDate": "unknown", "lastSalePrice": 0.0,
}

LOCATION_KEY = ["city", "state", "zipCode", "county"]
SALE_KEY = ["lastSaleDate", "lastSalePrice"]

# Measures and descriptive fields a fact row carries, in order.
FACT_MEASURES = ["bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt"]
FACT_TEXT = ["assessorID", "legalDescription", "subdivision", "zoning"]

# Columns of a staged fact row (the staging file), in order.
STAGED_FACT_COLUMNS = [
    "id", "location_id", "sales_id", "features_id", "bedrooms", "bathrooms", "squareFootage",
    "lotSize", "yearBuilt", "assessorID", "legalDescription", "subdivision", "zoning",
    "lastSaleDate", "lastSalePrice", "ownerOccupied",
]

DIM_LOCATION_SCHEMA = StructType([
    StructField("location_id", LongType()), StructField("city", StringType()),
    StructField("state", StringType()), StructField("zip_code", StringType()),
    StructField("county", StringType())])
DIM_FEATURES_SCHEMA = StructType([
    StructField("features_id", LongType()), StructField("features", StringType())])
DIM_SALE_SCHEMA = StructType([
    StructField("sales_id", LongType()), StructField("lastSaleDate", DateType()),
    StructField("lastSalePrice", DEC)])
FACT_SCHEMA = StructType([
    StructField("id", StringType()), StructField("location_id", LongType()),
    StructField("sales_id", LongType()), StructField("features_id", LongType()),
    StructField("bedrooms", IntegerType()), StructField("bathrooms", IntegerType()),
    StructField("square_footage", DEC), StructField("lot_size", DEC),
    StructField("year_built", IntegerType()), StructField("assessor_id", StringType()),
    StructField("legal_description", StringType()), StructField("subdivision", StringType()),
    StructField("zoning", StringType()), StructField("lastSaleDate", DateType()),
    StructField("lastSalePrice", DEC), StructField("ownerOccupied", DEC)])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Rows a load refused: the whole row as JSON text, and each refused value with the reason.
# source_file is empty where rows have a position of their own.
QUARANTINE_SCHEMA = StructType([
    StructField("source_table", StringType()), StructField("source_file", StringType()),
    StructField("source_pos", LongType()), StructField("id", StringType()),
    StructField("source_row", StringType()),
    StructField("refused", ArrayType(StructType([
        StructField("column_name", StringType()), StructField("value", StringType()),
        StructField("reason", StringType())])))])
QUARANTINE_KEY = ["source_table", "source_file", "source_pos"]

# Warehouse tables in creation order: dimensions before the fact that uses them.
WAREHOUSE_TABLES = {
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_features": DIM_FEATURES_SCHEMA,
    "dim_sale": DIM_SALE_SCHEMA,
    "fact_property": FACT_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}

# Tables bucketed by their key, so lookups and insert-only appends skip a shuffle.
WAREHOUSE_BUCKET_KEYS = {
    "dim_location": "location_id",
    "dim_features": "features_id",
    "dim_sale": "sales_id",
    "fact_property": "id",
}

# Fact column -> (dimension table, its key column).
FACT_REFERENCES = {
    "location_id": ("dim_location", "location_id"),
    "sales_id": ("dim_sale", "sales_id"),
    "features_id": ("dim_features", "features_id"),
}
