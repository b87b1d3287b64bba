"""Star-schema build and load jobs over a folder of tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that load a
warehouse create a fresh one under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.jobs_common import fresh_warehouse, read_records
from starloom.plans.loading import (
    create_property_warehouse, load_dim_features, load_dim_location, load_dim_sale,
    run_property_etl,
)
from starloom.plans.star_schema import (
    build_dim_features, build_dim_location, build_dim_sale, build_dimensions, build_fact,
    fill_records,
)


def dim_location_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension: distinct (city, state, zipCode, county), numbered by first appearance."""
    return build_dim_location(fill_records(read_records(spark, tables_dir)))


def dim_sale_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dimension: distinct filled (lastSaleDate text, lastSalePrice), numbered by first appearance."""
    return build_dim_sale(fill_records(read_records(spark, tables_dir)))


def dim_features_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features dimension: distinct cleaned features JSON, numbered by first appearance."""
    return build_dim_features(read_records(spark, tables_dir))


def fact_property_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of every record with its three dimension keys and filled values."""
    filled = fill_records(read_records(spark, tables_dir))
    return build_fact(filled, build_dimensions(filled))


def property_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records to a freshly recreated warehouse; the loaded fact table, one row per id."""
    wh = fresh_warehouse(spark, "property_etl")
    return run_property_etl(spark, read_records(spark, tables_dir), wh)


def _loaded_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh = fresh_warehouse(spark, f"{name}_load")
    create_property_warehouse(wh)
    filled = fill_records(read_records(spark, tables_dir))
    if name == "dim_location":
        load_dim_location(wh, build_dim_location(filled))
    elif name == "dim_sale":
        load_dim_sale(wh, build_dim_sale(filled))
    else:
        load_dim_features(wh, build_dim_features(filled))
    return wh.table(name)


def dim_location_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension loaded into a fresh table (empty text as NULL)."""
    return _loaded_dimension(spark, tables_dir, "dim_location")


def dim_sale_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale dimension loaded into a fresh table (dates parsed, unknowns NULL)."""
    return _loaded_dimension(spark, tables_dir, "dim_sale")


def dim_features_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features dimension loaded into a fresh table (text unchanged)."""
    return _loaded_dimension(spark, tables_dir, "dim_features")


def _etl_tables(spark: SparkSession, tables_dir: str):
    wh = fresh_warehouse(spark, "property_etl")
    fact = run_property_etl(spark, read_records(spark, tables_dir), wh)
    return wh, fact


def state_property_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state of the loaded location: properties, those with a sale date, total price."""
    wh, fact = _etl_tables(spark, tables_dir)
    loc = wh.table("dim_location").select("location_id", "state")
    return (fact.join(loc, "location_id")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.count("lastSaleDate").alias("with_sale_date"),
                 F.coalesce(F.sum("lastSalePrice"), F.lit(0)).cast("decimal(38,6)")
                 .alias("total_last_sale_price")))


def sale_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year of last sale: loaded properties, total and average price."""
    _, fact = _etl_tables(spark, tables_dir)
    return (fact.filter(F.col("lastSaleDate").isNotNull())
            .groupBy(F.year("lastSaleDate").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.sum("lastSalePrice").cast("decimal(38,6)").alias("total_price"))
            .withColumn("avg_price", F.col("total_price").cast("double") / F.col("properties")))


def features_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded features row: how many loaded fact rows reference it."""
    wh, fact = _etl_tables(spark, tables_dir)
    counts = fact.groupBy("features_id").agg(F.count(F.lit(1)).alias("properties"))
    return (wh.table("dim_features").join(counts, "features_id", "left")
            .select("features_id", "features",
                    F.coalesce("properties", F.lit(0)).cast("bigint").alias("properties")))


def unreferenced_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded dimension rows that no loaded fact row references."""
    wh, fact = _etl_tables(spark, tables_dir)
    parts = []
    for table, key in (("dim_location", "location_id"), ("dim_sale", "sales_id"),
                       ("dim_features", "features_id")):
        used = fact.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
        dim = wh.table(table).select(F.col(key).alias("key_value"))
        parts.append(dim.join(used, dim["key_value"] == used["_k"], "left_anti")
                     .select(F.lit(table).alias("table_name"), "key_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same queries in DuckDB SQL (tables registered as views under their names);
# the tests compare each job with its statement here.

# Filled records with the fact conversions of the load, valid rows only, first per id.
_LOADED_RECORDS_SQL = r"""
WITH f AS (
  SELECT src_ord, id, city, state, zipCode, coalesce(county, 'unknown') AS county,
         coalesce(lastSaleDate, 'unknown') AS sale_text,
         CASE WHEN lastSalePrice IS NULL OR isnan(lastSalePrice) THEN 0.0 ELSE lastSalePrice END AS price
  FROM property_records
), c AS (
  SELECT *,
    CASE WHEN sale_text IN ('', 'unknown') THEN NULL
         WHEN regexp_full_match(sale_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?)?')
           THEN CAST(try_strptime(substr(sale_text, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(sale_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(sale_text, '%m/%d/%Y') AS DATE)
    END AS sale_date
  FROM f
), v AS (
  SELECT * FROM c WHERE sale_text IN ('', 'unknown') OR sale_date IS NOT NULL
), firsts AS (
  SELECT * FROM v WHERE src_ord IN (SELECT min(src_ord) FROM v GROUP BY id)
)
"""

STATE_PROPERTY_SUMMARY_SQL = _LOADED_RECORDS_SQL + r"""
SELECT state, count(*) AS properties, count(sale_date) AS with_sale_date,
       CAST(sum(trunc(price)) AS DECIMAL(38,6)) AS total_last_sale_price
FROM firsts GROUP BY state
"""

SALE_YEAR_SUMMARY_SQL = _LOADED_RECORDS_SQL + r"""
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, count(*) AS properties,
       CAST(sum(trunc(price)) AS DECIMAL(38,6)) AS total_price,
       CAST(sum(trunc(price)) AS DOUBLE) / count(*) AS avg_price
FROM firsts WHERE sale_date IS NOT NULL GROUP BY 1
"""

DIM_LOCATION_BUILD_SQL = r"""
SELECT row_number() OVER (ORDER BY min(src_ord)) AS location_id, city, state, zipCode,
       coalesce(county, 'unknown') AS county
FROM property_records GROUP BY city, state, zipCode, coalesce(county, 'unknown')
"""

DIM_SALE_BUILD_SQL = r"""
SELECT row_number() OVER (ORDER BY min(src_ord)) AS sales_id, d AS lastSaleDate, p AS lastSalePrice
FROM (SELECT src_ord, coalesce(lastSaleDate, 'unknown') AS d,
             CASE WHEN lastSalePrice IS NULL OR isnan(lastSalePrice) THEN 0.0 ELSE lastSalePrice END AS p
      FROM property_records)
GROUP BY d, p
"""

DIM_LOCATION_LOAD_SQL = r"""
SELECT row_number() OVER (ORDER BY min(src_ord)) AS location_id, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(zipCode, '') AS zip_code,
       nullif(coalesce(county, 'unknown'), '') AS county
FROM property_records GROUP BY city, state, zipCode, coalesce(county, 'unknown')
"""

DIM_SALE_LOAD_SQL = r"""
WITH b AS (
  SELECT row_number() OVER (ORDER BY min(src_ord)) AS sales_id, d, p
  FROM (SELECT src_ord, coalesce(lastSaleDate, 'unknown') AS d,
               CASE WHEN lastSalePrice IS NULL OR isnan(lastSalePrice) THEN 0.0 ELSE lastSalePrice END AS p
        FROM property_records)
  GROUP BY d, p
), c AS (
  SELECT sales_id, CASE WHEN d = '' OR lower(d) = 'unknown' THEN NULL ELSE d END AS t, p FROM b
), x AS (
  SELECT sales_id, t,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?)?')
           THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS lastSaleDate,
    CAST(p AS DECIMAL(38,6)) AS lastSalePrice
  FROM c
)
SELECT sales_id, lastSaleDate, lastSalePrice FROM x WHERE t IS NULL OR lastSaleDate IS NOT NULL
"""


def etl_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full ETL run refused: one row per value that did not convert.

    Columns: source_table ('property_records' for fact values, 'dim_sale' for sale
    dimension rows), source_pos (src_ord, or the sale key), id (NULL for dimension
    rows), column_name and value as landed, and the reason.
    """
    wh, _ = _etl_tables(spark, tables_dir)
    return wh.table("quarantine").select("source_table", "source_pos", "id", F.inline("refused"))
