"""Replace what an earlier run stored: landed records, staged CSV files, warehouse tables.

Landings and staged files keep one fixed folder, whose current version is the newest
finished one (see ``starloom.sources.versions``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starloom.plans.load_jobs import LANDED_RECORD_SCHEMA
from starloom.plans.loading import run_together, stage_dimensions
from starloom.plans.property_model import WAREHOUSE_BUCKET_KEYS, WAREHOUSE_TABLES
from starloom.plans.star_schema import build_fact, fill_records
from starloom.session import new_work_dir
from starloom.sources.files import read_csv_table, read_csv_text, read_json_records, write_csv, write_json_records
from starloom.sources.landing import land_records, usable_page, with_page_elements
from starloom.sources.versions import current_version, finish_version, new_version, publish_csv
from starloom.sources.warehouse import Warehouse

DIMENSION_FILES = {
    "dim_location": StructType([StructField("location_id", LongType())] + [
        StructField(c, StringType()) for c in ("city", "state", "zipCode", "county")]),
    "dim_sale": StructType([StructField("sales_id", LongType()), StructField("lastSaleDate", StringType()),
                            StructField("lastSalePrice", DoubleType())]),
    "dim_features": StructType([StructField("features_id", LongType()), StructField("features", StringType())]),
}
STAR_TABLES = ("dim_location", "dim_features", "dim_sale", "fact_property")


def replace_landing(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Land pages over the landing at ``root``; returns the landing as it then stands.

    For every request the usable page fetched last counts (of equals the one with the
    largest page_id), whether it was landed before or comes now. Pages that failed replace
    nothing, an empty array leaves its request without records, and landing pages again
    changes nothing.
    """
    before, version = current_version(spark, root), new_version(spark, root)
    answers = with_page_elements(pages).filter(usable_page()).select(
        "request_url", "page_id", "fetched_at", F.lit(False).alias("stored"))
    if before:
        answers = answers.unionByName(
            spark.read.parquet(f"{before}/requests").withColumn("stored", F.lit(True)))
    (answers.groupBy("request_url").agg(F.max(F.struct("fetched_at", "page_id", "stored")).alias("last"))
     .select("request_url", "last.*").write.parquet(f"{version}/requests"))
    current = spark.read.parquet(f"{version}/requests")
    records, _ = land_records(pages.join(current.filter("NOT stored"), "page_id", "left_semi"))
    if before:
        records = records.unionByName(_landed(spark, before).join(current.filter("stored"), "page_id", "left_semi"))
    write_json_records(records, f"{version}/records")
    finish_version(spark, version)
    return read_landing(spark, root)


def _landed(spark: SparkSession, version: str) -> DataFrame:
    return read_json_records(spark, f"{version}/records", LANDED_RECORD_SCHEMA)


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """The records of the current landing at ``root``."""
    return _landed(spark, current_version(spark, root))


def replace_staged_files(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                         schema_name: str | None = None) -> None:
    """Write CSV datasets, each under its name, as one new version of the set at ``root``.

    With ``schema_name``, views of that schema then show the new version under the same names.
    """
    version = new_version(spark, root)
    run_together(*[lambda name=name, df=df: write_csv(df, f"{version}/{name}") for name, df in tables.items()])
    finish_version(spark, version)
    for name, df in tables.items() if schema_name else ():
        publish_csv(spark, schema_name, name, f"{version}/{name}", df.schema)


def stage_star_schema(spark: SparkSession, records: DataFrame, root: str, schema_name: str | None = None) -> None:
    """Replace the staged CSV files at ``root`` with the star schema of the records."""
    filled = fill_records(records)
    dims = stage_dimensions(spark, filled, new_work_dir(spark, "star"))
    replace_staged_files(spark, {"dim_location": dims.location, "dim_sale": dims.sale, "dim_features": dims.features,
                                 "fact_property": build_fact(filled, dims).drop("src_ord")}, root, schema_name)


def read_staged_properties(spark: SparkSession, root: str) -> DataFrame:
    """Each staged fact row with the location, sale and features that its keys name."""
    version = current_version(spark, root)
    rows = read_csv_text(spark, f"{version}/fact_property").select(
        "id", *[F.col(schema.names[0]).cast("bigint") for schema in DIMENSION_FILES.values()])
    for name, schema in DIMENSION_FILES.items():
        rows = rows.join(read_csv_table(spark, f"{version}/{name}", schema), schema.names[0])
    return rows.select("id", *[c for schema in DIMENSION_FILES.values() for c in schema.names[1:]])


def recreate_star_tables(wh: Warehouse, buckets: int | None = None) -> DataFrame:
    """Recreate the dimension and fact tables empty; returns what the schema then holds."""
    wh.create({name: WAREHOUSE_TABLES[name] for name in STAR_TABLES}, WAREHOUSE_BUCKET_KEYS, buckets)
    return describe_tables(wh)


def describe_tables(wh: Warehouse) -> DataFrame:
    """One row per table and column of the schema, with the table's number of rows."""
    parts = []
    for found in wh.list_tables().filter("NOT isTemporary").collect():
        fields = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                           F.lit(f.dataType.simpleString()).alias("data_type"))
                  for i, f in enumerate(wh.schema_of(found.tableName), 1)]
        parts.append(wh.table(found.tableName).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(found.tableName).alias("table_name"), F.inline(F.array(*fields)), "row_count"))
    return reduce(DataFrame.unionByName, parts)
