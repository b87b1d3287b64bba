"""Shared pieces of the job functions: table reads and fresh warehouses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.ordering import with_file_row
from starloom.plans.property_model import RECORD_SCHEMA
from starloom.session import new_work_dir, use_utc
from starloom.sources.files import read_table
from starloom.sources.warehouse import Warehouse


def spread_scan(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a scan that yields fewer partitions than the session has cores.

    Large inputs arrive in many splits and are left as they are; a table stored as
    a few large row groups would otherwise run its per-row JSON work in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``property_records`` with its declared schema."""
    use_utc(spark)
    return spread_scan(read_table(spark, tables_dir, "property_records", RECORD_SCHEMA), "src_ord")


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of the folder, as stored."""
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def read_with_position(spark: SparkSession, tables_dir: str, name: str,
                       pos_col: str = "row_pos") -> DataFrame:
    """A table with each row's place in file order: its file and its index there."""
    use_utc(spark)
    return with_file_row(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), pos_col)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A new, empty warehouse schema in a new folder under the shared root."""
    location = new_work_dir(spark, name)
    return Warehouse(spark, f"{name}_{uuid.uuid4().hex[:10]}", location)
