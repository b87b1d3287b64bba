"""Data checks as DataFrame operators: null counts, column profiles, JSON kind
census, primary and foreign key checks and marker census.

Each check is one or two aggregates that combine map-side, followed by an
``unpivot`` of the one-row result; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starloom.functions.json import classify_json_text


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, null_count: NULL (or NaN in floating columns) per column."""
    aggs = [F.count_if(_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint"))


def profile_columns(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null, row_count for every column."""
    aggs = [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = wide.unpivot(["_rows"], df.columns, "column_name", "non_null")
    positions = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i + 1))])
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return long.select(positions[F.col("column_name")].cast("int").alias("position"), "column_name",
                       types[F.col("column_name")].alias("data_type"),
                       F.col("non_null").cast("bigint"), F.col("_rows").cast("bigint").alias("row_count"))


def json_kind_census(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, kind, row_count: the JSON kind of each whole value per column."""
    kinds = df.select(*[classify_json_text(F.col(c)).alias(c) for c in columns])
    long = kinds.unpivot([], columns, "column_name", "kind")
    return long.groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("row_count"))


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """table_name, key_value, row_count for key values that are NULL or repeated."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("string"), "row_count")


def check_foreign_key(df: DataFrame, column: str, dim_keys: DataFrame, table_name: str,
                      key_value: Column | None = None) -> DataFrame:
    """table_name, column_name, key_value, row_count for non-NULL keys the dimension lacks.

    Keys are counted per value first, so a hot key is one row before the anti-join.
    """
    value = key_value if key_value is not None else F.col(column)
    counts = (df.select(value.alias("key_value")).filter(F.col("key_value").isNotNull())
              .groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count")))
    held = dim_keys.select(F.col(dim_keys.columns[0]).alias("_held")).distinct()
    orphans = counts.join(held, F.col("key_value") == F.col("_held"), "left_anti")
    return orphans.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                          "key_value", "row_count")


def marker_census(df: DataFrame, columns: list[str], markers: list[str]) -> DataFrame:
    """column_name, marker, row_count for values exactly equal to a marker."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "marker")
    return (long.filter(F.col("marker").isin(markers))
            .groupBy("column_name", "marker").agg(F.count(F.lit(1)).alias("row_count")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """column_name, approx_distinct: HyperLogLog++ estimates of distinct non-NULL values.

    Each value is reduced to a 64-bit hash of its typed value (NULL stays NULL) and
    the table is unpivoted, so one sketch per column is kept in a keyed aggregate;
    partial aggregation merges the sketches map-side.
    """
    hashed = df.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c)
                         for c in df.columns])
    long = hashed.unpivot([], df.columns, "column_name", "_h")
    return long.groupBy("column_name").agg(
        F.approx_count_distinct("_h", rsd).cast("double").alias("approx_distinct"))
