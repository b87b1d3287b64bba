"""Streaming loads into the star schema.

``StreamingStarLoad`` turns each micro-batch of property records into dimension
and fact rows. New natural keys get new surrogate keys above the current
maximum; a key table per dimension (natural key -> key) is written first, then
the dimension rows it names, then the batch's fact rows, so dimension rows are
always written before the fact rows that use them. Fact rows go to an
insert-only log keyed by ``src_ord``; the fact table is the first valid record
per id in that log, which stays right when an earlier record of an id arrives
late.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starloom.functions.convert import EMPTY_OR_UNKNOWN, nullify_sentinels, text_to_date
from starloom.functions.json import unwrap_json
from starloom.operators.keys import attach_dimension_key, first_row_per_key, number_in_order
from starloom.plans.loading import (
    DEC, convert_fact_rows, fact_candidates, quarantine_rows, run_together, stage, valid_rows,
)
from starloom.plans.property_model import (
    DIM_FEATURES_SCHEMA, DIM_LOCATION_SCHEMA, DIM_SALE_SCHEMA, FACT_COLUMNS, FACT_SCHEMA,
    QUARANTINE_KEY, QUARANTINE_SCHEMA, STAGED_FACT_COLUMNS,
)
from starloom.plans.star_schema import fill_records
from starloom.streaming.runner import KeyedTable


@dataclass
class _Dim:
    name: str
    key: str
    natural: list[str]
    key_schema: StructType
    loaded: list  # columns of the dimension row, computed from the key table


def _dims() -> list[_Dim]:
    def text_null(c):
        return nullify_sentinels(F.col(c), ("",))

    location = _Dim("dim_location", "location_id", ["city", "state", "zipCode", "county"],
                    StructType([StructField("city", StringType()), StructField("state", StringType()),
                                StructField("zipCode", StringType()), StructField("county", StringType()),
                                StructField("location_id", LongType())]),
                    [F.col("location_id"), text_null("city").alias("city"), text_null("state").alias("state"),
                     text_null("zipCode").alias("zip_code"), text_null("county").alias("county")])
    sale_text = nullify_sentinels(F.col("lastSaleDate"), EMPTY_OR_UNKNOWN, ignore_case=True)
    sale = _Dim("dim_sale", "sales_id", ["lastSaleDate", "lastSalePrice"],
                StructType([StructField("lastSaleDate", StringType()),
                            StructField("lastSalePrice", DoubleType()), StructField("sales_id", LongType())]),
                [F.col("sales_id"), text_to_date(sale_text).alias("lastSaleDate"),
                 F.col("lastSalePrice").try_cast(DEC).alias("lastSalePrice")])
    features = _Dim("dim_features", "features_id", ["features"],
                    StructType([StructField("features", StringType()), StructField("features_id", LongType())]),
                    [F.col("features_id"), F.col("features")])
    return [location, sale, features]


FACT_LOG_SCHEMA = StructType([StructField("src_ord", LongType())] + FACT_SCHEMA.fields
                             + [StructField("batch_id", LongType())])


class StreamingStarLoad:
    """Keyed tables of one streaming star-schema load under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dims = _dims()
        self.key_tables = {d.name: KeyedTable(spark, f"{self.root}/{d.name}_keys", d.key_schema, d.natural)
                           for d in self.dims}
        schemas = {"dim_location": DIM_LOCATION_SCHEMA, "dim_sale": DIM_SALE_SCHEMA,
                   "dim_features": DIM_FEATURES_SCHEMA}
        self.dim_tables = {d.name: KeyedTable(spark, f"{self.root}/{d.name}", schemas[d.name], [d.key])
                           for d in self.dims}
        self.fact_log = KeyedTable(spark, f"{self.root}/fact_log", FACT_LOG_SCHEMA, ["src_ord"],
                                   batch_col="batch_id")
        self.quarantine = KeyedTable(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA,
                                     QUARANTINE_KEY)

    def _assign_keys(self, dim: _Dim, values: DataFrame) -> None:
        """Give new natural keys (with their first ``_pos``) keys above the maximum."""
        table = self.key_tables[dim.name]
        known = table.read()
        new = attach_dimension_key(values, known, dim.natural, dim.key).filter(F.col(dim.key).isNull())
        top = known.agg(F.coalesce(F.max(dim.key), F.lit(0)).alias("_top")).withColumn("_one", F.lit(1))
        numbered = number_in_order(new.drop(dim.key), "_n", "_first")
        # ``top`` is a one-row table: broadcasting it is bounded by construction.
        keyed = (numbered.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one")
                 .select(*dim.natural, (F.col("_top") + F.col("_n")).alias(dim.key)))
        table.append_new(keyed)
        # Dimension rows for keys of this batch's values that the dimension lacks.
        mine = attach_dimension_key(values.select(*dim.natural), table.read(), dim.natural, dim.key)
        self.dim_tables[dim.name].append_new(mine.select(*dim.loaded))

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Convert, quarantine, key and log one micro-batch of records."""
        filled = fill_records(batch).withColumn("features", unwrap_json(F.col("features")))
        shaped = filled.select(
            "src_ord", "id", *[F.lit(None).cast("bigint").alias(k) for k in ("location_id", "sales_id", "features_id")],
            "bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt", "assessorID",
            "legalDescription", "subdivision", "zoning", "lastSaleDate", "lastSalePrice",
            F.when(F.col("ownerOccupied"), F.lit(1)).otherwise(F.lit(0)).alias("ownerOccupied"),
            *[F.col(c).alias(f"_nk_{c}") for c in ("city", "state", "zipCode", "county", "lastSaleDate",
                                                      "lastSalePrice", "features")])
        converted = stage(self.spark, convert_fact_rows(shaped, shaped.columns[1:17], "src_ord", [
            c for c in shaped.columns if c.startswith("_nk_")]), self.root, "converted")

        def load_dimension(dim: _Dim) -> None:
            # A record whose values are refused still brings its dimension rows, as in a batch load.
            values = converted.groupBy(*[f"_nk_{c}" for c in dim.natural]).agg(F.min("_pos").alias("_first"))
            self._assign_keys(dim, values.select(*[F.col(f"_nk_{c}").alias(c) for c in dim.natural], "_first"))

        # Each step writes tables of its own; the facts follow when all dimensions are written.
        run_together(lambda: self.quarantine.append_new(quarantine_rows(converted, "property_records")),
                     *[partial(load_dimension, dim) for dim in self.dims])
        keyed = valid_rows(converted).drop("location_id", "sales_id", "features_id")
        for dim in self.dims:
            natural = {f"_nk_{c}": c for c in dim.natural}
            keyed = attach_dimension_key(keyed, self.key_tables[dim.name].read(), natural, dim.key)
        self.fact_log.append_new(keyed.withColumnRenamed("_pos", "src_ord"), batch_id=batch_id)

    def fact(self) -> DataFrame:
        """One row per id: the logged row with the smallest src_ord."""
        return first_row_per_key(self.fact_log.read(), "id", "src_ord").select(*FACT_COLUMNS)

    def dimension(self, name: str) -> DataFrame:
        """The rows of one dimension as loaded so far."""
        return self.dim_tables[name].read()


class StreamingStagedLoad:
    """Insert-only load of staged fact rows arriving in file order."""

    def __init__(self, spark: SparkSession, root: str, existing_fact: DataFrame,
                 dims: dict[str, DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.existing_ids = existing_fact.select("id")
        self.dims = dims
        self.inserted = KeyedTable(spark, f"{self.root}/fact_inserted", FACT_SCHEMA, ["id"])
        self.quarantine = KeyedTable(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA,
                                     QUARANTINE_KEY)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Convert, quarantine and insert one micro-batch of staged rows."""
        converted = stage(self.spark, convert_fact_rows(batch, STAGED_FACT_COLUMNS, "row_pos"), self.root, "converted")
        self.quarantine.append_new(quarantine_rows(converted, "staged_property_rows"))
        candidates = fact_candidates(converted, dims=self.dims)
        fresh = candidates.join(self.existing_ids, "id", "left_anti")
        # Rows arrive in file order, so the first row of an id is never in a later batch.
        self.inserted.append_new(fresh, "_pos")

    def fact(self, existing_fact: DataFrame) -> DataFrame:
        """The stored fact rows plus those the stream inserted."""
        return existing_fact.select(*FACT_COLUMNS).unionByName(self.inserted.read())
