"""Streaming jobs over a folder of tables.

Each job streams one table with a declared schema, runs until it has caught up,
then runs again on the same checkpoint to show that a restart neither repeats
nor loses rows, and returns its final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from starloom.operators.ordering import previous_in_group, with_file_row
from starloom.plans.jobs_common import read_named, use_utc
from starloom.plans.property_model import RECORD_SCHEMA
from starloom.session import new_work_dir
from starloom.sources.landing import land_records
from starloom.streaming.runner import KeyedTable, run_until_caught_up, stream_table
from starloom.streaming.star_stream import StreamingStagedLoad, StreamingStarLoad

STAGED_SCHEMA = StructType([StructField(c, StringType()) for c in [
    "id", "location_id", "sales_id", "features_id", "bedrooms", "bathrooms", "squareFootage",
    "lotSize", "yearBuilt", "assessorID", "legalDescription", "subdivision", "zoning",
    "lastSaleDate", "lastSalePrice", "ownerOccupied", "hoa"]])
PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("request_url", StringType()),
    StructField("fetched_at", TimestampType()), StructField("status_code", IntegerType()),
    StructField("body", StringType())])


def _run_twice(stream: DataFrame, handler, checkpoint: str) -> None:
    run_until_caught_up(stream, handler, checkpoint)
    run_until_caught_up(stream, handler, checkpoint)


def property_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of property records loaded as a stream (first valid record per id)."""
    use_utc(spark)
    root = new_work_dir(spark, "property_stream")
    load = StreamingStarLoad(spark, f"{root}/tables")
    stream = stream_table(spark, tables_dir, "property_records", RECORD_SCHEMA)
    _run_twice(stream, load.handle_batch, f"{root}/checkpoint")
    return load.fact()


def staged_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after staged rows arrive as a stream, insert-only."""
    use_utc(spark)
    root = new_work_dir(spark, "staged_stream")
    existing = read_named(spark, tables_dir, "warehouse_properties")
    dims = {"location_id": read_named(spark, tables_dir, "warehouse_locations").select("location_id"),
            "sales_id": read_named(spark, tables_dir, "warehouse_sales").select("sales_id"),
            "features_id": read_named(spark, tables_dir, "warehouse_features").select("features_id")}
    load = StreamingStagedLoad(spark, f"{root}/tables", existing, dims)
    stream = with_file_row(stream_table(spark, tables_dir, "staged_property_rows", STAGED_SCHEMA))
    _run_twice(stream, load.handle_batch, f"{root}/checkpoint")
    return load.fact(existing)


def landing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of usable API pages landed from a stream, once per page."""
    from starloom.plans.load_jobs import LANDED_RECORD_SCHEMA
    use_utc(spark)
    root = new_work_dir(spark, "landing_stream")
    records = KeyedTable(spark, f"{root}/records", LANDED_RECORD_SCHEMA, ["page_id", "position"])
    quarantine = KeyedTable(spark, f"{root}/quarantine", StructType([
        StructField("page_id", LongType()), StructField("status_code", IntegerType()),
        StructField("reason", StringType())]), ["page_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed, refused = land_records(batch)
        quarantine.append_new(refused)
        records.append_new(landed)

    _run_twice(stream_table(spark, tables_dir, "landing_pages", PAGE_SCHEMA), handle, f"{root}/checkpoint")
    return records.read()


def _record_log(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Stream the given record columns into an append-only Parquet log and read it.

    Spark's file sink records each committed batch in its metadata log, so a batch
    replayed after a failure is written once, and readers see committed files only.
    """
    use_utc(spark)
    root = new_work_dir(spark, name)
    stream = stream_table(spark, tables_dir, "property_records", RECORD_SCHEMA).select(*columns)
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        query = (stream.writeStream.format("parquet").option("path", f"{root}/log")
                 .option("checkpointLocation", f"{root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.parquet(f"{root}/log")


def stream_hourly_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of landing: records and distinct ids; late rows count in their own hour.

    Each micro-batch adds (hour, id, rows) partial counts, keyed by batch, to a log;
    the result merges them.
    """
    use_utc(spark)
    root = new_work_dir(spark, "hourly_counts")
    schema = StructType([StructField("batch_id", LongType()), StructField("window_start", TimestampType()),
                         StructField("id", StringType()), StructField("n", LongType())])
    partial = KeyedTable(spark, f"{root}/partial", schema, ["window_start", "id"], batch_col="batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("fetched_at", "1 hour")["start"].alias("window_start"), "id")
                  .agg(F.count(F.lit(1)).alias("n")))
        partial.append_new(counts, batch_id=batch_id)

    _run_twice(stream_table(spark, tables_dir, "property_records", RECORD_SCHEMA), handle,
               f"{root}/checkpoint")
    per_id = partial.read().groupBy("window_start", "id").agg(F.sum("n").alias("n"))
    return per_id.groupBy("window_start").agg(F.sum("n").cast("bigint").alias("records"),
                                              F.count(F.lit(1)).alias("distinct_ids"))


def stream_first_seen_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filled location: first position and id, earliest landing time and record count."""
    use_utc(spark)
    root = new_work_dir(spark, "first_seen_locations")
    key = ["city", "state", "zipCode", "county"]
    schema = StructType([StructField("batch_id", LongType())] + [StructField(c, StringType()) for c in key]
                        + [StructField("first_src_ord", LongType()), StructField("first_id", StringType()),
                           StructField("first_fetched_at", TimestampType()), StructField("records", LongType())])
    partial = KeyedTable(spark, f"{root}/partial", schema, key, batch_col="batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        filled = batch.withColumn("county", F.coalesce("county", F.lit("unknown")))
        summary = filled.groupBy(*key).agg(
            F.min("src_ord").alias("first_src_ord"), F.min_by("id", "src_ord").alias("first_id"),
            F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("records"))
        partial.append_new(summary, batch_id=batch_id)

    _run_twice(stream_table(spark, tables_dir, "property_records", RECORD_SCHEMA), handle,
               f"{root}/checkpoint")
    return partial.read().groupBy(*key).agg(
        F.min("first_src_ord").alias("first_src_ord"),
        F.min_by("first_id", "first_src_ord").alias("first_id"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("records").cast("bigint").alias("records"))


def stream_sale_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each record whose sale date or price differs from the id's previous record."""
    log = _record_log(spark, tables_dir, "sale_changes",
                      ["src_ord", "id", "fetched_at", "lastSaleDate", "lastSalePrice"])
    with_prev = previous_in_group(log, "id", "src_ord", ["lastSaleDate", "lastSalePrice"], "_prev")
    date_changed = ~F.col("lastSaleDate").eqNullSafe(F.col("_prev_lastSaleDate"))
    price_changed = ~(F.col("lastSalePrice").eqNullSafe(F.col("_prev_lastSalePrice"))
                      | (F.isnan("lastSalePrice") & F.isnan("_prev_lastSalePrice")))
    return (with_prev.filter(F.col("_has_prev") & (date_changed | price_changed))
            .select("id", "src_ord", "fetched_at", F.col("_prev_lastSaleDate").alias("old_date"),
                    F.col("lastSaleDate").alias("new_date"),
                    F.col("_prev_lastSalePrice").alias("old_price"),
                    F.col("lastSalePrice").alias("new_price")))


# The same queries in DuckDB SQL (tables registered as views under their names);
# the tests compare each job with its statement here.

STREAM_HOURLY_FETCH_COUNTS_SQL = r"""
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM property_records GROUP BY 1
"""

STREAM_FIRST_SEEN_LOCATIONS_SQL = r"""
SELECT city, state, zipCode, coalesce(county, 'unknown') AS county, min(src_ord) AS first_src_ord,
       arg_min(id, src_ord) AS first_id, min(fetched_at) AS first_fetched_at, count(*) AS records
FROM property_records GROUP BY city, state, zipCode, coalesce(county, 'unknown')
"""

STREAM_SALE_CHANGES_SQL = r"""
SELECT id, src_ord, fetched_at, old_date, lastSaleDate AS new_date, old_price, lastSalePrice AS new_price
FROM (SELECT id, src_ord, fetched_at, lastSaleDate, lastSalePrice,
             lag(lastSaleDate) OVER w AS old_date, lag(lastSalePrice) OVER w AS old_price,
             row_number() OVER w AS rn
      FROM property_records WINDOW w AS (PARTITION BY id ORDER BY src_ord))
WHERE rn > 1 AND (lastSaleDate IS DISTINCT FROM old_date OR lastSalePrice IS DISTINCT FROM old_price)
"""
