"""Load the star schema into a warehouse: convert, quarantine, deduplicate, append.

Loads are insert-only and keyed, so running a load again, or resuming one that
stopped after committing part of its output, ends with the same tables as one
uninterrupted run. Values that do not convert are written to the ``quarantine``
table with their whole row and the reason, keyed by the row's position; ``reload_quarantined``
loads corrected rows from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType, StructType

from starloom.functions.convert import (
    EMPTY_OR_UNKNOWN, ISO_DATE_TEXT, NUMBER_TEXT, US_DATE_TEXT, flag_from_text, nullify_sentinels,
    text_to_date, truncate_double, truncate_number_text,
)
from starloom.operators.columns import conform_to_schema
from starloom.operators.keys import first_row_per_key, resolve_foreign_keys
from starloom.plans.property_model import (
    DEC, DIM_FEATURES_SCHEMA, DIM_LOCATION_SCHEMA, FACT_COLUMNS, FACT_REFERENCES, QUARANTINE_KEY, STAGED_FACT_COLUMNS, WAREHOUSE_BUCKET_KEYS, WAREHOUSE_TABLES,
)
from starloom.plans.star_schema import (
    Dimensions, build_dim_features, build_dim_location, build_dim_sale, build_fact, fill_records,
)
from starloom.sources.warehouse import Warehouse

# Fact column -> how its value converts.
FACT_CONVERSIONS = {
    "id": "text", "location_id": "bigint", "sales_id": "bigint", "features_id": "bigint",
    "bedrooms": "int", "bathrooms": "int", "square_footage": "decimal", "lot_size": "decimal",
    "year_built": "int", "assessor_id": "text", "legal_description": "text",
    "subdivision": "text", "zoning": "text", "lastSaleDate": "date", "lastSalePrice": "decimal",
    "ownerOccupied": "flag",
}
# Name under which the quarantine keeps rows of the staging file.
STAGED_TABLE = "staged_property_rows"
_TARGET_TYPES = {"bigint": "bigint", "int": "int", "decimal": "decimal(38,6)"}


def convert_value(c: Column, source_type, kind: str) -> Column:
    """Convert one value to its warehouse type. NULL when missing or not convertible.

    Text: empty text and exactly ``unknown`` are missing. Numbers are truncated
    toward zero. Flags: True/False or a number. Dates: ISO or M/d/yyyy text.
    """
    if kind == "text":
        return nullify_sentinels(c.cast("string"), EMPTY_OR_UNKNOWN)
    if isinstance(source_type, StringType):
        text = nullify_sentinels(c, EMPTY_OR_UNKNOWN)
        if kind == "date":
            return text_to_date(text)
        if kind == "flag":
            return flag_from_text(text, "decimal(38,6)")
        return truncate_number_text(text, _TARGET_TYPES[kind])
    if kind == "flag":
        if isinstance(source_type, BooleanType):
            return F.when(c, F.lit(1)).when(~c, F.lit(0)).cast(DEC)
        return truncate_double(c.cast("double"), "decimal(38,6)")
    if kind == "date":
        return c.cast("date")
    if isinstance(source_type, (DoubleType, FloatType)):
        return truncate_double(c, _TARGET_TYPES[kind])
    if isinstance(source_type, (IntegerType, LongType)):
        return c.try_cast(_TARGET_TYPES[kind])
    return c.try_cast(_TARGET_TYPES[kind])


def _missing(c: Column, source_type) -> Column:
    if isinstance(source_type, StringType):
        return c.isNull() | c.isin(list(EMPTY_OR_UNKNOWN))
    return c.isNull()


def refusal_reason(c: Column, source_type, kind: str) -> Column:
    """Why a value that is present does not convert."""
    if not isinstance(source_type, StringType):
        return F.lit("out of range")
    if kind == "date":
        return F.when(c.rlike(ISO_DATE_TEXT) | c.rlike(US_DATE_TEXT), "no such day").otherwise("not a date")
    return F.when(c.rlike(NUMBER_TEXT), "out of range").otherwise("not a flag" if kind == "flag" else "not a number")


def convert_fact_rows(rows: DataFrame, source_columns: list[str], pos_col: str,
                      keep: list[str] | tuple = ()) -> DataFrame:
    """Bind ``source_columns`` by position to the fact columns and convert them.

    Adds ``_failed``, one slot per column holding (column_name, value, reason) where a value
    was present but did not convert and NULL elsewhere, ``_bad``, whether any slot is
    filled, and ``_row``, the row as JSON text if it is bad. NULL ids count as failures:
    the fact key cannot be missing. ``keep`` passes further columns through unchanged. Everything stays in
    generated code (no lambda functions), so each conversion is evaluated once.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    converted, failures, flags = [], [], []
    for src, target in zip(source_columns, FACT_COLUMNS):
        kind = FACT_CONVERSIONS[target]
        value = convert_value(F.col(src), types[src], kind)
        converted.append(value.alias(target))
        if target == "id":
            failed, reason = value.isNull(), F.lit("missing key")
        else:
            failed = ~_missing(F.col(src), types[src]) & value.isNull()
            reason = refusal_reason(F.col(src), types[src], kind)
        flags.append(failed)
        failures.append(F.when(failed, F.struct(F.lit(src).alias("column_name"),
                                                F.col(src).cast("string").alias("value"),
                                                reason.alias("reason"))))
    bad = flags[0]
    for flag in flags[1:]:
        bad = bad | flag
    whole = F.to_json(F.struct(*[c for c in rows.columns if c != pos_col]), {"ignoreNullFields": "false"})
    return rows.select(F.col(pos_col).alias("_pos"), *converted, F.array(*failures).alias("_failed"),
                       bad.alias("_bad"), F.when(bad, whole).alias("_row"), *keep)


def quarantine_rows(converted: DataFrame, source_table: str) -> DataFrame:
    """The converted rows that hold a failed value, as quarantine rows."""
    in_file = isinstance(converted.schema["_pos"].dataType, StructType)
    file, row = (F.col("_pos.file"), F.col("_pos.row")) if in_file else (F.lit(""), F.col("_pos"))
    return converted.filter(F.col("_bad")).select(
        F.lit(source_table).alias("source_table"), file.alias("source_file"), row.alias("source_pos"), "id", F.col("_row").alias("source_row"),
        F.array_compact("_failed").alias("refused"))


def valid_rows(converted: DataFrame) -> DataFrame:
    """Converted rows whose every value converted, without the failure columns."""
    return converted.filter(~F.col("_bad")).drop("_failed", "_bad", "_row")


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on purpose after some of its commits."""


def stage(spark: SparkSession, df: DataFrame, location: str, name: str) -> DataFrame:
    """Write an intermediate table under the warehouse folder and read it back."""
    path = f"{location}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def commit_new_rows(wh: Warehouse, table: str, rows: DataFrame, key: str | list[str],
                    order_col: str | None = None, batches: int = 1,
                    stop_after: int | None = None) -> None:
    """Append rows the table lacks, in ``batches`` commits by key hash.

    Each commit is insert-only, so a stopped load is resumed by running it again.
    ``stop_after`` stops after that many commits (used to exercise resumption).
    """
    keys = [key] if isinstance(key, str) else key
    if batches <= 1 and stop_after is None:
        wh.append_new(table, rows, keys, order_col)
        return
    staged = stage(wh.spark, rows, wh.location, table)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(batches))
    for b in range(batches):
        if stop_after is not None and b >= stop_after:
            raise LoadStopped(f"{table}: stopped after {b} of {batches} commits")
        wh.append_new(table, staged.filter(bucket == b), keys, order_col)


def create_property_warehouse(wh: Warehouse, buckets: int | None = None) -> None:
    """Create the schema if needed and recreate the star-schema tables empty,
    each keyed table bucketed by its key."""
    wh.create(WAREHOUSE_TABLES, WAREHOUSE_BUCKET_KEYS, buckets)


def load_dim_location(wh: Warehouse, dim: DataFrame, unique_keys: bool = False) -> None:
    """Bind by position (zipCode lands in zip_code); empty text becomes NULL.

    ``unknown`` stays text and ZIP codes keep their leading zeros. Within the batch
    the first row per key wins; ``unique_keys`` skips that step for a batch whose
    keys are unique by construction (a dimension build).
    """
    bound = conform_to_schema(dim, DIM_LOCATION_SCHEMA, by="position")
    rows = bound.select("location_id", *[nullify_sentinels(F.col(c), ("",)).alias(c) for c in bound.columns[1:]])
    wh.append_new("dim_location", rows, "location_id", None if unique_keys else "location_id")


def load_dim_sale(wh: Warehouse, dim: DataFrame, unique_keys: bool = False) -> None:
    """Bind by name (any case); date text becomes a date, unknowns NULL, prices keep cents.

    Rows whose date text is not a real date, or whose price does not fit, are quarantined.
    """
    lookup = {c.lower(): c for c in dim.columns}
    key, date_text, price = (F.col(lookup["sales_id"]), F.col(lookup["lastsaledate"]),
                             F.col(lookup["lastsaleprice"]))
    text = nullify_sentinels(date_text.cast("string"), EMPTY_OR_UNKNOWN, ignore_case=True)
    rows = dim.select(key.cast("bigint").alias("sales_id"), text.alias("_text"),
                      text_to_date(text).alias("lastSaleDate"),
                      price.try_cast(DEC).alias("lastSalePrice"), price.cast("string").alias("_price"))
    bad_date = F.col("_text").isNotNull() & F.col("lastSaleDate").isNull()
    bad_price = F.col("_price").isNotNull() & F.col("lastSalePrice").isNull()

    def refusal(bad: Column, name: str, value: str, reason: Column) -> Column:
        return F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(value).alias("value"), reason.alias("reason")))

    refused = F.array_compact(F.array(
        refusal(bad_date, "lastSaleDate", "_text", refusal_reason(F.col("_text"), StringType(), "date")),
        refusal(bad_price, "lastSalePrice", "_price", refusal_reason(F.col("_price"), StringType(), "decimal"))))
    whole = F.struct("sales_id", F.col("_text").alias("lastSaleDate"), F.col("_price").alias("lastSalePrice"))
    wh.append_new("quarantine", rows.filter(bad_date | bad_price).select(
        F.lit("dim_sale").alias("source_table"), F.lit("").alias("source_file"), F.col("sales_id").alias("source_pos"),
        F.lit(None).cast("string").alias("id"), F.to_json(whole, {"ignoreNullFields": "false"}).alias("source_row"),
        refused.alias("refused")), QUARANTINE_KEY)
    good = rows.filter(~(bad_date | bad_price)).drop("_text", "_price")
    wh.append_new("dim_sale", good, "sales_id", None if unique_keys else "sales_id")


def load_dim_features(wh: Warehouse, dim: DataFrame, unique_keys: bool = False) -> None:
    """Bind by position; the cleaned JSON text is kept unchanged."""
    rows = conform_to_schema(dim, DIM_FEATURES_SCHEMA, by="position")
    wh.append_new("dim_features", rows, "features_id", None if unique_keys else "features_id")


def fact_candidates(converted: DataFrame, wh: Warehouse | None = None,
                    dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Valid converted rows, first per id by position, with orphan keys set to NULL."""
    firsts = first_row_per_key(valid_rows(converted), "id", "_pos")
    if dims is None and wh is not None:
        dims = {col: wh.table(t).select(k) for col, (t, k) in FACT_REFERENCES.items()}
    if dims:
        firsts = resolve_foreign_keys(firsts, dims)
    return firsts


def load_fact_rows(wh: Warehouse, converted: DataFrame, source_table: str,
                   resolve_keys: bool = True, batches: int = 1,
                   stop_after: int | None = None) -> None:
    """Quarantine failed rows and append the first valid row of each new id.

    The two writes go to different tables and run concurrently.
    """
    candidates = fact_candidates(converted, wh if resolve_keys else None)
    run_together(lambda: wh.append_new("quarantine", quarantine_rows(converted, source_table),
                                       QUARANTINE_KEY),
                 lambda: commit_new_rows(wh, "fact_property", candidates, "id", "_pos", batches,
                                         stop_after))


def load_staged_facts(wh: Warehouse, staged: DataFrame, pos_col: str = "row_pos",
                      batches: int = 1, stop_after: int | None = None) -> None:
    """Load staged text fact rows (staging file columns, ``hoa`` ignored).

    Rows are converted once; the quarantine and the fact append read the written result.
    """
    converted = stage(wh.spark, convert_fact_rows(staged, STAGED_FACT_COLUMNS, pos_col), wh.location, "staged_converted")
    load_fact_rows(wh, converted, STAGED_TABLE, True, batches, stop_after)


def clear_refused(rows: DataFrame) -> DataFrame:
    """Quarantined rows with each refused text value emptied, which loads as missing."""
    names = F.col("_refused.column_name")
    return rows.select(*[F.when(F.array_contains(names, c), F.lit("")).otherwise(F.col(c)).alias(c)
                         if isinstance(rows.schema[c].dataType, StringType) else F.col(c) for c in rows.columns])


def reload_quarantined(wh: Warehouse, row_schema: StructType, source_table: str = STAGED_TABLE,
                       source_columns: list[str] = STAGED_FACT_COLUMNS,
                       correct: Callable[[DataFrame], DataFrame] = clear_refused) -> DataFrame:
    """Load corrected fact rows from the quarantine alone; returns the fact rows added.

    ``row_schema`` gives the columns of the source table. ``correct`` gets them with
    ``_refused``, the refused values, and returns the same columns corrected. Of the rows
    that convert then, the first of each id in file order is added if the fact table lacks
    the id, and all leave the quarantine. The others stay there. Run again after a stop,
    or a second time, it adds nothing twice.
    """
    held = wh.table("quarantine").filter(F.col("source_table") == source_table)
    rows = held.select(F.struct(F.col("source_file").alias("file"), F.col("source_pos").alias("row")).alias("_place"),
                       F.col("refused").alias("_refused"), F.from_json("source_row", row_schema).alias("_source"))
    corrected = correct(rows.select("_place", "_refused", "_source.*")).drop("_refused")
    converted = stage(wh.spark, convert_fact_rows(corrected, source_columns, "_place"), wh.location, "reload_converted")
    stored = wh.table("fact_property").select(F.col("id").alias("_stored"))
    new = fact_candidates(converted, wh).join(stored, F.col("id") == F.col("_stored"), "left_anti")
    added = stage(wh.spark, new.select(*FACT_COLUMNS), wh.location, "reloaded_facts")
    wh.insert("fact_property", added)
    others = wh.table("quarantine").filter(F.col("source_table") != source_table)
    wh.replace_rows("quarantine", others.unionByName(quarantine_rows(converted, source_table)))
    return added


def run_together(*steps):
    """Run independent Spark actions from concurrent driver threads; results in order.

    The jobs share the cluster's cores, and one job's planning and scheduling
    overlaps the others' execution.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def stage_dimensions(spark: SparkSession, filled: DataFrame, location: str) -> Dimensions:
    """Build the three dimensions once and keep them as written tables.

    The fact join and the loads read the written tables, so each dimension is built
    once and the planner sees their real sizes. The three builds run concurrently.
    """
    return Dimensions(*run_together(
        lambda: stage(spark, build_dim_location(filled), location, "dim_location_build"),
        lambda: stage(spark, build_dim_sale(filled), location, "dim_sale_build"),
        lambda: stage(spark, build_dim_features(filled), location, "dim_features_build"),
    ))


def run_property_etl(spark: SparkSession, records: DataFrame, wh: Warehouse,
                     buckets: int | None = None) -> DataFrame:
    """Landed records to a freshly recreated warehouse; returns the loaded fact table.

    Dimensions are written before the fact. Records holding a value that does not
    convert are quarantined; of the rest the first record per id is loaded. Tables have
    ``buckets`` buckets, by default as many as the session has shuffle partitions.
    """
    filled = fill_records(records)
    create_property_warehouse(wh, buckets)
    dims = stage_dimensions(spark, filled, wh.location)
    fact = build_fact(filled, dims)
    source = ["id", "location_id", "sales_id", "features_id", "bedrooms", "bathrooms",
              "squareFootage", "lotSize", "yearBuilt", "assessorID", "legalDescription",
              "subdivision", "zoning", "lastSaleDate", "lastSalePrice", "ownerOccupied"]
    # The dimension loads and the fact conversion only read the staged dimensions,
    # so they run together. The converted facts are written once: the quarantine and
    # the fact append both read them, after every dimension has been written.
    *_, converted = run_together(
        lambda: load_dim_location(wh, dims.location, unique_keys=True),
        lambda: load_dim_sale(wh, dims.sale, unique_keys=True),
        lambda: load_dim_features(wh, dims.features, unique_keys=True),
        lambda: stage(spark, convert_fact_rows(fact, source, "src_ord"), wh.location, "fact_converted"))
    load_fact_rows(wh, converted, "property_records", resolve_keys=False)
    return wh.table("fact_property")
