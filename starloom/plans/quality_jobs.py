"""Data-quality and profiling jobs over landed records and staged fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.convert import (
    EMPTY_OR_UNKNOWN, NUMBER_TEXT, nullify_sentinels, text_to_date, truncate_number_text,
)
from starloom.functions.json import (
    canonical_json, decode_layers, parse_json_or_null, repair_json, row_digest, text_kind,
)
from starloom.operators.checks import (
    approx_distinct_counts, check_foreign_key, check_primary_key, json_kind_census, marker_census,
    null_counts, profile_columns,
)
from starloom.operators.columns import preview, rename_if_exists
from starloom.operators.ordering import number_file_rows, with_file_row
from starloom.plans.jobs_common import read_named, read_records
from starloom.plans.property_model import NESTED_FIELDS, OPAQUE_NESTED_FIELDS

# Text that stands in for missing data in staging files.
MISSING_MARKERS = ["", "unknown", "Unknown", "UNKNOWN", "NaN", "null", "None", "N/A"]

# Staged columns the fact load converts, by kind.
STAGED_KEY_COLUMNS = ["location_id", "sales_id", "features_id"]
STAGED_NUMBER_COLUMNS = ["bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt", "lastSalePrice"]

# Foreign key column -> warehouse dimension table.
WAREHOUSE_DIMENSIONS = {
    "location_id": "warehouse_locations",
    "sales_id": "warehouse_sales",
    "features_id": "warehouse_features",
}


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) in every record column."""
    return null_counts(read_records(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of every record column, with the row count."""
    return profile_columns(read_records(spark, tables_dir))


def nested_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON kind of each nested record value, counted per column."""
    return json_kind_census(read_records(spark, tables_dir), NESTED_FIELDS)


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or repeated ids in the landed records and in the staged fact rows."""
    records = check_primary_key(read_records(spark, tables_dir), "id", "property_records")
    staged = check_primary_key(read_named(spark, tables_dir, "staged_property_rows"), "id",
                               "staged_property_rows")
    return records.unionByName(staged)


def staged_key_value(column: str) -> F.Column:
    """A staged key as the fact load converts it; NULL when missing or not convertible."""
    return truncate_number_text(nullify_sentinels(F.col(column), EMPTY_OR_UNKNOWN), "bigint")


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of loaded and staged fact rows that their warehouse dimension lacks."""
    loaded = read_named(spark, tables_dir, "warehouse_properties")
    staged = read_named(spark, tables_dir, "staged_property_rows")
    parts = []
    for column, dim_name in WAREHOUSE_DIMENSIONS.items():
        keys = read_named(spark, tables_dir, dim_name).select(column)
        parts.append(check_foreign_key(loaded, column, keys, "warehouse_properties"))
        parts.append(check_foreign_key(staged, column, keys, "staged_property_rows",
                                       staged_key_value(column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def records_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five landed records in landing order."""
    return preview(read_records(spark, tables_dir), "src_ord", 5)


def features_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's features parsed once: kind and canonical text, NULL when unusable."""
    records = read_records(spark, tables_dir)
    v = parse_json_or_null(F.col("features"))
    return records.select("src_ord", F.when(v.isNotNull(), text_kind(F.col("features"))).alias("kind"),
                          canonical_json(v).alias("value"))


def column_rename_if_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with zipCode, assessorID (and an absent features_id_x) renamed in place."""
    mapping = {"zipCode": "zip_code", "assessorID": "assessor_id", "features_id_x": "features_id"}
    return rename_if_exists(read_records(spark, tables_dir), mapping)


def nested_json_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five opaque nested columns repaired to single-encoded JSON text."""
    records = read_records(spark, tables_dir)
    return records.select("src_ord", *[repair_json(F.col(c)).alias(c) for c in OPAQUE_NESTED_FIELDS])


def features_encoding_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features values counted by encoding depth and by state (ok, invalid, nan, missing)."""
    layers = decode_layers(F.col("features"), max_parses=None)
    return (read_records(spark, tables_dir)
            .select(layers["state"].alias("state"), layers["parses"].alias("depth"))
            .groupBy("state", "depth").agg(F.count(F.lit(1)).alias("row_count")))


def sentinel_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker values standing in for missing data, counted per staged column."""
    staged = read_named(spark, tables_dir, "staged_property_rows")
    return marker_census(staged, staged.columns, MISSING_MARKERS)


def _value_passes(column: str) -> F.Column:
    c = F.col(column)
    if column == "lastSaleDate":
        return text_to_date(c).isNotNull()
    if column == "ownerOccupied":
        return c.rlike(NUMBER_TEXT) | c.isin("True", "False")
    return c.rlike(NUMBER_TEXT)


def unparseable_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged value the fact load cannot convert: row position, id, column, value."""
    scan = read_named(spark, tables_dir, "staged_property_rows")
    staged = with_file_row(scan)
    checked = STAGED_KEY_COLUMNS + STAGED_NUMBER_COLUMNS[:5] + ["lastSaleDate", "lastSalePrice",
                                                               "ownerOccupied"]
    failures = F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(EMPTY_OR_UNKNOWN)) & ~_value_passes(c),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in checked]), lambda x: x.isNotNull())
    refused = staged.select("row_pos", "id", F.explode(failures).alias("f"))
    return number_file_rows(refused.select("row_pos", "id", "f.column_name", "f.value"), scan)


def orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged key column: missing, checked, orphan and distinct orphan counts."""
    staged = read_named(spark, tables_dir, "staged_property_rows")
    parts = []
    for column, dim_name in WAREHOUSE_DIMENSIONS.items():
        held = read_named(spark, tables_dir, dim_name).select(F.col(column).alias("_held")).distinct()
        keyed = staged.select(F.col(column).isin(list(EMPTY_OR_UNKNOWN)).alias("_missing"),
                              staged_key_value(column).alias("_key"))
        per_key = keyed.groupBy("_missing", "_key").agg(F.count(F.lit(1)).alias("_rows"))
        flagged = per_key.join(held, F.col("_key") == F.col("_held"), "left")
        orphan = F.col("_key").isNotNull() & F.col("_held").isNull()
        parts.append(flagged.agg(
            F.sum(F.when(F.col("_missing"), F.col("_rows")).otherwise(0)).alias("missing"),
            F.sum(F.when(F.col("_key").isNotNull(), F.col("_rows")).otherwise(0)).alias("checked"),
            F.sum(F.when(orphan, F.col("_rows")).otherwise(0)).alias("orphans"),
            F.count_if(orphan).alias("distinct_orphans"),
        ).select(F.lit(column).alias("column_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("missing", "checked", "orphans", "distinct_orphans")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values in every record column (1% std error)."""
    return approx_distinct_counts(read_records(spark, tables_dir), 0.01)


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids landed more than once: records, distinct versions, first/last position and time.

    Versions are told apart by a digest, so the long texts are not shuffled.
    """
    records = read_records(spark, tables_dir)
    content = [c for c in records.columns if c not in ("src_ord", "fetched_at")]
    per_version = records.groupBy("id", row_digest(content).alias("_version")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("src_ord").alias("_min_ord"),
        F.max("src_ord").alias("_max_ord"), F.min("fetched_at").alias("_min_ts"),
        F.max("fetched_at").alias("_max_ts"))
    return (per_version.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions"),
        F.min("_min_ord").alias("first_src_ord"), F.max("_max_ord").alias("last_src_ord"),
        F.min("_min_ts").alias("first_fetched_at"), F.max("_max_ts").alias("last_fetched_at"))
        .filter(F.col("records") > 1))


# The same queries in DuckDB SQL (tables registered as views under their names);
# the tests compare each job with its statement here.

def _record_columns() -> list[tuple[str, str]]:
    from starloom.plans.property_model import RECORD_SCHEMA
    return [(f.name, f.dataType.simpleString()) for f in RECORD_SCHEMA.fields]


COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE \"{name}\" IS NULL"
    + (f" OR isnan(\"{name}\")" if dtype == "double" else "") + ") AS null_count FROM property_records"
    for name, dtype in _record_columns())

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
    f"count(\"{name}\") AS non_null, count(*) AS row_count FROM property_records"
    for i, (name, dtype) in enumerate(_record_columns()))

PRIMARY_KEY_CHECK_SQL = r"""
SELECT 'property_records' AS table_name, id AS key_value, count(*) AS row_count
FROM property_records GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'staged_property_rows', id, count(*) FROM staged_property_rows
GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

_STAGED_KEY = (r"CASE WHEN {c} IN ('', 'unknown') THEN NULL "
               r"WHEN regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?') "
               r"THEN TRY_CAST(regexp_extract({c}, '^[+-]?[0-9]+') AS BIGINT) END")

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    [f"""SELECT 'warehouse_properties' AS table_name, '{col}' AS column_name, {col} AS key_value,
       count(*) AS row_count FROM warehouse_properties
       WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)
       GROUP BY {col}""" for col, dim in WAREHOUSE_DIMENSIONS.items()]
    + [f"""SELECT 'staged_property_rows', '{col}', k, count(*) FROM
       (SELECT {_STAGED_KEY.format(c=col)} AS k FROM staged_property_rows)
       WHERE k IS NOT NULL AND k NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)
       GROUP BY k""" for col, dim in WAREHOUSE_DIMENSIONS.items()])

RECORDS_PREVIEW_SQL = "SELECT * FROM property_records ORDER BY src_ord LIMIT 5"

COLUMN_RENAME_IF_EXISTS_SQL = ("SELECT * RENAME (zipCode AS zip_code, assessorID AS assessor_id) "
                               "FROM property_records")

_STAGED_COLUMNS = ["id", "location_id", "sales_id", "features_id", "bedrooms", "bathrooms",
                   "squareFootage", "lotSize", "yearBuilt", "assessorID", "legalDescription",
                   "subdivision", "zoning", "lastSaleDate", "lastSalePrice", "ownerOccupied", "hoa"]

SENTINEL_VALUE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, "{c}" AS marker, count(*) AS row_count FROM staged_property_rows
    WHERE "{c}" IN ({", ".join("'" + m + "'" for m in MISSING_MARKERS)}) GROUP BY "{c}" """
    for c in _STAGED_COLUMNS)

_NUMBER_RE = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_DATE_OK = (r"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?)?') "
            r"THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d') "
            r"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            r"THEN try_strptime({c}, '%m/%d/%Y') END) IS NOT NULL")

UNPARSEABLE_VALUE_REPORT_SQL = r"""
WITH s AS (SELECT *, row_number() OVER () - 1 AS row_pos FROM staged_property_rows)
""" + "\nUNION ALL\n".join(
    f"""SELECT row_pos, id, '{c}' AS column_name, "{c}" AS value FROM s
    WHERE "{c}" IS NOT NULL AND "{c}" NOT IN ('', 'unknown') AND NOT ({
        _DATE_OK.format(c=f'"{c}"') if c == "lastSaleDate" else
        (f"regexp_full_match(\"{c}\", {_NUMBER_RE}) OR \"{c}\" IN ('True', 'False')" if c == "ownerOccupied"
         else f"regexp_full_match(\"{c}\", {_NUMBER_RE})")})"""
    for c in ["location_id", "sales_id", "features_id", "bedrooms", "bathrooms", "squareFootage",
              "lotSize", "yearBuilt", "lastSaleDate", "lastSalePrice", "ownerOccupied"])

ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS column_name,
       count(*) FILTER (WHERE {col} IN ('', 'unknown')) AS missing,
       count(k) AS checked,
       count(k) FILTER (WHERE k NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)) AS orphans,
       count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)) AS distinct_orphans
    FROM (SELECT {col}, {_STAGED_KEY.format(c=col)} AS k FROM staged_property_rows)"""
    for col, dim in WAREHOUSE_DIMENSIONS.items())

DUPLICATE_ID_REPORT_SQL = (
    "WITH v AS (SELECT id, " + ", ".join(f'"{n}"' for n, _ in _record_columns() if n not in ("src_ord", "fetched_at", "id"))
    + ", count(*) AS n, min(src_ord) AS lo, max(src_ord) AS hi, min(fetched_at) AS t0, max(fetched_at) AS t1"
    + " FROM property_records GROUP BY ALL)"
    + " SELECT id, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions, min(lo) AS first_src_ord,"
    + " max(hi) AS last_src_ord, min(t0) AS first_fetched_at, max(t1) AS last_fetched_at"
    + " FROM v GROUP BY id HAVING sum(n) > 1")
