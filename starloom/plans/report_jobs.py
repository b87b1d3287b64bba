"""Analytical reports over landed records and the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.convert import utc_day
from starloom.functions.json import canonical_json, strict_parse_json
from starloom.operators.graph import connected_components, shared_value_pairs
from starloom.operators.keys import attach_dimension_key, first_row_per_key
from starloom.operators.ordering import running_max_before
from starloom.plans.jobs_common import read_named, read_records
from starloom.plans.loading import convert_fact_rows, valid_rows
from starloom.plans.property_model import LOCATION_KEY
from starloom.plans.star_schema import fill_records
from starloom.session import new_work_dir


_WS = r"^\s+|\s+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _WS, "")


def _unknown_to_null(c: Column) -> Column:
    return F.when(~(c.isNull() | (c == "") | (F.lower(c) == "unknown")), c)


def normal_location(city: Column, state: Column, zip_code: Column, county: Column) -> list[Column]:
    """Normal form of a location: trimmed, lower-cased, ZIP cut or padded to five digits."""
    zip5 = F.substring(_unknown_to_null(_trim(zip_code)), 1, 5)
    zip5 = F.when(zip5.rlike("^[0-9]{1,4}$"), F.lpad(zip5, 5, "0")).otherwise(zip5)
    return [_unknown_to_null(F.lower(_trim(city))).alias("city"),
            _unknown_to_null(F.lower(_trim(state))).alias("state"),
            zip5.alias("zip5"),
            _unknown_to_null(F.lower(_trim(county))).alias("county")]


def location_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations spelled several ways: normal forms that two or more raw tuples map to."""
    records = read_records(spark, tables_dir)
    raw = records.groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias("_n"))
    normal = raw.select(*normal_location(F.col("city"), F.col("state"), F.col("zipCode"),
                                         F.col("county")), "_n")
    return (normal.groupBy("city", "state", "zip5", "county")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("records"))
            .filter(F.col("variants") >= 2))


def landing_page_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and status: pages, usable pages, records carried and body bytes."""
    pages = read_named(spark, tables_dir, "landing_pages")
    parsed = strict_parse_json(F.col("body"))
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    usable = (F.col("status_code") == 200) & elements.isNotNull()
    n_objects = F.size(F.filter(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT")))
    per_page = pages.select(utc_day("fetched_at").alias("fetch_day"), "status_code",
                            F.when(usable, F.lit(1)).otherwise(F.lit(0)).alias("_usable"),
                            F.when(usable, n_objects).otherwise(F.lit(0)).alias("_records"),
                            F.octet_length("body").alias("_bytes"))
    return per_page.groupBy("fetch_day", "status_code").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("_usable").cast("bigint").alias("usable_pages"),
        F.sum("_records").cast("bigint").alias("records"),
        F.sum("_bytes").cast("bigint").alias("body_bytes"))


def converted_records(records: DataFrame) -> DataFrame:
    """Filled records converted to fact values as the load does (keys left NULL).

    Adds ``_failed`` and ``_bad`` like ``convert_fact_rows``; ``_pos`` is ``src_ord``.
    """
    filled = fill_records(records)
    shaped = filled.select(
        "src_ord", "id", *[F.lit(None).cast("bigint").alias(k) for k in
                           ("location_id", "sales_id", "features_id")],
        "bedrooms", "bathrooms", "squareFootage", "lotSize", "yearBuilt", "assessorID",
        "legalDescription", "subdivision", "zoning", "lastSaleDate", "lastSalePrice",
        F.when(F.col("ownerOccupied"), F.lit(1)).otherwise(F.lit(0)).alias("ownerOccupied"))
    return convert_fact_rows(shaped, shaped.columns[1:], "src_ord")


COMPARED_FACT_COLUMNS = ["bedrooms", "bathrooms", "square_footage", "lot_size", "year_built",
                         "assessor_id", "legal_description", "subdivision", "zoning",
                         "lastSaleDate", "lastSalePrice", "ownerOccupied"]


def loaded_vs_refetched_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded properties whose first convertible refetched record differs from the stored row."""
    fresh = first_row_per_key(valid_rows(converted_records(read_records(spark, tables_dir))), "id", "_pos")
    stored = read_named(spark, tables_dir, "warehouse_properties").select(
        "id", *[F.col(c).alias(f"_s_{c}") for c in COMPARED_FACT_COLUMNS])
    joined = fresh.join(stored, "id")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c))
                                 for c in COMPARED_FACT_COLUMNS]), lambda x: x.isNotNull())
    return (joined.select("id", changed.alias("changed"))
            .withColumn("n_changed", F.size("changed").cast("int"))
            .filter(F.col("n_changed") > 0))


def _trunc_decimal(c: Column) -> Column:
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("decimal(38,6)")


def fact_sale_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded fact rows whose date or price disagrees with the referenced sale row."""
    fact = read_named(spark, tables_dir, "warehouse_properties").select(
        "id", "sales_id", F.col("lastSaleDate").alias("fact_date"),
        F.col("lastSalePrice").alias("fact_price")).filter(F.col("sales_id").isNotNull())
    sales = read_named(spark, tables_dir, "warehouse_sales").select(
        "sales_id", F.col("lastSaleDate").alias("dim_date"), F.col("lastSalePrice").alias("dim_price"))
    joined = fact.join(sales, "sales_id")
    differs = (~F.col("fact_date").eqNullSafe(F.col("dim_date"))
               | ~F.col("fact_price").eqNullSafe(_trunc_decimal(F.col("dim_price"))))
    return joined.filter(differs).select("id", "sales_id", "fact_date", "dim_date", "fact_price",
                                         "dim_price")


def sale_price_quantiles_by_state(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Per state: sales count, and the median and 90th percentile of positive sale prices.

    ``percentile_approx`` keeps a bounded sketch per state and group, so a hot
    state costs no more memory than a small one; rank error is 1/accuracy.
    """
    records = read_records(spark, tables_dir)
    price = F.col("lastSalePrice")
    priced = records.filter(price.isNotNull() & ~F.isnan(price) & (price > 0))
    q = F.percentile_approx(price, [0.5, 0.9], accuracy)
    return priced.groupBy("state").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q")).select(
        "state", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def frequent_locations(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of all records, with their share."""
    records = read_records(spark, tables_dir)
    counts = records.groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias("_n"))
    # The total is a one-row table, so broadcasting it is bounded by construction.
    total = records.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    shared = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return (shared.filter(F.col("_n") >= F.col("_total") * min_share)
            .select(*LOCATION_KEY, (F.col("_n") / F.col("_total")).alias("share")))


def approx_daily_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: exact record count and estimated distinct ids."""
    records = read_records(spark, tables_dir)
    return records.groupBy(utc_day("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", 0.01).cast("double").alias("approx_ids"))


def sale_price_fit_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, least-squares line of sale price against square footage, with R^2."""
    records = read_records(spark, tables_dir)
    x, y = F.col("squareFootage"), F.col("lastSalePrice")
    usable = records.filter(x.isNotNull() & ~F.isnan(x) & (x > 0) & y.isNotNull() & ~F.isnan(y) & (y > 0))
    fit = usable.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") == 0, F.lit(1.0)).otherwise(
        F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return (fit.filter((F.col("n") >= 2) & (F.col("_vx") > 0))
            .select("state", "n", slope.alias("slope"),
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2")))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed after a later-positioned record: how many seconds late."""
    records = read_records(spark, tables_dir).select("src_ord", "id", "fetched_at")
    with_max = running_max_before(records, "src_ord", "fetched_at", "_prev_max")
    return (with_max.filter(F.col("_prev_max") > F.col("fetched_at"))
            .select("src_ord", "id", "fetched_at",
                    ((F.unix_micros("_prev_max") - F.unix_micros("fetched_at")) / F.lit(1e6))
                    .alias("lag_seconds")))


def location_key_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the loaded warehouse's location key for its tuple (or NULL)."""
    records = read_records(spark, tables_dir).select(
        "src_ord", "id", "city", "state", "zipCode", F.coalesce("county", F.lit("unknown")).alias("county"))
    locations = (read_named(spark, tables_dir, "warehouse_locations")
                 .groupBy("city", "state", "zip_code", "county")
                 .agg(F.min("location_id").alias("location_id")))
    keyed = attach_dimension_key(records, locations, {"city": "city", "state": "state",
                                                      "zipCode": "zip_code", "county": "county"},
                                 "location_id")
    return keyed.select("src_ord", "id", "location_id")


def property_wide_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One denormalised row per loaded property with its location, sale and features."""
    return wide_view(*[read_named(spark, tables_dir, f"warehouse_{name}")
                       for name in ("properties", "locations", "sales", "features")])


def wide_view(fact: DataFrame, loc: DataFrame, sale: DataFrame, feat: DataFrame) -> DataFrame:
    """Fact rows with the columns of the dimension rows that they reference, NULL where there is none."""
    sale = sale.select("sales_id", F.col("lastSaleDate").alias("sale_date"), F.col("lastSalePrice").alias("sale_price"))
    wide = (fact.select("id", "location_id", "sales_id", "features_id", "bedrooms", "bathrooms",
                        "square_footage", "lot_size", "year_built", "ownerOccupied")
            .join(loc, "location_id", "left").join(sale, "sales_id", "left")
            .join(feat, "features_id", "left"))
    return wide.select("id", "city", "state", "zip_code", "county", "sale_date", "sale_price",
                       "features", "bedrooms", "bathrooms", "square_footage", "lot_size",
                       "year_built", "ownerOccupied")


def features_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored features rows that are the same JSON document written differently."""
    feats = read_named(spark, tables_dir, "warehouse_features")
    canonical = canonical_json(strict_parse_json(F.col("features")))
    grouped = (feats.select(canonical.alias("canonical"), "features_id")
               .filter(F.col("canonical").isNotNull())
               .groupBy("canonical")
               .agg(F.sort_array(F.collect_list("features_id")).alias("keys")))
    return (grouped.withColumn("n_keys", F.size("keys").cast("int")).filter(F.col("n_keys") >= 2))


def dimension_natural_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys that a loaded dimension holds under more than one surrogate key."""
    def dups(df: DataFrame, table: str, key: str, natural: list[Column]) -> DataFrame:
        text = F.to_json(F.array(*[c.cast("string") for c in natural]))
        return (df.select(text.alias("natural_key"), F.col(key).alias("_k"))
                .groupBy("natural_key").agg(F.sort_array(F.collect_list("_k")).alias("keys"))
                .withColumn("n_keys", F.size("keys").cast("int")).filter(F.col("n_keys") >= 2)
                .select(F.lit(table).alias("table_name"), "natural_key", "keys", "n_keys"))

    loc = read_named(spark, tables_dir, "warehouse_locations")
    sale = read_named(spark, tables_dir, "warehouse_sales")
    return dups(loc, "warehouse_locations", "location_id",
                [F.col("city"), F.col("state"), F.col("zip_code"), F.col("county")]).unionByName(
        dups(sale, "warehouse_sales", "sales_id",
             [F.date_format("lastSaleDate", "yyyy-MM-dd"), F.col("lastSalePrice")]))


def _link_text(c: Column, lower: bool = False) -> Column:
    t = _trim(c)
    return F.lower(t) if lower else t


def property_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the smallest src_ord of the records it is linked to, at any depth.

    Links: the same id; the same trimmed assessor id (not empty or unknown); the same
    trimmed, lower-cased formatted address.
    """
    records = read_records(spark, tables_dir).select("src_ord", "id", "assessorID", "formattedAddress")
    assessor = _unknown_to_null(_link_text(F.col("assessorID")))
    address = F.when(F.col("formattedAddress").isNotNull(), _link_text(F.col("formattedAddress"), True))
    pairs = shared_value_pairs(records, "src_ord", {"id": F.col("id"), "assessor": assessor, "address": address})
    groups = connected_components(spark, pairs, new_work_dir(spark, "entity_groups"))
    return records.join(groups.withColumnRenamed("node", "src_ord"), "src_ord", "left").select(
        "src_ord", "id", F.coalesce("group_id", "src_ord").alias("group_id"))


# The same queries in DuckDB SQL (tables registered as views under their names);
# the tests compare each job with its statement here.

_NORMAL_LOCATION_SQL = r"""
WITH raw AS (SELECT city, state, zipCode, county, count(*) AS n FROM property_records GROUP BY ALL),
t AS (SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS c, regexp_replace(state, '^\s+|\s+$', '', 'g') AS s,
             regexp_replace(zipCode, '^\s+|\s+$', '', 'g') AS z, regexp_replace(county, '^\s+|\s+$', '', 'g') AS k, n FROM raw),
u AS (SELECT CASE WHEN c = '' OR lower(c) = 'unknown' THEN NULL ELSE lower(c) END AS city,
             CASE WHEN s = '' OR lower(s) = 'unknown' THEN NULL ELSE lower(s) END AS state,
             substr(CASE WHEN z = '' OR lower(z) = 'unknown' THEN NULL ELSE z END, 1, 5) AS z5,
             CASE WHEN k = '' OR lower(k) = 'unknown' THEN NULL ELSE lower(k) END AS county, n FROM t)
"""

LOCATION_VARIANT_GROUPS_SQL = _NORMAL_LOCATION_SQL + r"""
SELECT city, state, CASE WHEN regexp_full_match(z5, '[0-9]{1,4}') THEN lpad(z5, 5, '0') ELSE z5 END AS zip5,
       county, count(*) AS variants, CAST(sum(n) AS BIGINT) AS records
FROM u GROUP BY ALL HAVING count(*) >= 2
"""

FACT_SALE_KEY_CONSISTENCY_SQL = r"""
SELECT f.id, f.sales_id, f.lastSaleDate AS fact_date, s.lastSaleDate AS dim_date,
       f.lastSalePrice AS fact_price, s.lastSalePrice AS dim_price
FROM warehouse_properties f JOIN warehouse_sales s ON f.sales_id = s.sales_id
WHERE f.lastSaleDate IS DISTINCT FROM s.lastSaleDate
   OR f.lastSalePrice IS DISTINCT FROM CAST(trunc(s.lastSalePrice) AS DECIMAL(38,6))
"""

FREQUENT_LOCATIONS_SQL = r"""
SELECT city, state, zipCode, county, count(*) / (SELECT count(*) FROM property_records) AS share
FROM property_records GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM property_records)
"""

SALE_PRICE_FIT_BY_STATE_SQL = r"""
SELECT state, count(*) AS n, regr_slope(lastSalePrice, squareFootage) AS slope,
       regr_intercept(lastSalePrice, squareFootage) AS intercept,
       CASE WHEN var_pop(lastSalePrice) = 0 THEN 1.0 ELSE regr_r2(lastSalePrice, squareFootage) END AS r2
FROM property_records
WHERE lastSalePrice > 0 AND squareFootage > 0 AND NOT isnan(lastSalePrice) AND NOT isnan(squareFootage)
GROUP BY state HAVING count(*) >= 2 AND var_pop(squareFootage) > 0
"""

LATE_ARRIVAL_REPORT_SQL = r"""
SELECT src_ord, id, fetched_at,
       (epoch_us(prev_max) - epoch_us(fetched_at)) / 1e6 AS lag_seconds
FROM (SELECT src_ord, id, fetched_at,
             max(fetched_at) OVER (ORDER BY src_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM property_records)
WHERE prev_max > fetched_at
"""

LOCATION_KEY_ATTACH_SQL = r"""
WITH w AS (SELECT city, state, zip_code, county, min(location_id) AS location_id
           FROM warehouse_locations GROUP BY ALL)
SELECT r.src_ord, r.id, w.location_id
FROM property_records r LEFT JOIN w
  ON r.city IS NOT DISTINCT FROM w.city AND r.state IS NOT DISTINCT FROM w.state
 AND r.zipCode IS NOT DISTINCT FROM w.zip_code AND coalesce(r.county, 'unknown') IS NOT DISTINCT FROM w.county
"""

PROPERTY_WIDE_VIEW_SQL = r"""
SELECT f.id, l.city, l.state, l.zip_code, l.county, s.lastSaleDate AS sale_date,
       s.lastSalePrice AS sale_price, ft.features, f.bedrooms, f.bathrooms, f.square_footage,
       f.lot_size, f.year_built, f.ownerOccupied
FROM warehouse_properties f
LEFT JOIN warehouse_locations l ON f.location_id = l.location_id
LEFT JOIN warehouse_sales s ON f.sales_id = s.sales_id
LEFT JOIN warehouse_features ft ON f.features_id = ft.features_id
"""

DIMENSION_NATURAL_KEY_DUPLICATES_SQL = r"""
SELECT 'warehouse_locations' AS table_name, to_json([city, state, zip_code, county])::VARCHAR AS natural_key,
       list_sort(list(location_id)) AS keys, CAST(count(*) AS INTEGER) AS n_keys
FROM warehouse_locations GROUP BY city, state, zip_code, county HAVING count(*) >= 2
UNION ALL
SELECT 'warehouse_sales', to_json([strftime(lastSaleDate, '%Y-%m-%d'), CAST(lastSalePrice AS VARCHAR)])::VARCHAR,
       list_sort(list(sales_id)), CAST(count(*) AS INTEGER)
FROM warehouse_sales GROUP BY lastSaleDate, lastSalePrice HAVING count(*) >= 2
"""


def property_signature(line1: Column, line2: Column, formatted: Column, zip_code: Column, state: Column) -> Column:
    """A property's normal address: street line, unit, ZIP5 and state, without punctuation or case.

    The street line is ``addressLine1``, or the first part of the formatted address;
    what follows a unit designator (apt, unit, suite, ste, #) there or in ``addressLine2``
    is the unit, so that "Apt 4A" and "#4a" agree and two flats of a building do not.
    NULL when no street line is known.
    """
    street = F.coalesce(line1, F.split(formatted, ",").getItem(0))
    street = F.lower(street)
    second = F.lower(F.when(F.lower(F.trim(line2)) != "unknown", line2))
    named = F.regexp_extract(F.concat_ws(" ", street, second), r"(?:\b(?:apt|unit|suite|ste)\b|#)[ .:#]*([a-z0-9-]+)", 1)
    unit = F.when(named != "", named).otherwise(F.regexp_replace(F.coalesce(second, F.lit("")), "[^a-z0-9-]", ""))
    street = F.regexp_replace(street, r"\s*(\bapt\b|\bunit\b|\bsuite\b|\bste\b|#).*$", "")
    street = F.regexp_replace(street, r"[^a-z0-9 ]", " ")
    street = F.trim(F.regexp_replace(street, r"\s+", " "))
    zip5 = F.substring(F.regexp_replace(F.coalesce(zip_code, F.lit("")), r"\s", ""), 1, 5)
    zip5 = F.when(zip5.rlike("^[0-9]{1,4}$"), F.lpad(zip5, 5, "0")).otherwise(zip5)
    return F.when(street != "", F.concat_ws("|", street, unit, zip5, F.lower(F.trim(F.coalesce(state, F.lit(""))))))


def near_duplicate_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that describe one property under several ids or spellings.

    Records are grouped by ``property_signature``; a group is reported when its
    records carry more than one id or more than one spelling of the address, city
    or legal description. One row per record of such a group: src_ord, id, the
    signature, group_id (smallest src_ord of the group), and the group's numbers of
    records, ids and spellings. Grouping is an aggregate, so a large group never
    expands into pairs.
    """
    records = read_records(spark, tables_dir)
    signed = records.select(
        "src_ord", "id", property_signature(F.col("addressLine1"), F.col("addressLine2"), F.col("formattedAddress"),
                                            F.col("zipCode"), F.col("state")).alias("signature"),
        F.to_json(F.array("formattedAddress", "addressLine2", "city", "legalDescription")).alias("_spelling"))
    signed = signed.filter(F.col("signature").isNotNull())
    groups = signed.groupBy("signature").agg(
        F.min("src_ord").alias("group_id"), F.count(F.lit(1)).alias("records"),
        F.countDistinct("id").alias("ids"), F.countDistinct("_spelling").alias("spellings"))
    flagged = groups.filter((F.col("ids") > 1) | (F.col("spellings") > 1))
    return signed.join(flagged, "signature").select(
        "src_ord", "id", "signature", "group_id", "records", "ids", "spellings")
