"""What happened to each property over time: its versions, sales and taxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.json import let, row_digest, strict_parse_json, text_kind, variant_kind
from starloom.plans.jobs_common import read_records
from starloom.plans.property_model import RECORD_FIELD_NAMES


def json_entries(text: Column) -> Column:
    """The entries of a JSON object, encoded once or twice, as map<string, variant>.

    Anything but an object gives NULL.
    """
    def decoded(v: Column) -> Column:
        inner = strict_parse_json(F.try_variant_get(v, "$", "string"))
        return F.when(text_kind(text) == "string", inner).otherwise(v)

    return F.try_variant_get(let(strict_parse_json(text), decoded), "$", "map<string,variant>")


def json_number(entry: Column, name: str) -> Column:
    """A member of an entry as double; NULL if it is absent or not a JSON number."""
    return let(F.try_variant_get(entry, f"$.{name}", "variant"), lambda v: F.when(
        variant_kind(v) == "number", F.try_variant_get(v, "$", "double")))


def version_history(records: DataFrame) -> DataFrame:
    """One row per version of each id, with the time in which it was current.

    A record opens a version if it differs from the id's record before it. The records of
    an id are compared within each hour, and the hours are then joined up by small rows of
    their own, so that an id with very many records is spread over many tasks.
    """
    content = [c for c in RECORD_FIELD_NAMES if c != "id"]
    rows = records.withColumn("_hour", F.date_trunc("hour", "fetched_at")).withColumn("_content", row_digest(content))
    piece, order = ["id", "_hour"], ["fetched_at", "src_ord"]
    inside, pieces = Window.partitionBy(piece).orderBy(order), Window.partitionBy("id").orderBy("_hour")

    last = (rows.groupBy(piece).agg(F.max_by("_content", F.struct(*order)).alias("_last"))
            .select(*piece, F.lag("_last").over(pieces).alias("_before")))
    opened = (rows.withColumn("_previous", F.lag("_content").over(inside)).join(last, piece)
              .filter(~F.col("_content").eqNullSafe(F.coalesce("_previous", "_before"))))
    sums = opened.groupBy(piece).agg(F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"))
    sums = sums.select(*piece, F.coalesce(F.sum("_n").over(pieces.rowsBetween(Window.unboundedPreceding, -1)),
                                          F.lit(0)).alias("_earlier"), F.lead("_first").over(pieces).alias("_next"))
    return opened.withColumns({
        "_number": F.row_number().over(inside), "_following": F.lead("fetched_at").over(inside)}).join(sums, piece).select(
        "id", (F.col("_earlier") + F.col("_number")).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.coalesce("_following", "_next").alias("valid_to"), "src_ord", *content)


def sale_history(records: DataFrame) -> DataFrame:
    """Every sale in the nested history of each id, with the price change since the one before.

    Where several records of an id tell of a sale on one day, the last landed one counts.
    """
    entries = records.select("id", "src_ord", F.explode(json_entries(F.col("history"))).alias("day", "entry"))
    sales = entries.filter(F.try_variant_get("entry", "$.event", "string") == "Sale").select(
        "id", "src_ord", json_number(F.col("entry"), "price").alias("price"),
        F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day").try_cast("date")).alias("sale_date"))
    daily = (sales.filter("sale_date IS NOT NULL AND price > 0").groupBy("id", "sale_date")
             .agg(F.max_by("price", "src_ord").alias("price")))
    before = Window.partitionBy("id").orderBy("sale_date")
    return daily.withColumns({"previous_date": F.lag("sale_date").over(before),
                              "previous_price": F.lag("price").over(before)}).withColumn(
        "price_change", F.col("price") / F.col("previous_price") - 1)


def tax_history(records: DataFrame) -> DataFrame:
    """One row per record and year with its assessed values and taxes."""
    maps = records.select("src_ord", "id", json_entries(F.col("taxAssessments")).alias("assessed"),
                          json_entries(F.col("propertyTaxes")).alias("taxes"))
    keys = [F.coalesce(F.map_keys(c), F.array().cast("array<string>")) for c in ("assessed", "taxes")]
    years = maps.withColumn("year", F.explode(F.array_union(*keys))).filter(F.col("year").rlike(r"^[0-9]{4}\z"))
    of_year = {c: F.try_element_at(F.col(c), F.col("year")) for c in ("assessed", "taxes")}
    return years.select(
        "src_ord", "id", F.col("year").cast("int").alias("tax_year"),
        json_number(of_year["assessed"], "value").alias("assessed_value"),
        json_number(of_year["assessed"], "land").alias("land_value"),
        json_number(of_year["assessed"], "improvements").alias("improvement_value"),
        json_number(of_year["taxes"], "total").alias("tax_total"))


def property_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all landed properties."""
    return version_history(read_records(spark, tables_dir))


def property_sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales of all landed properties."""
    return sale_history(read_records(spark, tables_dir))


def property_tax_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed values and taxes of all landed records by year."""
    return tax_history(read_records(spark, tables_dir))
