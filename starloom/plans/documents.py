"""One nested JSON document per property, for readers of documents instead of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.json import json_object, parse_json_or_null, repair_json, to_json_text, unwrap_json
from starloom.plans.history_jobs import sale_history, tax_history
from starloom.plans.jobs_common import read_records
from starloom.plans.property_model import NESTED_FIELDS, RECORD_FIELD_NAMES
from starloom.session import new_work_dir
from starloom.sources.versions import current_version, finish_version, new_version

PLAIN_FIELDS = [name for name in RECORD_FIELD_NAMES if name not in NESTED_FIELDS]


def current_records(records: DataFrame) -> DataFrame:
    """The record of each id that was fetched last; of equals, the one landed last."""
    last = records.groupBy("id").agg(F.max(F.struct("fetched_at", "src_ord")).alias("last"))
    return records.join(last.select(F.col("last.src_ord").alias("src_ord")), "src_ord", "left_semi")


def _entries(rows: DataFrame, order: str, members: dict[str, Column], name: str) -> DataFrame:
    """(id, name): the rows of each id as the text of a JSON array, in order."""
    entry = F.struct(F.col(order), json_object(members).alias("text"))
    return rows.groupBy("id").agg(F.array_sort(F.collect_list(entry)).alias("entries")).select(
        "id", F.concat(F.lit("["), F.array_join("entries.text", ","), F.lit("]")).alias(name))


def property_documents(records: DataFrame) -> DataFrame:
    """(id, document): the current record of each id with its nested values, sales and taxes.

    The text is canonical JSON. No member is left out; what is missing is ``null`` or an empty array.
    """
    current = current_records(records)
    sales = to_json_text(sale_history(records), ["price"]).withColumn("day", F.date_format("sale_date", "yyyy-MM-dd"))
    sales = _entries(to_json_text(sales, ["day"]), "sale_date", {"date": F.col("day"), "price": F.col("price")}, "sales")
    taxes = to_json_text(tax_history(current), ["assessed_value", "tax_total"])
    taxes = _entries(taxes, "tax_year", {"year": F.col("tax_year").cast("string"), "assessed": F.col("assessed_value"),
                                         "total": F.col("tax_total")}, "taxes")
    encoded = to_json_text(current.select(F.col("id").alias("_id"), *PLAIN_FIELDS, "features", "owner", "hoa"), PLAIN_FIELDS)
    nested = {"features": unwrap_json("features"), "owner": repair_json("owner"), "hoa": repair_json("hoa")}
    members = {**{name: F.col(name) for name in PLAIN_FIELDS}, **{name: F.col(name) for name in nested},
               **{name: F.coalesce(name, F.lit("[]")) for name in ("sales", "taxes")}}
    joined = encoded.withColumns(nested)
    for part in (sales, taxes):
        joined = joined.join(part.withColumnRenamed("id", "_id"), "_id", "left")
    return joined.select(F.col("_id").alias("id"), json_object(members).alias("document"))


def export_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Write the documents as JSON Lines in place of the earlier export at ``root``, and read them back."""
    version = new_version(spark, root)
    documents.select("document").write.text(f"{version}/documents")
    finish_version(spark, version)
    return read_documents(spark, root)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """(id, document) of the current export at ``root``."""
    lines = spark.read.text(f"{current_version(spark, root)}/documents").withColumnRenamed("value", "document")
    return lines.select(F.try_variant_get(parse_json_or_null("document"), "$.id", "string").alias("id"), "document")


def property_documents_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of all landed properties, read back from their files."""
    root = f"{new_work_dir(spark, 'documents')}/export"
    return export_documents(spark, property_documents(read_records(spark, tables_dir)), root)
