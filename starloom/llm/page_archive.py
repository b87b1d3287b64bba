"""Web pages as WARC records, with equal pages stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.warc import register_warc

#: Shorter payloads are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 100


def archive_pages(spark: SparkSession, pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one record per page to the folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a
    response and the others are revisits that refer to it. A NULL payload is empty. Record
    ids are ``urn:page:`` and the page's id; pages without an id are all responses.
    """
    register_warc(spark)
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.filter((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull())
              .groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("digest", "first"))
    revisit = F.col("first").isNotNull() & F.col("id").isNotNull() & (F.col("id") != F.col("first"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    (rows.join(shared, "digest", "left")
     .select(urn("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
             F.when(revisit, urn("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
             F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def read_page_records(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of an archive of pages.

    The digest of a response is computed from the payload that was read.
    """
    register_warc(spark)
    page = lambda c: F.regexp_replace(c, "^urn:page:", "").try_cast(id_type)
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256))
        .otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "payload")
