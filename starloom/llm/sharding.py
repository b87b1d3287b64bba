"""Random shards of a corpus by a two-pass external shuffle.

The first pass scatters the rows by a seeded hash into buckets that fit in memory. The
second one shuffles each bucket by Fisher and Yates (Spark's ``shuffle``) and puts the
buckets behind each other, which makes one uniform random order of all rows. The shards
are equal slices of that order, so their row counts differ by one at most. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir

SHARDS = 16
#: Text bytes that a bucket holds on average.
BUCKET_BYTES = 16 << 20


def write_shards(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = 1, path: str | None = None) -> str:
    """Write docs as Parquet in folders ``shard=0`` and so on; returns the folder.

    Columns are ``row`` (all columns of docs), ``slot`` (the place in the shard, from 0
    without gaps) and ``shard``. ``path`` must not exist yet; without it a new folder is
    made in the session's shared one. NULL ids and texts are scattered like all others;
    rows that repeat both share a bucket.
    """
    path = path or f"{new_work_dir(spark, 'shards')}/data"
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(math.ceil(total / bucket_bytes), 1)
    bucket = F.pmod(key, F.lit(buckets))
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                            F.sum("n").over(Window.partitionBy()).alias("total"))

    scattered = docs.select(bucket.alias("bucket"), F.struct(key.alias("key"), F.struct("*").alias("row")).alias("record"))
    shuffled = (scattered.repartition(buckets, "bucket").groupBy("bucket")
                .agg(F.array_sort(F.collect_list("record"), lambda a, b: F.when(a["key"] < b["key"], -1)
                                  .when(a["key"] > b["key"], 1).otherwise(0)).alias("records"))
                .select("bucket", F.shuffle("records", seed).alias("records")))
    place = F.col("first") + F.col("pos")
    shard = F.floor(place * shards / F.col("total"))
    (shuffled.join(offsets, "bucket").select("first", "total", F.posexplode("records").alias("pos", "record"))
     .select("record.row", place.alias("place"), "total", F.expr(f"(first + pos) * {int(shards)} div total").cast("int").alias("shard"))
     .select("row", (F.col("place") - F.expr(f"(shard * total + {int(shards) - 1}) div {int(shards)}")).alias("slot"), "shard")
     .write.partitionBy("shard").parquet(path))
    return path


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The rows that ``write_shards`` wrote for docs: row, slot and shard."""
    schema = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema
    return spark.read.schema(schema).parquet(path)
