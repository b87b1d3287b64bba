"""From raw documents to shuffled training shards, in five stages.

Each stage takes (spark, docs, sf_dir), works on all rows that the stage before it kept,
and is written as Parquet before the next one reads it. ``sf_dir`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, mixture, near_dedup, sharding, toxicity
from starloom.llm.jobs import TOXICITY_TRAINING
from starloom.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, stays under the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(spark, docs, toxicity.fit_toxicity(spark, docs, labels, trainable=TOXICITY_TRAINING()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicate texts."""
    return near_dedup.drop_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixture.apply_mixture(spark, docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in random order in equal shards, with their shard and slot.

    If the documents have columns of these names, the new ones are ``shuffled_shard`` and ``shuffled_slot``.
    """
    written = sharding.read_shards(spark, sharding.write_shards(spark, docs), docs)
    taken = [c.lower() for c in docs.columns]
    names = {c: f"shuffled_{c}" if c in taken else c for c in ("shard", "slot")}
    return written.select(*[f"row.`{c}`" for c in docs.columns], *[F.col(c).alias(name) for c, name in names.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's rows."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
