"""The operators applied to a folder of corpus tables.

Every job takes (spark, tables_dir) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    decontamination, language_model, mixture, near_dedup, neighbours, page_archive, quality, ranked_search, repeated_passages, sharding,
    token_store, toxicity)
from starloom.session import new_work_dir


def _held_out(parts: int, part: int) -> Column:
    """True for the documents that no model learns from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def TOXICITY_TRAINING() -> Column:
    return ~_held_out(4, 2)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and number of edits."""
    return decontamination.find_benchmark_passages(
        spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicate texts that it belongs to."""
    return near_dedup.near_duplicate_classes(spark, _table(spark, tables_dir, "documents")).select(
        "doc_id", "class_id", "class_texts")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mixture of sources takes from it."""
    mixed = mixture.mix_sources(spark, _table(spark, tables_dir, "documents"))
    return mixed.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard and its slot there, read back from the written shards."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    written = sharding.read_shards(spark, sharding.write_shards(spark, docs), docs)
    text = F.encode(F.coalesce("row.text", F.lit("")), "UTF-8")
    return written.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of the documents not held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(spark, docs, labels, trainable=TOXICITY_TRAINING())
    return toxicity.score_toxicity(spark, docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of the documents not held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels, trainable=~_held_out(5, 0))
    return quality.score_quality(spark, docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record, after writing all of them to archives and reading these back."""
    path = f"{new_work_dir(spark, 'page-archive')}/warc"
    page_archive.archive_pages(spark, _table(spark, tables_dir, "pages"), path)
    return page_archive.read_page_records(spark, path).drop("payload")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files, read back from them.

    The folder of tokenizer files is by default the one that TOKENIZER_DIR names.
    """
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    files = token_store.write_token_store(spark, _table(spark, tables_dir, "documents"), tokenizer)
    checksum = lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4"))}
    return token_store.read_documents(files, checksum, "ids_crc32 long").withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(spark, vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, by a model of the documents that are not held out."""
    return language_model.score_texts(spark, _table(spark, tables_dir, "documents"), _held_out(7, 2))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what earlier documents already have of it, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def best_documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, with their scores."""
    return ranked_search.search(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


BEST_DOCUMENTS_PER_ITEM_SQL = r"""
WITH terms AS (
    SELECT id, is_query, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id AS id, false AS is_query, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_query GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM postings, totals GROUP BY term),
scores AS (
    SELECT q.id AS item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::BIGINT AS score
    FROM terms q JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), totals
    WHERE is_query GROUP BY ALL)
SELECT item_id, (row_number() OVER best)::INTEGER AS rank, doc_id, score FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id) QUALIFY row_number() OVER best <= 10
"""
