"""Ranked lexical search: the best documents for each of many queries, by NRA.

The corpus is read once. Every batch of documents becomes a shard with one posting list
for each query term, and the counts of all shards give the weight of each term. In a shard
a query then reads the lists of its terms side by side, highest impact first, and never
looks a document up. What it has read of a document is the lower bound of its score; the
next impact of each list that has not shown it yet gives the upper bound. It reads on until
every document that can still reach the best ones, ties included, has its final score. The
best of each shard are then ranked together.

Scores are BM25 in whole numbers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.text import ALPHANUMERIC, LOWER, span_hashes, split_words, text_blocks
from starloom.session import new_work_dir

#: Text bytes of the queries that are answered in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Postings that a query first reads of each list; every later read is four times as long.
FIRST_READ = 256
_HEAD = -1


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, term hashes, bounds) of blocks of texts."""
    for block in text_blocks(column):
        words = split_words(block, ALPHANUMERIC)
        yield block.first, span_hashes(LOWER[block.data], words.starts, words.ends), words.bounds


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """The (id, text) rows of the queries, in lists of bounded size."""
    block, size = [], 0
    for row in queries.toLocalIterator(prefetchPartitions=True):
        if block and size + len(row[1]) > QUERY_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[1])
    if block:
        yield block


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Posting lists of docs (id, text) for the sorted term hashes of the vocabulary.

    A row holds the places in the shard of the documents with a term and its count in each.
    The row with term -1 holds the ids of all documents of the shard and their lengths.
    """
    def index(batches):
        for number, batch in enumerate(batches):
            lengths, keys, counts = np.zeros(len(batch), np.int64), [], []
            for first, hashes, bounds in _terms(batch.column(1)):
                own = np.diff(bounds)
                lengths[first:first + len(own)] = own
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                found = vocabulary[at] == hashes
                place = np.repeat(np.arange(first, first + len(own)), own)
                key, n = np.unique(at[found] * len(batch) + place[found], return_counts=True)
                keys.append(key)
                counts.append(n)
            if not len(batch):
                continue
            keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int32)
            order = np.argsort(keys, kind="stable")
            (terms, places), counts = np.divmod(keys[order], len(batch)), counts[order]
            cuts = np.append(np.flatnonzero(np.diff(terms, prepend=-1)), len(terms))
            lists = [(int(terms[a]), int(b - a), 0, places[a:b].astype(np.int32).tobytes(), counts[a:b].tobytes(), None)
                     for a, b in zip(cuts[:-1], cuts[1:])]
            lists.append((_HEAD, int((lengths > 0).sum()), int(lengths.sum()), None, lengths.tobytes(), batch.column(0).to_pylist()))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(batch.schema.field(0).type)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(lists), pa.int32()), *[pa.array(c, t) for c, t in zip(zip(*lists), types)]],
                ["batch", "term", "docs", "words", "places", "counts", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(index, "batch int, term int, docs long, words long, places binary, counts binary, "
                                  f"ids array<{kind}>").withColumn("task", F.spark_partition_id())


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, top: int,
                   first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of the ``top`` documents, read from lists of (places, impacts).

    Impacts fall along each list. Equal scores rank by ``order``, which has a number for each
    document of the shard. Documents without any impact are left out.
    """
    low, seen = np.zeros(len(order)), np.zeros((len(lists), len(order)))
    at, more = 0, first_read
    while True:
        heads = np.zeros(len(lists))
        for i, (places, impacts) in enumerate(lists):
            part = slice(at, at + more)
            low[places[part]] += impacts[part]
            seen[i, places[part]] = 1
            heads[i] = impacts[at + more] if at + more < len(impacts) else 0
        at, more = at + more, more * 4
        least = np.partition(low, -top)[-top] if len(low) > top else 0
        high = low + (heads.sum() - heads @ seen)
        if not ((high > low) & (high >= least)).any():
            break
    found = np.flatnonzero((low >= least) & (low > 0))
    found = found[np.lexsort((order[found], -low[found]))][:top]
    return found, low[found].astype(np.int64)


def _rank(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
          with_terms: int, all_terms: int, top: int) -> DataFrame:
    """(query, id, score) of the best documents of each shard; queries are (terms, repeats)."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def rank(shard: pa.Table) -> pa.Table:
        queries, weights = shared.value
        rows = {r["term"]: r for r in shard.select(["term", "places", "counts"]).to_pylist()}
        ids = shard.filter(pc.equal(shard["term"], _HEAD))["ids"].combine_chunks().flatten()
        norms = 25 + 75 * np.frombuffer(rows.pop(_HEAD)["counts"], np.int64) * with_terms // max(all_terms, 1)
        order = np.empty(len(ids), np.int64)
        order[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        lists = {}
        for term, row in rows.items():
            places, tf = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
            impacts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norms[places]))
            falling = np.argsort(-impacts, kind="stable")
            lists[term] = places[falling], impacts[falling].astype(float)
        out = []
        for number, (terms, repeats) in enumerate(queries):
            own = [(lists[t][0], lists[t][1] * n) for t, n in zip(terms.tolist(), repeats.tolist()) if t in lists]
            if own:
                places, scores = best_documents(own, order, top)
                out.append((np.full(len(places), number), places, scores))
        number, places, scores = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"query": number, "id": ids.take(pa.array(places)), "score": scores})

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return index.groupBy("task", "batch").applyInArrow(rank, f"query long, id {kind}, score long")


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents for each row of ``queries``: query id, rank (from 1), document id, score.

    Terms are runs of ASCII letters, digits and all other characters outside ASCII, with A-Z
    in lower case. Only documents that share a term with the query, and score above 0, are
    listed; equal scores rank by id, NULL last. A query that repeats a term counts it as often.
    NULL and empty texts have no terms. Each row of docs is a document and each row of
    queries a query of its own, also where ids repeat. Texts are read whole, whatever their length.
    """
    work = new_work_dir(spark, "ranked-search")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = queries.select(F.col(query_id).alias("id"), F.coalesce(query_text, F.lit("")).alias("text"))
    id_kind, query_kind = (x.schema["id"].dataType.simpleString() for x in (rows, names))
    found = spark.createDataFrame([], f"`{query_id}` {query_kind}, rank int, `{id_col}` {id_kind}, score long")
    for number, block in enumerate(_query_blocks(names)):
        terms = [(h[a:b]) for _, h, bounds in _terms(pa.array([text for _, text in block], pa.large_string()))
                 for a, b in zip(bounds[:-1], bounds[1:])]
        vocabulary = np.unique(np.concatenate(terms))
        if not len(vocabulary):
            continue
        _index(rows, vocabulary).write.parquet(f"{work}/index-{number}")
        index = spark.read.parquet(f"{work}/index-{number}")
        totals = {t: (int(n), int(words)) for t, n, words in
                  index.groupBy("term").agg(F.sum("docs"), F.sum("words")).collect()}
        with_terms, all_terms = totals.pop(_HEAD, (0, 0))
        weights = np.zeros(len(vocabulary), np.int64)
        for term, (n, _) in totals.items():
            weights[term] = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1)))
        asked = [np.unique(np.searchsorted(vocabulary, own), return_counts=True) for own in terms]
        best = _rank(index, asked, weights, with_terms, all_terms, top)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        ids = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query long, item {query_kind}")
        found = found.unionByName(best.withColumn("rank", place).filter(F.col("rank") <= top).join(F.broadcast(ids), "query").select(
            F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score"))
    return found
