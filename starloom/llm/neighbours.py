"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is joined to its nearest neighbours, and that graph is cut
into parts of equal size with few edges between them. A small classifier then learns to
tell, from a vector alone, in which parts its neighbours lie. It places every vector in the
most probable part and sends each query to several, where exact scores rank the vectors.
How many parts a query visits is measured on the sample, for a wanted recall.

Within a part, vectors and queries meet in blocks of bounded size, however full it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir

SAMPLE_VECTORS = 8192
#: Vectors that a part holds on average, for at most 1024 parts.
PART_VECTORS = 4096
RECALL = 0.96
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 2048
NEIGHBOURS = 20


@dataclass
class PartitionModel:
    """A network of one hidden layer that gives each part a score, and how many parts to visit."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    visits: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(_unit(vectors) @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k others of largest inner product, for each vector."""
    out = np.empty((len(vectors), k), dtype=np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at:at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size with few edges between.

    Each half is found by letting every node take the mean side of its neighbours again and
    again, and cutting at the median.
    """
    part = np.zeros(len(graph), dtype=np.int64)
    while part.max() + 1 < parts:
        new = np.empty_like(part)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            inside = part[graph[own]] == p
            local = np.searchsorted(own, np.where(inside, graph[own], own[:1, None]))
            side = rng.standard_normal(len(own))
            for _ in range(30):
                mean = (side[local] * inside).sum(axis=1)
                back = np.bincount(local.ravel(), (side[:, None] * inside).ravel(), len(own))
                rank = np.argsort(np.argsort(mean + back + side, kind="stable"), kind="stable")
                side = (rank + 0.5) / len(own) * 2 - 1
            new[own] = 2 * p + (side > 0)
        part = new
    return part


def fit_partitions(sample: np.ndarray, parts: int, recall: float = RECALL, seed: int = 1) -> PartitionModel:
    """Learn the parts from a sample of vectors, and how many of them a query must visit."""
    rng = np.random.default_rng(seed)
    sample = sample.astype(np.float32)
    k = min(NEIGHBOURS, len(sample) - 1)
    parts = 1 << int(np.log2(max(min(parts, len(sample) // 8), 1)))
    width = sample.shape[1]
    if parts == 1 or k < 1:
        return PartitionModel(np.zeros((width, 1), np.float32), np.zeros(1, np.float32), np.zeros((1, 1), np.float32), np.zeros(1, np.float32))
    graph = _neighbour_graph(sample, k)
    part = balanced_parts(graph, parts, rng)
    wanted = np.zeros((len(sample), parts), dtype=np.float32)  # where a vector's neighbours and itself lie
    np.add.at(wanted, (np.arange(len(sample))[:, None], part[graph]), 1)
    wanted[np.arange(len(sample)), part] += 1
    wanted /= k + 1
    size = 2 * parts + 64
    model = PartitionModel(rng.normal(0, np.sqrt(2), (width, size)).astype(np.float32), np.zeros(size, np.float32),
                           rng.normal(0, 1 / np.sqrt(size), (size, parts)).astype(np.float32), np.zeros(parts, np.float32))
    inputs, epochs = _unit(sample), 30
    for epoch in range(epochs):
        rate = np.float32(0.5 * (1 - epoch / epochs))
        for own in np.array_split(rng.permutation(len(sample)), max(len(sample) // 64, 1)):
            x = inputs[own]
            h = np.maximum(x @ model.hidden + model.hidden_bias, 0)
            z = h @ model.out + model.out_bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            wrong = (p / p.sum(axis=1, keepdims=True) - wanted[own]) / len(own)
            back = (wrong @ model.out.T) * (h > 0)
            model.out -= rate * (h.T @ wrong)
            model.out_bias -= rate * wrong.sum(axis=0)
            model.hidden -= rate * (x.T @ back)
            model.hidden_bias -= rate * back.sum(axis=0)
    scores = model.scores(sample)
    place = np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.take_along_axis(place, scores.argmax(axis=1)[graph], axis=1)  # visits until each neighbour is met
    model.visits = int(np.searchsorted(np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size, recall)) + 1
    return model


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = NEIGHBOURS, recall: float = RECALL, seed: int = 1) -> DataFrame:
    """(query_id, rank, id, score): the k vectors of largest inner product found for each query.

    A query's own id is no candidate. Scores are exact, in double precision; equal ones go to
    the smaller id. Vectors that are NULL, zero, or hold a NULL or non-finite component take no
    part, nor do those of another length than most, and rows without an id. Ids should be
    unique; rows that repeat one are candidates each.
    """
    work = new_work_dir(spark, "neighbours")

    def valid(rows: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return (rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", bad)))

    lengths = valid(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    if lengths is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    total = lengths["count"]
    base, asked = (valid(rows).filter(F.size("vector") == lengths["n"]) for rows in (vectors, queries))
    sample = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toPandas()
    parts = min(max(total // PART_VECTORS, 1), 1024)
    model = spark.sparkContext.broadcast(fit_partitions(np.stack(sample["vector"]), int(parts), recall, seed))

    def place(visits):
        def run(batches):
            for batch in batches:
                if len(batch):
                    flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
                    scores = model.value.scores(flat.reshape(len(batch), -1).astype(np.float32))
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :visits].astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.tolist(), pa.list_(pa.int32()))],
                                                     ["id", "vector", "parts"])
        return run

    schema = f"id {kind}, vector array<double>, parts array<int>"
    (base.mapInArrow(place(1), schema).select("id", "vector", F.col("parts")[0].alias("part")).write.parquet(f"{work}/base"))
    (asked.mapInArrow(place(model.value.visits), schema).select("id", "vector", F.explode("parts").alias("part"))
     .write.parquet(f"{work}/asked"))
    placed, asked = spark.read.parquet(f"{work}/base"), spark.read.parquet(f"{work}/asked")
    blocks = (placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("v"))
              .join(asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("q")), "part"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    here = placed.join(blocks, "part").select("part", own("v").alias("i"), every("q").alias("j"), F.lit(False).alias("asks"), "id", "vector")
    there = asked.join(blocks, "part").select("part", every("v").alias("i"), own("q").alias("j"), F.lit(True).alias("asks"), "id", "vector")

    def rank(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.flatnonzero(~asks)
        order = order[np.argsort(ids[order], kind="stable")]
        near, near_ids, found = flat[order], ids[order], []
        for q in np.flatnonzero(asks):
            if not len(order):
                break
            rough = near @ flat[q]
            rough[near_ids == ids[q]] = -np.inf
            least = np.partition(rough, max(len(rough) - k, 0))[max(len(rough) - k, 0)]
            some = np.flatnonzero((rough >= least - 1e-9 * max(abs(least), 1) if np.isfinite(least) else True) & (rough > -np.inf))
            exact = (near[some] * flat[q]).sum(axis=1)  # the same for equal vectors, wherever they stand
            best = np.argsort(-exact, kind="stable")[:k]
            found.append((np.full(len(best), ids[q]), near_ids[some[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table({"query_id": columns[0], "id": columns[1], "score": columns[2]})

    found = here.unionByName(there).groupBy("part", "i", "j").applyInArrow(rank, f"query_id {kind}, id {kind}, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
