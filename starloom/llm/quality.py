"""Text quality by supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed into a table of
learned vectors. A text is the average of its vectors, and a softmax layer on top gives
the probability of good quality. Table and layer are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import NOT_SPACE, Block, mix, span_hashes, split_words, text_blocks

#: At most so many labelled texts are learned from, chosen by a hash of their id.
SAMPLE_TEXTS = 6_000
BUCKET_BITS = 17
DIMENSIONS = 8
NGRAM_BYTES = (3, 4, 5)
#: Passes over the sample, or more of them if it is small.
EPOCHS, LEAST_STEPS, RATE = 6, 20_000, 20.0
_SAME_WORD = np.uint64(0x5851F42D4C957F2D)


@dataclass
class QualityModel:
    """One vector per bucket, the softmax layer (a column for each label) and its biases."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the log-odds of label 1: the layer applied to its vector.

        The average and the layer are linear, so texts can be scored by these numbers alone.
        """
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def _features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, bounds of each text in them) for words, word pairs and n-grams of a block."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = split_words(block)
    hashes = span_hashes(block.data, words.starts, words.ends)
    pairs, pair_bounds = _word_pairs(hashes, words.bounds)
    found = [((hashes >> shift).astype(np.int64), words.bounds), ((pairs >> shift).astype(np.int64), pair_bounds)]
    inside = NOT_SPACE[block.data]
    letters = np.where(inside, block.data, 32).astype(np.uint64)
    for size in NGRAM_BYTES:  # an n-gram may begin or end with the space beside its word
        n = max(len(letters) - size + 1, 0)
        packed, whole = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
        for k in range(size):
            packed = (packed << np.uint64(8)) | letters[k:k + n]
            if 0 < k < size - 1:
                whole &= inside[k:k + n]
        at = np.flatnonzero(whole)
        keys = (packed[at] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(((keys >> shift).astype(np.int64), np.searchsorted(at, block.starts)))
    return found


def _word_pairs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words; a word that follows itself counts as one common pair."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    pairs[hashes[:-1] == hashes[1:]] = _SAME_WORD
    within = np.ones(len(pairs), dtype=bool)
    breaks = bounds[1:-1]
    within[breaks[(breaks > 0) & (breaks < len(hashes))] - 1] = False
    at = np.flatnonzero(within)
    return pairs[at], np.searchsorted(at, np.minimum(bounds, max(len(hashes) - 1, 0)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", trainable: Column | None = None, sample_texts: int = SAMPLE_TEXTS,
                seed: int = 1) -> QualityModel:
    """Learn from at most ``sample_texts`` labelled texts.

    ``labels`` has the id and a 0/1 label; rows for which ``trainable`` (a condition on
    the columns of ``labels``) is not true are never read, nor are NULL ids or labels.
    What reaches the driver is a count per text and bucket, bounded by the sample.
    Without labelled texts every text scores one half.
    """
    usable = labels.filter(trainable) if trainable is not None else labels
    chosen = (usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample_texts))
    # The chosen ids are at most ``sample_texts`` rows of two numbers.
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "id").select("id", "label", "text"))

    def count(batches):
        for batch in batches:
            buckets, counts = [], []
            for block in text_blocks(batch.column(2)):
                found = _features(block)
                for i in range(len(block.starts) - 1):
                    own, n = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in found]), return_counts=True)
                    buckets.append(own.astype(np.int32).tobytes())
                    counts.append(n.astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.string()), batch.column(1), pa.array(buckets, pa.binary()),
                 pa.array(counts, pa.binary())], ["id", "label", "buckets", "counts"])

    rows = sample.mapInArrow(count, "id string, label int, buckets binary, counts binary").toPandas()
    rows = rows.sort_values(["id", "label", "buckets"])
    texts = [(int(label), np.frombuffer(b, np.int32), np.frombuffer(c, np.float32))
             for label, b, c in zip(rows["label"], rows["buckets"], rows["counts"]) if len(b)]
    return _train(texts, seed)


def _train(texts: list[tuple[int, np.ndarray, np.ndarray]], seed: int) -> QualityModel:
    """Stochastic gradient descent on the log loss, one text at a time, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    epochs = max(EPOCHS, -(-LEAST_STEPS // max(len(texts), 1)))
    steps, done = epochs * len(texts), 0
    for _ in range(epochs if texts else 0):
        for i in rng.permutation(len(texts)):
            label, buckets, counts = texts[i]
            share = counts / counts.sum()
            text = share @ vectors[buckets]
            logits = text @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            rate = np.float32(RATE * (1 - done / steps))
            back = layer @ wrong
            layer -= 0.02 * rate * np.outer(text, wrong)
            bias -= 0.002 * rate * wrong
            vectors[buckets] -= rate * np.outer(share, back)
            done += 1
    return QualityModel(vectors, layer, bias)


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, quality) for every row, the probability of label 1.

    Empty and NULL texts have no features and get what the bias says.
    """
    shared = spark.sparkContext.broadcast((model.bucket_scores(), float(model.bias[1] - model.bias[0])))
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches):
        table, bias = shared.value
        for batch in batches:
            out = [np.zeros(0)]
            for block in text_blocks(batch.column(1)):
                total, number = np.zeros(len(block.starts) - 1), np.zeros(len(block.starts) - 1)
                for buckets, bounds in _features(block):
                    sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
                    total += np.diff(sums[bounds])
                    number += np.diff(bounds)
                out.append(1 / (1 + np.exp(-(total / np.maximum(number, 1) + bias))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out))], ["id", "quality"])

    return (docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(score, f"id {kind}, quality double")
            .withColumnRenamed("id", id_col))
