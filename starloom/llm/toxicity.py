"""Toxic passages: maximum-scoring segments over token log-odds.

Every word scores the log-odds of standing in a toxic text, estimated with a Dirichlet
prior and pulled towards zero by three standard errors; every other word costs a little.
A linear-time scan then finds all maximal segments of a text, each a passage that no
longer or shorter stretch outscores. How high the best segments of a harmless text of the
same length would score follows an extreme-value law, so segments of short and long texts
become comparable, and their summed evidence is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import ALPHANUMERIC, LOWER, shingles, span_hashes, split_words, text_blocks
from starloom.session import new_work_dir

#: At most so many labelled texts are learned from, chosen by a hash of their id.
SAMPLE_TEXTS = 20_000
PRIOR = 0.5
STANDARD_ERRORS = 3.0
OTHER_WORD = -0.1
SIGNIFICANT = 0.05
MAX_EVIDENCE = 50.0


@dataclass
class ToxicityModel:
    """Sorted word hashes with their scores, the extreme-value law and the calibration."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    offset: float
    slope: float
    intercept: float

    def __post_init__(self):
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.words >> np.uint64(48)).astype(np.int64)] = True

    def word_scores(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each word, as float64."""
        out = np.full(len(hashes), OTHER_WORD)
        if len(self.words):
            look = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.words, hashes[look]), len(self.words) - 1)
            known = self.words[at] == hashes[look]
            out[look[known]] = self.scores[at[known]]
        return out

    def significance(self, segment_score: float, n_words: int) -> float:
        """The chance that a harmless text of this length has a segment scoring as high."""
        return -np.expm1(-n_words * np.exp(self.offset - self.decay * segment_score))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * evidence))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, score) of all maximal scoring segments, in order.

    One pass over the positive scores keeps a stack of candidates with the cumulative
    score before and after each, and merges a candidate with earlier ones when their
    union scores more than either.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, before, after, previous lower candidate
    for i in np.flatnonzero(scores > 0):
        start, end, before, after = int(i), int(i) + 1, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= after:
                stack.append((start, end, before, after, j))
                break
            start, before = stack[j][0], stack[j][2]
            del stack[j:]
    return [(start, end, after - before) for start, end, before, after, _ in stack]


def _texts(column: pa.Array):
    """(row, word hashes) of every text."""
    for block in text_blocks(column):
        words = split_words(block, ALPHANUMERIC)
        hashes = span_hashes(LOWER[block.data], words.starts, words.ends)
        for i in range(len(words.bounds) - 1):
            yield block.first + i, hashes[words.bounds[i]:words.bounds[i + 1]]


def _with_copy_key(batches):
    """Add the smallest hash of five words of each text, which near copies mostly share.

    Words are counted over one text for each key, or a text copied many times would make all
    its words look toxic.
    """
    for batch in batches:
        keys = np.zeros(len(batch), dtype=np.uint64)
        for block in text_blocks(batch.column(1)):
            words = split_words(block, ALPHANUMERIC)
            runs, bounds = shingles(span_hashes(LOWER[block.data], words.starts, words.ends), words.bounds, 5)
            for i in np.flatnonzero(np.diff(bounds)):
                keys[block.first + i] = runs[bounds[i]:bounds[i + 1]].min()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["label", "text", "copy_key"])


def _passages(model: ToxicityModel, hashes: np.ndarray) -> tuple[float, list[dict]]:
    """The summed evidence and the significant passages of one text."""
    scores, evidence, found = model.word_scores(hashes), 0.0, []
    for start, end, score in maximal_segments(scores):
        chance = model.significance(score, len(hashes))
        if chance <= SIGNIFICANT:
            evidence += min(-np.log(max(chance, 1e-300)), MAX_EVIDENCE)
            found.append({"first_word": start, "last_word": end - 1, "score": score, "chance": float(chance)})
    return min(evidence, MAX_EVIDENCE), found


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", trainable: Column | None = None,
                 sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn word scores and the calibration from labelled texts.

    ``labels`` has the id and a 0/1 label; rows for which ``trainable`` (a condition on
    the columns of ``labels``) is not true are never read. Rows with a NULL id or label
    teach nothing. Without texts of both labels every text gets the share of label 1.
    """
    usable = labels.filter(trainable) if trainable is not None else labels
    chosen = (usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample_texts))
    path = f"{new_work_dir(spark, 'toxicity')}/sample"
    # The chosen ids are at most ``sample_texts`` rows of two numbers.
    (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
     .join(F.broadcast(chosen), "id").select("label", "text")
     .mapInArrow(_with_copy_key, "label int, text string, copy_key long").write.parquet(path))
    sample = spark.read.parquet(path)

    def count(batches):
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            seen = [[], []]
            for row, hashes in _texts(batch.column(1)):
                seen[label[row]].append(np.unique(hashes))
            for k in (0, 1):
                if seen[k]:
                    words, n = np.unique(np.concatenate(seen[k]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words.view(np.int64)), pa.array(n * (1 - k)), pa.array(n * k)],
                        ["word", "clean", "toxic"])

    counts = (sample.dropDuplicates(["label", "copy_key"]).mapInArrow(count, "word long, clean long, toxic long").groupBy("word")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    totals = sample.groupBy("label").count().toPandas().set_index("label")["count"]
    n_clean, n_toxic = int(totals.get(0, 0)), int(totals.get(1, 0))
    if not n_clean or not n_toxic:
        share = (n_toxic + PRIOR) / (n_clean + n_toxic + 2 * PRIOR)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 0.0, 0.0, float(np.log(share / (1 - share))))
    odds = (F.log((F.col("toxic") + PRIOR) / (n_toxic + 2 * PRIOR))
            - F.log((F.col("clean") + PRIOR) / (n_clean + 2 * PRIOR)))
    error = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("clean") + PRIOR))
    sure = F.signum(odds) * F.greatest(F.abs(odds) - STANDARD_ERRORS * error, F.lit(0.0))
    table = counts.select("word", "clean", sure.alias("score")).filter("score != 0").toPandas()
    words = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    scores = np.where(table["score"] > 0, table["score"], table["score"] + OTHER_WORD).astype(float)
    decay, offset = _extreme_value_law(scores, table["clean"].to_numpy(float), n_clean)
    model = ToxicityModel(words[order], scores[order], decay, offset, 0.0, 0.0)

    def weigh(batches):
        for batch in batches:
            found = [_passages(model, hashes)[0] for _, hashes in _texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["label", "evidence"])

    seen = sample.mapInArrow(weigh, "label int, evidence double").toPandas()
    model.slope, model.intercept = _fit_logistic(seen["evidence"].to_numpy(), seen["label"].to_numpy(float))
    return model


def _extreme_value_law(scores: np.ndarray, clean: np.ndarray, n_clean: int) -> tuple[float, float]:
    """Decay and log offset of the law that the best segment of a harmless text follows.

    The decay solves sum(share * exp(decay * score)) = 1 over the words of harmless texts;
    words that only toxic texts hold count as half a harmless text each.
    """
    up = scores > 0
    share = (clean[up] + PRIOR) / max(n_clean, 1) / 100  # of words: a text has some hundred different ones
    if not up.any():
        return 1.0, 0.0
    low, high = 0.0, 50.0 / scores.max()
    for _ in range(60):
        middle = (low + high) / 2
        total = float(np.sum(share * np.exp(middle * scores[up])) + (1 - share.sum()) * np.exp(middle * OTHER_WORD))
        low, high = (middle, high) if total < 1 else (low, middle)
    return max(low, 1e-3), float(np.log(max(share.sum(), 1e-12)))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and intercept by Newton's method with a weak prior on the slope."""
    scale = max(float(x.max()), 1.0)
    z, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(z @ w)))
        gradient = z.T @ (p - y) + np.array([0.1 * w[0], 0.0])
        hessian = (z * (p * (1 - p))[:, None]).T @ z + np.diag([0.1, 1e-6])
        step = np.clip(np.linalg.solve(hessian, gradient), -3, 3)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]) / scale, 0.0), float(w[1])


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, toxicity, passages) for every row: a probability and the significant passages.

    Passages count words from 0; ``chance`` is that of a harmless text of the same length
    holding one as strong. Empty and NULL texts have no passage and the lowest probability.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()),
                         ("chance", pa.float64())])

    def score(batches):
        for batch in batches:
            found = [_passages(shared.value, hashes) for _, hashes in _texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shared.value.probability(e) for e, _ in found], pa.float64()),
                 pa.array([p for _, p in found], pa.list_(passage))], ["id", "toxicity", "passages"])

    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        score, f"id {kind}, toxicity double, passages array<struct<first_word:int,last_word:int,score:double,chance:double>>"
    ).withColumnRenamed("id", id_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = 0.3) -> DataFrame:
    """docs without the rows whose toxicity reaches the threshold, in one pass over them."""
    shared = spark.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            rated = [shared.value.probability(_passages(shared.value, h)[0]) for _, h in _texts(batch.column(at))]
            yield batch.filter(pa.array([p < threshold for p in rated], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
