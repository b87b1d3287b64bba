"""Near-duplicate texts: weighted minimum hashing over TF-IDF shingles.

Each text becomes a weighted set of five-word shingles. Improved consistent weighted
sampling draws the same samples from two such sets as often as their weighted Jaccard
similarity says. Texts that agree on a whole band of samples are candidates, and every
candidate pair is verified by the exact weighted Jaccard similarity.

A band that many texts share never lists their pairs: each text is compared with the
smallest text of the band, and only where that leaves a band with texts of several
classes are the texts outside the first class compared with the others, in blocks.

Weights: a shingle counts as often as it occurs, times (3 + idf) / 4, where idf falls
from 1 for shingles in at most one of a thousand texts towards 0 for those in all. The
damping keeps a large group of copies, whose common shingles are frequent only because
there are so many copies, from falling apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import ALPHANUMERIC, LOWER, mix, shingles, span_hashes, split_words, text_blocks
from starloom.operators.graph import connected_components
from starloom.session import new_work_dir

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 20, 5
SIMILARITY = 0.8
#: Counters for document frequencies. A counter's chance load is a fixed share of the
#: number of texts (words per text / counters), whatever the size of the corpus.
COUNTERS = 1 << 20
_PART = 1 << 12
RARE = 1e-3
#: Rows of one side in a block of compared texts.
BLOCK_TEXTS = 512
_POOL = 1 << 15


class ConsistentSampler:
    """Improved consistent weighted sampling, with the random draws taken from a pool.

    ``samples`` of a weighted set are 32-bit values; two sets agree on each of them with
    a probability near their weighted Jaccard similarity.
    """

    _made: dict[tuple[int, int], ConsistentSampler] = {}

    def __init__(self, samples: int, seed: int):
        rng, shape = np.random.default_rng(seed), (samples, _POOL)
        self.r = rng.gamma(2.0, 1.0, shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)
        self.beta = rng.random(shape, dtype=np.float32)
        self.unit = self._log_a(self.r, self.log_c, self.beta, np.float32(0))

    @classmethod
    def get(cls, samples: int, seed: int) -> ConsistentSampler:
        """The sampler of this process, made once."""
        if (samples, seed) not in cls._made:
            cls._made[samples, seed] = cls(samples, seed)
        return cls._made[samples, seed]

    @staticmethod
    def _log_a(r, log_c, beta, t):
        return log_c - r * (t - beta + np.float32(1))

    def samples(self, ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """``ids``: sorted distinct 64-bit hashes, at least one; ``weights``: float32 over 0."""
        best = np.full(len(self.r), np.inf, dtype=np.float32)
        found = np.zeros(len(self.r), dtype=np.uint64)
        k, rows = np.arange(len(self.r)), (ids & np.uint64(_POOL - 1)).astype(np.int64)
        plain = weights == 1
        for unit, chosen in ((True, np.flatnonzero(plain)), (False, np.flatnonzero(~plain))):
            for at in range(0, len(chosen), 8192):
                part = chosen[at:at + 8192]
                if unit:
                    t, values = None, np.take(self.unit, rows[part], axis=1)
                else:
                    r, beta = np.take(self.r, rows[part], axis=1), np.take(self.beta, rows[part], axis=1)
                    t = np.floor(np.log(weights[part]) / r + beta)
                    values = self._log_a(r, np.take(self.log_c, rows[part], axis=1), beta, t)
                first = values.argmin(axis=1)
                low, own = values[k, first], ids[part[first]]
                level = np.zeros(len(k), dtype=np.int64) if t is None else t[k, first].astype(np.int64)
                take = (low < best) | ((low == best) & (own < found))
                best[take] = low[take]
                found[take] = own[take] ^ mix(level[take].astype(np.uint64))
        return (mix(found) >> np.uint64(32)).astype(np.uint32)


def _weighted_sets(column: pa.Array, idf: np.ndarray | None):
    """(row, ids, weights) of each text; without ``idf``, weights are counts."""
    for block in text_blocks(column):
        data = LOWER[block.data]
        words = split_words(block, ALPHANUMERIC)
        values, bounds = shingles(span_hashes(data, words.starts, words.ends), words.bounds, SHINGLE_WORDS)
        for i in range(len(bounds) - 1):
            ids, counts = np.unique(values[bounds[i]:bounds[i + 1]], return_counts=True)
            if idf is not None:
                counts = counts.astype(np.float32) * idf[_counter(ids)]
            yield block.first + i, ids, counts


def _counter(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(44)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The damped idf of each counter, over all rows of the single text column.

    Each task counts the texts per counter; the counts are added up by ranges of counters,
    so that what reaches the driver is one array of fixed size.
    """
    def count(batches):
        totals, rows = np.zeros(COUNTERS, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, ids, _ in _weighted_sets(batch.column(0), None):
                totals[np.unique(_counter(ids))] += 1
        if rows:
            parts = [totals[at:at + _PART].tobytes() for at in range(0, COUNTERS, _PART)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array([rows] * len(parts), pa.int64()),
                 pa.array(parts, pa.binary())], ["part", "texts", "counts"])

    def add(batches):
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for part, texts, counts in zip(*(c.to_pylist() for c in batch.columns)):
                old = sums.get(part, (0, 0))
                sums[part] = old[0] + texts, old[1] + np.frombuffer(counts, dtype=np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64()),
                 pa.array([c.tobytes() for _, c in sums.values()], pa.binary())], ["part", "texts", "counts"])

    schema = "part int, texts long, counts binary"
    parts = sorted(texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect())
    if not parts:
        return np.ones(COUNTERS, dtype=np.float32)
    total = parts[0].texts
    counts = np.concatenate([np.frombuffer(p.counts, dtype=np.int64) for p in parts])
    share = np.maximum(counts - counts.mean(), 0) / total
    idf = np.log1p(1 / np.maximum(share, RARE)) / np.log1p(1 / RARE)
    return ((3 + idf) / 4).astype(np.float32)


def _signatures(docs: DataFrame, weights: Broadcast, seed: int) -> DataFrame:
    """docs (id, text_key, text) with the samples of each text; texts without words get none."""
    def sign(batches):
        sampler = ConsistentSampler.get(BANDS * BAND_SAMPLES, seed)
        for batch in batches:
            out = [None] * len(batch)
            for row, ids, own in _weighted_sets(batch.column(2), weights.value):
                if len(ids):
                    out[row] = sampler.samples(ids, own).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                                             ["id", "text_key", "samples"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, text_key long, samples binary")


def _bands(texts: DataFrame) -> DataFrame:
    """(band, node): a row for each text and band of its samples."""
    width = 4 * BAND_SAMPLES
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("samples", 1 + b * width, width)) for b in range(BANDS)])
    return texts.filter("samples IS NOT NULL").select(F.explode(keys).alias("band"), F.col("text_key").alias("node"))


def _alike(a: tuple, b: tuple, similarity: float) -> bool:
    """Whether the weighted Jaccard similarity of two (ids, weights) is high enough."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][at_a], b[1][at_b]).sum(dtype=np.float64))
    union = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared
    return shared >= similarity * union - 1e-6


def _similar(pairs: DataFrame, texts: DataFrame, weights: Broadcast, similarity: float) -> DataFrame:
    """The pairs (a, b) of text keys whose weighted Jaccard similarity is high enough."""
    def verify(batches):
        for batch in batches:
            left = _weighted_sets(batch.column(2), weights.value)
            right = _weighted_sets(batch.column(3), weights.value)
            keep = []
            for (_, *a), (_, *b) in zip(left, right):
                keep.append(_alike(a, b, similarity))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(verify, "a long, b long"))


def _rest_links(spark: SparkSession, bands: DataFrame, groups: DataFrame, rows: DataFrame, texts: DataFrame,
                weights: Broadcast, similarity: float, work: str) -> DataFrame:
    """Links between texts of different classes that share a band, directly or through others.

    Every text of a band has been compared with the band's smallest one. Where that leaves
    several classes, the texts outside the smallest one's class (guests) meet all others
    (hosts) in blocks of bounded size. A block compares samples first, verifies the pairs
    that come near the threshold, skips those that are linked by then, and returns the links.
    """
    owned = (bands.join(groups, "node", "left")
             .select("band", "node", F.coalesce("group_id", "node").alias("owner")))
    mixed = (owned.groupBy("band").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n"),
                                       F.min("owner").alias("o1"), F.max("owner").alias("o2"))
             .filter("o1 != o2 AND n > 2").select("band", "low"))
    owned.join(mixed, "band").select("node", "low", "owner").distinct().write.parquet(f"{work}/mixed")
    left = spark.read.parquet(f"{work}/mixed")
    circles = connected_components(spark, left.select("node", "low"), work)
    members = (left.select("node", "owner").distinct().join(circles.withColumnRenamed("group_id", "circle"), "node", "left")
               .withColumn("circle", F.coalesce("circle", "node")))
    sizes = members.groupBy("circle").agg(F.min_by("owner", "node").alias("first_owner"), F.count(F.lit(1)).alias("n"))
    members.join(sizes, "circle").write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    guests_n = members.filter("owner != first_owner").groupBy("circle").agg(F.count(F.lit(1)).alias("guests"))
    wanted = members.select(F.col("node").alias("a"), F.col("node").alias("b"))
    members = (members.join(guests_n, "circle").join(texts.select(F.col("text_key").alias("node"), "samples"), "node")
               .join(_texts_of(rows, texts, wanted).withColumnRenamed("text_key", "node"), "node"))
    host_parts, guest_parts = F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("guests") / BLOCK_TEXTS)
    own_part = lambda parts: F.pmod(F.xxhash64("node"), parts)
    columns = ["circle", "node", "owner", "samples", "text"]
    hosts = members.select(*columns, F.lit(False).alias("guest"), own_part(host_parts).alias("i"),
                           F.explode(F.sequence(F.lit(0), guest_parts - 1)).alias("j"))
    guests = members.filter("owner != first_owner").select(
        *columns, F.lit(True).alias("guest"), F.explode(F.sequence(F.lit(0), host_parts - 1)).alias("i"),
        own_part(guest_parts).alias("j"))
    least = (similarity - 0.15) * BANDS * BAND_SAMPLES

    def compare(table: pa.Table) -> pa.Table:
        guest, node, owner = (table[c].to_numpy() for c in ("guest", "node", "owner"))
        samples = np.frombuffer(b"".join(table["samples"].to_pylist()), dtype=np.uint32).reshape(len(node), -1)
        sets = [(ids, own) for _, ids, own in _weighted_sets(table["text"].combine_chunks(), weights.value)]
        root = {int(o): int(o) for o in np.unique(owner)}

        def find(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        here, links = np.flatnonzero(~guest), []
        for g in np.flatnonzero(guest):
            alike = (samples[here] == samples[g]).sum(axis=1)
            near = np.flatnonzero(alike >= least)
            for h in here[near[np.argsort(-alike[near], kind="stable")]]:
                mine, other = find(int(owner[g])), find(int(owner[h]))
                if mine != other and _alike(sets[g], sets[h], similarity):
                    root[mine] = other
                    links.append((int(node[g]), int(node[h])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return hosts.unionByName(guests).groupBy("circle", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY, seed: int = 1) -> DataFrame:
    """One row per input row: its id, text_key, class_id, kept_key and class_texts.

    Two texts are linked if their weighted Jaccard similarity over lower-case five-word
    shingles is ``similarity`` or more, and a class holds all texts linked through any
    number of steps. ``class_id`` is the smallest id of the class, ``kept_key`` the
    ``text_key`` of that row's text and ``class_texts`` the number of different texts.

    Equal texts are always in one class, so all NULL and empty texts form one (a NULL
    counts as empty), and texts of the same few words are compared whole. A class whose
    ids are all NULL has a NULL ``class_id``. Texts are told apart by 64-bit hashes.
    """
    work = new_work_dir(spark, "near-dedup")
    read = lambda name: spark.read.parquet(f"{work}/{name}")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(rows.select("text")))
    _signatures(rows, weights, seed).write.parquet(f"{work}/signed")
    (read("signed").groupBy("text_key").agg(F.min("id").alias("id"), F.first("samples").alias("samples"))
     .write.parquet(f"{work}/texts"))
    texts = read("texts")

    bands = _bands(texts)
    lowest = bands.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = bands.join(lowest, "band").filter("node != b").select(F.col("node").alias("a"), "b").distinct()
    pairs.write.parquet(f"{work}/pairs")
    links = _similar(read("pairs"), _texts_of(rows, texts, read("pairs")), weights, similarity)
    links.write.parquet(f"{work}/links")
    groups = connected_components(spark, read("links"), work)

    _rest_links(spark, bands, groups, rows, texts, weights, similarity, work).write.parquet(f"{work}/more")
    if read("more").limit(1).count():
        groups = connected_components(spark, groups.unionByName(read("more").toDF("node", "group_id")), work)

    owned = texts.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "id", F.coalesce("group_id", "text_key").alias("group_id"))
    classes = owned.groupBy("group_id").agg(
        F.min("id").alias("class_id"), F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("low"),
        F.count(F.lit(1)).alias("class_texts"))
    of_text = owned.join(classes, "group_id").select(
        "text_key", "class_id", F.col("low.text_key").alias("kept_key"), "class_texts")
    return read("signed").select("id", "text_key").join(of_text, "text_key").select(
        F.col("id").alias(id_col), "text_key", "class_id", "kept_key", "class_texts")


def _texts_of(rows: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(text_key, text) of the texts in the pairs, each taken from one row that holds it."""
    wanted = (pairs.select(F.col("a").alias("text_key")).unionByName(pairs.select(F.col("b").alias("text_key")))
              .distinct().join(texts.select("text_key", "id"), "text_key"))
    found = rows.join(wanted.select("text_key", F.col("id").alias("_id")), "text_key").filter(F.col("id").eqNullSafe(F.col("_id")))
    return found.select("text_key", "text").dropDuplicates(["text_key"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """docs with one row of each class of near-duplicate texts: the one with the smallest id.

    Of repeated rows (same id and text) one stays. Columns are those of ``docs``.
    """
    classes = near_duplicate_classes(spark, docs, id_col, text_col, similarity)
    kept = classes.select(F.col("class_id").alias("_id"), F.col("kept_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"))
    return (rows.join(kept, (F.col("text_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")))
            .dropDuplicates(["text_key", "id"]).select("row.*"))
