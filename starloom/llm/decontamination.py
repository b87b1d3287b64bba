"""Benchmark passages in a corpus, found by the q-gram lemma.

Texts and benchmark items are compared by their letters and digits alone, in lower case.
If an item of m characters occurs with at most e edits, then at least m + 1 - q (e + 1) of
its q-grams occur unchanged, on diagonals (place in the text minus place in the item) at
most e apart. So the shared q-grams are counted in overlapping bands of diagonals, bands
with too few are left, and the rest are verified by an alignment within the band.

One edit in ten characters is allowed, but never so many that no q-gram is sure to be
shared. So an item of up to 22 characters must occur unchanged, one of up to 30 with one edit
at most, and only from about 70 characters on does the full share hold.

Items are searched in blocks of bounded size, each sent to all tasks; documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.text import ALPHANUMERIC, LOWER, text_blocks

Q = 8
#: Edits allowed per hundred characters of an item.
EDIT_PERCENT = 10
#: Most bytes of benchmark text that one block of items holds.
ITEM_BLOCK_BYTES = 4 << 20
_FILTER_BITS = 20
_COST = 1 << 32  # alignment values hold the edits above, and the place where the match starts below


def _grams(letters: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as one number."""
    runs = letters.astype(np.uint64)
    for width in (1, 2, 4):
        runs = (runs[:-width] << np.uint64(8 * width)) | runs[width:] if len(runs) > width else runs[:0]
    return runs


def _filter_slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class ItemIndex:
    """The q-grams of a block of benchmark items, and how many an occurrence must share.

    Items of fewer than eight letters and digits cannot be told from chance and match nothing.
    """

    def __init__(self, ids: list, texts: list[str | None], edit_percent: int = EDIT_PERCENT):
        self.ids, self.letters, grams = ids, [], []
        for text in texts:
            raw = LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
            self.letters.append(raw[ALPHANUMERIC[raw]])
            grams.append(_grams(self.letters[-1]))
        size = np.array([len(x) for x in self.letters], dtype=np.int64)
        self.size = size
        self.edits = np.maximum(np.minimum(size * edit_percent // 100, (size + 1 - Q) // Q - 1), 0)
        self.needed = np.maximum(size + 1 - Q * (self.edits + 1), 1)
        item = np.repeat(np.arange(len(size)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[_filter_slot(self.grams)] = True

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, edits, start, end): the best occurrence of each item in each text.

        ``start`` and ``end`` are character offsets in the text as it stands.
        """
        if not len(self.grams):
            return
        for block in text_blocks(column):
            data = LOWER[block.data]
            at = np.flatnonzero(ALPHANUMERIC[data])
            letters, bounds = data[at], np.searchsorted(at, block.starts)
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for text, item, low, high in self._regions(letters, bounds):
                found = self._align(letters[bounds[text]:bounds[text + 1]], item, low - bounds[text], high - bounds[text])
                if found is not None and found < best.get((text, item), (len(data),)):
                    best[text, item] = found
            for (text, item), (edits, start, end) in sorted(best.items()):
                own = block.data[block.starts[text]:]
                places = at[[bounds[text] + start, bounds[text] + end - 1]] - block.starts[text]
                begin, last = (int(np.count_nonzero((own[:p + 1] & 0xC0) != 0x80)) - 1 for p in places)
                yield block.first + text, item, int(edits), begin, last + 1

    def _regions(self, letters: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, lowest and highest diagonal) of the bands that share enough q-grams."""
        grams = _grams(letters)
        hits = np.flatnonzero(self.maybe[_filter_slot(grams)])
        slot = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[slot] == grams[hits]
        hits, slot = hits[real], slot[real]
        # A match needs so many hits within the length of the longest item.
        near = np.searchsorted(hits, hits + int((self.size + self.edits).max())) - np.arange(len(hits))
        opens = near >= self.needed.min()
        cover = np.zeros(len(hits) + 1, dtype=np.int64)
        np.add.at(cover, np.flatnonzero(opens), 1)
        np.add.at(cover, np.flatnonzero(opens) + near[opens], -1)
        dense = np.cumsum(cover[:-1]) > 0
        hits, slot = hits[dense], slot[dense]
        if not len(hits):
            return
        n = self.first[slot + 1] - self.first[slot]
        places = np.repeat(self.first[slot] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        item, start = self.item[places], np.repeat(hits, n)
        text = np.searchsorted(bounds, start, "right") - 1
        diagonal = start - self.place[places] + int(self.size.max())
        width = self.edits[item] + 1
        band = diagonal // width
        whole = start + Q <= bounds[text + 1]
        span = int(len(letters) + 2 * self.size.max()) + 2
        key = ((text * len(self.size) + item) * span + band)[whole]
        keys, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # bands overlap by half
        owner, band = keys // span, keys % span
        text, item = owner // len(self.size), owner % len(self.size)
        for k in np.flatnonzero(shared >= self.needed[item]):
            width = int(self.edits[item[k]]) + 1
            low = int(band[k]) * width - int(self.size.max())
            yield int(text[k]), int(item[k]), low, low + 2 * width - 1

    def _align(self, letters: np.ndarray, item: int, low: int, high: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the item's best alignment that starts on these diagonals."""
        own, most = self.letters[item], int(self.edits[item])
        exact = letters[max(low, 0):high + len(own)].tobytes().find(own.tobytes())
        if exact >= 0:
            return 0, max(low, 0) + exact, max(low, 0) + exact + len(own)
        low, high = low - most, high + most
        offset, rising = np.arange(high - low + 1), np.arange(high - low + 1) * _COST
        padded = np.concatenate([np.zeros(max(-low, 0) + 1, np.uint8), letters,
                                 np.zeros(max(high + len(own) - len(letters), 0) + 1, np.uint8)])
        shift = max(-low, 0) + 1
        values = np.where((offset + low >= 0) & (offset + low <= len(letters)), offset, len(own) * _COST)
        for i, letter in enumerate(own):
            text = padded[i + low + shift:i + low + shift + len(offset)]
            new = values + np.where(text == letter, 0, _COST)
            new[:-1] = np.minimum(new[:-1], values[1:] + _COST)
            values = np.minimum.accumulate(new - rising) + rising
        k = int(values.argmin())
        edits, start = divmod(int(values[k]), _COST)
        end = min(k + low + len(own), len(letters))
        return (edits, start + low, end) if edits <= most and 0 <= start + low < end else None


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= ITEM_BLOCK_BYTES:
            yield ItemIndex(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex(ids, texts)


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """(id, item id, edits, start, end): one row for each text and item that occurs in it.

    Up to one edit in ten letters is allowed. The row is that of the occurrence with the
    fewest edits, then the first. Texts and items that are NULL or empty match nothing;
    repeated rows match each for itself.
    """
    doc_kind = docs.schema[id_col].dataType.simpleString()
    item_kind = benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"id {doc_kind}, item {item_kind}, edits int, start int, end int"
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(index):
        def run(batches):
            for batch in batches:
                found = list(index.value.matches(batch.column(1)))
                rows = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
                items = pa.array([index.value.ids[f[1]] for f in found], arrow_item)
                yield pa.RecordBatch.from_arrays(
                    [rows, items, *[pa.array([f[k] for f in found], pa.int32()) for k in (2, 3, 4)]],
                    ["id", "item", "edits", "start", "end"])
        return run

    arrow_item = to_arrow_type(benchmark.schema[item_id_col].dataType)
    parts = [narrow.mapInArrow(search(spark.sparkContext.broadcast(index)), schema)
             for index in _item_blocks(benchmark, item_id_col, item_text_col)]
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col).withColumnRenamed("item", item_id_col)


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """docs without the rows that hold a benchmark item, in one pass over them."""
    at = docs.columns.index(text_col)

    def clean(index):
        def run(batches):
            for batch in batches:
                found = {row for row, *_ in index.value.matches(batch.column(at))}
                yield batch.filter(pa.array([i not in found for i in range(len(batch))], pa.bool_()))
        return run

    for index in _item_blocks(benchmark, item_id_col, item_text_col):
        docs = docs.mapInArrow(clean(spark.sparkContext.broadcast(index)), docs.schema)
    return docs
