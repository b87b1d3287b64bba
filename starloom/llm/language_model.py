"""Scoring texts with a hierarchical Pitman-Yor language model.

Each context (the word before) is a restaurant whose customers are the words that follow it
and whose tables each serve one word. A new table sends one customer to the parent
restaurant that all contexts share, and the parent's new words come from an open
vocabulary, so that there each word has exactly one table. Seatings are drawn by Gibbs
sampling, and a word's probability is the average of its predictive probabilities over
several seatings.

The different (context, word) pairs lie in a grid of cells: a pair's row is given by its context
and its column by its word. So a frequent context or word is spread over all cells of its row or
column. Each cell is one file of packed arrays. A sweep seats the customers of every cell anew and
then adds up the tables of each context along its row, and those of each word along its column.
Nothing else moves between sweeps. Texts are cut into the same cells to be scored.

Texts are read in blocks, and one very long text forms a block of its own.
"""

from __future__ import annotations

import math
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.shared_files import shared_path
from starloom.llm.text import LOWER, mix, span_hashes, split_words, text_blocks
from starloom.session import new_work_dir

#: Bytes of text whose tokens a cell holds, on average; some two million tokens.
CELL_BYTES = 12 << 20
#: Tokens whose pairs are counted together before they are dealt to the cells.
PARCEL_TOKENS = 3 << 19
#: Cells that may be scored by several tasks each: those with more than this part of all tokens.
_MOST_SPLIT = 1 << 16
DISCOUNT, CONCENTRATION = 0.8, 1.0
#: Sweeps over all pairs before the first seating that counts; each later sweep gives one.
FIRST_SWEEPS, SEATINGS = 4, 3
#: Up to so many customers, a group's number of tables is drawn from a table of its distribution.
_FEW = 64
_END = np.uint64(0x1234567)
_MOST_TEXTS = 1 << 16  # in a parcel, so that a text's place takes two bytes


def _tokens(column: pa.Array):
    """(first row, token hashes, bounds) of blocks of texts; each text ends with the end token."""
    for block in text_blocks(column):
        words = split_words(block)
        hashes = span_hashes(LOWER[block.data], words.starts, words.ends)
        yield block.first, np.insert(hashes, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds))


def _parcels(column: pa.Array):
    """(first row, token hashes, numbers of tokens) of runs of texts with at least PARCEL_TOKENS, if there are so many."""
    for at in range(0, len(column), _MOST_TEXTS):
        found, lengths = [], []
        for _, tokens, bounds in _tokens(column.slice(at, _MOST_TEXTS)):
            found.append(tokens)
            lengths.append(np.diff(bounds))
            if sum(map(len, found)) >= PARCEL_TOKENS:
                yield at, np.concatenate(found), np.concatenate(lengths)
                at, found, lengths = at + sum(map(len, lengths)), [], []
        if found:
            yield at, np.concatenate(found), np.concatenate(lengths)


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64) if count else np.zeros(0, np.int64)


class Pairs(NamedTuple):
    """Different pairs in order of their contexts, which are listed once with their numbers of pairs."""

    contexts: np.ndarray
    followers: np.ndarray
    words: np.ndarray
    n: np.ndarray

    @classmethod
    def count(cls, contexts: np.ndarray, words: np.ndarray, n: np.ndarray | None = None) -> Pairs:
        """Of pairs in order, in which equal ones may follow each other; each stands for n tokens."""
        starts = np.flatnonzero(np.append(True, (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])))
        n = np.diff(np.append(starts, len(words))) if n is None else np.add.reduceat(n, starts)
        contexts, words = contexts[starts], words[starts]
        firsts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
        return cls(contexts[firsts], np.diff(np.append(firsts, len(contexts))), words, n)

    @classmethod
    def unpack(cls, row: dict) -> Pairs:
        contexts, words = (np.frombuffer(row[c], np.uint64) for c in ("contexts", "words"))
        followers = _wide(row["followers"], len(contexts))
        which, n = (_wide(row[c], int(followers.sum())) for c in ("which", "n"))
        return cls(contexts, followers, words[which], n)

    def pack(self) -> dict:
        """As bytes, with each different word once, and ``which`` of them each pair has."""
        words, which = np.unique(self.words, return_inverse=True)
        return {"contexts": self.contexts.tobytes(), "followers": _narrow(self.followers), "words": words.tobytes(), "which": _narrow(which), "n": _narrow(self.n)}


_PACKED = ("contexts", "followers", "words", "which", "n")
_PAIRS = ", ".join(f"{c} binary" for c in _PACKED)


def _line(hashes: np.ndarray, side: int) -> np.ndarray:
    """The row of each context, or the column of each word, in a grid of side x side cells."""
    return ((hashes >> np.uint64(20)) % np.uint64(side)).astype(np.int64)


def _cells(tokens: np.ndarray, side: int):
    """(cell, contexts, words, places) of each cell that has some of the tokens, with equal pairs together.

    A token's context is the one before it, and the first token's the last, since every text ends
    with an end token.
    """
    contexts = np.roll(tokens, 1)
    half = np.uint64(32)
    order = np.argsort((contexts >> half << half) | (tokens >> half), kind="stable")
    cells = (_line(contexts, side) * side + _line(tokens, side))[order]
    by_cell = np.argsort(cells.astype(np.min_scalar_type(side * side)), kind="stable")
    order, cells = order[by_cell], cells[by_cell]
    cuts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    for a, b in zip(cuts, np.append(cuts[1:], len(cells))):
        yield int(cells[a]), contexts[order[a:b]], tokens[order[a:b]], order[a:b]


def _training_pairs(rows: DataFrame, side: int) -> DataFrame:
    """(cell, tokens, packed pairs) of rows (id, held_out, text) that are not held out, a row for each cell."""
    types = pa.schema([("cell", pa.int64()), ("tokens", pa.int64()), *[(c, pa.binary()) for c in _PACKED]])

    def count(batches):
        for batch in batches:
            for _, tokens, _ in _parcels(batch.column(0)):
                yield from pa.Table.from_pylist([{"cell": cell, "tokens": len(words)} | Pairs.count(contexts, words).pack()
                                                 for cell, contexts, words, _ in _cells(tokens, side)], types).to_batches()

    def merge(key, rows):
        parts = [Pairs.unpack(row) for row in rows.to_pylist()]
        contexts = np.concatenate([np.repeat(p.contexts, p.followers) for p in parts])
        words, n = (np.concatenate([getattr(p, c) for p in parts]) for c in ("words", "n"))
        order = np.lexsort((words, contexts))
        return pa.Table.from_pylist([{"cell": key[0].as_py(), "tokens": int(n.sum())} | Pairs.count(contexts[order], words[order], n[order]).pack()], types)

    schema = f"cell long, tokens long, {_PAIRS}"
    return rows.filter(~F.col("held_out")).select("text").mapInArrow(count, schema).groupBy("cell").applyInArrow(merge, schema)


@cache
def log_seatings(most: int, discount: float = DISCOUNT) -> np.ndarray:
    """The log weight of all seatings of n customers at t tables, at [n, t]."""
    out = np.full((most + 1, most + 1), -np.inf)
    out[0, 0] = 0
    for n in range(most):
        tables = np.arange(1, n + 1)
        out[n + 1, 1:n + 1] = out[n, 1:n + 1] + np.log(n - discount * tables)
        out[n + 1, 1:n + 2] = np.logaddexp(out[n + 1, 1:n + 2], out[n, :n + 1])
    return out


def seat_customers(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Numbers of tables for groups of customers who want the same dish, all of them seated anew.

    ``new_table`` is the weight of opening a table, against the others at the tables less the
    discount for each.
    """
    out = np.ones(len(customers), dtype=np.int64)
    for n in np.unique(customers[(customers > 1) & (customers <= _FEW)]):
        own = np.flatnonzero(customers == n)
        odds = np.log(new_table[own])[:, None] * np.arange(1, n + 1) + log_seatings(_FEW)[n, 1:n + 1]
        odds = np.cumsum(np.exp(odds - odds.max(axis=1, keepdims=True)), axis=1)
        out[own] += (odds[:, :-1] <= rng.random((len(own), 1)) * odds[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > _FEW)
    if len(many):
        out[many] = _seat_many(customers[many], new_table[many], rng)
    return out


def _seat_many(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The same for large groups, in time that grows with their tables and not their customers.

    Without a fixed number of customers, tables would come as a Poisson process over the sizes.
    So all tables but that of one customer are drawn from it, who gets a table for the rest. A
    Metropolis step accepts the draw by the weight of that rest. Later steps renew only a share of the
    tables. The process is tilted to smaller tables where it would seat too many customers.
    """
    every = np.arange(len(customers))
    low, high = np.zeros(len(customers)), np.ones(len(customers))
    for _ in range(60):
        tilt = (low + high) / 2
        less = new_table * tilt * np.maximum(1 - tilt, 1e-300) ** (DISCOUNT - 1) < customers
        low, high = np.where(less, tilt, low), np.where(less, high, tilt)
    tilt = np.maximum(low, 1e-300)

    def draw(share: float) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(every, rng.poisson(new_table / DISCOUNT * tilt * share))
        stop = np.clip(rng.beta(DISCOUNT, 1 - DISCOUNT, len(owner)), 1e-15, 1 - 1e-16)
        size = 1 + np.floor(np.minimum(np.log(1 - rng.random(len(owner))) / np.log1p(-stop), 1e12))
        keep = rng.random(len(owner)) < tilt[owner] ** (size - 1)
        return owner[keep], size[keep]

    def weight(rest: np.ndarray) -> np.ndarray:
        few = np.clip(rest, 1, len(_REST)).astype(np.int64)
        return np.where(rest < 1, -np.inf, _REST[few - 1] - DISCOUNT * np.log(np.maximum(rest, 1) / few) + rest * np.log(tilt))

    owner, size = draw(1.0)
    order = np.argsort(owner, kind="stable")
    owner, size = owner[order], np.minimum(size[order], customers[owner[order]])
    ends = np.append(0, np.cumsum(size))
    fits = ends[1:] - ends[np.searchsorted(owner, every)][owner] < customers[owner]
    owner, size = owner[fits], size[fits]
    rest = customers - np.bincount(owner, size, len(customers))
    for share in (1.0, 0.3, 0.1, 0.03) * 16:
        stays, (new_owner, new_size) = rng.random(len(owner)) >= share, draw(share)
        new_owner, new_size = np.append(owner[stays], new_owner), np.append(size[stays], new_size)
        new_rest = customers - np.bincount(new_owner, new_size, len(customers))
        taken = np.log(1 - rng.random(len(customers))) < weight(new_rest) - weight(rest)
        owner, size = (np.append(old[~taken[owner]], new[taken[new_owner]]) for old, new in ((owner, new_owner), (size, new_size)))
        owner, rest = owner.astype(np.int64), np.where(taken, new_rest, rest)
    return 1 + np.bincount(owner, minlength=len(customers))


#: The log weight of a table of 1, 2, ... customers, as the one that a given customer sits at.
_REST = np.append(0, np.cumsum(np.log1p(-DISCOUNT / np.arange(1, 4096))))


def _each_row(batches):
    """The rows of batches one by one, since each may hold megabytes."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


_TABLES_SQL = "axis string, line long, width long, keys binary, customers binary, tables binary, n long, all_tables long"
_TABLES = pa.schema([("axis", pa.string()), ("line", pa.int64()), ("width", pa.int64()), *[(c, pa.binary()) for c in ("keys", "customers", "tables")],
                     ("n", pa.int64()), ("all_tables", pa.int64())])


def _axes(cell: int, side: int) -> tuple[tuple[str, int], tuple[str, int]]:
    return ("context", cell // side), ("word", cell % side)


def _first_tables(pairs: DataFrame, side: int) -> DataFrame:
    """The contexts of each row and the words of each column, their customers, and a table for each of their pairs."""
    def line(axis: str, number: int, keys: np.ndarray, customers: np.ndarray, tables: np.ndarray) -> pa.Table:
        keys, own = np.unique(keys, return_inverse=True)
        customers, tables = (np.bincount(own, x, len(keys)).astype(np.int64) for x in (customers, tables))
        return pa.Table.from_pylist([{"axis": axis, "line": number, "width": len(keys), "keys": keys.tobytes(), "customers": _narrow(customers),
                                      "tables": _narrow(tables), "n": int(customers.sum()), "all_tables": int(tables.sum())}], _TABLES)

    def sums(batches):
        for row in _each_row(batches):
            own = Pairs.unpack(row)
            for (axis, number), keys in zip(_axes(row["cell"], side), (np.repeat(own.contexts, own.followers), own.words)):
                yield from line(axis, number, keys, own.n, np.ones(len(keys))).to_batches()

    def merge(key, rows):
        parts = [(np.frombuffer(r["keys"], np.uint64), _wide(r["customers"], r["width"]), _wide(r["tables"], r["width"])) for r in rows.to_pylist()]
        return line(key[0].as_py(), key[1].as_py(), *(np.concatenate(x) for x in zip(*parts)))

    return pairs.mapInArrow(sums, _TABLES_SQL).groupBy("axis", "line").applyInArrow(merge, _TABLES_SQL)


def _read_row(folder: str) -> dict | None:
    """The one row in a folder of a partitioned table, or None if the table has no such partition."""
    files, path = shared_path(folder)
    if files.get_file_info(path).type == fs.FileType.NotFound:
        return None
    return pq.read_table(path, filesystem=files, partitioning=None).to_pylist()[0]


def _tables(work: str, seating: int, axis: str, line: int) -> np.ndarray:
    """A seating's tables of the contexts of a row, the words of a column or the pairs of a cell, and 0 for anything else."""
    row = _read_row(f"{work}/tables-{seating}/axis={axis}/line={line}")
    return np.append(_wide(row["tables"], row["width"]) if row else np.zeros(0, np.int64), 0)


class _Line:
    """The contexts of a row or the words of a column, with their customers; the place after the last is for unknown ones."""

    def __init__(self, work: str, axis: str, line: int):
        row = _read_row(f"{work}/tables-0/axis={axis}/line={line}")
        self.keys = np.frombuffer(row["keys"] if row else b"", np.uint64)
        self.customers = np.append(_wide(row["customers"], len(self.keys)) if row else np.zeros(0, np.int64), 0)

    def find(self, keys: np.ndarray) -> np.ndarray:
        return _find(self.keys, keys)


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the known ones in order, or the place after the last."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.searchsorted(known, keys)
    return np.where(known[np.minimum(at, len(known) - 1)] == keys, at, len(known))


def _sweep(pairs: DataFrame, work: str, side: int, sweep: int, every: int) -> DataFrame:
    """Seat the customers of all pairs anew, by the tables that contexts and words had in the sweep before.

    ``every`` is the number of all those tables. The result has the new tables of each cell's pairs,
    each row's contexts and each column's words. A cell's draws depend only on its pairs and the
    sweep, so a task that runs again gives the same.
    """
    def seat(batches):
        for row in _each_row(batches):
            own, axes = Pairs.unpack(row), _axes(row["cell"], side)
            (contexts, words), (context_tables, word_tables) = ([f(*axis) for axis in axes] for f in (partial(_Line, work), partial(_tables, work, sweep - 1)))
            context, word = np.repeat(contexts.find(own.contexts), own.followers), words.find(own.words)
            weight = (CONCENTRATION + DISCOUNT * context_tables[context]) * (word_tables[word] - DISCOUNT) / (CONCENTRATION + every)
            tables = seat_customers(own.n, weight, np.random.default_rng([row["cell"], sweep]))
            found = [("pair", row["cell"], tables), *((*axis, np.bincount(at, tables, len(line.keys)))
                                                      for axis, at, line in zip(axes, (context, word), (contexts, words)))]
            yield from pa.Table.from_pylist([{"axis": axis, "line": line, "width": len(x), "tables": _narrow(x)} for axis, line, x in found], _TABLES).to_batches()

    def add(key, rows):
        width = rows["width"][0].as_py()
        tables = sum(_wide(x.as_py(), width) for x in rows["tables"])
        return pa.Table.from_pylist([{"axis": key[0].as_py(), "line": key[1].as_py(), "width": width, "tables": _narrow(tables),
                                      "all_tables": int(tables.sum())}], _TABLES)

    return pairs.mapInArrow(seat, _TABLES_SQL).groupBy("axis", "line").applyInArrow(add, _TABLES_SQL)


class _Chances:
    """What the pairs of one cell add to the scores of their texts."""

    def __init__(self, work: str, side: int, cell: int, total: int, types: int, every: dict[int, int]):
        self.axes, row = _axes(cell, side), _read_row(f"{work}/pairs/cell={cell}")
        self.contexts, self.words = (_Line(work, *axis) for axis in self.axes)
        own = Pairs.unpack(row) if row else Pairs(*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2)
        keys = mix(own.words + mix(np.repeat(own.contexts, own.followers.astype(np.int64)))) if row else own.words
        order = np.argsort(keys)
        self.keys, self.n = keys[order], np.append(own.n[order], 0)
        self.seatings = [(every[s], np.append(_tables(work, s, "pair", cell)[:-1][order], 0), *(_tables(work, s, *axis) for axis in self.axes)) for s in every]
        self.total, self.types = total, types

    def of(self, pairs: Pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each pair's word is known, and its log chances by word frequency and by the model."""
        pair = _find(self.keys, mix(pairs.words + mix(np.repeat(pairs.contexts, pairs.followers))))
        context, word = np.repeat(self.contexts.find(pairs.contexts), pairs.followers), self.words.find(pairs.words)
        count, chance = self.words.customers[word], np.zeros(len(word))
        for every, tables, of_contexts, of_words in self.seatings:
            parent = np.where(count > 0, of_words[word] - DISCOUNT, CONCENTRATION + DISCOUNT * self.types) / (CONCENTRATION + every)
            chance += (self.n[pair] - DISCOUNT * tables[pair] + (CONCENTRATION + DISCOUNT * of_contexts[context]) * parent) / (CONCENTRATION + self.contexts.customers[context])
        return (count > 0).astype(float), np.log10((count + 1) / (self.total + self.types + 1)), np.log10(chance / len(self.seatings))


def _cut_texts(rows: DataFrame, side: int, parts: dict[int, int]) -> DataFrame:
    """Rows (id, held_out, text) as packed pairs with the texts of their tokens, a row for each parcel of texts and cell.

    Rows of cell -1 hold the texts' ids and lengths. ``parts`` are the tasks among which the batches
    of a cell are dealt, if more than one. Batches are named by their place in the input, so a task
    that runs again gives them the same names.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches):
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, tokens, lengths in _parcels(batch.column(2)):
                name, number, own = task << 32 | number, number + 1, batch.slice(first, len(lengths))
                places = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
                out = [{"cell": -1, "part": name, "batch": name, "ids": own.column(0).to_pylist(), "held_out": own.column(1).to_pylist(),
                        "texts": lengths.astype(np.int64).tobytes()}]
                for cell, contexts, words, order in _cells(tokens, side):
                    out.append({"cell": cell, "part": (task + number) % parts.get(cell, 1), "batch": name, "texts": places[order].tobytes()}
                               | Pairs.count(contexts, words).pack())
                yield from pa.Table.from_pylist(out, types).to_batches()

    types = pa.schema([("cell", pa.int64()), ("part", pa.int64()), ("batch", pa.int64()), ("ids", pa.list_(to_arrow_type(rows.schema["id"].dataType))),
                       ("held_out", pa.list_(pa.bool_())), ("texts", pa.binary()), *[(c, pa.binary()) for c in _PACKED]])
    return rows.mapInArrow(cut, f"cell long, part long, batch long, ids array<{kind}>, held_out array<boolean>, texts binary, {_PAIRS}")


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score), a row for each text.

    The model learns from the texts for which ``held_out``, a condition on the columns of
    docs, is not true. Words are runs of other characters than ASCII white space, with A-Z in
    lower case; every text ends with an end token, so an empty or NULL text has one token.
    ``n_known`` counts the tokens seen in training, ``base_score`` is the base-10 log
    probability of the text by add-one word frequencies, and ``score`` that by the model; over
    all known words and one for anything unknown, the probabilities of both add up to 1.
    Repeated rows are scored each, and a table without rows gives none.
    """
    work = new_work_dir(spark, "language-model")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    side = max(math.isqrt(int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CELL_BYTES), 1)
    _training_pairs(rows, side).write.partitionBy("cell").parquet(f"{work}/pairs")
    pairs = spark.read.schema(f"{_PAIRS}, tokens long, cell long").parquet(f"{work}/pairs")

    def keep(tables: DataFrame, seating: int) -> tuple[int, int, int]:
        """Write a seating; the customers, different words and tables of all contexts."""
        tables.write.partitionBy("axis", "line").parquet(f"{work}/tables-{seating}")
        written = spark.read.schema(_TABLES_SQL).parquet(f"{work}/tables-{seating}").filter("axis = 'word'")
        return tuple(int(x or 0) for x in written.agg(F.sum("n"), F.sum("width"), F.sum("all_tables")).first())

    total, types, last = keep(_first_tables(pairs, side), 0)
    every = {}
    for sweep in range(1, FIRST_SWEEPS + SEATINGS):
        last = every[sweep] = keep(_sweep(pairs, work, side, sweep, last), sweep)[2]
    every = {sweep: every[sweep] for sweep in sorted(every)[-SEATINGS:]}

    # A frequent pair puts all its tokens in one cell. No more than _MOST_SPLIT cells can hold such a share of all tokens.
    large = pairs.filter(F.col("tokens") > max(2 * total // side ** 2, total // _MOST_SPLIT)).select("cell", "tokens").collect()
    parts = {r.cell: -(-r.tokens * side ** 2 // total) for r in large}
    schema = "cell long, batch long, ids array<{0}>, held_out array<boolean>, texts binary, sums binary".format(kind := rows.schema["id"].dataType.simpleString())

    def score(key, rows):
        """The sums over a cell's tokens for each text that has some; the rows of ids and lengths stay as they are."""
        heads = rows.select(["cell", "batch", "ids", "held_out", "texts"])
        if key[0].as_py() < 0:
            return heads.append_column("sums", pa.nulls(len(rows), pa.binary()))
        chances, texts, sums = _Chances(work, side, key[0].as_py(), total, types, every), [], []
        for row in rows.select(["texts", *_PACKED]).to_pylist():
            own, places = Pairs.unpack(row), np.frombuffer(row["texts"], np.uint16)
            found = np.flatnonzero(np.bincount(places))
            texts.append(found.astype(np.uint16).tobytes())
            sums.append(np.stack([np.bincount(places, np.repeat(x, own.n))[found] for x in chances.of(own)]).tobytes())
        return heads.set_column(4, "texts", pa.array(texts, pa.binary())).append_column("sums", pa.array(sums, pa.binary()))

    def add(key, rows):
        """Add up what the cells found for the texts of one batch."""
        order = np.argsort(rows["cell"].to_numpy())
        head, *found = rows.select(["texts", "sums"]).take(order).to_pylist()
        lengths = np.frombuffer(head["texts"], np.int64)
        sums = np.zeros((3, len(lengths)))
        for row in found:
            sums[:, np.frombuffer(row["texts"], np.uint16)] += np.frombuffer(row["sums"]).reshape(3, -1)
        ids, held_out = (rows[c].take(order[:1]).combine_chunks().flatten() for c in ("ids", "held_out"))
        return pa.table({"id": ids, "held_out": held_out, "n_tokens": lengths, "n_known": np.rint(sums[0]).astype(np.int64),
                         "train_tokens": np.full(len(lengths), total), "base_score": sums[1], "score": sums[2]})

    return (_cut_texts(rows, side, parts).groupBy("cell", "part").applyInArrow(score, schema).groupBy("batch").applyInArrow(
        add, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumnRenamed("id", id_col))
