"""Removing passages that an earlier document already has, by sorted suffixes.

All strings of a given length that occur in two documents share a sampled gram: the one with
the smallest hash among those inside the string. So only text around grams that several
documents hold can repeat. It is sent to the shard of one of the documents that hold the gram,
where all copies of a passage meet. The shard joins its texts and sorts their suffixes. Neighbours
that share the full length are repeats, and the smallest document of each such run keeps it.

Documents are handled in blocks of bounded size. What blocks exchange is aggregated in them
first: a gram, or a text that many documents of a block hold, is sent once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.suffix_order import sorted_suffixes
from starloom.llm.text import mix, span_hashes, text_blocks

LENGTH, GRAM = 50, 32
#: Text bytes that a block of documents holds on average.
BLOCK_BYTES = 16 << 20
_NO_ID = -(1 << 63)
_LOW_BITS = np.uint64(0xFFFFFFFF)


def _smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, the smallest hash of the grams inside it."""
    count, width = length - GRAM + 1, 1
    at = np.arange(len(data) - GRAM + 1)
    least = span_hashes(data, at, at + GRAM)
    while width * 2 <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - (count - width)], least[count - width:])


def _gram_runs(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(rows, grams, first, stop, data, origin) of the runs of strings with the same sampled gram.

    Strings of a run start at ``first`` to ``stop - 1`` of the block's data; ``origin`` is where its text starts.
    """
    for block in text_blocks(column):
        if len(block.data) < length:
            continue
        grams = _smallest_hashes(block.data, length)
        row = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))[:len(grams)]
        inside = np.arange(length, length + len(grams)) < block.starts[row + 1]
        new = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))
        edge = np.flatnonzero(new | np.append(True, inside[1:] != inside[:-1]))
        stop = np.append(edge[1:], len(grams))
        own = inside[edge]
        edge, stop = edge[own], stop[own]
        yield row[edge] + block.first, grams[edge], edge, stop, block.data, block.starts[row[edge]]


def _block_grams(length: int, buckets: int):
    """Each block's sampled grams, with one document (as a hash) that holds each and whether others do.

    A bucket of grams is small enough to tell them apart by 32 bits; a mix-up only sends text in vain.
    """
    def grams(docs: pa.Table) -> pa.Table:
        ids = (mix(docs["id"].to_numpy().astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32))]
        for rows, own, *_ in _gram_runs(docs["text"].combine_chunks(), length):
            found.append((own, ids[rows]))
        own, holder = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((holder, own))
        own, holder = own[order], holder[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
        several = holder[first] != holder[np.append(first[1:], len(own)) - 1] if len(first) else np.zeros(0, bool)
        own, holder = own[first], holder[first]
        bucket = _bucket(own, buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
        parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"bucket": pa.array([int(bucket[p[0]]) for p in parts], pa.int64()),
                         "block": pa.array([docs["block"][0].as_py()] * len(parts), pa.int64()),
                         **{name: pa.array([x[p].tobytes() for p in parts], pa.binary())
                            for name, x in (("grams", own.astype(np.uint32)), ("holders", holder), ("several", several))}})
    return grams


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _shared_grams(bucket: pa.Table) -> pa.Table:
    """For each block, its grams that several documents hold and one of these documents."""
    part = np.repeat(np.arange(len(bucket)), [len(x.as_py()) for x in bucket["several"]])
    grams, holders, several = (np.frombuffer(b"".join(bucket[c].to_pylist()), t)
                               for c, t in (("grams", np.uint32), ("holders", np.uint32), ("several", bool)))
    order = np.lexsort((holders, grams))
    part, grams, holders, several = part[order], grams[order], holders[order], several[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    sizes = np.diff(np.append(first, len(grams)))
    shared = np.logical_or.reduceat(several, first) | (holders[first] != holders[first + sizes - 1])
    keep, owners = np.repeat(shared, sizes), np.repeat(holders[first], sizes)
    part, grams, owners = part[keep], grams[keep], owners[keep]
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(len(bucket) + 1))
    parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"bucket": bucket["bucket"], "block": bucket["block"], "grams": pa.array([grams[p].tobytes() for p in parts], pa.binary()),
                     "owners": pa.array([owners[p].tobytes() for p in parts], pa.binary())})


def _shared_texts(length: int, buckets: int):
    """The texts of a block around shared grams, each with the places where it occurs."""
    def texts(docs: pa.Table, shared: pa.Table) -> pa.Table:
        known, owners = (np.frombuffer(b"".join(shared[c].to_pylist()), np.uint32) for c in ("grams", "owners"))
        bucket = np.repeat(shared["bucket"].to_numpy(), [len(x.as_py()) // 4 for x in shared["grams"]])
        known = known + (bucket.astype(np.uint64) << np.uint64(32))
        order = np.argsort(known)
        known, owners = known[order], owners[order]
        ids, keys, places = docs["id"].to_numpy(), docs["key"].to_numpy(), defaultdict(list)
        for rows, grams, first, stop, data, origin in _gram_runs(docs["text"].combine_chunks(), length) if len(known) else ():
            grams = (grams & _LOW_BITS) + (_bucket(grams, buckets).astype(np.uint64) << np.uint64(32))
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            own = known[at] == grams
            rows, first, stop, origin, owner = rows[own], first[own], stop[own], origin[own], owners[at[own]]
            new = np.append(True, (first[1:] != stop[:-1]) | (owner[1:] != owner[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(rows)) - 1
            for a, b in zip(starts.tolist(), ends.tolist()):
                text = data[first[a]:stop[b] + length - 1].tobytes()
                places[int(owner[a]), text].append((ids[rows[a]], keys[rows[a]], first[a] - origin[a]))
        columns = [np.array([p[i] for p in places.values() for p in p], np.int64) for i in range(3)]
        cuts = np.append(0, np.cumsum([len(p) for p in places.values()])).astype(int)
        packed = {name: pa.array([c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                  for name, c in zip(("ids", "keys", "starts"), columns)}
        return pa.table({"owner": pa.array([o for o, _ in places], pa.int64()), "text": pa.array([t for _, t in places], pa.binary()),
                         "block": pa.array([docs["block"][0].as_py() if len(docs) else 0] * len(places), pa.int64()), **packed})
    return texts


def first_holders(texts: list[bytes], holders: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined texts, the smallest holder of a text with the string that starts there.

    Each text is followed by one more byte. Places without a full string have no meaning.
    """
    joined = np.frombuffer(b"".join([t + b"\xff" for t in texts]), np.uint8) + np.uint8(2)  # 0 is kept for the end
    owner = np.repeat(holders, [len(t) + 1 for t in texts])
    out, at, shared = owner.copy(), np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def settle(at: np.ndarray, shared: np.ndarray) -> None:
        if len(at):
            first = np.flatnonzero(np.append(True, shared[1:] < length))
            out[at] = np.repeat(np.minimum.reduceat(owner[at], first), np.diff(np.append(first, len(at))))

    for entries in sorted_suffixes(np.append(joined, np.zeros(length + 1, np.uint8)), len(joined) + 1, length):
        at, shared = np.append(at, entries["at"]), np.append(shared, entries["shared"])
        ends = np.flatnonzero(shared[1:] < length)
        if len(ends):  # the last run may go on in the next entries
            settle(at[:ends[-1] + 1], shared[:ends[-1] + 1])
            at, shared = at[ends[-1] + 1:], shared[ends[-1] + 1:]
    settle(at, shared)
    return out


def _repeats(length: int):
    """The repeated passages in the texts of a shard: packed keys, starts and stops for each block."""
    def repeats(shard: pa.Table) -> pa.Table:
        places = [[np.frombuffer(x, np.int64) for x in shard[c].to_pylist()] for c in ("ids", "keys", "starts")]
        texts: dict[bytes, int] = {}
        number = [texts.setdefault(t, len(texts)) for t in shard["text"].to_pylist()]
        holders = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(holders, number, [ids.min() for ids in places[0]])
        first = first_holders(list(texts), holders, length)
        begins = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
        out = defaultdict(list)
        for n, block, ids, keys, starts in zip(number, shard["block"].to_pylist(), *places):
            own = first[begins[n]:begins[n + 1] - length]
            low, high = own.min(), own.max()
            whole = ids > high
            if whole.any():
                out[block].append((keys[whole], starts[whole], starts[whole] + len(own) + length - 1))
            for i in np.flatnonzero(~whole & (ids > low)):
                edges = np.flatnonzero(np.diff(own < ids[i], prepend=False, append=False))
                out[block].append((np.full(len(edges) // 2, keys[i]), starts[i] + edges[::2], starts[i] + edges[1::2] + length - 1))
        packed = [[np.concatenate(x).astype(np.int64).tobytes() for x in zip(*found)] for found in out.values()]
        return pa.table({"block": pa.array(out, pa.int64()), **{name: pa.array([p[i] for p in packed], pa.binary())
                                                               for i, name in enumerate(("keys", "starts", "stops"))}})
    return repeats


def _without_repeats(kind: pa.Schema):
    """Each document of a block without its repeated passages."""
    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        keys, starts, stops = (np.frombuffer(b"".join(repeats[c].to_pylist()), np.int64) for c in ("keys", "starts", "stops"))
        order = np.lexsort((starts, keys))
        keys, starts, stops = keys[order], starts[order], stops[order]
        texts, own = docs["text"].to_pylist(), docs["key"].to_numpy()
        first, last = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
        spans, kept = [], []
        for text, a, b in zip(texts, first.tolist(), last.tolist()):
            text, found, at, parts = text.encode(), [], 0, []
            for start, stop in zip(starts[a:b].tolist(), stops[a:b].tolist()):
                if found and start <= found[-1][1]:
                    found[-1][1] = max(found[-1][1], stop)
                else:
                    found.append([start, stop])
            for start, stop in found:
                parts.append(text[at:start])
                at = stop
            spans.append([{"start": start, "stop": stop} for start, stop in found])
            kept.append(b"".join([*parts, text[at:]]))
        return pa.table([docs["row_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(spans, kind.field(2).type),
                         pa.array(kept, pa.binary())], schema=kind)
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, repeats, kept): each row of docs without what documents of smaller id have.

    Texts are taken as UTF-8 bytes, NULL as empty. ``repeats`` lists the removed passages (start,
    stop), which cover every string of ``length`` bytes that also occurs in a document with a
    smaller id; ``kept`` joins the bytes outside them, which may cut a character. Ids are whole
    numbers; a NULL id counts as the smallest. Rows with the same id never take from each other.
    Strings are compared in the texts as given. Whole texts are read, however long they are.

    A text longer than a block makes a block of its own, which one task holds in memory.
    """
    text = F.coalesce(text_col, F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(math.ceil(total / BLOCK_BYTES), 1)
    key = F.xxhash64(F.col(id_col), text)
    rows = docs.select(F.pmod(key, F.lit(blocks)).alias("block"), key.alias("key"), F.col(id_col).alias("row_id"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), text.alias("text"))
    by_block = rows.groupBy("block")
    grams = by_block.applyInArrow(_block_grams(length, blocks), "bucket long, block long, grams binary, holders binary, several binary")
    shared = grams.groupBy("bucket").applyInArrow(_shared_grams, "bucket long, block long, grams binary, owners binary")
    texts = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        _shared_texts(length, blocks), "owner long, text binary, block long, ids binary, keys binary, starts binary")
    repeats = texts.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(blocks))).groupBy("shard").applyInArrow(
        _repeats(length), "block long, keys binary, starts binary, stops binary")
    found = rows.schema["row_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    kind = pa.schema([("id", {"bigint": pa.int64(), "int": pa.int32()}[found]), ("n_bytes", pa.int64()), ("repeats", span), ("kept", pa.binary())])
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(
        _without_repeats(kind), f"id {found}, n_bytes long, repeats array<struct<start: long, stop: long>>, kept binary").withColumnRenamed("id", id_col)
