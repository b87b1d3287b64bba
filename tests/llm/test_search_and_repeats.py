"""Ranked search, removal of repeated passages and the prefix trie against plain versions."""

from __future__ import annotations

import hashlib
import random

import duckdb
import numpy as np
import pytest

from starloom.llm import jobs, prefix_trie, ranked_search, repeated_passages, suffix_order


def plain_removal(rows: list[tuple], length: int) -> list[tuple]:
    """(id, removed bytes, removed runs, digest of the rest) by looking up every string."""
    texts, first = [((-1 if i is None else i), (t or "").encode()) for i, t in rows], {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            first[t[p:p + length]] = min(first.get(t[p:p + length], i), i)
    out = []
    for (row_id, _), (i, t) in zip(rows, texts):
        gone = np.zeros(len(t) + 2, bool)
        for p in range(len(t) - length + 1):
            if first[t[p:p + length]] < i:
                gone[p + 1:p + length + 1] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((row_id, int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found_removal(spark, docs) -> list[tuple]:
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    for r in rows:
        assert sum(s.stop - s.start for s in r.repeats) == r.n_bytes - len(r.kept)
    return sorted([(r.doc_id, r.n_bytes - len(r.kept), len(r.repeats), hashlib.sha256(r.kept).hexdigest()) for r in rows], key=str)


def test_repeated_passages_are_removed_from_all_but_the_first(spark, monkeypatch):
    """Invented texts: shared, overlapping and touching passages, copies, one long run of a letter and odd rows."""
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    passages = [word(n) for n in (49, 50, 51, 120, 400)] + ["x" * 300, "ab" * 90]
    rows = [(i, "".join(rng.choice([word(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(6))) for i in range(80)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (3, rows[3][1]), (3, "other" + passages[4]), (None, passages[4] + "!"), (102, None),
             (103, ""), (104, "y" * 5000), (105, "y" * 70), (106, "\0" * 60), (107, "\0" * 61)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, block string")
    assert found_removal(spark, docs) == plain_removal(rows, 50)
    assert found_removal(spark, docs.limit(0)) == []


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repeated_passages_of_a_corpus(spark, data_dir, scale):
    docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").filter("doc_id < 150")
    assert found_removal(spark, docs) == plain_removal([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 50)


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_suffixes_are_sorted_with_their_shared_lengths(letters, monkeypatch):
    monkeypatch.setattr(suffix_order, "BLOCK", 7)
    monkeypatch.setattr(suffix_order, "IN_MEMORY", 100)
    rng = np.random.default_rng(letters)
    for n, depth in ((1, 5), (2, 5), (40, 1), (60, 5), (200, 50), (500, 12)):
        text = np.append(rng.integers(1, letters + 1, n), np.zeros(depth + 1)).astype(np.uint8)
        entries = np.concatenate([*suffix_order.sorted_suffixes(text, n + 1, depth)])
        keys = [text[at:at + depth].tobytes() for at in entries["at"]]
        assert sorted(entries["at"]) == list(range(n)) and keys == sorted(keys, reverse=True)
        for a, b, shared in zip(keys, keys[1:], entries["shared"][1:]):
            assert a[:shared] == b[:shared] and (shared == depth or a[shared] != b[shared])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_best_documents_match_the_sql(spark, data_dir, scale):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{scale}/{name}.parquet'")
    found = jobs.best_documents_per_item(spark, f"{data_dir}/{scale}")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(jobs.BEST_DOCUMENTS_PER_ITEM_SQL).fetchall())


def test_search_with_ties_odd_rows_and_clashing_names(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 10)  # several passes
    docs = spark.createDataFrame([(i, t, "x") for i, t in [(5, "Red apple"), (2, "red APPLE!"), (3, "apple é"), (7, None), (8, ""), (9, "--"),
                                                           (None, "red apple"), (5, "Red apple")]], "doc_id long, text string, term string")
    items = spark.createDataFrame([("a", "red red"), ("b", None), ("c", "É é"), ("d", "pear"), ("e", "...")], "item_id string, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(spark, docs, items, top=3).collect()]
    assert sorted(found) == [("a", 1, 2), ("a", 2, 5), ("a", 3, 5), ("c", 1, 3)]
    assert ranked_search.search(spark, docs.limit(0), items).count() == ranked_search.search(spark, docs, items.limit(0)).count() == 0


def test_reading_stops_only_when_scores_are_final():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores, lists = np.zeros(300, np.int64), []
        for _ in range(rng.integers(1, 9)):
            places = rng.choice(300, rng.integers(1, 300), replace=False)
            impacts = -np.sort(-rng.integers(0, 6, len(places)) * 10)
            scores[places] += impacts
            lists.append((places, impacts.astype(float)))
        order = rng.permutation(300)
        places, found = ranked_search.best_documents(lists, order, 10, first_read=2)
        expected = [p for p in np.lexsort((order, -scores))[:10] if scores[p] > 0]
        assert places.tolist() == expected and found.tolist() == scores[expected].tolist()


def test_trie_of_small_conversations(spark):
    """Invented turns: a shared start, equal conversations, one without turns and NULLs."""
    turns = [(1, 1, "u", "hello"), (1, 2, "a", "hi"), (2, 1, "u", "hello"), (2, 2, "a", "hi"), (3, 1, "u", "hello"), (4, None, None, None),
             (4, 0, "u", "é"), (None, 1, "u", "lost")]
    turns = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, n_convs int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, None)], "conv_id long")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = sorted(map(tuple, prefix_trie.prefix_trie(spark, turns, ids, range_turns=1).collect()))
    assert found == [(1, 0, None, 5, 2, 2, 12, digest("9")), (1, 1, 1, 3, 1, 1, 12, digest("3")), (1, 2, 1, 2, 0, 1, 2, digest("1,2")),
                     (4, 1, 1, 1, 1, 1, 0, digest("")), (4, 2, 4, 1, 0, 1, 0, digest("4"))]
    assert prefix_trie.prefix_trie(spark, turns.limit(0)).count() == 0
