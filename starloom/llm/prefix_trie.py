"""What conversations share at their beginnings: a trie of all their prefixes.

Every distinct turn gets a number, so that a conversation is a short list of numbers. The
distinct lists are sorted and cut into ranges, and each range builds a ternary search tree.
Its lists are inserted from the median outwards, which keeps the tree balanced although they
arrive sorted. One pass over the tree, children before parents, adds up the figures of each node.

A node whose conversations reach into several ranges appears in each of them. A range counts
only what its predecessor has not counted, so the figures of these boundary nodes simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir

#: Turns of the different conversations in a range, on average.
RANGE_TURNS = 1 << 18
#: Ids that end at one node are hashed in pieces of 2**16 neighbouring ids.
PIECE_BITS = 16
_NONE = hashlib.sha256(b"").hexdigest()
_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, node binary, parent binary")


class TernaryTree:
    """A ternary search tree over lists of numbers, with the figures of each trie node.

    Node 0 is the root. ``low`` and ``high`` lead to siblings with smaller and larger numbers and
    ``first`` to a child; with ``up``, the parent in the trie, they describe the tree.
    """

    def __init__(self):
        self.key, self.low, self.high, self.first, self.up = [-1], [0], [0], [0], [0]
        self.size, self.depth, self.members, self.smallest, self.ends = [0], [0], [0], [None], [None]

    def insert(self, turns: list[tuple[int, int]], members: int, smallest: int, ends: str) -> list[int]:
        """Add a list of (number, size), which ``members`` conversations hold; returns its path."""
        node, path = 0, [0]
        for key, size in turns:
            at, side = self.first[node], self.first
            place = node
            while at and self.key[at] != key:
                place, side = at, self.low if key < self.key[at] else self.high
                at = side[at]
            if not at:
                at = side[place] = len(self.key)
                for column, value in ((self.key, key), (self.low, 0), (self.high, 0), (self.first, 0), (self.up, node),
                                      (self.size, size), (self.depth, self.depth[node] + 1), (self.members, 0),
                                      (self.smallest, None), (self.ends, None)):
                    column.append(value)
            node = at
            path.append(node)
        for at in path:
            self.members[at] += members
            if self.smallest[at] is None or smallest < self.smallest[at]:
                self.smallest[at] = smallest
        self.ends[node] = ends
        return path

    def insert_sorted(self, lists: list[tuple]) -> tuple[list[int], list[int]]:
        """Insert sorted lists from the median outwards; returns the paths of the first and last one."""
        spans, edges = [(0, len(lists))], {}
        while spans:
            a, b = spans.pop()
            if a < b:
                middle = (a + b) // 2
                path = self.insert(*lists[middle])
                if middle in (0, len(lists) - 1):
                    edges[middle] = path
                spans += [(a, middle), (middle + 1, b)]
        return edges[0], edges[len(lists) - 1]

    def figures(self, known: list[int], known_leaf: bool) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved sizes of each node, without what the range before counted.

        ``known`` are the nodes that it has too; if the last of them was a leaf there, it is none now.
        """
        before, n = set(known), len(self.key)
        children = [0] * n
        for node in range(1, n):
            children[self.up[node]] += node not in before
        inner = set(self.up[1:])
        leaves = [int(node not in inner and node not in before) for node in range(n)]
        if known_leaf:
            leaves[known[-1]] -= 1
        saved = [size * (members - (node not in before)) for node, (size, members) in enumerate(zip(self.size, self.members))]
        for node in range(n - 1, 0, -1):  # children have larger numbers than their parents
            leaves[self.up[node]] += leaves[node]
            saved[self.up[node]] += saved[node]
        return children, leaves, saved


def encode_turns(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None, work: str) -> DataFrame:
    """(conv_id, turns): each conversation as a list of (number, size) of its turns, in order.

    turns (conv_id, turn, role, text) are numbered by a dictionary of all different (role, text);
    the size is that of the text in UTF-8 bytes. Texts are told apart by SHA-256.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.sha2(text("role"), 256), text("text")).cast("binary"), 256))
    hashed = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text("text")).alias("size"))
    (hashed.groupBy("digest").agg(F.max("size").alias("size"))
     .select("digest", "size", F.monotonically_increasing_id().alias("number")).write.parquet(f"{work}/dictionary"))
    dictionary = spark.read.parquet(f"{work}/dictionary")
    numbered = hashed.select("conv_id", "turn", "digest").join(dictionary, "digest").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "digest", "number", "size").alias("turn"))
    if conversations is not None:
        numbered = numbered.unionByName(conversations.select("conv_id").filter("conv_id IS NOT NULL"), allowMissingColumns=True)
    return (numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["number"].alias("number"), t["size"].alias("size"))).alias("turns")))


def _shared_turns(a: Column, b: Column) -> Column:
    """The number of turns with which both of two different lists begin."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of each range. Rows come sorted by range, turns and piece of ids."""
    def nodes(lists: list[tuple], shared: int | None, known_leaf: bool) -> pa.RecordBatch:
        tree = TernaryTree()
        first, last = tree.insert_sorted([(turns, n, low, ends.hexdigest()) for turns, n, low, ends in lists])
        children, leaves, saved = tree.figures([] if shared is None else first[:shared + 1], known_leaf)
        names: dict[int, bytes] = {}
        for path in (first, last):
            name = hashlib.sha256()
            for node in path:
                name.update(tree.key[node].to_bytes(8, "big", signed=True))
                names[node] = name.digest()
        parents = [None, *[tree.smallest[up] for up in tree.up[1:]]]
        over = [None, *[names.get(up) for up in tree.up[1:]]]
        columns = [tree.smallest, tree.depth, parents, tree.members, children, leaves, saved, tree.ends,
                   [names.get(node) for node in range(len(tree.key))], over]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [c.split()[0] for c in _NODES.split(", ")])

    current, lists, edge = None, [], (None, False)
    for batch in batches:
        for row in batch.to_pylist():
            if row["range"] != current:
                if lists:
                    yield nodes(lists, *edge)
                current, lists, edge = row["range"], [], (row["shared"], bool(row["known_leaf"]))
            turns = [(t["number"], t["size"]) for t in row["turns"]]
            if lists and lists[-1][0] == turns:
                _, n, low, ends = lists[-1]
                ends.update(b"," + row["ids"].encode())
                lists[-1] = turns, n + row["n"], min(low, row["low"]), ends
            else:
                lists.append((turns, row["n"], row["low"], hashlib.sha256(row["ids"].encode())))
    if lists:
        yield nodes(lists, *edge)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one (depth 0).

    ``turns`` has conv_id (long), turn, role and text. Turns are ordered by ``turn``, NULL first,
    and in a fixed order where that ties; a NULL role or text is empty. ``conversations``
    (conv_id) adds conversations without turns. Rows without a conv_id are left out, and without
    any conversation there is no node.

    A node is named by its depth and ``conv_id``, the smallest conversation that begins so, and
    its parent by ``parent_conv_id``. ``n_convs`` counts the conversations that begin so,
    ``n_children`` and ``n_leaves`` the different next turns and the beginnings that nothing
    continues, itself included. ``saved_tokens`` is the size in UTF-8 bytes that storing each
    node once saves, from this node on. ``ends_sha256`` is the SHA-256 of the comma-joined
    ids of the conversations that end here, in ascending order.

    The turn numbers of one conversation are handled by one task, as are the ids of equal
    conversations in pieces of 65,536; texts are never gathered.
    """
    work = new_work_dir(spark, "prefix-trie")
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL")
    encode_turns(spark, turns, conversations, work).groupBy("turns", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")).write.parquet(f"{work}/encoded")
    encoded = spark.read.parquet(f"{work}/encoded")
    total = encoded.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    (encoded.repartitionByRange(max(total // range_turns, 1), "turns").withColumn("range", F.spark_partition_id())
     .write.parquet(f"{work}/ranges"))
    ranges = spark.read.parquet(f"{work}/ranges")

    edges = (ranges.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
             .withColumn("before", F.lag("last").over(Window.orderBy("range")))
             .select("range", _shared_turns(F.col("first"), F.col("before")).alias("shared"), F.size("before").alias("n"))
             .select("range", "shared", (F.col("shared") == F.col("n")).alias("known_leaf")))
    nodes = (ranges.join(edges, "range").repartition("range").sortWithinPartitions("range", "turns", "piece")
             .mapInArrow(_range_nodes, _NODES))
    nodes.write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    merged = nodes.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in _FIGURES], F.max("ends_sha256").alias("ends_sha256"))
    smallest = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    inner = nodes.filter("node IS NULL").select("conv_id", "depth", "parent_conv_id", "parent", *_FIGURES, "ends_sha256")
    rows = inner.unionByName(merged.drop("node"), allowMissingColumns=True).join(smallest, "parent", "left")
    return rows.select("conv_id", F.col("depth").cast("long").alias("depth"),
                       F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), *_FIGURES,
                       F.coalesce("ends_sha256", F.lit(_NONE)).alias("ends_sha256"))
