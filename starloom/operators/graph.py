"""Connected components of rows linked through pairs or shared values.

Components are found by alternating star steps. In a large-star step every node
hands its larger neighbours to its smallest neighbour; in a small-star step it
hands over its smaller ones. Each pair of steps at least halves the long chains, so
a chain of n nodes needs about log2(n) rounds, and no step ever lists the pairs
within a group. The edges of each round are written to the shared folder, which
cuts the lineage and lets a run go on after an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_value_pairs(records: DataFrame, node_col: str, links: dict[str, F.Column]) -> DataFrame:
    """(a, b) pairs that tie each row to the smallest row holding the same value.

    ``links`` maps a kind of value (id, address...) to its column expression. A value
    held by a third of all rows costs one pair per row. NULL links nothing.
    """
    held = None
    for kind, value in links.items():
        part = records.select(F.col(node_col).alias("a"), F.concat(F.lit(f"{kind}:"), value).alias("link"))
        held = part if held is None else held.unionByName(part)
    held = held.filter(F.col("link").isNotNull())
    smallest = held.groupBy("link").agg(F.min("a").alias("b"))
    return held.join(smallest, "link").filter(F.col("a") != F.col("b")).select("a", "b")


def connected_components(spark: SparkSession, pairs: DataFrame, work_dir: str) -> DataFrame:
    """(node, group_id) for every node that is not the smallest of its component.

    ``pairs`` has two columns of ids, in any order and number of repeats; pairs with a
    NULL or of a node with itself link nothing. ``group_id`` is the smallest id of
    the component. Nodes without links, and the smallest ones, are left out.
    """
    first, second = pairs.columns[:2]
    edges = (pairs.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
             .filter((F.col(first).isNotNull()) & (F.col(second).isNotNull()) & (F.col("u") != F.col("v")))
             .distinct())
    edges, state = _written(spark, edges, work_dir)
    while state[0]:
        edges, new_state = _written(spark, _small_star(_large_star(edges)), work_dir)
        if new_state == state:
            break
        state = new_state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("group_id"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(low, "u").filter(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _written(spark: SparkSession, edges: DataFrame, work_dir: str) -> tuple[DataFrame, tuple]:
    """The edges read back from the shared folder, with their number and checksum."""
    path = f"{work_dir}/edges-{uuid.uuid4().hex[:12]}"
    edges.write.parquet(path)
    stored = spark.read.schema(edges.schema).parquet(path)
    totals = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return stored, tuple(totals)
