"""Key operators: dense first-seen surrogate keys, null-safe key lookup and
insert-only appends.

Skew: any natural key may hold a large share of the rows (one "no sale" pair, one
busy location). Every operator here therefore aggregates before it shuffles rows
of a hot key, and the joins are many-to-one, which AQE can split when one key's
partition is skewed. No operator moves all rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ordinal positions per numbering bucket; bounds the rows one window task sorts.
DEFAULT_BUCKET_WIDTH = 1 << 22


def first_seen(df: DataFrame, columns: list[str], order_col: str = "src_ord",
               out_col: str = "first_seen") -> DataFrame:
    """Distinct tuples of ``columns`` with the smallest ``order_col`` holding each.

    NULL equals NULL. The aggregate combines map-side, so a hot tuple costs one
    row per task in the shuffle.
    """
    return df.groupBy(*columns).agg(F.min(order_col).alias(out_col))


def number_in_order(df: DataFrame, key: str, order_col: str,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``key`` = 1..N without gaps, in ascending ``order_col`` (which must be unique).

    A global ``row_number()`` would sort everything in one task. Instead rows are
    cut into buckets of ``bucket_width`` ordinal positions; each bucket is numbered
    by its own window, and a running count over the (small) table of bucket sizes
    gives each bucket's offset. The result does not depend on partitioning.
    """
    bucketed = df.withColumn("_bucket", F.expr(f"`{order_col}` div {int(bucket_width)}"))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    return (ranked.join(offsets, "_bucket")
            .withColumn(key, (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_bucket", "_offset", "_rank"))


def build_dimension(df: DataFrame, columns: list[str], key: str, order_col: str = "src_ord",
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Number the distinct tuples of ``columns`` 1..N in order of first appearance."""
    seen = first_seen(df, columns, order_col, "_first_seen")
    numbered = number_in_order(seen, key, "_first_seen", bucket_width)
    return numbered.select(key, *columns)


def attach_dimension_key(df: DataFrame, dim: DataFrame, on: list[str] | dict[str, str],
                         key: str) -> DataFrame:
    """Left join that adds ``dim[key]`` to every row, matching NULL to NULL.

    ``on`` lists shared column names, or maps row columns to dimension columns.
    The dimension must hold each natural key once, so the row count is unchanged.
    """
    pairs = list(on.items()) if isinstance(on, dict) else [(c, c) for c in on]
    renamed = dim.select(F.col(key).alias("_dim_key"),
                         *[F.col(dc).alias(f"_dim_{i}") for i, (_, dc) in enumerate(pairs)])
    cond = None
    for i, (lc, _) in enumerate(pairs):
        term = F.col(lc).eqNullSafe(F.col(f"_dim_{i}"))
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_dim_{i}" for i in range(len(pairs))]).withColumnRenamed("_dim_key", key)


def first_row_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep the row with the smallest ``order_col`` for each key (``order_col`` unique).

    The per-key minimum is a map-side combined aggregate; the rows are then kept by
    a semi-join on the unique ordinal, which spreads evenly however hot a key is.
    """
    keys = [key] if isinstance(key, str) else key
    firsts = (df.groupBy(*keys).agg(F.min(order_col).alias("_first_pos"))
              .select(F.col("_first_pos").alias(order_col)))
    return df.join(firsts, order_col, "left_semi")


def resolve_foreign_keys(df: DataFrame, refs: dict[str, DataFrame]) -> DataFrame:
    """Keep each foreign key that its dimension holds, otherwise set it to NULL.

    ``refs`` maps a key column to a one-column DataFrame of the dimension's keys.
    Rows are never dropped.
    """
    out = df
    for col, keys in refs.items():
        held = keys.select(F.col(keys.columns[0]).alias(f"_held_{col}")).distinct()
        out = (out.join(held, F.col(col) == F.col(f"_held_{col}"), "left")
               .withColumn(col, F.when(F.col(f"_held_{col}").isNotNull(), F.col(col)))
               .drop(f"_held_{col}"))
    return out


def insert_ignore(incoming: DataFrame, existing: DataFrame, key: str | list[str],
                  order_col: str | None = None, null_safe: bool = True) -> DataFrame:
    """Rows to append: first row per key within the batch, minus keys already stored.

    Existing rows always win and are never updated, so applying the result twice
    changes nothing. ``null_safe=False`` compares keys with plain equality, for
    primary keys that are never NULL; the join can then use a table bucketed by
    the key without shuffling the stored side.
    """
    keys = [key] if isinstance(key, str) else key
    batch = first_row_per_key(incoming, keys, order_col) if order_col else incoming
    held = existing.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    cond = None
    for k in keys:
        term = (F.col(k).eqNullSafe(F.col(f"_held_{k}")) if null_safe
                else F.col(k) == F.col(f"_held_{k}"))
        cond = term if cond is None else cond & term
    return batch.join(held, cond, "left_anti")
