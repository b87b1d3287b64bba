"""Column-level DataFrame operators: projection, renames, defaults and schema binding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ordered projection; an unknown column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in table: {missing}")
    return df.select(*[F.col(c) for c in columns])


def drop_if_exists(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns, ignoring names the table does not have."""
    return df.drop(*[c for c in columns if c in df.columns])


def rename_if_exists(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place (same position), ignoring names the table lacks."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Per-column defaults for NULL (and NaN in floating columns); absent columns are skipped."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present) if present else df


def conform_to_schema(df: DataFrame, schema: StructType, by: str = "name") -> DataFrame:
    """Bind columns to a target schema and cast.

    ``by='position'`` renames the i-th column to the i-th target name; ``by='name'``
    matches names without regard to case and fills unmatched targets with NULL.
    Casts are ANSI casts, so a value that does not fit raises.
    """
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns for the {len(schema.fields)} of the target schema")
        return df.select(*[F.col(src).cast(f.dataType).alias(f.name)
                           for src, f in zip(df.columns, schema.fields)])
    lookup = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = lookup.get(f.name.lower())
        out.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def preview(df: DataFrame, order_by: str | list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n sort, no global sort)."""
    return df.orderBy(order_by).limit(n)
