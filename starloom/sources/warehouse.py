"""A warehouse of Parquet tables registered in the session catalog.

Each table is an external Parquet table. Recreating a table registers a new,
empty location for it; earlier locations are left in place (their retention is
the operator's choice), so a rerun never deletes data it did not write.

Appends are insert-only: ``append_new`` writes the rows whose key the table does
not hold yet, so a repeated or resumed load changes nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.keys import insert_ignore

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name


def ddl(schema: StructType) -> str:
    """Column list of a CREATE TABLE statement for a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Tables of one warehouse schema, stored under ``location``."""

    def __init__(self, spark: SparkSession, schema_name: str, location: str):
        self.spark = spark
        self.schema_name = _check_name(schema_name)
        self.location = location.rstrip("/")

    def qualified(self, table: str) -> str:
        """The quoted, schema-qualified name of a table."""
        return f"`{self.schema_name}`.`{_check_name(table)}`"

    def create_schema(self) -> None:
        """Create the warehouse schema at its location if it does not exist."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema_name}` LOCATION '{self.location}'")

    def create(self, tables: dict[str, StructType], bucket_by: dict[str, str] | None = None,
               buckets: int | None = None) -> None:
        """Create the schema if needed, then recreate the given tables empty.

        Tables are dropped in reverse order (facts before the dimensions they use)
        and created in the given order. Only the named tables are touched.
        ``bucket_by`` maps a table to its key column: such a table is bucketed by
        the key (``buckets`` buckets, by default the session's shuffle partitions,
        as far as Spark allows so many),
        so key lookups and insert-only appends read it without a shuffle.
        """
        self.create_schema()
        most = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
        n = buckets or min(int(self.spark.conf.get("spark.sql.shuffle.partitions", "200")), most)
        for name in reversed(list(tables)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        for name, schema in tables.items():
            path = f"{self.location}/{name}/v-{uuid.uuid4().hex[:12]}"
            column = (bucket_by or {}).get(name)
            clustered = f" CLUSTERED BY (`{column}`) INTO {n} BUCKETS" if column else ""
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({ddl(schema)}) USING parquet"
                           f"{clustered} LOCATION '{path}'")

    def list_tables(self) -> DataFrame:
        """Tables of the warehouse schema (namespace, tableName, isTemporary)."""
        return self.spark.sql(f"SHOW TABLES IN `{self.schema_name}`")

    def table(self, name: str) -> DataFrame:
        """A warehouse table as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def schema_of(self, name: str) -> StructType:
        """The columns of a warehouse table."""
        return self.table(name).schema

    def bucketing(self, name: str) -> tuple[str | None, int]:
        """The column by which the catalog says a table is bucketed, and its number of buckets."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        found = {row.col_name: row.data_type for row in described}
        columns = re.findall(r"`([^`]+)`", found.get("Bucket Columns", ""))
        return (columns[0], int(found["Num Buckets"])) if columns else (None, 0)

    def insert(self, name: str, rows: DataFrame) -> None:
        """Append rows, bound to the table's columns by name and cast.

        Rows for a bucketed table are first hash-partitioned by the bucket column
        into as many partitions as buckets, so each bucket is written by one task and a
        write adds at most one file per bucket instead of one per bucket and task.
        When the bucket count is the session's shuffle partition count, the
        repartitioning leaves AQE free to merge small partitions (a bucket still stays
        within one task).
        """
        target = self.schema_of(name)
        aligned = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        column, n = self.bucketing(name)
        if column:
            shuffle = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
            aligned = aligned.repartition(column) if n == shuffle else aligned.repartition(n, column)
        aligned.write.insertInto(self.qualified(name))

    def replace_rows(self, name: str, rows: DataFrame) -> None:
        """Give a table new contents, which may be made from its present ones.

        They are written to a new location, bucketed as before, to which the table then moves.
        Readers see the old rows until then, and those that have started keep the old files.
        """
        version = uuid.uuid4().hex[:12]
        path, new = f"{self.location}/{name}/v-{version}", f"{name}_{version}"
        column, n = self.bucketing(name)
        clustered = f" CLUSTERED BY (`{column}`) INTO {n} BUCKETS" if column else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(new)} ({ddl(self.schema_of(name))}) USING parquet{clustered} LOCATION '{path}'")
        self.insert(new, rows)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(name))
        self.spark.sql(f"DROP TABLE {self.qualified(new)}")  # an external table: its files stay

    def append_new(self, name: str, rows: DataFrame, key: str | list[str],
                   order_col: str | None = None) -> None:
        """Append rows whose key the table lacks; within the batch the first row
        per key (by ``order_col``) wins. Stored rows are never updated.

        Keys are primary keys and compared with plain equality (callers send no
        NULL keys: loads quarantine them).
        """
        self.insert(name, insert_ignore(rows, self.table(name), key, order_col, null_safe=False))
