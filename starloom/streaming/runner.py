"""Running file streams to completion with exactly-once table writes.

Streams read a folder of Parquet files with a declared schema. Each micro-batch
is handled by ``foreachBatch`` and written to ``KeyedTable``s, which append only
rows whose key they do not hold yet. Spark may run a batch again after a
failure; the keyed writes make that replay change nothing, and the checkpoint
makes a restarted stream continue after the last committed batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.keys import insert_ignore
from starloom.sources.files import path_exists


#: Size of the files that one micro-batch takes; it takes at least one file.
BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files of one table in a folder of tables.

    The number of micro-batches follows from the size of the table, not from its number of
    files: each batch looks up keys in all tables written so far, however few rows it has.
    The table is one file named for it, or a folder of files; FileNotFoundError if neither exists.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if file_system.getFileStatus(hadoop_path).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


class KeyedTable:
    """A Parquet table at ``path`` that accepts only rows with new keys.

    With ``batch_col`` the table is partitioned by micro-batch id and that column
    leads the key: a replayed batch is checked against its own partition only
    (partition pruning), so a write costs what the batch holds, not the history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 batch_col: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.batch_col = batch_col

    def read(self) -> DataFrame:
        """The table's rows (empty before the first write)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append_new(self, rows: DataFrame, order_col: str | None = None,
                   batch_id: int | None = None) -> None:
        """Append rows whose key the table does not hold; first row per key by ``order_col``."""
        if self.batch_col is not None:
            rows = rows.withColumn(self.batch_col, F.lit(batch_id).cast("bigint"))
        aligned = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                              *([order_col] if order_col and order_col not in self.schema.names else []))
        existing = self.read()
        keys = self.keys
        if self.batch_col is not None:
            existing = existing.filter(F.col(self.batch_col) == F.lit(batch_id))
            keys = [self.batch_col] + [k for k in self.keys if k != self.batch_col]
        new_rows = insert_ignore(aligned, existing, keys, order_col)
        writer = new_rows.select(*self.schema.names).write.mode("append")
        if self.batch_col is not None:
            writer = writer.partitionBy(self.batch_col)
        writer.parquet(self.path)
