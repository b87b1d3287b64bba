"""File readers and writers: Parquet tables, JSON Lines and CSV staging files.

CSV dialect: RFC 4180 quoting (a quote is escaped by doubling it), no trimming of
leading or trailing spaces, empty text written as ``""`` and NULL as an empty
field. On read, an unquoted empty field is NULL and ``""`` is empty text, so text
makes an exact round trip. Multi-line values need ``multiLine``, which makes a
file unsplittable; it is on for staging reads, where values may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField, StructType

from starloom.operators.columns import drop_if_exists

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unquoted empty fields read as this marker, which Spark then turns into NULL;
# quoted empty fields stay empty text.
_CSV_NULL_MARKER = "\u0000an empty field\u0000"


def _csv_read_options(multi_line: bool) -> dict:
    return {
        "header": "true",
        "escape": '"',
        "quote": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": _CSV_NULL_MARKER,
        "multiLine": "true" if multi_line else "false",
    }


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a named Parquet table, with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The path and the file system that holds it, as the cluster sees them."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system."""
    jpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a dataset was written to its end, rather than left by a job that stopped."""
    return path_exists(spark, f"{path}/_SUCCESS")


# Timestamps keep their microseconds in JSON text.
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_records(df: DataFrame, path: str) -> None:
    """Land records as JSON Lines (splittable) at a path that does not exist yet.

    Each landing goes to its own path and supersedes the previous one for readers;
    earlier landings are never deleted.
    """
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampFormat", _JSON_TIMESTAMP_FORMAT).json(path))


def read_json_records(spark: SparkSession, path: str, schema: StructType | None = None,
                      multi_line: bool = False, position_col: str | None = None) -> DataFrame:
    """Read JSON records; JSON Lines by default, a JSON array file with ``multi_line``.

    With ``position_col`` each record gets its 0-based position in landing order
    (file, then place in the file).
    """
    reader = (spark.read.option("multiLine", "true" if multi_line else "false")
              .option("timestampFormat", _JSON_TIMESTAMP_FORMAT))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if position_col:
        from starloom.operators.ordering import with_split_position
        df = with_split_position(df, position_col)
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset with a header to a path that does not exist yet."""
    df.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)


def write_csv_if_absent(df: DataFrame, path: str) -> bool:
    """Write a CSV dataset only if ``path`` holds no finished one; True when written.

    What a stopped job left at ``path`` is neither taken as complete nor deleted: the
    write then raises an error.
    """
    if is_finished(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)
    return True


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None,
                  multi_line: bool = True) -> DataFrame:
    """CSV dataset with a header, every field as text.

    With ``columns`` the schema is declared (no inference pass over the data).
    """
    reader = spark.read.options(**_csv_read_options(multi_line))
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None,
                   na_values: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """Typed CSV read. Text is read as text and then cast, so a value that does not
    fit its type becomes NULL instead of failing the read; ``read_csv_refusals`` lists these
    values. ``3.0`` is a whole number. ``na_values`` lists extra text that counts as missing
    (off by default)."""
    if schema is None:
        return spark.read.options(**_csv_read_options(multi_line)).option("inferSchema", "true").csv(path)
    text = read_csv_text(spark, path, [f.name for f in schema.fields], multi_line)
    return text.select(*[_typed(_present(f.name, na_values), f.dataType).alias(f.name) for f in schema.fields])


def read_csv_refusals(spark: SparkSession, path: str, schema: StructType, na_values: tuple[str, ...] = (),
                      multi_line: bool = True) -> DataFrame:
    """The values that ``read_csv_table`` turns into NULL because they do not fit their type.

    One row per value: source_file, source_row (the whole row as JSON text), column_name,
    value and data_type. Missing values are not listed.
    """
    text = read_csv_text(spark, path, [f.name for f in schema.fields], multi_line)
    refused = F.array(*[F.when(_typed(_present(f.name, na_values), f.dataType).isNull() & _present(f.name, na_values).isNotNull(),
                               F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"),
                                        F.lit(f.dataType.simpleString()).alias("data_type"))) for f in schema.fields])
    return (text.select(F.col("_metadata.file_path").alias("source_file"),
                        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("source_row"), refused.alias("refused"))
            .select("source_file", "source_row", F.inline(F.array_compact("refused"))))


def _present(name: str, na_values: tuple[str, ...]) -> Column:
    return F.when(~F.col(name).isin(list(na_values)), F.col(name)) if na_values else F.col(name)


def _typed(text: Column, kind: DataType) -> Column:
    """Text as a value of the type, or NULL. Whole numbers may be written with a fraction of zeros."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, IntegralType):
        text = F.regexp_replace(text, r"^(\s*[+-]?[0-9]+)\.0*(\s*)$", "$1$2")
    return text.try_cast(kind)


def read_or_fallback(spark: SparkSession, path: str, fallback: DataFrame,
                     schema: StructType | None = None) -> DataFrame:
    """Read the CSV dataset at ``path`` if it was written to its end, otherwise return ``fallback``."""
    if not is_finished(spark, path):
        return fallback
    return read_csv_table(spark, path, schema if schema is not None else fallback.schema)


def drop_stored_columns(spark: SparkSession, path: str, columns: list[str], new_path: str,
                        fallback: DataFrame | None = None) -> DataFrame:
    """Drop columns from a stored CSV dataset, writing the result to ``new_path``.

    The dataset being read is never overwritten (an overwrite of the input path
    would delete it before it is read); the caller switches to the new dataset once
    the write has succeeded. Values are copied as text, unchanged. ``fallback`` is taken
    where nothing is stored at ``path``.
    """
    stored = read_csv_text(spark, path) if fallback is None or is_finished(spark, path) else fallback
    kept = drop_if_exists(stored, columns)
    write_csv(kept, new_path)
    return read_csv_text(spark, new_path, kept.columns)


def register_csv(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Register a CSV dataset as an external table of the catalog, in the dialect of this module."""
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, **_csv_read_options(True))
