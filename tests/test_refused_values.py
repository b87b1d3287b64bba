"""Values and inputs at the edge of what the loads take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.functions.convert import text_to_date, truncate_double, truncate_number_text
from starloom.operators.graph import connected_components
from starloom.streaming import jobs
from starloom.streaming.runner import stream_table


def test_large_numbers_and_line_breaks(spark):
    row = spark.range(1).select(
        truncate_double(F.lit(1e20), "decimal(38,6)").alias("large"), truncate_double(F.lit(-2.7), "int").alias("small"),
        truncate_double(F.lit(float("inf"))).alias("endless"), truncate_number_text(F.lit("12\n")).alias("number"),
        text_to_date(F.lit("2020-01-02\n")).alias("day")).first()
    assert int(row.large) == 10**20 and row.small == -2
    assert row.endless is None and row.number is None and row.day is None


def test_a_long_chain_is_one_component(spark, tmp_path):
    chain = spark.range(1, 1001).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(spark, chain, str(tmp_path))
    assert found.count() == 1000 and {r.group_id for r in found.collect()} == {0}
    assert len(list(tmp_path.iterdir())) <= 20


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/sf0.001/property_records.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "property_records.parquet"))
    folder, file = (sorted(map(tuple, jobs.stream_hourly_fetch_counts(spark, d).collect()))
                    for d in (str(tmp_path), f"{data_dir}/sf0.001"))
    assert folder == file and folder
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "absent", table.schema)
