"""Streaming star load: stop after one micro-batch, resume, and get the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from starloom.plans.property_model import RECORD_SCHEMA
from starloom.streaming.runner import run_until_caught_up, stream_table
from starloom.streaming.star_stream import StreamingStarLoad
from tests.test_etl_brute_force import _normal_row, expected_tables


def test_stream_load_resumes_across_batches(spark, data_dir):
    folder = f"{data_dir}/odd"
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/property_records.parquet")
    work = tempfile.mkdtemp(prefix="starloom-stream-")
    # The table's rows split into three files, so the stream sees three micro-batches.
    records.repartition(3, F.col("src_ord") % 3).write.parquet(f"{work}/source")
    stream = (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(f"{work}/source"))
    load = StreamingStarLoad(spark, f"{work}/tables")
    checkpoint = f"{work}/checkpoint"
    first = (stream.writeStream.foreachBatch(load.handle_batch).option("checkpointLocation", checkpoint)
             .trigger(once=True).start())
    first.awaitTermination()
    after_one = load.fact_log.read().count()
    run_until_caught_up(stream, load.handle_batch, checkpoint)
    run_until_caught_up(stream, load.handle_batch, checkpoint)
    rows = [r.asDict() for r in records.collect()]
    _, fact = expected_tables(rows)
    assert 0 < after_one < len(rows)
    got = {r.id: _normal_row(tuple(r)[4:]) for r in load.fact().collect()}
    assert got == {k: _normal_row(v[4:]) for k, v in fact.items()}
    assert load.fact_log.read().count() == load.fact_log.read().select("src_ord").distinct().count()
    for name, key in (("dim_location", "location_id"), ("dim_sale", "sales_id"), ("dim_features", "features_id")):
        keys = [r[0] for r in load.dimension(name).select(key).collect()]
        assert len(keys) == len(set(keys))
        used = {r[0] for r in load.fact().select(key).collect()}
        assert used <= set(keys)


def test_batches_follow_the_size_of_the_files(spark, tmp_path):
    """Many small files are one micro-batch; with a low limit each file is one."""
    table = spark.range(60).repartition(6)
    table.write.parquet(f"{tmp_path}/numbers.parquet")
    for name, limit, expected in (("default", {}, 1), ("low", {"bytes_per_batch": 1}, 6)):
        taken = []
        stream = stream_table(spark, str(tmp_path), "numbers", table.schema, **limit)
        run_until_caught_up(stream, lambda batch, _: taken.append(batch.count()), f"{tmp_path}/checkpoint-{name}")
        assert (len(taken), sum(taken)) == (expected, 60)
