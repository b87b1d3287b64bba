"""Archives in long gzip streams, and documents that already have a shard column."""

from __future__ import annotations

import gzip

import corpus_pipeline
import pytest
from pyarrow import fs

from starloom.llm.warc import read_records


def _record(n: int, payload: bytes) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{n}>\r\nContent-Type: text/plain\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("with_payload", [True, False])
def test_all_records_of_a_gzip_stream_are_read(tmp_path, with_payload):
    payloads = [b"first", b"", bytes(range(256)) * 900, b"\r\n\r\n", b"last", b"next member", b"z" * 70_000]
    records = [_record(n, p) for n, p in enumerate(payloads)]
    path = tmp_path / "stream.warc.gz"
    path.write_bytes(gzip.compress(b"".join(records[:5])) + gzip.compress(records[5]) + gzip.compress(records[6]))
    with fs.LocalFileSystem().open_input_file(str(path)) as source:
        found = [r["payload"] for r in read_records(source, with_payload=with_payload)]
        assert found == (payloads if with_payload else [None] * 7)
        wanted = read_records(source, lambda r: r["record_id"] in ("urn:2", "urn:5"))
        assert [r["payload"] for r in wanted] == [payloads[2], payloads[5]]


def test_columns_named_like_the_new_ones_survive(spark):
    docs = spark.createDataFrame([(i, "text", f"s{i}") for i in range(20)], "doc_id long, text string, shard string")
    shuffled = corpus_pipeline.shuffle_into_shards(spark, docs, "")
    assert shuffled.columns == ["doc_id", "text", "shard", "shuffled_shard", "slot"]
    assert sorted((r.doc_id, r.shard) for r in shuffled.collect()) == [(i, f"s{i}") for i in range(20)]
