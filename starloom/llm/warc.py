"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record, and
``df.write.format("warc").mode("append").save(folder)`` writes them. Call ``register_warc``
first.

Reading plans partitions of whole files of similar total size. Conditions on record type,
record id, target URI, reference and digest are tested on the record headers, which are
decoded first; the payload of a record that fails, or of every record if the schema given to
``spark.read.schema`` has no ``payload``, is passed over. Archives written here note the
compressed length of each record in its gzip header, so passing over is a seek.
"""

from __future__ import annotations

import datetime
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage)
from pyspark.sql.types import StructType

from starloom.llm.shared_files import shared_path

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
_ARROW = {"payload_bytes": pa.int64(), "payload": pa.binary()}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMMITTED = "_committed-"
PARTITION_BYTES, FILE_BYTES, BATCH_BYTES = 64 << 20, 256 << 20, 8 << 20


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand it filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    """Options: path; ``partition_bytes`` (reading) and ``file_bytes`` (writing)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to; write to a new folder")
        return WarcWriter(self.options)


# Writing


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives under names of their own; only those of a finished job are listed as committed."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = shared_path(self.path)
        system.create_dir(folder, recursive=True)
        files, out = [], None
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for i in range(len(batch)):
                record = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                if out is None or out.tell() >= self.file_bytes:
                    if out is not None:
                        out.close()
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(_member(_record(record, now)))
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = shared_path(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{_COMMITTED}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m is not None for name in m.files]).encode())


def _clean(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _record(row: dict, now: str) -> bytes:
    """One record; a revisit keeps the HTTP headers, with the length of the payload it stands for."""
    payload, kind = row.get("payload") or b"", row.get("record_type") or "response"
    length = row.get("payload_bytes")
    length = len(payload) if length is None or kind != "revisit" else length
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_clean(row.get('record_id') or f'urn:uuid:{uuid.uuid4()}')}>",
             f"WARC-Date: {row.get('date') or now}", "Content-Type: application/http; msgtype=response"]
    if row.get("target_uri") is not None:
        lines.append(f"WARC-Target-URI: {_clean(row['target_uri'])}")
    if row.get("payload_digest") is not None:
        lines.append(f"WARC-Payload-Digest: {row['payload_digest']}")
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{_clean(row['refers_to'])}>", f"WARC-Profile: {_PROFILE}"]
    else:
        block += payload
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member whose header tells its own length and the record's (the ``sl`` field)."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


# Reading


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Partitions of whole files; see the module's text for what is passed over."""

    def __init__(self, schema: StructType, options: dict):
        self.path, self.columns = options["path"], schema.names
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            kind = {EqualTo: "in", In: "in", StringStartsWith: "starts"}.get(type(f))
            if column in _HEADERS and kind:
                wanted = f.value if kind == "starts" or isinstance(f, In) else (f.value,)
                self.tests.append((column, kind, wanted))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, folder = shared_path(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=False)) if system.get_file_info(folder).type == fs.FileType.Directory else [system.get_file_info(folder)]
        lists = [f for f in found if f.base_name.startswith(_COMMITTED)]
        names = set()
        for f in lists:
            with system.open_input_stream(f.path) as source:
                names |= set(json.loads(source.read()))
        files = [f for f in found if (f.base_name in names if lists else f.base_name.endswith((".warc", ".warc.gz")))]
        parts, size = [], self.partition_bytes
        for f in sorted(files, key=lambda f: f.base_name):
            if size + f.size > self.partition_bytes:
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(f.path)
            size += f.size
        return parts or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = shared_path(self.path)
        types = [_ARROW.get(c, pa.string()) for c in self.columns]
        rows, size = [], 0

        def batch():
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], self.columns)

        for path in partition.paths:
            with system.open_input_file(path) as source:
                for record in read_records(source, self._wanted, "payload" in self.columns):
                    rows.append([record[c] for c in self.columns])
                    size += 500 + len(record["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    def _wanted(self, record: dict) -> bool:
        return all(record[c] is not None and (record[c] in value if kind == "in" else record[c].startswith(value))
                   for c, kind, value in self.tests)


def read_records(source, wanted=lambda record: True, with_payload: bool = True) -> Iterator[dict]:
    """The records of one open archive: plain, compressed record by record, or in longer gzip streams."""
    at, end = 0, source.size()
    while at is None or at < end:
        if at is not None:  # otherwise the record before did not end its stream
            head = source.read_at(min(24, end - at), at)
            stream = _Member(source, at, end, head) if head[:2] == b"\x1f\x8b" else _Plain(source, at)
        lines = stream.until_blank_line()
        if not lines.strip():
            break
        headers = _headers(lines)
        record = {c: _bare(headers.get(h)) for c, h in _HEADERS.items()} | {"payload": None, "payload_bytes": None}
        length = int(headers.get("content-length", 0))
        if wanted(record):
            http = headers.get("content-type", "").startswith("application/http")
            inner = stream.until_blank_line() if http and length else b""
            left = length - len(inner)
            told = _headers(inner).get("content-length")
            record["payload_bytes"] = int(told) if told and record["record_type"] == "revisit" else left
            if with_payload and record["record_type"] != "revisit":
                record["payload"] = stream.take(left)
            yield record
        at = stream.after(len(lines) + length + 4)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(value: str | None) -> str | None:
    return value[1:-1] if value and value[0] == "<" and value[-1] == ">" else value


class _Plain:
    """An uncompressed record, read as far as asked for."""

    def __init__(self, source, at: int):
        self.source, self.start, self.at = source, at, at

    def take(self, n: int) -> bytes:
        data = self.source.read_at(n, self.at)
        self.at += len(data)
        return data

    def until_blank_line(self) -> bytes:
        found = io.BytesIO()
        while True:
            part = self.source.read_at(2048, self.at + found.tell())
            found.write(part)
            cut = found.getvalue().find(b"\r\n\r\n")
            if cut >= 0 or not part:
                return self.take(cut + 4 if cut >= 0 else found.tell())

    def after(self, length: int) -> int:
        return self.start + length


class _Member:
    """A gzip member of one or more records, decoded as far as asked for."""

    def __init__(self, source, at: int, end: int, head: bytes):
        self.source, self.end, self.at = source, end, at
        self.next = at + struct.unpack("<I", head[16:20])[0] if len(head) == 24 and head[3] & 4 and head[12:14] == b"sl" else None
        self.unpack, self.ready, self.taken = zlib.decompressobj(31), b"", 0

    def _more(self, n: int) -> bool:
        """Decode up to n more bytes."""
        waiting = self.unpack.unconsumed_tail
        if not waiting and not self.unpack.eof:
            limit = (self.next or self.end) - self.at
            waiting = self.source.read_at(min(limit, 1 << 16), self.at)
            self.at += len(waiting)
        if self.unpack.eof or not waiting:
            return False
        self.ready += self.unpack.decompress(waiting, n)
        return True

    def take(self, n: int) -> bytes:
        parts, size = [self.ready], len(self.ready)
        self.ready = b""
        while size < n and self._more(max(n - size, 1)):
            parts.append(self.ready)
            size += len(self.ready)
            self.ready = b""
        data = b"".join(parts)
        self.ready = data[n:]
        self.taken += len(data[:n])
        return data[:n]

    def until_blank_line(self) -> bytes:
        while (cut := self.ready.find(b"\r\n\r\n")) < 0 and self._more(2048):
            pass
        return self.take(cut + 4 if cut >= 0 else len(self.ready))

    def after(self, length: int) -> int | None:
        """Where the next member starts; None if this one holds another record, which is then read next."""
        if self.next is not None:
            return self.next
        while self.taken < length and self.take(min(length - self.taken, 1 << 16)):
            pass
        self.taken = 0
        while not self.ready and self._more(1 << 16):
            pass
        return None if self.ready else self.at - len(self.unpack.unused_data)
