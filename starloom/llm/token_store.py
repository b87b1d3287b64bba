"""Token ids of a corpus in wavelet-matrix files.

A file holds the ids of a run of documents as bit planes, from the highest bit to the
lowest. Each plane lists one bit of every id, in the order that sorting by the higher bits
gives, with counts of the ones before every 512 bits. So one file of about the size of the
packed ids answers which id stands at a place, how often an id occurs before a place and
where its k-th occurrence is, without being unpacked.

``write_token_store`` encodes texts with a tokenizer of the ``tokenizers`` library and writes
such files in ascending id order; ``read_documents`` reads the ids back document by document.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.shared_files import shared_path
from starloom.session import new_work_dir

END_ID = 1
#: A file is closed once it holds so many ids; a longer text makes a longer file.
FILE_TOKENS = 4 << 20
#: About so much text is encoded at once: enough for words to repeat, and little beside a task's memory.
ENCODED_BYTES = 4 << 20
_MAGIC, _SUPER = b"WAVELET1", 512
#: Latin letters, but for the one whose lower case is two characters, and ASCII punctuation.
_LATIN, _MARKS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]", "[!-/:-@\\[-`{-~]"
_LATIN_WORD = f"^(?P<letters>{_LATIN}+)(?P<after>{_MARKS}*)$"
_LATIN_PIECE = re.compile(f"{_LATIN}+|{_MARKS}+")
_PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: How byte-level models write a byte: printable ones as themselves, the others from 256 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_PLAIN_BYTES)))}


class WaveletMatrix:
    """Bit planes over a sequence of small numbers, with rank and select."""

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray):
        """``planes``: packed bits, a row for each bit from the highest; ``ranks``: ones before each 512 bits."""
        self.size, self.planes, self.ranks = size, planes, ranks
        self.bits = len(planes)
        self.zeros = [size - self._ones(b, size) for b in range(self.bits)]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        width = -(-len(ids) // _SUPER) * _SUPER // 8
        planes = np.zeros((bits, width), dtype=np.uint8)
        order = ids
        for b in range(bits):
            ones = (order >> (bits - 1 - b)) & 1 != 0
            packed = np.packbits(ones, bitorder="little")
            planes[b, :len(packed)] = packed
            order = np.concatenate([order[~ones], order[ones]])
        counts = np.bitwise_count(planes.reshape(bits, -1, _SUPER // 8)).sum(axis=2, dtype=np.uint64)
        ranks = np.zeros((bits, counts.shape[1] + 1), dtype=np.uint64)
        np.cumsum(counts, axis=1, out=ranks[:, 1:])
        return cls(len(ids), planes, ranks)

    def _ones(self, plane: int, end: int) -> int:
        """Ones before a place of a plane."""
        block, rest = divmod(end, _SUPER)
        start = block * (_SUPER // 8)
        part = self.planes[plane, start:start + (rest + 7) // 8].copy()
        if rest % 8:
            part[-1] &= (1 << rest % 8) - 1
        return int(self.ranks[plane, block]) + int(np.bitwise_count(part).sum())

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane, at >> 3]) >> (at & 7) & 1

    def access(self, at: int) -> int:
        """The number at a place."""
        value = 0
        for b in range(self.bits):
            bit = self._bit(b, at)
            value, ones = value << 1 | bit, self._ones(b, at)
            at = self.zeros[b] + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``end`` stand under the last plane."""
        start = 0
        for b in range(self.bits):
            first, last = self._ones(b, start), self._ones(b, end)
            if value >> (self.bits - 1 - b) & 1:
                start, end = self.zeros[b] + first, self.zeros[b] + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before ``end`` (by default anywhere)."""
        if value < 0 or value >> self.bits:
            return 0
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of a value, from 0; IndexError if there is none."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"{value} occurs {self.count(value)} times")
        at = self._range(value, self.size)[0] + k
        for b in reversed(range(self.bits)):
            one = value >> (self.bits - 1 - b) & 1
            at = self._select(b, at - self.zeros[b] if one else at, one)
        return at

    def _select(self, plane: int, k: int, bit: int) -> int:
        """The place of the k-th zero or one of a plane."""
        ranks = self.ranks[plane]
        before = ranks if bit else np.arange(len(ranks), dtype=np.uint64) * np.uint64(_SUPER) - ranks
        block = int(np.searchsorted(before, k, "right")) - 1
        start = block * (_SUPER // 8)
        bits = np.unpackbits(self.planes[plane, start:start + _SUPER // 8], bitorder="little")
        return block * _SUPER + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def values(self) -> np.ndarray:
        """All numbers, unpacked from the lowest plane up."""
        order = np.zeros(self.size, dtype=np.uint32 if self.bits > 16 else np.uint16)
        for b in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[b], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(order)
            above[~ones] = order[:self.zeros[b]]
            above[ones] = order[self.zeros[b]:] | order.dtype.type(1 << (self.bits - 1 - b))
            order = above
        return order


class TokenFile:
    """One file: the documents' ids and ends, and the wavelet matrix of their token ids."""

    def __init__(self, ids: list, ends: np.ndarray, tokens: WaveletMatrix):
        self.ids, self.ends, self.tokens = ids, ends, tokens

    def to_bytes(self) -> bytes:
        planes, ranks = self.tokens.planes, self.tokens.ranks
        head = json.dumps({"ids": self.ids, "size": self.tokens.size, "planes": planes.shape, "ranks": ranks.shape}).encode()
        return b"".join([_MAGIC, len(head).to_bytes(8, "little"), head, self.ends.astype("<u8").tobytes(),
                         ranks.astype("<u8").tobytes(), planes.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        if data[:8] != _MAGIC:
            raise ValueError("not a token file")
        at = 16 + int.from_bytes(data[8:16], "little")
        head = json.loads(data[16:at])
        ends = np.frombuffer(data, "<u8", len(head["ids"]), at)
        ranks = np.frombuffer(data, "<u8", int(np.prod(head["ranks"])), at + ends.nbytes).reshape(head["ranks"])
        planes = np.frombuffer(data, np.uint8, offset=at + ends.nbytes + ranks.nbytes).reshape(head["planes"])
        return cls(head["ids"], ends, WaveletMatrix(head["size"], planes, ranks))


class WordEncoder:
    """Encodes texts word by word, each distinct word of a batch once.

    This gives the ids of the whole text for tokenizers that drop white space and split at
    it, such as BPE with word ends. The few control characters that Python takes for white
    space and tokenizers do not are left to the tokenizer.

    Lower-case byte-level models that part words from punctuation get Latin words and the
    punctuation after them one by one, so the same word is looked up once however it ends.
    Whether a tokenizer is of this kind is tried on a few words. The ids of these pieces, or
    else of whole words, are remembered from batch to batch.
    """

    _made: dict[str, WordEncoder] = {}
    _ODD = "\x1c\x1d\x1e\x1f"
    _TRIED = ("Word", "Caf\u00c9s...", "stra\u00dfe,***", "dogs'", "I", "na\u00efve_")

    def __init__(self, path: str, most_words: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.most_words, self.known, self.in_pieces = self.tokenizer.model, most_words, {}, True
        self.in_pieces = self.encode(list(self._TRIED)) == self._whole(list(self._TRIED))
        self.known.clear()

    @classmethod
    def get(cls, path: str) -> WordEncoder:
        """The encoder of this process, made once."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _whole(self, texts: list[str]) -> list[bytes]:
        """The ids that the tokenizer gives."""
        return [np.array(found.ids, "<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece(self, text: str) -> bytes:
        """The ids of lower-case Latin letters, or of punctuation."""
        letters = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        found = self.model.tokenize(letters)
        return struct.pack(f"<{len(found)}I", *[t.id for t in found])

    def _look_up(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of distinct words or pieces."""
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        found = [self.known.get(text) for text in texts]
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(new) > self.most_words:
            self.known.clear()
        rest = []
        for i in new:
            if self.in_pieces and _LATIN_PIECE.fullmatch(texts[i]):
                found[i] = self._piece(texts[i])
            else:
                rest.append(i)
        for i, ids in zip(rest, self._whole([texts[i] for i in rest])):
            found[i] = ids
        self.known.update((texts[i], found[i]) for i in new)
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), "<u4"))

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of distinct words."""
        if not self.in_pieces:
            return self._look_up(words)
        parts = pc.extract_regex(words, _LATIN_WORD)  # NULL for other words, which stay whole
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "letters")), words)
        after = pc.coalesce(pc.struct_field(parts, "after"), "")
        pieces = pa.concat_arrays([letters, after]).dictionary_encode()
        in_turn = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._look_up(pieces.dictionary).take(pa.array(in_turn))
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        words = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        distinct = words.flatten().dictionary_encode()
        found = self._words(distinct.dictionary).take(distinct.indices)
        ends, ids = found.offsets.to_numpy()[words.offsets.to_numpy()], found.values.to_numpy()
        out = [ids[start:end].tobytes() for start, end in zip(ends[:-1], ends[1:])]
        for i, text in enumerate(texts):
            if any(c in text for c in self._ODD):
                out[i] = self._whole([text])[0]
        return out


def write_token_store(spark: SparkSession, docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, file_tokens: int = FILE_TOKENS,
                      path: str | None = None) -> DataFrame:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending id order.

    ``tokenizer`` is the path of a tokenizer file that every machine has; it must drop white
    space. Returns (file, first_token, tokens, documents), a row for each file in order. A NULL
    text is empty; NULL ids come first, and rows with the same id stand beside each other.
    Ids are whole numbers or strings.
    """
    work = new_work_dir(spark, "tokens")
    folder = path or f"{work}/files"

    def write(batches):
        encoder, ids, parts, size, number = WordEncoder.get(tokenizer), [], [], 0, 0
        system, base = shared_path(folder)
        system.create_dir(base, recursive=True)
        end = np.array([end_id], "<u4").tobytes()

        def close():
            nonlocal ids, parts, size, number
            tokens = np.frombuffer(b"".join(parts), "<u4")
            if not len(tokens) or tokens.max() < 1 << 16:
                tokens = tokens.astype(np.uint16)
            ends = np.cumsum([len(p) // 4 for p in parts], dtype=np.uint64)
            name = f"{uuid.uuid4().hex}.tokens"  # a task that runs again writes other files
            with system.open_output_stream(f"{base}/{name}") as out:
                out.write(TokenFile(ids, ends, WaveletMatrix.build(tokens)).to_bytes())
            row = pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([size], pa.int64()), pa.array([len(ids)], pa.int64())], ["file", "part", "number", "tokens", "documents"])
            ids, parts, size, number = [], [], 0, number + 1
            return row

        for batch in batches:
            rows = max(len(batch) * ENCODED_BYTES // max(batch.nbytes, 1), 1)
            for at in range(0, len(batch), rows):
                some = batch.slice(at, rows)
                for doc, found in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids.append(doc)
                    parts.append(found + end)
                    size += len(parts[-1]) // 4
                    if size >= file_tokens:
                        yield close()
        if ids:
            yield close()

    (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(write, "file string, part int, number int, tokens long, documents long").write.parquet(f"{work}/list"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{work}/list").select(
        F.concat(F.lit(f"{folder}/"), "file").alias("file"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"),
        "tokens", "documents")


def read_documents(files: DataFrame, summarize: Callable[[np.ndarray], dict], schema: str, id_type: str = "long") -> DataFrame:
    """(id, start, n_tokens, and what ``summarize`` makes of the ids) for every document of the files.

    ``files`` is what ``write_token_store`` returned. ``start`` counts the ids of all
    documents before. ``schema`` names and types the keys of ``summarize``'s result.
    """
    columns = f"id {id_type}, start long, n_tokens long, {schema}"

    arrow = to_arrow_schema(StructType.fromDDL(columns))

    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, path = shared_path(file)
                with system.open_input_file(path) as source:
                    stored = TokenFile.from_bytes(source.read())
                tokens, start, rows = stored.tokens.values(), 0, []
                for doc, end in zip(stored.ids, stored.ends.tolist()):
                    rows.append({"id": doc, "start": first + start, "n_tokens": end - start} | summarize(tokens[start:end]))
                    start = end
                yield from pa.Table.from_pylist(rows, schema=arrow).to_batches()

    # The list of files is small, so without a number Spark would give all of them to one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return files.select("file", "first_token").repartition(tasks, "file").mapInArrow(read, columns)
