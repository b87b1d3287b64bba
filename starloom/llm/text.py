"""Words, shingles and q-grams of whole text columns, as numpy arrays.

Texts arrive in Arrow batches. They are taken in blocks of about a megabyte, with one
space after each text, so that every step is a few array operations over many texts
and memory stays small. A text longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15 | 1
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

#: True for every byte of a word: all but space, tab, newlines, vertical tab and form feed.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: True for ASCII letters and digits and for every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(starts) - 1`` of a batch; ``starts`` ends with len(data)."""

    first: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Start and end byte of each word; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a text column's UTF-8 bytes; a NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        own = bounds[first:last + 1] - bounds[first]
        block = np.insert(data[bounds[first]:bounds[last]], own[1:], 32)
        yield Block(first, block, own + np.arange(len(own)))
        first = last


def split_words(block: Block, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of word bytes in each text."""
    inside = np.zeros(len(block.data) + 1, dtype=bool)
    np.take(word_bytes, block.data, out=inside[1:])
    inside[block.starts[1:]] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Words(starts, ends, np.searchsorted(starts, block.starts))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, as far as needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            factors = np.ones((2, max(n, BLOCK_BYTES * 5 // 4)), dtype=np.uint64)
            factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
            cls.up, cls.down = np.multiply.accumulate(factors, axis=1)
        return cls.up[:n], cls.down[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX_1
    values ^= values >> np.uint64(33)
    values *= _MIX_2
    values ^= values >> np.uint64(33)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes have equal hashes anywhere."""
    up, down = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's bounds among them.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    position, stop = np.arange(len(hashes)), np.repeat(bounds[1:], counts)
    out = np.zeros(len(hashes), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        out = out * _SHINGLE_BASE + np.where(position + k < stop, padded[k:k + len(hashes)], np.uint64(0))
    whole = position < np.maximum(stop - size + 1, np.repeat(bounds[:-1], counts) + 1)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(out[whole]), np.concatenate([[0], np.cumsum(made)])
