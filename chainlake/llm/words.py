"""Vectorised word hashing of Arrow text columns.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  UTF-8 never
uses these bytes inside another character, so words are found on raw bytes.

Each word gets the 64-bit polynomial hash of its bytes, read off a running sum:
the bytes are weighted with powers of an odd constant, whose inverse (modulo
2^64) shifts the sum between two word borders back to position zero.  A batch is
hashed in a few passes of numpy, with no Python object per word.  Such sums can agree for
long words of regular structure, so words of more than 64 bytes, which are rare, get a
BLAKE2 digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
GRAM_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
GRAM_INVERSE = np.uint64(pow(0xC2B2AE3D27D4EB4F, -1, 1 << 64))
# Texts are hashed in blocks of about this many bytes, which bounds the memory
# of the temporary arrays; a single longer text is a block of its own.
BLOCK_BYTES = 1 << 20
LONG_WORD = 64

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class WordBlock:
    """The words of the texts ``first .. first + len(offsets) - 2`` of a column.

    ``offsets[i]:offsets[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, ``text_start`` where each text begins.
    """

    first: int
    offsets: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def stems(self, size: int) -> np.ndarray:
        """The first ``size`` (at most 7) bytes of each word as a number, so that
        inflected forms of a word agree."""
        out = np.zeros(len(self.start), dtype=np.uint64)
        for i in range(size):
            at = self.start + i
            byte = self.data[np.minimum(at, len(self.data) - 1)].astype(np.uint64) if len(at) else out
            out = (out << np.uint64(8)) | np.where(at < self.end, byte, np.uint64(0))
        return out

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for integers sorting beats ``np.unique`` by far."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of the base and of its inverse, kept for blocks of the usual size."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 2 * BLOCK_BYTES:
            return _powers(BASE, n), _powers(BASE_INVERSE, n)
        if n > len(self.up):
            self.up, self.down = (_powers(b, 2 * BLOCK_BYTES) for b in (BASE, BASE_INVERSE))
        return self.up[:n], self.down[:n]


_POWERS = _PowerTable()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if large else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64) if where else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def plain_words() -> np.ndarray:
    """Byte table that lowers ASCII letters and turns ASCII punctuation into spaces."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        char = chr(code)
        table[code] = ord(char.lower()) if char.isalnum() else 32
    return table


PLAIN = plain_words()


def word_blocks(column: pa.Array | pa.ChunkedArray, table: np.ndarray | None = None) -> Iterator[WordBlock]:
    """The hashed words of every text, in blocks of bounded size and in row order.

    ``table`` replaces each byte first, as :data:`PLAIN` does to ignore case and
    punctuation.
    """
    data, offsets = text_bytes(column)
    n, first = len(offsets) - 1, 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, n)
        part = data[offsets[first]:offsets[last]]
        yield _hash_block(first, part if table is None else table[part], offsets[first:last + 1] - offsets[first])
        first = last


def _hash_block(first: int, data: np.ndarray, offsets: np.ndarray) -> WordBlock:
    if not len(data):
        none = np.zeros(0, np.int64)
        return WordBlock(first, np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none, data, offsets)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]  # a word never spans two texts
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return WordBlock(first, np.searchsorted(start, offsets), hashes, start, end, data, offsets)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words that start at each position (the last
    ``n - 1`` positions have none)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for i in range(1, n):
        out *= GRAM_BASE
        out += hashes[i:i + count]
    return mix(out)


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Like :func:`gram_hashes`, at a cost that does not depend on ``n``: the hash of a
    window is the difference of two running sums."""
    up, down = _powers(GRAM_BASE, len(hashes)), _powers(GRAM_INVERSE, len(hashes))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])
    return (total[n:] - total[:-n]) * down[:max(len(hashes) - n + 1, 0)]


def gram_owner(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``n`` consecutive words of one text start, and the text of each."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(owner)) - before[owner] + offsets[:-1][owner], owner
