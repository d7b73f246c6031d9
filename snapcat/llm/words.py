"""Words and word n-grams of whole Arrow text columns, hashed with array arithmetic.

A word is a run of bytes other than the blank and the control characters 9 to 13, which is the
same in UTF-8 bytes and in characters.  Every function here works on the bytes of many documents
at once, so no Python code runs per word.  Hashes have 64 bits: two different words or n-grams
of a corpus share one with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; arrays of eight bytes for each of them are held.
SLICE_BYTES = 1 << 19

_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = int(_SEED.integers(0, 2**63, dtype=np.uint64)) * 8 + 5 & (2**64 - 1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            self.up, self.down = (np.full(size, b, np.uint64) for b in (self.base, self.inverse))
            for x in (self.up, self.down):
                x[0] = 1
                np.cumprod(x, out=x)
        return self.up[:n], self.down[:n]


_POWERS = _Powers(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Texts of some rows: their bytes end to end, and where each row begins (one more entry than rows)."""

    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of some texts in order: byte ranges, hashes, and the first word of each row (one more than rows)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text comes alone.  Null is empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, raw, data = texts.buffers()
    offsets = np.frombuffer(raw, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at), Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def words(texts: Texts, lower: bool = False, plain: bool = False) -> Words:
    """Words of the texts; ``lower`` treats the letters A to Z as a to z, ``plain`` all ASCII signs as blanks."""
    data, n = texts.data, len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~(_NO_LETTER if plain else _BLANK)[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = texts.offsets[1:-1]
    cut = cut[(cut > 0) & (cut < n)]
    begins[cut] = inside[cut + 1]
    ends[cut - 1] = inside[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * up[:n], out=total[1:])
    return Words(start, end, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, texts.offsets))


def sequence_hashes(found: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences from ``begin`` to before ``end``."""
    n = len(found.hash)
    up, down = _POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(found.hash * up[:n], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def ngrams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each run's first word."""
    if len(found.hash) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = found.row
    at = np.flatnonzero(row[:len(row) - size + 1] == row[size - 1:])
    return sequence_hashes(found, at, at + size), at


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row in ascending order, and where each row's begin.

    A row with fewer words than ``size`` has its whole word sequence as the only one; a row without words has none.
    """
    values, at = ngrams(found, size)
    row = found.row[at]
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = sequence_hashes(found, found.first[short], found.first[short + 1])
        values, row = np.concatenate((values, whole)), np.concatenate((row, short))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[keep], row[keep]
    return values, np.searchsorted(row, np.arange(len(counts) + 1))

