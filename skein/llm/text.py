"""Vectorized word hashing over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words and sequences of words get 64-bit hashes from
prefix sums of a polynomial over random byte weights, so a slice of many
documents costs a few numpy passes and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at a time; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20260302)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd 64-bit base, grown as longer inputs need them."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            out = np.full(max(n, 2 * len(self.table)), self.base, dtype=np.uint64)
            out[0] = 1
            self.table = np.multiply.accumulate(out)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of positions."""
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _DOWN.upto(len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive documents: hashes, byte spans in ``data``, and where each document begins."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # position of each document's first word, and the number of words
    offsets: np.ndarray  # byte position of each document, and the number of bytes
    row: int

    def __len__(self) -> int:
        return len(self.first) - 1


def word_slices(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _SPACE) -> Iterator[Words]:
    """Split and hash the words of ``texts`` (null: none), slice by slice.

    ``between`` tells for each byte whether it lies between words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    weights = _FOLDED if fold_case else _BYTE
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    blob = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        data, offsets = blob[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        inside = ~between[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        hashes = sequence_hashes(weights[data], starts, ends)
        yield Words(data, hashes, starts, ends, np.searchsorted(starts, offsets), offsets, row)
        row = end


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers that Spark stores."""
    return x.view(np.int64)
