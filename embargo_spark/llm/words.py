"""Words of many texts at once: byte positions and 64-bit hashes as numpy arrays.

Arrow hands a task its texts as one buffer of UTF-8 bytes plus offsets.  The
functions here work on that buffer directly, a few million bytes at a time, so
a task needs a bounded amount of memory however many rows a batch holds (one
text longer than the bound is handled whole).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random 64-bit value for each byte, and an odd multiplier with its inverse modulo 2**64.
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@dataclass
class Words:
    """Texts laid end to end in ``data``; text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``starts``, ``ends`` are the words' byte positions and ``text`` the index of
    the text each word belongs to.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word; one more entry closes the last text."""
        return np.searchsorted(self.text, np.arange(len(self.offsets)))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into slices of about ``limit`` bytes; yields first row and slice."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of a ``large_string`` array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    bounds = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before[bounds] = False
    after[bounds - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for many ranges: equal contents give equal hashes wherever they stand."""
    powers = np.full(len(values) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    back = np.full(len(values) + 1, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_ranges(_BYTE_VALUE[words.data], words.starts, words.ends)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    return hash_ranges(_BYTE_VALUE[data], starts, ends)
