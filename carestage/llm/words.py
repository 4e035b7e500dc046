"""Hash the words of many texts at once.

A word is a longest run of bytes other than blanks and the control characters
9 to 13.  Texts arrive as Arrow string columns; words are found and hashed on
the column's own buffer, so no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled in one go; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all bits (a bijection)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def numbers(seed: int, n: int) -> np.ndarray:
    """n reproducible 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 20)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE = numbers(1, 256)
_BASE, _GRAM_BASE = (int(x) | 1 for x in numbers(2, 2))
_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if _powers["n"] < n:
        size = max(n, CHUNK_BYTES + 1)
        with np.errstate(over="ignore"):
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                _powers[name] = np.multiply.accumulate(table)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts: those of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, one after the other
    first: np.ndarray
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def texts_as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string column into row ranges of about ``limit`` bytes."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    begin, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += int(n)
    if begin < len(column):
        yield begin, len(column)


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the run of 64-bit numbers from each start to its end."""
    up, down = _power_tables(len(values) + 1)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return mix((sums[end] - sums[start]) * down[start])


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to its end."""
    return hash_runs(_BYTE[data], start, end)


def ragged_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start[i] ... start[i] + length[i] - 1`` of every i, in order."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` maps A-Z to a-z first."""
    data, offsets = texts_as_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # two texts that touch inside a word are two words
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = ends[joints] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, np.searchsorted(start, offsets), start, end, hash_ranges(data, start, end))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of k consecutive words (also those across texts)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = hashes[:n].copy()
        for j in range(1, k):
            total = total * np.uint64(_GRAM_BASE) + hashes[j : j + n]
        return mix(total)
