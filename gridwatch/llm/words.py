"""Words of whole Arrow text columns as numpy arrays.

A word is a run of characters other than the six ASCII white-space ones. The
functions here work on a column's bytes at once instead of row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Regular expression of one word, for Spark and Python alike.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once. The tables of powers are twice as long and stay in memory.
_BLOCK = 1 << 16


@dataclass
class Words:
    """Where the words of a column lie. Row ``r`` has words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and its rows' offsets in them; nulls are empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """Words of each row; ``gaps`` tells for each byte value whether it lies between words."""
    data, offsets = column_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    space = gaps[data]
    solid = ~space
    begins, finishes = solid.copy(), solid.copy()
    begins[1:] &= space[:-1]
    finishes[:-1] &= space[1:]
    # A row's first and last byte border on nothing, whatever the next row holds.
    heads = offsets[offsets < len(data)]
    begins[heads] = solid[heads]
    tails = offsets[offsets > 0] - 1
    finishes[tails] = solid[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < size:
        size = max(size, 2 * _BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums of a polynomial over the bytes."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        stop = max(at + 1, int(np.searchsorted(words.starts, low + _BLOCK)))
        part = words.data[low:words.ends[stop - 1]]
        up, down = power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        begin, end = words.starts[at:stop] - low, words.ends[at:stop] - low
        out[at:stop] = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        at = stop
    return out


def hash_runs(hashes: np.ndarray, length: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    count = max(0, len(hashes) - length + 1)
    run = np.zeros(count, np.uint64)
    for k in range(length):
        run = run * np.uint64(factor) + hashes[k:k + count]
    return mix(run)


def pieces(batch: pa.RecordBatch, text: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most_bytes`` of text each; a longer text comes alone."""
    sizes = np.asarray(pc.binary_length(batch[text]).fill_null(0))
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + most_bytes, "right")))
        yield batch.slice(at, stop - at)
        at = stop
