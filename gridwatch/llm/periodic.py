"""Runs of periodic text: stretches of words that repeat with a fixed period.

A run with period p holds a block of at least p words that occurs again p
words later, and nowhere between. So blocks of dyadic lengths are taken at
positions half a block apart, and the next occurrence of each within the window
behind it is looked up: equal blocks are neighbours in the suffix array, and a
wavelet tree over that range finds the smallest position after a given one.
Within such a window the occurrences form an arithmetic progression, whose
difference is the candidate period. Comparing names of equal blocks
then extends each candidate to both sides as far as the period holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridwatch.llm.words import Words, hash_words, mix, pieces, split_words

#: Shortest block looked up. It fits every run of six words and four periods up to its own length.
SHORTEST = 4


@dataclass
class Suffixes:
    """Positions sorted by the words that follow them within their row.

    ``names[k][i]`` is the place in ``order`` at which the positions begin whose 2^k words equal those at ``i``.
    """

    order: np.ndarray
    names: list[np.ndarray]


def sort_suffixes(keys: np.ndarray, row_ends: np.ndarray) -> Suffixes:
    """Prefix doubling until all blocks differ; ``row_ends`` has the end of each position's row.

    ``keys`` are equal for equal words of one row only.
    """
    count = len(keys)
    order = np.argsort(keys, kind="stable").astype(np.int32)
    name = np.empty(count, np.int32)
    slots, values, length, names = np.arange(count), keys[order], 1, []
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = values[1:] != values[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(slots)))
        name[order[slots]] = np.repeat(slots[heads], sizes)
        names.append(name.copy())
        slots = slots[np.repeat(sizes > 1, sizes)]
        at = order[slots]
        behind = at.astype(np.int64) + length
        inside = behind < row_ends[at]
        # At most one position of a group has nothing left behind its block.
        following = np.where(inside, name[np.where(inside, behind, 0)].astype(np.int64) + 1, 0)
        values = (name[at].astype(np.int64) << 32) | following
        by_value = np.argsort(values, kind="stable")
        order[slots], values = at[by_value], values[by_value]
        length *= 2
    return Suffixes(order, names)


class WaveletTree:
    """Answers for many ranges of ``values`` at once which value of the range comes next."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` among those at ``low`` to ``high``, or -1."""
        smaller = np.where(least >> (self.levels[0][0] + 1) > 0, high - low, 0)
        left, right = low, high
        for bit, zeros in self.levels:
            a, b = zeros[left], zeros[right]
            up = (least >> bit) & 1 == 1
            smaller = smaller + np.where(up & (least >> (self.levels[0][0] + 1) == 0), b - a, 0)
            left, right = np.where(up, zeros[-1] + left - a, a), np.where(up, zeros[-1] + right - b, b)
        exists = smaller < high - low
        left, right, rank, found = low[exists], high[exists], smaller[exists], np.zeros(exists.sum(), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[left], zeros[right]
            up = rank >= b - a
            rank = np.where(up, rank - (b - a), rank)
            found |= np.where(up, 1 << bit, 0)
            left, right = np.where(up, zeros[-1] + left - a, a), np.where(up, zeros[-1] + right - b, b)
        out = np.full(len(low), -1, np.int64)
        out[exists] = found
        return out


def candidate_periods(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and the distance from each to the next occurrence of its block, if at most a block long."""
    none = np.zeros(0, np.int64)
    first = SHORTEST.bit_length() - 1
    if len(suffixes.names) <= first:
        return none, none
    # Only ranges of blocks that occur more than once are looked up, so the tree holds these alone.
    sizes = np.bincount(suffixes.names[first], minlength=len(suffixes.order))
    repeated = sizes[suffixes.names[first][suffixes.order]] > 1
    place = np.concatenate([[0], np.cumsum(repeated)])
    tree = WaveletTree(suffixes.order[repeated].astype(np.int64))
    at, gap = [none], [none]
    for k, name in enumerate(suffixes.names[first:], first):
        grid = np.arange(0, len(name), 1 << (k - 1))
        sizes = np.bincount(name, minlength=len(name))
        grid = grid[sizes[name[grid]] > 1]
        low = name[grid].astype(np.int64)
        following = tree.successor(place[low], place[low + sizes[low]], grid + 1)
        near = (following > 0) & (following - grid <= 1 << k)
        at.append(grid[near])
        gap.append((following - grid)[near])
    return np.concatenate(at), np.concatenate(gap)


def find_runs(words: Words, shortest: int = 6, exponent: int = 4) -> tuple[np.ndarray, ...]:
    """``(row, start, length, period)`` of all runs, sorted; starts count from the row's first word.

    A run cannot be extended, its period is its smallest one, and it has at
    least ``shortest`` words and ``exponent`` periods (six and four, or more).
    """
    if shortest < 6 or exponent < 4:
        raise ValueError("blocks half a length apart fit runs of six words and four periods, or more")
    rows = words.rows()
    keys = mix(hash_words(words) ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    suffixes = sort_suffixes(keys, words.first[rows + 1])
    at, period = candidate_periods(suffixes)
    # Blocks of one run lie side by side on the grid; the first of them speaks for all.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    lead = np.ones(len(at), bool)
    lead[1:] = (period[1:] != period[:-1]) | (at[1:] > at[:-1] + period[1:])
    at, period = at[lead], period[lead]
    start, stop = at.copy(), at + period
    for k in reversed(range(len(suffixes.names))):
        name, step = suffixes.names[k], 1 << k
        ahead = stop < len(name)
        ahead[ahead] = name[stop[ahead]] == name[(stop - period)[ahead]]
        stop[ahead] += step
        behind = start >= step
        behind[behind] = name[start[behind] - step] == name[(start + period)[behind] - step]
        start[behind] -= step
    found = np.unique(np.stack([start, period, stop - start]), axis=1)
    start, period, length = found[:, found[2] >= np.maximum(shortest, exponent * found[1])]
    row = rows[start]
    return row, start - words.first[row], length, period


def collapse_rows(texts: pa.Array, shortest: int = 6, exponent: int = 4) -> pa.Array:
    """Runs of each text, and its words without those that only repeat a run's first period."""
    words = split_words(texts)
    row, start, length, period = find_runs(words, shortest, exponent)
    change = np.zeros(len(words.starts) + 1, np.int64)
    first = words.first[row] + start
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = [b" ".join(t.split()) for t in texts.fill_null("").cast(pa.large_binary()).to_pylist()]
    for r in np.unique(row):
        own = ~gone[words.first[r]:words.first[r + 1]]
        kept[r] = b" ".join(w for w, keep in zip(kept[r].split(b" "), own, strict=True) if keep)
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)],
                                      names=["start", "length", "period"])
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), runs),
         pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "runs", "collapsed"])


def collapse_runs(text: Column, shortest: int = 6, exponent: int = 4) -> Column:
    """Struct of ``n_words``, ``runs`` (sorted by start, then period) and the ``collapsed`` text.

    A run is a longest stretch of words in which words one ``period`` apart are
    equal, with at least ``shortest`` words and ``exponent`` periods. The
    collapsed text keeps only the first period of each run; its words are joined
    by single spaces. A null text counts as empty: no words, no runs, and an
    empty collapsed text. Every row is judged alone, so repeated rows give
    repeated results. Memory is about 100 bytes a word of the longest text, and
    more only if most of that text is periodic.
    """

    @F.arrow_udf("n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def collapse(column: pa.Array) -> pa.Array:
        batch = pa.record_batch([column], names=["text"])
        parts = [collapse_rows(p["text"], shortest, exponent) for p in pieces(batch, "text")]
        return pa.concat_arrays(parts) if parts else collapse_rows(column, shortest, exponent)

    return collapse(text)


def longest_repetition(runs: Column) -> Column:
    """The run with most repetitions of its period; ties go to the smallest start, then period. Null without runs."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                    lambda best, run: F.when(better(best, run), run).otherwise(best))
