"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has the smallest values of a text's shingles under many hash
functions, cut to 16 bits each; the share of equal positions estimates the
share of common shingles. Signatures are split into chunks. If two differ in at most
``2 * chunks - 1`` positions, some chunk has one difference or none (pigeonhole), so each
chunk is entered in a table once for every position that may differ, with that
position hidden. All pairs under that distance therefore meet in some table.

Pairs that meet and are near by signature bring their texts into one family. Then the
shingle sets of a family are compared exactly, and only links confirmed there count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.components import connected_components
from gridwatch.llm.sketch import in_sketch, sketch_keys
from gridwatch.llm.storage import stored
from gridwatch.llm.words import hash_runs, hash_words, mix, pieces, split_words

CHUNKS, CHUNK = 10, 6
POSITIONS = CHUNKS * CHUNK
#: All pairs of signatures that differ in at most so many positions meet.
RADIUS = 2 * CHUNKS - 1
#: Sets compared at once hold about so many shingles; larger families are cut into blocks.
BLOCK_SHINGLES, BLOCK_SETS = 1 << 20, 4096
#: A bucket of more texts than this counts as one family without comparing signatures.
CROWD = 1024

_rng = np.random.default_rng(7)
_SEEDS, _FACTORS = _rng.integers(1, 1 << 63, (2, POSITIONS), np.uint64) | np.uint64(1)
_LAST = (1 << 63) - 1
_SETS = "id bigint, mark bigint, set_key bigint, n_shingles bigint, signature binary"


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text with fewer words is one shingle."""
    words = split_words(texts)
    capital = (words.data >= 65) & (words.data <= 90)
    words.data = words.data + np.where(capital, 32, 0).astype(np.uint8)
    hashes = hash_words(words)
    runs, counts = hash_runs(hashes, shingle_words), np.diff(words.first)
    sets = []
    for first, count in zip(words.first[:-1].tolist(), counts.tolist(), strict=True):
        if count >= shingle_words:
            sets.append(np.unique(runs[first:first + count - shingle_words + 1]))
        else:
            sets.append(hash_runs(hashes[first:first + count], count) if count else runs[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``POSITIONS`` 16-bit values for each set, none of them empty."""
    found = np.zeros((len(sets), POSITIONS), np.uint16)
    if sets:
        every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        for k, (seed, factor) in enumerate(zip(_SEEDS, _FACTORS, strict=True)):
            least = np.minimum.reduceat((every ^ seed) * factor, starts)
            found[:, k] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return found


def _describe(shingle_words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            signed = iter(signatures([sets[i] for i in filled]))
            # Equal sets have equal sums of their mixed hashes.
            keys = np.array([mix(s ^ _SEEDS[0]).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.record_batch([batch["id"], batch["mark"], pa.array(mix(keys + sizes.astype(np.uint64)).view(np.int64)),
                                   pa.array(sizes), pa.array([next(signed).tobytes() if n else None for n in sizes], pa.binary())],
                                  names=["id", "mark", "set_key", "n_shingles", "signature"])

    return describe


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every table entry of each signature, with two bits of each position to estimate distances by."""
    for batch in (b.slice(at, 4096) for b in batches for at in range(0, len(b), 4096)):
        signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, POSITIONS).astype(np.uint64)
        halves = [((signs[:, h::2] & np.uint64(3)) << np.arange(0, POSITIONS, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                  for h in (0, 1)]
        for chunk in range(CHUNKS):
            for hidden in range(CHUNK):
                seen = [chunk * CHUNK + k for k in range(CHUNK) if k != hidden]
                bucket = np.full(len(signs), chunk * CHUNK + hidden, np.uint64)
                for k in seen:
                    bucket = mix(bucket * _FACTORS[0] + signs[:, k])
                yield pa.record_batch([pa.array(bucket.view(np.int64)), batch["set_key"],
                                       *(pa.array(h.view(np.int64)) for h in halves)], names=["bucket", "set_key", "low", "high"])


def near_in_buckets(bucket: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one bucket whose signatures, of which two bits are known, may be within the radius.

    Rows come sorted by bucket. In a crowded bucket every row is paired with the first one only.
    """
    count = len(bucket)
    new = np.ones(count, bool)
    new[1:] = bucket[1:] != bucket[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, count))
    lead, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    crowd = np.flatnonzero((size > CROWD) & ~new)
    left, right = [lead[crowd]], [crowd]
    odd, step = np.uint64(0x5555555555555555), 1
    at = np.flatnonzero(size <= CROWD)
    while len(at := at[at + step < lead[at] + size[at]]):
        differ = signs[:, at] ^ signs[:, at + step]
        near = at[np.bitwise_count((differ | differ >> np.uint64(1)) & odd).sum(axis=0) <= RADIUS]
        left.append(near)
        right.append(near + step)
        step += 1
    return np.concatenate(left), np.concatenate(right)


def _stars(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the first one it is connected to by the edges ``a``, ``b``."""
    root = np.arange(count)
    while len(a):
        ra, rb = root[a], root[b]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _edges(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    root = _stars(len(keys), a, b)
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return pa.record_batch([pa.array(keys[linked]), pa.array(keys[root[linked]])], names=["a", "b"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest, largest = np.zeros((4, 0), np.int64), 1 << 16
    for batch in batches:
        rows = np.concatenate([rest, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
        # The last bucket may go on in the next batch. Of a huge one only the first row has to wait,
        # repeated so that the bucket still counts as crowded.
        cut = int(np.searchsorted(rows[0], rows[0, -1])) if len(rows[0]) else 0
        whole = len(rows[0]) if len(rows[0]) - cut > largest else cut
        yield _edges(rows[1, :whole], *near_in_buckets(rows[0, :whole], rows[2:, :whole].view(np.uint64)))
        rest = np.repeat(rows[:, cut:cut + 1], CROWD + 1, axis=1) if whole > cut else rows[:, cut:]
    yield _edges(rest[1], *near_in_buckets(rest[0], rest[2:].view(np.uint64)))


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``(i, j)`` for which 100 * intersection >= percent * union of ``left[i]`` and ``right[j]``."""
    sizes = [np.array([len(s) for s in side], np.int64) for side in (left, right)]
    every = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(left), len(right)), np.int32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, (1 << 22) // (len(left) + len(right)))
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(column, (low, low + width)))
        table = np.zeros((len(left) + len(right), width), np.float32)
        table[owner[part], column[part] - low] = 1
        common += (table[:len(left)] @ table[len(left):].T).astype(np.int32)
    return np.nonzero(100 * common.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - common))


def _confirm(percent: int, shingle_words: int):
    """Exact links among texts that come sorted by family and cell, as stars."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: list[tuple]) -> pa.RecordBatch:
            keys = np.array([g[2] for g in group], np.int64)
            sets = [g[4] for g in group]
            own = np.array([g[3] for g in group])
            # A cell holds one block, or two whose sets are compared across.
            sides = [np.flatnonzero(own == x) for x in np.unique(own)]
            pairs = []
            for i in range(0, len(sides[0]), 512):
                rows = sides[0][i:i + 512]
                for j in range(0, len(sides[-1]), 512):
                    columns = sides[-1][j:j + 512]
                    if len(sides) > 1 or j >= i:
                        a, b = similar_sets([sets[k] for k in rows], [sets[k] for k in columns], percent)
                        pairs.append(np.stack([rows[a], columns[b]]))
            a, b = np.concatenate(pairs, axis=1)
            return _edges(keys, a, b)

        group = []
        for batch in (p for b in batches for p in pieces(b, "text")):
            known = (batch[c].to_pylist() for c in ("family", "cell", "set_key", "block"))
            for row in zip(*known, shingle_sets(batch["text"], shingle_words), strict=True):
                if group and row[:2] != group[0][:2]:
                    yield links(group)
                    group = []
                group.append(row)
        if group:
            yield links(group)

    return confirm


def _cells(blocks: Column, own: Column) -> Column:
    """Every cell that a block of a family takes part in: one for each pair of blocks."""
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def find_near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two rows are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``shingle_words``-word shingles (A-Z in lower case; a text with
    fewer words is one shingle). ``component_id`` is the smallest id reachable
    over links, the row's own included, and ``kept`` tells the rows that have it.
    Texts without words, null included, have no shingles and no links. Repeated
    rows stay repeated. A null id never names a component that has another id,
    so a row with a null id is kept only where no other id stands for it. Other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("mark"),
                        F.col(text_column).alias("text"))
    own = stored(texts.mapInArrow(_describe(shingle_words), _SETS), "signatures")
    # One text speaks for all that have the same set: that with the smallest id.
    place = F.struct(F.coalesce("id", F.lit(_LAST)).alias("place"), "mark")
    distinct = stored(own.where("n_shingles > 0").groupBy("set_key", "n_shingles", "signature")
                      .agg(F.min("id").alias("first"), F.min(place).alias("speaker"))
                      .select("set_key", "n_shingles", "signature", "first", "speaker.*"), "sets")
    entries = distinct.select("signature", "set_key").mapInArrow(_enter, "bucket bigint, set_key bigint, low bigint, high bigint")
    meetings = (entries.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_meet, "a bigint, b bigint"))
    families = connected_components(meetings).select(F.col("node").alias("set_key"), F.col("root").alias("family"))

    members = stored(distinct.join(families, "set_key").select("place", "mark", "set_key", "family", "n_shingles"), "families")
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).cast("int")
    sizes = members.groupBy("family").agg(blocks.alias("blocks")).hint("rebalance")
    dealt = stored(members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
                   .withColumn("cell", F.explode(_cells(F.col("blocks"), F.col("block"))))
                   .select("place", "mark", "family", "cell", "set_key", "block"), "cells")
    # Most texts have no family. They are left out before the others move for the join.
    shared = docs.sparkSession.sparkContext.broadcast(sketch_keys(dealt, "mark"))

    @F.arrow_udf("boolean")
    def in_family(marks: pa.Array) -> pa.Array:
        return pa.array(in_sketch(shared.value, np.asarray(marks)))

    compared = (texts.where(in_family("mark")).withColumn("place", F.coalesce("id", F.lit(_LAST)))
                .join(dealt, ["place", "mark"])
                .select("family", "cell", "set_key", "block", "text").repartition("family", "cell")
                .sortWithinPartitions("family", "cell").mapInArrow(_confirm(percent, shingle_words), "a bigint, b bigint"))

    roots = connected_components(compared).withColumnRenamed("node", "set_key")
    rooted = distinct.select("set_key", "first").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("component_id")).hint("rebalance")
    named = rooted.join(heads, "root").select("set_key", "component_id")
    found = own.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
