"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint keeps, for each of 64 bit positions, what most of a text's word
shingles have there in their hashes, so texts that share most shingles differ
in few bits. Documents whose fingerprints differ in at most ``radius`` bits
are linked, and linked documents form a component.

Links are found with 2^(radius + 1) - 1 structured masks. Every bit position
has a non-zero vector of radius + 1 bits, and a mask keeps the positions whose
vector has an odd inner product with the mask's own vector. For any ``radius``
differing positions some mask's vector is orthogonal to all of theirs, which
means that this mask hides every difference: no pair within the radius is
missed. Pairs that meet in a table are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.components import connected_components
from gridwatch.llm.storage import stored
from gridwatch.llm.words import pieces

BITS = 64
#: Fingerprints of one bucket compared in one go; larger buckets are cut into blocks.
BLOCK = 1024


def fingerprint_bytes(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text, 0 if it has no words."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    ones, total = np.zeros(BITS, np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit number; null and empty texts give 0."""

    @F.arrow_udf("bigint")
    def of_column(column: pa.Array) -> pa.Array:
        found = [fingerprint_bytes(t or b"", shingle_words) for part in pieces(pa.record_batch([column], ["text"]), "text")
                 for t in part["text"].cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of_column(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` differing bits."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def find_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct values ``fp`` within ``radius`` bits.

    A bucket's links are returned as a star for each of its connected parts,
    not as all its pairs. A bucket of more than ``BLOCK`` values is cut into
    blocks by value, and each pair of blocks is compared as a group of its own.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(radius)]
    buckets = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    keyed = prints.select("fp", F.explode(buckets).alias("bucket"))
    crowded = (keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
               .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = (keyed.join(crowded, "bucket", "left")
             .select("fp", "bucket", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(cells))
                     .alias("cell")))
    groups = dealt.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("bucket", "cell", "fp")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            # The last group may go on in the next batch.
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            yield _edges(rows[:, :cut], radius)
            rest = rows[:, cut:]
        if rest is not None:
            yield _edges(rest, radius)

    return groups.mapInArrow(compare, "a bigint, b bigint").distinct()


def _edges(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Stars that connect the near values within each (bucket, cell); rows come sorted by these."""
    bucket, cell, fp = rows
    count = len(fp)
    new = np.ones(count, bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1])
    starts = np.flatnonzero(new)
    ends = np.repeat(np.append(starts[1:], count), np.diff(np.append(starts, count)))
    left, right, step = [], [], 1
    at = np.arange(count)
    value = fp.view(np.uint64)
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(value[at] ^ value[at + step]) <= radius]
        left.append(near)
        right.append(near + step)
        step += 1
    root = np.arange(count)
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        while len(a):
            ra, rb = root[a], root[b]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
    linked = np.flatnonzero(root != np.arange(count))
    return pa.record_batch([pa.array(fp[linked]), pa.array(fp[root[linked]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    id reachable over links, the row's own included. Texts that are null, empty
    or white space have fingerprint 0 and are linked like any others. Repeated
    rows stay repeated. A null id never names a component; a component with
    null ids only has a null ``component_id``. Other columns are ignored.
    """
    own = stored(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")),
                 "fingerprints")
    prints = own.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(find_links(prints.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("component_id")).hint("rebalance")
    named = rooted.join(heads, "root").select("fp", "component_id")
    return own.join(named, "fp").select(F.col("id").alias(id_column),
                                        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id.

    All columns stay as they are. Rows that share an id count as one document,
    and rows without an id always stay, since no other row can stand for them.
    """
    found = near_duplicates(docs, radius, shingle_words, id_column, text_column)
    gone = stored(found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct(), "duplicates")
    return docs.join(gone, id_column, "left_anti").select(*docs.columns)
