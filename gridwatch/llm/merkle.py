"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph is a line, and its digest covers its exact text. A section is a
run of paragraphs that ends where a paragraph's digest says so; thus an
insertion moves the borders of its own section only. The root is the digest of
the sections' digests: equal roots mean equal texts.

Below each paragraph lie hashes of its pieces, some 60 bytes each, which end where
the bytes before say so. Two trees are compared from the root down: branches that both
have are passed over whole, and only those that differ are opened. How alike two
texts are is the share of bytes in branches that both trees have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.words import Words, column_bytes, hash_words, mix, pieces

_FIRST = -(1 << 63)
#: A piece ends after eight bytes whose hash has these bits all zero, and after ``_LONGEST`` bytes.
_ENDS, _LONGEST = np.uint64(63), 256


@dataclass
class Level:
    """Nodes of one level of several trees: their hashes, parents, texts, and bytes below them."""

    keys: np.ndarray
    parents: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


@dataclass
class Trees:
    """Merkle trees of several texts, with sections, paragraphs and pieces as levels."""

    roots: list[str]
    levels: tuple[Level, Level, Level]


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def _piece_starts(data: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Where pieces begin; ``lines`` are the beginnings of paragraphs, which depend on nothing before them."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(data) - 7, 1 << 20):
        count = min(1 << 20, len(data) - 7 - at)
        eight = np.ndarray((count,), np.uint64, np.ascontiguousarray(data[at:at + count + 7]), strides=(1,))
        found.append(np.flatnonzero(mix(eight) & _ENDS == 0) + at + 8)
    ends = np.concatenate(found)
    ends = ends[ends < len(data)]
    starts = np.union1d(lines, ends[ends - lines[np.searchsorted(lines, ends, "right") - 1] >= 8])
    parts = -(-np.diff(np.append(starts, len(data))) // _LONGEST)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + place * _LONGEST


def build_trees(texts: list[str]) -> Trees:
    """The Merkle tree of each text."""
    roots, sections, section_rows, paragraphs, parents, lengths = [], [], [], [], [], []
    for row, text in enumerate(texts):
        first, begin = len(sections), len(paragraphs)
        lines = text.encode().split(b"\n")
        for number, line in enumerate(lines, 1):
            paragraphs.append(_digest(line))
            parents.append(len(sections))
            lengths.append(len(line) + (number < len(lines)))
            if paragraphs[-1][0] < 32 or number == len(lines):
                sections.append(_digest(b"".join(paragraphs[begin:])))
                section_rows.append(row)
                begin = len(paragraphs)
        roots.append(_digest(b"".join(sections[first:])).hex())
    rows, parents, sizes = np.array(section_rows, np.int64), np.array(parents, np.int64), np.array(lengths, np.int64)
    data, offsets = column_bytes(pa.array(texts, pa.string()))
    begins, filled = np.cumsum(sizes) - sizes, np.flatnonzero(sizes)
    starts = _piece_starts(data, begins[filled]) if len(filled) else begins[filled]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    owners = filled[np.searchsorted(begins[filled], starts, "right") - 1] if len(filled) else filled
    hashes = hash_words(Words(data, offsets, starts, ends, np.searchsorted(starts, offsets)))
    return Trees(roots, (
        Level(_keys(sections), rows, rows, np.bincount(parents, sizes, len(sections))),
        Level(_keys(paragraphs), parents, rows[parents], sizes),
        Level(hashes, owners, rows[parents][owners], ends - starts)))


def _told_apart(level: Level, nodes: np.ndarray) -> np.ndarray:
    """A key for each node that equals that of one node at most in each other tree, also where nodes repeat."""
    keys = mix(level.keys[nodes] + mix(level.rows[nodes].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    place = np.arange(len(keys))
    repeats = place - np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1])[:len(keys)], place, 0))
    keys[order] = mix(ranked + repeats.astype(np.uint64))
    return keys


def descend(old: Trees, new: Trees) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level the nodes of ``new`` below differing branches: those that ``old`` has there too, and the others."""
    differ = np.array([a != b for a, b in zip(old.roots, new.roots, strict=True)], bool)
    open_old, open_new = differ, differ
    for a, b in zip(old.levels, new.levels, strict=True):
        i, j = np.flatnonzero(open_old[a.parents]), np.flatnonzero(open_new[b.parents])
        _, both_old, both_new = np.intersect1d(_told_apart(a, i), _told_apart(b, j), assume_unique=True, return_indices=True)
        open_old, open_new = np.zeros(len(a.keys), bool), np.zeros(len(b.keys), bool)
        open_old[i], open_new[j] = True, True
        open_old[i[both_old]], open_new[j[both_new]] = False, False
        yield j[both_new], np.flatnonzero(open_new)


def likeness(old: Trees, new: Trees) -> np.ndarray:
    """Share of bytes in branches that both trees of each pair have, in any order.

    It is 1 for equal texts and 0 for texts with nothing in common.
    """
    n = len(old.roots)
    total = sum(np.bincount(t.levels[0].rows, t.levels[0].sizes, n) for t in (old, new))
    common = np.zeros(n)
    for level, (both, _) in zip(new.levels, descend(old, new), strict=True):
        common += np.bincount(level.rows[both], level.sizes[both], n)
    same = np.array([a == b for a, b in zip(old.roots, new.roots, strict=True)], bool)
    return np.where(same, 1.0, np.minimum(2 * common / np.maximum(total, 1), 1.0))


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers of the paragraphs of ``new`` that lie in no branch of ``old``."""
    _, (_, edited), _ = descend(build_trees([old]), build_trees([new]))
    return edited.tolist()


def follow(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows dealt so that each partition holds whole stretches of the descending id order.

    Returns ``(stretch, guest, id, text)``, sorted; a stretch ends with a guest,
    which is a copy of the next stretch's first row (the last one's guest is the very first
    row). Only one number per stretch passes the driver. Rows that share an id
    are ordered by a hash of their texts; null ids come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = F.coalesce(F.col("id"), F.lit(_FIRST))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def stretch(ids: pa.Array) -> pa.Array:
        return pa.array((len(cuts) - np.searchsorted(cuts, np.asarray(ids), "left")).astype(np.int32))

    heads = sorted(tuple(r) for r in rows.select(order.alias("at")).groupBy(stretch("at")).agg(F.max("at")).collect())
    guests = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    @F.arrow_udf("array<struct<stretch:int,guest:boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        ids = np.asarray(ids)
        own = (len(cuts) - np.searchsorted(cuts, ids, "left")).tolist()
        return pa.array([[{"stretch": s, "guest": False}, *([{"stretch": guests[i], "guest": True}] if i in guests else [])]
                         for s, i in zip(own, ids.tolist(), strict=True)],
                        pa.list_(pa.struct([("stretch", pa.int32()), ("guest", pa.bool_())])))

    dealt = rows.withColumn("place", F.explode(places(order))).select("place.stretch", "place.guest", "id", "text")
    return dealt.repartition("stretch").sortWithinPartitions("stretch", "guest", order.desc(), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all documents and of edited versions, and how alike they are.

    The edited text has its last third replaced by the start of the next
    document in descending order of ids (after the last comes the first).
    ``near_edited`` and ``near_next`` compare a document with its edited text
    and with that next document, from 0 to 1. Null texts count as empty; two
    empty texts are alike. Repeated rows are documents of their own.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in (p for b in batches for p in pieces(b, "text")):
            rows = ([last] if last else []) + batch.to_pylist()
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a["guest"]]
            own, following = [a["text"] for a, _ in pairs], [b["text"] for _, b in pairs]
            edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for a, b in zip(own, following, strict=True)]
            trees, edited_trees = build_trees(own), build_trees(edited)
            yield pa.record_batch({
                id_column: pa.array([a["id"] for a, _ in pairs], pa.int64()),
                "n_chars": pa.array([len(t) for t in own], pa.int64()),
                "edited_sha256": pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(trees.roots, pa.string()),
                "edited_fingerprint": pa.array(edited_trees.roots, pa.string()),
                "near_edited": pa.array(likeness(trees, edited_trees), pa.float64()),
                "near_next": pa.array(likeness(trees, build_trees(following)), pa.float64()),
            })

    return follow(docs, id_column, text_column).mapInArrow(compare, (
        f"`{id_column}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
