"""Removal of word passages that occur earlier in the corpus.

A window of ``length`` consecutive words is a repeat if the same words also
start earlier: in a document with a smaller id, or earlier in the same one.
Every word under a repeated window goes.

Hashing every window would move the whole corpus several times over. Instead,
short runs of words are hashed only where a document position, modulo a
period, lies in a difference cover: a set of residues whose differences give
every residue. However two equal windows lie in their documents, some offset
within the period then puts both on the cover, so both hash the same run
there. Only around runs found more than once (the anchors) are whole windows
hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm.storage import free_name, stored
from gridwatch.llm.words import hash_runs, hash_words, pieces, split_words

#: Period -> residues; each difference modulo the period occurs.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}

_LAST = (1 << 63) - 1


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors a third of the window."""
    period = max(p for p in COVERS if 3 * p <= 2 * length or p == 1)
    return period, COVERS[period]


def _places(batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document id and, as one number, text mark and word position of each entry."""
    return np.asarray(batch["id"])[rows], (np.asarray(batch["mark"]).astype(np.int64)[rows] << 32) | start


def _anchors(length: int):
    period, cover = cover_for(length)
    run = length - period + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            words = split_words(batch["text"])
            runs = hash_runs(hash_words(words), run)
            rows = words.rows()[:len(runs)]
            start = np.arange(len(runs)) - words.first[rows]
            fits = np.arange(len(runs)) + run <= words.first[rows + 1]
            use = np.flatnonzero(fits & np.isin(start % period, cover))
            runs, rows, start = runs[use], rows[use], start[use]
            _, first, back, times = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
            # One entry speaks for a run's entries in this piece; the others are known
            # repeats already and take a key of their own, so no key gathers many rows.
            extra = np.ones(len(runs), bool)
            extra[first] = False
            ids, places = _places(batch, rows, start)
            key = np.where(extra, hash_runs(ids.view(np.uint64) ^ runs, 1) + places.view(np.uint64), runs)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(ids), pa.array(places),
                                   pa.array(times[back] > 1)], names=["key", "id", "place", "known"])

    return find


def _windows(length: int):
    period, _ = cover_for(length)
    reach = period - 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            words = split_words(batch["text"])
            hashes = hash_words(words)
            spots = batch["spots"].flatten().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(batch)), np.diff(np.asarray(batch["spots"].offsets)))
            # A window holds the anchor at spot if it starts at most ``reach`` words before it.
            change = np.zeros(len(hashes) + 1, np.int32)
            at = words.first[rows] + spots
            np.add.at(change, np.maximum(at - reach, words.first[rows]), 1)
            np.add.at(change, at + 1, -1)
            keys = hash_runs(hashes, length)
            checks = hash_runs(hashes, length, 0xA0761D6478BD642F) >> np.uint64(32)
            of = words.rows()[:len(keys)]
            fits = np.arange(len(keys)) + length <= words.first[of + 1]
            use = np.flatnonzero((np.cumsum(change)[:len(keys)] > 0) & fits)
            of, keys, checks = of[use], keys[use], checks[use].astype(np.int64)
            ids, places = _places(batch, of, use - words.first[of])
            order = np.lexsort((places, ids, checks, keys))
            ids, places, keys, checks = ids[order], places[order], keys[order], checks[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
            lead = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
            # Later than this piece's first window of the same words: a repeat for certain.
            known = (ids != ids[lead]) | (places != places[lead])
            key = np.where(known, hash_runs(ids.view(np.uint64) ^ keys, 1) + places.view(np.uint64), keys)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(checks.astype(np.uint32).view(np.int32)),
                                   pa.array(ids), pa.array(places), pa.array(known)],
                                  names=["key", "check", "id", "place", "known"])

    return find


def _cut(length: int):
    @F.arrow_udf("kept string, n_words bigint, n_removed bigint")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        parts = [cut_rows(texts.slice(at, 500), repeats.slice(at, 500), length) for at in range(0, len(texts), 500)]
        return pa.concat_arrays(parts) if parts else cut_rows(texts, repeats, length)

    return cut


def cut_rows(texts: pa.Array, repeats: pa.Array, length: int) -> pa.Array:
    """Texts without the windows that start at the words in ``repeats``, with the words they had and lost."""
    words = split_words(texts)
    counts, removed = np.diff(words.first), np.zeros(len(texts), np.int64)
    changed = {}
    data = words.data.tobytes()
    for row in np.flatnonzero(np.asarray(repeats.is_valid())):
        change = np.zeros(counts[row] + 1, np.int64)
        own = repeats[int(row)].values.to_numpy()
        np.add.at(change, own, 1)
        np.add.at(change, own + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed[row] = gone.sum()
        edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
        begin = words.starts[words.first[row]:words.first[row + 1]]
        finish = words.ends[words.first[row]:words.first[row + 1]]
        parts = [data[begin[a]:(begin[b] if b < len(begin) else finish[-1])] for a, b in edge.reshape(-1, 2)]
        changed[row] = b"".join(parts).rstrip(b" \t\n\r\x0b\x0c").decode()
    kept = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string()) if changed else texts
    return pa.StructArray.from_arrays([kept.cast(pa.string()), pa.array(counts), pa.array(removed)],
                                      names=["kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, length: int = 20, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    ``n_words`` counts the words before the cut. Texts that lose nothing stay as
    they are, null included (0 words); others keep the white space between the
    words they keep. Windows are judged on the input, not on what is left.

    Rows with a null id come last in the order. Rows that share an id are
    ordered by a hash of their texts; exact repeats of a row (same id and text)
    count as one document, so they don't remove each other. Existing columns
    named ``n_words`` or ``n_removed`` are replaced.
    """
    id_, mark, done = (free_name(docs, c) for c in ("id", "mark", "cut"))
    marked = docs.withColumns({
        id_: F.coalesce(F.col(id_column).cast("bigint"), F.lit(_LAST)),
        mark: F.shiftright(F.xxhash64(text_column), 32).cast("int"),
    })
    texts = marked.select(F.col(id_).alias("id"), F.col(mark).alias("mark"), F.col(text_column).alias("text"))
    position = (F.shiftright("place", 32).cast("int").alias("mark"),
                F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("start"))

    anchors = texts.mapInArrow(_anchors(length), "key bigint, id bigint, place bigint, known boolean")
    times = F.count(F.lit(1)).over(Window.partitionBy("key"))
    spots = stored(anchors.withColumn("times", times).where("known or times > 1").select("id", *position)
                   .groupBy("id", "mark").agg(F.collect_list("start").alias("spots")), "anchors")

    windows = (texts.join(spots, ["id", "mark"]).select("id", "mark", "text", "spots")
               .mapInArrow(_windows(length), "key bigint, check int, id bigint, place bigint, known boolean"))
    order = F.rank().over(Window.partitionBy("key", "check").orderBy("id", "place"))
    repeats = stored(windows.withColumn("nth", order).where("known or nth > 1").select("id", *position)
                     .groupBy("id", "mark").agg(F.collect_list("start").alias("starts")), "repeats")

    starts = free_name(marked, "starts")
    repeats = repeats.select(F.col("id").alias(id_), F.col("mark").alias(mark), F.col("starts").alias(starts))
    joined = marked.join(repeats, [id_, mark], "left").withColumn(done, _cut(length)(F.col(text_column), F.col(starts)))
    return joined.select(*(F.col(done)["kept"].alias(c) if c == text_column else F.col(c) for c in docs.columns
                           if c.lower() not in ("n_words", "n_removed")),
                         F.col(done)["n_words"].alias("n_words"), F.col(done)["n_removed"].alias("n_removed"))
