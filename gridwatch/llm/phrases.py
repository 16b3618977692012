"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted level by level. A phrase of m + 1 words is two overlapping
phrases of m words, and it can only be frequent if both are. So the frequent
phrases of each level are ranked by frequency and become the units whose
neighbouring pairs the next level counts.

The pairs of the foremost ranks form a square that is cut into tiles. Tiles
with many pairs are counted by direct addressing, a cell for every pair; all
other pairs are sorted and counted as coordinates. This happens within each
task, before anything is shuffled, so the most common phrases cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm.sketch import in_sketch, sketch_keys
from gridwatch.llm.storage import stored
from gridwatch.llm.words import Words, hash_words, mix, pieces, split_words

#: Units with a rank of their own, and the side of a tile in ranks.
RANKS, SIDE = 1 << 14, 1 << 10
#: Pairs counted at once; a tile with an eighth of its cells in pairs counts as dense.
BUFFER, DENSE = 1 << 19, SIDE * SIDE // 8

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_PAIR = np.uint64(0x9FB21C651E98DF25)


def phrase_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of ``text`` with A-Z in lower case, a key for each (with its ``lang``), and the piece it lies in."""
    words = split_words(batch["text"], _GAP)
    capital = (words.data >= 65) & (words.data <= 90)
    words.data = words.data + np.where(capital, 32, 0).astype(np.uint8)
    langs = np.array([xxhash.xxh64_intdigest(x) for x in batch["lang"].to_pylist()], np.uint64)
    rows = words.rows()
    breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])
    # A break between two words, or the end of a row, starts a new piece.
    return words, mix(hash_words(words) ^ langs[rows]), breaks[words.starts] + rows


def join_units(units: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all pairs of neighbouring units, and which of them lie within one piece.

    ``units`` has a key for every phrase of m words by its first word; a pair of neighbours is a phrase of m + 1.
    """
    last = len(piece) - len(units) + 1
    return mix(units[:-1] * _PAIR + units[1:]), piece[:len(piece) - last] == piece[last:]


@dataclass
class FrequentUnits:
    """The frequent phrases of one level: the keys of the foremost, by rank, and a sketch of all."""

    foremost: np.ndarray
    sketch: np.ndarray

    def __post_init__(self):
        self.rank = np.argsort(self.foremost)
        self.sorted = self.foremost[self.rank]

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Each unit's rank, or -1 behind the foremost."""
        if not len(self.sorted):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.rank[at], -1)


def count_pairs(pairs: np.ndarray, frequent: FrequentUnits) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``pairs`` (key, left unit, right unit) and how often each occurs."""
    left, right = frequent.ranks(pairs[1]), frequent.ranks(pairs[2])
    tiles = RANKS // SIDE
    tile = np.where((left < 0) | (right < 0), tiles * tiles, left // SIDE * tiles + right // SIDE)
    dense = np.bincount(tile, minlength=tiles * tiles + 1) >= DENSE
    dense[-1] = False
    found, times = [], []
    for number in np.flatnonzero(dense):
        own = np.flatnonzero(tile == number)
        cell = left[own] % SIDE * SIDE + right[own] % SIDE
        counts = np.bincount(cell, minlength=SIDE * SIDE)
        speaker = np.zeros(SIDE * SIDE, np.int64)
        speaker[cell] = own
        cells = np.flatnonzero(counts)
        found.append(pairs[:, speaker[cells]])
        times.append(counts[cells])
    rest = pairs[:, ~dense[tile]]
    _, first, counts = np.unique(rest[0], return_index=True, return_counts=True)
    return np.concatenate([*found, rest[:, first]], axis=1), np.concatenate([*times, counts])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (p for b in batches for p in pieces(b, "text")):
        words, keys, _ = phrase_words(batch)
        _, first, times = np.unique(keys, return_index=True, return_counts=True)
        data = words.data.tobytes()
        names = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        yield pa.record_batch([batch["lang"].take(pa.array(words.rows()[first])), pa.array(keys[first].view(np.int64)),
                               pa.array(names, pa.binary()).cast(pa.string()), pa.array(times)],
                              names=["lang", "key", "phrase", "n"])


def _count_phrases(length: int, shared):
    """Counts phrases of ``length`` words both of whose parts may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, waiting, held = shared.value, [], 0

        def emit() -> pa.RecordBatch:
            found, times = count_pairs(np.concatenate(waiting, axis=1), frequent)
            return pa.record_batch([*(pa.array(x.view(np.int64)) for x in found), pa.array(times)],
                                   names=["key", "left", "right", "n"])

        for batch in (p for b in batches for p in pieces(b, "text")):
            _, units, piece = phrase_words(batch)
            for _ in range(length - 2):
                units, _ = join_units(units, piece) if len(units) else (units, None)
            if len(units) < 2:
                continue
            keys, whole = join_units(units, piece)
            known = in_sketch(frequent.sketch, units)
            use = whole & known[:-1] & known[1:]
            waiting.append(np.stack([keys[use], units[:-1][use], units[1:][use]]))
            held += int(use.sum())
            if held >= BUFFER:
                yield emit()
                waiting, held = [], 0
        if waiting:
            yield emit()

    return count


def _frequent_units(level: DataFrame) -> FrequentUnits:
    """Of fixed size, whatever the corpus: ``RANKS`` keys and a sketch."""
    foremost = [r.key for r in level.orderBy(F.desc("n"), "key").limit(RANKS).select("key").collect()]
    return FrequentUnits(np.array(foremost, np.int64).view(np.uint64), sketch_keys(level, "key"))


def _score(length: int) -> Column:
    """The weakest cut of a phrase as (score, k, l, r), exactly; ties go to the smallest k."""
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = []
    for k in range(1, length):
        l, r = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(length - k - 1))
        whole = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide("n") * wide("n"),
                                l.cast("decimal(18,0)") * r.cast("decimal(18,0)"))
        cuts.append(F.struct(whole.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, within_percent: int = 50, best: int = 2000,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``best`` collocations of each language.

    Words are separated by blanks and tabs, and phrases never cross one of
    ``. , ; : ! ?`` or a line break. ``a`` is how often a phrase of 2 to
    ``longest`` words occurs, at least ``least`` times; ``l`` and ``r`` are the
    counts of its two parts at the cut with the smallest score, and ``n`` all
    words of the language. The score is floor(1000000 a a / (l r)). A phrase is
    left out if a longer one around it occurs at least ``within_percent`` % as often.

    Ties in score go to the more frequent phrase, then to the smaller one by
    UTF-8 bytes. Null texts are empty, null languages count as ``und``, repeated
    rows count repeatedly, and a corpus without frequent phrases gives no rows. Words
    are told apart by 64-bit keys.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "lang string, key bigint, phrase string, n bigint")
                   .groupBy("lang", "key", "phrase").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [words.where(F.col("n") >= least).withColumns({"heads": F.array("n"), "tails": F.array("n")})]
    for length in range(2, longest + 1):
        parts = levels[-1]
        shared = docs.sparkSession.sparkContext.broadcast(_frequent_units(parts))
        counted = (texts.mapInArrow(_count_phrases(length, shared), "key bigint, left bigint, right bigint, n bigint")
                   .groupBy("key", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        first = parts.select("lang", F.col("key").alias("left"), F.col("phrase").alias("start"), "heads")
        last = parts.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("word"), "tails")
        levels.append(stored(counted.join(first, "left").join(last, "right").select(
            "lang", "key", "left", "right", F.concat_ws(" ", "start", "word").alias("phrase"), "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails")), "phrases"))
    scored = []
    for length, level in enumerate(levels[1:], 2):
        if length < longest:
            around = (levels[length].select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("longer"))
                      .groupBy("key").agg(F.max("longer").alias("longer")))
            level = (level.join(around, "key", "left")
                     .where(F.coalesce(100 * F.col("longer") < within_percent * F.col("n"), F.lit(True))))
        scored.append(level.select("lang", "phrase", F.col("n").alias("a"), _score(length).alias("cut")))
    found = scored[0]
    for other in scored[1:]:
        found = found.union(other)
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    # The best of many parts of a language first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (("lang", part), ("lang",)):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
