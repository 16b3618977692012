"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to build it from pieces, which a
forward pass finds. A text's language is the one under which its words are
likeliest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.sampling import held_out, sample_classes
from gridwatch.llm.words import mix, power_tables

_WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = 1e-9
#: Chances of longer words can be too small for a float, so these are summed as logarithms.
LONG = 30
#: Words a worker remembers, about 10 MB; beyond that the table starts anew.
TABLE_ROWS = 50_000


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; numbers such as ½ or ² are none."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


def read_pieces(model_path: str) -> list[str]:
    """The vocabulary's pieces that consist of letters, with or without a leading marker."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return sorted({n for n in names if n.lstrip("▁").isalpha() and n == n.lower()})


def word_groups(words: list[str], most: int = 8192) -> Iterator[list[str]]:
    """Parts of a list sorted by length that hold about ``8 * most`` letters and either short or long words only."""
    group, letters = [], 0
    for word in words:
        if group and (letters > 8 * most or len(group) == most or len(group[-1]) <= LONG < len(word)):
            yield group
            group, letters = [], 0
        group.append(word)
        letters += len(word)
    if group:
        yield group


class Vocabulary:
    """Finds pieces in many words at once, by hashes of all their short substrings."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=0)
        ends = np.cumsum([0, *map(len, pieces)])
        sums, down = self._sums("".join(pieces))
        keys = mix((sums[ends[1:]] - sums[ends[:-1]]) * down[ends[:-1]])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Tells most substrings that are no pieces apart without a search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys & np.uint64((1 << 20) - 1)] = True

    @staticmethod
    def _sums(text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        up, down = power_tables(len(codes) + 1)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[:len(codes)])]), down

    def lattice(self, words: list[str]) -> Lattice:
        sizes = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        sums, down = self._sums("".join(words))
        left = np.repeat(starts[1:], sizes) - np.arange(starts[-1])
        at, length, piece = [], [], []
        for size in range(1, self.longest + 1):
            place = np.flatnonzero(left >= size)
            keys = mix((sums[place + size] - sums[place]) * down[place])
            likely = np.flatnonzero(self.maybe[keys & np.uint64((1 << 20) - 1)])
            found = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
            real = self.keys[found] == keys[likely]
            at.append(place[likely[real]])
            length.append(np.full(real.sum(), size))
            piece.append(self.order[found[real]])
        # A letter that no piece covers still has a small chance of its own, as piece -1.
        at = np.concatenate([np.arange(starts[-1]), *at])
        word = np.repeat(np.arange(len(words)), sizes)[at]
        step = at - starts[word]
        order = np.argsort(step, kind="stable")
        steps = np.searchsorted(step[order], np.arange(sizes.max(initial=0) + 1))
        lengths = np.concatenate([np.ones(starts[-1], int), *length])
        pieces = np.concatenate([np.full(starts[-1], -1), *piece])
        # Word k has a node before each of its letters and one behind the last.
        return Lattice((at + word)[order], lengths[order], pieces[order], word[order], steps,
                       starts[:-1] + np.arange(len(words)), starts[1:] + np.arange(len(words)))


@dataclass
class Lattice:
    """The pieces of many words as edges ``node`` to ``node + length``, sorted by their place in the word."""

    node: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Per node, the probability of all segmentations up to it; ``chances`` are those of the edges."""
        sums = np.zeros((int(self.last[-1]) + 1 if len(self.last) else 0, chances.shape[1]))
        sums[self.first] = 1.0
        for low, high in zip(self.steps, self.steps[1:], strict=False):
            # Unknown letters come first in a step. Apart from them, no two edges of a step lead to one node.
            middle = low + int((self.piece[low:high] < 0).sum())
            for part in (slice(low, middle), slice(middle, high)):
                sums[self.node[part] + self.length[part]] += sums[self.node[part]] * chances[part]
        return sums

    def forward_logs(self, logs: np.ndarray) -> np.ndarray:
        """As ``forward``, from and to logarithms, for words of any length."""
        sums = np.full((int(self.last[-1]) + 1 if len(self.last) else 0, logs.shape[1]), -np.inf)
        sums[self.first] = 0.0
        for low, high in zip(self.steps, self.steps[1:], strict=False):
            middle = low + int((self.piece[low:high] < 0).sum())
            for part in (slice(low, middle), slice(middle, high)):
                to = self.node[part] + self.length[part]
                sums[to] = np.logaddexp(sums[to], sums[self.node[part]] + logs[part])
        return sums

    def expected_logs(self, logs: np.ndarray) -> np.ndarray:
        """As ``expected``, from the logarithms of the chances, for words of any length."""
        ahead, behind = self.forward_logs(logs)[:, 0], np.full(len(self.first) and int(self.last[-1]) + 1, -np.inf)
        behind[self.last] = 0.0
        parts = np.zeros(len(self.node))
        for low, high in reversed(list(zip(self.steps, self.steps[1:], strict=False))):
            parts[low:high] = logs[low:high, 0] + behind[self.node[low:high] + self.length[low:high]]
            np.logaddexp.at(behind, self.node[low:high], parts[low:high])
        return np.exp(ahead[self.node] + parts - ahead[self.last][self.word])

    def expected(self, chances: np.ndarray) -> np.ndarray:
        """How often each edge is expected in its word's segmentations; ``chances`` has one column."""
        ahead, behind = self.forward(chances)[:, 0], np.zeros(len(self.first) and int(self.last[-1]) + 1)
        behind[self.last] = 1.0
        parts = np.zeros(len(self.node))
        for low, high in reversed(list(zip(self.steps, self.steps[1:], strict=False))):
            parts[low:high] = chances[low:high, 0] * behind[self.node[low:high] + self.length[low:high]]
            np.add.at(behind, self.node[low:high], parts[low:high])
        return ahead[self.node] * parts / ahead[self.last][self.word]


@dataclass
class LanguageModel:
    """Languages, and the probability of each piece (and of an unknown letter, last) under each of them."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.vocabulary = Vocabulary(self.pieces)
        self.logs = np.zeros((0, len(self.languages)))

    def __getstate__(self):
        return self.languages, self.pieces, self.chances

    def __setstate__(self, state):
        self.__init__(*state)

    def learn_words(self, words: Iterable[str]) -> None:
        """Add the log probabilities of words not met before as rows of ``logs``."""
        if len(self.known) > TABLE_ROWS:
            self.known, self.logs = {}, self.logs[:0]
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            new.sort(key=len)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            parts = [self.logs]
            for group in word_groups(new):
                lattice = self.vocabulary.lattice([f"▁{w}" for w in group])
                chances = self.chances[lattice.piece]
                parts.append(lattice.forward_logs(np.log(chances))[lattice.last] if len(group[-1]) > LONG
                             else np.log(lattice.forward(chances)[lattice.last]))
            self.logs = np.concatenate(parts)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior probability for each text; ``und`` and 0 without letters."""
        split = [words_of(t or "") for t in texts]
        self.learn_words(w for words in split for w in words)
        rows = [[self.known[w] for w in words] for words in split]
        names, chances = [], []
        for row in rows:
            if not row or not self.languages:
                names.append("und")
                chances.append(0.0)
                continue
            total = self.logs[row].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        return names, chances


def train(docs: DataFrame, model_path: str, docs_per_language: int = 500, rounds: int = 2,
          text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Piece probabilities by expectation maximisation on a bounded sample of labelled documents.

    About ``docs_per_language`` documents of each language are used, whole.
    Each round counts, in Spark tasks, how often every piece is expected in
    the words' segmentations, and only those counts (vocabulary times
    languages) reach the driver.
    """
    pieces = read_pieces(model_path)
    labelled = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sample = sample_classes(labelled, language_column, id_column, docs_per_language)
    sample = sample.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((lang, w) for lang, t in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True)
                             for w in words_of(t))
            yield pa.record_batch({"lang": pa.array([k[0] for k in counts], pa.string()),
                                   "word": pa.array([k[1] for k in counts], pa.string()),
                                   "n": pa.array(list(counts.values()), pa.int64())})

    words = (sample.mapInArrow(count_words, "lang string, word string, n bigint")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist())
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    place = {lang: i for i, lang in enumerate(languages)}
    unknown = np.full((1, len(languages)), UNKNOWN)
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds if languages else 0):
        def expect(batches: Iterator[pa.RecordBatch], chances=np.vstack([chances, unknown])) -> Iterator[pa.RecordBatch]:
            vocabulary, counts = Vocabulary(pieces), np.zeros(chances.shape)
            for batch in batches:
                words, n = batch["word"].to_pylist(), np.asarray(batch["n"])
                langs, order = np.array([place[x] for x in batch["lang"].to_pylist()], int), sorted(range(len(words)), key=lambda i: len(words[i]))
                at = 0
                for group in word_groups([words[i] for i in order]):
                    rows = np.array(order[at:at + len(group)])
                    lattice = vocabulary.lattice([f"▁{w}" for w in group])
                    lang = langs[rows][lattice.word]
                    own = chances[lattice.piece, lang][:, None]
                    times = lattice.expected_logs(np.log(own)) if len(group[-1]) > LONG else lattice.expected(own)
                    np.add.at(counts, (lattice.piece, lang), times * n[rows][lattice.word])
                    at += len(group)
            piece, lang = np.nonzero(counts[:-1])
            yield pa.record_batch({"k": pa.array(lang.astype(np.int32)), "piece": pa.array(piece.astype(np.int32)),
                                   "n": pa.array(counts[piece, lang])})

        found = np.zeros_like(chances)
        for k, piece, n in (words.mapInArrow(expect, "k int, piece int, n double")
                            .groupBy("k", "piece").agg(F.sum("n")).collect()):
            found[piece, k] = n
        # A piece unseen in one language keeps a little of what it has in all.
        found += 0.01 * found.mean(axis=1, keepdims=True) + 1e-3
        chances = found / found.sum(axis=0)
    words.unpersist()
    return LanguageModel(languages, pieces, np.vstack([chances, unknown]))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text column."""
    # As large as the vocabulary times the languages, whatever the corpus.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        names, chances = [], []
        for at in range(0, len(column), 500):
            found = shared.value.predict(column.slice(at, 500).to_pylist())
            names += found[0]
            chances += found[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                          names=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model_path: str, id_column: str = "doc_id", **settings) -> DataFrame:
    """``(id, held_out, lang_pred, score)`` for every row, learned from the rows not held out.

    ``lang_pred`` is a language of the training rows, or ``und`` (score 0) if
    the text is null or has no letter, or if there was nothing to learn from.
    """
    model = train(docs.where(~held_out(id_column)), model_path, id_column=id_column, **settings)
    return (docs.select(F.col(id_column), held_out(id_column).alias("held_out"), identify(F.col("text"), model).alias("p"))
            .select(id_column, "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def drop_unidentified(docs: DataFrame, model_path: str, least_score: float = 0.5, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the texts that have no letters or fit several languages about equally.

    If no document has a language to learn from, all texts with letters stay.
    """
    model = train(docs.where(~held_out(id_column)), model_path, id_column=id_column)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(F.col("text"), model)
    return docs.where((found["lang"] != "und") & (found["score"] >= least_score))
