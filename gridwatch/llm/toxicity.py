"""Toxicity by a support vector machine over a string kernel.

The kernel compares two words by the letter triples that they share in order,
gaps allowed: a triple counts less the further it is spread. Insults with
inserted letters, dots or spaces thus stay close to the plain ones. The
machine sees each word through its kernel values with a few landmark words
(the Nyström method). As those values are linear in a word's triples, the
trained machine is folded into one weight per triple, and scoring costs the
same for any number of landmarks.

Training learns from labelled sentences which words give toxic documents away:
in every toxic document, the word that the current machine finds worst is the
witness; in clean documents, the worst words are the counterexamples.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.sampling import held_out, sample_classes

#: Letters fall into 62 classes; 0 marks a word's start, which triples may include.
CLASSES = 64
SPAN = 6
DECAY = 0.5
PATTERNS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]

_GAP, _SPACE = 254, 255


def _letter_classes() -> np.ndarray:
    """The class of every code point of the basic plane; later ones share the last entry."""
    table = np.full(1 << 16, _GAP, np.uint8)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isspace():
            table[code] = _SPACE
        elif letter.isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % (CLASSES - 27)
    return table


_classes = _letter_classes()


def letter_stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes with a 0 before every word, the words' starts, and the words' rows.

    Characters that are neither letters nor space are left out, so ``i.d.i.o.t``
    is a word; single letters in a row are joined to one.
    """
    lower = [t.lower() for t in texts]
    sizes = np.array([len(t) + 1 for t in lower])
    codes = np.frombuffer(" ".join([*lower, ""]).encode("utf-32-le", "replace"), np.uint32)
    kinds = _classes[np.minimum(codes, len(_classes) - 1)]
    ends = np.cumsum(sizes)
    row_start = np.zeros(len(kinds), bool)
    row_start[ends[:-1]] = True
    use = np.flatnonzero(kinds != _GAP)
    kinds = kinds[use]
    letter = kinds != _SPACE
    starts = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1]]))
    stops = np.flatnonzero(letter & np.concatenate([~letter[1:], [True]])) + 1
    rows = np.searchsorted(ends, use[starts], "right")
    single = stops - starts == 1
    joins = np.zeros(len(starts), bool)
    joins[1:] = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    # Each word start that isn't joined gets a 0 in front.
    heads = np.zeros(len(kinds), np.int64)
    heads[starts[~joins]] = 1
    kept = np.flatnonzero(letter)
    place = np.arange(len(kept)) + np.cumsum(heads[kept])
    stream = np.zeros(len(kept) + int(heads.sum()), np.uint8)
    stream[place] = kinds[kept]
    return stream, np.flatnonzero(stream == 0), rows[~joins]


def triples(stream: np.ndarray, starts: np.ndarray):
    """For each pattern: its weight, the triples' positions, and their numbers."""
    room = np.repeat(np.append(starts[1:], len(stream)), np.diff(np.append(starts, len(stream)))) - np.arange(len(stream))
    wide = stream.astype(np.int32)
    for a, b, weight in PATTERNS:
        at = np.flatnonzero(room > b)
        yield weight, at, (wide[at] * CLASSES + wide[at + a]) * CLASSES + wide[at + b]


def word_scores(stream: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of each word's triple weights (numbers or vectors), scaled by the word's norm."""
    if not len(starts):
        return np.zeros((0, *weights.shape[1:]), np.float32)
    shape = (len(stream), *weights.shape[1:])
    total, norm = np.zeros(shape, np.float32), np.zeros(len(stream), np.float32)
    for weight, at, number in triples(stream, starts):
        total[at] += np.float32(weight) * weights[number]
        norm[at] += np.float32(weight * weight)
    scale = np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1e-6))
    return (np.add.reduceat(total, starts, axis=0).T / scale).T


def train_svm(features: np.ndarray, labels: np.ndarray, importance: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last is the offset."""
    x = np.hstack([features, np.ones((len(features), 1))])
    solution = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(30):
        own, scale = x[active], importance[active, None]
        solution = np.linalg.solve(own.T @ (own * scale) + penalty * np.eye(x.shape[1]),
                                   own.T @ (scale[:, 0] * labels[active]))
        if (now := labels * (x @ solution) < 1).tolist() == active.tolist():
            break
        active = now
    return solution


@dataclass
class ToxicityModel:
    """A weight per letter triple, the offset, and the curve from the worst word to a probability.

    ``lean`` shifts the curve; alone, it is the logarithm of the odds that any text is toxic.
    """

    weights: np.ndarray
    offset: float
    slope: float
    middle: float
    lean: float = 0.0

    def worst(self, texts: list[str]) -> np.ndarray:
        """The machine's value for each text's worst word; the lowest finite one for texts without words."""
        stream, starts, rows = letter_stream(texts)
        found = np.full(len(texts), -10.0)
        np.maximum.at(found, rows, word_scores(stream, starts, self.weights) + self.offset)
        return found

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.worst(texts) - self.middle) + self.lean, -30, 30)))


def landmark_basis(words: list[str]) -> np.ndarray:
    """Per triple, its part in each feature: the inverse root of the landmarks' kernel matrix, applied to them."""
    stream, starts, _ = letter_stream(words)
    basis = np.zeros((CLASSES ** 3, len(starts)), np.float32)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(stream))))
    norm = np.zeros(len(starts))
    for weight, at, triple in triples(stream, starts):
        np.add.at(basis, (triple, owner[at]), weight)
        np.add.at(norm, owner[at], weight * weight)
    basis /= np.sqrt(np.maximum(norm, 1e-6))
    used = np.flatnonzero(basis.any(axis=1))
    size, vectors = np.linalg.eigh(basis[used].T @ basis[used])
    keep = size > 1e-4 * size[-1]
    found = np.zeros((CLASSES ** 3, int(keep.sum())), np.float32)
    found[used] = basis[used] @ (vectors[:, keep] / np.sqrt(size[keep]))
    return found


def _clean(word: str) -> str:
    return "".join(c for c in word.lower() if c.isalpha())


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 96, rounds: int = 8) -> ToxicityModel:
    """Learn from texts whose labels (0 or 1) hold for some sentence of a toxic and every one of a clean text.

    If no word tells the two apart, every text gets about the share of toxic labels as its score.
    """
    # One more toxic text and two more clean ones keep the share below a half where there are no labels.
    odds = (toxic.sum() + 1) / (len(texts) - toxic.sum() + 2)
    nothing = ToxicityModel(np.zeros(CLASSES ** 3, np.float32), 0.0, 0.0, 0.0, float(np.log(odds)))
    if not 0 < toxic.sum() < len(texts):
        return nothing
    split = [sorted({w for s in re.split(r"[.!?\n]", t) for x in s.split() if len(w := _clean(x)) > 2}) for t in texts]
    seen = {k: Counter(w for words, y in zip(split, toxic, strict=True) if y == k for w in words) for k in (0, 1)}
    names = sorted(seen[0] | seen[1])
    if not names:
        return nothing
    number = {w: i for i, w in enumerate(names)}
    docs = [np.array([number[w] for w in words], int) for words in split]
    # At first, the witness of a toxic text is the word whose spread over the texts chance explains least.
    one, two = (np.array([seen[k][w] for w in names], float) for k in (1, 0))
    usual, own = toxic.mean(), one / (one + two)
    value = np.where(own > usual, one * np.log(np.maximum(own, 1e-9) / usual)
                     + two * np.log(np.maximum(1 - own, 1e-9) / (1 - usual)), 0.0)
    # With so many words, some seem telling by chance; only words beyond that can be witnesses.
    # Few toxic texts cannot get there, so for them half the distance has to do.
    bar = np.log(len(names))
    telling = value > (bar if (value > bar).any() else bar / 2)
    witness = lambda value, k: np.array([d[value[d].argmax()] for d, y in zip(docs, toxic, strict=True) if y == k and len(d)], int)
    marks = [i for i, _ in Counter(i for i in witness(value, 1).tolist() if telling[i]).most_common(landmarks)]
    if not marks:
        return nothing
    spread = np.random.default_rng(0).permutation(np.flatnonzero([w in seen[0] for w in names]))[:20_000]
    against = spread
    for _ in range(3):
        basis = landmark_basis([names[i] for i in marks])
        features = np.concatenate([word_scores(*letter_stream(names[i:i + 2000])[:2], basis)
                                   for i in range(0, len(names), 2000)])
        for _ in range(rounds):
            bad = witness(np.where(telling, value, -np.inf), 1)
            bad = np.unique(bad[telling[bad]])
            good = np.setdiff1d(against, bad)
            sizes = [len(bad), len(good)]
            solution = train_svm(features[np.concatenate([bad, good])], np.repeat([1.0, -1.0], sizes),
                                 np.repeat([1000 / max(n, 1) for n in sizes], sizes))
            value = features @ solution[:-1] + solution[-1]
            worst = witness(value, 0)
            against = np.union1d(against, worst)
        # Clean words that look like insults become landmarks too, which sets them apart.
        close = Counter(i for i in worst.tolist() if value[i] > 0 and i not in marks)
        if not close:
            break
        marks += [i for i, _ in close.most_common(landmarks // 3)]
    model = ToxicityModel((basis @ solution[:-1]).astype(np.float32), float(solution[-1]), 1.0, 0.0)
    worst = np.concatenate([model.worst(texts[i:i + 200]) for i in range(0, len(texts), 200)])
    # The curve's middle is where errors on both sides are fewest; its slope follows the spread around it.
    order = np.argsort(worst)
    below = np.cumsum(toxic[order]) + ((1 - toxic).sum() - np.cumsum(1 - toxic[order]))
    cut = int(below[:-1].argmin()) if len(worst) > 1 else 0
    model.middle = float(worst[order[cut:cut + 2]].mean())
    model.slope = 4 / max(float(worst.std()), 1e-3)
    return model


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 1500, most_clean: int = 3000, longest: int = 50_000,
          id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit on a bounded sample: at most about so many labelled documents, of at most ``longest`` characters."""
    known = labels.where("toxic is not null").select(id_column, (F.col("toxic") > 0).alias("toxic"))
    sample = sample_classes(known, "toxic", id_column, {True: most_toxic, False: most_clean})
    short = docs.where(F.length(text_column) <= longest).select(id_column, text_column)
    # The sample's bound is its size parameters; the documents are filtered by it where they are read.
    rows = short.join(F.broadcast(sample), id_column).select(id_column, text_column, "toxic").toArrow().sort_by(
        [(id_column, "ascending"), (text_column, "ascending")])
    return fit(rows[text_column].to_pylist(), np.asarray(rows["toxic"].to_pylist(), dtype=int))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from 0 to 1; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts, found, own, size = column.to_pylist(), [np.zeros(0)], [], 0
        for text in texts:
            own.append(text or "")
            size += len(own[-1])
            if size > 500_000:
                found.append(shared.value.score(own))
                own, size = [], 0
        return pa.array(np.concatenate([*found, shared.value.score(own)] if own else found).astype(float))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   **settings) -> DataFrame:
    """``(id, held_out, score, predicted)`` for every row; labels of held-out rows are not used.

    Where the labels teach nothing, all scores are the share of toxic ones, and below 0.5 without labels.
    """
    model = train(docs, labels.where(~held_out(id_column)), id_column=id_column, text_column=text_column, **settings)
    scored = docs.select(F.col(id_column), held_out(id_column).alias("held_out"), toxicity(F.col(text_column), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
