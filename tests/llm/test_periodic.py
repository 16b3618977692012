import random

import pyarrow as pa
import pytest
from gridwatch.llm.periodic import collapse_rows, collapse_runs, find_runs, longest_repetition
from gridwatch.llm.words import split_words
from pyspark.sql import functions as F


def _runs(words, shortest=6, exponent=4):
    found = set()
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            smaller = any(all(words[at + k] == words[at + k + p] for k in range(length - p)) for p in range(1, period))
            if stop > at and length >= max(shortest, exponent * period) and not smaller:
                found.add((at, length, period))
            at = max(stop, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _periodic_text(rng):
    """Random words of a small alphabet between repeated patterns, some of them cut short."""
    letters, words = "abcdefg"[:rng.randint(1, 5)], []
    for _ in range(rng.randint(0, 6)):
        words += [rng.choice(letters) for _ in range(rng.randint(0, 12))]
        pattern = [rng.choice(letters) for _ in range(rng.randint(1, 11))]
        words += (pattern * rng.randint(1, 8))[rng.randint(0, len(pattern) - 1):]
    return " ".join(words)


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(40):
        texts = [_periodic_text(rng) for _ in range(12)] + [None, "", "\n ", "a " * rng.randint(1, 90)]
        for text, got in zip(texts, collapse_rows(pa.array(texts, pa.string())).to_pylist(), strict=True):
            words = (text or "").split()
            want = _runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == want
            kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in want)]
            assert (got["n_words"], got["collapsed"]) == (len(words), " ".join(kept))


def test_long_text_with_one_long_period():
    words = [str(i) for i in range(9000)]
    row, start, length, period = find_runs(split_words(pa.array([" ".join(["x", *words * 4, "y"]), " ".join(words * 3)])))
    assert [row.tolist(), start.tolist(), length.tolist(), period.tolist()] == [[0], [1], [36_000], [9000]]


def test_column_function_and_longest_repetition(documents):
    docs = documents(["u a b a b a b a b v c c c c c c", None, "no runs here", "c c c c c c d d d d d d"])
    got = {r.doc_id: r for r in docs.select("doc_id", collapse_runs(F.col("text")).alias("r"))
           .select("doc_id", "r.collapsed", longest_repetition(F.col("r.runs")).alias("top")).collect()}
    assert [got[i].collapsed for i in range(1, 5)] == ["u a b v c", "", "no runs here", "c d"]
    assert got[1].top == (10, 6, 1) and got[2].top is None and got[4].top == (0, 6, 1)
    assert docs.limit(0).select(collapse_runs(F.col("text"))).count() == 0


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(split_words(pa.array(["a"])), exponent=2)
