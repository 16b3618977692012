import random
from decimal import Decimal

import numpy as np
import pytest
from gridwatch.llm.language import LanguageModel, words_of

PIECES = ["▁", "▁a", "a", "b", "ab", "aba", "▁ab", "bb", "abab"]


@pytest.fixture(scope="module")
def model():
    chances = np.random.default_rng(1).random((len(PIECES) + 1, 2)) * 0.3
    chances[-1] = 1e-9
    return LanguageModel(["x", "y"], PIECES, chances)


def _all_segmentations(model, word):
    """Log of the summed chances of all ways to build the word, in exact arithmetic."""
    word = f"▁{word}"
    logs = []
    for lang in range(2):
        sums = [Decimal(1)] + [Decimal(0)] * len(word)
        for at in range(len(word)):
            sums[at + 1] += sums[at] * Decimal(float(model.chances[-1, lang]))
            for k, piece in enumerate(PIECES):
                if word.startswith(piece, at):
                    sums[at + len(piece)] += sums[at] * Decimal(float(model.chances[k, lang]))
        logs.append(float(sums[-1].ln()))
    return logs


def test_words_of_any_length_sum_all_segmentations(model):
    rng = random.Random(8)
    words = ["".join(rng.choice("abc") for _ in range(size)) for size in (1, 2, 5, 29, 30, 31, 41, 200, 900)]
    model.learn_words(words)
    for word in words:
        assert np.allclose(model.logs[model.known[word]], _all_segmentations(model, word), rtol=1e-9)


def test_expected_counts_agree_for_chances_and_logarithms(model):
    lattice = model.vocabulary.lattice(["▁ab", "▁abab", "▁cabba"])
    chances = model.chances[lattice.piece, 0][:, None]
    assert np.allclose(lattice.expected(chances), lattice.expected_logs(np.log(chances)))


def test_numbers_are_no_letters(model):
    assert words_of("½ ² a²b Über_x 12") == ["a", "b", "über", "x"]
    assert model.predict(["½ ²", None, "a"])[0][:2] == ["und", "und"]
