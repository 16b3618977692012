import random
import re
from collections import Counter, defaultdict

import numpy as np
from gridwatch.llm import phrases
from gridwatch.llm.phrases import FrequentUnits, count_pairs, mine_phrases


def _brute_force(rows, least, best):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= frequent[part]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, rank, name.decode(), -a, l, r, total, -score)
                  for rank, (score, a, name, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


def test_phrases_match_brute_force(documents):
    rng = random.Random(6)
    vocabulary = [*"abcdefghij", "É", "ß", "Zz"]
    chances = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = ["".join(w + rng.choice([" ", " ", "\t", "  ", ", ", "\n", "."]) for w in rng.choices(vocabulary, chances, k=rng.randint(0, 80)))
             for _ in range(120)] + [None, "", " .\n", "a b"]
    langs = [rng.choice(["de", "en", None]) for _ in texts]
    want = _brute_force(zip(texts, langs, strict=True), 10, 60)
    docs = documents(texts, lang=langs)
    row = lambda r: (r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score)
    assert sorted(map(row, mine_phrases(docs, best=60).collect())) == want


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(7)
    units = rng.integers(0, 1 << 63, 3000, np.uint64)
    left, right = (units[np.minimum(rng.zipf(1.3, 20_000), 3000) - 1] for _ in range(2))
    pairs = np.stack([left * np.uint64(3) + right, left, right])
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    frequent = FrequentUnits(units[:2500], np.zeros(0, np.uint64))
    for dense in (1, 1000, 1 << 40):
        monkeypatch.setattr(phrases, "DENSE", dense)
        found, times = count_pairs(pairs, frequent)
        assert dict(zip(zip(found[1].tolist(), found[2].tolist(), strict=True), times.tolist(), strict=True)) == want
        assert found.shape[1] == len(want)


def test_no_frequent_phrases(documents):
    assert mine_phrases(documents(["a b c", None], lang=["en", None])).count() == 0
    assert mine_phrases(documents(["a b c"], lang=["en"]).limit(0)).count() == 0
