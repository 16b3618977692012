import random

import numpy as np
import pyarrow as pa
from gridwatch.llm import minhash
from gridwatch.llm.minhash import find_near_duplicates, near_in_buckets, shingle_sets, signatures, similar_sets

ODD = [None, "", " \n\t", "one", "One", "a b c", "a b c", "é ü ß " * 40, "x" * 50_000, "a b c d e", "A B C D e f"]


def _words(rng, count):
    return [f"w{rng.randint(0, 5000)}" for _ in range(count)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
    return words


def _components(texts, percent=85):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and top(i) != top(j):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return [(len(s), top(i) + 1) for i, s in enumerate(sets)]


def test_components_match_brute_force(documents, monkeypatch):
    rng = random.Random(1)
    base = _words(rng, 150)
    # Versions of one text with few to many edits, some exact copies, and pairs of short and long texts.
    texts = [" ".join(_edited(rng, base, rng.randint(0, 5))) for _ in range(80)] + [" ".join(base)] * 5
    for size in (5, 6, 12, 40, 300, 900):
        for edits in (0, 1, 3):
            own = _words(rng, size)
            texts += [" ".join(own), " ".join(_edited(rng, own, edits))]
    texts += ODD
    want = _components(texts)
    for shingles in (minhash.BLOCK_SHINGLES, 3000):
        # The smaller limit cuts the family into blocks.
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", shingles)
        got = {r.doc_id: r for r in find_near_duplicates(documents(texts)).collect()}
        assert [(got[i].n_shingles, got[i].component_id) for i in range(1, len(texts) + 1)] == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_null_and_repeated_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None), (None, "lone words")],
                                 "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(rows).collect()), key=str)
    assert got == [(4, 26, 4, True), (4, 26, 4, True), (None, 0, None, True), (None, 1, None, True), (None, 26, 4, False)]
    assert find_near_duplicates(rows.limit(0)).count() == 0


def test_signatures_within_the_radius_share_a_chunk_with_one_difference():
    rng = random.Random(2)
    for _ in range(300):
        differ = set(rng.sample(range(minhash.POSITIONS), minhash.RADIUS))
        chunks = [sum(c * minhash.CHUNK + k in differ for k in range(minhash.CHUNK)) for c in range(minhash.CHUNKS)]
        assert min(chunks) <= 1


def test_equal_positions_estimate_the_common_share():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 63, 800, np.uint64)
    sides = [np.unique(np.concatenate([common, rng.integers(0, 1 << 63, 100, np.uint64)])) for _ in range(60)]
    signed = signatures(sides)
    shares = [(signed[i] == signed[i + 1]).mean() for i in range(0, 60, 2)]
    assert abs(np.mean(shares) - 0.8) < 0.04


def test_similar_sets_are_exact():
    rng = random.Random(4)
    texts = pa.array([" ".join(rng.choice("abc") for _ in range(rng.randint(1, 40))) for _ in range(60)])
    sets = shingle_sets(texts, 2)
    want = {(i, j) for i, a in enumerate(sets[:25]) for j, b in enumerate(sets[25:])
            if 100 * len(np.intersect1d(a, b)) >= 70 * len(np.union1d(a, b))}
    assert set(zip(*map(np.ndarray.tolist, similar_sets(sets[:25], sets[25:], 70)), strict=True)) == want


def test_buckets_pair_near_rows_only():
    bucket = np.array([1, 1, 1, 2, 2])
    signs = np.array([[0, 1, (1 << 60) - 1, 5, 5], [0, 0, 0, 5, 5]], np.uint64)
    left, right = near_in_buckets(bucket, signs)
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == {(0, 1), (3, 4)}


def test_crowded_buckets_are_linked_through_their_first_row():
    far = np.uint64((1 << 60) - 1)
    rows = [(1, 10, 0, 0), (1, 11, 1, 0)] + [(2, 100 + i, int(far) if i % 2 else 0, 0) for i in range(70_000)] + [(3, 12, 0, 0), (3, 13, 0, 0)]
    table = pa.table([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["bucket", "set_key", "low", "high"])
    links = {(a, b) for part in minhash._meet(iter(table.to_batches(10_000)))
             for a, b in zip(part["a"].to_pylist(), part["b"].to_pylist(), strict=True) if a != b}
    assert links == {(11, 10), (13, 12)} | {(101 + i, 100) for i in range(69_999)}
