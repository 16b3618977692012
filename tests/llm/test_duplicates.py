import random

import xxhash
from gridwatch.llm.components import connected_components
from gridwatch.llm.simhash import covering_masks, drop_near_duplicates, find_links, fingerprint_bytes, near_duplicates
from gridwatch.llm.substring import COVERS, remove_repeats

ODD = [None, "", " \n\t", "one", "One", "a b c", "a b c", "é ü ß " * 40, "x" * 50_000]


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_masks_hide_any_three_bits():
    rng, masks = random.Random(1), covering_masks(3)
    for _ in range(500):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not bits & m for m in masks)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the cat sat on the mat".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert fingerprint_bytes(b"The CAT sat\non the  mat") == want
    assert fingerprint_bytes(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint_bytes(b" \n") == 0


def _groups(pairs):
    found = {}
    for node, root in pairs:
        found.setdefault(root, set()).add(node)
    return {frozenset(g) for g in found.values()}


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(30)]
    # One crowded neighbourhood, larger than a block, and many small ones.
    prints = {centres[0] ^ (1 << a) ^ (1 << b) for a in range(60) for b in range(a, 60)}
    prints |= {c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 6))) for c in centres for _ in range(5)}
    prints = sorted(prints)
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 3 and (x := top(a)) != (y := top(b)):
                root[max(x, y)] = min(x, y)
    links = find_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 3)
    got = connected_components(links).collect()
    assert _groups((r.node, r.root) for r in got) == {g for g in _groups((p, top(p)) for p in prints) if len(g) > 1}


def test_components_of_a_long_chain_and_of_nothing(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (None, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(documents):
    got = {r.doc_id: r for r in near_duplicates(documents(ODD)).collect()}
    assert [got[i].component_id for i in range(1, 8)] == [1, 1, 1, 4, 4, 6, 6]
    assert got[1].fingerprint == "0" * 16
    kept = drop_near_duplicates(documents(ODD))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6, 8, 9]
    assert kept.columns == ["doc_id", "text", "mark"]
    assert near_duplicates(documents(ODD).limit(0)).count() == 0


def test_repeats_match_brute_force(documents):
    rng = random.Random(3)
    words = lambda n: [rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(n)]
    passage = words(33)
    texts = [" ".join(words(rng.randint(0, 60)) + passage[rng.randint(0, 8):rng.randint(20, 33)] + words(rng.randint(0, 30)))
             for _ in range(60)] + ["same " * 45, *ODD, " ".join(passage)]
    got = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts, 1):
        own = (text or "").split()
        gone = [False] * len(own)
        for k in range(len(own) - 19):
            if (window := tuple(own[k:k + 20])) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone))
        assert (got[i].text or "").split() == [w for w, g in zip(own, gone, strict=True) if not g]
        if not any(gone):
            assert got[i].text == text


def test_exact_repeats_of_a_row_do_not_remove_each_other(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(rows).collect())
    assert got == [(0, 30), (1, 0), (1, 0), (2, 0)]
    assert remove_repeats(rows.limit(0)).count() == 0
