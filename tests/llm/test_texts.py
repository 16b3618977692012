import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from gridwatch.llm import toxicity
from gridwatch.llm.language import drop_unidentified, identify_languages
from gridwatch.llm.merkle import build_trees, compare_with_edits, edited_paragraphs, likeness
from gridwatch.llm.pieces import encode_and_decode
from gridwatch.llm.toxicity import score_toxicity
from pyspark.sql import functions as F

ODD = [None, "", " ", "  two  spaces ", "a▁b▁", "tab\tand\nline", "é ü\x00 漢字 🙂", "word " * 3000, "x" * 3000, "12 !?"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    got = documents(ODD).select("doc_id", encode_and_decode(F.col("text"), model_path).alias("c")).collect()
    for row in got:
        ids = library.encode(ODD[row.doc_id - 1] or "")
        assert (row.c.ids, row.c.decoded) == (ids, library.decode(ids))


def test_language_of_held_out_texts(documents, model_path):
    # Made-up sentences in two languages.
    words = {"en": "the house and garden with green trees where birds sing".split(),
             "de": "das haus und der garten mit grünen bäumen wo vögel singen".split()}
    rng = random.Random(4)
    langs = [rng.choice(["en", "de"]) for _ in range(120)]
    texts = [" ".join(rng.choices(words[lang], k=12)) for lang in langs] + ODD
    docs = documents(texts, lang=langs + [None] * len(ODD))
    got = {r.doc_id: r for r in identify_languages(docs, model_path).collect()}
    assert all(got[i].lang_pred == lang for i, lang in enumerate(langs, 1))
    assert 5 < sum(r.held_out for r in got.values()) < 60
    assert [got[120 + i].lang_pred for i in (1, 2, 3, 10)] == ["und"] * 4 and got[121].score == 0
    kept = drop_unidentified(docs, model_path)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(1, 121))
    assert identify_languages(docs.limit(0), model_path).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.where("lang is null"), model_path).collect()} == {"und"}


def test_edits_against_brute_force(documents):
    rng = random.Random(5)
    texts = ["\n".join(" ".join(str(rng.randint(0, 999)) for _ in range(30)) for _ in range(8)) for _ in range(25)] + ODD
    got = {r.doc_id: r for r in compare_with_edits(documents(texts)).collect()}
    for i, text in enumerate(texts, 1):
        text, following = text or "", (texts[i - 2] if i > 1 else texts[-1]) or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
        if i <= 25:
            assert 0.5 < got[i].near_edited < 0.8 and got[i].near_next < 0.3
    assert compare_with_edits(documents(texts).limit(0)).count() == 0
    lines = texts[0].split("\n")
    assert edited_paragraphs(texts[0], "\n".join([*lines[:3], "new", *lines[3:]])) == [3]


def _line_share(old, new):
    """Share of bytes in lines that both texts have, counted as often as both have them."""
    weigh = lambda lines: sum((len(line) + 1) * n for line, n in lines.items())
    return 2 * weigh(Counter(old) & Counter(new)) / (weigh(Counter(old)) + weigh(Counter(new)))


def test_likeness_comes_from_the_branches_of_two_trees():
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdefgh", k=n))
    # Short lines are single pieces, so a listing of lines tells the exact likeness.
    known = [word(5) for _ in range(60)]
    old = [[*rng.choices(known, k=rng.randint(1, 200)), ""] for _ in range(40)]
    new = [[*rng.choices(known, k=20), *lines[rng.randint(0, 20):]] for lines in old]
    got = likeness(build_trees(["\n".join(t) for t in old]), build_trees(["\n".join(t) for t in new]))
    assert got == pytest.approx([_line_share(a[:-1], b[:-1]) for a, b in zip(old, new, strict=True)])
    # One long word of which a third is replaced, also where it repeats one letter.
    long, same = word(6000), "x" * 6000
    trees = build_trees([long, same, long, "", " \n", "a"])
    others = build_trees([long[:4000] + word(2000), same[:4000] + word(2000), word(6000), "", "\n ", ""])
    assert likeness(trees, others) == pytest.approx([2 / 3, 2 / 3, 0, 1, 1, 0], abs=0.05)
    # A tree does not depend on the texts beside it.
    assert build_trees([same, long]).roots[1] == trees.roots[0]


def test_toxicity_finds_gapped_insults(spark, documents):
    # Made-up texts; the insults serve the test only.
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(400)]
    toxic = [rng.random() < 0.3 for _ in range(300)]
    texts = [" ".join(rng.choices(plain, k=40) + ([rng.choice(["idiot", "moron"])] if bad else [])) for bad in toxic]
    more = ["what an i.d.i.o.t here", "what an i d i o t here", "stone onset", None, "", "12"]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic, 1)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score_toxicity(documents(texts + more), labels).collect()}
    right = np.mean([got[i].predicted == bad for i, bad in enumerate(toxic, 1) if got[i].held_out])
    assert right > 0.95
    assert [got[300 + i].predicted for i in range(1, 7)] == [1, 1, 0, 0, 0, 0]
    assert {r.predicted for r in score_toxicity(documents(more), labels.limit(0)).collect()} == {0}


def test_toxicity_learns_from_all_labels_within_the_bounds(spark, documents, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (len(texts), int(toxic.sum())))
    labels = spark.range(1, 301).selectExpr("id doc_id", "int(id <= 60) toxic")
    docs = documents(["text"] * 300)
    assert toxicity.train(docs, labels) == (300, 60)
    n, n_toxic = toxicity.train(docs, labels, most_toxic=60, most_clean=80)
    assert n_toxic == 60 and 40 < n - n_toxic < 120
