"""Empty tables, repeated rows, and columns named like those the operators work with."""

import os

import pytest
from gridwatch.llm.merkle import compare_with_edits
from gridwatch.llm.pieces import encode_and_decode
from gridwatch.llm.preferences import format_preferences
from gridwatch.llm.quality import judge_quality
from gridwatch.llm.toxicity import score_toxicity
from gridwatch.llm.warc import find_revisits, read_bundles, write_bundles
from pyspark.sql import functions as F

TEXT = " ".join(f"word{i}" for i in range(60))
CLASHING = ("id", "m", "stratum", "quality", "toxic", "kept", "score", "n_words", "held_out", "predicted", "prompt", "place")


def _encoded(docs, labels):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", encode_and_decode(F.col("text"), path).alias("c"))


OPERATORS = {
    "quality": judge_quality,
    "toxicity": score_toxicity,
    "pieces": _encoded,
    "fingerprints": lambda docs, labels: compare_with_edits(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, documents, name):
    run = OPERATORS[name]
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 0, 1), (None, None, None)], "doc_id bigint, quality int, toxic int")
    texts = [TEXT, None, "", "few words", TEXT]
    plain = documents(texts, lang=["en", None, "en", "de", "en"])
    want = sorted(map(str, run(plain, labels).collect()))
    assert len(want) == 5
    # Other columns change nothing, whatever their names are.
    assert sorted(map(str, run(plain.select("*", *[F.lit("x").alias(c) for c in CLASHING]), labels).collect())) == want
    # Repeated rows are documents of their own, each with a result.
    assert run(plain.unionByName(plain), labels).groupBy("doc_id").count().where("count = 2").count() == 5
    assert run(plain.limit(0), labels).count() == 0 and run(plain, labels.limit(0)).count() == 5


def test_preferences(spark):
    # Made-up turns.
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(1, [("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "c")], "x")] * 2,
                                  f"id int, chosen {turns}, rejected {turns}, turns string")
    got = format_preferences(pairs).collect()
    assert len(got) == 2 and got[0] == got[1] and got[0].prompt_turns == 1
    assert format_preferences(pairs.limit(0)).count() == 0


def test_pages_with_other_columns(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 2000, "a", "b", "c"), (2, "u", "x" * 2000, "a", "b", "c")],
                                  "page_id bigint, url string, html string, digest string, file string, record_type string")
    index = write_bundles(find_revisits(pages), f"file://{scratch}")
    assert {r.page_id: r.refers_to for r in read_bundles(index, f"file://{scratch}").collect()} == {1: 2, 2: None}
