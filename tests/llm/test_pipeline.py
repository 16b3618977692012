import os

import corpus_pipeline
import pytest

TEXT = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old garden behind our house"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents made up for the test: near copies, one text twice, and odd rows."""
    texts = [f"{TEXT} number {i}" for i in range(30)] + [TEXT, TEXT, None, "", "123 !?", "x" * 5000, "word " * 3000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:])],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_stages_take_odd_rows_and_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            found = stage(spark, rows, os.devnull)
            assert (found.columns == docs.columns) == (name != "encoding")
            assert found.count() >= (0 if rows is not docs else 1)


def test_unlabelled_documents_pass_the_language_stage(spark, docs):
    plain = docs.withColumn("lang", docs.lang.substr(9, 1)).replace("", None, "lang")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, plain, os.devnull)
    assert {r.doc_id for r in kept.collect()} >= set(range(30))
