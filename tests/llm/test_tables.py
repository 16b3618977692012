import hashlib
import math

from gridwatch.llm.mixing import mix_sources, plan_mix
from gridwatch.llm.preferences import format_preferences
from gridwatch.llm.quality import binomial_tail, choose_cutoffs, judge_quality, measure
from gridwatch.llm.warc import find_revisits, open_storage, parse_record, read_bundles, read_record, write_bundles
from pyspark.sql import functions as F


def test_mix_fills_targets_up_to_three_copies(documents):
    # Sources of 100, 400 and 300 words with weights 5, 2 and 1; the first stops at 300.
    sources = ["a"] * 10 + ["b"] * 40 + [None] * 30
    docs = documents(["w " * 10] * 80, source=sources)
    plan = plan_mix(docs).collect()
    source = dict(enumerate(sources, 1))
    targets = {source[r.doc_id]: r.target for r in plan}
    assert {k: round(v, 6) for k, v in targets.items()} == {"a": 300, "b": round(1000 / 3, 6), None: round(500 / 3, 6)}
    for name, target in targets.items():
        assert abs(sum(r.taken for r in plan if source[r.doc_id] == name) - target) <= 10
    assert max(r.copies for r in plan) == 3 and sorted(plan) == sorted(plan_mix(docs).collect())
    mixed = mix_sources(docs)
    assert mixed.count() == sum(r.copies for r in plan) and mixed.columns == docs.columns


def test_mix_of_nothing(documents):
    docs = documents([None, "", " "], source=["a", None, "b"])
    assert [(r.size, r.target, r.taken) for r in plan_mix(docs).collect()] == [(0, 0.0, 0)] * 3
    assert plan_mix(docs.limit(0)).count() == 0


def test_measures(documents):
    texts = ["a b c x a b c\n\nline\n line\nline", " #$ ok! ", None, "a a a a"]
    got = [r.m for r in documents(texts).select("doc_id", measure(F.col("text")).alias("m")).orderBy("doc_id").collect()]
    assert [(m.counts.words, m.counts.repeats, m.n_dup_lines, m.n_symbols, m.n_exclamations) for m in got] == \
        [(10, 6, 1, 0, 0), (2, 0, 0, 2, 1), (0, 0, 0, 0, 0), (4, 4, 0, 0, 0)]


def test_binomial_tail_is_exact(spark):
    got = spark.range(1).select(binomial_tail(F.lit(3).cast("bigint"), F.lit(400).cast("bigint"), 0.02)).first()[0]
    assert math.isclose(got, sum(math.comb(400, k) * 0.02 ** k * 0.98 ** (400 - k) for k in range(4)), rel_tol=1e-9)


def test_only_proven_rules_reject(spark, documents):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [good] * 800 + [good + " ###" * 30] * 5 + ["short", None]
    labels = spark.createDataFrame([(i, 1) for i in range(1, 801)], "doc_id bigint, quality int")
    docs = documents(texts, lang=["en"] * len(texts))
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert all(kept[i] for i in range(1, 801)) and not any(kept[i] for i in range(801, 808))
    few = {r.doc_id: r.kept for r in judge_quality(docs, labels.limit(20)).collect()}
    assert few[801] and not few[806]


def test_languages_with_few_labels_have_rules(spark, documents):
    good = " ".join(f"w{i}" for i in range(60))
    langs = ["en", "de", "fr", None] * 300
    docs = documents([good] * 1200 + [good + " ###" * 30] * 4, lang=langs + langs[:4])
    labels = spark.createDataFrame([(i, 1) for i in range(1, 1201)], "doc_id bigint, quality int")
    assert {r.doc_id for r in judge_quality(docs, labels).where("not kept").collect()} == {1201, 1202, 1203, 1204}


def test_a_rule_that_good_documents_break_leaves_the_others_strict(spark):
    rates = spark.range(1000).selectExpr("'en' stratum", "0.0D symbols", "0.0D repeated_lines",
                                         "if(id % 50 = 0, 0.25D, 0.0D) repeated_words", "if(id % 5 = 0, 0.9D, 0.0D) exclamations")
    assert [tuple(r) for r in choose_cutoffs(rates, 0.05, 0.05).collect()] == [("en", 0.02, 0.02, 0.02, None)]


def test_pages_come_back_from_their_bundles(spark, scratch):
    big = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a/\n", big), (5, None, big), (3, "http://b/", big), (2, "u", "small"), (4, "u", "small"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = write_bundles(find_revisits(pages), f"file://{scratch}", frame_bytes=600)
    got = {r.page_id: r for r in read_bundles(index, f"file://{scratch}").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), **dict.fromkeys((2, 4, 6), ("response", None))}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    place = index.where("page_id = 5").first()
    fields, payload, _ = parse_record(read_record(f"file://{scratch}", *place[1:]))
    assert fields[0] == 5 and payload == big.encode()
    assert read_bundles(write_bundles(find_revisits(pages.limit(0)), f"file://{scratch}"), f"file://{scratch}").count() == 0


def test_preferences_share_their_prompt(spark):
    # Made-up conversations.
    q, a, b = ("user", "Hi <|end|>"), ("assistant", "Hello"), ("assistant", None)
    rows = [(1, [q, a], [q, b]), (2, [q], [q]), (3, None, [q]), (4, [a], [q, a])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert got[1].prompt == "<|user|>\nHi < |end|>\n<|end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("Hello\n<|end|>\n", True)]
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("\n<|end|>\n", True)]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected) == (1, [], [])
    assert (got[3].prompt, got[3].chosen, len(got[3].rejected), got[4].prompt_turns) == ("", [], 2, 0)


def test_bundles_are_read_by_several_tasks(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(64)], "page_id bigint, url string, html string")
    index = write_bundles(find_revisits(pages).repartition(16), f"file://{scratch}")
    found = read_bundles(index, f"file://{scratch}")
    assert index.select("file").distinct().count() > 4
    assert found.select(F.spark_partition_id()).distinct().count() > 2 and found.count() == 64
    assert open_storage("s3a://bucket/folder")[1] == "bucket/folder"
