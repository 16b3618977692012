"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.language import drop_unidentified
from gridwatch.llm.mixing import mix_sources
from gridwatch.llm.pieces import encode
from gridwatch.llm.queries import piece_model_path
from gridwatch.llm.simhash import drop_near_duplicates
from gridwatch.llm.storage import read_corpus, stored
from gridwatch.llm.substring import remove_repeats


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit no language better than the others."""
    return drop_unidentified(docs, piece_model_path())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 20 words and more that occur earlier, and counts the characters anew."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target shares."""
    return mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return docs.select("doc_id", "lang", "source", encode(F.col("text"), piece_model_path()).alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_targets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
