"""Corpus jobs over the stored tables, each a function of ``(spark, tables_dir)``.

``TOKENIZER_DIR`` names the folder with the public SentencePiece model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.language import identify_languages
from gridwatch.llm.merkle import compare_with_edits
from gridwatch.llm.minhash import find_near_duplicates
from gridwatch.llm.mixing import plan_mix
from gridwatch.llm.phrases import mine_phrases
from gridwatch.llm.pieces import encode_and_decode
from gridwatch.llm.quality import judge_quality
from gridwatch.llm.simhash import near_duplicates
from gridwatch.llm.storage import read_corpus
from gridwatch.llm.substring import remove_repeats
from gridwatch.llm.toxicity import score_toxicity
from gridwatch.llm.warc import find_revisits, read_bundles, write_bundles
from gridwatch.session import fresh_dir


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document loses to earlier copies of its passages, and a digest of the rest."""
    cut = remove_repeats(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the proven rules keep it."""
    return judge_quality(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC bundles, equal payloads once, and the records read back."""
    folder = fresh_dir(spark, "warc")
    index = write_bundles(find_revisits(read_corpus(spark, tables_dir, "pages")), folder)
    return read_bundles(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version, with their likeness."""
    return compare_with_edits(read_corpus(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the documents not held out."""
    return score_toxicity(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read_corpus(spark, tables_dir, "documents")
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), piece_model_path()).alias("c"))
    ids = F.array_join(F.col("c.ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("c.ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2(F.col("c.decoded"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    return identify_languages(read_corpus(spark, tables_dir, "documents"), piece_model_path())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return plan_mix(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return mine_phrases(read_corpus(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count of every document and the group of near copies it belongs to."""
    return find_near_duplicates(read_corpus(spark, tables_dir, "documents"))
