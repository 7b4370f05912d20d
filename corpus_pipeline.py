"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except
the last return only `DOCUMENT_COLUMNS`, drop rows with a null `doc_id`, and deduplicate their input by `doc_id`,
keeping the lexicographically greatest text. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.corpus import deduplicate_by_id, read_table
from tickertone.llm.near_duplicates import group_near_duplicates
from tickertone.llm.packing import pack_sequences
from tickertone.llm.quality import classify_quality
from tickertone.llm.queries import build_standard_mix, load_trusted_ids
from tickertone.llm.scratch import persist_table
from tickertone.llm.substrings import remove_repeated_passages
from tickertone.llm.tokens import Vocabulary
from tickertone.operators.skew import join_lookup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Shorter repeats are mostly common phrases rather than duplicated content.
PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those with much higher perplexity than trusted documents in the same language."""
    return _filter_rejected_docs(
        docs, classify_quality(docs, load_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Blank documents are always kept."""
    return _filter_rejected_docs(docs, group_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each long repeated passage from all but its first document, dropping documents this leaves empty."""
    deduplicated = remove_repeated_passages(
        docs.select(DOCUMENT_COLUMNS), min_words=PASSAGE_WORDS, max_words=PASSAGE_WORDS
    )
    return _with_char_count(deduplicated.filter("n_removed = 0 OR text != ''"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled, trimmed to the sampled words. Blank documents are dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return _with_char_count(build_standard_mix(docs).taken_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token ID sequences with power-of-two lengths."""
    return pack_sequences(docs, Vocabulary.word_bpe())


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir))
    return docs


def _filter_rejected_docs(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    rejected = filter_results.filter("NOT kept").select("doc_id", "kept")
    joined = join_lookup(
        deduplicate_by_id(docs.select(DOCUMENT_COLUMNS)), rejected, ["doc_id"], "left"
    )
    return joined.filter("kept IS NULL").select(DOCUMENT_COLUMNS)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
