"""Jobs that run each operator with production settings on a directory of documents, labels, embeddings and pages tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm.corpus import read_table, extract_words
from tickertone.llm.mixing import SourceMix, mix_sources
from tickertone.llm.near_duplicates import group_near_duplicates
from tickertone.llm.neighbours import VectorIndex
from tickertone.llm.packing import pack_sequences
from tickertone.llm.quality import classify_quality
from tickertone.llm.sharding import assign_shards
from tickertone.llm.substrings import remove_repeated_passages
from tickertone.llm.tokens import Vocabulary
from tickertone.llm.top_k import top_inner_products
from tickertone.llm.training_order import write_training_order
from tickertone.llm.urls import UrlRule, classify_urls
from tickertone.session import resolve_output_dir

SOURCE_WEIGHTS = [5, 2, 1]

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def load_trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the IDs of documents labelled high quality and non-toxic."""
    return (
        read_table(spark, input_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def build_standard_mix(docs_df: DataFrame) -> SourceMix:
    """Build a source mix targeting 150% of the corpus word count, capped at two epochs.

    `SOURCE_WEIGHTS` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights_df = (
        docs_df.select("source")
        .distinct()
        .withColumn("weight", F.lit(SOURCE_WEIGHTS)[weight_index])
    )
    return mix_sources(docs_df, weights_df, volume=1.5, max_epochs=2)


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each vector whose ID is divisible by 100."""
    vectors_df = read_table(spark, input_dir, "embeddings")
    return VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it is within the threshold for its language."""
    return classify_quality(
        read_table(spark, input_dir, "documents"), load_trusted_ids(spark, input_dir)
    )


def training_order(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary shards and return the location of each sequence."""
    docs_df = read_table(spark, input_dir, "documents")
    return write_training_order(
        docs_df, Vocabulary.word_bpe(), resolve_output_dir(spark, output_dir)
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words the standard mix samples from each document, including repeats."""
    mix = build_standard_mix(read_table(spark, input_dir, "documents"))
    sampled_counts_df = mix.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    joined_df = mix.documents.join(sampled_counts_df, "doc_id", "left")
    return joined_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a checksum of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), min_words=13
    )
    return deduplicated_df.withColumn("kept", extract_words("text")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
        "repeat_words",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a tree model trained on the rule-labelled pages."""
    return classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 75% similarity threshold on five-word shingles."""
    return group_near_duplicates(read_table(spark, input_dir, "documents"))


def highest_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five integer inner products for each vector whose ID is divisible by 50."""
    vectors_df = read_table(spark, input_dir, "embeddings")
    return top_inner_products(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size. Assignments may change if a shard is added."""
    checksum_sql = "crc32(coalesce(text, '')) AS text_crc32"
    docs_df = read_table(spark, input_dir, "documents").selectExpr(
        "doc_id", "text", checksum_sql
    )
    return assign_shards(docs_df, Vocabulary.word_bpe(), n_shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split documents into chunks of up to 4,096 tokens. Each chunk is its own sequence, so its offset is 0."""
    sequences_df = pack_sequences(
        read_table(spark, input_dir, "documents"), Vocabulary.word_bpe()
    )
    return sequences_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


JOBS = (
    nearest_neighbours,
    document_quality,
    training_order,
    source_mix,
    repeated_passages,
    url_verdicts,
    near_duplicate_groups,
    highest_inner_products,
    balanced_shards,
    packed_sequences,
)
