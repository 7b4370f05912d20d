"""Document helpers shared by the operators: deduplication by id, tokenization and word-span slicing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest `content_column` value."""
    df = df.filter(F.col(id_column).isNotNull())
    if (
        df.groupBy(id_column)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .isEmpty()
    ):
        return df
    struct_df = df.select(id_column, F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[content_column], F.to_json("row"))
    return (
        struct_df.groupBy(id_column)
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs_df.select(F.sum(F.octet_length("text"))).first()[0] or 0


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def keep_spans(text: Column | str, spans: Column) -> Column:
    """Keep only the words of `text` in the sorted `spans`, preserving each word's trailing whitespace."""

    def slice_spans(words: Column) -> Column:
        return F.flatten(
            F.transform(
                spans, lambda span: F.slice(words, span.start + 1, span["length"])
            )
        )

    # Wrap the words in a single-element array so the text is split once rather than once per span.
    wrapped_words = F.array(
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    )
    return F.array_join(F.transform(wrapped_words, slice_spans)[0], "")


def drop_spans(text: Column | str, spans: Column) -> Column:
    """Remove the words in the sorted, disjoint `spans` from `text`."""
    starts = F.array_prepend(
        F.transform(spans, lambda span: span.start + span["length"]), F.lit(0)
    )
    ends = F.array_append(spans.start, F.octet_length(text))
    gap_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    return keep_spans(text, gap_spans)
