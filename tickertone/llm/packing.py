"""Sequence packing by power-of-two decomposition (Pouransari et al. 2024), with no padding or cross-document sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.ordering import with_shuffled_offsets
from tickertone.llm.tokens import Vocabulary, tokenize


def pack_sequences(
    docs_df: DataFrame, vocabulary: Vocabulary, max_length: int = 4096, seed: int = 0
) -> DataFrame:
    """Split documents into token sequences, one per row: (sequence_id, doc_id, start, length, doc_tokens, ids).

    Each document is split into as many `max_length` sequences as fit. The remainder is split into one sequence per
    set bit of its length, longest first. Sequence IDs are contiguous from 0, ordered by descending length bucket
    and shuffled within each bucket, so consecutive sequences can be stacked into a batch. `ids` holds
    little-endian unsigned 32-bit integers.

    Null or empty text yields one sequence containing only the end token. All rows are packed, including those with
    a null or duplicate `doc_id` (a source mix repeats IDs). Other columns are ignored. Empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    n_bits = max_length.bit_length()
    tokens_df = tokenize(docs_df.select("doc_id", "text"), vocabulary).selectExpr(
        "*", "length(ids) div 4 AS doc_tokens"
    )
    full_spans_sql = f"""transform(
        array_repeat({max_length}L, int(doc_tokens div {max_length})),
        (length, n) -> named_struct('start', n * length, 'length', length))"""
    remainder_spans_sql = f"""transform(
        filter(sequence(0, {n_bits - 1}), bit -> getbit(doc_tokens % {max_length}, bit) = 1),
        bit -> named_struct('start', doc_tokens >> bit + 1 << bit + 1, 'length', 1L << bit))"""
    sequences_df = tokens_df.selectExpr(
        "*", f"inline(concat({full_spans_sql}, {remainder_spans_sql}))"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "substring(ids, 4 * start + 1, 4 * length) AS ids",
    )
    key_cols = ["doc_id", "start", "doc_tokens", "ids"]
    indexed_df = with_shuffled_offsets(
        sequences_df,
        "place",
        line=F.col("length"),
        length=F.lit(1),
        identity=key_cols,
        seed=seed,
    )

    bucket_sizes = indexed_df.groupBy("length").count().take(n_bits)
    bucket_offset_sql = " + ".join(
        ["0L", *(f"if(length < {length}, {size}L, 0)" for length, size in bucket_sizes)]
    )
    return indexed_df.selectExpr(
        f"place + {bucket_offset_sql} AS sequence_id", *sequences_df.columns
    )
