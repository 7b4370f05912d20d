"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertone.llm.tokens import Vocabulary

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "start",
    "length",
    "block",
    "shard",
    "slot",
    "ids",
    "kept",
    "label",
    "cell",
    "vector",
    "score",
    "removed",
    "n_removed",
    "n_rows",
    "half",
    "host",
    "verdict",
    "group",
    "salt",
    "spans",
    "epoch",
)


def generate_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    """Generate text by sampling words independently from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, n_distinct + 1)]
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(range(n_distinct), weights, k=n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        (9001, None, None, None),
        (9002, "", "en", ""),
        (9003, " \t\r\n\x0b\x0c", "en", "a"),
        (None, generate_text(1, 30), "en", "a"),
        (9004, generate_text(2, 30), "en", None),
        (9004, generate_text(2, 30), "en", None),
        (9005, generate_text(3, 30), None, "a"),
        (9005, generate_text(4, 30), None, "a"),
        (-9006, generate_text(2, 30), "en", "b"),
        (
            9007,
            "\ufeff Été\u00a0ΟΔΟΣ \x00 e \u0301x\x1f😀 it's <|endoftext|>\n",
            "fr",
            "é",
        ),
        (9008, generate_text(5, 60_000), "en", "b"),
        (2**62, "one", "en", "b"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples and add all `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(
            [row + ("en", "a")[len(row) - 2 :] for row in rows], SCHEMA
        )
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_rows_by_id(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Map each non-null ID to its row with the lexicographically greatest text."""
    return {
        row[0]: row
        for row in sorted(rows, key=lambda row: row[1] or "")
        if row[0] is not None
    }


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, vocabulary: Vocabulary | None = None) -> list[int]:
    """Tokenize the full text in a single call and append the end-of-text token ID."""
    vocabulary = vocabulary or Vocabulary.word_bpe()
    return [
        *_tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
