"""Column expressions for parsing file names, titles and numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens in CSV exports, in addition to the empty string. A token must match the entire field.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(text: Column) -> Column:
    """Return whether the text is empty or a missing-value token."""
    return text.isin("", *MISSING_TOKENS)


def null_if_missing(column: str) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))
    return F.expr(f"if({column} IN ({tokens}), NULL, {column})")


def nullify_missing_columns(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that applies `null_if_missing` to each column."""
    return {column: null_if_missing(column) for column in columns}


def file_name_field(position: int) -> Column:
    """Extract an underscore-delimited field (1-based) of `file_name`, ignoring a '.csv' suffix; empty if absent."""
    # File names contain no slashes, so '/' is a safe end sentinel. `split_part` would compile a regex for every row.
    padding = "_" * position
    padded_name = f"replace(file_name || '{padding}/', '.csv{padding}/', '{padding}')"
    return F.expr(
        f"substring_index(substring_index({padded_name}, '_', {position}), '_', -1)"
    )


def file_feed() -> Column:
    """Extract the lowercase feed from a news file name, e.g. 'gdelt' from `GDELT_Gold_2019.csv`."""
    return F.lower(file_name_field(1)).alias("feed")


def file_topic() -> Column:
    """Extract the topic from a news file name, e.g. 'Gold' from `GDELT_Gold_2019.csv`."""
    return file_name_field(2).alias("topic")


def strip_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")


def words(column: str, with_digits: bool = False) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, and optionally digits, preserving order."""
    separator = r"[^\p{L}\p{Nd}]+" if with_digits else r"\P{L}+"
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(column, separator, " ")), " "), ""
    )


def with_bigrams(word_array: str) -> Column:
    """Append space-separated bigrams to an array of words."""
    next_words = f"slice({word_array}, 2, size({word_array}))"
    bigrams = (
        f"transform({next_words}, (word, i) -> concat({word_array}[i], ' ', word))"
    )
    return F.expr(f"concat({word_array}, {bigrams})")


def parse_decimal(column: str) -> Column:
    """Parse a number like `-1,234.50` as a double. Other formats, including exponents and spaces, yield null."""
    number_text = F.replace(column, F.lit(","))
    return F.when(
        number_text.rlike(r"^-?\d+(\.\d+)?\z"), number_text.try_cast("double")
    )
