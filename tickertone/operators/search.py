"""Phrase search that matches many saved searches against the whole archive in a single join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import with_bigrams, words
from tickertone.operators.skew import join_lookup

# Maps search language codes to the language names stored on articles.
LANGUAGES = {"eng": "English", "fra": "French", "deu": "German", "spa": "Spanish"}


def build_search_expression() -> Column:
    """Comma-separated `keywords` as a search service takes them: `"gold"` or `("gold" OR "crude oil")`."""
    phrases = "array_remove(transform(split(keywords, ','), phrase -> trim(replace(phrase, '\"'))), '')"
    quoted = f"""'"' || array_join({phrases}, '" OR "') || '"'"""
    return F.expr(f"if(size({phrases}) > 1, '(' || {quoted} || ')', {quoted})")


def extract_search_phrases(searches_df: DataFrame) -> DataFrame:
    """Return one row per phrase of each (keywords, lang_code), with its first two words as the `anchor` join key."""
    lang_map = ", ".join(f"'{code}', '{name}'" for code, name in LANGUAGES.items())
    return (
        searches_df.selectExpr(
            "*",
            f"map({lang_map})[lang_code] AS lang",
            "explode(split(keywords, ',')) AS phrase",
        )
        .withColumn("words", words("phrase", with_digits=True))
        .filter("lang IS NOT NULL AND size(words) > 0")
        .selectExpr(
            "keywords",
            "lang_code",
            "lang",
            "array_join(slice(words, 1, 2), ' ') AS anchor",
            "concat_ws(' ', '', words, '') AS phrase",
        )
    )


def find_articles(
    articles_df: DataFrame,
    searches_df: DataFrame,
    columns: Sequence[str] = ("seen_at", "link", "title"),
) -> DataFrame:
    """For each search, return the distinct `columns` of articles whose title contains an exact phrase match.

    Titles are joined to phrases on each phrase's leading unigram or bigram, so the cost scales with the
    number of matches rather than the number of searches.
    """
    title_ngrams_df = (
        articles_df.filter("title IS NOT NULL")
        .withColumn("words", words("title", with_digits=True))
        .withColumn("anchor", F.explode(F.array_distinct(with_bigrams("words"))))
    )
    return (
        join_lookup(
            title_ngrams_df, extract_search_phrases(searches_df), ["lang", "anchor"]
        )
        .filter("contains(concat_ws(' ', '', words, ''), phrase)")
        .select("keywords", "lang_code", *columns)
        .distinct()
    )
