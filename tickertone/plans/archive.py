"""Reports over the article archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.text import (
    file_topic,
    null_if_missing,
    nullify_missing_columns,
)
from tickertone.operators import archive
from tickertone.operators.lexicon import Lexicon
from tickertone.operators.news import parse_article_timestamps, get_first_seen_dates
from tickertone.sources.schemas import ARTICLES, TITLE_LABELS, WORD_WEIGHTS
from tickertone.sources.tables import read_table


def _read_dated_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_article_timestamps(read_table(spark, input_dir, ARTICLES))


def title_label_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match title labels to articles to find unlabelled titles and unused labels."""
    return archive.label_coverage(
        read_table(spark, input_dir, ARTICLES),
        read_table(spark, input_dir, TITLE_LABELS),
    )


def sentiment_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the sentiment of distinct titles by topic and month, topic and year, topic, and overall."""
    lexicon = Lexicon(read_table(spark, input_dir, WORD_WEIGHTS))
    return archive.sentiment_by_period(
        lexicon.score(get_first_seen_dates(_read_dated_articles(spark, input_dir)))
    )


def site_sentiment_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each site's sentiment with that of other sites covering the same topic on the same day."""
    titles_df = _read_dated_articles(spark, input_dir).selectExpr(
        "topic", "date(seen_at) AS news_date", "site", "title"
    )
    lexicon = Lexicon(read_table(spark, input_dir, WORD_WEIGHTS))
    return archive.site_bias(
        lexicon.score(
            titles_df.filter("site IS NOT NULL AND title IS NOT NULL").distinct()
        )
    )


def syndicated_titles(
    spark: SparkSession, input_dir: str, *, min_sites: int = 3
) -> DataFrame:
    """Find titles published on multiple sites. Daily sentiment counts each of these only once."""
    return archive.find_syndicated_titles(
        _read_dated_articles(spark, input_dir).withColumns(
            nullify_missing_columns("title")
        ),
        min_sites,
    )


def news_volume_spikes(
    spark: SparkSession,
    input_dir: str,
    *,
    days: int = 30,
    factor: float = 3.0,
    min_articles: int = 10,
) -> DataFrame:
    """Find days on which a topic's article volume spikes above its trailing baseline."""
    articles_df = _read_dated_articles(spark, input_dir).withColumns(
        nullify_missing_columns("link")
    )
    return archive.detect_volume_spikes(articles_df, days, factor, min_articles)


def topic_shared_article_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a topic co-occurrence graph from articles that appear under more than one topic."""
    articles_df = read_table(spark, input_dir, ARTICLES).filter(
        null_if_missing("link").isNotNull()
    )
    return archive.count_shared_links(
        articles_df.select(file_topic(), "link").distinct()
    )
