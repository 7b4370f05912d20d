"""Approximate jobs for cases where exact results are too expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.text import file_topic
from tickertone.functions.times import DEFAULT_CALENDAR, Calendar
from tickertone.operators import series, sketches
from tickertone.operators.lexicon import Lexicon
from tickertone.operators.news import parse_article_timestamps
from tickertone.operators.sentiment import Classifier
from tickertone.operators.series import RETURN_SERIES_KEYS
from tickertone.operators.similarity import BUCKET_SIZE, find_correlated_pairs
from tickertone.plans.sentiment import load_classifier
from tickertone.sources.schemas import ARTICLES, DAILY_RETURNS, WORD_WEIGHTS
from tickertone.sources.tables import read_table


def _read_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        read_table(spark, input_dir, ARTICLES)
        .filter("title IS NOT NULL")
        .select(file_topic(), "title")
    )


def approx_distinct_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct title and publisher counts per topic and month, to size a scoring run."""
    return sketches.estimate_distinct_counts(
        parse_article_timestamps(read_table(spark, input_dir, ARTICLES))
    )


def approx_sentiment_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of title sentiment for each topic."""
    lexicon = Lexicon(read_table(spark, input_dir, WORD_WEIGHTS))
    return sketches.estimate_sentiment_quantiles(
        _read_titles(spark, input_dir), lexicon
    )


def approx_frequent_sites(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the archive's most frequent publishers (heavy hitters) per language in a single pass."""
    return sketches.find_frequent_sites(
        read_table(spark, input_dir, ARTICLES), min_share
    )


def approx_topic_sentiment(
    spark: SparkSession,
    input_dir: str,
    *,
    sample_size: int = 1000,
    seed: int = 0,
    classifier: Classifier | str | None = None,
) -> DataFrame:
    """Estimate mean sentiment per topic from a sample, for classifiers too expensive to run on every title."""
    scorer = load_classifier(spark, classifier or input_dir)
    return sketches.estimate_mean_sentiment(
        _read_titles(spark, input_dir), scorer, sample_size, seed
    )


def approx_correlated_markets(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.7,
    bucket_size: int = BUCKET_SIZE,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Find strongly correlated return series across all studies, without comparing every pair.

    Every returned pair has an absolute correlation of at least `threshold`. The false negative rate is
    about 0.5% for pairs just above the threshold.
    """
    daily_means = series.compute_daily_means(
        read_table(spark, input_dir, DAILY_RETURNS),
        RETURN_SERIES_KEYS,
        "daily_return",
        calendar,
    )
    packed = series.pack_series(
        daily_means, RETURN_SERIES_KEYS, "daily_return", calendar
    )
    keyed_series = packed.selectExpr(
        "struct(study, market) AS series", "days", "values"
    )
    pairs = find_correlated_pairs(keyed_series, calendar.n_days, threshold, bucket_size)
    return pairs.select("a.*", "b.*", "correlation").toDF(
        "study_a", "market_a", "study_b", "market_b", "correlation"
    )
