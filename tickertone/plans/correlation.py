"""Correlation jobs for daily time series: market vs. market, feed vs. feed, and sentiment vs. returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.times import DEFAULT_CALENDAR, Calendar
from tickertone.operators import correlation, series, signals
from tickertone.operators.forest import spanning_forest
from tickertone.operators.series import RETURN_SERIES_KEYS, SENTIMENT_SERIES_KEYS
from tickertone.session import materialize, resolve_output_dir, run_concurrently
from tickertone.sources.left_out import reports_left_out
from tickertone.sources.schemas import DAILY_SENTIMENT
from tickertone.sources.sinks import write_csv, write_partitioned, write_report
from tickertone.sources.tables import (
    Folders,
    list_datasets,
    read_daily_sentiment,
    read_returns,
    read_returns_and_sentiment,
)

STUDY_FEED_KEYS = ["study", "feed"]


def _load_daily_sentiment_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return series.aggregate_daily(
        read_daily_sentiment(spark, input_dir), SENTIMENT_SERIES_KEYS, "sentiment"
    )


def _correlate_sentiment(daily_stats: DataFrame, calendar: Calendar) -> DataFrame:
    packed = series.pack_smoothed(
        daily_stats, SENTIMENT_SERIES_KEYS, "sentiment", calendar
    )
    return correlation.correlate_within(
        packed, STUDY_FEED_KEYS, "market", calendar, fill_gaps=True
    ).drop("n_days")


def _correlate_returns(returns: DataFrame, calendar: Calendar) -> DataFrame:
    daily_means = series.compute_daily_means_keep_empty(
        returns, RETURN_SERIES_KEYS, "daily_return", calendar
    )
    packed = series.pack_series(
        daily_means, RETURN_SERIES_KEYS, "daily_return", calendar
    )
    return correlation.correlate_within(packed, ["study"], "market", calendar)


def _load_daily_sentiment_means(
    spark: SparkSession, input_dir: str, calendar: Calendar
) -> DataFrame:
    return series.compute_daily_means(
        read_daily_sentiment(spark, input_dir),
        SENTIMENT_SERIES_KEYS,
        "sentiment",
        calendar,
    )


def _load_sentiment_and_returns(
    spark: SparkSession,
    input_dir: str,
    sentiment_dir: Folders,
    study: str | None,
    calendar: Calendar,
) -> tuple[DataFrame, DataFrame]:
    returns, sentiment = read_returns_and_sentiment(
        spark, input_dir, sentiment_dir, study
    )
    return (
        series.compute_daily_means(
            sentiment, SENTIMENT_SERIES_KEYS, "sentiment", calendar
        ),
        series.compute_daily_means(
            returns, RETURN_SERIES_KEYS, "daily_return", calendar
        ),
    )


@reports_left_out
def correlate_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rank market pairs in each study and feed by the correlation of their smoothed daily sentiment.

    Overwrites each (study, feed) partition of `correlations`, strongest pair first. `reports` lists duplicate
    dates within a series, and series that are shorter than the calendar or cannot be gap-filled at all.
    """
    daily_stats = materialize(_load_daily_sentiment_stats(spark, input_dir))
    output_root = resolve_output_dir(spark, output_dir)

    def list_partitions_to_replace() -> DataFrame:
        return list_datasets(
            spark, input_dir, DAILY_SENTIMENT, [*STUDY_FEED_KEYS, "kind"]
        ).filter("kind = 'daily'")

    def rank_and_write() -> DataFrame:
        ranked = correlation.rank_by_strength(
            _correlate_sentiment(daily_stats, calendar), STUDY_FEED_KEYS
        )
        export = ranked.toDF(*STUDY_FEED_KEYS, "A", "B", "Correlation", "place")
        write_partitioned(
            export,
            f"{output_root}/correlations",
            STUDY_FEED_KEYS,
            replaces=list_partitions_to_replace,
            order=["place"],
            hidden=["place"],
        )
        return ranked

    def write_quality_reports() -> None:
        write_report(
            daily_stats.filter("obs_date IS NOT NULL AND n_rows > 1"),
            output_root,
            "repeated_days",
        )
        quality_report = series.build_quality_report(
            daily_stats, SENTIMENT_SERIES_KEYS, "sentiment", calendar
        )
        write_report(
            quality_report.filter("n_missing_days > 0"),
            output_root,
            "incomplete_series",
        )

    return run_concurrently(spark, rank_and_write, write_quality_reports)[0]


@reports_left_out
def correlation_link_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = correlation.STRONG_LINK_THRESHOLD,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count each market's strong sentiment correlations and find its most correlated market.

    Writes the strongly correlated pairs to `links` as input for the network jobs.
    """
    pairs = materialize(
        _correlate_sentiment(_load_daily_sentiment_stats(spark, input_dir), calendar)
    )
    links = correlation.filter_strong_links(pairs, threshold).toDF(
        *STUDY_FEED_KEYS, "A", "B", "Importance"
    )
    write_partitioned(
        links,
        f"{resolve_output_dir(spark, output_dir)}/links",
        STUDY_FEED_KEYS,
        keep_other_partitions=False,
    )
    return correlation.summarize_links(pairs, STUDY_FEED_KEYS, threshold)


def smooth_sentiment_series(
    spark: SparkSession, input_dir: str, *, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Align each sentiment series to the calendar, smooth it over a three-day window and fill gaps."""
    return series.smooth(
        read_daily_sentiment(spark, input_dir),
        SENTIMENT_SERIES_KEYS,
        "sentiment",
        calendar,
    )


def series_quality_report(
    spark: SparkSession, input_dir: str, *, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report missing, duplicate and out-of-calendar dates for each sentiment series."""
    return series.build_quality_report(
        _load_daily_sentiment_stats(spark, input_dir),
        SENTIMENT_SERIES_KEYS,
        "sentiment",
        calendar,
    )


def correlate_returns(
    spark: SparkSession, input_dir: str, *, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Correlate the returns of each market pair in a study over their common trading days."""
    return _correlate_returns(read_returns(spark, input_dir), calendar)


@reports_left_out
def combined_market_network(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sentiment_dir: Folders = None,
    study: str | None = None,
    threshold: float = correlation.STRONG_LINK_THRESHOLD,
    min_days: int = 30,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Merge the correlation networks of all feeds and of returns, and report which sources support each link.

    Return correlations require at least `min_days` common trading days. Writes one row per strong correlation
    and source (a feed or returns) to `links` as input for the network jobs.
    """
    sentiment = read_daily_sentiment(spark, sentiment_dir or input_dir, study)
    returns = read_returns(spark, input_dir, study)
    sentiment_pairs, return_pairs = run_concurrently(
        spark,
        lambda: _correlate_sentiment(
            series.aggregate_daily(sentiment, SENTIMENT_SERIES_KEYS, "sentiment"),
            calendar,
        ),
        lambda: _correlate_returns(returns, calendar)
        .filter(f"n_days >= {min_days}")
        .drop("n_days"),
    )
    pairs = materialize(
        sentiment_pairs.unionByName(return_pairs, allowMissingColumns=True).filter(
            "correlation IS NOT NULL"
        )
    )
    links = correlation.filter_strong_links(pairs, threshold).fillna(
        {"feed": "returns"}
    )
    write_csv(
        links.toDF("Study", "Source", "A", "B", "Importance"),
        f"{resolve_output_dir(spark, output_dir)}/links",
    )
    return correlation.link_support(pairs, threshold)


def correlation_spanning_forest(
    spark: SparkSession,
    input_dir: str,
    *,
    min_days: int = 30,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build a spanning forest of each study's markets from the strongest return correlations."""
    pairs = correlate_returns(spark, input_dir, calendar=calendar)
    return spanning_forest(
        pairs.filter(f"correlation IS NOT NULL AND n_days >= {min_days}")
    )


def feed_agreement(
    spark: SparkSession, input_dir: str, *, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Measure the agreement between two feeds on the daily sentiment of the same market."""
    return signals.compute_feed_agreement(
        _load_daily_sentiment_means(spark, input_dir, calendar)
    )


def sentiment_return_lead_lag(
    spark: SparkSession,
    input_dir: str,
    *,
    sentiment_dir: Folders = None,
    study: str | None = None,
    max_lag: int = 14,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute the lead-lag relationship between sentiment and returns. A positive lag means sentiment leads."""
    return signals.compute_lead_lag(
        *_load_sentiment_and_returns(spark, input_dir, sentiment_dir, study, calendar),
        max_lag,
    )


def rolling_sentiment_return_correlation(
    spark: SparkSession,
    input_dir: str,
    *,
    sentiment_dir: Folders = None,
    study: str | None = None,
    days: int = 90,
    min_days: int = 10,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute the rolling correlation between each market's sentiment and its returns."""
    sentiment, returns = _load_sentiment_and_returns(
        spark, input_dir, sentiment_dir, study, calendar
    )
    return signals.compute_rolling_correlation(sentiment, returns, days, min_days)


def sentiment_return_regression(
    spark: SparkSession,
    input_dir: str,
    *,
    sentiment_dir: Folders = None,
    study: str | None = None,
    min_days: int = 30,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Regress daily returns on the previous day's sentiment, controlling for the returns of the other markets."""
    sentiment, returns = _load_sentiment_and_returns(
        spark, input_dir, sentiment_dir, study, calendar
    )
    return signals.regress_on_sentiment(sentiment, returns, min_days)
