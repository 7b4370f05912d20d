"""Jobs that harvest and search articles, emulating an API with a per-request result limit.

`start` and `end` each accept a date (interpreted as midnight) or a timestamp. `language` is a name like 'English'
or a code like 'eng'. Harvest jobs export link, title and timestamp, or all eight columns if `all_columns` is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import DEFAULT_CALENDAR, Calendar
from tickertone.operators import intervals, series
from tickertone.operators.intervals import REQUEST_LIMIT, TimeRange
from tickertone.operators.search import LANGUAGES, find_articles
from tickertone.operators.skew import join_lookup
from tickertone.plans.ingestion import to_article_export
from tickertone.session import materialize, resolve_output_dir
from tickertone.sources.left_out import reports_left_out
from tickertone.sources.schemas import ARTICLES, SEARCH_RESPONSES
from tickertone.sources.sinks import write_partitioned
from tickertone.sources.tables import read_table


def _load_search_hits(
    spark: SparkSession, input_dir: str, language: str, time_range: TimeRange
) -> DataFrame:
    return intervals.search_hits(
        read_table(spark, input_dir, ARTICLES),
        LANGUAGES.get(language, language),
        time_range,
    )


def _append(
    harvested: DataFrame,
    input_dir: str,
    output_dir: str | None,
    language: str,
    time_range: TimeRange,
    all_columns: bool,
) -> DataFrame:
    harvested, spark = materialize(harvested), harvested.sparkSession
    export = harvested.select("topic", "link", "title", "seen_at")
    if all_columns:
        export = intervals.with_article_columns(
            harvested, read_table(spark, input_dir, ARTICLES), language, time_range
        )
    path = f"{resolve_output_dir(spark, output_dir)}/articles"
    write_partitioned(to_article_export(export), path, ["feed", "topic"], mode="append")
    return harvested


@reports_left_out
def harvest_adaptive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    language: str = "English",
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
    all_columns: bool = False,
) -> DataFrame:
    """Harvest each topic's articles by bisecting the time range until every interval fits the request limit.

    Articles are dropped only when a minimum-length interval still exceeds the limit. The rest are appended
    to per-topic CSV files in `articles`.
    """
    time_range = TimeRange.between(start, end)
    harvested = intervals.harvest_by_bisection(
        _load_search_hits(spark, input_dir, language, time_range), time_range
    )
    return _append(harvested, input_dir, output_dir, language, time_range, all_columns)


@reports_left_out
def harvest_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    language: str = "English",
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
    step: timedelta | str = timedelta(days=1),
    all_columns: bool = False,
) -> DataFrame:
    """Harvest each topic's earliest articles for every scheduled day, up to the request limit.

    `step` is a duration like `12h`, or a calendar frequency like `B` (business days) or `MS` (month starts). Each
    step selects the whole day it falls on, and days are deduplicated. The articles are appended to per-topic CSV
    files in `articles`.
    """
    time_range = TimeRange.between(start, end)
    harvested = intervals.harvest_by_day(
        _load_search_hits(spark, input_dir, language, time_range.whole_days()),
        time_range,
        step,
    )
    return _append(
        harvested, input_dir, output_dir, language, time_range.whole_days(), all_columns
    )


def adaptive_intervals(
    spark: SparkSession,
    input_dir: str,
    *,
    language: str = "English",
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
) -> DataFrame:
    """List the intervals used by `harvest_adaptive`, with their total and retained article counts."""
    time_range = TimeRange.between(start, end)
    return intervals.bisect_intervals(
        _load_search_hits(spark, input_dir, language, time_range), time_range
    )


def daily_interval_counts(
    spark: SparkSession,
    input_dir: str,
    *,
    language: str = "English",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count articles per topic and day, including empty days, both in total and capped at the request limit."""
    hits = _load_search_hits(
        spark,
        input_dir,
        language,
        TimeRange.between(calendar.start, calendar.end).whole_days(),
    )
    counts = hits.groupBy("topic", F.to_date("seen_at").alias("obs_date")).count()
    return (
        series.expand_to_calendar(counts, ["topic"], "count", calendar)
        .selectExpr(
            "topic", "obs_date AS news_date", "coalesce(count, 0) AS n_articles"
        )
        .withColumn("n_kept", F.expr(f"least(n_articles, {REQUEST_LIMIT})"))
    )


def article_search(
    spark: SparkSession,
    input_dir: str,
    *,
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
) -> DataFrame:
    """Run every recorded search against the full archive, matching on phrase, language and time range."""
    searches = (
        read_table(spark, input_dir, SEARCH_RESPONSES)
        .select("keywords", "lang_code")
        .distinct()
    )
    articles = read_table(spark, input_dir, ARTICLES, on_all_cores=True)
    return find_articles(
        intervals.filter_articles_in_range(articles, TimeRange.between(start, end)),
        searches,
    )


@reports_left_out
def searches_to_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    search_dir: str | None = None,
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
    steps: Sequence[timedelta | str] = ("B", "MS"),
) -> DataFrame:
    """Run every saved search on a schedule and export each scheduled day's results, up to the request limit.

    Searches are the distinct (topic, keywords, lang_code) of the responses in `search_dir` (default: `input_dir`).
    Each entry in `steps` defines a schedule as in `harvest_daily`. A search is matched and ranked only once, even if
    several topics or schedules share it. All eight columns are appended to `exports`, partitioned by schedule, feed,
    topic and range, as input for `news_prepare`.
    """
    time_range = TimeRange.between(start, end)
    search_keys = ["keywords", "lang_code"]
    responses = read_table(spark, search_dir or input_dir, SEARCH_RESPONSES)
    saved_searches = materialize(responses.select("topic", *search_keys).distinct())
    articles = intervals.filter_articles_in_range(
        read_table(spark, input_dir, ARTICLES, on_all_cores=True),
        time_range.whole_days(),
    )
    schedules = intervals.matching_schedule_names(time_range, steps)
    scheduled_articles = articles.withColumn("news_date", F.to_date("seen_at")).filter(
        F.size(schedules) > 0
    )
    matches = find_articles(
        scheduled_articles,
        saved_searches.select(*search_keys).distinct(),
        ["news_date", *ARTICLES.headers],
    )
    capped_matches = join_lookup(
        intervals.take_earliest_per_day(matches, search_keys),
        saved_searches,
        search_keys,
    )
    schedule = F.explode(schedules).alias("schedule")
    hits = materialize(
        capped_matches.select(
            "topic", *search_keys, schedule, "news_date", "place", *ARTICLES.headers
        )
    )
    export = to_article_export(hits.select("schedule", "topic", *ARTICLES.headers))
    write_partitioned(
        export.withColumn("range", F.lit(f"{start:%Y-%m-%d}_{end:%Y-%m-%d}")),
        f"{resolve_output_dir(spark, output_dir)}/exports",
        ["schedule", "feed", "topic", "range"],
        mode="append",
    )
    return hits
