"""Split a topic's articles into time intervals that each fit in a single search service request."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.times import SECONDS_PER_DAY, to_epoch_seconds
from tickertone.operators.news import parse_article_timestamps
from tickertone.operators.skew import join_lookup, repartition_for_compute
from tickertone.session import materialize
from tickertone.sources.schemas import ARTICLES

# Search service limits: the maximum articles per request and the minimum time range it accepts.
REQUEST_LIMIT = 250
MIN_INTERVAL_SECONDS = 1800

HIT_COLUMNS = ["topic", "seen_at", "link", "title"]

SCHEDULE_NAMES = {"B": "business_days", "MS": "month_starts"}


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of epoch seconds."""

    start: int
    end: int

    @classmethod
    def between(cls, start: date, end: date) -> TimeRange:
        """Build a range from dates (interpreted as midnight) or timestamps."""
        time_range = cls(to_epoch_seconds(start), to_epoch_seconds(end))
        if time_range.length < 0:
            raise ValueError(f"the range ends at {end}, before its start at {start}")
        return time_range

    @property
    def length(self) -> int:
        return self.end - self.start

    @property
    def max_halvings(self) -> int:
        """The maximum bisection depth allowed by the service's minimum interval length."""
        return max((self.length // MIN_INTERVAL_SECONDS).bit_length() - 1, 0)

    def whole_days(self) -> TimeRange:
        """Return the range extended to the start of its first day and the end of its last."""
        first_day = self.start // SECONDS_PER_DAY
        last_day = self.end // SECONDS_PER_DAY
        return TimeRange(
            first_day * SECONDS_PER_DAY, (last_day + 1) * SECONDS_PER_DAY - 1
        )


def filter_articles_in_range(articles: DataFrame, time_range: TimeRange) -> DataFrame:
    """Filter articles to `time_range`, then parse timestamps. Valid ones sort as strings, allowing filter pushdown."""
    bounds = f"string(timestamp_seconds({time_range.start})) AND string(timestamp_seconds({time_range.end}))"
    return parse_article_timestamps(articles.where(f"seen_at BETWEEN {bounds}"))


def search_hits(articles: DataFrame, language: str, time_range: TimeRange) -> DataFrame:
    """Return the distinct (topic, seen_at, link, title) rows matching a language and time range."""
    return (
        filter_articles_in_range(articles.where(F.col("lang") == language), time_range)
        .select(*HIT_COLUMNS)
        .distinct()
    )


def _take_earliest_hits(hits: DataFrame, interval_col: str, limit: int) -> DataFrame:
    """Keep the earliest `limit` hits per topic and interval. Spark also limits before the shuffle, avoiding skew."""
    window = Window.partitionBy("topic", interval_col).orderBy(
        *map(F.asc_nulls_last, HIT_COLUMNS[1:])
    )
    return hits.withColumn("place", F.row_number().over(window)).where(
        f"place <= {limit}"
    )


def with_article_columns(
    hits: DataFrame, articles: DataFrame, language: str, time_range: TimeRange
) -> DataFrame:
    """Join the remaining article columns to `search_hits` rows, taking the minimum row when duplicates differ."""
    detail_cols = [column for column in ARTICLES.headers if column not in HIT_COLUMNS]
    grouped = filter_articles_in_range(
        articles.where(F.col("lang") == language), time_range
    ).groupBy(F.struct(*HIT_COLUMNS).alias("hit"))
    details = grouped.agg(F.min(F.struct(*detail_cols)).alias("others"))
    joined = hits.select(F.struct(*HIT_COLUMNS).alias("hit")).join(details, "hit")
    return joined.select("hit.*", "others.*").select("topic", *ARTICLES.headers)


def harvest_by_day(
    hits: DataFrame,
    time_range: TimeRange,
    freq: timedelta | str,
    limit: int = REQUEST_LIMIT,
) -> DataFrame:
    """Return each topic's earliest `limit` hits for every day in a schedule starting at `time_range.start`.

    `freq` is a fixed duration or a pandas frequency alias, such as 'B' for business days or 'MS' for the
    first of each month.
    """
    scheduled_hits = hits.withColumn("news_date", F.to_date("seen_at")).where(
        _is_scheduled_day(time_range, freq)
    )
    return _take_earliest_hits(scheduled_hits, "news_date", limit).select(
        "topic", "news_date", "place", *HIT_COLUMNS[1:]
    )


def matching_schedule_names(
    time_range: TimeRange, freqs: Sequence[timedelta | str]
) -> Column:
    """Return an array column with the names of the schedules in `freqs` that include `news_date`."""

    def get_name(freq: timedelta | str) -> str:
        return (
            SCHEDULE_NAMES.get(freq, freq)
            if isinstance(freq, str)
            else f"every_{int(freq.total_seconds())}s"
        )

    return F.array_compact(
        F.array(
            *(
                F.when(_is_scheduled_day(time_range, freq), get_name(freq))
                for freq in dict.fromkeys(freqs)
            )
        )
    )


def take_earliest_per_day(
    articles: DataFrame, search_cols: Sequence[str], limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Keep the earliest articles per search and `news_date`, ranked in `place`. `limit` also applies pre-shuffle."""
    order_by = map(
        F.asc_nulls_last,
        ("seen_at", "link", "title", "mobile_link", "image", "site", "country"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*search_cols, "news_date").orderBy(*order_by)
    )
    return articles.withColumn("place", row_number).where(f"place <= {limit}")


def _is_scheduled_day(time_range: TimeRange, freq: timedelta | str) -> Column:
    if isinstance(freq, str):
        schedule = pd.date_range(
            *pd.to_datetime([time_range.start, time_range.end], unit="s"), freq=freq
        )
        return F.col("news_date").isin(sorted(set(schedule.date)))
    seconds = int(freq.total_seconds())
    if seconds < 1:
        raise ValueError(f"the step must last at least a second, not {freq}")
    midnight = f"bigint(unix_date(news_date)) * {SECONDS_PER_DAY}"
    next_occurrence = f"greatest({midnight} + pmod({time_range.start} - {midnight}, {seconds}), {time_range.start})"
    return F.expr(
        f"{next_occurrence} <= least({midnight} + {SECONDS_PER_DAY - 1}, {time_range.end})"
    )


def _with_cell(hits: DataFrame, time_range: TimeRange) -> DataFrame:
    """Add `cell`, the index of the hit's interval at the maximum bisection depth."""
    n_cells = 1 << time_range.max_halvings
    cell_index = f"(unix_seconds(seen_at) - {time_range.start}) * {n_cells} div {max(time_range.length, 1)}"
    return hits.withColumn("cell", F.expr(f"int(least({cell_index}, {n_cells - 1}))"))


def _with_final_interval(
    df: DataFrame, count_sql: str, time_range: TimeRange, limit: int
) -> DataFrame:
    """Add the `depth` and `interval_no` of each row's final interval. `df` must be materialized.

    Bisection needs no recursion. Hit counts can only decrease as a cell's enclosing intervals get shorter, so
    its depth is the number of enclosing intervals that reach the limit. Topics below the limit are never split
    and are excluded from that count.
    """
    max_depth = time_range.max_halvings
    total = F.expr(f"sum({count_sql}) AS total")
    topics_to_split = (
        df.groupBy("topic").agg(total).where(f"total >= {limit}").select("topic")
    )
    cell_counts = (
        repartition_for_compute(
            join_lookup(df, topics_to_split, ["topic"]), "topic", "cell"
        )
        .groupBy("topic", "cell")
        .agg(total)
    )
    enclosing = (
        cell_counts.selectExpr("*", f"explode(sequence(0, {max_depth})) AS level")
        .where(f"level < {max_depth}")
        .withColumn("position", F.expr(f"shiftright(cell, {max_depth} - level)"))
    )
    interval_key = ["topic", "level", "position"]
    split_intervals = (
        enclosing.groupBy(*interval_key)
        .agg(F.expr(f"sum(total) >= {limit} AS is_halved"))
        .where("is_halved")
    )
    depths = (
        join_lookup(enclosing, split_intervals, interval_key)
        .groupBy("topic", "cell")
        .agg(F.expr("int(count(*)) AS depth"))
    )
    return (
        df.join(depths, ["topic", "cell"], "left")
        .fillna({"depth": 0})
        .withColumn("interval_no", F.expr(f"shiftright(cell, {max_depth} - depth)"))
    )


def bisect_intervals(
    hits: DataFrame, time_range: TimeRange, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Return the non-empty intervals left after repeatedly bisecting those with at least `limit` hits."""

    def boundary_sql(index: str) -> str:
        return f"timestamp_seconds({time_range.start} + shiftright(({index}) * {time_range.length}L, depth))"

    cell_counts = (
        _with_cell(hits, time_range)
        .groupBy("topic", "cell")
        .agg(F.expr("count(*) AS n_articles"))
    )
    return (
        _with_final_interval(materialize(cell_counts), "n_articles", time_range, limit)
        .groupBy("topic", "depth", "interval_no")
        .agg(
            F.expr(f"{boundary_sql('interval_no')} AS interval_from"),
            F.expr(f"{boundary_sql('interval_no + 1')} AS interval_to"),
            F.expr("sum(n_articles) AS n_articles"),
        )
        .withColumn("n_kept", F.expr(f"least(n_articles, {limit})"))
    )


def harvest_by_bisection(
    hits: DataFrame, time_range: TimeRange, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Return the earliest `limit` hits in each interval from `bisect_intervals`.

    Only a single-cell interval can exceed the limit, and capping it at `limit` changes no split decision.
    Capping first leaves at most `limit` rows per join key.
    """
    capped_hits = materialize(
        _take_earliest_hits(_with_cell(hits, time_range), "cell", limit).drop("place")
    )
    return _with_final_interval(capped_hits, "1", time_range, limit).select(
        *HIT_COLUMNS, "depth", "interval_no"
    )
