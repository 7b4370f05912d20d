"""Normalize all news feeds to one schema, profile them, and deduplicate stories and posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.text import file_feed, file_topic, null_if_missing
from tickertone.functions.times import parse_epoch, parse_timestamp
from tickertone.sources.schemas import ARTICLES, FEED_TABLES, FORUM_POSTS, MICRO_POSTS

DATASET_KEY = ["feed", "topic"]
NEWS_COLUMNS = [*DATASET_KEY, "title", "news_date", "link"]
STORY_KEY = ["topic", "title"]


def file_status() -> Column:
    """Classify a row as 'ok', 'unsupported_feed' or 'wrong_layout' from its `feed` and `table_name`."""
    cases = " ".join(
        f"WHEN '{feed}' THEN if(table_name <=> '{table.name}', 'ok', 'wrong_layout')"
        for feed, table in FEED_TABLES.items()
    )
    return F.expr(f"CASE feed {cases} ELSE 'unsupported_feed' END")


def build_file_catalog(raw_news: DataFrame) -> DataFrame:
    """Return one row per raw file with its table, feed, topic, row count and validation status."""
    return describe_files(
        raw_news.groupBy("table_name", "file_name").agg(F.expr("count(*) AS n_rows"))
    )


def describe_files(row_counts: DataFrame) -> DataFrame:
    """Build the `build_file_catalog` output from (table_name, file_name, n_rows) rows."""
    catalog = row_counts.select(
        "table_name", "file_name", file_feed(), file_topic(), "n_rows"
    )
    return catalog.withColumn("status", file_status())


def normalize_news(raw_news: DataFrame) -> DataFrame:
    """Normalize the rows of usable files to (feed, topic, title, news_date, link), keeping duplicates.

    Article and forum post timestamps are converted to UTC dates; dates from other feeds are passed through
    unchanged. Articles and micro posts without a title are dropped.
    """
    return _to_canonical_schema(raw_news).filter("is_usable").select(*NEWS_COLUMNS)


def normalize_news_with_skipped_files(raw_news: DataFrame) -> DataFrame:
    """Like `normalize_news`, but keep each row of an unusable file with only `skipped_file` populated."""
    news_exprs = (f"if(is_usable, {name}, NULL) AS {name}" for name in NEWS_COLUMNS)
    skipped_file = "if(is_usable, NULL, struct(table_name, file_name)) AS skipped_file"
    return _to_canonical_schema(raw_news).selectExpr(*news_exprs, skipped_file)


def _to_canonical_schema(raw_news: DataFrame) -> DataFrame:
    table_name = F.col("table_name")
    # A usable row's feed matches its table, so derive it from the table to avoid parsing the file name again.
    cases = " ".join(
        f"WHEN '{table.name}' THEN '{feed}'" for feed, table in FEED_TABLES.items()
    )
    table_feed = F.expr(f"CASE table_name {cases} END")
    news_date = (
        F.when(
            table_name == ARTICLES.name,
            F.when(
                parse_timestamp("raw_date").isNotNull(), F.expr("left(raw_date, 10)")
            ),
        )
        .when(
            table_name == FORUM_POSTS.name,
            parse_epoch("raw_date").cast("date").cast("string"),
        )
        .otherwise(null_if_missing("raw_date"))
    )
    return (
        raw_news.select(
            "table_name",
            "file_name",
            table_feed.alias("feed"),
            file_topic(),
            null_if_missing("title").alias("title"),
            news_date.alias("news_date"),
            null_if_missing("link").alias("link"),
        )
        .withColumn("is_usable", (file_feed() == table_feed).eqNullSafe(True))
        .filter(
            f"title IS NOT NULL OR NOT is_usable OR table_name NOT IN ('{ARTICLES.name}', '{MICRO_POSTS.name}')"
        )
    )


def deduplicate_titles(news: DataFrame, *, count_nulls: bool = False) -> DataFrame:
    """Deduplicate titles per feed and topic, adding each title's row count and, optionally, null counts."""
    null_counts = (
        [
            "count_if(news_date IS NULL) AS null_dates",
            "count_if(link IS NULL) AS null_links",
        ]
        if count_nulls
        else []
    )
    return news.groupBy(*DATASET_KEY, "title").agg(
        *map(F.expr, ["count(*) AS n_rows", *null_counts])
    )


def profile_nulls(titles: DataFrame) -> DataFrame:
    """Count rows and nulls per feed, topic and column, for both the normalized rows and their distinct titles.

    `titles` is the output of `deduplicate_titles` with `count_nulls=True`.
    """
    dataset_counts = titles.groupBy(*DATASET_KEY).agg(
        F.expr("count(*) AS n_titles"),
        F.expr("sum(n_rows) AS n_full"),
        F.expr("sum(if(title IS NULL, n_rows, 0)) AS null_titles"),
        F.expr("sum(null_dates) AS null_dates"),
        F.expr("sum(null_links) AS null_links"),
    )
    return dataset_counts.selectExpr(
        *DATASET_KEY,
        """stack(4,
            'full', 'title', n_full, null_titles,
            'full', 'news_date', n_full, null_dates,
            'full', 'link', n_full, null_links,
            'titles', 'title', n_titles, least(null_titles, 1L)
        ) AS (output_name, column_name, n_rows, n_null)""",
    )


def parse_article_timestamps(articles: DataFrame) -> DataFrame:
    """Add `topic` and parse `seen_at` as a timestamp, dropping articles where parsing fails."""
    parsed = articles.withColumns(
        {"topic": file_topic(), "seen_at": parse_timestamp("seen_at")}
    )
    return parsed.filter("seen_at IS NOT NULL")


def get_first_seen_dates(parsed_articles: DataFrame) -> DataFrame:
    """Return one row per (topic, title), with the date it was first seen as `news_date`."""
    titled_articles = parsed_articles.filter("title IS NOT NULL")
    return titled_articles.groupBy(*STORY_KEY).agg(
        F.expr("date(min(seen_at)) AS news_date")
    )


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Return the latest version of each forum post, breaking ties by votes, title and url, all descending."""
    return (
        posts.groupBy("topic", "post_id")
        .agg(
            F.expr("max(struct(retrieved_at, votes, title, url)) AS post"),
            F.expr("min(first_retrieved_at) AS first_retrieved_at"),
        )
        .select(
            "topic",
            "post_id",
            "post.title",
            "post.url",
            "post.votes",
            "post.retrieved_at",
            "first_retrieved_at",
        )
    )


def merge_waves(spans: DataFrame, quiet: timedelta) -> DataFrame:
    """Sessionize each story by merging its (first_seen, last_seen, n_articles) spans at most `quiet` apart.

    Spans that start in the same time bucket of length `quiet` always merge. Pre-aggregating them limits the
    window to one row per bucket, however many duplicates a story has.
    """
    gap_seconds = int(quiet.total_seconds())
    aggs = [
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(n_articles) AS n_articles"),
    ]
    window = Window.partitionBy(*STORY_KEY).orderBy("slot")
    return (
        spans.groupBy(
            *STORY_KEY,
            F.expr(f"floor(unix_seconds(first_seen) / {gap_seconds}) AS slot"),
        )
        .agg(*aggs)
        .withColumn(
            "reached",
            F.max("last_seen").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "wave",
            F.expr(
                f"count_if(first_seen > reached + INTERVAL {gap_seconds} SECONDS)"
            ).over(window),
        )
        .groupBy(*STORY_KEY, "wave")
        .agg(*aggs)
        .drop("wave")
    )
