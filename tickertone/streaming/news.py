"""Streaming jobs for search responses, articles and posts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import null_if_missing
from tickertone.functions.times import parse_epoch
from tickertone.operators import keywords
from tickertone.operators.intervals import REQUEST_LIMIT, MIN_INTERVAL_SECONDS
from tickertone.operators.news import (
    STORY_KEY,
    normalize_news,
    parse_article_timestamps,
    merge_waves,
)
from tickertone.operators.responses import parse_responses, explode_responses
from tickertone.operators.sentiment import Classifier
from tickertone.operators.skew import (
    repartition_for_compute,
    replicate_for_salts,
    with_fixed_salt,
)
from tickertone.plans.ingestion import QUARANTINE_SCHEMA
from tickertone.plans.sentiment import load_classifier
from tickertone.plans.sentiment_store import SentimentStore
from tickertone.session import materialize, resolve_output_dir
from tickertone.sources.batches import AppendTable, UpsertTable
from tickertone.sources.schemas import (
    ARTICLES,
    FORUM_POSTS,
    MICRO_POSTS,
    SEARCH_RESPONSES,
)
from tickertone.sources.tables import to_raw_news, read_keywords
from tickertone.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream_for_join,
    deduplicate_stream,
    read_stream,
    run_stream,
)


def stream_ingest_articles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append articles from incoming responses to `articles`, deduplicating across overlapping requests.

    Malformed response bodies that cannot be repaired are written to `quarantine`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    articles_table = AppendTable(
        spark,
        f"{output_root}/articles",
        "topic string, link string, title string, seen_at timestamp",
    )
    quarantine_table = AppendTable(
        spark, f"{output_root}/quarantine", QUARANTINE_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quarantine_table.write(
            batch_df.filter("response_id IS NOT NULL").select(
                "response_id", "topic", "body"
            ),
            batch_id,
        )
        articles_table.write(
            batch_df.filter("response_id IS NULL").drop("response_id", "body"), batch_id
        )

    exploded_df = explode_responses(
        parse_responses(read_stream(spark, input_dir, SEARCH_RESPONSES, pace))
    ).selectExpr(
        "topic",
        "link",
        "title",
        "seen_at",
        "if(is_rejected, response_id, NULL) AS response_id",
        "body",
    )
    run_stream(deduplicate_stream(exploded_df), write_batch, output_root, pace)
    return articles_table.read()


def stream_news_filter(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keyword_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Normalize, keyword-filter and deduplicate incoming micro posts, then append them to `prepared`."""
    output_root = resolve_output_dir(spark, output_dir)
    prepared_table = AppendTable(
        spark,
        f"{output_root}/prepared",
        "topic string, title string, news_date string, link string",
    )
    posts = normalize_news(
        to_raw_news(read_stream(spark, input_dir, MICRO_POSTS, pace), MICRO_POSTS)
    )
    matching_posts = keywords.matching_rows(
        posts.drop("feed"), read_keywords(spark, input_dir, keyword_dir)
    )
    run_stream(
        deduplicate_stream(matching_posts), prepared_table.write, output_root, pace
    )
    return prepared_table.read()


def stream_daily_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    classifier: Classifier | str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each topic's sentiment in `daily`. A late-arriving article can move its title to an earlier day."""
    output_root = resolve_output_dir(spark, output_dir)
    store = SentimentStore(
        spark, output_root, load_classifier(spark, classifier or input_dir)
    )
    sightings = parse_article_timestamps(
        read_stream(spark, input_dir, ARTICLES, pace)
    ).select(*STORY_KEY, "seen_at")
    run_stream(sightings, store.apply, output_root, pace)
    return store.daily.read()


def stream_interval_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert article counts per topic and 30-minute window into `counts`, flagging those that reach the request limit."""
    output_root = resolve_output_dir(spark, output_dir)
    schema = (
        "topic string, interval_from timestamp, n_articles bigint, saturated boolean"
    )
    counts_table = UpsertTable(
        spark, f"{output_root}/counts", schema, ["topic", "interval_from"]
    )
    counts = (
        parse_article_timestamps(read_stream(spark, input_dir, ARTICLES, pace))
        .groupBy("topic", F.window("seen_at", f"{MIN_INTERVAL_SECONDS} seconds"))
        .count()
        .selectExpr(
            "topic",
            "window.start AS interval_from",
            "count AS n_articles",
            f"count >= {REQUEST_LIMIT} AS saturated",
        )
    )
    run_stream(counts, counts_table.write, output_root, pace)
    return counts_table.read()


def stream_story_waves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    quiet: timedelta = timedelta(hours=6),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize the occurrences of each title into `waves`, using `quiet` as the inactivity gap.

    A late-arriving article can bridge two waves. Spark's session windows would either drop it or rewrite
    every wave in each micro-batch, so this job merges waves only for the stories in the current batch.
    """
    output_root = resolve_output_dir(spark, output_dir)
    schema = "topic string, title string, first_seen timestamp, last_seen timestamp, n_articles bigint"
    waves_table = UpsertTable(
        spark,
        f"{output_root}/waves",
        schema,
        [*STORY_KEY, "first_seen"],
        found_by=STORY_KEY,
    )
    single_article_waves = (
        parse_article_timestamps(read_stream(spark, input_dir, ARTICLES, pace))
        .filter(null_if_missing("title").isNotNull())
        .selectExpr(
            *STORY_KEY,
            "seen_at AS first_seen",
            "seen_at AS last_seen",
            "1L AS n_articles",
        )
    )
    merge_fn = partial(merge_waves, quiet=quiet)
    run_stream(
        single_article_waves,
        lambda batch_df, batch_id: waves_table.merge(
            batch_df, merge_fn, batch_id, scope=STORY_KEY
        ),
        output_root,
        pace,
    )
    return waves_table.read()


def stream_shared_articles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within: timedelta = timedelta(days=1),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Find forum posts that link to an article shortly after it was seen, and append them to `shares`.

    Either side of the join may arrive first, so both are persisted in the `sightings` and `posts` tables. Each
    micro-batch's new rows are joined with each other and with previously stored rows for the same links.
    """
    output_root = resolve_output_dir(spark, output_dir)
    schema = "post_id bigint, link string, seen_at timestamp, created_at timestamp, delay_seconds bigint"
    shares_table = AppendTable(spark, f"{output_root}/shares", schema)
    sighting_columns = ["link", "seen_at"]
    post_columns = ["post_id", "link", "created_at"]
    sightings_table = UpsertTable(
        spark,
        f"{output_root}/sightings",
        "link string, seen_at timestamp",
        sighting_columns,
        ["link"],
    )
    posts_table = UpsertTable(
        spark,
        f"{output_root}/posts",
        "post_id bigint, link string, created_at timestamp",
        post_columns,
        ["link"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_sightings = batch_df.filter("seen_at IS NOT NULL").select(*sighting_columns)
        new_posts = batch_df.filter("seen_at IS NULL").select(*post_columns)
        existing_sightings = sightings_table.read(
            batch_id, matching=new_posts.select("link").distinct()
        )
        existing_posts = posts_table.read(
            batch_id, matching=new_sightings.select("link").distinct()
        )
        matches = _join_posts_to_sightings(existing_sightings, new_posts, within)
        shares_table.write(
            matches.union(
                _join_posts_to_sightings(
                    new_sightings, existing_posts.unionByName(new_posts), within
                )
            ),
            batch_id,
        )
        sightings_table.write(new_sightings, batch_id)
        posts_table.write(new_posts, batch_id)

    articles = parse_article_timestamps(
        read_stream(spark, input_dir, ARTICLES, pace)
    ).select(null_if_missing("link").alias("link"), "seen_at")
    forum_posts = read_stream(spark, input_dir, FORUM_POSTS, pace).select(
        "post_id",
        null_if_missing("url").alias("link"),
        parse_epoch("created_utc").alias("created_at"),
    )
    combined_df = deduplicate_stream_for_join(
        articles.dropna().unionByName(forum_posts.dropna(), allowMissingColumns=True)
    )
    run_stream(combined_df, write_batch, output_root, pace, mode="append")
    return shares_table.read()


def _join_posts_to_sightings(
    sightings: DataFrame, posts: DataFrame, within: timedelta
) -> DataFrame:
    """Range-join each post to the sightings of its link that precede it by at most `within`.

    The join key combines the link with a time bucket, so a recurring link is compared only with posts close in
    time to each sighting. Salting spreads the posts of a hot key across tasks, and sightings are replicated for
    each salt. A semi join drops sightings with no nearby post before replication.
    """
    bucket_seconds = int(within.total_seconds())
    join_keys = ["link", "slot"]

    def build_bucket_expr(timestamp_column: str) -> str:
        return f"floor(unix_seconds({timestamp_column}) / {bucket_seconds})"

    posts = posts.selectExpr(
        "*",
        f"explode(array({build_bucket_expr('created_at')} - 1, {build_bucket_expr('created_at')})) AS slot",
    )
    sightings = sightings.selectExpr("*", f"{build_bucket_expr('seen_at')} AS slot")
    candidate_sightings = sightings.join(
        posts.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    salted_posts = repartition_for_compute(
        with_fixed_salt(posts, "post_id"), *join_keys, "salt"
    )
    delay_expr = "unix_seconds(created_at) - unix_seconds(seen_at) AS delay_seconds"
    joined_df = replicate_for_salts(candidate_sightings).join(
        salted_posts.hint("merge"), [*join_keys, "salt"]
    )
    matches = joined_df.selectExpr(
        "post_id", "link", "seen_at", "created_at", delay_expr
    )
    return matches.filter(f"delay_seconds BETWEEN 0 AND {bucket_seconds}")
