"""Streams and upserts match the batch result regardless of row order, batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import append_rows, assert_same_rows, query_duckdb, load_rows
from tickertone import definitions
from tickertone.sources import schemas
from tickertone.sources.batches import AppendTable
from tickertone.sources.schemas import ARTICLES, FORUM_POSTS, PRICE_QUOTES
from tickertone.streaming import markets, news
from tickertone.streaming.runner import Pace

STREAMED_TABLES = {
    news.stream_ingest_articles: [schemas.SEARCH_RESPONSES],
    news.stream_news_filter: [schemas.MICRO_POSTS],
    news.stream_daily_sentiment: [ARTICLES],
    news.stream_interval_counts: [ARTICLES],
    news.stream_story_waves: [ARTICLES],
    news.stream_shared_articles: [ARTICLES, FORUM_POSTS],
    markets.stream_latest_prices: [PRICE_QUOTES],
    markets.stream_return_averages: [schemas.DAILY_RETURNS],
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_input_batch(
    source_dir: str, input_dir, tables, batch_index: int, n_batches: int = 3
) -> str:
    for table in tables:
        rows = load_rows(source_dir, table)
        shuffled_indices = random.Random(table.name).sample(range(len(rows)), len(rows))
        append_rows(
            input_dir, table, rows.take(shuffled_indices[batch_index::n_batches])
        )
    return str(input_dir)


def expected_batch_result(job, input_dir: str):
    if job is news.stream_ingest_articles:
        articles = brute_force.ingested_articles(input_dir)
        return {
            (row[2], row[3], row[5], brute_force.parse_time_strict(row[6]))
            for row in articles
        }
    return query_duckdb(definitions.build_query(job.__name__), input_dir)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_after_late_rows_and_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for table in (schemas.FILTER_KEYWORDS, schemas.WORD_WEIGHTS):
        append_rows(input_dir, table, load_rows(odd_dir, table))
    original_write = AppendTable.write

    def write_and_crash(table, df, batch_id):
        original_write(table, df, batch_id)
        raise InterruptedError

    job(
        spark,
        write_input_batch(odd_dir, input_dir, STREAMED_TABLES[job], 0),
        output_dir,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", write_and_crash)
        job(
            spark,
            write_input_batch(odd_dir, input_dir, STREAMED_TABLES[job], 1),
            output_dir,
        )
    result_df = job(
        spark,
        write_input_batch(odd_dir, input_dir, STREAMED_TABLES[job], 2),
        output_dir,
        pace=ONE_FILE_PER_BATCH,
    )
    assert_same_rows(result_df, expected_batch_result(job, odd_dir))
    assert_same_rows(
        job(spark, str(input_dir), output_dir), expected_batch_result(job, odd_dir)
    )


def make_article(seen_at: str) -> dict:
    return {"file_name": "gdelt_Gold.csv", "title": "Gold rises", "seen_at": seen_at}


def test_late_article_merges_two_story_waves(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    append_rows(
        input_dir,
        ARTICLES,
        [make_article("2021-03-01 01:00:00"), make_article("2021-03-01 13:00:00")],
    )
    assert news.stream_story_waves(spark, str(input_dir), output_dir).count() == 2
    waves_df = news.stream_story_waves(
        spark,
        append_rows(input_dir, ARTICLES, [make_article("2021-03-01 07:00:00")]),
        output_dir,
    )
    assert_same_rows(
        waves_df,
        [("Gold", "Gold rises", datetime(2021, 3, 1, 1), datetime(2021, 3, 1, 13), 3)],
    )


def test_late_article_moves_title_to_earlier_day_and_drops_empty_day(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    append_rows(input_dir, schemas.WORD_WEIGHTS, [])
    for day in (5, 2, 9):
        append_rows(input_dir, ARTICLES, [make_article(f"2021-03-0{day} 08:00:00")])
        daily_df = news.stream_daily_sentiment(spark, str(input_dir), output_dir)
    assert_same_rows(daily_df, [("Gold", date(2021, 3, 2), 1, 0.5)])


def test_skewed_link_join_is_split_across_tasks(spark, tmp_path):
    append_rows(
        tmp_path / "in",
        ARTICLES,
        [make_article("2021-03-01 00:00:00") | {"link": "viral"}],
    )
    posts = [
        {"post_id": i, "url": "viral", "created_utc": 1614556800 + i}
        for i in range(200)
    ]
    shares_df = news.stream_shared_articles(
        spark, append_rows(tmp_path / "in", FORUM_POSTS, posts), str(tmp_path / "out")
    )
    assert_same_rows(
        shares_df.select("post_id", "delay_seconds"), [(i, i) for i in range(200)]
    )
    assert (
        max(
            row["count"]
            for row in shares_df.groupBy(F.input_file_name()).count().collect()
        )
        < 150
    )


def test_sightings_are_deduplicated_and_joined_to_later_posts(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_rows(
        input_dir,
        ARTICLES,
        [
            make_article("2021-03-01 00:00:00") | {"link": f"l{i % 50}"}
            for i in range(100)
        ],
    )
    assert news.stream_shared_articles(
        spark, append_rows(input_dir, FORUM_POSTS, []), str(output_dir)
    ).isEmpty()
    operators_df = spark.read.format("state-metadata").load(
        str(output_dir / "checkpoint")
    )
    assert_same_rows(operators_df.select("operatorName"), [("dedupe",)])
    assert spark.read.parquet(str(output_dir / "sightings")).count() == 50

    delays = (-1, 0, 86_400, 86_401)
    append_rows(
        input_dir,
        FORUM_POSTS,
        [
            {"post_id": 1, "url": "l7", "created_utc": 1614556800 + delay}
            for delay in delays
        ],
    )
    shares_df = news.stream_shared_articles(spark, str(input_dir), str(output_dir))
    assert_same_rows(
        shares_df.select("link", "delay_seconds"), [("l7", 0), ("l7", 86_400)]
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    news.stream_interval_counts(
        spark,
        append_rows(input_dir, ARTICLES, [make_article("2021-03-01 01:00:00")]),
        output_dir,
    )
    append_rows(input_dir, ARTICLES, [make_article("2021-03-01 01:29:59")])
    os.utime(input_dir / "articles.parquet" / "part-1.parquet", (0, 0))
    assert (
        news.stream_interval_counts(spark, str(input_dir), output_dir)
        .first()
        .n_articles
        == 2
    )


def test_polling_stream_processes_files_added_while_running(spark, tmp_path):
    input_dir = append_rows(
        tmp_path / "in", ARTICLES, [make_article("2021-03-01 01:00:00")]
    )
    output_dir = tmp_path / "out"

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (output_dir / "counts" / f"batch={batch_id}" / "_SUCCESS").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            news.stream_interval_counts,
            spark,
            input_dir,
            str(output_dir),
            pace=Pace(poll_seconds=1),
        )
        try:
            wait_for_batch(0)
            articles_dir = tmp_path / "in" / "articles.parquet"
            (articles_dir / "copy.parquet").hardlink_to(articles_dir / "part-0.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().first().n_articles == 2


def test_stateful_stream_writes_one_file_per_partition(spark, tmp_path):
    returns = [
        ("s", f"m{market}", date(2021, 3, day), 0.5)
        for market in range(40)
        for day in range(1, 21)
    ]
    input_dir = append_rows(tmp_path / "in", schemas.DAILY_RETURNS, returns)
    averages_df = markets.stream_return_averages(
        spark, input_dir, str(tmp_path / "out")
    )
    assert_same_rows(averages_df.select("n_days", "sma_20"), [(20, 0.5)] * 40)
    partition_dirs = (tmp_path / "out" / "days" / "batch=0").glob("part=*")
    assert {
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    } == {1}
