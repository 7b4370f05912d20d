"""Jobs that parse landed search responses into articles and identify pending requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import file_topic, nullify_missing_columns
from tickertone.functions.times import DEFAULT_CALENDAR
from tickertone.operators.intervals import TimeRange
from tickertone.operators.responses import (
    build_backfill_requests,
    find_coverage_gaps,
    find_pending_requests,
    parse_responses,
    extract_articles,
)
from tickertone.session import materialize, resolve_output_dir, run_concurrently
from tickertone.sources.batches import AppendTable
from tickertone.sources.left_out import reports_left_out
from tickertone.sources.schemas import ARTICLES, SEARCH_RESPONSES
from tickertone.sources.sinks import read_partitioned, write_partitioned, write_table
from tickertone.sources.tables import read_table

QUARANTINE_SCHEMA = "response_id bigint, topic string, body string"
ARCHIVE_COLUMNS = ["topic", *ARTICLES.headers]


def read_parsed_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the search responses in `input_dir`, adding their parse status and articles."""
    return parse_responses(
        read_table(spark, input_dir, SEARCH_RESPONSES, on_all_cores=True)
    )


def to_article_export(articles: DataFrame) -> DataFrame:
    """Rename columns to the export headers and add the `feed` column, as `news_prepare` expects."""
    return articles.withColumnsRenamed(dict(ARTICLES.headers)).withColumn(
        "feed", F.lit("gdelt")
    )


@reports_left_out
def ingest_articles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append articles from new search responses to per-topic CSV files, repairing malformed JSON.

    Unrecoverable bodies go to `quarantine`. Each run is one batch, committed once its response IDs are written
    to `ledger`; an uncommitted batch is overwritten by the next run. Returns all articles ingested so far.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ledger = AppendTable(
        spark, f"{output_root}/ledger", "response_id bigint, status string"
    )
    quarantine = AppendTable(spark, f"{output_root}/quarantine", QUARANTINE_SCHEMA)
    batch_id = ledger.next_batch_id()

    responses = read_table(spark, input_dir, SEARCH_RESPONSES, on_all_cores=True)
    pending = responses.join(ledger.read(), "response_id", "left_anti")
    parsed = materialize(
        parse_responses(pending).withColumn(
            "body", F.expr("if(status = 'rejected', body, NULL)")
        )
    )
    export = to_article_export(extract_articles(parsed))
    rejected = parsed.filter("status = 'rejected'").select(
        "response_id", "topic", "body"
    )
    run_concurrently(
        spark,
        lambda: write_partitioned(
            export,
            f"{output_root}/articles/batch={batch_id}",
            ["feed", "topic"],
            keep_other_partitions=False,
        ),
        lambda: quarantine.write(rejected, batch_id),
    )
    ledger.write(parsed.select("response_id", "status"), batch_id)

    ingested = read_partitioned(
        spark, f"{output_root}/articles", export.schema, ["feed", "topic"]
    ).drop("feed")
    return ingested.withColumnsRenamed(
        {header: column for column, header in ARTICLES.headers.items()}
    )


def response_parse_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each response's JSON parse status: clean, cleaned, repaired or rejected."""
    return read_parsed_responses(spark, input_dir).select(
        "response_id", "status", "n_articles"
    )


@reports_left_out
def ingest_resume_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `open_requests`: requests that never succeeded, and unsent halves of those that hit the result limit."""
    requests = find_pending_requests(read_parsed_responses(spark, input_dir))
    return write_table(
        requests, f"{resolve_output_dir(spark, output_dir)}/open_requests"
    )


def ingest_coverage_gaps(
    spark: SparkSession,
    input_dir: str,
    *,
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
) -> DataFrame:
    """Find the time ranges for which a search has no parseable response below the result limit."""
    return find_coverage_gaps(
        read_parsed_responses(spark, input_dir), TimeRange.between(start, end)
    )


def ingest_backfill_plan(
    spark: SparkSession,
    input_dir: str,
    *,
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
) -> DataFrame:
    """List the per-day requests, with their query text, needed to backfill all coverage gaps."""
    return build_backfill_requests(
        ingest_coverage_gaps(spark, input_dir, start=start, end=end)
    )


@reports_left_out
def merge_article_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge articles from search responses into the `archive` table without creating duplicates.

    The first run seeds the table from the exported articles. Every run then appends only new rows, so overlapping
    or replayed batches are safe. `origin` records each row's original source.
    """
    schema = ", ".join(f"{column} string" for column in (*ARCHIVE_COLUMNS, "origin"))
    archive = AppendTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/archive", schema
    )

    def normalize_articles(articles: DataFrame) -> DataFrame:
        return articles.select(*ARCHIVE_COLUMNS).withColumns(
            nullify_missing_columns(*ARTICLES.headers)
        )

    if not archive.batch_ids():
        exported = read_table(spark, input_dir, ARTICLES).withColumn(
            "topic", file_topic()
        )
        archive.write(
            normalize_articles(exported)
            .distinct()
            .withColumn("origin", F.lit("archive")),
            0,
        )
    batch = normalize_articles(
        extract_articles(read_parsed_responses(spark, input_dir))
    )
    new_articles = batch.subtract(archive.read().drop("origin"))
    archive.write(
        new_articles.withColumn("origin", F.lit("batch")), archive.next_batch_id()
    )
    return archive.read()
