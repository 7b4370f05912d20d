"""Tests comparing JSON repair, ingestion, pending requests, coverage and archive merges with brute-force results."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.odd_tables import make_response_body
from tests.support import (
    append_rows,
    assert_same_rows,
    read_csv_records,
    data_dir,
    load_rows,
    collect_rows,
)
from tickertone.functions.json_repair import drop_invalid_characters, parse_with_repair
from tickertone.functions.text import MISSING_TOKENS
from tickertone.operators.intervals import TimeRange
from tickertone.operators.responses import find_coverage_gaps
from tickertone.plans import ingestion
from tickertone.sources.batches import AppendTable
from tickertone.sources.schemas import ARTICLES, SEARCH_RESPONSES

SECOND = timedelta(seconds=1)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.text('{}[]",: \t\\-0.e1tn', max_size=3)),
        max_size=4,
    )
)
def test_repair_keeps_exactly_the_characters_that_extend_a_valid_json_prefix(
    insertions,
):
    # Deliberately corrupt valid JSON by inserting random characters.
    text = '{"a": [{"b": "x y", "c": -1.5e3}, true, null], "d": {}, "e": [10, false]}'
    for position, noise in insertions:
        text = text[:position] + noise + text[position:]
    text = text.replace("\\", "\\\\")
    valid_prefix = ""
    for character in text:
        if brute_force.JSON_OBJECT_PATTERN.fullmatch(
            valid_prefix + character, partial=True
        ):
            valid_prefix += character
    assert try_parse_json(drop_invalid_characters(text)) == try_parse_json(valid_prefix)


# These response bodies are synthetic, and any corruption is intentional.
@pytest.mark.parametrize(
    ("text", "status", "found"),
    [
        (r'{"t": "say \"hi\" é"}', "clean", {"t": 'say "hi" é'}),
        ('{"t": "up\\down\nagain"}', "cleaned", {"t": "up\\downagain"}),
        (
            '{"t": "Gold "really" falls", "u": "a\tb"}',
            "repaired",
            {"t": "Gold ", "u": "ab"},
        ),
        ('Error: {"t": "x"} bye', "repaired", {"t": "x"}),
        ('{"t": "cut', "rejected", None),
        ('{"t": NaN}', "rejected", None),
        ("[]", "rejected", None),
        ("", "rejected", None),
    ],
)
def test_parse_with_repair(text, status, found):
    assert parse_with_repair(text) == (status, found)


def test_parse_status(spark, folder):
    expected = [
        (row["response_id"], row["status"], row["n_articles"])
        for row in brute_force.load_responses(folder)
    ]
    assert_same_rows(ingestion.response_parse_status(spark, folder), expected)


def test_ingested_articles_and_quarantine(spark, folder, tmp_path):
    assert_same_rows(
        ingestion.ingest_articles(spark, folder, str(tmp_path)),
        brute_force.ingested_articles(folder),
    )
    rejected = [
        (row["response_id"], row["body"])
        for row in brute_force.load_responses(folder)
        if row["articles"] is None
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("response_id", "body"),
        rejected,
    )


def test_interrupted_ingestion_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def append_response(response_id: int, topic: str) -> str:
        day = datetime(2021, 3, 1)
        row = (
            response_id,
            topic,
            "gold",
            "eng",
            "iterative",
            day,
            day,
            day,
            make_response_body(2),
        )
        return append_rows(tmp_path / "in", SEARCH_RESPONSES, [row])

    original_write = AppendTable.write

    def fail_on_ledger_write(table, df, batch_id):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_write(table, df, batch_id)

    output_dir = str(tmp_path / "out")
    ingestion.ingest_articles(spark, append_response(1, "Gold"), output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_ledger_write)
        ingestion.ingest_articles(spark, append_response(2, "Oil"), output_dir)
    folder = append_response(3, "Gold")
    for _ in range(2):
        assert_same_rows(
            ingestion.ingest_articles(spark, folder, output_dir),
            brute_force.ingested_articles(folder),
        )
    assert [
        record["Date"] for record in read_csv_records(tmp_path / "out" / "articles")
    ] == ["2021-03-01 10:15:00"] * 6


def test_resume_plan(spark, folder):
    statuses, split_requests = defaultdict(list), set()
    for row in brute_force.load_responses(folder):
        search_key = row["topic"], row["keywords"], row["lang_code"], row["strategy"]
        start, end = row["range_from"], row["range_to"]
        statuses[*search_key, start, end].append(row["status"])
        if row["is_full"]:
            midpoint = (start + (end - start) / 2).replace(microsecond=0)
            split_requests |= {
                (*search_key, start, midpoint),
                (*search_key, midpoint, end),
            }
    expected = [
        (*request, "failed", len(attempts))
        for request, attempts in statuses.items()
        if set(attempts) == {"rejected"}
    ]
    expected += [
        (*request, "missing_half", 0) for request in split_requests - statuses.keys()
    ]
    assert_same_rows(ingestion.ingest_resume_plan(spark, folder), expected)


def expected_gaps(folder: str, start: datetime, end: datetime) -> list[tuple]:
    covered_ranges = defaultdict(list)
    for row in brute_force.load_responses(folder):
        ranges = covered_ranges[row["topic"], row["keywords"], row["lang_code"]]
        if (
            row["articles"] is not None
            and row["n_articles"] < 250
            and row["range_from"] <= row["range_to"]
        ):
            ranges.append((row["range_from"], row["range_to"]))
    gaps = []
    for search_key, ranges in covered_ranges.items():
        gap_starts, gap_ends = (
            sorted(
                t
                for t in candidates
                if start <= t <= end and not any(a <= t <= b for a, b in ranges)
            )
            for candidates in (
                {start, *(b + SECOND for _, b in ranges)},
                {end, *(a - SECOND for a, _ in ranges)},
            )
        )
        gaps += [
            (*search_key, a, b, (b - a) // SECOND + 1)
            for a, b in zip(gap_starts, gap_ends, strict=True)
        ]
    return gaps


def test_coverage_gaps(spark, folder):
    expected = expected_gaps(folder, datetime(2019, 3, 1), datetime(2023, 3, 1))
    assert_same_rows(ingestion.ingest_coverage_gaps(spark, folder), expected)


def test_coverage_gaps_across_block_boundaries(spark, odd_dir, no_broadcasts):
    start = datetime(2021, 2, 28)
    end = datetime(2021, 3, 1, 1, 45)
    gaps_df = find_coverage_gaps(
        ingestion.read_parsed_responses(spark, odd_dir),
        TimeRange.between(start, end),
        block_seconds=600,
    )
    assert_same_rows(gaps_df, expected_gaps(odd_dir, start, end))


def test_backfill_plans_one_request_per_day_with_gap(spark, odd_dir):
    start = datetime(2021, 2, 27)
    end = datetime(2021, 4, 12)
    queries = {
        "gold,crude oil": '("gold" OR "crude oil")',
        "L été, ,": '"L été"',
        "s&p 500": '"s&p 500"',
    }
    days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
    expected = {
        (
            *search_key,
            "recursive",
            day,
            day + timedelta(1) - SECOND,
            queries[search_key[1]],
        )
        for *search_key, gap_start, gap_end, _ in expected_gaps(odd_dir, start, end)
        for day in days
        if gap_start.date() <= day.date() <= gap_end.date()
    }
    assert_same_rows(
        ingestion.ingest_backfill_plan(spark, odd_dir, start=start, end=end), expected
    )


def test_batch_merge_is_idempotent(spark, folder, tmp_path):
    def normalize_nulls(topic, *values):
        return topic, *(
            None if value in ("", *MISSING_TOKENS) else value for value in values
        )

    origins = {
        normalize_nulls(*row[2:]): "batch"
        for row in brute_force.ingested_articles(folder)
    }
    for file_name, *values in collect_rows(load_rows(folder, ARTICLES)):
        origins[normalize_nulls(brute_force.extract_topic(file_name), *values)] = (
            "archive"
        )
    for _ in range(2):
        merged_df = ingestion.merge_article_batches(spark, folder, str(tmp_path))
        assert_same_rows(merged_df, [(*row, origin) for row, origin in origins.items()])
