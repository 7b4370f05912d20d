"""Tests comparing bisection and stepped harvesting with recursive and iterative reference implementations."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from tests.support import append_rows, assert_same_rows, read_csv_records
from tickertone import cli
from tickertone.operators import intervals
from tickertone.operators.intervals import TimeRange
from tickertone.plans import harvest
from tickertone.sources.schemas import ARTICLES
from tickertone.sources.tables import read_table

START = datetime(2021, 3, 1, 5)


def write_articles(folder, timestamps) -> str:
    rows = [
        {
            "file_name": "gdelt_Gold.csv",
            "link": f"{i:04}",
            "seen_at": str(ts),
            "lang": "English",
        }
        for i, ts in enumerate(timestamps)
    ]
    return append_rows(folder, ARTICLES, rows)


@pytest.mark.parametrize("length", [0, 3599, 3600, 57_600, 100_001])
def test_bisection_matches_recursive_reference(spark, tmp_path, length):
    rng, limit = random.Random(length), 4
    offsets = [
        0,
        length,
        *[length // 2] * 6,
        *(int(rng.random() ** 3 * length) for _ in range(60)),
    ]
    folder = write_articles(
        tmp_path, [START + timedelta(seconds=offset) for offset in offsets]
    )

    def bisect_hits(hits, depth, position):
        width = Fraction(length, 2**depth)
        if len(hits) < limit or width / 2 < 1800:
            return [
                ("Gold", START + timedelta(seconds=t), f"{n:04}", None, depth, position)
                for t, n in hits[:limit]
            ]
        midpoint = width * position + width / 2
        earlier = [hit for hit in hits if hit[0] < midpoint]
        later = [hit for hit in hits if hit[0] >= midpoint]
        return bisect_hits(earlier, depth + 1, 2 * position) + bisect_hits(
            later, depth + 1, 2 * position + 1
        )

    time_range = TimeRange.between(START, START + timedelta(seconds=length))
    hits_df = intervals.search_hits(
        read_table(spark, folder, ARTICLES), "English", time_range
    )
    expected = bisect_hits(
        sorted((offset, i) for i, offset in enumerate(offsets)), 0, 0
    )
    assert_same_rows(
        intervals.harvest_by_bisection(hits_df, time_range, limit), expected
    )


@pytest.mark.parametrize("hours", [5, 12, 24, 36, 72])
def test_steps_harvest_full_days_without_duplicates(spark, tmp_path, hours):
    timestamps = [datetime(2021, 2, 27) + timedelta(hours=7 * i) for i in range(50)]
    end = datetime(2021, 3, 10, 2)
    step = timedelta(hours=hours)
    days = {(START + i * step).date() for i in range((end - START) // step + 1)}
    harvested_df = harvest.harvest_daily(
        spark, write_articles(tmp_path, timestamps), start=START, end=end, step=step
    )
    assert_same_rows(
        harvested_df.select("seen_at"),
        [(ts,) for ts in timestamps if ts.date() in days],
    )


@pytest.mark.parametrize(
    ("step", "is_taken"),
    [("B", lambda day: day.weekday() < 5), ("MS", lambda day: day.day == 1)],
)
def test_calendar_steps(spark, tmp_path, step, is_taken):
    timestamps = [START + timedelta(days=i) for i in range(40)]
    harvested_df = harvest.harvest_daily(
        spark,
        write_articles(tmp_path, timestamps),
        step=cli.duration_or_calendar_step(step),
    )
    assert_same_rows(
        harvested_df.select("seen_at"), [(ts,) for ts in timestamps if is_taken(ts)]
    )


def test_all_columns_option_exports_full_schema(spark, tmp_path):
    article = (
        "gdelt_Gold.csv",
        None,
        "mobile",
        "Gold rises",
        str(START),
        "image",
        "site",
        "English",
        "Peru",
    )
    folder = append_rows(tmp_path / "in", ARTICLES, [article, (*article[:-1], "Togo")])
    harvest.harvest_adaptive(spark, folder, str(tmp_path / "out"), all_columns=True)
    assert read_csv_records(tmp_path / "out" / "articles") == [
        dict(zip(ARTICLES.headers.values(), ("", *article[2:])))
    ]


def test_harvests_append_to_topic_partition(spark, tmp_path):
    folder = write_articles(tmp_path / "in", [START, START + timedelta(days=9)])
    output_dir = tmp_path / "out"
    harvest.harvest_adaptive(spark, folder, str(output_dir), end=date(2021, 3, 5))
    harvest.harvest_daily(spark, folder, str(output_dir), start=date(2021, 3, 5))
    records = read_csv_records(output_dir / "articles" / "feed=gdelt" / "topic=Gold")
    assert sorted(record["Date"] for record in records) == [
        "2021-03-01 05:00:00",
        "2021-03-10 05:00:00",
    ]


def test_time_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        TimeRange.between(date(2021, 3, 2), date(2021, 3, 1))
