"""Tests that reruns overwrite exactly the partitions in their input, even with empty results. All rows are synthetic."""

from __future__ import annotations

from datetime import date

from tests.support import append_rows, read_csv_records
from tickertone.plans import correlation
from tickertone.sources.schemas import DAILY_SENTIMENT, MICRO_POSTS, WORD_WEIGHTS


def count_rows_by_partition(folder) -> dict[str, int]:
    return {
        path.parent.name.split("=")[1]: len(read_csv_records(path.parent))
        for path in folder.rglob("*.csv")
    }


def test_rerun_clears_stale_pairs_when_feed_shrinks_to_one_series(spark, tmp_path):
    runs = {
        "first": {"gdelt": "ab", "reddit": "ab", "twitter": "ab"},
        "second": {"gdelt": "a", "reddit": "abc"},
    }
    for name, feeds in runs.items():
        rows = [
            ("s", feed, market, "daily", date(2021, 3, 1), 0.5)
            for feed in feeds
            for market in feeds[feed]
        ]
        correlation.correlate_sentiment(
            spark,
            append_rows(tmp_path / name, DAILY_SENTIMENT, rows),
            str(tmp_path / "out"),
        )
    assert count_rows_by_partition(tmp_path / "out" / "correlations") == {
        "gdelt": 0,
        "reddit": 3,
        "twitter": 1,
    }
