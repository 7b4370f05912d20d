"""Tests that physical plans retain the optimizations the jobs need at scale."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from tests.support import data_dir, get_executed_plan
from tickertone.functions.times import DEFAULT_CALENDAR
from tickertone.operators import intervals
from tickertone.operators.intervals import TimeRange
from tickertone.plans import archive, correlation, estimates, ingestion
from tickertone.sources.schemas import ARTICLES, FILTER_KEYWORDS, WORD_WEIGHTS
from tickertone.sources.tables import read_table


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_executed_plan(df), re.MULTILINE)


def test_harvest_pushes_down_filters_and_limits_before_shuffle(spark):
    time_range = TimeRange.between(DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end)
    hits_df = intervals.search_hits(
        read_table(spark, data_dir("sf0.001"), ARTICLES), "English", time_range
    )
    plan = get_executed_plan(
        intervals.harvest_by_day(hits_df, time_range, timedelta(days=1))
    )
    assert (
        "EqualTo(lang,English)" in plan
        and "GreaterThanOrEqual(seen_at,2019-03-01 00:00:00)" in plan
    )
    assert "mobile_link" not in plan
    assert "250, Partial" in plan


@pytest.mark.parametrize(
    ("job", "n_scans", "n_shuffles"),
    [
        (correlation.smooth_sentiment_series, 1, 2),
        (archive.title_label_coverage, 2, 1),
        (estimates.approx_frequent_sites, 1, 2),
        (estimates.approx_distinct_titles, 1, 2),
    ],
)
def test_jobs_avoid_joins_and_python_udfs(spark, job, n_scans, n_shuffles):
    operators = get_plan_operators(job(spark, data_dir("sf0.001")))
    assert (operators.count("Scan"), operators.count("Exchange")) == (
        n_scans,
        n_shuffles,
    )
    assert not [
        operator
        for operator in operators
        if re.search("Join|Cartesian|Python|Pandas", operator)
    ]


def test_parse_status_filter_evaluates_repair_udf_once(spark):
    status_df = ingestion.response_parse_status(spark, data_dir("sf0.001"))
    assert (
        get_plan_operators(status_df.where("status != 'clean'")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_quantiles_shuffle_only_sketches(spark):
    assert (
        get_plan_operators(
            estimates.approx_sentiment_quantiles(spark, data_dir("sf0.001"))
        ).count("Exchange")
        == 1
    )
