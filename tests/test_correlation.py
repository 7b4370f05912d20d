"""Tests comparing series and correlations with pandas, and the spanning forest with a reference implementation."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, read_csv_records, data_dir
from tickertone.functions.times import DEFAULT_CALENDAR
from tickertone.operators import series
from tickertone.operators.correlation import correlate_within
from tickertone.operators.forest import spanning_forest
from tickertone.operators.series import RETURN_SERIES_KEYS
from tickertone.plans import correlation
from tickertone.session import default_settings
from tickertone.sources.schemas import DAILY_RETURNS
from tickertone.sources.tables import read_table


@pytest.mark.parametrize("block_size", [1, 4])
def test_tiled_correlation_matches_single_block(spark, block_size):
    folder = data_dir("sf0.01")
    daily_df = series.compute_daily_means(
        read_table(spark, folder, DAILY_RETURNS),
        RETURN_SERIES_KEYS,
        "daily_return",
        DEFAULT_CALENDAR,
    )
    packed_df = series.pack_series(
        daily_df, RETURN_SERIES_KEYS, "daily_return", DEFAULT_CALENDAR
    )
    tiled_df = correlate_within(
        packed_df, ["study"], "market", DEFAULT_CALENDAR, block_size=block_size
    )
    assert_same_rows(tiled_df, correlation.correlate_returns(spark, folder))


def test_writes_ranked_correlations_and_reports(spark, odd_dir, tmp_path):
    ranked_df = correlation.correlate_sentiment(spark, odd_dir, str(tmp_path))
    expected = (
        ranked_df.where("study = 'one' AND feed = 'gdelt'").orderBy("place").collect()
    )
    records = read_csv_records(tmp_path / "correlations" / "study=one" / "feed=gdelt")
    assert list(records[0]) == ["A", "B", "Correlation"]
    assert [(record["A"], record["B"]) for record in records] == [
        (row.market_a, row.market_b) for row in expected
    ]
    incomplete = read_csv_records(tmp_path / "reports" / "incomplete_series")
    assert {"007", "é"} <= {
        record["market"] for record in incomplete if record["unfillable"] == "true"
    }
    assert read_csv_records(tmp_path / "reports" / "repeated_days")


def compute_expected_forest(pairs: list[tuple]) -> list[tuple]:
    components, forest_edges = {}, []
    for study, a, b, r in sorted(
        pairs, key=lambda pair: (-round(abs(pair[3]), 9), pair[1], pair[2])
    ):
        component_a, component_b = (
            components.get((study, market), {market}) for market in (a, b)
        )
        if b not in component_a:
            forest_edges.append((study, a, b, r))
            components |= {
                (study, market): component_a | component_b
                for market in component_a | component_b
            }
    return forest_edges


def test_spanning_forest_of_returns(spark):
    pairs_df = correlation.correlate_returns(spark, data_dir("sf0.1")).where(
        "correlation IS NOT NULL AND n_days >= 30"
    )
    expected = compute_expected_forest(pairs_df.drop("n_days").collect())
    assert_same_rows(
        correlation.correlation_spanning_forest(spark, data_dir("sf0.1")), expected
    )


def test_spanning_forest_of_study_split_across_partitions(spark, no_broadcasts):
    rng = random.Random(6)
    markets = sorted(["é", "😀", "\uffff", "Z", *map(str, range(50))])
    pairs = [
        ("large", a, b, rng.choice([0.5, -0.5, 0.25, 0.5 + 1e-12]))
        for a, b in combinations(markets, 2)
    ]
    pairs += [("split", "a", "b", 0.1), ("split", "c", "d", -0.9)]
    pairs_df = spark.createDataFrame(
        pairs, "study string, market_a string, market_b string, correlation double"
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert_same_rows(
            spanning_forest(pairs_df.repartition(4)), compute_expected_forest(pairs)
        )
