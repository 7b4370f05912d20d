"""Tests that downstream jobs read upstream output files without changing or losing data."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import data_dir
from tickertone.plans import correlation, network
from tickertone.sources.schemas import DAILY_RETURNS, SEARCH_RESPONSES

STUDIES = "(SELECT DISTINCT study, market FROM daily_returns)"


def test_network_jobs_read_combined_links(spark, tmp_path):
    combined_df = correlation.combined_market_network(
        spark, data_dir("sf0.001"), str(tmp_path)
    )
    n_strong = sum(
        row.n_strong_feeds + (row.support != "news") for row in combined_df.collect()
    )
    out_degree_df = network.link_counts(spark, str(tmp_path / "links")).filter(
        "direction = 'out'"
    )
    assert sum(row.n_weighted for row in out_degree_df.collect()) == n_strong > 0
    assert network.network_export(spark, str(tmp_path / "links")).count() == n_strong
