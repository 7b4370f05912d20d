"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force
from tests.support import append_rows, data_dir, query_duckdb, load_rows, collect_rows
from tickertone import definitions
from tickertone.functions.times import DEFAULT_CALENDAR
from tickertone.operators.similarity import MIN_BITS_PER_BAND, choose_lsh_bands
from tickertone.plans import estimates
from tickertone.sources.schemas import ARTICLES, DAILY_RETURNS


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def titles_by_topic(folder: str) -> dict[str, list[str]]:
    titles = defaultdict(list)
    for file_name, title in collect_rows(
        load_rows(folder, ARTICLES).select(["file_name", "title"]).drop_null()
    ):
        titles[brute_force.extract_topic(file_name)].append(title)
    return titles


def test_distinct_counts(spark, folder):
    sql = f"""
        SELECT topic, coalesce(month, 'all'), count(*), count(DISTINCT title), count(DISTINCT site)
        FROM (SELECT *, strftime(seen, '%Y-%m') AS month FROM ({definitions.build_query("topic_articles")}))
        WHERE seen IS NOT NULL
        GROUP BY topic, ROLLUP (month)"""
    exact = {row[:3]: row[3:] for row in collect_rows(query_duckdb(sql, folder))}
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_distinct_titles(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05)


def test_quantiles(spark, folder):
    titles = titles_by_topic(folder)
    scorer = brute_force.load_sentiment_scorer(folder)
    rows = collect_rows(estimates.approx_sentiment_quantiles(spark, folder))
    assert {topic: n_rows for topic, n_rows, *_ in rows} == {
        topic: len(titles[topic]) for topic in titles
    }
    for topic, n, *quantiles in rows:
        scores = sorted(map(scorer, titles[topic]))
        for q, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                scores[min_rank - 1] - 1e-9 <= estimate <= scores[max_rank - 1] + 1e-9
            )


def test_frequent_sites(spark, folder):
    pairs = collect_rows(
        load_rows(folder, ARTICLES).select(["lang", "site"]).drop_null()
    )
    counts = Counter(pairs)
    totals = Counter(lang for lang, _ in pairs)
    rows = collect_rows(estimates.approx_frequent_sites(spark, folder))
    assert {row[:2] for row in rows} >= {
        pair for pair, count in counts.items() if count >= 0.005 * totals[pair[0]]
    }
    for lang, site, n_rows, estimate in rows:
        assert n_rows == totals[lang] and counts[lang, site] >= 0.004 * n_rows
        assert abs(estimate - counts[lang, site]) <= 0.001 * n_rows


def test_sampled_sentiment(spark, folder):
    titles = titles_by_topic(folder)
    scorer = brute_force.load_sentiment_scorer(folder)
    rows = collect_rows(estimates.approx_topic_sentiment(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(titles)
    for topic, n_titles, n_scored, estimate in rows:
        population = set(titles[topic])
        assert (n_titles, n_scored) == (len(population), min(len(population), 1000))
        assert estimate == pytest.approx(
            fmean(map(scorer, population)), abs=1e-9 if n_scored == n_titles else 0.05
        )


def assert_finds_correlated_pairs(spark, folder: str, bucket_size: int) -> None:
    vectors = defaultdict(lambda: np.zeros(DEFAULT_CALENDAR.n_days))
    for study, market, day, value in collect_rows(
        query_duckdb(definitions.build_query("return_days"), folder)
    ):
        vectors[study, market][(day - DEFAULT_CALENDAR.start).days] = value
    keys = sorted(key for key, vector in vectors.items() if np.ptp(vector) >= 1e-9)
    corr = np.corrcoef([vectors[key] for key in keys])
    expected = {
        (*keys[i], *keys[j]): corr[i, j]
        for i, j in zip(*np.nonzero(np.triu(abs(corr) >= 0.7, 1)))
    }

    actual = collect_rows(
        estimates.approx_correlated_markets(spark, folder, bucket_size=bucket_size)
    )
    assert (
        len({row[:4] for row in actual}) == len(actual) >= max(0.9 * len(expected), 1)
    )
    cross_study_counts = [
        sum(pair[0] != pair[2] for pair in pairs) for pairs in (actual, expected)
    ]
    assert cross_study_counts[0] >= 0.9 * cross_study_counts[1]
    assert min(choose_lsh_bands(len(keys), 0.7, bucket_size)) >= MIN_BITS_PER_BAND
    for *pair, correlation in actual:
        assert correlation == pytest.approx(expected[tuple(pair)], abs=1e-12)


@pytest.mark.parametrize(
    ("scale", "bucket_size"), [("sf0.01", 256), ("sf0.1", 256), ("sf0.1", 4)]
)
def test_correlated_markets_in_sample_data(spark, scale, bucket_size):
    assert_finds_correlated_pairs(spark, data_dir(scale), bucket_size)


def test_finds_positive_and_negative_correlations_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(8)
    days = [DEFAULT_CALENDAR.start + timedelta(offset) for offset in range(300)]
    rows = [
        ("flat", "zero", days[0], 0.0),
        ("flat", "null", days[0], None),
        ("flat", "undated", None, 1.0),
    ]
    for i in range(200):
        signal, noise = rng.normal(size=(2, len(days)))
        for study, values in (
            ("leaders", signal),
            ("followers", (-1) ** i * 0.72 * signal + 0.69 * noise),
        ):
            rows += [(study, str(i), day, value) for day, value in zip(days, values)]
    assert_finds_correlated_pairs(
        spark, append_rows(tmp_path, DAILY_RETURNS, rows), bucket_size=4
    )
