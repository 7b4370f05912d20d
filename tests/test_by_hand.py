"""Tests against hand-computed results on small synthetic inputs, independent of the SQL definitions."""

from __future__ import annotations

import math
from datetime import date, timedelta

from tests.support import append_rows, assert_same_rows
from tickertone.plans import archive, correlation
from tickertone.sources.schemas import (
    ARTICLES,
    DAILY_RETURNS,
    DAILY_SENTIMENT,
    WORD_WEIGHTS,
)

# With these weights, "up" scores 3/4, "up up" 9/10, "down" 1/4, and any other title 1/2.
WEIGHTS = [("up", math.log(3)), ("down", -math.log(3))]


def march_date(day: int) -> date:
    return date(2021, 2, 28) + timedelta(day)


def make_article(topic: str, day: int, **columns: str | None) -> dict:
    return {
        "file_name": f"gdelt_{topic}.csv",
        "seen_at": f"{march_date(day)} 12:00:00",
        **columns,
    }


def test_regression_recovers_coefficients_of_orthogonal_design(spark, tmp_path):
    # Sentiment, peer returns and noise are square waves with different periods, so they are mutually uncorrelated.
    return_rows, sentiment_rows = [], []
    for day in range(32):
        sentiment = day % 2
        peer_return = (-1) ** (day // 2)
        noise = (-1) ** (day // 4)
        sentiment_rows += [
            ("s", "gdelt", "Gold", "daily", march_date(day), sentiment),
            ("s", "reddit", "Gold", "daily", march_date(day), 0.5),
        ]
        market_returns = {
            "Gold": 1 + 4 * sentiment + 2 * peer_return + noise,
            "Oil": peer_return + 5,
            "Tin": peer_return - 5,
        }
        return_rows += [
            ("s", market, march_date(day + 1), value)
            for market, value in market_returns.items()
        ]
    append_rows(
        tmp_path,
        DAILY_SENTIMENT,
        [*sentiment_rows, ("s", "gdelt", "Oil", "daily", march_date(1), 0.5)],
    )
    assert_same_rows(
        correlation.sentiment_return_regression(
            spark, append_rows(tmp_path, DAILY_RETURNS, return_rows)
        ),
        [
            ("s", "gdelt", "Gold", 32, 1.0, 4.0, 2.0, 8 / 9),
            ("s", "reddit", "Gold", 32, None, None, None, None),
        ],
    )


def test_lead_lag_detects_one_day_sentiment_lead(spark, tmp_path):
    scores = [(1, 0.1), (2, 0.2), (2, 0.4), (3, 0.2)]
    append_rows(
        tmp_path,
        DAILY_SENTIMENT,
        [
            ("s", "gdelt", "Gold", "daily", march_date(day), score)
            for day, score in scores
        ],
    )
    append_rows(
        tmp_path,
        DAILY_RETURNS,
        [
            ("s", "Gold", march_date(day), value)
            for day, value in [(2, 1), (3, 3), (4, 2)]
        ],
    )
    assert_same_rows(
        correlation.sentiment_return_lead_lag(spark, str(tmp_path)).select(
            "lag_days", "n_days", "correlation"
        ),
        [(-1, 1, None), (0, 2, -1.0), (1, 3, 1.0), (2, 2, -1.0), (3, 1, None)],
    )


def test_site_sentiment_bias_relative_to_peers(spark, tmp_path):
    articles = [
        (1, "a", "up"),
        (1, "a", "up"),
        (1, "a", "up up"),
        (1, "b", "down"),
        (1, "c", "flat"),
    ]
    articles += [
        (2, "a", "down"),
        (2, "b", "up"),
        (3, "alone", "up"),
        (3, None, "down"),
    ]
    append_rows(
        tmp_path,
        ARTICLES,
        [
            make_article("Gold", day, site=site, title=title)
            for day, site, title in articles
        ],
    )
    assert_same_rows(
        archive.site_sentiment_bias(
            spark, append_rows(tmp_path, WORD_WEIGHTS, WEIGHTS)
        ),
        [
            ("a", 3, (0.75 + 0.9 + 0.25) / 3, (0.375 + 0.375 + 0.75) / 3),
            ("b", 2, 0.5, ((0.75 + 0.9 + 0.5) / 3 + 0.25) / 2),
            ("c", 1, 0.5, (0.75 + 0.9 + 0.25) / 3),
        ],
    )
