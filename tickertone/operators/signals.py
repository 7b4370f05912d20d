"""Correlation and regression between sentiment and returns, and agreement between feeds.

The inputs are daily means with one row per series and day: `sentiment_df` is keyed by study, feed and market,
and `returns_df` by study and market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.stats import pearson, is_non_constant
from tickertone.operators.series import RETURN_SERIES_KEYS, SENTIMENT_SERIES_KEYS
from tickertone.operators.skew import join_lookup, repartition_for_compute

MARKET_DAY_KEYS = [*RETURN_SERIES_KEYS, "obs_date"]
MAX_COLLINEARITY = 0.9999


def compute_feed_agreement(sentiment_df: DataFrame) -> DataFrame:
    """Compute the number of shared days, mean absolute difference and correlation per market and feed pair."""
    left_df, right_df = (
        sentiment_df.selectExpr(
            *MARKET_DAY_KEYS, f"feed AS feed_{side}", f"sentiment AS sentiment_{side}"
        )
        for side in "ab"
    )
    return (
        # Each market and day has only one row per feed, so this self-join has little fan-out.
        left_df.join(right_df, MARKET_DAY_KEYS)
        .filter("feed_a < feed_b")
        .groupBy(*RETURN_SERIES_KEYS, "feed_a", "feed_b")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("avg(abs(sentiment_a - sentiment_b)) AS mean_gap"),
            pearson("sentiment_a", "sentiment_b").alias("correlation"),
        )
    )


def compute_lead_lag(
    sentiment_df: DataFrame, returns_df: DataFrame, max_lag: int
) -> DataFrame:
    """Correlate sentiment with the return `lag_days` later, for every lag from `-max_lag` to `max_lag`.

    Uses a range join on blocks of days: each return is replicated to at most two blocks that overlap its lag
    range, rather than once per lag.
    """
    block_days = 2 * max_lag + 1
    block_bounds = ", ".join(
        f"floor((unix_date(obs_date) {sign} {max_lag}) / {block_days})" for sign in "-+"
    )
    return_blocks_df = returns_df.selectExpr(
        *RETURN_SERIES_KEYS,
        f"explode(sequence({block_bounds})) AS block",
        "obs_date AS return_date",
        "daily_return",
    )
    sentiment_blocks_df = sentiment_df.withColumn(
        "block", F.expr(f"floor(unix_date(obs_date) / {block_days})")
    )
    return (
        repartition_for_compute(sentiment_blocks_df, *RETURN_SERIES_KEYS, "block")
        .join(return_blocks_df, [*RETURN_SERIES_KEYS, "block"])
        .withColumn("lag_days", F.datediff("return_date", "obs_date"))
        .filter(f"abs(lag_days) <= {max_lag}")
        .groupBy(*SENTIMENT_SERIES_KEYS, "lag_days")
        .agg(
            F.expr("count(*) AS n_days"),
            pearson("sentiment", "daily_return").alias("correlation"),
        )
    )


def compute_rolling_correlation(
    sentiment_df: DataFrame, returns_df: DataFrame, days: int, min_days: int
) -> DataFrame:
    """Correlate sentiment and returns over the trailing `days` calendar days, for each day that has both."""
    window = (
        Window.partitionBy(*SENTIMENT_SERIES_KEYS)
        .orderBy("day")
        .rangeBetween(1 - days, 0)
    )
    n_days = F.count("*").over(window)
    return (
        repartition_for_compute(
            sentiment_df.join(returns_df, MARKET_DAY_KEYS), *SENTIMENT_SERIES_KEYS
        )
        .withColumn("day", F.unix_date("obs_date"))
        .select(
            *SENTIMENT_SERIES_KEYS,
            "obs_date",
            n_days.alias("n_days"),
            F.when(
                n_days >= min_days, pearson("sentiment", "daily_return", window)
            ).alias("correlation"),
        )
    )


def with_peer_return(returns_df: DataFrame) -> DataFrame:
    """Add `peer_return`, the mean return of the study's other markets that day, or null if none has one."""
    totals_df = returns_df.groupBy("study", "obs_date").agg(
        F.expr("sum(daily_return) AS total"), F.expr("count(*) AS n_markets")
    )
    return join_lookup(returns_df, totals_df, ["study", "obs_date"]).selectExpr(
        *returns_df.columns,
        "try_divide(total - daily_return, n_markets - 1) AS peer_return",
    )


def regress_on_sentiment(
    sentiment_df: DataFrame, returns_df: DataFrame, min_days: int
) -> DataFrame:
    """Fit an OLS regression of the return (y) on the previous day's sentiment (s) and the peer return (m).

    With two regressors the normal equations have a closed-form solution, so one aggregation fits all models.
    """
    lagged_sentiment_df = sentiment_df.selectExpr(
        *SENTIMENT_SERIES_KEYS, "obs_date + 1 AS obs_date", "sentiment AS s"
    )
    targets_df = with_peer_return(returns_df).selectExpr(
        *MARKET_DAY_KEYS, "daily_return AS y", "peer_return AS m"
    )
    moments_df = (
        lagged_sentiment_df.join(targets_df.filter("m IS NOT NULL"), MARKET_DAY_KEYS)
        .groupBy(*SENTIMENT_SERIES_KEYS)
        .agg(
            F.expr("count(*) AS n_days"),
            (is_non_constant("y") & is_non_constant("s") & is_non_constant("m")).alias(
                "all_vary"
            ),
            *(F.expr(f"avg({name}) AS mean_{name}") for name in "ysm"),
            *(
                F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("yy", "ss", "mm", "sy", "my", "sm")
            ),
        )
        .filter(f"n_days >= {min_days}")
    )
    is_solvable = f"all_vary AND abs(sm) <= {MAX_COLLINEARITY} * sqrt(ss * mm)"
    return (
        moments_df.withColumn(
            "determinant", F.expr(f"if({is_solvable}, ss * mm - sm * sm, NULL)")
        )
        .selectExpr(
            "*",
            "(mm * sy - sm * my) / determinant AS sentiment_slope",
            "(ss * my - sm * sy) / determinant AS peer_slope",
        )
        .selectExpr(
            *SENTIMENT_SERIES_KEYS,
            "n_days",
            "mean_y - sentiment_slope * mean_s - peer_slope * mean_m AS intercept",
            "sentiment_slope",
            "peer_slope",
            "(sentiment_slope * sy + peer_slope * my) / yy AS r2",
        )
    )
