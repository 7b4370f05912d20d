"""Pairwise Pearson correlation of the series in a group, and the network formed by strong correlations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.matrices import pearson_matrix, to_filled_matrix, to_matrix
from tickertone.functions.stats import correlation_strength
from tickertone.functions.times import Calendar
from tickertone.operators.skew import (
    TILE_KEYS,
    assign_tiles,
    repartition_for_compute,
    with_row_number,
)
from tickertone.session import materialize

# Two blocks of four years of daily values take 12 MB and produce 262,144 pair rows.
BLOCK_SIZE = 512
STRONG_LINK_THRESHOLD = 0.5


def correlate_within(
    packed: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    calendar: Calendar,
    *,
    fill_gaps: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Correlate each pair of packed series in a group over the days on which both have a value.

    The result has the group columns, `{id_col}_a` < `{id_col}_b`, `n_days` and `correlation`, which is null
    if either series is constant. Pairs are never exploded to one row per day: large groups are split into
    tiles, and each tile is computed with a few matrix products in one task.

    With `fill_gaps`, each series is first backward-filled and then forward-filled over the whole calendar.
    """
    unpack = to_filled_matrix if fill_gaps else to_matrix

    def correlate_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        *group_key, block_a, block_b = key
        left, right = (
            tile[tile["block"] == block].sort_values(id_col)
            for block in (block_a, block_b)
        )
        matrices = (
            unpack(side["days"], side["values"], calendar.n_days)
            for side in (left, right)
        )
        n_days, r = pearson_matrix(*matrices)
        i, j = (
            np.triu_indices(len(left), 1)
            if block_a == block_b
            else np.indices(r.shape).reshape(2, -1)
        )
        pair_ids = {
            "one": left[id_col].to_numpy()[i],
            "other": right[id_col].to_numpy()[j],
        }
        return pd.DataFrame(
            {
                **dict(zip(group_cols, group_key)),
                **pair_ids,
                "n_days": n_days[i, j],
                "r": r[i, j],
            }
        )

    schema = f"{packed.select(*group_cols).schema.toDDL()}, one string, other string, n_days bigint, r double"
    return (
        repartition_for_compute(
            assign_tiles(materialize(packed), group_cols, id_col, block_size),
            *group_cols,
            *TILE_KEYS,
        )
        .groupBy(*group_cols, *TILE_KEYS)
        .applyInPandas(correlate_tile, schema)
        .selectExpr(
            *group_cols,
            f"least(one, other) AS {id_col}_a",
            f"greatest(one, other) AS {id_col}_b",
            "n_days",
            "r AS correlation",
        )
    )


def rank_by_strength(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `place`, each pair's rank within its group by descending absolute correlation, nulls last."""
    order_by = [F.desc_nulls_last("strength"), "market_a", "market_b"]
    return with_row_number(
        pairs.withColumn("strength", correlation_strength()), group_cols, order_by
    ).drop("strength")


def filter_strong_links(
    pairs: DataFrame, threshold: float = STRONG_LINK_THRESHOLD
) -> DataFrame:
    """Return the pairs whose absolute correlation is at least `threshold`."""
    return pairs.where(correlation_strength() >= threshold)


def summarize_links(
    pairs: DataFrame,
    group_cols: Sequence[str],
    threshold: float = STRONG_LINK_THRESHOLD,
) -> DataFrame:
    """Return each market's strong link counts (total and negative) and its most strongly correlated partner."""
    endpoints = (
        pairs.where("correlation IS NOT NULL")
        .withColumn("strength", correlation_strength())
        .selectExpr(
            "*", "stack(2, market_a, market_b, market_b, market_a) AS (market, partner)"
        )
    )
    return (
        endpoints.groupBy(*group_cols, "market")
        .agg(
            F.expr(f"count_if(strength >= {threshold}) AS n_links"),
            F.expr(
                f"count_if(strength >= {threshold} AND correlation < 0) AS n_negative"
            ),
            F.expr("min(struct(-strength, partner, correlation)) AS closest"),
        )
        .select(
            *group_cols,
            "market",
            "n_links",
            "n_negative",
            "closest.partner",
            "closest.correlation",
        )
    )


def link_support(
    pairs: DataFrame, threshold: float = STRONG_LINK_THRESHOLD
) -> DataFrame:
    """Summarize each pair with any strong correlation. Rows with a `feed` correlate sentiment, the rest returns."""
    is_news = F.col("feed").isNotNull()
    is_strong = correlation_strength() >= threshold
    support_sql = "CASE WHEN NOT by_prices THEN 'news' WHEN n_strong_feeds = 0 THEN 'prices' ELSE 'both' END"
    return (
        pairs.groupBy("study", "market_a", "market_b")
        .agg(
            F.count_if(is_news).alias("n_feeds"),
            F.count_if(is_news & is_strong).alias("n_strong_feeds"),
            F.avg(F.when(is_news, F.col("correlation"))).alias("sentiment_correlation"),
            F.max(F.when(~is_news, F.col("correlation"))).alias("return_correlation"),
            F.bool_or(~is_news & is_strong).alias("by_prices"),
        )
        .where("n_strong_feeds > 0 OR by_prices")
        .withColumn("support", F.expr(support_sql))
        .drop("by_prices")
    )
