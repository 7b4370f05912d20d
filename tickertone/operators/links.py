"""Degree rankings, edge tables and node tables for the directed market network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.skew import with_row_number

# The main markets of the analysis. They are always included as nodes, even without links.
MAJOR_MARKETS = (
    "Crude Oil",
    "Natural Gas",
    "Gold",
    "S&P500",
    "BSE",
    "FTSE",
    "Hang Seng",
    "Dow Jones",
)

HAS_BOTH_ENDPOINTS = "market_a IS NOT NULL AND market_b IS NOT NULL"

_UNPIVOT_ENDPOINTS_SQL = "stack(2, 'out', market_a, market_b, 'in', market_b, market_a) AS (direction, market, other)"


def create_markets_df(spark: SparkSession, markets: Sequence[str]) -> DataFrame:
    """Create a DataFrame of distinct `market` values from a short list of names."""
    names = F.lit(sorted(set(markets))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("market"))


def rank_by_degree(links: DataFrame) -> DataFrame:
    """Rank markets separately by in-degree and out-degree. Duplicate rows are all counted."""
    degrees = (
        links.selectExpr(_UNPIVOT_ENDPOINTS_SQL, "importance")
        .filter("market IS NOT NULL")
        .groupBy("direction", "market")
        .agg(
            F.expr("count(other) AS n_links"), F.expr("count(importance) AS n_weighted")
        )
    )
    return with_row_number(degrees, ["direction"], [F.desc("n_links"), "market"])


def build_edge_table(links: DataFrame) -> DataFrame:
    """Return the links that have both endpoints, with their absolute importance."""
    return links.filter(HAS_BOTH_ENDPOINTS).selectExpr(
        "market_a AS from_market",
        "market_b AS to_market",
        "abs(importance) AS importance",
    )


def build_node_table(
    links: DataFrame, major_markets: Sequence[str] = MAJOR_MARKETS
) -> DataFrame:
    """Return every edge endpoint and major market, with its neighbour count and total weight in each direction."""
    endpoints = links.filter(HAS_BOTH_ENDPOINTS).selectExpr(
        _UNPIVOT_ENDPOINTS_SQL, "abs(importance) AS weight"
    )
    return (
        endpoints.unionByName(
            create_markets_df(links.sparkSession, major_markets),
            allowMissingColumns=True,
        )
        .groupBy("market", "direction", "other")
        .agg(F.expr("coalesce(sum(weight), 0) AS weight"))
        .groupBy("market")
        .agg(
            F.expr("market AS node_id"),
            F.col("market").isin(*major_markets).alias("is_major"),
            F.expr("count_if(direction = 'out') AS n_targets"),
            F.expr("count_if(direction = 'in') AS n_origins"),
            F.expr("sum(if(direction = 'out', weight, 0)) AS out_weight"),
            F.expr("sum(if(direction = 'in', weight, 0)) AS in_weight"),
        )
    )
