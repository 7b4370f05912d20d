"""Shortest-path hop counts from a small set of origins to every reachable market."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.links import create_markets_df
from tickertone.operators.skew import SaltedRows
from tickertone.session import (
    fixed_partitioning,
    materialize,
    materialize_and_measure,
    materialize_as_table,
)

STEPS_PER_PASS = 4
# A search still running in these passes is traversing long chains, so each pass adds shortcut edges twice as long.
SHORTCUT_PASSES = range(6, 30)


def compute_hop_distances(links: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Compute (origin, market, hops) by breadth-first search from all origins at once, until no distance improves.

    Only the frontier is joined to the edges, with hub keys salted. A shortcut edge represents a real walk of its
    `length`, so shortcuts do not affect the result, but let a long chain finish in logarithmically many passes.
    """
    edges = links.filter("market_a != market_b").selectExpr(
        "market_a AS market", "market_b AS target"
    )
    with fixed_partitioning(links.sparkSession):
        return _breadth_first_search(
            materialize(edges.distinct().repartition("market")).selectExpr(
                "*", "1L AS length"
            ),
            origins,
        )


def _breadth_first_search(edges: DataFrame, origins: Sequence[str]) -> DataFrame:
    shortcuts = edges.selectExpr("*", "target AS second", "market AS last_but_one")
    salted_edges = SaltedRows(edges, ["market"])
    distances = create_markets_df(edges.sparkSession, origins).selectExpr(
        "market AS origin", "market", "0L AS hops", "true AS is_frontier"
    )
    for iteration in count(1):
        distances, metrics = materialize_and_measure(
            _expand_frontier(distances, salted_edges),
            n_frontier="count_if(is_frontier)",
        )
        if metrics["n_frontier"] == 0:
            return distances.selectExpr("origin", "market", "int(hops) AS hops")
        if iteration in SHORTCUT_PASSES:
            shortcuts = materialize_as_table(_double_paths(shortcuts))
            edges = edges.union(shortcuts.select(*edges.columns))
            salted_edges = SaltedRows(edges, ["market"])


def _expand_frontier(distances: DataFrame, salted_edges: SaltedRows) -> DataFrame:
    """Advance `STEPS_PER_PASS` steps. The new frontier is the markets whose distance improved in the last step."""
    frontier = distances.filter("is_frontier").drop("is_frontier")
    layers = [distances.withColumn("is_frontier", F.lit(False))]
    for step in range(1, STEPS_PER_PASS + 1):
        candidates = salted_edges.join(frontier, hint="shuffle_hash").groupBy(
            "origin", F.expr("target AS market")
        )
        frontier = candidates.agg(F.expr("min(hops + length) AS hops"))
        layers.append(frontier.withColumn("is_frontier", F.lit(step == STEPS_PER_PASS)))
    return (
        reduce(DataFrame.union, layers)
        .groupBy("origin", "market")
        .agg(
            F.expr("min(hops) AS hops"),
            F.expr("NOT min(hops) <=> min(if(is_frontier, NULL, hops)) AS is_frontier"),
        )
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Concatenate pairs of paths without backtracking, using only markets with at most two outgoing paths."""
    chain_nodes = paths.groupBy("market").count().filter("count <= 2")
    paths = SaltedRows(paths, ["market"]).join(chain_nodes.drop("count"))
    next_paths = paths.select(
        "market", "target", "length", "second", "last_but_one"
    ).toDF("target", "end", "rest", "turn", "before_end")
    return (
        paths.join(next_paths, "target")
        .filter("turn != last_but_one")
        .selectExpr(
            "market",
            "end AS target",
            "length + rest AS length",
            "second",
            "before_end AS last_but_one",
        )
    )
