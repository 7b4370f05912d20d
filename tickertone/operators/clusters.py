"""Connected components and community detection on the market network, both by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.links import HAS_BOTH_ENDPOINTS
from tickertone.operators.skew import Lookup, SaltedRows, join_lookup
from tickertone.session import (
    materialize,
    materialize_and_measure,
    materialize_as_table,
)

LABEL_PROPAGATION_ITERATIONS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Return (market, component, n_markets), labelling each component with its minimum market name.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): every node merges into the member of its
    neighbourhood with the smallest hash. Each iteration shrinks the graph by a constant factor, so even a long
    chain takes only a logarithmic number of iterations.
    """
    edges = materialize(_build_adjacency(links))
    labels = edges.filter("market = neighbour").toDF("market", "label")
    for iteration in count():
        # Use each seed twice: the first iteration finds the min-hash node around a hub, the second merges into it.
        seed = iteration // 2
        market_key, neighbour_key = (
            f"struct(xxhash64({col}, {seed}) AS draw, {col} AS name)"
            for col in edges.columns
        )
        label_map = Lookup.of(
            edges.groupBy("market").agg(
                F.expr(f"min(least({market_key}, {neighbour_key})).name AS label")
            )
        )
        labels = _apply_contraction(labels, label_map)
        contracted = (
            _relabel_endpoints(edges, label_map)
            .filter("market != neighbour")
            .distinct()
        )
        edges, metrics = materialize_and_measure(
            contracted, materialize_as_table, n_edges="count(*)"
        )
        if metrics["n_edges"] == 0:
            break
    return _label_by_min_member(labels, "component")


def detect_communities(links: DataFrame) -> DataFrame:
    """Return (market, community, n_markets), labelling each community with its minimum market name.

    A few iterations of label propagation find dense cores. Adjacent communities then merge while that increases
    modularity. Once no merge does, merging all communities of a component would not either, so the result's
    modularity is at least that of the components. Ties are broken by hash, so the output is deterministic.
    """
    edges, metrics = materialize_and_measure(
        _build_adjacency(links), n_ends="count_if(market != neighbour)"
    )
    label_map = Lookup.of(_propagate_labels(edges))
    labels = label_map.table
    graph = edges.filter("market != neighbour").selectExpr("*", "1L AS weight")
    while True:
        contracted = _relabel_endpoints(graph, label_map).groupBy("market", "neighbour")
        graph = materialize_as_table(contracted.agg(F.expr("sum(weight) AS weight")))
        label_map = Lookup.of(_find_best_merges(graph, metrics["n_ends"]))
        if label_map.n_rows == 0:
            return _label_by_min_member(labels, "community")
        labels = _apply_contraction(labels, label_map)


def _build_adjacency(links: DataFrame) -> DataFrame:
    """Return distinct (market, neighbour) edges in both directions, plus a self-loop for every market."""
    endpoints = (
        "market_a, market_b, market_b, market_a, market_a, market_a, market_b, market_b"
    )
    return (
        links.filter(HAS_BOTH_ENDPOINTS)
        .selectExpr(f"stack(4, {endpoints}) AS (market, neighbour)")
        .distinct()
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each market its neighbourhood's most frequent label. Hub labels lose ties so they do not dominate."""
    log_uniform = "ln((pmod(xxhash64(market), 1000003) + 1) / 1000004)"
    labels = edges.groupBy("market").agg(
        F.expr("market AS label"), F.expr(f"count(*) * {log_uniform} AS priority")
    )
    salted_edges = SaltedRows(edges, ["market"])
    for _ in range(LABEL_PROPAGATION_ITERATIONS):
        labels = (
            salted_edges.join(labels, hint="shuffle_hash")
            .groupBy("neighbour", "label", "priority")
            .count()
            .groupBy("neighbour")
            .agg(F.expr("max(struct(count, priority, label)) AS winner"))
            .selectExpr("neighbour AS market", "winner.label", "winner.priority")
        )
    return labels.drop("priority")


def _find_best_merges(graph: DataFrame, total_degree: int) -> DataFrame:
    """Map each community to the neighbour with the best modularity gain, if it is larger and not itself merging."""
    volumes = Lookup.of(graph.groupBy("market").agg(F.expr("sum(weight) AS volume")))
    with_volumes = volumes.named("neighbour", "other_volume").join_to(
        volumes.join_to(graph, ["market"]), ["neighbour"]
    )
    pair_key = "least(market, neighbour), greatest(market, neighbour)"
    candidates = (
        with_volumes.selectExpr(
            "*", f"weight - double(volume) * other_volume / {total_degree} AS gain"
        )
        .filter("market != neighbour AND gain > 0")
        .groupBy("market", "volume")
        .agg(
            F.expr(
                f"max(struct(gain, xxhash64({pair_key}), neighbour, other_volume)) AS best"
            )
        )
        .filter(
            "best.other_volume > volume OR (best.other_volume = volume AND best.neighbour > market)"
        )
        .selectExpr("market", "best.neighbour AS label")
    )
    return candidates.join(
        candidates.selectExpr("market AS label"), "label", "left_anti"
    ).select("market", "label")


def _relabel(df: DataFrame, column: str, label_map: Lookup) -> DataFrame:
    joined = label_map.named(column, "new_name").join_to(df, [column], "left")
    return joined.selectExpr(
        *(
            f"coalesce(new_name, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def _relabel_endpoints(edges: DataFrame, label_map: Lookup) -> DataFrame:
    return _relabel(_relabel(edges, "market", label_map), "neighbour", label_map)


def _apply_contraction(labels: DataFrame, label_map: Lookup) -> DataFrame:
    """Update every market's label for one contraction. Broadcast joins are cheap enough to skip materialization."""
    relabelled = _relabel(labels, "label", label_map)
    return relabelled if label_map.is_small else materialize(relabelled)


def _label_by_min_member(labels: DataFrame, output_col: str) -> DataFrame:
    labels = materialize(labels)
    summary = labels.groupBy("label").agg(
        F.expr(f"min(market) AS {output_col}"), F.expr("count(*) AS n_markets")
    )
    return join_lookup(labels, summary, ["label"]).select(
        "market", output_col, "n_markets"
    )
