"""Maximum spanning forests of correlation networks.

The weakest edge of a cycle in any subgraph cannot be in the forest (Lattanzi et al. 2011), so each batch of pairs
is first reduced locally to its own forest. Borůvka's algorithm then runs on the remaining edges: every tree selects
its strongest edge to another tree, which at least halves the tree count. No task has to hold an entire study.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.stats import correlation_strength
from tickertone.operators.skew import Lookup
from tickertone.session import materialize_and_measure, materialize_as_table

_PAIR_COLUMNS = ["study", "market_a", "market_b", "correlation"]


def spanning_forest(pairs: DataFrame) -> DataFrame:
    """Return the maximum spanning forest by absolute correlation as (study, market_a, market_b, correlation)."""
    weighted_pairs = pairs.select(
        *_PAIR_COLUMNS, correlation_strength().alias("strength")
    )
    edges = weighted_pairs.mapInPandas(
        _build_batch_forests, weighted_pairs.schema
    ).selectExpr(
        "study",
        "struct(-strength, market_a, market_b, correlation) AS link",
        "market_a AS one",
        "market_b AS other",
    )
    forest_edges = []
    while True:
        edges, metrics = materialize_and_measure(
            edges, materialize_as_table, n_links="count(*)"
        )
        if not metrics["n_links"]:
            forest = reduce(
                DataFrame.union, forest_edges, edges.select("study", "link")
            )
            return forest.select("study", "link.*").select(*_PAIR_COLUMNS).distinct()
        endpoints = edges.selectExpr(
            "study", "link", "stack(2, one, other, other, one) AS (tree, parent)"
        )
        strongest_edges = endpoints.groupBy("study", "tree").agg(
            F.expr("min(struct(link, parent)) AS best")
        )
        selected_edges = Lookup.of(
            strongest_edges.select("study", "tree", "best.parent", "best.link")
        )
        forest_edges.append(selected_edges.table.select("study", "link"))
        roots = _find_roots(selected_edges.select("study", "tree", "parent"))
        for endpoint_col in ("one", "other"):
            with_roots = roots.named("study", endpoint_col, "root").join_to(
                edges, ["study", endpoint_col]
            )
            edges = with_roots.drop(endpoint_col).withColumnRenamed(
                "root", endpoint_col
            )
        edges = edges.where("one != other")


def _find_roots(parents: Lookup) -> Lookup:
    """Apply pointer jumping to (study, tree, parent) until all connected trees have the same parent.

    Each component has exactly two trees that point to each other; the one with the smaller ID becomes the root.
    """
    while True:
        grandparents = parents.named("study", "parent", "next").join_to(
            parents.table, ["study", "parent"]
        )
        updated = Lookup.of(
            grandparents.withColumn(
                "next", F.expr("if(next = tree, least(tree, parent), next)")
            )
        )
        parents = updated.select("study", "tree", "next").named(
            "study", "tree", "parent"
        )
        if updated.table.where("next != parent").isEmpty():
            return parents


def _build_batch_forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        sorted_pairs = pairs.sort_values(
            ["strength", "market_a", "market_b"], ascending=[False, True, True]
        )
        market_ids, _ = pd.factorize(
            np.concatenate([sorted_pairs["market_a"], sorted_pairs["market_b"]])
        )
        node_ids, _ = pd.factorize(
            np.tile(pd.factorize(sorted_pairs["study"])[0], 2) * len(market_ids)
            + market_ids
        )
        yield sorted_pairs.loc[
            list(_flag_forest_edges(node_ids.reshape(2, -1).T.tolist()))
        ]


def _flag_forest_edges(edges: list[list[int]]) -> Iterator[bool]:
    parent = list(range(2 * len(edges)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        root_a, root_b = find_root(a), find_root(b)
        parent[root_a] = root_b
        yield root_a != root_b
