"""Tests for PageRank against a direct linear solve, community modularity, and graphs with long paths or hubs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    append_rows,
    assert_same_rows,
    data_dir,
    load_rows,
    collect_rows,
)
from tickertone.plans import network
from tickertone.sources.schemas import MARKET_LINKS


def load_complete_links(folder: str) -> list[tuple]:
    return [
        row
        for row in collect_rows(load_rows(folder, MARKET_LINKS))
        if None not in row[:2]
    ]


def solve_page_rank(folder: str) -> list[tuple[str, float]]:
    links = load_complete_links(folder)
    node_index = {
        market: i
        for i, market in enumerate({node for link in links for node in link[:2]})
    }
    n = len(node_index)
    weights = np.zeros((n, n))
    for src, dst, importance in links:
        weights[node_index[src], node_index[dst]] += abs(importance or 0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return list(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
            ),
        )
    )


def modularity(folder: str, communities: dict[str, str]) -> float:
    edges = {
        frozenset(link[:2])
        for link in load_complete_links(folder)
        if link[0] != link[1]
    }
    degree_sums = Counter(communities[market] for edge in edges for market in edge)
    n_internal_edges = sum(
        len({communities[market] for market in edge}) == 1 for edge in edges
    )
    return n_internal_edges / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degree_sums.values()
    )


def test_page_rank_of_sample_links(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        network.link_influence_rank(spark, folder),
        solve_page_rank(folder),
        tolerance=2e-8,
    )


def test_page_rank_of_edge_case_links_with_salted_hubs(spark, odd_dir, no_broadcasts):
    assert_same_rows(
        network.link_influence_rank(spark, odd_dir),
        solve_page_rank(odd_dir),
        tolerance=2e-8,
    )


def test_page_rank_is_uniform_with_zero_or_null_weights(spark, tmp_path):
    folder = append_rows(tmp_path, MARKET_LINKS, [("a", "b", 0.0), ("c", "d", None)])
    assert_same_rows(
        network.link_influence_rank(spark, folder),
        [(market, 0.25) for market in "abcd"],
    )


def test_long_path_is_one_connected_component(spark, tmp_path):
    nodes = [f"{i:04}" for i in range(3000)]
    folder = append_rows(tmp_path, MARKET_LINKS, zip(nodes[1:], nodes))
    assert_same_rows(
        network.link_components(spark, folder), [(node, "0000", 3000) for node in nodes]
    )


def test_reachability_matches_bfs_on_long_cycle_with_branches(spark, tmp_path):
    rng = random.Random(9)
    nodes = ["Gold", *map(str, range(3000))]
    links = [
        *zip(nodes, nodes[1:]),
        (nodes[-1], "Gold"),
        ("upstream", "Gold"),
        ("100", "163"),
        ("2000", "aside"),
    ]
    links += [(dst, src) for src, dst in rng.sample(links[:3000], 1500)]
    hops, frontier = {}, {"Gold"}
    for distance in range(len(nodes)):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {dst for src, dst in links if src in frontier and dst not in hops}
    reachable_df = network.link_reach(
        spark, append_rows(tmp_path, MARKET_LINKS, links), majors=["Gold"]
    )
    assert_same_rows(reachable_df, [("Gold", *node_hops) for node_hops in hops.items()])


@pytest.mark.parametrize(("tables", "least_modularity"), [("sample", 0.6), ("odd", 0)])
def test_communities_meet_min_modularity_and_stay_within_components(
    spark, odd_dir, tables, least_modularity
):
    folder = odd_dir if tables == "odd" else data_dir("sf0.01")
    rows = collect_rows(network.link_communities(spark, folder))
    communities = {market: community for market, community, _ in rows}
    components = {
        market: component
        for market, component, _ in collect_rows(network.link_components(spark, folder))
    }
    assert len(rows) == len(components) and communities.keys() == components.keys()
    for market, community, n_markets in rows:
        members = [node for node in communities if communities[node] == community]
        assert (community, n_markets, components[market]) == (
            min(members),
            len(members),
            components[community],
        )
    assert modularity(folder, communities) >= max(
        modularity(folder, components), least_modularity
    )


def test_communities_are_independent_of_row_order_and_join_strategy(
    spark, tmp_path, request
):
    clique_links = [
        (f"{c}{i}", f"{c}{j}") for c in "abcdef" for i in range(6) for j in range(i)
    ]
    links = clique_links + [("hub", market) for market, _ in clique_links]
    baseline = collect_rows(
        network.link_communities(
            spark, append_rows(tmp_path / "one", MARKET_LINKS, links)
        )
    )
    assert {row[:2] for row in baseline if row[0] != "hub"} == {
        (f"{c}{i}", f"{c}0") for c in "abcdef" for i in range(6)
    }

    request.getfixturevalue("no_broadcasts")
    reordered_dir = append_rows(
        tmp_path / "other", MARKET_LINKS, random.Random(1).sample(links, len(links))
    )
    assert_same_rows(network.link_communities(spark, reordered_dir), baseline)
    assert_same_rows(
        network.link_components(spark, reordered_dir),
        [(row[0], "a0", 37) for row in baseline],
    )
