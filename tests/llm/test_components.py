"""Test that connected components are complete regardless of how many edges each task processes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tickertone.llm import components
from tickertone.llm.scratch import ScratchSpace


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_labels_chain_star_and_edge_case_components(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = [(node, node + 1) for node in range(150)]
    star = [(300, node) for node in range(200, 300)]
    rows = [*chain, *star, (-1, 2**63 - 1), (2**63 - 1, -1), (-5, -5), (0, 1)]
    nodes_by_label = defaultdict(list)
    with ScratchSpace(spark) as scratch:
        edges = scratch.store(spark.createDataFrame(rows, "a bigint, b bigint"))
        for node, label in sorted(
            components.label_components(scratch, edges).collect()
        ):
            nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == [
        [-5],
        [-1, 2**63 - 1],
        list(range(151)),
        list(range(200, 301)),
    ]
    assert all(label in members for label, members in nodes_by_label.items())


def test_empty_input_returns_no_rows(spark):
    with ScratchSpace(spark) as scratch:
        assert components.label_components(
            scratch, spark.createDataFrame([], "a bigint, b bigint")
        ).isEmpty()
