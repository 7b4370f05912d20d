"""Connected components of a graph with integer node ids, using partition-local randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.scratch import ScratchSpace
from tickertone.llm.words import pair_hashes
from tickertone.operators.skew import Lookup

LINKS_PER_TASK = 500_000

_CONTRACTION_SCHEMA = "node bigint, label bigint, draw bigint"


def label_components(scratch: ScratchSpace, edges_df: DataFrame) -> DataFrame:
    """Return (node, label) for each node in the materialized `edges_df`. A component's label is one of its node ids.

    Edges are spread evenly over partitions of bounded size, so high-degree nodes cause no skew. Each task finds its
    partition's components, and each node merges into the lowest-hash node reachable from it in any partition. This
    shrinks the graph at least as fast as merging with a neighbour (Bögeholz, Brand and Todor 2020), so even a path
    graph converges in a logarithmic number of iterations.
    """
    edges_df = edges_df.toDF("one", "other")
    labels_df = None
    for seed in count():
        n_partitions = edges_df.count() // LINKS_PER_TASK + 1
        local_labels_df = edges_df.repartition(n_partitions).mapInArrow(
            partial(_contract, seed=seed), _CONTRACTION_SCHEMA
        )
        label_lookup = Lookup.of(
            local_labels_df.groupBy("node")
            .agg(F.min_by("label", "draw").alias("label"))
            .repartition(n_partitions)
        )
        labels_df = (
            label_lookup.table
            if labels_df is None
            else scratch.store(relabel(labels_df, "label", label_lookup))
        )
        edges_df = scratch.store(
            relabel(relabel(edges_df, "one", label_lookup), "other", label_lookup)
            .filter("one != other")
            .distinct()
        )
        if edges_df.isEmpty():
            return labels_df


def relabel(df: DataFrame, column: str, label_lookup: Lookup) -> DataFrame:
    """Replace node ids in `column` with their labels from `label_lookup`, leaving unmatched ids unchanged."""
    joined_df = label_lookup.named(column, "moved_to").join_to(df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).select(
        df.columns
    )


def _contract(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    batch_endpoints = (
        np.column_stack([batch["one"], batch["other"]]).ravel() for batch in batches
    )
    endpoints = np.concatenate([np.empty(0, np.int64), *batch_endpoints])
    hashes = pair_hashes(endpoints.view(np.uint64), np.uint64(seed)).view(np.int64)
    unique_hashes, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    root = np.arange(len(unique_hashes))
    unmerged_edges = inverse_indices.reshape(-1, 2)
    while len(unmerged_edges):
        np.minimum.at(root, unmerged_edges.max(axis=1), unmerged_edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        unmerged_edges = root[unmerged_edges]
        unmerged_edges = unmerged_edges[unmerged_edges[:, 0] != unmerged_edges[:, 1]]
    yield pa.record_batch(
        {
            "node": endpoints[first_indices],
            "label": endpoints[first_indices[root]],
            "draw": unique_hashes[root],
        }
    )
