"""Approximate nearest neighbour search using adaptive dimension sampling over inverted lists (Gao and Long 2023).

After a random rotation, the leading dimensions of a difference vector give an unbiased estimate of its squared
norm. Candidates are scanned one column block at a time and pruned as soon as the estimated distance is too large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.exchange import pack, unpack
from tickertone.llm.scratch import ScratchSpace, persist_table
from tickertone.llm.vectors import (
    top_k_per_query,
    filter_finite_vectors,
    scan_in_tiles,
    to_matrix,
    compute_tile_rows,
)
from tickertone.sources.tables import empty_table

KMEANS_STEPS = 12
VECTORS_PER_CENTROID = 32
TUNING_QUERIES = 500

# Each round probes this multiple of the lists probed so far, and prunes using the best distances already found.
PROBE_GROWTH_FACTOR = 16

_MAX_BATCH_VALUES = 1 << 22
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """The rotation matrix, column block layout and inverted list centroids. Its size is bounded by the sample."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_width: int

    @property
    def width(self) -> int:
        return len(self.rotation)

    @property
    def blocks(self) -> dict[str, slice]:
        """A mapping from each column name to its slice of the rotated dimensions."""
        starts = range(0, self.width, self.block_width)
        return {
            f"from_{start}": slice(start, min(start + self.block_width, self.width))
            for start in starts
        }

    def encode(self, vectors: DataFrame, n_lists: int) -> DataFrame:
        """Add the rotated column blocks and a `cells` column with the `n_lists` nearest lists, closest first."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_rows = _MAX_BATCH_VALUES // max(self.centroids.shape) + 1
            for rows in (
                batch.slice(start, n_rows)
                for batch in batches
                for start in range(0, batch.num_rows, n_rows)
            ):
                points = to_matrix(rows["within"], self.width)
                rotated, row_bounds = points @ self.rotation, np.arange(
                    len(points) + 1, dtype=np.int32
                )
                nearest = _find_nearest(points, self.centroids, n_lists).astype(
                    np.int32
                )
                cells = pa.ListArray.from_arrays(
                    row_bounds * n_lists, nearest.reshape(-1)
                )
                blocks = {
                    name: pack(rotated[:, dims], row_bounds)
                    for name, dims in self.blocks.items()
                }
                yield pa.record_batch(
                    {
                        "vec_id": rows["vec_id"],
                        "vector": rows["vector"],
                        "cells": cells,
                        **blocks,
                    }
                )

        block_fields = ", ".join(f"{name} binary" for name in self.blocks)
        schema = (
            f"vec_id bigint, vector array<double>, cells array<int>, {block_fields}"
        )
        return vectors.withColumn(
            "within", F.slice("vector", 1, self.width)
        ).mapInArrow(encode_batches, schema)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: vectors assigned to lists, and the number of lists to probe per query."""

    entries: DataFrame
    quantizer: Quantizer
    n_probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        k: int = 10,
        recall: float = 0.97,
        sample_size: int = 32_768,
        block_width: int = 16,
        seed: int = 0,
    ) -> VectorIndex:
        """Build an index from (vec_id, embedding) rows.

        At most `sample_size` vectors are collected to the driver. Half are used to fit the centroids. The other
        half tune the probe count by brute force to reach `recall` at `k`. Clustered data needs few probes.

        Vectors that are null, all zero, or have a null or non-finite component are skipped. Shorter vectors are
        zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest
        vector. Other columns are ignored. Searching an empty index returns no results.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        rng = np.random.default_rng(seed)
        n_vectors, width = valid_vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        hashed = valid_vectors.withColumn(
            "draw", F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n_vectors + 1))
        )
        sample_df = (
            hashed.filter(F.col("draw") <= sample_size)
            .orderBy("draw", "vec_id")
            .limit(sample_size)
        )
        sample = to_matrix(sample_df.toArrow()["vector"], width)
        centroids = _fit_centroids(
            sample[::2],
            min(math.isqrt(n_vectors), len(sample) // 2 // VECTORS_PER_CENTROID),
        )
        quantizer = Quantizer(
            np.linalg.qr(rng.standard_normal((width, width)))[0], centroids, block_width
        )
        entries = (
            quantizer.encode(valid_vectors, 1)
            .withColumn("cell", F.col("cells")[0])
            .drop("cells")
        )
        return cls(
            persist_table(entries),
            quantizer,
            _estimate_probe_count(sample[1::2], centroids, k, recall),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        margin: float = 2.1,
        tile_rows: int | None = None,
    ) -> DataFrame:
        """Return the approximate top `k` neighbours of each (vec_id, embedding) row as (query_id, rank, vec_id, score).

        `score` is the Euclidean distance between the original vectors, with ties broken by the smaller id.
        Self-matches are excluded, and invalid query vectors return no results. A candidate is pruned after `d`
        dimensions if its estimated distance exceeds `1 + margin / sqrt(d)` times the current k-th best distance.
        """
        quantizer = self.quantizer
        tile_rows = tile_rows or compute_tile_rows(self.quantizer.width)

        def scan(query_rows: pa.Table, entries: pa.Table) -> pa.Table:
            return _scan_tile(query_rows, entries, quantizer, k, margin)

        top_k = empty_table(
            queries.sparkSession,
            "query_id bigint, rank int, vec_id bigint, score double",
        )
        # No list is empty, so probing `k + 1` lists always yields at least `k` candidates.
        n_probes = min(max(self.n_probes, k + 1), len(quantizer.centroids))
        with ScratchSpace(queries.sparkSession) as scratch:
            encoded = quantizer.encode(
                _filter_valid_vectors(queries), n_probes
            ).withColumnRenamed("vec_id", "query_id")
            stored_queries, n_probed = scratch.store(encoded), 0
            while n_probed < n_probes:
                n_next = max(1, PROBE_GROWTH_FACTOR * n_probed)
                radii = top_k.filter(F.col("rank") == k).selectExpr(
                    "query_id", "score AS radius"
                )
                with_radii = stored_queries.join(radii, "query_id", "left").fillna(
                    {"radius": math.inf}
                )
                probes = with_radii.withColumn(
                    "cell", F.explode(F.slice("cells", n_probed + 1, n_next))
                ).drop("cells")
                candidates = scan_in_tiles(
                    probes,
                    self.entries,
                    scan,
                    "query_id bigint, vec_id bigint, score double",
                    tile_rows,
                )
                top_k = scratch.store(
                    top_k_per_query(
                        candidates.union(top_k.drop("rank")), k, F.asc("score")
                    )
                )
                n_probed += n_next
            return persist_table(top_k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df.filter("exists(embedding, x -> x != 0)"))


def _find_nearest(points: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the `n` nearest `candidates` for each point, closest first."""
    distances = np.square(candidates).sum(axis=1) - 2 * points @ candidates.T
    return (
        distances.argmin(axis=1)[:, None]
        if n == 1
        else distances.argsort(axis=1, kind="stable")[:, :n]
    )


def _find_nearest_batched(
    points: np.ndarray, candidates: np.ndarray, n: int
) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(candidates) // _MAX_BATCH_VALUES + 1
    )
    return np.concatenate(
        [_find_nearest(batch, candidates, n).copy() for batch in batches]
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run Lloyd's k-means, seeded with the first distinct points of a shuffled sample. Empty clusters are dropped."""
    if n_lists < 2:
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[:n_lists], axis=0)
    for _ in range(KMEANS_STEPS):
        assignments = _find_nearest_batched(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids[np.unique(_find_nearest_batched(sample, centroids, 1))]


def _estimate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the number of lists to probe to reach `recall` at `k`.

    Neighbours are farther apart in a sample than in the full table, so this tends to overestimate.
    """
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    if len(sample) <= k:
        return len(centroids)
    queries = sample[:TUNING_QUERIES]
    neighbours = _find_nearest_batched(queries, sample, k + 1)[:, 1:]
    list_ranks = _find_nearest(queries, centroids, len(centroids)).argsort(axis=1)
    probe_ranks = np.take_along_axis(
        list_ranks, _find_nearest_batched(sample, centroids, 1)[neighbours, 0], axis=1
    )
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def filter_candidate_pairs(
    query_blocks: list[np.ndarray],
    entry_blocks: list[np.ndarray],
    radii: np.ndarray,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and entry indices of pairs within the pruning threshold after every block of dimensions."""
    width = sum(block.shape[1] for block in query_blocks)
    # Allow for floating-point error from the rotation, so that exact duplicates still pass a radius of zero.
    thresholds = np.square(
        radii + 1e-12 * (radii + np.abs(np.hstack(query_blocks)).sum(axis=1))
    )
    query_idx, entry_idx = np.indices((len(radii), len(entry_blocks[0]))).reshape(2, -1)
    partial_sq_dist = np.zeros(len(query_idx))
    n_dims = 0
    for query_block, entry_block in zip(query_blocks, entry_blocks):
        differences = query_block[query_idx] - entry_block[entry_idx]
        partial_sq_dist += np.einsum("ij,ij->i", differences, differences)
        n_dims += query_block.shape[1]
        in_range = partial_sq_dist <= thresholds[query_idx] * min(
            1, n_dims / width * (1 + margin / math.sqrt(n_dims)) ** 2
        )
        query_idx = query_idx[in_range]
        entry_idx = entry_idx[in_range]
        partial_sq_dist = partial_sq_dist[in_range]
    return query_idx, entry_idx


def _scan_tile(
    queries: pa.Table, entries: pa.Table, quantizer: Quantizer, k: int, margin: float
) -> pa.Table:
    def unpack_blocks(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        block_slices = quantizer.blocks.items()
        return [
            unpack(rows[name], np.float64).reshape(-1, dims.stop - dims.start)
            for name, dims in block_slices
        ]

    width = max([quantizer.width, *map(len, queries["vector"])])
    entry_blocks = unpack_blocks(entries)
    entry_vectors = to_matrix(entries["vector"], width)
    results = [_SCORES_SCHEMA.empty_table()]
    for batch in queries.to_batches(_MAX_BATCH_VALUES // (entry_vectors.size + 1) + 1):
        query_idx, entry_idx = filter_candidate_pairs(
            unpack_blocks(batch), entry_blocks, batch["radius"].to_numpy(), margin
        )
        query_ids = batch["query_id"].to_numpy()[query_idx]
        vec_ids = entries["vec_id"].to_numpy()[entry_idx]
        scores = np.sqrt(
            np.square(
                to_matrix(batch["vector"], width)[query_idx] - entry_vectors[entry_idx]
            ).sum(axis=1)
        )
        sort_idx = np.lexsort((vec_ids, scores, query_idx))
        sort_idx = sort_idx[query_ids[sort_idx] != vec_ids[sort_idx]]
        top_k = sort_idx[
            np.arange(len(sort_idx))
            - np.searchsorted(query_idx[sort_idx], query_idx[sort_idx])
            < k
        ]
        results.append(
            pa.table(
                [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_SCORES_SCHEMA
            )
        )
    return pa.concat_tables(results)
