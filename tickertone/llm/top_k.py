"""Exact top-k search by histogram selection. Scores are recomputed in each pass instead of being stored or sorted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.scratch import ScratchSpace, persist_table
from tickertone.llm.vectors import (
    top_k_per_query,
    filter_finite_vectors,
    scan_in_tiles,
    to_matrix,
    compute_tile_rows,
)

# Below this squared norm, every score and every difference between two scores fits in 64 bits.
MAX_SQUARED_NORM = 2.0**61

_MAX_BATCH_SCORES = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2**53


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256,
    bin_bits: int = 9,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return the `k` highest inner products for each query as (query_id, rank, vec_id, score).

    Both inputs have columns (vec_id, embedding) and are quantized as `floor(scale * component)`. Self-matches are
    excluded. Each pass scores all pairs and builds a histogram of `2**bin_bits` bins per query. The next pass
    narrows the range to the bin containing the k-th score, until a single threshold value remains. The final pass
    keeps the scores above that threshold and breaks ties by smallest id.

    Vectors are dropped if they are null, have a null or non-finite component, or have a norm large enough for
    scores to overflow. Vectors with fewer dimensions are zero-padded. Rows with a null id are dropped, and
    duplicate ids keep the greatest vector. If there are fewer than `k` candidates, all are returned. Other columns
    are ignored.
    """
    with ScratchSpace(vectors.sparkSession) as scratch:
        candidates, query_vectors = (
            scratch.store(_quantize_vectors(df, scale)) for df in (vectors, queries)
        )
        width, max_sq_norm = (
            candidates.union(query_vectors)
            .selectExpr("max(size(vector))", "max(square)")
            .first()
        )
        width = width or 0
        # The largest squared norm bounds the magnitude of every score. The margin covers rounding error.
        range_bits = int((max_sq_norm or 0) * (1 + 1e-9)).bit_length() + 1
        search, candidates = _TopKSearch(
            k, width, range_bits, tile_rows or compute_tile_rows(width)
        ), candidates.drop("square")

        bounded = query_vectors.selectExpr(
            "cell", "vec_id AS query_id", "vector", f"{-(1 << range_bits - 1)}L AS low"
        )
        while range_bits:
            shift = max(0, range_bits - bin_bits)
            counts = search.histograms(
                bounded, candidates, shift, 1 << range_bits - shift
            )
            narrowed = bounded.join(_find_kth_score_bin(counts, k), "query_id")
            bounded = scratch.store(
                narrowed.withColumn("low", F.expr(f"low + (bin << {shift})")).drop(
                    "bin"
                )
            )
            range_bits = shift
        return persist_table(
            top_k_per_query(
                search.at_least_low(bounded, candidates), k, F.desc("score")
            )
        )


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    return (
        filter_finite_vectors(df)
        .selectExpr(
            "0 AS cell",
            "vec_id",
            f"transform(vector, x -> floor(double({scale}) * x)) AS vector",
        )
        .selectExpr(
            "*", "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS square"
        )
        .filter(F.col("square") < MAX_SQUARED_NORM)
    )


def _find_kth_score_bin(counts: DataFrame, k: int) -> DataFrame:
    """Return (query_id, bin) for the bin containing the k-th highest score, or else the lowest non-empty bin."""
    totals = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    cumulative = totals.withColumn(
        "n", F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
    )
    return cumulative.groupBy("query_id").agg(
        F.expr(f"coalesce(max(bin) FILTER (WHERE n >= {k}), min(bin)) AS bin")
    )


class _TopKSearch:
    """The histogram and selection passes. Each query's `low` column is a lower bound on its k-th highest score."""

    def __init__(self, k: int, width: int, range_bits: int, tile_rows: int) -> None:
        self._k = k
        self._width = width
        self._tile_rows = tile_rows
        self._number_type = (
            np.float64 if 1 << range_bits <= _MAX_EXACT_DOUBLE_INT else np.int64
        )

    def histograms(
        self, queries: DataFrame, candidates: DataFrame, shift: int, n_bins: int
    ) -> DataFrame:
        """Return (query_id, bin, n) per tile. Bins below a tile's k-th score cannot affect the top k and are pruned."""

        def count_bins(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            results = []
            for query_ids, _, _, margins in self._scores(query_rows, candidate_rows):
                rows, columns = np.nonzero(margins >= 0)
                flat_indices = rows * n_bins + np.minimum(
                    margins[rows, columns] >> shift, n_bins - 1
                )
                counts = np.bincount(
                    flat_indices, minlength=len(query_ids) * n_bins
                ).reshape(-1, n_bins)
                counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
                rows, bins = np.nonzero((counts > 0) & (counts_above < self._k))
                results.append(np.stack([query_ids[rows], bins, counts[rows, bins]]))
            return _to_arrow_table(results, ["query_id", "bin", "n"])

        return scan_in_tiles(
            queries,
            candidates,
            count_bins,
            "query_id bigint, bin bigint, n bigint",
            self._tile_rows,
        )

    def at_least_low(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return (query_id, vec_id, score) for scores above `low`, plus each tile's `k` smallest ids tied at `low`."""

        def select(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            results = []
            for query_ids, vec_ids, scores, margins in self._scores(
                query_rows, candidate_rows.sort_by("vec_id")
            ):
                is_tie = margins == 0
                rows, columns = np.nonzero(
                    (margins > 0) | (is_tie & (is_tie.cumsum(axis=1) <= self._k))
                )
                results.append(
                    np.stack([query_ids[rows], vec_ids[columns], scores[rows, columns]])
                )
            return _to_arrow_table(results, ["query_id", "vec_id", "score"])

        return scan_in_tiles(
            queries,
            candidates,
            select,
            "query_id bigint, vec_id bigint, score bigint",
            self._tile_rows,
        )

    def _scores(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query_ids, vec_ids, scores, margins) per batch. A margin is `score - low`, or -1 for a self-match."""
        vec_ids = candidates["vec_id"].to_numpy()
        candidates_t = (
            to_matrix(candidates["vector"], self._width).astype(self._number_type).T
        )
        for batch in queries.to_batches(_MAX_BATCH_SCORES // (len(vec_ids) + 1) + 1):
            query_ids = batch["query_id"].to_numpy()
            scores = (
                to_matrix(batch["vector"], self._width).astype(self._number_type)
                @ candidates_t
            ).astype(np.int64)
            margins = np.where(
                query_ids[:, None] == vec_ids,
                -1,
                scores - batch["low"].to_numpy()[:, None],
            )
            yield query_ids, vec_ids, scores, margins


def _to_arrow_table(parts: list[np.ndarray], column_names: list[str]) -> pa.Table:
    return pa.table(
        list(
            np.concatenate([np.empty((len(column_names), 0), np.int64), *parts], axis=1)
        ),
        column_names,
    )
