"""Shared vector search helpers: input validation and tiled comparison of queries against candidates."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.corpus import deduplicate_by_id
from tickertone.operators.skew import Lookup, repartition_for_compute

# Vector components per tile side, e.g. 4,096 vectors of 64 dimensions.
TILE_VALUES = 1 << 18
MIN_TILE_ROWS = 1024


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, vector) in double precision, dropping null vectors and those with null or non-finite components.

    Rows with a null `vec_id` are dropped. Valid rows are deduplicated by `vec_id`, keeping the greatest vector.
    """
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return deduplicate_by_id(
        vectors.filter("forall(vector, x -> abs(x) < double('inf'))"),
        "vec_id",
        "vector",
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding them to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def compute_tile_rows(width: int) -> int:
    """Return the number of rows per tile side for vectors with `width` dimensions."""
    return max(MIN_TILE_ROWS, TILE_VALUES // max(width, 1))


def scan_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    scan_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply `scan_fn` to tiles that cover every query-candidate pair within a `cell` exactly once.

    Both sides of a cell are hash-partitioned into blocks of about `tile_rows`, which bounds task memory regardless
    of cell size. Either side of a tile may be empty. Both inputs are read twice, so they should be persisted.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"int(ceil(count(*) / {tile_rows})) AS n_{block_col}s")
        )

    def assign_tiles(
        df: DataFrame, id_col: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        replicated = block_counts.join_to(df, ["cell"]).selectExpr(
            *df.columns,
            f"pmod(hash({id_col}), n_{hash_col}s) AS {hash_col}",
            f"explode(sequence(0, n_{replica_col}s - 1)) AS {replica_col}",
        )
        return repartition_for_compute(replicated, *tile_keys)

    tile_keys = ["cell", "batch", "part"]
    block_counts = Lookup.of(
        count_blocks(queries, "batch").join(count_blocks(candidates, "part"), "cell")
    )
    left = assign_tiles(queries, "query_id", "batch", "part")
    right = assign_tiles(candidates, "vec_id", "part", "batch")
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(scan_fn, schema)
    )


def top_k_per_query(scored: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top `k` rows per query as (query_id, rank, vec_id, score), breaking ties by smallest id.

    Spark applies the limit before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
