"""Repeatable pseudorandom orders that need no task to see more than a part of the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.scratch import persist_table
from tickertone.llm.words import pair_hashes
from tickertone.operators.skew import join_lookup
from tickertone.session import get_shuffle_partitions

FEISTEL_ROUNDS = 6


def with_shuffled_offsets(
    rows: DataFrame,
    name: str,
    *,
    line: Column,
    length: Column,
    identity: Sequence[Column | str],
    seed: int,
) -> DataFrame:
    """Lay the rows of each `line` end to end, and add the position at which each one starts as the column `name`.

    The order is that of a seeded hash of `identity`, so it does not depend on how the rows are partitioned. A
    line is summed in cells, which are ranges of that hash, and only the totals of its cells meet in one window.
    """
    cell_bits = (4 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    drawn = rows.select(
        F.struct("*").alias("row"),
        # Wrapped in a struct, a null line joins like any other.
        F.struct(line.alias("value")).alias("line"),
        length.cast("bigint").alias("length"),
        F.xxhash64(F.lit(seed), *identity).alias("draw"),
        F.xxhash64(*identity).alias("tie"),
    ).withColumn("cell", F.shiftright("draw", 64 - cell_bits))
    in_cell = (
        Window.partitionBy("line", "cell")
        .orderBy("draw", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = persist_table(
        drawn.select(
            "row", "line", "cell", "length", F.sum("length").over(in_cell).alias("end")
        )
    )

    totals = summed.groupBy("line", "cell").agg(F.sum("length").alias("total"))
    before = F.sum("total").over(Window.partitionBy("line").orderBy("cell")) - F.col(
        "total"
    )
    placed = join_lookup(
        summed, totals.select("line", "cell", before.alias("before")), ["line", "cell"]
    )
    return placed.select("row.*", F.expr("before + end - length").alias(name))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where the permutation of `range(size)` that `key` chooses sends `index`. Greater indexes stay as they are.

    A Feistel network permutes the least power of four that holds `size`. Following a value through it until it
    is below `size` again (cycle-walking) leaves a permutation, and takes at most four steps on average.
    """
    index, size, key = (
        np.array(values, np.int64).view(np.uint64)
        for values in np.broadcast_arrays(index, size, key)
    )
    half_bits = ((np.frexp(np.maximum(size, 2) - 1)[1] + 1) // 2).astype(np.uint64)
    walking = np.flatnonzero(index < size)
    while len(walking):
        bits = half_bits[walking]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = index[walking] >> bits
        right = index[walking] & mask
        for step in range(1, FEISTEL_ROUNDS + 1):
            left, right = right, left ^ (
                pair_hashes(pair_hashes(key[walking], np.uint64(step)), right) & mask
            )
        index[walking] = left << bits | right
        walking = walking[index[walking] >= size[walking]]
    return index.view(np.int64)


def permute_column(index: Column, size: Column, key: Column) -> Column:
    """`permute` for columns."""

    @F.pandas_udf("bigint")
    def feistel(indexes: pd.Series, sizes: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series(permute(indexes.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    # Otherwise a filter or join on the result would call it again, and keep a second Python worker for each task.
    return feistel.asNondeterministic()(index, size, key)
