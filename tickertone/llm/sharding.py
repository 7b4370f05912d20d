"""Shard assignment by vector bin packing with the dot-product heuristic (Panigrahy et al. 2011)."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.ordering import with_shuffled_offsets
from tickertone.llm.scratch import ScratchSpace
from tickertone.llm.tokens import Vocabulary, tokenize
from tickertone.operators.skew import SaltedRows, repartition_for_compute
from tickertone.sources.tables import empty_table

ROW_OVERHEAD_BYTES = 8

# Maximum size ratio between groups in a tier, which keeps each group small relative to a lane's share of a shard.
TIER_RATIO = 1024

_LOAD_COLUMNS = ["size", "n_tokens", "n_rows"]
_ASSIGNMENT_SCHEMA = (
    "group bigint, size bigint, n_tokens bigint, n_rows bigint, shard int"
)


def assign_shards(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    n_shards: int,
    *,
    lane_groups: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to balanced shards, replacing `text` with (size, n_tokens, shard, slot).

    `size` is the text's byte length plus `ROW_OVERHEAD_BYTES`, and `slot` is the 0-based row index within a shard.
    Identical texts form a group that shares a shard and has a load vector of bytes, tokens and rows. Groups are
    assigned largest first to the shard whose free capacity has the highest dot product with that vector, among
    shards with enough free bytes. Bytes end up nearly equal, and tokens and rows are balanced as far as that
    allows. A group larger than a shard gets a dedicated shard.

    Groups are processed in tiers of decreasing size. Each tier is hash-partitioned into lanes of about `lane_groups`
    groups. Lanes are packed in parallel, each into its share of the capacity left by earlier tiers.

    Null text is treated as empty. All rows are assigned, including those with a null or duplicate `doc_id`. Ties
    go to the lowest shard ID. Other columns, such as a copy of the text, pass through unless their names collide
    with an output column. Empty input returns no rows.
    """
    input_df = docs_df.drop("size", "n_tokens", "shard", "slot")
    passthrough_cols = (
        input_df[position]
        for position, name in enumerate(input_df.columns)
        if name != "text"
    )
    text = F.coalesce("text", F.lit(""))
    # Hash collisions are harmless: they only put distinct texts on the same shard.
    keyed_df = input_df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.xxhash64(text).alias("group"),
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        "text",
    )
    with ScratchSpace(docs_df.sparkSession) as scratch:
        tokens_df = tokenize(keyed_df, vocabulary)
        doc_loads_df = scratch.store(
            tokens_df.selectExpr(
                "row", "group", "size", "length(ids) div 4 AS n_tokens"
            )
        )
        groups_df = scratch.store(
            _aggregate_loads(doc_loads_df.withColumn("n_rows", F.lit(1)), "group")
        )
        group_shards_df = _assign_groups(
            scratch, groups_df, n_shards, lane_groups
        ).select("group", "shard")
        assigned_df = SaltedRows(doc_loads_df, ["group"]).join(
            group_shards_df, hint="merge"
        )
        key_cols = ["row.doc_id", "group"]
        indexed_df = with_shuffled_offsets(
            assigned_df,
            "slot",
            line=F.col("shard"),
            length=F.lit(1),
            identity=key_cols,
            seed=seed,
        )
    return indexed_df.select("row.*", "size", "n_tokens", "shard", "slot")


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Reading a shard's files in name order returns its rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _aggregate_loads(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _LOAD_COLUMNS),
        F.count("*").alias("n_members"),
    )


def _assign_groups(
    scratch: ScratchSpace, groups_df: DataFrame, n_shards: int, lane_groups: int
) -> DataFrame:
    assignment_dfs = [empty_table(groups_df.sparkSession, _ASSIGNMENT_SCHEMA)]
    totals_row = _aggregate_loads(groups_df).first()
    if not totals_row.n_members:
        return assignment_dfs[0]
    totals = np.array([totals_row[column] for column in _LOAD_COLUMNS], float)
    dominant_share = F.greatest(
        *(F.col(column) / totals_row[column] for column in _LOAD_COLUMNS)
    )
    tiered_df = groups_df.withColumn(
        "tier",
        F.greatest(
            F.lit(0), F.ceil(-F.log(float(TIER_RATIO), dominant_share * 2 * n_shards))
        ),
    )

    shard_loads = np.zeros((n_shards, len(_LOAD_COLUMNS)))
    for tier_row in sorted(_aggregate_loads(tiered_df, "tier").collect()):
        n_lanes = -(-tier_row.n_members // lane_groups)
        lanes_df = tiered_df.where(F.col("tier") == tier_row.tier).withColumn(
            "lane", F.pmod("group", F.lit(n_lanes))
        )
        tier_totals = np.array([tier_row[column] for column in _LOAD_COLUMNS], float)
        assignment_dfs.append(
            scratch.store(
                _pack_lanes(
                    lanes_df, _remaining_capacity(shard_loads), totals, tier_totals
                )
            )
        )
        for shard_row in _aggregate_loads(assignment_dfs[-1], "shard").collect():
            shard_loads[shard_row.shard] += (
                np.array([shard_row[column] for column in _LOAD_COLUMNS]) / totals
            )
    return reduce(DataFrame.union, assignment_dfs)


def _remaining_capacity(shard_loads: np.ndarray) -> np.ndarray:
    """Return the fraction of each total that each shard still needs for the most even final load (water-filling)."""
    cumulative_loads = np.cumsum(np.sort(shard_loads, axis=0), axis=0)
    target_load = (
        (1 - shard_loads.sum(axis=0) + cumulative_loads)
        / np.arange(1, len(shard_loads) + 1)[:, None]
    ).min(axis=0)
    return target_load - shard_loads


def _pack_lanes(
    lanes_df: DataFrame,
    capacity: np.ndarray,
    totals: np.ndarray,
    tier_totals: np.ndarray,
) -> DataFrame:
    def pack_lane(lane_pdf: pd.DataFrame) -> pd.DataFrame:
        loads = lane_pdf[_LOAD_COLUMNS].to_numpy()
        demands = loads / totals
        free_capacity = capacity * (loads.sum(axis=0) / tier_totals)
        shard_ids = np.empty(len(lane_pdf), np.int32)
        for group_index in np.lexsort((lane_pdf["group"], -demands.sum(axis=1))):
            demand = demands[group_index]
            free_bytes = free_capacity[:, 0]
            is_eligible = free_bytes >= min(demand[0], free_bytes.max())
            shard_ids[group_index] = np.where(
                is_eligible, free_capacity @ demand, -np.inf
            ).argmax()
            free_capacity[shard_ids[group_index]] -= demand
        return lane_pdf[["group", *_LOAD_COLUMNS]].assign(shard=shard_ids)

    return (
        repartition_for_compute(lanes_df, "lane")
        .groupBy("lane")
        .applyInPandas(pack_lane, _ASSIGNMENT_SCHEMA)
    )
