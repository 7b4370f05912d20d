"""Skew-resistant joins, pair generation and ranking.

Tuned by two session settings:

    spark.tickertone.broadcastBytes   maximum measured size at which a lookup table is broadcast
    spark.tickertone.rowsPerKey       row count above which a join key is salted
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.session import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_KEY = 1_000_000

# Maximum number of keys to salt. Any other key has under 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Key frequencies in a stream are not known in advance, so every key gets this many salts.
STREAM_SALTS = 8

_PROBES_PER_SALT = 100

TILE_KEYS = ["block_a", "block_b"]


class SaltedRows:
    """The large side of a join, with each hot key salted into buckets of roughly equal size.

    Key frequencies are estimated once, so an iterative job can reuse them across many joins. The estimate only
    affects how the work is distributed; every row is joined.
    """

    def __init__(self, df: DataFrame, join_keys: Sequence[str]) -> None:
        rows_per_key = int(
            df.sparkSession.conf.get("spark.tickertone.rowsPerKey", str(ROWS_PER_KEY))
        )
        samples_per_salt = min(_PROBES_PER_SALT, rows_per_key)
        sample_df = df.select(*join_keys).sample(
            samples_per_salt / rows_per_key, seed=0
        )
        counts_df = sample_df.groupBy(*join_keys).agg(
            F.expr(f"int(ceil(count(*) / {samples_per_salt})) AS n_salts")
        )
        top_keys_df = (
            counts_df.filter("n_salts > 1")
            .orderBy(F.desc("n_salts"))
            .limit(MAX_HOT_KEYS)
        )
        hot_keys_df, metrics = materialize_and_measure(top_keys_df, n_keys="count(*)")
        self._rows, self._on = df, list(join_keys)
        self._hot_keys = F.broadcast(hot_keys_df) if metrics["n_keys"] else None

    def join(
        self, other: DataFrame, how: str = "inner", hint: str | None = None
    ) -> DataFrame:
        """Inner or left join with a table that has few rows per key; `hint` applies to that table."""
        df, join_keys = self._rows, self._on
        if self._hot_keys is not None:
            n_salts = F.expr("coalesce(n_salts, 1)")
            # Hash in the partition ID to spread exact duplicates. Unlike a random salt, it is stable across retries.
            salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), n_salts)
            all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            df = (
                df.join(self._hot_keys, join_keys, "left")
                .withColumn("salt", salt)
                .drop("n_salts")
            )
            other = (
                other.join(self._hot_keys, join_keys, "left")
                .withColumn("salt", all_salts)
                .drop("n_salts")
            )
            join_keys = [*join_keys, "salt"]
        return df.join(other.hint(hint) if hint else other, join_keys, how).drop("salt")


def with_fixed_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a `salt` column by hashing `columns` into `STREAM_SALTS` buckets."""
    return df.withColumn("salt", F.pmod(F.hash(*columns), F.lit(STREAM_SALTS)))


def replicate_for_salts(df: DataFrame) -> DataFrame:
    """Replicate each row once per salt, for joining to the output of `with_fixed_salt`."""
    return df.withColumn("salt", F.explode(F.lit(list(range(STREAM_SALTS)))))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size with few rows per key, to be joined to a larger table."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize `df` and record its row count and approximate size in bytes."""
        row_bytes = f"octet_length(string(struct(*))) + {16 * len(df.columns)}"
        materialized_df, metrics = materialize_and_measure(
            df, n_rows="count(*)", n_bytes=f"sum({row_bytes})"
        )
        return cls(materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        threshold = self.table.sparkSession.conf.get(
            "spark.tickertone.broadcastBytes", str(BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)

    def named(self, *columns: str) -> Lookup:
        """Return a copy with the columns renamed."""
        return replace(self, table=self.table.toDF(*columns))

    def select(self, *columns: str) -> Lookup:
        """Return a copy with only the given columns."""
        return replace(self, table=self.table.select(*columns))

    def join_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner or left join to `df`, broadcasting the table if it is small and using a salted join otherwise."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        if df.isStreaming:
            salted_df = with_fixed_salt(df, *df.columns)
            return salted_df.join(
                replicate_for_salts(self.table).hint("merge"), [*join_keys, "salt"], how
            ).drop("salt")
        # Force a sort-merge join so Spark does not broadcast the table if it underestimates its size.
        return SaltedRows(df, join_keys).join(self.table, how, hint="merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key to a DataFrame whose join keys may be skewed."""
    return Lookup.of(lookup_df).join_to(df, join_keys, how)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by `keys` or round-robin, for a compute-heavy step.

    Otherwise Spark would coalesce the partitions because of their small size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def assign_tiles(
    members_df: DataFrame, group_keys: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Split the pairwise comparison within each group into tiles of bounded size.

    Each group is hashed by `id_col` into blocks of about `block_size` members. A tile is a pair of blocks,
    `block_a <= block_b`, and receives a copy of their members, each tagged with its own `block`.
    Every pair belongs to exactly one tile: one member from each block, or both from one if the blocks are equal.
    `members_df` is scanned twice, so it should be materialized.
    """
    block_counts_df = members_df.groupBy(*group_keys).agg(
        F.expr(f"int(ceil(count(*) / {block_size})) AS n_blocks")
    )
    return (
        join_lookup(
            members_df, block_counts_df.filter("n_blocks > 1"), group_keys, "left"
        )
        .selectExpr(
            "*",
            f"pmod(hash({id_col}), coalesce(n_blocks, 1)) AS block",
            "explode(sequence(0, coalesce(n_blocks, 1) - 1)) AS other_block",
        )
        .selectExpr(
            *members_df.columns,
            "block",
            "least(block, other_block) AS block_a",
            "greatest(block, other_block) AS block_b",
        )
    )


def collect_tile_sides(
    members_df: DataFrame, group_keys: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Collect each tile's members into the sorted arrays `side_a` and `side_b`, dropping tiles without a pair.

    `side_b` is null for diagonal tiles, where a block is compared with itself.
    """
    return (
        repartition_for_compute(
            assign_tiles(members_df, group_keys, member_col, block_size),
            *group_keys,
            *TILE_KEYS,
        )
        .groupBy(*group_keys, *TILE_KEYS)
        .agg(
            F.expr(
                f"sort_array(collect_list({member_col}) FILTER (WHERE block = block_a)) AS side_a"
            ),
            F.expr(
                f"sort_array(collect_list({member_col}) FILTER (WHERE block != block_a)) AS side_b"
            ),
        )
        .filter(
            "if(block_a = block_b, size(side_a) > 1, size(side_a) > 0 AND size(side_b) > 0)"
        )
        .selectExpr("side_a", "if(block_a = block_b, NULL, side_b) AS side_b")
    )


def explode_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    """Explode the output of `collect_tile_sides` into (`one`, `other`) pairs, keeping any additional columns."""
    others_expr = "coalesce(side_b, slice(side_a, position + 2, size(side_a)))"
    return (
        tiles_df.selectExpr("*", "posexplode(side_a) AS (position, one)")
        .selectExpr("*", f"explode({others_expr}) AS other")
        .drop("side_a", "side_b", "position")
    )


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, a 1-based row number within each group, without sending a whole group through one task.

    Rows are range-partitioned, sorted and numbered per partition, so the window sees only per-partition counts.
    The last stage of `df` runs twice, once to sample range bounds, which is cheaper than storing a large table twice.
    """
    sorted_df = df.repartitionByRange(*group_keys, *order_by).sortWithinPartitions(
        *group_keys, *order_by
    )
    numbered_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS row_no",
        )
    )
    partition_stats_df = numbered_df.groupBy(*group_keys, "range_no").agg(
        F.expr("count(*) AS n_rows"), F.expr("max(row_no) AS last_row_no")
    )
    last_rank = F.sum("n_rows").over(
        Window.partitionBy(*group_keys).orderBy("range_no")
    )
    offsets_df = partition_stats_df.select(
        *group_keys, "range_no", (last_rank - F.col("last_row_no")).alias("shift")
    )
    joined_df = join_lookup(numbered_df, offsets_df, [*group_keys, "range_no"])
    return joined_df.selectExpr(*df.columns, "row_no + shift AS place")
