"""Tests that skew mitigation preserves results and distributes hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan
from tickertone.operators.archive import count_shared_links
from tickertone.operators.skew import (
    TILE_KEYS,
    Lookup,
    assign_tiles,
    join_lookup,
    replicate_for_salts,
    with_fixed_salt,
    with_row_number,
)
from tickertone.session import default_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id < 400 THEN 0 WHEN id < 590 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, no_broadcasts, skewed, how
):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (401, "c"), (None, "d"), (-1, "e")],
        "key long, value string",
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    with default_settings(spark, NO_COALESCE_CONF):
        assert (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .filter("key = 0")
            .count()
            > 1
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    lookup = Lookup.of(
        spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS value")
    )
    assert lookup.n_rows == 100 and lookup.n_bytes > 100_000
    for threshold, is_broadcast in (("100000", False), ("200000", True)):
        with default_settings(spark, {"spark.tickertone.broadcastBytes": threshold}):
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(lookup.join_to(skewed, ["key"]))
            ) == is_broadcast


def test_fixed_salting_distributes_hot_key_and_preserves_rows(
    spark, no_broadcasts, skewed
):
    lookup_df = spark.createDataFrame([(0, "a"), (401, "c")], "key long, value string")
    joined_df = (
        with_fixed_salt(skewed, "id")
        .join(replicate_for_salts(lookup_df), ["key", "salt"])
        .drop("salt")
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
    with default_settings(spark, NO_COALESCE_CONF):
        assert (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .filter("key = 0")
            .count()
            > 1
        )


def test_hot_key_is_split_across_tiles(skewed):
    tile_sizes_df = (
        assign_tiles(skewed, ["key"], "id", block_size=50)
        .groupBy("key", *TILE_KEYS)
        .count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 150


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.choice([None, 1, 2]), i) for i in range(300)]
    counter, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        counter[row[0]] += 1
        expected.append((*row, counter[row[0]]))
    df = spark.createDataFrame(rows, "team string, score int, id int")
    with default_settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            with_row_number(df, ["team"], [F.desc_nulls_last("score"), "id"]), expected
        )


def test_tiled_shared_link_counts_handle_link_in_every_topic(spark):
    rng = random.Random(5)
    links = {
        f"topic {i}": {"everywhere", *map(str, rng.sample(range(40), 4))}
        for i in range(25)
    }
    topic_links_df = spark.createDataFrame(
        [(t, link) for t in links for link in links[t]], "topic string, link string"
    )
    expected = [
        (
            a,
            b,
            len(links[a] & links[b]),
            len(links[a] & links[b]) / len(links[a] | links[b]),
        )
        for a, b in combinations(sorted(links), 2)
    ]
    assert_same_rows(count_shared_links(topic_links_df, block_size=3), expected)
