"""Tests for batch-versioned tables and the default shared directory for outputs and checkpoints."""

from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from tickertone.session import default_settings, resolve_output_dir, get_checkpoint_dir
from tickertone.sources.batches import AppendTable, UpsertTable


def test_upserts_and_deletes_survive_compaction_and_retries(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_after=2
    )
    rng, current_state = random.Random(2), {}
    for batch_id in range(8):
        previous_state = dict(current_state)
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        for key, value, is_deleted in changes:
            current_state[key] = value
            if is_deleted:
                del current_state[key]
        for _ in range(1 + batch_id % 2):
            table.write(
                spark.createDataFrame(
                    changes, "key int, value int, is_deleted boolean"
                ),
                batch_id,
            )
        assert_same_rows(table.read(), current_state.items())
        assert_same_rows(table.read(before=batch_id), previous_state.items())
    assert (
        max(Counter(path.split("/")[-2] for path in table.read().inputFiles()).values())
        == 2
    )


def test_single_key_upsert_reads_and_rewrites_only_its_partition(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], compact_after=1
    )
    with default_settings(spark, {"spark.tickertone.upsertParts": "50"}):
        table.write(spark.range(100_000).selectExpr("id AS key", "0L AS value"), 0)
    matched_df = table.read(matching=spark.sql("SELECT 7 AS key"))
    assert_same_rows(matched_df, [(7, 0)])
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 2500

    table.write(spark.sql("SELECT 7L AS key, 1L AS value"), 1)
    assert 1500 < spark.read.parquet(str(tmp_path / "batch=1")).count() < 2500
    assert_same_rows(
        table.read().selectExpr("count(*)", "sum(key * value)"), [(100_000, 7)]
    )


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"PAR1")
    assert (table.read().count(), table.next_batch_id()) == (2, 1)
    table.write(spark.range(3), 1)
    assert table.read().count() == 5


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
