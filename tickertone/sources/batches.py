"""Parquet tables written in numbered batches, for jobs that may be interrupted and retried at any point.

Each batch is a `batch=N` directory and is committed once Spark marks it complete. Writing batch N again
overwrites it. A job that derives batch N only from its input and from earlier batches is therefore idempotent:
retries never lose or duplicate rows. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.session import (
    LOCAL_FILE_OPTIONS,
    materialize,
    materialize_and_measure,
    scoped_settings,
    get_shuffle_partitions,
)
from tickertone.sources import folders
from tickertone.sources.tables import empty_table

Combine = Callable[[DataFrame], DataFrame]

PARTS_PER_PARTITION = 4


class AppendTable:
    """An append-only table read as the union of its batches. `split_by` lists each batch's partition columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.split_by = split_by

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than `before`."""
        ids = sorted(
            int(name.split("=")[1])
            for name in folders.list_completed_subfolders(self.spark, self.path)
        )
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same ID."""
        writer = (
            df.write.mode("overwrite")
            .options(**LOCAL_FILE_OPTIONS)
            .partitionBy(*self.split_by)
        )
        writer.parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all batches committed so far."""
        return self.read_folders(
            [f"batch={batch_id}" for batch_id in self.batch_ids()]
        ).drop("batch")

    def read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        """Read the given subdirectories of the table, with each row's batch ID in the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        if not subdirs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{subdir}" for subdir in subdirs))


class UpsertTable:
    """A merge-on-read table with one current row per key. Key columns must not be null.

    Rows are hashed into buckets (the `part` column) by the `found_by` columns, which default to the key. A batch
    contains only changed keys, and a sidecar index lists the batches in each bucket, so lookups and writes touch
    only the relevant buckets. A bucket that has accumulated `compact_after` batches is compacted on its next write,
    which bounds read amplification. Directories not referenced by the latest index may be deleted.

    A new table takes its bucket count from `spark.tickertone.upsertParts`, or else derives it from the number of
    shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        found_by: Sequence[str] | None = None,
        compact_after: int = 16,
    ) -> None:
        self._changes = AppendTable(
            spark, path, f"{schema}, is_deleted boolean, part int", split_by=["part"]
        )
        self.keys = list(keys)
        self.found_by = list(found_by or keys)
        self.compact_after = compact_after

    def next_batch_id(self) -> int:
        return self._changes.next_batch_id()

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no committed batches, or none earlier than `before` if given."""
        return not self._changes.batch_ids(before)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one before a batch, optionally filtered to `found_by` values in `matching`."""
        index = self._index(before)
        buckets = range(len(index))
        if matching is not None and any(index):
            buckets = matching.select(F.collect_set(self._part(index))).first()[0]
        changes = self._stored(index, buckets)
        if matching is not None:
            changes = changes.join(matching, matching.columns, "left_semi").select(
                *changes.columns
            )
        if any(len(index[bucket]) > 1 for bucket in buckets):
            changes = self._latest(changes)
        return changes.filter("NOT is_deleted").drop("is_deleted", "part", "batch")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes`. Rows whose optional `is_deleted` column is true are tombstones that delete their key."""
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", F.lit(False))
        index = self._index(batch_id)
        bucketed = changes.withColumn("part", self._part(index))
        changes, metrics = materialize_and_measure(bucketed, parts="collect_set(part)")
        if buckets_to_compact := {
            bucket
            for bucket in metrics["parts"]
            if len(index[bucket]) >= self.compact_after
        }:
            history = self._stored(index, buckets_to_compact).unionByName(
                changes.withColumn("batch", F.lit(batch_id))
            )
            # Keep this batch's tombstones so that every bucket in the index has a directory.
            changes = (
                self._latest(history)
                .filter(f"NOT is_deleted OR batch = {batch_id}")
                .drop("batch")
            )
        for bucket in metrics["parts"]:
            index[bucket] = (
                [batch_id]
                if bucket in buckets_to_compact
                else [*index[bucket], batch_id]
            )
        # Write the index first: it takes effect only once its batch is committed.
        folders.write_text(
            self._changes.spark, self._index_path(batch_id), json.dumps(index)
        )
        # Stateful streaming disables AQE, which the rebalance hint needs. Without it, every task writes to every bucket.
        with scoped_settings(
            changes.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self._changes.write(changes.hint("rebalance", "part"), batch_id)

    def merge(
        self,
        df: DataFrame,
        combine: Combine,
        batch_id: int,
        scope: Sequence[str] | None = None,
    ) -> None:
        """Merge incoming rows with the matching existing rows and write only the changes.

        `combine` reduces rows with the table's schema to one per key. An existing row matches if an incoming row
        has the same values in the `scope` columns (default: the key), and is deleted if `combine` drops it.
        """
        if self.is_new(batch_id):
            self.write(combine(df), batch_id)
            return
        incoming = materialize(combine(df))
        existing = materialize(
            self.read(
                batch_id, matching=incoming.select(*(scope or self.keys)).distinct()
            )
        )
        merged = combine(existing.unionByName(incoming)).select(*existing.columns)
        changes = merged.subtract(existing).withColumn("is_deleted", F.lit(False))
        if scope is not None:
            deleted = existing.join(merged, self.keys, "left_anti")
            changes = changes.unionByName(deleted.withColumn("is_deleted", F.lit(True)))
        self.write(changes, batch_id)

    def load_then_merge(
        self, df: DataFrame, combine: Combine, is_history: Column
    ) -> None:
        """Merge `df` as the next batch. For a new table, first load the `is_history` rows as a separate batch."""
        if self.is_new():
            self.merge(df.filter(is_history), combine, 0)
            df = df.filter(~is_history)
        self.merge(df, combine, self.next_batch_id())

    def _index(self, before: int | None) -> list[list[int]]:
        """Return the IDs of the batches that contain each bucket's rows."""
        spark = self._changes.spark
        if batch_ids := self._changes.batch_ids(before):
            return json.loads(folders.read_text(spark, self._index_path(batch_ids[-1])))
        n_buckets = spark.conf.get(
            "spark.tickertone.upsertParts",
            str(PARTS_PER_PARTITION * get_shuffle_partitions(spark)),
        )
        return [[] for _ in range(int(n_buckets))]

    def _index_path(self, batch_id: int) -> str:
        return f"{self._changes.path}/_index/{batch_id}.json"

    def _part(self, index: list[list[int]]) -> Column:
        # Cast to string so that equal numbers of different widths (e.g. int and bigint) hash to the same bucket.
        return F.pmod(
            F.hash(*(F.col(name).cast("string") for name in self.found_by)),
            F.lit(len(index)),
        )

    def _stored(self, index: list[list[int]], buckets: Iterable[int]) -> DataFrame:
        return self._changes.read_folders(
            [
                f"batch={batch_id}/part={bucket}"
                for bucket in buckets
                for batch_id in index[bucket]
            ]
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        return (
            changes.withColumn("age", F.row_number().over(latest_first_window))
            .filter("age = 1")
            .drop("age")
        )
