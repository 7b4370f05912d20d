"""Structured Streaming helpers to read tables, deduplicate rows and write micro-batches by batch ID."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.session import default_settings, get_shuffle_partitions, use_utc
from tickertone.sources import folders
from tickertone.sources.schemas import SEARCH_RESPONSES, Table
from tickertone.sources.tables import JSON_OPTIONS, parquet_path

# State is unbounded without a watermark, so store it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores files over a week older than the newest one, which can drop late-arriving data.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the polling interval for new files.

    If `poll_seconds` is unset, the job processes all available files and then stops.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, input_dir: str, table: Table, pace: Pace
) -> DataFrame:
    """Read a Parquet table as a stream. Search responses fall back to JSON if no Parquet table exists."""
    use_utc(spark)
    reader = spark.readStream.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).schema(table.schema)
    if table is SEARCH_RESPONSES and not folders.exists(
        spark, parquet_path(input_dir, table)
    ):
        folders.require_exists(spark, input_dir)
        return reader.options(**JSON_OPTIONS).json(input_dir)
    folders.require_exists(spark, parquet_path(input_dir, table))
    # Use a glob pattern so the table can be either a single file or a directory.
    return reader.parquet(f"{input_dir}/{{{table.name}.parquet}}")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if all its occurrences have the same micro-batch timestamp.
    """
    return (
        df.withColumn("arrived_at", F.current_timestamp())
        .groupBy(*df.columns)
        .agg(F.expr("min(arrived_at) = max(arrived_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_stream_for_join(df: DataFrame) -> DataFrame:
    """Deduplicate a stream that feeds a join.

    Spark does not allow the join after a streaming aggregation, so `deduplicate_stream` cannot be used.
    Instead, rows are deduplicated within each Arrow batch before the `dropDuplicates` shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    pace: Pace,
    mode: str = "update",
) -> None:
    """Call `write_batch` with each micro-batch and its batch ID. On restart, Spark replays any uncommitted batch."""
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(write_batch).outputMode(mode).trigger(**trigger)
    )
    state_partition_settings = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(df.sparkSession))
    }
    with default_settings(df.sparkSession, STATE_SETTINGS | state_partition_settings):
        query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    query.awaitTermination()
