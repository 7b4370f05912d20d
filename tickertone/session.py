"""SparkSession setup and the shared checkpoint directory for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For `file:` paths only: skip the hidden checksum files, which take as long to create as the data files.
LOCAL_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Opening a file costs more than writing a few rows to it, so avoid coalescing small outputs into a single task.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tickertone").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC so that day boundaries match the UTC timestamps in all tables."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `scoped_settings`, but skip keys that are already set on the session."""
    return scoped_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def fixed_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply settings for a loop that joins to the same table in every iteration and salts hot keys itself.

    With adaptive query execution (AQE) off, a checkpoint preserves its partitioning, so the table is shuffled only once.
    """
    return scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            # Let identical stages reuse the same generated class.
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickertone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/tickertone-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that the result can be reused and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for loop state that is self-joined in every iteration.

    A checkpoint inherits the optimizer's size estimate, whose digit count multiplies with every self-join until
    planning takes minutes. Reading back from Parquet resets the estimate to the size of the files.
    """
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.options(**LOCAL_FILE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the named SQL aggregates over them in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(f"{expression} AS {name}") for name, expression in metrics.items()
    ]
    return materialize_fn(rows.observe(observation, *aggregates)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    The threads share the session config, so writer settings are applied once here for all of them.
    Each thread also inherits the caller's context variables, so all contribute to the same report of skipped input.
    """
    with default_settings(spark, MANY_FILES_SETTINGS), ThreadPoolExecutor(
        len(actions)
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions. If unset, local sessions default to one per core."""
    key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(key, None) is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return int(spark.conf.get(key))
