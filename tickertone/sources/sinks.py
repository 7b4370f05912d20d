"""Writers for results, reports and quarantined rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.java_classes import compile_and_register_class
from tickertone.session import (
    LOCAL_FILE_OPTIONS,
    MANY_FILES_SETTINGS,
    default_settings,
    materialize,
    get_shuffle_partitions,
)
from tickertone.sources import folders
from tickertone.sources.csv_files import CSV_OPTIONS, list_files, partition_value

# Spark's CSV reader parses both missing values and quoted empty strings as null unless `nullValue` is
# set to something else. No writer ever emits this sentinel.
_NULL_SENTINEL = "\ufdd0null\ufdd1"

_HAS_LOCAL_FILES = "spark.tickertone.hasLocalFiles"
_registration_lock = threading.Lock()


def write_table(df: DataFrame, path: str, *, varied: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table and read it back. High-cardinality columns in `varied` skip dictionary encoding."""
    df.write.mode("overwrite").options(
        **LOCAL_FILE_OPTIONS, **_no_dictionary_options(varied)
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _no_dictionary_options(columns: Sequence[str]) -> dict[str, str]:
    """Return options that disable dictionary encoding, which Parquet otherwise tries in every file before falling back."""
    return {f"parquet.enable.dictionary#{column}": "false" for column in columns}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files, each with a header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, **LOCAL_FILE_OPTIONS).csv(path)


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a human-readable CSV report under `output_dir/reports`."""
    write_csv(df, f"{output_dir}/reports/{name}")


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    *,
    file_format: str = "csv",
    mode: str = "overwrite",
    keep_other_partitions: bool = True,
    replaces: Callable[[], DataFrame] | None = None,
    order: Sequence[str] = (),
    hidden: Sequence[str] = (),
    varied: Sequence[str] = (),
) -> None:
    """Write `df` partitioned on the `by` columns, splitting large partitions across multiple tasks.

    With `order`, each partition is sorted across its files in file name order. Range partitioning scans `df`
    twice, so it should be materialized. The `hidden` columns are used only for sorting and are not written.
    `varied` lists high-cardinality columns, as in `write_table`.

    `replaces` returns the partition values present in this run's input. Any existing partition among them that
    receives no rows is overwritten with an empty file, so stale results are not mistaken for current output.
    """
    spark = df.sparkSession
    if not folders.exists(spark, path):
        # There is nothing to replace. Overwrite mode would stage every partition, then move them all on one thread.
        mode = "append"
    elif replaces is not None:
        empty_partitions = replaces().select(*by).subtract(df.select(*by))
        _write_empty_partitions(
            df.drop(*by, *hidden).limit(0), path, empty_partitions, file_format
        )
    if not folders.supports_unicode_names(spark, path):
        df = df.withColumns({key: folders.encode_folder_name(key) for key in by})
    if order:
        range_partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(spark), *by, *order
        )
        output_df = range_partitioned_df.sortWithinPartitions(*by, *order).drop(*hidden)
    else:
        output_df = df.hint("rebalance", *by)
    writer = (
        output_df.write.format(file_format)
        .mode(mode)
        .partitionBy(*by)
        .options(**_many_files_options(spark, path))
    )
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    if file_format == "csv":
        writer.options(**CSV_OPTIONS)
    else:
        writer.options(**_no_dictionary_options(varied))
    with default_settings(spark, MANY_FILES_SETTINGS):
        writer.save(path)


def _many_files_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return writer options that avoid forking a process per local file, which takes longer than the write itself."""
    if not folders.is_local(spark, path):
        return LOCAL_FILE_OPTIONS
    with _registration_lock:
        if spark.conf.get(_HAS_LOCAL_FILES, None) is None:
            spark._jsc.hadoopConfiguration().setClassLoader(
                compile_and_register_class(spark, __package__, "LocalFiles")
            )
            spark.conf.set(_HAS_LOCAL_FILES, "true")
    return LOCAL_FILE_OPTIONS | {"fs.file.impl": "tickertone.LocalFiles"}


def list_partitions(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame:
    """List the `by` values and `folder` of each partition written by `write_partitioned`, including empty ones."""
    partition_columns = (partition_value(key).alias(key) for key in by)
    return (
        list_files(spark, path)
        .select(
            *partition_columns, F.regexp_replace("path", "/[^/]*$", "").alias("folder")
        )
        .distinct()
    )


def _write_empty_partitions(
    empty_df: DataFrame, path: str, partitions: DataFrame, file_format: str
) -> None:
    """Clear stale partitions one write at a time, since dynamic overwrite only replaces those that receive rows."""
    stale_partitions = list_partitions(
        empty_df.sparkSession, path, partitions.columns
    ).join(partitions, partitions.columns)
    writer = (
        empty_df.write.format(file_format)
        .mode("overwrite")
        .options(**CSV_OPTIONS, **LOCAL_FILE_OPTIONS)
    )
    for partition in materialize(stale_partitions).toLocalIterator():
        writer.save(partition.folder)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: Sequence[str],
    file_format: str = "csv",
) -> DataFrame:
    """Read `write_partitioned` output, keeping empty strings distinct from nulls, including in partition values."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        reader.options(**CSV_OPTIONS, lineSep="\n", nullValue=_NULL_SENTINEL)
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        )
    }
    with default_settings(spark, discovery_settings):
        df = reader.load(path)
    partition_columns = {
        key: folders.decode_folder_name(F.coalesce(key, F.lit(""))) for key in by
    }
    return df.withColumns(partition_columns).select(*schema.names)
