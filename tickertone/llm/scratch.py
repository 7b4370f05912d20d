"""Intermediate tables on shared storage that truncate lineage, survive executor loss and free disk space early."""

from __future__ import annotations

import uuid
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickertone.session import LOCAL_FILE_OPTIONS, default_settings, resolve_output_dir
from tickertone.sources import folders

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# A single value can be several megabytes, so the writer checks its buffer size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").options(**_PARQUET_OPTIONS, **LOCAL_FILE_OPTIONS)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _WRITE_CONF):
        _parquet_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table that outlives any scratch space, so returned results can depend on it."""
    return _write_and_reload(df, resolve_output_dir(df.sparkSession, None))


class ScratchSpace:
    """Context manager for temporary tables. Each gets a new directory, and only those directories are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        self.discard(*self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary Parquet table."""
        path = resolve_output_dir(self._spark, None)
        table = _write_and_reload(df, path)
        self._paths[table] = path
        return table

    def store_by(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Materialize `df` as a bucketed table, so joins and aggregations on `key` do not shuffle it."""
        path = resolve_output_dir(self._spark, None)
        table_name = f"tickertone_{uuid.uuid4().hex}"
        with default_settings(self._spark, _WRITE_CONF):
            _parquet_writer(df).bucketBy(n_buckets, key).saveAsTable(
                table_name, path=folders.qualify_path(self._spark, path)
            )
        table = self._spark.table(table_name)
        self._paths[table], self._names[table] = path, table_name
        return table

    def append(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Append `df` to a table created by `store_by` and return the updated table."""
        table_name = self._names[table]
        with default_settings(self._spark, _WRITE_CONF):
            df.write.insertInto(table_name)
        updated_table = self._spark.table(table_name)
        self._paths[updated_table], self._names[updated_table] = self._paths.pop(
            table
        ), self._names.pop(table)
        return updated_table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables from this scratch space. They must not be read afterwards."""
        for table in tables:
            if table in self._names:
                self._spark.sql(f"DROP TABLE {self._names.pop(table)}")
            file_system, location = folders.get_fs_and_path(
                self._spark, self._paths.pop(table)
            )
            file_system.delete(location, True)
