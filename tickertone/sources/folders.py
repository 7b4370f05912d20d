"""Helpers for paths, small files and folder name encoding on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ENCODED_PREFIX = "utf8~"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, so that every node and library resolves it the same way."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Fail fast if an input path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Check whether the folder contains Spark's `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_completed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the immediate subfolders of `path` that have a `_SUCCESS` marker."""
    file_system, marker_glob = get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def is_local(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is on a local or mounted disk."""
    return get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def supports_unicode_names(spark: SparkSession, path: str) -> bool:
    """Check whether `path` supports non-ASCII names. Local paths require a JVM started with a UTF-8 locale."""
    return (
        not is_local(spark, path)
        or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


def encode_folder_name(column: str) -> Column:
    """Encode a value as a folder name for paths without Unicode support. ASCII values are unchanged."""
    return F.expr(
        f"if(octet_length({column}) = length({column}), {column}, '{_ENCODED_PREFIX}' || url_encode({column}))"
    )


def decode_folder_name(name: Column) -> Column:
    """Decode a name produced by `encode_folder_name`."""
    return F.when(
        name.startswith(_ENCODED_PREFIX),
        F.url_decode(F.substr(name, F.lit(len(_ENCODED_PREFIX) + 1))),
    ).otherwise(name)
