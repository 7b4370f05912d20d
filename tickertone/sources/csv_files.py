"""CSV options that round-trip arbitrary text, and a reader that resolves columns by header name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.skew import join_lookup
from tickertone.session import materialize_and_measure
from tickertone.sources import folders

# Quotes are escaped by doubling and backslashes are literal. Values may contain line breaks and surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

_UNQUOTED_COMMA = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def file_name_of(path: Column | str) -> Column:
    """Extract the URL-decoded file name from a path reported by Spark."""
    return _unescape(F.substring_index(path, "/", -1))


def partition_value(key: str) -> Column:
    """Extract the value of the `key=value` partition from the `path` column, or null if it is absent."""
    pattern = f"/{key}=([^/]*)/"
    value = F.replace(
        _unescape(F.regexp_extract("path", pattern, 1)),
        F.lit("__HIVE_DEFAULT_PARTITION__"),
    )
    return F.when(F.col("path").rlike(pattern), folders.decode_folder_name(value))


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list the `path` and `file_name` of the files in a folder without opening them."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter=pattern)
        .load(path)
    )
    return files.select("path", F.substring_index("path", "/", -1).alias("file_name"))


def _unescape(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


class CsvFiles:
    """Reader for the CSV files under a path, whose headers may differ.

    Exports of the same table vary in column count and order, but Spark applies a schema by position.
    Each record is therefore joined to its file's header so that `cell` can look up values by name.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        header_lines = (
            self._reader()
            .text(path)
            .filter("_metadata.file_block_start = 0")
            .selectExpr(
                "_metadata.file_path AS url",
                "value",
                "monotonically_increasing_id() AS line_no",
            )
            .groupBy("url")
            .agg(F.expr("min_by(value, line_no) AS line"))
        )
        names = F.transform(
            F.split("line", _UNQUOTED_COMMA),
            lambda name: F.translate(name, '"\ufeff', ""),
        )
        self.files, metrics = materialize_and_measure(
            header_lines.select(
                "url",
                _unescape("url").alias("path"),
                file_name_of("url").alias("file_name"),
                names.alias("header"),
            ),
            width="max(size(header))",
        )
        if metrics["width"] is None:
            raise FileNotFoundError(
                f"neither the expected Parquet table nor CSV files found in {path}"
            )
        self._width = metrics["width"]

    def records(self) -> DataFrame:
        """Return each record's `cells` with the `path`, `file_name`, `header` and `modified_at` of its file."""
        cell_columns = [f"cell_{position}" for position in range(self._width)]
        reader = self._reader().schema(
            ", ".join(f"{column} string" for column in cell_columns)
        )
        cells = (
            reader.options(**CSV_OPTIONS)
            .csv(self._path)
            .selectExpr(
                "_metadata.file_path AS url",
                "_metadata.file_modification_time AS modified_at",
                f"array({', '.join(cell_columns)}) AS cells",
            )
        )
        return join_lookup(cells, self.files, ["url"])

    def header_names(self, limit: int) -> list[str]:
        """Return up to `limit` distinct column names across all headers, ordered by earliest position."""
        names = (
            self.files.selectExpr("posexplode(header)")
            .groupBy("col")
            .agg(F.min("pos").alias("first"))
        )
        return [row.col for row in names.orderBy("first", "col").take(limit)]

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(
            recursiveFileLookup="true", pathGlobFilter="*.csv"
        )


def suppress_header_warnings(spark: SparkSession) -> None:
    """Suppress the header/schema mismatch warning that Spark logs for every file `CsvFiles` reads."""
    configurator = spark._jvm.org.apache.logging.log4j.core.config.Configurator
    configurator.setLevel("org.apache.spark.sql.catalyst.csv.CSVHeaderChecker", "ERROR")


def cell(name: Column | str) -> Column:
    """Return a record's value for the header `name`, or null if its file has no such column."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def has_columns(names: Iterable[str]) -> Column:
    """Check whether the header of a record's file contains all the given columns."""
    return F.size(F.array_except(F.lit(list(names)), "header")) == 0
