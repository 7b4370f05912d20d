"""Read input tables from Parquet or from raw exported and downloaded files.

A table `name` is read from `folder/name.parquet` if that exists. Otherwise the folder is searched for:

    news                {feed}_{topic}[_...].csv
    keywords            {topic}.txt
    prices              {market}[_...].csv
    prepared news       {feed}_{topic}[_...]_full.csv
    returns             [{study}/]{any}_{any}_{market}.csv
    sentiment           [{study}/]Sentiment_{feed}_{market}[_...][_all].csv
    search responses    *.json, one response per line

Partitioned CSV output (`feed=.../topic=...`, `market=...`) is also supported, so one job's output can be
the next job's input. A study is named after its path relative to the input folder, and files at the top
level of the input folder belong to the `default` study.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import file_feed, file_name_field, file_topic, is_missing
from tickertone.session import use_utc
from tickertone.sources import folders
from tickertone.sources.csv_files import (
    CsvFiles,
    cell,
    file_name_of,
    has_columns,
    list_files,
    partition_value,
)
from tickertone.sources.left_out import report_input_issues
from tickertone.sources.schemas import (
    DAILY_RETURNS,
    DAILY_SENTIMENT,
    FEED_TABLES,
    FILTER_KEYWORDS,
    PRICE_QUOTES,
    SEARCH_RESPONSES,
    Table,
)

JSON_OPTIONS = {"pathGlobFilter": "*.json", "mode": "FAILFAST"}
RAW_NEWS_COLUMNS = ["table_name", "file_name", "title", "raw_date", "link"]
DEFAULT_STUDY = "default"

# Maximum number of extra CSV columns kept as table columns. The rest are packed into a single JSON map.
NAMED_COLUMNS = 200

# One or more folders, or None to default to the job's input folder.
Folders = str | Sequence[str] | None


def parquet_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT CAST(NULL AS struct<{schema}>) AS row WHERE false"
    ).select("row.*")


def read_table(
    spark: SparkSession, folder: str, table: Table, *, on_all_cores: bool = False
) -> DataFrame:
    """Read `table` from `folder` with its declared schema.

    Set `on_all_cores` before expensive per-row work to repartition a Parquet table that has too few splits.
    """
    use_utc(spark)
    if folders.exists(spark, parquet_path(folder, table)):
        df = spark.read.schema(table.schema).parquet(parquet_path(folder, table))
        parallelism = spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if on_all_cores and 2 * df.rdd.getNumPartitions() <= parallelism
            else df
        )
    folders.require_exists(spark, folder)
    if table is SEARCH_RESPONSES:
        return spark.read.schema(table.schema).options(**JSON_OPTIONS).json(folder)
    if table is FILTER_KEYWORDS:
        return _read_keyword_files(spark, folder)
    return _read_exports(spark, folder, table)


def list_datasets(
    spark: SparkSession, folder: str, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the given path-derived columns for all input files, including empty ones."""
    if folders.exists(spark, parquet_path(folder, table)):
        return read_table(spark, folder, table).select(*columns)
    metadata_columns = _file_metadata_columns(spark, folder, table)
    files = CsvFiles(spark, folder).files.filter(has_columns(table.essential_headers))
    return files.select(*(metadata_columns[column].alias(column) for column in columns))


def read_keywords(
    spark: SparkSession, input_dir: str, keyword_dir: str | None = None
) -> DataFrame:
    """Read keywords from `keyword_dir`, defaulting to the keyword table in `input_dir` if it exists."""
    if keyword_dir is None and not folders.exists(
        spark, parquet_path(input_dir, FILTER_KEYWORDS)
    ):
        return empty_table(spark, FILTER_KEYWORDS.schema)
    return read_table(spark, keyword_dir or input_dir, FILTER_KEYWORDS)


def read_daily_sentiment(
    spark: SparkSession, source: str | Sequence[str], study: str | None = None
) -> DataFrame:
    """Read daily average sentiment from one or more folders, excluding per-title files."""
    dfs = (
        read_table(spark, folder, DAILY_SENTIMENT)
        for folder in ([source] if isinstance(source, str) else source)
    )
    return _override_study(
        reduce(DataFrame.union, dfs).filter("kind = 'daily'").drop("kind"), study
    )


def read_returns(
    spark: SparkSession, folder: str, study: str | None = None
) -> DataFrame:
    """Read daily returns from a folder."""
    return _override_study(read_table(spark, folder, DAILY_RETURNS), study)


def read_returns_and_sentiment(
    spark: SparkSession,
    input_dir: str,
    sentiment_dir: Folders = None,
    study: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read returns and sentiment to be joined by study, reporting sentiment series whose study has no returns."""
    returns = read_returns(spark, input_dir, study)
    sentiment = read_daily_sentiment(spark, sentiment_dir or input_dir, study)
    series_counts = sentiment.groupBy("study", "feed", "market").count()
    unmatched_df = series_counts.join(
        returns.select("study").distinct(), "study", "left_anti"
    )
    issue_expr = "concat('no returns in its study ', study)"
    report_input_issues(
        unmatched_df.selectExpr(
            "concat('sentiment ', feed, ' ', market)", issue_expr, "count"
        )
    )
    return returns, sentiment


def _override_study(df: DataFrame, study: str | None) -> DataFrame:
    """Assign all rows to `study` if given, regardless of their source path."""
    return df if study is None else df.withColumn("study", F.lit(study))


def read_raw_news(spark: SparkSession, folder: str) -> DataFrame:
    """Read all news files into the string columns table_name, file_name, title, raw_date and link.

    `table_name` is the table whose schema the file matches. It is null if a CSV file does not match the
    schema of the feed in its name.
    """
    parquet_tables = _find_news_tables(spark, folder)
    if not parquet_tables:
        return _read_news_exports(spark, folder)
    exports = list_files(spark, folder, "*.csv")
    if exports.inputFiles():
        report_input_issues(
            exports.selectExpr(
                "path",
                "'not read as news, since the folder has Parquet tables'",
                "NULL",
            )
        )
    return reduce(
        DataFrame.union,
        (
            to_raw_news(read_table(spark, folder, table), table)
            for table in parquet_tables.values()
        ),
    )


def list_news_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """List the (feed, topic) of each raw news file that matches its feed's schema, including empty files."""
    if parquet_tables := _find_news_tables(spark, folder):
        dfs = (
            read_table(spark, folder, table).filter(file_feed() == feed)
            for feed, table in parquet_tables.items()
        )
        return reduce(
            DataFrame.union, (df.select(file_feed(), file_topic()) for df in dfs)
        )
    files = CsvFiles(spark, folder).files.withColumn("file_name", _news_file_name())
    return files.filter(
        reduce(Column.__or__, map(_matches_feed_schema, FEED_TABLES))
    ).select(file_feed(), file_topic())


def _find_news_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    return {
        feed: table
        for feed, table in FEED_TABLES.items()
        if folders.exists(spark, parquet_path(folder, table))
    }


def _matches_feed_schema(feed: str) -> Column:
    return (file_feed() == feed) & has_columns(FEED_TABLES[feed].essential_headers)


def to_raw_news(df: DataFrame, table: Table) -> DataFrame:
    """Convert a news table to the schema returned by `read_raw_news`."""
    cast_exprs = (f"string({column})" for column in table.essential)
    return df.selectExpr(f"'{table.name}'", "file_name", *cast_exprs).toDF(
        *RAW_NEWS_COLUMNS
    )


def _read_news_exports(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    folders.require_exists(spark, folder)
    feed_projections = [
        F.when(
            _matches_feed_schema(feed),
            F.array(F.lit(table.name), *map(cell, table.essential_headers)),
        )
        for feed, table in FEED_TABLES.items()
    ]
    return (
        CsvFiles(spark, folder)
        .records()
        .withColumn("file_name", _news_file_name())
        .withColumn("row", F.coalesce(*feed_projections))
        .selectExpr("row[0]", "file_name", "row[1]", "row[2]", "row[3]")
        .toDF(*RAW_NEWS_COLUMNS)
    )


def _read_keyword_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    lines = F.split(
        F.regexp_replace("value", r"^\ufeff|(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n"
    )
    numbered_lines = files.select(
        file_name_of("_metadata.file_path").alias("file_name"), F.posexplode(lines)
    )
    return numbered_lines.selectExpr(
        "file_name", "bigint(pos + 1) AS line_no", "col AS keyword"
    )


def _read_exports(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    exports = CsvFiles(spark, folder)
    has_required_columns = has_columns(table.essential_headers)
    n_valid, n_invalid = exports.files.select(
        F.count_if(has_required_columns), F.count_if(~has_required_columns)
    ).first()
    if not n_valid:
        raise ValueError(
            f"no CSV file in {folder} has the columns {table.essential_headers}"
        )
    if n_invalid:
        report_input_issues(
            exports.files.filter(~has_required_columns).selectExpr(
                "path", f"'lacks a column of {table.name}'", "NULL"
            )
        )

    records = exports.records().filter(has_required_columns)
    for feed, feed_table in FEED_TABLES.items():
        if table is feed_table:
            records = records.withColumn("file_name", _news_file_name()).filter(
                file_feed() == feed
            )
    _report_cast_failures(records, table)
    column_exprs = _file_metadata_columns(spark, folder, table) | {
        column: _cast_text(cell(header), table.types[column])
        for column, header in table.headers.items()
    }
    columns = [column_exprs[column].alias(column) for column in table.types]
    return records.select(
        *columns, *(_extra_columns(exports, table) if table.keeps_other_columns else ())
    )


def _extra_columns(exports: CsvFiles, table: Table) -> list[Column]:
    known_names = {
        "",
        *(name.lower() for name in (*table.headers.values(), *table.types)),
    }
    header_names = exports.header_names(NAMED_COLUMNS + 1)
    extra_names = [
        name for name in header_names[:NAMED_COLUMNS] if name.lower() not in known_names
    ]
    columns = [cell(name).alias(name) for name in extra_names]
    if len(header_names) > NAMED_COLUMNS:
        overflow_names = F.array_except(
            "header", F.lit([*table.headers.values(), *extra_names])
        )
        columns.append(
            F.to_json(
                F.map_from_arrays(overflow_names, F.transform(overflow_names, cell))
            ).alias("other_columns")
        )
    return columns


def _report_cast_failures(records: DataFrame, table: Table) -> None:
    """Report the number of non-missing values that become null when cast, per file and column."""
    cast_types = {
        header: table.types[column]
        for column, header in table.headers.items()
        if table.types[column] != "string"
    }
    failure_exprs = [
        F.when(
            ~is_missing(cell(header)) & _cast_text(cell(header), data_type).isNull(),
            f"unreadable {header}",
        )
        for header, data_type in cast_types.items()
    ]
    if failure_exprs:
        failures = records.select(
            "path", F.explode(F.array_compact(F.array(*failure_exprs))).alias("problem")
        )
        report_input_issues(failures.groupBy("path", "problem").count())


def _cast_text(text: Column, data_type: str) -> Column:
    if data_type == "double":
        return F.nanvl(text.try_cast("double"), F.lit(None))
    if data_type == "bigint":
        # Exports format integers as floats (`12.0`) when the column contains nulls.
        return F.substring_index(text, ".", 1).try_cast("bigint")
    return text.try_cast(data_type)


def _news_file_name() -> Column:
    name_from_partitions = F.concat(
        partition_value("feed"), F.lit("_"), partition_value("topic"), F.lit(".csv")
    )
    return F.coalesce(name_from_partitions, "file_name")


def _study_of_file(spark: SparkSession, folder: str) -> Column:
    """Derive the study from a file's parent path relative to the input folder, ignoring partition folders."""
    root = folders.qualify_path(spark, folder).split(":", 1)[1].strip("/")
    relative_path = F.substr(
        F.regexp_replace("path", "^[^:]*:/+", ""), F.lit(len(root) + 1)
    )
    study_path = F.regexp_replace(relative_path, r"/[^/]*=[^/]*|/[^/]*\z", "")
    return F.coalesce(
        F.nullif(F.substr(study_path, F.lit(2)), F.lit("")), F.lit(DEFAULT_STUDY)
    )


def _file_metadata_columns(
    spark: SparkSession, folder: str, table: Table
) -> dict[str, Column]:
    """Build the columns derived from an exported file's name, path or modification time."""
    market = file_name_field(1 if table is PRICE_QUOTES else 3)
    is_per_title = F.col("file_name").contains("_all") | has_columns(["Title"])
    return {
        "file_name": F.col("file_name"),
        "study": _study_of_file(spark, folder),
        "feed": F.coalesce(partition_value("feed"), F.lower(file_name_field(2))),
        "market": F.coalesce(
            partition_value("market"), partition_value("topic"), market
        ),
        "kind": F.when(is_per_title, "all").otherwise("daily"),
        "loaded_at": F.col("modified_at"),
        "retrieved_at": F.col("modified_at"),
    }
