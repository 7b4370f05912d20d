"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickertone.sources import schemas
from tickertone.sources.schemas import Table

TABLES = [table for table in vars(schemas).values() if isinstance(table, Table)]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def append_rows(
    folder: Path, table: Table, rows: Iterable[Mapping | tuple] | pa.Table
) -> str:
    """Append one Parquet file to a table in `folder`. Missing columns are written as null."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in table.types.items()]
        )
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        rows = pa.Table.from_pylist(records, schema)
    path = folder / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def load_rows(folder: str | Path, table: Table) -> pa.Table:
    return pq.read_table(Path(folder) / f"{table.name}.parquet")


def query_duckdb(sql: str, folder: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in `folder`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (Path(folder) / f"{table.name}.parquet").exists():
                connection.register(table.name, load_rows(folder, table))
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_to_naive_utc, row)) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match, ignoring order. Also compare column names if `expected` is an Arrow table."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    left, right = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert _is_close(
            left_row, right_row, tolerance
        ), f"{left_row} != {right_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(
        right
    ), f"surplus rows, such as {max(left, right, key=len)[-1]}"


def get_executed_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records of all CSV files under `folder` in path order, without using Spark."""
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [None if isinstance(value, float | list) else value for value in row]
    return repr(exact_values), [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return left == right
