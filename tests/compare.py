"""Test helpers for comparing job results and output files with expected data."""

from __future__ import annotations

import csv
import gzip
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.sources.tables import SCHEMAS, table_path


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual_table.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert_same_rows(_table_to_rows(actual_table), _table_to_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def read_csv_parts(directory: str) -> list[list[list[str]]]:
    """Read the rows of each CSV part file under a directory, in file name order, without using Spark."""

    def read_rows(path: Path) -> list[list[str]]:
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", encoding="utf-8", newline=""
        ) as file:
            return list(csv.reader(file))

    return [read_rows(path) for path in sorted(Path(directory).rglob("part-*"))]


def read_csv_rows(directory: str, header: list[str] | None = None) -> list[list[str]]:
    """Read all CSV data rows under a directory. If a header is given, every part file must start with it."""
    parts = read_csv_parts(directory)
    assert parts, f"{directory} holds no part files"
    assert header is None or all(part[0] == header for part in parts)
    return [row for part in parts for row in part[1 if header else 0 :]]
