"""Compare a query's result against its reference SQL implementation."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _is_timestamp(column: pa.ChunkedArray) -> bool:
    return pa.types.is_timestamp(column.type)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (2, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (c.cast(pa.int64()) if _is_timestamp(c) else c).to_pylist()
        for c in table.columns
    ]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-13, abs_tol=1e-9
        )
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    for name in actual.column_names:
        assert actual[name].type.id == expected[name].type.id, name
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"{row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows
