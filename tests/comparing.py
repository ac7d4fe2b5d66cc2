"""Helpers for comparing Spark results with DuckDB results or literal rows, as multisets."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = to_tuples(rows)
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for got, wanted in zip(extra, missing):
        assert all(map(_is_close, got, wanted)), f"got {got}, wanted {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted


def get_parquet_size_bytes(folder: Path) -> int:
    """Return the total size in bytes of all Parquet files under ``folder``."""
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))
