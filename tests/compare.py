"""Helpers to run DuckDB SQL on a data directory and compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cinegrove.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _sort_key(row: dict) -> tuple:
    """Sort by exactly compared columns first, so rounding errors cannot misalign the rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        value for value in values if not isinstance(value, float | list | dict)
    ]
    return repr(exact_values), repr(values)


def _is_close(one, other) -> bool:
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _is_close(one[key], other[key]) for key in one
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates, with floats within 1e-9."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
