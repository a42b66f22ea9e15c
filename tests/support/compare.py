"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS

Result = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str, **views: pa.Table) -> pa.Table:
    """Run DuckDB SQL on a data directory, with ``views`` adding to or overriding its tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - views.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_tuples(result: Result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def _sort_key(row: tuple) -> list:
    return [
        (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row} !=\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: Result, sql: str, data_dir: str, **views: pa.Table
) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir, **views)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    return actual.num_rows


def read_stored_rows(table_dir: Path) -> list[tuple]:
    """Read the rows of a Parquet table in file order, excluding partition columns."""
    paths = sorted(
        path
        for path in table_dir.rglob("part-*.parquet")
        if "_pending" not in path.parts
    )
    return [
        row for path in paths for row in collect_tuples(pq.ParquetFile(path).read())
    ]


def list_data_files(table_dir: Path) -> set[str]:
    """List a table's Parquet files. Rewriting a partition produces new file names."""
    return {
        str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*.parquet")
    }
