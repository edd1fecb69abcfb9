"""Helpers for querying the shop tables with DuckDB and comparing results, ignoring row order."""

import math
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert actual_table.column_names == expected_table.column_names
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_rows_equal(actual_table, to_tuples(expected_table))


def _get_column_types(table: pa.Table) -> list:
    return [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change how rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [value for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
