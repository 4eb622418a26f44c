"""Helpers for comparing Spark results with DuckDB query results and literal rows."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"
    assert len(actual_rows) == len(expected_rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as :func:`collect_sorted_rows`: ascending, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    )
    return sort_rows(zip(*columns, strict=True))


def _normalize_value(column: str, value: object) -> object:
    if column == "event_json":
        return repr(
            json.loads(value, parse_float=lambda number: Decimal(number).normalize())
        )
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )
