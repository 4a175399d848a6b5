"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow import catalog
from tillflow.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement from the query catalog in DuckDB."""
    return run_sql(catalog.load_sql_statements()[query_name], data_dir)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, with timestamps in UTC regardless of the local zone."""
    columns = (column.to_pylist() for column in _as_arrow(result).columns)
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by null positions, then non-float values, then floats."""

    def sort_key(row):
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
        return [value is None for value in row], non_floats, floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    actual_table = _as_arrow(actual)
    assert _column_types(actual_table) == _column_types(expected)
    actual_rows = to_sorted_rows(actual_table)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
