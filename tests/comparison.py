"""Order-insensitive comparison of query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, column order, types and rows as `sql`."""
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, [tuple(row.values()) for row in expected.to_pylist()])


def assert_same_rows(result: DataFrame, expected: list[tuple]) -> None:
    rows = rows_of(result)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(rows, expected_rows):
        assert _is_close(row, expected_row), f"{row} instead of {expected_row}"


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    return sorted(
        (tuple(row.values()) for row in result.toArrow().to_pylist()), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by non-float values first, so that floating-point error rarely changes the order."""
    exact_values = [value for value in row if not _contains_float(value)]
    rounded_floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return repr(exact_values), repr(rounded_floats)


def _contains_float(value: object) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(one: object, other: object) -> bool:
    if one == other:
        return True
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=2e-7, abs_tol=1e-10)
    return False
