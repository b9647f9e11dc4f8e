"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from growthledger.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if table in sql:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert rows match in any order: doubles within the relative tolerance, other types exactly."""
    float_mask = [data_type == "double" for _, data_type in actual_df.dtypes]

    def sort_key(row: Sequence) -> list:
        non_floats = [value for value, is_float in zip(row, float_mask) if not is_float]
        floats = [
            value and _coarse(value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return [(value is None, value) for value in non_floats + floats]

    def values_match(actual_value, expected_value, is_float: bool) -> bool:
        if not is_float or actual_value is None or expected_value is None:
            return actual_value == expected_value
        both_nan = math.isnan(actual_value) and math.isnan(expected_value)
        return both_nan or math.isclose(
            actual_value, expected_value, rel_tol=tolerance, abs_tol=1e-13
        )

    actual_rows = sorted(collect_rows(actual_df), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row, float_mask)
        )
        assert (
            is_match
        ), f"{actual_df.columns}\n   found {actual_row}\nexpected {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual_df.columns == columns, f"{actual_df.columns} are not {columns}"
    assert_rows(actual_df, rows)


def _coarse(value: float) -> float:
    return -1.23e308 if math.isnan(value) else float(f"{value:.6g}")
