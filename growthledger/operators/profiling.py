"""Completeness profiling. Null and NaN count as missing; empty strings and infinities do not."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Build a predicate that all ``columns`` are non-missing; true if no columns are given."""
    types = dict(df.dtypes)
    return expr(
        " AND ".join(_is_present_sql(name, types[name]) for name in columns) or "true"
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count and non-missing count in one pass."""
    return df.agg(profile_entries(df).alias("entries")).select(inline("entries"))


def profile_entries(df: DataFrame, within: str | None = None) -> Column:
    """Build the :func:`profile` rows as one expression that can share a pass with other aggregates.

    If ``within`` names a struct column, its non-null values are treated as the rows of ``df``.
    """
    entries = [
        struct(
            lit(name).alias("column_name"),
            expr(f"{position} AS position"),
            lit(data_type).alias("data_type"),
            expr(f"count({within or '*'}) AS row_count"),
            expr(
                f"count_if({_is_present_sql(name, data_type, within)}) AS non_missing"
            ),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return array(*entries)


def _is_present_sql(name: str, data_type: str, within: str | None = None) -> str:
    value = f"{within}.`{name}`" if within else f"`{name}`"
    not_nan = f" AND NOT isnan({value})" if data_type in ("double", "float") else ""
    return f"{value} IS NOT NULL{not_nan}"
