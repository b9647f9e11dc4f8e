"""Pearson correlation with pairwise deletion of missing values."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    unix_date,
    unix_micros,
    var_pop,
    when,
)

from growthledger.functions.dates import microseconds
from growthledger.functions.numbers import finite_or_null
from growthledger.operators.ordering import get_extreme_rows


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``r`` for each group and pair (``column_a``, ``column_b``) in one pass.

    Each pair uses only rows where both values are finite. ``r`` is null if either column is
    constant over those rows.
    """
    return aggregate_pairs(
        df, pairs, lambda x, y: [count(x).alias("n"), pearson(x, y)], by
    )


def aggregate_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    agg_fn: Callable[[Column, Column], Sequence[Column]],
    by: Sequence[str] = (),
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``agg_fn(x, y)`` to each group and column pair (``column_a``, ``column_b``).

    ``x`` and ``y`` are null unless both are finite; dates and timestamps become epoch offsets.
    The aggregates may also reference the named columns in ``carry``, and must ignore nulls.

    Rows are exploded to one row per pair within each task, and only partial aggregates are
    shuffled. In wide format, the pairs of even five columns would exceed whole-stage codegen limits.
    """
    value_cols = dict.fromkeys(column for pair in pairs for column in pair)
    numeric_struct = struct(
        *(_as_number(df, column).alias(column) for column in value_cols)
    )
    numeric_df = df.select(*by, *carry, numeric_struct.alias("numbers"))
    points_sql = ", ".join(
        f"struct(numbers.`{a}` AS x, numbers.`{b}` AS y)" for a, b in pairs
    )
    pairs_df = numeric_df.selectExpr(
        "*", f"posexplode(array({points_sql})) AS (pair, point)"
    ).selectExpr(
        "* EXCEPT (numbers, point)",
        "nvl2(point.y, point.x, NULL) AS x",
        "nvl2(point.x, point.y, NULL) AS y",
    )
    if not by:
        # Match global aggregate semantics: return a row per pair even for empty input.
        placeholder_df = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
            "int(id) AS pair"
        )
        pairs_df = pairs_df.unionByName(placeholder_df, allowMissingColumns=True)
    aggregated_df = pairs_df.groupBy(*by, "pair").agg(*agg_fn(col("x"), col("y")))
    names_a, names_b = (lit(list(names)) for names in zip(*pairs))
    return aggregated_df.select(
        *by,
        get(names_a, "pair").alias("column_a"),
        get(names_b, "pair").alias("column_b"),
        *aggregated_df.columns[len(by) + 1 :],
    )


def pearson(x: Column, y: Column) -> Column:
    """Build the Pearson ``r`` aggregate for two columns that are null in the same rows.

    Constant columns are detected by min and max, because merging variances leaves rounding error.
    """
    std_product = sqrt(var_pop(x)) * sqrt(var_pop(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (std_product > 0)
    r = greatest(least(covar_pop(x, y) / std_product, lit(1)), lit(-1))
    return when(has_variance, r).alias("r")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`correlations` for every ordered column pair by mirroring one triangle."""
    return mirror_correlations(
        correlations(df, list(combinations_with_replacement(columns, 2)), by), by
    )


def mirror_correlations(triangle_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand one triangle of :func:`correlations` into the full symmetric matrix."""
    symmetric_pairs = expr(
        """array_distinct(array(
            struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b)))"""
    )
    return triangle_df.select(*by, inline(symmetric_pairs), "n", "r")


def correlation_extremes(
    df: DataFrame,
    target_col: str,
    candidate_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the candidates with the highest and lowest signed correlation with ``target_col``."""
    pairs = [(candidate, target_col) for candidate in candidate_cols]
    return select_extreme_correlations(correlations(df, pairs, by), by)


def select_extreme_correlations(
    correlations_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Select the ``column_a`` with the highest and lowest ``r`` from :func:`correlations` output.

    Correlations are compared to nine decimal places, with ties broken alphabetically by column
    name. Null correlations are skipped.
    """
    extremes_df = get_extreme_rows(
        correlations_df.withColumn("compared", F.round("r", 9)),
        "column_a",
        "compared",
        by,
    )
    return extremes_df.select(
        *by,
        col("highest.column_a").alias("highest_column"),
        col("highest.r").alias("highest_r"),
        col("lowest.column_a").alias("lowest_column"),
        col("lowest.r").alias("lowest_r"),
    )


def _as_number(df: DataFrame, column: str) -> Column:
    converters = {
        "date": unix_date,
        "timestamp": unix_micros,
        "timestamp_ntz": microseconds,
    }
    return finite_or_null(
        converters.get(df.schema[column].dataType.typeName(), col)(column)
    )
