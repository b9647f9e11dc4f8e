"""Compute histograms, kernel density estimates and box plot statistics.

Every operator takes a frequency table; see :mod:`growthledger.operators.frequencies`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit

from growthledger.functions.columns import ColumnOrName, as_column
from growthledger.functions.numbers import zero_if_below
from growthledger.functions.probability import NEGLIGIBLE_PROBABILITY
from growthledger.operators.frequencies import (
    QUARTILES,
    group_columns,
    means,
    moments,
    quantiles,
)
from growthledger.operators.groups import (
    join_group_stats,
    join_group_stats_skewed,
    repartition_for_compute,
)
from growthledger.sources.scratch import materialize

# A value must exceed a fence by more than this, so rounding error cannot make it an outlier.
FENCE_TOLERANCE = 1e-9
# Cutoff in bandwidths. Beyond it the kernel is below 1e-31 of its peak, negligible in a double.
_KERNEL_RADIUS = 12


def histogram(
    counts_df: DataFrame, bins: int = 20, ranges: DataFrame | None = None
) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins between its minimum and maximum.

    Returns ``bin``, ``bin_low``, ``bin_high`` and ``n``, including empty bins. The last bin is
    closed on both sides, and a constant group is centred in a range of width 1. Input need not be
    pre-aggregated, so the output of ``finite_values`` can be binned without shuffling its rows.
    Pass ``ranges`` with each group's ``min_value`` and ``max_value`` to avoid an extra scan.
    """
    ranges = means(counts_df) if ranges is None else ranges
    return _bin_values(counts_df, ranges.withColumn("bins", lit(bins)))


def auto_histogram(counts_df: DataFrame) -> DataFrame:
    """Compute a :func:`histogram`, choosing the bin count from each group's size and spread.

    Uses the larger of the Sturges and Freedman-Diaconis bin counts. The latter is capped at
    ``2 * sqrt(n)`` because it is unbounded when the interquartile range is 0.
    """
    quartiles_df = quantiles(counts_df, {"q1": 0.25, "q3": 0.75}).drop("n")
    stats_df = join_group_stats(
        means(counts_df), quartiles_df, group_columns(counts_df)
    )
    freedman_diaconis_sql = (
        "try_divide((max_value - min_value) * cbrt(n), 2 * (q3 - q1))"
    )
    bin_count_sql = f"ceil(greatest(log2(n) + 1, least(2 * sqrt(n), {freedman_diaconis_sql})) - 1e-9)"
    bins = expr(f"IF(min_value = max_value, 1, int({bin_count_sql}))")
    return _bin_values(counts_df, stats_df.withColumn("bins", bins))


def density(counts_df: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate using Scott's rule for the bandwidth.

    Returns ``point``, ``x`` and ``density`` on an evenly spaced grid over each group's range.
    Constant groups are omitted. Each value contributes only to grid points within the kernel
    radius, which covers fewer points as the group grows.
    """
    by = group_columns(counts_df)
    last_index = n_points - 1
    grids_df = moments(counts_df).filter("min_value < max_value")
    grids_df = grids_df.select(
        *by,
        "n",
        "min_value",
        expr("max_value - min_value AS span"),
        expr("std * pow(n, -0.2D) AS bandwidth"),
    )

    def build_grid_index_sql(offset: int) -> str:
        return f"(value + {offset} * bandwidth - min_value) * {last_index} / span"

    # Explode the minimum value over the full grid so points with no nearby data still get a row.
    grid_points_sql = f"""sequence(
        int(greatest(floor({build_grid_index_sql(-_KERNEL_RADIUS)}), 0)),
        IF(value = min_value, {last_index}, int(least(ceil({build_grid_index_sql(_KERNEL_RADIUS)}), {last_index}))))"""
    kernel_sum = expr(
        "sum(frequency * exp(-z * z / 2) / (n * bandwidth)) / sqrt(2 * pi())"
    )
    return (
        repartition_for_compute(join_group_stats(counts_df, grids_df, by), *by, "value")
        .withColumn("point", explode(expr(grid_points_sql)))
        .withColumn("x", expr(f"min_value + point * span / {last_index}"))
        .withColumn("z", expr("(x - value) / bandwidth"))
        .groupBy(*by, "point")
        .agg(
            F.max("x").alias("x"),
            zero_if_below(kernel_sum, NEGLIGIBLE_PROBABILITY).alias("density"),
        )
    )


def scale_density_to_histogram(
    density_df: DataFrame, bins: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add a ``height`` column that rescales :func:`density` curves to counts per bin."""
    areas_df = bins.groupBy(*by).agg(expr("sum(n * (bin_high - bin_low)) AS area"))
    return (
        join_group_stats(density_df, areas_df, by)
        .withColumn("height", expr("density * area"))
        .drop("area")
    )


def tukey_fences(counts_df: DataFrame) -> DataFrame:
    """Compute each group's ``n``, quartiles and Tukey fences (1.5 IQR beyond the quartiles).

    The result is materialized so Spark knows whether it is small enough for a broadcast join.
    """
    fences_df = quantiles(counts_df, QUARTILES).selectExpr(
        "*", "q1 - 1.5D * (q3 - q1) AS fence_low", "q3 + 1.5D * (q3 - q1) AS fence_high"
    )
    return materialize(fences_df)


def distance_beyond_fence(value: ColumnOrName) -> Column:
    """Return a value's distance outside the joined :func:`tukey_fences`; negative if inside."""
    value = as_column(value)
    return greatest(col("fence_low") - value, value - col("fence_high"))


def box_summary(counts_df: DataFrame) -> DataFrame:
    """Compute box plot statistics per group: ``n``, quartiles, whiskers and ``outliers`` count.

    Each whisker ends at the most extreme value within its fence, and never inside the box.
    """
    by = group_columns(counts_df)
    flagged_df = join_group_stats_skewed(
        counts_df, tukey_fences(counts_df), by, "n"
    ).withColumn("outlying", distance_beyond_fence("value") > FENCE_TOLERANCE)
    return flagged_df.groupBy(*by, "n", *QUARTILES).agg(
        expr("least(min(value) FILTER (WHERE NOT outlying), q1) AS whisker_low"),
        expr("greatest(max(value) FILTER (WHERE NOT outlying), q3) AS whisker_high"),
        expr("sum(IF(outlying, frequency, 0)) AS outliers"),
    )


def _bin_values(counts_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Bin values, given each group's ``min_value``, ``max_value`` and number of ``bins``."""
    by = group_columns(counts_df)
    padding_sql = "IF(min_value = max_value, 0.5D, 0D)"
    bounds_df = stats_df.filter("min_value IS NOT NULL").select(
        *by,
        "bins",
        expr(f"min_value - {padding_sql} AS low"),
        expr(f"max_value + {padding_sql} AS high"),
    )
    bin_index_sql = (
        "int(least(floor((value - low) * bins / (high - low)), bins - 1)) AS bin"
    )
    binned_df = join_group_stats(counts_df, bounds_df, by).select(
        *bounds_df.columns, expr(bin_index_sql), "frequency"
    )
    empty_bins_df = bounds_df.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin", "0L AS frequency"
    )
    grouped_bins = binned_df.unionByName(empty_bins_df).groupBy(
        *bounds_df.columns, "bin"
    )
    return grouped_bins.agg(F.sum("frequency").alias("n")).select(
        *by,
        "bin",
        expr("low + bin * (high - low) / bins AS bin_low"),
        expr("low + (bin + 1) * (high - low) / bins AS bin_high"),
        "n",
    )
