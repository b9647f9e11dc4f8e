"""Frequency tables and the exact statistics computed from them.

A frequency table has the columns ``value`` and ``frequency``; any other columns are grouping keys.
Building one aggregates duplicate values before the shuffle, and several statistics can reuse it.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    xxhash64,
    zeroifnull,
)

from growthledger.functions.columns import ColumnOrName
from growthledger.functions.numbers import finite_or_null
from growthledger.functions.probability import Z_95
from growthledger.operators.groups import join_group_stats
from growthledger.operators.ordering import (
    MAX_ROWS_PER_SORT,
    SLICE_COLUMN,
    with_running_totals,
    with_slice,
)
from growthledger.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_SLICE_MARKS = 2**20


def finite_values(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the finite values with a frequency of 1 each, without aggregating duplicates."""
    values_df = df.select(
        *by, finite_or_null(value).alias("value"), expr("1L AS frequency")
    )
    return values_df.filter("value IS NOT NULL")


def value_counts(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Build the frequency table of a numeric column, excluding null, NaN and infinite values."""
    return rollup_frequencies(finite_values(df, value, by), by)


def rollup_frequencies(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate a frequency table to a coarser grouping."""
    return counts_df.groupBy(*by, "value").agg(F.sum("frequency").alias("frequency"))


def group_columns(counts_df: DataFrame) -> list[str]:
    """Return the grouping columns of a frequency table."""
    return [
        column for column in counts_df.columns if column not in ("value", "frequency")
    ]


def means(counts_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, ``min_value`` and ``max_value`` per group."""
    return counts_df.groupBy(*group_columns(counts_df)).agg(
        expr("nvl(sum(frequency), 0) AS n"),
        expr("sum(value * frequency) / sum(frequency) AS mean"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )


def moments(counts_df: DataFrame) -> DataFrame:
    """Compute :func:`means` plus the sample standard deviation ``std``, which is null if n is 1.

    Deviations from the mean are computed in a second pass. A naive sum of squares would lose
    precision when the values are large and close together.
    """
    means_df = means(counts_df)
    stddev = expr(
        """CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0D
                ELSE sqrt(sum(frequency * (value - mean) * (value - mean)) / (n - 1)) END"""
    )
    joined_df = join_group_stats(counts_df, means_df, group_columns(counts_df))
    return joined_df.groupBy(*means_df.columns).agg(stddev.alias("std"))


def mean_interval(counts_df: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute ``n``, ``mean`` and its normal confidence interval, ``mean_low`` to ``mean_high``."""
    margin = z * expr("std / sqrt(n)")
    return moments(counts_df).select(
        *group_columns(counts_df),
        "n",
        "mean",
        (col("mean") - margin).alias("mean_low"),
        (col("mean") + margin).alias("mean_high"),
    )


def modes(counts_df: DataFrame) -> DataFrame:
    """Return each group's ``mode`` and ``mode_count``, with one row per mode if there are ties."""
    by = group_columns(counts_df)
    max_counts_df = counts_df.groupBy(*by).agg(F.max("frequency").alias("mode_count"))
    modes_df = join_group_stats(counts_df, max_counts_df, by).filter(
        "frequency = mode_count"
    )
    return modes_df.select(*by, col("value").alias("mode"), "mode_count")


def quantiles(
    counts_df: DataFrame,
    probabilities: Mapping[str, float],
    max_rows: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    """Compute ``n`` and exact quantiles per group, with one column per entry in ``probabilities``.

    Quantile p is linearly interpolated at position ``p * (n - 1)`` of the sorted values. Spark's
    ``percentile`` holds all of a group's distinct values in one task's memory. Instead, an eager
    first pass finds the few narrow value slices that contain the target positions, and a second
    pass filters to those slices and sorts them. Slices over ``max_rows`` rows are split further.

    Duplicates need not be aggregated, so :func:`finite_values` is the cheapest input: it is scanned
    twice with very little shuffling. Materialize the input first if it is expensive to compute.
    """
    by = group_columns(counts_df)
    sliced_df = with_slice(counts_df, "value")
    return _quantiles_by_slices(
        sliced_df, _slice_sizes(sliced_df, by), by, probabilities, max_rows
    )


def _quantiles_by_slices(
    sliced_df: DataFrame,
    slice_stats_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    max_rows: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    positions = {name: f"({p!r}D * (n - 1))" for name, p in probabilities.items()}
    target_slices_df = materialize(
        _slices_at_positions(slice_stats_df, by, positions.values())
    )
    values_df = _values_in_slices(sliced_df, target_slices_df, by).withColumnRenamed(
        SLICE_COLUMN, "_coarse"
    )
    if target_slices_df.filter(f"_low < _high AND _size > {max_rows}").isEmpty():
        slice_window = Window.partitionBy(*by, "_coarse").orderBy("value")
        cumulative_df = values_df.withColumn(
            "running_frequency", F.sum("frequency").over(slice_window)
        )
    else:
        # Large, closely spaced values such as IDs or epoch timestamps fall into the same slice.
        # Re-slice by the offset from the slice minimum to spread them out.
        offsets_df = materialize(values_df).withColumn(
            "_distance", expr("value - _low")
        )
        cumulative_df = with_running_totals(
            offsets_df, ["_distance"], ["frequency"], [*by, "_coarse"]
        )

    def build_quantile_sql(position: str) -> str:
        first_position = "_start + running_frequency - frequency"
        lower = f"max(IF({first_position} <= floor{position}, value, NULL))"
        upper = f"max(IF({first_position} <= ceil{position}, value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"

    return cumulative_df.groupBy(*by).agg(
        expr("nvl(max(n), 0) AS n"),
        *(
            expr(build_quantile_sql(position)).alias(name)
            for name, position in positions.items()
        ),
    )


def medians(counts_df: DataFrame, output_col: str = "median") -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for an even count."""
    return quantiles(counts_df, {output_col: 0.5}).drop("n")


def percentile_interval(counts_df: DataFrame) -> DataFrame:
    """Compute ``percentile_low`` and ``percentile_high``, which bound the central 95% of values.

    This describes the spread of the values. For a confidence interval on their mean, see
    :func:`mean_interval`.
    """
    return quantiles(
        counts_df, {"percentile_low": 0.025, "percentile_high": 0.975}
    ).drop("n")


def central_tendency(counts_df: DataFrame) -> DataFrame:
    """Return one row per group and mode, with the group's ``n``, ``mean`` and ``median``."""
    by = group_columns(counts_df)
    counts_df = materialize(counts_df)
    with_mean_df = join_group_stats(
        modes(counts_df), means(counts_df).select(*by, "n", "mean"), by
    )
    return join_group_stats(with_mean_df, medians(counts_df), by)


def describe(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and its finite values' count, mean, std, range and median.

    The input is raw rows rather than a frequency table, so groups with no finite values are kept.
    Two passes are needed in total, as the one that locates the median's slice also computes moments.
    """
    values_df = df.select(
        *by, finite_or_null(value_col).alias("value"), expr("1L AS frequency")
    )
    sliced_df = with_slice(values_df, "value")
    moment_aggs = avg("value").alias("_mean"), var_pop("value").alias("_variance")
    slice_stats_df = materialize(_slice_sizes(sliced_df, by, *moment_aggs))
    weight = expr("nvl2(_mean, _size, NULL)")
    group_window = Window.partitionBy(*by)
    mean = F.sum(weight * col("_mean")).over(group_window) / F.sum(weight).over(
        group_window
    )
    sum_of_squares = expr(
        "IF(min(_low) < max(_high), sum(_size * (_variance + pow(_mean - mean, 2))), 0)"
    )
    stats_df = (
        slice_stats_df.withColumn("mean", mean)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum("_size")).alias("row_count"),
            zeroifnull(F.sum(weight)).alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
            F.min("_low").alias("min_value"),
            F.max("_high").alias("max_value"),
        )
    )
    medians_df = _quantiles_by_slices(
        sliced_df.dropna(subset="value"),
        slice_stats_df.dropna(subset=SLICE_COLUMN),
        by,
        {"median": 0.5},
    )
    return join_group_stats(stats_df, medians_df.drop("n"), by, "left")


def _slice_sizes(
    sliced_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    bounds = F.min("value").alias("_low"), F.max("value").alias("_high")
    return sliced_df.groupBy(*by, SLICE_COLUMN).agg(
        F.sum("frequency").alias("_size"), *bounds, *extra_aggs
    )


def _slices_at_positions(
    slice_stats_df: DataFrame, by: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Return the slices containing any of ``positions``, given as SQL expressions of the group's ``n``."""
    running_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges_df = slice_stats_df.withColumns(
        {
            "_start": F.sum("_size").over(running_window) - col("_size"),
            "n": F.sum("_size").over(group_window),
        }
    )
    predicates = (
        f"(_start <= ceil{position} AND floor{position} < _start + _size)"
        for position in positions
    )
    return ranges_df.filter(" OR ".join(predicates))


def _values_in_slices(
    sliced_df: DataFrame, slice_stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the value frequencies within the given slices, joined to their slice statistics."""
    # The slice count grows with the group count, but the hash buckets are bounded and safe to broadcast.
    bucket = pmod(xxhash64(*by, SLICE_COLUMN), _SLICE_MARKS)
    buckets_df = broadcast(
        slice_stats_df.select(bucket.alias("wanted_mark")).distinct()
    )
    candidates_df = sliced_df.join(
        buckets_df, bucket == col("wanted_mark"), "left_semi"
    )
    return join_group_stats(
        rollup_frequencies(candidates_df, [*by, SLICE_COLUMN]),
        slice_stats_df,
        [*by, SLICE_COLUMN],
    )
