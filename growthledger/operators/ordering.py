"""Running totals, ranks and top-k queries that avoid sorting a whole group in one task.

Values are assigned to fixed log-scale range buckets (slices), each about 0.1% of its magnitude
wide. Only the slice totals are accumulated sequentially; rows are sorted in parallel within slices.
A slice depends only on the value, so no sampling pass is needed and task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

from growthledger.operators.groups import join_group_stats

SLICE_COLUMN = "_slice"
MAX_ROWS_PER_SORT = 1_000_000
_SLICES_PER_LOG_UNIT = 1024
# Keeps the log of the smallest double positive, so multiplying by the sign preserves ordering.
_LOG_OFFSET = 750


def with_slice(df: DataFrame, value: str) -> DataFrame:
    """Add a slice ID that is non-decreasing in ``value``, or null if the value is null."""
    magnitude = f"nvl(ln(abs(double(`{value}`))) + {_LOG_OFFSET}, 0)"
    position = f"signum(`{value}`) * {magnitude} * {_SLICES_PER_LOG_UNIT}"
    return df.withColumn(SLICE_COLUMN, expr(f"floor({position})"))


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    weights: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    max_rows: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<weight>`` and group total ``total_<weight>``.

    ``df`` must be unique on ``by`` and ``order``, with ties already aggregated. The first ``order``
    column must be numeric. Nulls sort last in both directions. Each slice is split into equal-width
    subranges, one per ``max_rows`` rows, so sort parallelism scales with the data.
    """
    direction = desc_nulls_last if descending else asc_nulls_last
    sliced = with_slice(df, order[0])
    slice_keys = [*by, SLICE_COLUMN]
    value = col(order[0]).cast("double")
    sums = [F.sum(weight).alias(weight) for weight in weights]

    def sum_over_window(window: WindowSpec, frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(*(F.sum(weight).over(frame).alias(weight) for weight in weights))

    group_window = Window.partitionBy(*by).orderBy(direction(SLICE_COLUMN))
    slices = sliced.groupBy(*slice_keys).agg(
        *sums,
        F.min(value).alias("_from"),
        try_divide(floor(count("*") / max_rows), F.max(value) - F.min(value)).alias(
            "_rate"
        ),
    )
    slices = slices.withColumns(
        {
            "_before": sum_over_window(group_window, -1),
            "_total": sum_over_window(group_window, Window.unboundedFollowing),
        }
    ).drop(*weights)
    subrange_id = floor((value - col("_from")) * col("_rate"))
    skewed_rows = join_group_stats(
        sliced, slices.filter("_rate > 0"), slice_keys
    ).withColumn("_part", subrange_id)
    subranges = skewed_rows.groupBy(*slice_keys, "_part").agg(*sums)
    subrange_offsets = sum_over_window(
        Window.partitionBy(*slice_keys).orderBy(direction("_part")), -1
    )
    subranges = subranges.withColumn("_within", subrange_offsets).drop(*weights)

    subrange_keys = [*slice_keys, "_part"]
    joined = join_group_stats(
        join_group_stats(sliced, slices, slice_keys).withColumn("_part", subrange_id),
        subranges,
        subrange_keys,
        "left",
    )
    local_totals = sum_over_window(
        Window.partitionBy(*subrange_keys).orderBy(*map(direction, order)),
        Window.currentRow,
    )
    return joined.withColumn("_own", local_totals).selectExpr(
        *(f"`{column}`" for column in df.columns),
        *(
            f"nvl(_before.{w}, 0) + nvl(_within.{w}, 0) + _own.{w} AS running_{w}"
            for w in weights
        ),
        *(f"_total.{weight} AS total_{weight}" for weight in weights),
    )


def with_rank(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's descending rank: 1 plus the number of rows that sort strictly before it."""
    tie_counts = df.groupBy(*order).agg(count("*").alias("tied"))
    cumulative_counts = with_running_totals(
        tie_counts, order, ["tied"], descending=True
    )
    ranks = cumulative_counts.select(
        *order, expr("running_tied - tied + 1").alias(name)
    )
    return join_group_stats(df, ranks, order)


def sort_skewed(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort with the partition ID as a tiebreaker, so a hot key is not sent to a single task."""
    return (
        df.withColumn("_task", spark_partition_id())
        .orderBy(*order, "_task")
        .drop("_task")
    )


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark limits each task to ``k`` rows per group before the shuffle. For grouped queries, this
    requires ``k`` to be within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    candidates = df if by else df.orderBy(*order).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("position", position).filter(col("position") <= k)


def get_extreme_rows(
    df: DataFrame, label: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's maximum and minimum rows as the structs ``highest`` and ``lowest``.

    Null values are ignored, and ties are broken by the smallest label.
    """
    row = struct(*(column for column in df.columns if column not in by))

    def first_by(key: Column) -> Column:
        return min_by(row, when(key.isNotNull(), struct(key, label)))

    return df.groupBy(*by).agg(
        first_by(-col(value)).alias("highest"), first_by(col(value)).alias("lowest")
    )
