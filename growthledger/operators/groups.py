"""Helpers for grouping rows and joining group-level statistics back to them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from growthledger.session import task_count

_MAX_HOT_GROUPS = 1000


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's statistics, using null-safe equality on the join keys.

    This replaces a window over the whole group, which would put the group in a single task. There
    is no broadcast hint: Spark broadcasts ``stats_df`` if it is small enough, and otherwise splits
    skewed partitions. If ``by`` is empty, the single row of statistics is used as a scalar subquery.
    """
    if not by:
        scalar_stats = stats_df.select(struct(*stats_df.columns)).scalar()
        joined_df = df.withColumn("_figures", scalar_stats)
        if how == "inner":
            joined_df = joined_df.filter("_figures IS NOT NULL")
        return joined_df.select(*df.columns, "_figures.*")
    key_aliases = {key: f"_group_{key}" for key in by}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        stats_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def join_group_stats_skewed(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str], size_col: str
) -> DataFrame:
    """Run an inner :func:`join_group_stats` on raw rows without shuffling a hot group to one task.

    ``stats_df`` is a materialized table with each group's row count in ``size_col``. Statistics for
    the 1,000 largest groups are broadcast. Those groups' rows are then salted by partition ID, so
    they stay distributed during the join for the remaining groups. Unlike AQE skew handling, this
    does not depend on the session configuration or on how well a hot key compresses.
    """
    payload = struct(*(column for column in stats_df.columns if column not in by))
    largest_groups_df = stats_df.orderBy(desc(size_col), *by).limit(_MAX_HOT_GROUPS)
    hot_stats_df = broadcast(largest_groups_df.select(*by, payload.alias("_hot")))
    salt = expr("nvl2(_hot, spark_partition_id() + 1L, 0L)")
    # This salt is always 0, but a literal would be constant-folded out of the join keys.
    other_stats_df = stats_df.select(
        *by, least(size_col, lit(0)).alias("_salt"), payload.alias("_other")
    )
    salted_df = join_group_stats(df, hot_stats_df, by, "left").withColumn("_salt", salt)
    joined_df = join_group_stats(salted_df, other_stats_df, [*by, "_salt"], "left")
    with_stats_df = joined_df.withColumn("_figures", coalesce("_hot", "_other"))
    return with_stats_df.filter("_figures IS NOT NULL").select(
        *df.columns, "_figures.*"
    )


def expand_grouping_levels(
    df: DataFrame, level_col: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per grouping level, so that a single aggregation covers all levels.

    ``levels`` maps each level's name, which is written to ``level_col``, to its grouping columns.
    Columns used only by other levels are set to null. Unlike grouping sets, this also works
    upstream of operators that aggregate more than once.
    """
    columns = dict.fromkeys(
        column for group_cols in levels.values() for column in group_cols
    )
    exploded_df = df.withColumn(level_col, explode(lit(list(levels))))
    masked_cols = {}
    for column in columns:
        matching_levels = [
            name for name, group_cols in levels.items() if column in group_cols
        ]
        masked_cols[column] = when(col(level_col).isin(matching_levels), col(column))
    return exploded_df.withColumns(masked_cols)


def expand_with_overall_scope(df: DataFrame, column: str, scope: str) -> DataFrame:
    """Emit each row under the scope ``all``, and also under ``scope`` if ``column`` is not null."""
    expanded_df = expand_grouping_levels(df, "scope", {"all": [], scope: [column]})
    return expanded_df.filter(f"scope = 'all' OR `{column}` IS NOT NULL")


def count_distinct_ids(
    df: DataFrame, id_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Count distinct integer IDs per group exactly, packing 64 consecutive IDs into each bitmap.

    Sequential IDs share bitmaps, so this shuffles far fewer rows than a regular distinct count.
    For sparse IDs the cost is the same.
    """
    bitmaps_df = df.groupBy(*by, shiftright(id_col, 6)).agg(
        expr(f"bit_or(shiftleft(1L, int(`{id_col}` & 63))) AS word")
    )
    return bitmaps_df.groupBy(*by).agg(
        expr("nvl(sum(bit_count(word)), 0)").alias(output_col)
    )


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is expensive to compute, and drop the rows where it is null.

    Predicate pushdown would inline the expression into the filter once per reference. Wrapping it
    in a generator prevents that.
    """
    return df.withColumn(name, explode(array(value))).filter(f"`{name}` IS NOT NULL")


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all tasks before a compute-intensive step.

    AQE sizes partitions by input bytes and would otherwise coalesce these rows into a single task.
    """
    return df.repartition(task_count(df.sparkSession), *keys)
