"""Operators on monthly and other evenly spaced series.

Inputs are aggregated to one row per group and step, so group size is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    expr,
    lag,
    map_from_entries,
    sequence,
    struct,
    when,
)

from growthledger.functions.dates import month_from_number, month_number
from growthledger.functions.numbers import ratio


def fill_gaps(
    df: DataFrame,
    step: str,
    by: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row of zeros for each integer ``step`` missing from a group.

    Each series runs from ``first`` to ``last``, which default to the group's min and max step. It
    is collected into one row and then exploded. This reads ``df`` once, whereas joining to a spine
    would compute it twice.
    """
    measures = [column for column in df.columns if column not in (*by, step)]
    collected = df.groupBy(*by).agg(
        F.min(step).alias("_first"),
        F.max(step).alias("_last"),
        map_from_entries(collect_list(struct(step, struct(*measures)))).alias(
            "_series"
        ),
    )
    steps = sequence(
        "_first" if first is None else first, "_last" if last is None else last
    )
    with_steps = collected.filter("_first IS NOT NULL").withColumn("_steps", steps)
    exploded = with_steps.withColumn(step, explode("_steps"))
    filled = [
        expr(f"nvl(_series[`{step}`].`{name}`, 0) AS `{name}`") for name in measures
    ]
    return exploded.select(*by, step, *filled)


def fill_months(
    df: DataFrame, month: str, by: Sequence[str] = (), last: Column | None = None
) -> DataFrame:
    """Add a row of zeros for each month missing between a group's first month and ``last``."""
    indexed = df.withColumn(month, month_number(month))
    filled = fill_gaps(
        indexed, month, by, last=None if last is None else month_number(last)
    )
    return filled.withColumn(month, month_from_number(month))


def with_run_length(df: DataFrame, month: str, by: Sequence[str]) -> DataFrame:
    """Add ``run_months``, the number of consecutive months in the group ending at each row."""
    window = Window.partitionBy(*by).orderBy(month)
    month_index = month_number(month)
    is_run_start = ~lag(month_index).over(window).eqNullSafe(month_index - 1)
    marked = df.withColumn("_opened", when(is_run_start, month_index))
    run_months = month_index - F.max("_opened").over(window) + 1
    return marked.withColumn("run_months", run_months).drop("_opened")


def decompose_seasonality(
    df: DataFrame, month: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Add ``trend`` and ``seasonal_index`` to monthly series that have no gaps.

    Uses classical multiplicative decomposition. The trend is the centred twelve-month moving
    average, so it is null in the first and last six months. A calendar month's seasonal index is
    the mean ratio of value to trend, over the years in which that trend is positive.
    """
    window = Window.partitionBy(*by).orderBy(month)
    window_13m = window.rowsBetween(-6, 6)
    window_11m = window.rowsBetween(-5, 5)
    weighted_sum = F.sum(value).over(window_13m) + F.sum(value).over(window_11m)
    trend = when(count("*").over(window_13m) == 13, weighted_sum.cast("double") / 24)
    season_window = Window.partitionBy(*by, F.month(month))
    return df.withColumn("trend", trend).withColumn(
        "seasonal_index", avg(ratio(value, "trend")).over(season_window)
    )
