"""Operators on time-ordered events per key: funnels, as-of joins, sessions and paths.

A hot key, such as a shared guest account, may hold most events. To avoid sorting all of a key's
raw events in one task, these operators pre-aggregate them or split them into time buckets.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from growthledger.functions.dates import HOUR, microseconds
from growthledger.functions.numbers import integer_divide, ratio
from growthledger.operators.lookups import find_hot_keys, salted_join
from growthledger.operators.series import fill_gaps


def match_funnel_steps(
    events: DataFrame, keys: Sequence[str], time: str, step: str, steps: Sequence[str]
) -> DataFrame:
    """Return one row per key and funnel step reached, with ``step_no`` and ``reached_at``.

    A step is reached at its earliest event strictly after the previous step was reached. Each step
    joins only its own events to the previous step's times and takes the minimum. Events with a null
    key or time are dropped. This is most efficient on a table partitioned by step.
    """
    valid_events = events.filter(
        " AND ".join(f"`{column}` IS NOT NULL" for column in [*keys, time])
    )
    hot_keys = find_hot_keys(valid_events, keys)
    reached, step_dfs = None, []
    for step_no, step_name in enumerate(steps, start=1):
        candidates = valid_events.filter(col(step) == step_name).select(*keys, time)
        if reached is not None:
            candidates = salted_join(candidates, reached, keys, hot_keys)
            candidates = candidates.filter(f"`{time}` > reached_at")
        reached = candidates.groupBy(*keys).agg(F.min(time).alias("reached_at"))
        step_dfs.append(reached.withColumn("step_no", lit(step_no)))
    return reduce(DataFrame.unionByName, step_dfs)


def funnel_rates(
    matches: DataFrame, steps: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute conversion rates per group from the output of :func:`match_funnel_steps`.

    Returns ``step_no``, ``step``, ``reached``, ``step_rate`` and ``overall_rate``, including rows
    for steps that no key reaches.
    """
    counts = matches.groupBy(*by, "step_no").agg(count("reached_at").alias("reached"))
    filled_counts = fill_gaps(counts, "step_no", by, last=lit(len(steps)))
    step_window = Window.partitionBy(*by).orderBy("step_no")
    return filled_counts.select(
        *by,
        "step_no",
        element_at(lit(list(steps)), col("step_no")).alias("step"),
        "reached",
        ratio("reached", lag("reached").over(step_window)).alias("step_rate"),
        ratio("reached", first("reached").over(step_window)).alias("overall_rate"),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    max_gap: int,
    strictly_before: bool = False,
    min_stretch: int = 1,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key as of that row's time.

    ``time`` is an integer column on both sides and must be unique per key on the right. A match is
    at most ``max_gap`` earlier. The sides are unioned and sorted by time to avoid a range join. The
    window is partitioned into time buckets sized by ``max_gap``, and right rows that can match in
    the next bucket are replicated there.

    ``min_stretch`` is the minimum bucket size. For keys with few rows per unit of time, a larger
    value avoids most of the replication and keeps each key's rows together.
    """
    value_columns = [column for column in right.columns if column not in (*keys, time)]
    bucket_size = max(max_gap + 1, min_stretch)
    bucket = integer_divide(time, bucket_size)
    last_bucket = integer_divide(col(time).cast("long") + max_gap, bucket_size)
    replicated = right.select(
        *keys,
        time,
        struct(time, *value_columns).alias("_offer"),
        explode(sequence(bucket, last_bucket)).alias("_stretch"),
    )
    unioned = left.withColumn("_stretch", bucket).unionByName(
        replicated, allowMissingColumns=True
    )
    is_left = col("_offer").isNull()
    window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(time, is_left.desc() if strictly_before else is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = unioned.withColumn(
        "_latest", last("_offer", ignorenulls=True).over(window)
    )
    valid_match = expr(f"IF(`{time}` - _latest.`{time}` <= {max_gap}, _latest, NULL)")
    return matched.filter(is_left).select(
        *left.columns, *(valid_match[column].alias(column) for column in value_columns)
    )


def attribute_to_touchpoints(
    outcomes: DataFrame,
    touches: DataFrame,
    key: str,
    time: str,
    max_gap: int,
    half_life: float,
) -> DataFrame:
    """Attribute each outcome to its key's touches within a ``max_gap`` lookback, with time decay.

    ``time`` is a coarse integer column, such as a day number. ``outcomes`` has one row per key and
    time, and its other columns are the amounts. A touch's weight halves every ``half_life``.
    Returns the credited touches with their attributed amounts. An outcome with no touches keeps
    its amounts, in a row whose other touch columns are null.

    To avoid a range join, this uses two windows over one row per key and time: a backward window
    finds each outcome's credit per unit of weight, and a forward window sums each touch's credit.
    """
    amount_columns = [
        column for column in outcomes.columns if column not in (key, time)
    ]
    touch_counts = touches.groupBy(key, time).agg(count("*").alias("_touches"))
    timeline = outcomes.join(touch_counts, [key, time], "full")
    window = Window.partitionBy(key).orderBy(time)

    def sum_with_decay(value: Column, start: int, end: int) -> Column:
        entry = when(
            value.isNotNull(), struct(col(time).alias("at"), value.alias("value"))
        )
        entries = collect_list(entry).over(window.rangeBetween(start, end))

        def accumulate(acc: Column, x: Column) -> Column:
            decay = F.pow(0.5, F.abs(x["at"] - col(time)) / half_life)
            return zeroifnull(acc) + x["value"] * decay

        return aggregate(entries, lit(None).cast("double"), accumulate)

    weighted = timeline.withColumn(
        "_weight", sum_with_decay(col("_touches"), -max_gap, 0)
    )
    has_touches = col("_touches").isNotNull()
    credit_exprs = {
        name: when(
            has_touches, sum_with_decay(ratio(name, "_weight"), 0, max_gap)
        ).when(col("_weight").isNull(), col(name))
        for name in amount_columns
    }
    credited = weighted.withColumns(credit_exprs).dropna("all", subset=amount_columns)
    return credited.join(touches, [key, time], "left").select(
        *touches.columns, *amount_columns
    )


def activity_spans(
    events: DataFrame, keys: Sequence[str], time: str, gap: int, *measures: Column
) -> DataFrame:
    """Aggregate events into one ``session_start`` to ``session_end`` span per key and time bucket.

    A bucket is ``gap`` microseconds long, so its events always belong to the same session.
    This leaves at most one row per key and bucket, regardless of the number of events.
    """
    bucketed = events.groupBy(
        *keys, integer_divide(microseconds(time), gap).alias("_slot")
    )
    return bucketed.agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), *measures
    ).drop("_slot")


def with_session(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``session``, the start time of the session that each span belongs to.

    Spans that overlap or are at most ``gap`` microseconds apart share a session. The input may
    contain :func:`activity_spans` output, previously computed sessions, or both.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    active_until = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = microseconds("session_start") - microseconds(active_until) <= gap
    marked = spans.withColumn(
        "session", when(within_gap, None).otherwise(col("session_start"))
    )
    return marked.withColumn("session", F.max("session").over(window))


def count_path_transitions(
    touches: DataFrame, key: str, time: str, state: str, converted: str
) -> DataFrame:
    """Count state transitions (``moves``) from ``origin`` to ``destination`` along each key's path.

    A path starts at a null origin and ends at a null destination; ``wins`` counts the terminal
    transitions of keys whose ``converted`` column is true. Touches are ordered by time, then state.
    They are linked within each hour, and then across hours by each hour's first and last states.
    """
    hourly = touches.withColumn("hour", integer_divide(microseconds(time), HOUR))
    hour_window = Window.partitionBy(key, "hour").orderBy(time, state)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    linked = hourly.select(
        key,
        "hour",
        col(converted).alias("won"),
        lag(state).over(hour_window).alias("origin"),
        col(state).alias("destination"),
        last(state).over(full_hour_window).alias("closing"),
    )
    # The first touch of each hour goes to one partition per key; the rest stay partitioned by hour.
    boundary_window = Window.partitionBy(key, expr("nvl2(origin, hour, NULL)")).orderBy(
        "hour"
    )
    paths = linked.select(
        coalesce("origin", lag("closing").over(boundary_window)).alias("previous"),
        "destination",
        "closing",
        "won",
        (col("origin").isNull() & lead("hour").over(boundary_window).isNull()).alias(
            "in_last_hour"
        ),
    )
    edge = "struct(previous AS origin, destination, false AS won)"
    exit_edge = "struct(closing AS origin, NULL AS destination, won)"
    edges = paths.selectExpr(
        f"inline(IF(in_last_hour, array({edge}, {exit_edge}), array({edge})))"
    )
    return edges.groupBy("origin", "destination").agg(
        count("*").alias("moves"), count_if("won").alias("wins")
    )
