"""Conversion funnels, visitor tenure and landings by traffic source and campaign."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from growthledger.functions.dates import elapsed_days, month_start
from growthledger.functions.text import clean_tag, raw_tag
from growthledger.operators.sequences import match_funnel_steps, funnel_rates
from growthledger.sources.scratch import materialize
from growthledger.sources.tables import read_table

FUNNEL_STEPS = ("view", "click", "signup", "purchase")
VISIT_KEYS = ("user_id", "visit_date")


def filter_valid_actions(events: DataFrame) -> DataFrame:
    """Keep site actions with a non-null user ID and timestamp."""
    return events.filter("user_id IS NOT NULL AND ts IS NOT NULL")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``funnel_events`` and apply :func:`filter_valid_actions`."""
    return filter_valid_actions(read_table(spark, data_dir, "funnel_events"))


def step_number() -> Column:
    """Return an action's 1-based funnel position, or 0 for an unknown or misspelt step."""
    return zeroifnull(array_position(lit(list(FUNNEL_STEPS)), col("step"))).cast("int")


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits per month that reach view, click, signup and purchase, in that order.

    A visit is one user's actions with the same ``visit_date``, even if they run past midnight.
    """
    matched_steps = _match_steps(
        _materialize_by_step(read_actions(spark, data_dir), VISIT_KEYS), VISIT_KEYS
    )
    steps_with_month = matched_steps.withColumn(
        "visit_month", month_start("visit_date")
    )
    return funnel_rates(
        steps_with_month, FUNNEL_STEPS, ["visit_month"]
    ).withColumnRenamed("reached", "visits")


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit funnel per traffic source to show where visitors drop off.

    A visit's source is its earliest non-null cleaned ``utm_source``, with ties broken by smallest
    value. Direct visits have a null source.
    """
    source = clean_tag("url_parameters", "utm_source")
    actions = read_actions(spark, data_dir).withColumn("utm_source", source)
    actions = _materialize_by_step(
        actions, [*VISIT_KEYS, "utm_source"], also="url_parameters IS NOT NULL"
    )
    tagged_actions = actions.filter("utm_source IS NOT NULL")
    first_source = F.min(struct("ts", "utm_source"))["utm_source"]
    visit_sources = tagged_actions.groupBy(*VISIT_KEYS).agg(
        first_source.alias("utm_source")
    )
    matched_steps = _match_steps(actions, VISIT_KEYS).join(
        visit_sources, list(VISIT_KEYS), "left"
    )
    return funnel_rates(matched_steps, FUNNEL_STEPS, ["utm_source"]).withColumnRenamed(
        "reached", "visits"
    )


def visitor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who reach each funnel step across all of their visits."""
    actions = _materialize_by_step(read_actions(spark, data_dir), ["user_id"])
    funnel = funnel_rates(_match_steps(actions, ["user_id"]), FUNNEL_STEPS)
    return funnel.withColumnRenamed("reached", "visitors")


def visitor_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's first and last seen timestamps and their tenure in 24-hour days."""
    per_visitor = read_actions(spark, data_dir).groupBy("user_id")
    activity_ranges = per_visitor.agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    return activity_ranges.withColumn(
        "tenure_days", elapsed_days("first_seen", "last_seen")
    )


def landings_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landings by raw source and medium, exactly as they appear in the URL."""
    tags = (
        raw_tag("url_parameters", key).alias(key)
        for key in ("utm_source", "utm_medium")
    )
    return _count_landings(spark, data_dir, *tags)


def landings_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landings by cleaned campaign tag, as used in the daily ad report."""
    return _count_landings(
        spark, data_dir, clean_tag("url_parameters").alias("utm_campaign")
    )


def _materialize_by_step(
    actions: DataFrame, columns: Sequence[str], also: str = "false"
) -> DataFrame:
    """Materialize ``columns`` of the funnel actions in one scan, partitioned by step for pruning."""
    step = when(col("step").isin(*FUNNEL_STEPS), col("step"))
    filtered = actions.filter(step.isNotNull() | expr(also))
    return materialize(
        filtered.select(*columns, "ts", step.alias("step")), partition_by=["step"]
    )


def _match_steps(actions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return match_funnel_steps(actions, keys, "ts", "step", FUNNEL_STEPS)


def _count_landings(spark: SparkSession, data_dir: str, *tags: Column) -> DataFrame:
    landings = read_actions(spark, data_dir).filter("url_parameters IS NOT NULL")
    return landings.groupBy(*tags).agg(count("*").alias("landings"))
