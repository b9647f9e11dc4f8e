"""Experiment lift estimates: overall, by segment and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from growthledger.functions.dates import WEEK, whole_periods
from growthledger.functions.numbers import ratio, total
from growthledger.functions.probability import chi_square_tail
from growthledger.operators.adjustment import adjusted_effect
from growthledger.operators.groups import (
    expand_grouping_levels,
    join_group_stats,
    join_group_stats_skewed,
)
from growthledger.operators.hypothesis import (
    ALPHA,
    CELLS,
    is_significant,
    arm_labels,
    with_p_value,
)
from growthledger.plans.experiments.observations import (
    ARMS,
    EXPERIMENT_KEYS,
    filter_binary_outcomes,
    filter_arms,
    count_outcomes,
    pivot_outcome_counts,
    read_observations,
)
from growthledger.plans.experiments.summaries import conversion_summary
from growthledger.sources.scratch import materialize

# Cochran's Q: the inverse-variance weighted sum of squared deviations from the pooled lift.
_COCHRAN_Q = "sum(pow(lift_points, 2) / noise) - pow(sum(lift_points / noise), 2) / sum(1 / noise)"


def lift(observations: DataFrame, arms: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute both arms' user counts and rates per group, with lift in points and in percent."""
    summary = conversion_summary(filter_arms(observations, arms), [*by, "test_group"])
    arm_filters = {
        arm: col("test_group") == label for arm, label in arm_labels(arms).items()
    }
    rate = col("conversion_rate")
    pivoted = summary.groupBy(*by).agg(
        *(
            total("users", in_arm).alias(f"users_{arm}")
            for arm, in_arm in arm_filters.items()
        ),
        *(
            F.max(when(in_arm, rate)).alias(f"rate_{arm}")
            for arm, in_arm in arm_filters.items()
        ),
    )
    with_lift = pivoted.selectExpr("*", "100 * (rate_b - rate_a) AS lift_points")
    return with_lift.withColumn("lift_percent", ratio("lift_points", "rate_a"))


def conversion_lift(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Return the conversion lift of treatment over control for each experiment."""
    return lift(read_observations(spark, data_dir), arms, EXPERIMENT_KEYS)


def conversion_lift_by_segment(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Return each experiment's lift overall and per segment, to identify responsive segments."""
    grouping_levels = {"all": [], "segment": ["segment"]}
    expanded = expand_grouping_levels(
        read_observations(spark, data_dir), "scope", grouping_levels
    )
    return lift(expanded, arms, [*EXPERIMENT_KEYS, "scope", "segment"])


def audience_difference_test(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS, alpha: float = ALPHA
) -> DataFrame:
    """Test each experiment for lift heterogeneity across segments, as a check before targeting.

    Significance in one segment but not another does not establish heterogeneity. This runs
    Cochran's Q test on the percentage-point lifts of segments with both arms and both outcomes.
    ``common_lift_points`` is the inverse-variance pooled estimate across those segments.
    """
    observations = read_observations(spark, data_dir).filter("segment IS NOT NULL")
    segment_lifts = _observed_lifts(
        pivot_outcome_counts(count_outcomes(observations, "segment"), arms, "segment")
    )
    heterogeneity = segment_lifts.groupBy(EXPERIMENT_KEYS).agg(
        count("*").alias("audiences"),
        expr("sum(lift_points / noise) / sum(1 / noise) AS common_lift_points"),
        expr(f"IF(count(*) > 1, greatest({_COCHRAN_Q}, 0), 0) AS chi2"),
    )
    results = with_p_value(heterogeneity, chi_square_tail("chi2", col("audiences") - 1))
    return results.withColumn("significant", is_significant("p_value", alpha))


def lift_over_time(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Return weekly and cumulative lift since each experiment started, to detect effect decay."""
    observations = filter_binary_outcomes(
        read_observations(spark, data_dir), arms
    ).filter("timestamp IS NOT NULL")
    start_times = materialize(
        observations.groupBy(EXPERIMENT_KEYS).agg(
            F.min("timestamp").alias("started_at"), count("*").alias("observations")
        )
    )
    week_no = (whole_periods("started_at", "timestamp", WEEK) + 1).cast("int")
    with_start = join_group_stats_skewed(
        observations, start_times, EXPERIMENT_KEYS, "observations"
    )
    with_week = with_start.withColumn("week_no", week_no)
    weekly_counts = pivot_outcome_counts(
        count_outcomes(with_week, "week_no"), arms, "week_no"
    )
    cumulative_window = Window.partitionBy(EXPERIMENT_KEYS).orderBy("week_no")
    return weekly_counts.select(
        *EXPERIMENT_KEYS,
        "week_no",
        expr("a0 + a1 AS n_a"),
        expr("b0 + b1 AS n_b"),
        _lift_points(*map(col, CELLS)).alias("lift_points"),
        _lift_points(*(F.sum(cell).over(cumulative_window) for cell in CELLS)).alias(
            "cumulative_lift_points"
        ),
    )


def adjusted_treatment_effect(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Estimate each treatment's effect on conversion, adjusted for segment imbalance across arms."""
    outcome_counts = count_outcomes(read_observations(spark, data_dir), "segment")
    return adjusted_effect(
        pivot_outcome_counts(outcome_counts, arms, "segment"), EXPERIMENT_KEYS
    )


def expected_rollout_lift(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Estimate each treatment's rollout lift using empirical Bayes shrinkage across experiments.

    The largest observed lifts tend to be overestimates, so each lift is shrunk towards the pooled
    ``typical_lift_points``. Shrinkage grows with sampling variance relative to between-experiment
    variance (DerSimonian and Laird, 1986). Experiments must have both arms and both outcomes.
    """
    contingency_tables = pivot_outcome_counts(
        count_outcomes(read_observations(spark, data_dir)), arms
    )
    observed_lifts = materialize(_observed_lifts(contingency_tables))
    scaling_factor = "sum(1 / noise) - sum(pow(noise, -2)) / sum(1 / noise)"
    raw_tau_squared = f"({_COCHRAN_Q} - (count(*) - 1)) / ({scaling_factor})"
    tau_squared = observed_lifts.selectExpr(
        f"IF(count(*) > 1, greatest({raw_tau_squared}, 0), 0) AS variety"
    )
    weighted = join_group_stats(observed_lifts, tau_squared, by=[]).selectExpr(
        "*", "1 / (noise + variety) AS weight"
    )
    pooled_lift = weighted.selectExpr(
        "sum(weight * lift_points) / sum(weight) AS typical_lift_points"
    )
    return join_group_stats(weighted, pooled_lift, by=[]).selectExpr(
        *EXPERIMENT_KEYS,
        "lift_points",
        "sqrt(noise) AS standard_error",
        "typical_lift_points",
        "weight * (variety * lift_points + noise * typical_lift_points) AS expected_lift_points",
    )


def _observed_lifts(contingency_tables: DataFrame) -> DataFrame:
    """Compute ``lift_points`` and its variance (``noise``) for tables with both arms and outcomes."""
    return contingency_tables.filter(
        "least(a0 + a1, b0 + b1, a0 + b0, a1 + b1) > 0"
    ).select(
        *EXPERIMENT_KEYS,
        _lift_points(*map(col, CELLS)).alias("lift_points"),
        expr("100 * (a1 + b1) / (a0 + a1 + b0 + b1) AS rate"),
        expr("rate * (100 - rate) * (1 / (a0 + a1) + 1 / (b0 + b1)) AS noise"),
    )


def _lift_points(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    return 100 * (ratio(b1, b0 + b1) - ratio(a1, a0 + a1))
