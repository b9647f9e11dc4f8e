"""Chart datasets for experiment analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthledger.operators.distributions import (
    auto_histogram,
    density,
    scale_density_to_histogram,
)
from growthledger.operators.frequencies import mean_interval, percentile_interval
from growthledger.operators.groups import join_group_stats
from growthledger.operators.hypothesis import contingency_table
from growthledger.operators.resampling import bootstrap_mean_interval
from growthledger.plans.experiments.observations import (
    ARM_KEYS,
    ARMS,
    EXPERIMENT_KEYS,
    filter_binary_outcomes,
    filter_arms,
    count_outcomes,
    outcome_frequencies,
    read_observations,
)
from growthledger.sources.scratch import materialize


def build_contingency_table(outcome_counts: DataFrame) -> DataFrame:
    """Build each experiment's contingency table, including empty cells and expected counts."""
    return contingency_table(
        outcome_counts, "test_group", "conversion", EXPERIMENT_KEYS
    )


def compute_arm_intervals(outcome_counts: DataFrame) -> DataFrame:
    """Compute each arm's confidence interval for the mean and central 95% range of outcomes."""
    frequencies = outcome_frequencies(outcome_counts)
    intervals = join_group_stats(
        mean_interval(frequencies), percentile_interval(frequencies), ARM_KEYS
    )
    return intervals.withColumns(
        {bound: F.round(bound, 6) for bound in ("percentile_low", "percentile_high")}
    )


def conversion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate arm by outcome per experiment, including empty cells and expected counts."""
    return build_contingency_table(count_outcomes(read_observations(spark, data_dir)))


def conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's 95% confidence interval for mean conversion and 95% percentile interval.

    Only the confidence interval measures uncertainty in the rate. For binary outcomes, the
    percentile interval is usually [0, 1].
    """
    return compute_arm_intervals(
        materialize(count_outcomes(read_observations(spark, data_dir)))
    )


def conversion_bootstrap_interval(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS, seed: int = 0
) -> DataFrame:
    """Return bar chart data: per-arm conversion rate and 95% bootstrap CI (1,000 resamples)."""
    outcome_counts = count_outcomes(
        filter_binary_outcomes(read_observations(spark, data_dir), arms)
    )
    return bootstrap_mean_interval(outcome_frequencies(outcome_counts), seed=seed)


def conversion_histogram(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Return a histogram of each arm's outcomes, with the bin count chosen from that arm's data."""
    return auto_histogram(materialize(_arm_frequencies(spark, data_dir, arms)))


def conversion_density(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    histogram_scale: bool = False,
) -> DataFrame:
    """Estimate the density curve to overlay on each arm's histogram.

    If ``histogram_scale`` is set, add a ``height`` column scaled to the histogram counts.
    """
    frequencies = _arm_frequencies(spark, data_dir, arms)
    densities = density(frequencies)
    return (
        scale_density_to_histogram(densities, auto_histogram(frequencies), ARM_KEYS)
        if histogram_scale
        else densities
    )


def _arm_frequencies(
    spark: SparkSession, data_dir: str, arms: Sequence[str]
) -> DataFrame:
    return outcome_frequencies(
        count_outcomes(filter_arms(read_observations(spark, data_dir), arms))
    )
