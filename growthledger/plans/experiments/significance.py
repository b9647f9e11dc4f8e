"""Significance tests for differences between experiment arms."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from growthledger.operators.hypothesis import (
    ALPHA,
    chi_square_test,
    fisher_exact_test,
    is_significant,
    sequential_test,
    t_test,
    two_by_two_chi_square,
    two_by_two_t_test,
    with_q_values,
)
from growthledger.plans.experiments.observations import (
    ARMS,
    EXPERIMENT_KEYS,
    filter_arms,
    count_outcomes,
    pivot_outcome_counts,
    read_observations,
)


def run_conversion_tests(
    outcome_counts: DataFrame, arms: Sequence[str], alpha: float
) -> DataFrame:
    """Return ``t``, ``chi_square`` and ``fisher`` rows per experiment, with a significance flag.

    ``t`` is based on control minus treatment, so it is negative when the treatment converts better.
    The Fisher statistic is the conversion odds ratio of treatment to control.
    """
    with_fisher = fisher_exact_test(
        pivot_outcome_counts(outcome_counts, arms)
    ).withColumnRenamed("p_value", "fisher_p")
    with_t = two_by_two_t_test(with_fisher).withColumnsRenamed(
        {"dof": "t_dof", "p_value": "t_p"}
    )
    results = two_by_two_chi_square(with_t).selectExpr(
        *EXPERIMENT_KEYS,
        """stack(3,
            't', t, t_dof, t_p,
            'chi_square', chi2, dof, p_value,
            'fisher', odds_ratio, NULL, fisher_p) AS (test, statistic, dof, p_value)""",
    )
    return results.withColumn("significant", is_significant("p_value", alpha))


def conversion_t_test(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Run Student's t-test on each experiment's mean outcome, including non-binary values."""
    observations = filter_arms(read_observations(spark, data_dir), arms)
    return t_test(observations, "test_group", "conversion", arms, EXPERIMENT_KEYS)


def conversion_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence over all arms and outcomes of each experiment."""
    outcome_counts = count_outcomes(read_observations(spark, data_dir))
    return chi_square_test(outcome_counts, "test_group", "conversion", EXPERIMENT_KEYS)


def conversion_fisher_test(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Run Fisher's exact test per experiment and return the result with its 2x2 counts."""
    outcome_counts = count_outcomes(read_observations(spark, data_dir))
    return fisher_exact_test(pivot_outcome_counts(outcome_counts, arms))


def verdict_agreement(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS, alpha: float = ALPHA
) -> DataFrame:
    """Count each experiment's significant tests out of three; disagreement calls for more data."""
    results = run_conversion_tests(
        count_outcomes(read_observations(spark, data_dir)), arms, alpha
    )
    test_counts = results.groupBy(EXPERIMENT_KEYS).agg(
        count("significant").alias("tests"),
        count_if("significant").alias("significant_tests"),
    )
    return test_counts.selectExpr("*", "significant_tests IN (0, tests) AS unanimous")


def segment_fisher_tests(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS, alpha: float = ALPHA
) -> DataFrame:
    """Run Fisher's exact test for each experiment segment with observations in both arms.

    Multiple comparisons inflate the false positive rate, so significance is based on the q-value.
    """
    observations = read_observations(spark, data_dir).filter("segment IS NOT NULL")
    contingency_tables = pivot_outcome_counts(
        count_outcomes(observations, "segment"), arms, "segment"
    )
    results = fisher_exact_test(
        contingency_tables.filter("a0 + a1 > 0 AND b0 + b1 > 0")
    )
    significant = is_significant("q_value", alpha, places=9)
    return with_q_values(results, EXPERIMENT_KEYS).withColumn(
        "significant", significant
    )


def sequential_conversion_test(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    typical_lift_points: float = 3.0,
) -> DataFrame:
    """Run a daily sequential test per experiment and flag when early stopping would be valid.

    Stopping as soon as a fixed-horizon test is significant inflates the false positive rate well
    above ``alpha``. This test controls it, and stops soonest for lifts near ``typical_lift_points``.
    """
    observations = read_observations(spark, data_dir).filter("timestamp IS NOT NULL")
    with_date = observations.withColumn("test_date", col("timestamp").cast("date"))
    daily_counts = pivot_outcome_counts(
        count_outcomes(with_date, "test_date"), arms, "test_date"
    )
    return sequential_test(
        daily_counts, "test_date", EXPERIMENT_KEYS, typical_lift_points / 100
    ).select(
        *EXPERIMENT_KEYS,
        "test_date",
        "n_a",
        "n_b",
        expr("100 * lift AS lift_points"),
        "p_value",
        is_significant("p_value", alpha).alias("can_stop"),
    )


def experiment_sensitivity(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    power: float = 0.8,
) -> DataFrame:
    """Compute each experiment's minimum detectable lift, to help interpret non-significant results.

    ``rows_for_one_point`` is the sample size per arm needed to detect a one percentage point lift.
    Both use the normal approximation at the pooled rate, and are null if that rate is 0 or 1.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    contingency_tables = pivot_outcome_counts(
        count_outcomes(read_observations(spark, data_dir)), arms
    )
    variance = "nullif(joint_rate * (1 - joint_rate), 0)"
    return contingency_tables.filter("a0 + a1 > 0 AND b0 + b1 > 0").selectExpr(
        *EXPERIMENT_KEYS,
        "a0 + a1 AS n_a",
        "b0 + b1 AS n_b",
        "(a1 + b1) / (n_a + n_b) AS joint_rate",
        f"100 * {z}D * sqrt({variance} * (1 / n_a + 1 / n_b)) AS detectable_lift_points",
        f"ceil(2 * {variance} * pow(100 * {z}D, 2)) AS rows_for_one_point",
    )
