"""Experiment summaries: sample sizes, durations, conversion rates and integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, year

from growthledger.functions.dates import elapsed_days
from growthledger.functions.numbers import ratio, total
from growthledger.functions.text import format_percent
from growthledger.operators.hypothesis import arm_labels
from growthledger.plans.experiments.observations import (
    ARM_KEYS,
    ARMS,
    EXPERIMENT_KEYS,
    read_observations,
)

# Chi-square critical value for sample ratio mismatch (1 degree of freedom, alpha = 0.05).
_SRM_CHI_SQUARE_THRESHOLD = 3.841459


def conversion_summary(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count observations, distinct users and conversions per group, with numeric and text rates.

    The rate is total conversions divided by distinct users, so repeat users can push it above 1.
    Users are counted once per experiment, since each experiment is an opportunity to convert.
    """
    participant_keys = [
        column for column in (*EXPERIMENT_KEYS, "user_id") if column not in by
    ]
    counts = observations.groupBy(*by).agg(
        count("*").alias("observations"),
        count_distinct(*participant_keys).alias("users"),
        total("conversion").alias("conversions"),
    )
    return counts.withColumns(
        {
            "conversion_rate": ratio("conversions", "users"),
            "rate_text": format_percent("conversions", "users"),
        }
    )


def summarize_arms(observations: DataFrame) -> DataFrame:
    """Compute :func:`conversion_summary` for each arm with a non-null label."""
    return conversion_summary(observations.filter("test_group IS NOT NULL"), ARM_KEYS)


def summarize_experiment_periods(observations: DataFrame) -> DataFrame:
    """Return each experiment's first and last timestamps and duration in 24-hour days, rounded up."""
    periods = observations.groupBy(EXPERIMENT_KEYS).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at")
    )
    return periods.withColumn("duration_days", elapsed_days("started_at", "ended_at"))


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, conversions and conversion rate for each experiment arm."""
    return summarize_arms(read_observations(spark, data_dir))


def arm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users in each experiment arm."""
    return arm_summary(spark, data_dir).select(*ARM_KEYS, "users")


def arm_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions in each experiment arm; this does not require a shuffle by user."""
    return arm_summary(spark, data_dir).select(*ARM_KEYS, "conversions")


def arm_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions per distinct user for each experiment arm."""
    return arm_summary(spark, data_dir).select(*ARM_KEYS, "conversion_rate")


def control_baseline(
    spark: SparkSession, data_dir: str, control: str = ARMS[0]
) -> DataFrame:
    """Summarize control-arm conversion per segment, as a baseline for planning new experiments."""
    control_observations = read_observations(spark, data_dir).filter(
        col("test_group") == control
    )
    return conversion_summary(control_observations, ["segment"])


def segment_rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per experiment and segment as a label such as ``12.50%``."""
    group_keys = [*EXPERIMENT_KEYS, "segment"]
    return conversion_summary(read_observations(spark, data_dir), group_keys).select(
        *group_keys, "rate_text"
    )


def experiment_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's start time, end time and duration in days."""
    return summarize_experiment_periods(read_observations(spark, data_dir))


def experiment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active experiments and observations per day."""
    observations = read_observations(spark, data_dir).filter("timestamp IS NOT NULL")
    with_date = observations.withColumn("test_date", col("timestamp").cast("date"))
    return with_date.groupBy(year("test_date").alias("test_year"), "test_date").agg(
        count_distinct("experiment_id").alias("experiments"),
        count("*").alias("observations"),
    )


def experiment_integrity_audit(
    spark: SparkSession, data_dir: str, arms: Sequence[str] = ARMS
) -> DataFrame:
    """Check test assumptions: one row and arm per user, valid outcomes, no sample ratio mismatch."""
    is_valid = "user_id IS NOT NULL AND test_group IS NOT NULL AND conversion IN (0, 1)"
    grouped_by_user = read_observations(spark, data_dir).groupBy(
        *EXPERIMENT_KEYS, "user_id"
    )
    user_stats = grouped_by_user.agg(
        count("*").alias("observations"),
        expr(f"count_if(({is_valid}) IS NOT TRUE) AS unusable_rows"),
        F.min("test_group").alias("first_arm"),
        F.max("test_group").alias("last_arm"),
    )
    has_user_id = col("user_id").isNotNull()
    min_arm = col("first_arm")
    max_arm = col("last_arm")
    experiment_stats = user_stats.groupBy(EXPERIMENT_KEYS).agg(
        F.sum("observations").alias("observations"),
        F.sum("unusable_rows").alias("unusable_rows"),
        count_if(has_user_id & (col("observations") > 1)).alias("repeated_users"),
        count_if(has_user_id & (min_arm != max_arm)).alias("crossover_users"),
        *(
            count_if(has_user_id & (min_arm == label) & (max_arm == label)).alias(
                f"users_{arm}"
            )
            for arm, label in arm_labels(arms).items()
        ),
    )
    return experiment_stats.selectExpr(
        "*",
        "try_divide(pow(users_a - users_b, 2), users_a + users_b) AS split_chi2",
        f"split_chi2 > {_SRM_CHI_SQUARE_THRESHOLD} AS uneven_split",
    )
