"""Treatment effects on post-exposure revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date, when, zeroifnull

from growthledger.functions.numbers import sum_money
from growthledger.operators.hypothesis import (
    ALPHA,
    covariate_adjusted_test,
    is_significant,
    t_test,
)
from growthledger.operators.ranks import rank_sum_test
from growthledger.plans.experiments.observations import (
    ARMS,
    EXPERIMENT_KEYS,
    filter_arms,
    read_observations,
)
from growthledger.plans.revenue.payments import AMOUNT, read_payments


def first_exposures(observations: DataFrame, arms: Sequence[str]) -> DataFrame:
    """Return the first exposure ``day`` and treatment flag (``changed``) of each single-arm user."""
    is_treatment = col("test_group") == arms[1]
    valid_observations = filter_arms(observations, arms).filter(
        "user_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    exposures = valid_observations.groupBy(*EXPERIMENT_KEYS, "user_id").agg(
        expr("unix_date(date(min(timestamp))) AS day"),
        when(F.min(is_treatment) == F.max(is_treatment), F.max(is_treatment)).alias(
            "changed"
        ),
    )
    return exposures.filter("changed IS NOT NULL")


def exposed_user_revenue(
    observations: DataFrame, payments: DataFrame, arms: Sequence[str], days: int
) -> DataFrame:
    """Sum each user's revenue over the ``days`` starting at first exposure and the ``days`` before.

    Returns ``experiment_id``, ``changed``, ``revenue`` and ``prior_revenue``. Users exposed to both
    arms are excluded. Exposures and daily payments are unioned into one timeline per user to
    avoid join fan-out for users in many experiments.
    """
    daily_payments = payments.groupBy(
        "user_id", unix_date("payment_date").alias("day")
    ).agg(sum_money(AMOUNT).alias("paid"))
    timeline = first_exposures(observations, arms).unionByName(
        daily_payments, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    return timeline.select(
        *EXPERIMENT_KEYS,
        "changed",
        zeroifnull(F.sum("paid").over(user_window.rangeBetween(0, days - 1))).alias(
            "revenue"
        ),
        zeroifnull(F.sum("paid").over(user_window.rangeBetween(-days, -1))).alias(
            "prior_revenue"
        ),
    ).filter("changed IS NOT NULL")


def experiment_revenue_t_test(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    days: int = 30,
) -> DataFrame:
    """Run a t-test on revenue per user within ``days`` of first exposure for each experiment."""
    user_revenue = exposed_user_revenue(
        read_observations(spark, data_dir), read_payments(spark, data_dir), arms, days
    )
    return t_test(
        user_revenue, "changed", "revenue", (False, True), EXPERIMENT_KEYS
    ).select(
        *EXPERIMENT_KEYS,
        col("n_a").alias("users_a"),
        col("n_b").alias("users_b"),
        "mean_a",
        "mean_b",
        "t",
        "p_value",
        is_significant("p_value", alpha).alias("significant"),
    )


def variance_reduced_revenue_test(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    days: int = 30,
) -> DataFrame:
    """Test each treatment's effect on revenue per user, with pre-exposure revenue as a covariate.

    Revenue varies far more between users than between arms. Removing the variance explained by
    prior spending lowers the minimum detectable effect for the same sample size.
    """
    user_revenue = exposed_user_revenue(
        read_observations(spark, data_dir), read_payments(spark, data_dir), arms, days
    )
    results = covariate_adjusted_test(
        user_revenue, "changed", "revenue", "prior_revenue", EXPERIMENT_KEYS
    )
    return results.withColumn("significant", is_significant("p_value", alpha))


def experiment_revenue_rank_test(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    days: int = 30,
) -> DataFrame:
    """Compare revenue per user between arms with a rank-sum test, which is robust to outliers.

    ``superiority`` is the probability that a treatment user spends more than a control user.
    """
    user_revenue = exposed_user_revenue(
        read_observations(spark, data_dir), read_payments(spark, data_dir), arms, days
    )
    results = rank_sum_test(user_revenue, "changed", "revenue", EXPERIMENT_KEYS)
    renamed = results.withColumnsRenamed({"n_a": "users_a", "n_b": "users_b"})
    return renamed.withColumn("significant", is_significant("p_value", alpha))
