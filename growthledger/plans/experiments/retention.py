"""Treatment effects on payer retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, unix_date, when

from growthledger.functions.dates import month_number
from growthledger.operators.hypothesis import ALPHA, is_significant
from growthledger.operators.ranks import log_rank_test
from growthledger.plans.experiments.observations import (
    ARMS,
    EXPERIMENT_KEYS,
    read_observations,
)
from growthledger.plans.experiments.revenue import first_exposures
from growthledger.plans.revenue.payments import closing_month, read_payments


def post_exposure_paid_streaks(
    exposures: DataFrame, payments: DataFrame, days: int
) -> DataFrame:
    """Return each user's streak of consecutive paid ``months`` starting within ``days`` of exposure.

    A streak is marked ``ended`` unless it reaches the closing month. Exposures and payment days are
    unioned into one timeline per user and scanned once in descending order to avoid a join.
    """
    payment_days = payments.select(
        "user_id",
        unix_date("payment_date").alias("day"),
        month_number("payment_date").alias("month"),
    )
    timeline = exposures.unionByName(payment_days.distinct(), allowMissingColumns=True)
    desc_window = Window.partitionBy("user_id").orderBy(desc("day"))
    later_days_window = desc_window.rangeBetween(Window.unboundedPreceding, -1)
    streak_continues = F.min("month").over(later_days_window) <= col("month") + 1
    with_streak_end = timeline.withColumn(
        "ending", when(streak_continues, None).otherwise(col("month"))
    )
    streaks = with_streak_end.withColumns(
        {
            "first_day": F.min(when(col("month").isNotNull(), col("day"))).over(
                desc_window
            ),
            "first_month": F.min("month").over(desc_window),
            "last_month": F.min("ending").over(desc_window),
        }
    )
    return streaks.filter(f"changed IS NOT NULL AND first_day < day + {days}").select(
        *EXPERIMENT_KEYS,
        "changed",
        expr("last_month - first_month + 1 AS months"),
        (col("last_month") < month_number(closing_month(payments))).alias("ended"),
    )


def experiment_retention_test(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    days: int = 30,
) -> DataFrame:
    """Test whether time to churn differs between treatment and control payers in each experiment.

    A payer is a user in exactly one arm who pays within ``days`` of first exposure. The log-rank
    test treats users still paying at the end of the data as right-censored; ``z`` is positive if
    treatment payers churn sooner.
    """
    exposures = first_exposures(read_observations(spark, data_dir), arms)
    streaks = post_exposure_paid_streaks(
        exposures, read_payments(spark, data_dir), days
    )
    return log_rank_test(streaks, "changed", "months", "ended", EXPERIMENT_KEYS).select(
        *EXPERIMENT_KEYS,
        *(col(f"n_{arm}").alias(f"payers_{arm}") for arm in "ab"),
        *(col(f"ended_{arm}").alias(f"churned_{arm}") for arm in "ab"),
        "z",
        "p_value",
        is_significant("p_value", alpha).alias("significant"),
    )
