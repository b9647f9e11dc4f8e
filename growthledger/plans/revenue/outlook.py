"""Projections of payer lifetime and cohort value from right-censored payment histories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    first,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from growthledger.functions.numbers import to_money, ratio
from growthledger.operators.survival import project_survival
from growthledger.plans.revenue.retention import cohort_retention, payer_survival_curve


def cumulative_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort retention matrix with each cohort's cumulative revenue as ``earned``."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cumulative_revenue = to_money(F.sum("revenue").over(cohort_window))
    return cohort_retention(spark, data_dir).withColumn("earned", cumulative_revenue)


def expected_payer_lifetime(
    spark: SparkSession, data_dir: str, horizon: int = 60
) -> DataFrame:
    """Estimate the expected number of consecutive paid months for a new payer, by language.

    A simple mean is biased low because the longest lifetimes are censored, so this extrapolates the
    survival curve to ``horizon`` months. ``first_churn`` is the churn probability after the first
    month; the higher ``settling`` is, the faster that probability declines among retained payers.
    """
    curves = payer_survival_curve(spark, data_dir)
    projected = project_survival(curves, "months", ["language"], horizon)
    return projected.withColumnRenamed("expected_periods", "expected_months")


def cohort_value_projection(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Project each monthly cohort's cumulative revenue to ``horizon`` months for comparison.

    Younger cohorts are extrapolated with the pooled monthly growth factors of older cohorts at the
    same age (the chain-ladder method). The projection is null if no cohort has reached the horizon,
    or if the older cohorts had no revenue to derive a growth factor from.
    """
    cohort_months = cumulative_cohort_revenue(spark, data_dir).filter(
        col("months_since") < horizon
    )
    # There is one row per cohort and age, so window sizes are bounded by the number of months.
    age_window = Window.partitionBy("months_since")
    prior_revenue = F.sum(col("earned") - col("revenue")).over(age_window)
    with_growth = cohort_months.withColumn(
        "growth", ratio(F.sum("earned").over(age_window), prior_revenue)
    )
    cohorts = with_growth.groupBy("cohort_month", "cohort_size").agg(
        count("*").cast("int").alias("months_observed"),
        max_by("earned", "months_since").alias("revenue"),
        sort_array(collect_list(struct("months_since", "growth")))["growth"].alias(
            "growths"
        ),
    )
    oldest_cohort_factors = first("growths").over(Window.orderBy("cohort_month"))
    remaining_factors = F.slice("growths", col("months_observed") + 1, horizon)
    projected = aggregate(
        remaining_factors,
        col("revenue").cast("double"),
        lambda acc, factor: acc * factor,
    )
    return (
        cohorts.withColumn("growths", oldest_cohort_factors)
        .withColumn("projected_revenue", when(size("growths") == horizon, projected))
        .withColumn(
            "projected_value_per_user", ratio("projected_revenue", "cohort_size")
        )
        .drop("growths")
    )
