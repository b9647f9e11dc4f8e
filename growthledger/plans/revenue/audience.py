"""Payer counts by game and period, and payer profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from growthledger.functions.numbers import sum_money, rounded_ratio
from growthledger.plans.revenue.payments import (
    AMOUNT,
    monthly_revenue,
    read_payments,
    read_profiles,
    with_prev_and_next_month,
)
from growthledger.sources.published import publish
from growthledger.sources.scratch import output_or_scratch

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14
_GRAINS = ("month", "quarter", "year", "all")


def payer_sketches(payments: DataFrame) -> DataFrame:
    """Aggregate revenue and a HyperLogLog sketch of payers per game and month."""
    return payments.groupBy("game_name", "year_month").agg(
        sum_money(AMOUNT).alias("revenue"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("payers"),
    )


def payers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to revenue and distinct payers per month, quarter, year and all time."""
    periods = sketches.withColumn("grain", explode(lit(list(_GRAINS)))).withColumn(
        "period_start", expr("IF(grain = 'all', NULL, trunc(year_month, grain))")
    )
    return periods.groupBy("game_name", "grain", "period_start").agg(
        sum_money("revenue").alias("revenue"),
        hll_sketch_estimate(hll_union_agg("payers")).alias("paid_users"),
    )


def approx_paid_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each game's distinct payers for every month, quarter and year and for all time.

    Distinct counts are not additive, but sketches can be merged. Monthly sketches are published as
    ``payer_sketches`` and rolled up to longer periods without rescanning the payments.
    """
    location = f"{output_or_scratch(spark, output_dir)}/payer_sketches"
    return payers_by_period(
        publish(payer_sketches(read_payments(spark, data_dir)), location)
    )


def game_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact all-time count of distinct payers per game."""
    per_game = read_payments(spark, data_dir).groupBy("game_name")
    return per_game.agg(count_distinct("user_id").alias("paid_users"))


def game_arppu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payer count, ARPPU and repeat buyer count per game and month."""
    payer_months = monthly_revenue(
        read_payments(spark, data_dir), "game_name", "user_id"
    )
    game_totals = payer_months.groupBy("game_name", "year_month").agg(
        sum_money("mrr").alias("mrr"),
        count("*").alias("paid_users"),
        expr("count_if(payments > 1) AS repeat_buyers"),
    )
    return game_totals.withColumn("arppu", rounded_ratio("mrr", "paid_users"))


def payer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension for the dashboard's language, age and device filters."""
    return read_profiles(spark, data_dir).selectExpr(
        "user_id",
        "language",
        "age",
        "age_band",
        "has_older_device_model AS older_device",
    )


def older_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all users and those known to have an older device, per language."""
    per_language = read_profiles(spark, data_dir).groupBy("language")
    return per_language.agg(
        count("*").alias("users"),
        count_if("has_older_device_model").alias("older_devices"),
    )


def profiled_payer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each payer's monthly MRR to their profile, leaving nulls if it is missing."""
    return _read_payer_months(spark, data_dir).join(
        payer_profiles(spark, data_dir), "user_id", "left"
    )


def previous_payer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's paid months with the previous paid month and its MRR."""
    return with_prev_and_next_month(_read_payer_months(spark, data_dir)).drop(
        "next_month"
    )


def next_payer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's paid months with the next paid month, if any."""
    return with_prev_and_next_month(_read_payer_months(spark, data_dir)).drop(
        "previous_month", "previous_mrr"
    )


def _read_payer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(read_payments(spark, data_dir), "user_id").drop("payments")
