"""Payment-level analyses: price points, amount statistics, refunds and late-arriving payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import sum_money, rounded_ratio
from growthledger.operators.distributions import histogram
from growthledger.operators.frequencies import (
    mean_interval,
    medians,
    modes,
    value_counts,
)
from growthledger.plans.revenue.payments import AMOUNT, read_payments
from growthledger.sources.scratch import materialize
from growthledger.sources.tables import read_table


def payment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payment rows, including invalid ones, for tracing a metric to its source."""
    return read_table(spark, data_dir, "games_payments")


def payment_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's raw payment rows by kind: purchase, refund, free or unknown amount."""
    amount = col(AMOUNT)
    kind = (
        when(amount > 0, "purchase")
        .when(amount < 0, "refund")
        .when(amount == 0, "free")
    )
    per_kind = payment_log(spark, data_dir).groupBy(
        "game_name", kind.otherwise("unknown").alias("kind")
    )
    return per_kind.agg(count("*").alias("payments"))


def revenue_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by load month, to show how long late data keeps arriving."""
    per_load_month = read_payments(spark, data_dir).groupBy(
        "year_month", month_start("loaded_at").alias("load_month")
    )
    return per_load_month.agg(sum_money(AMOUNT).alias("revenue"))


def gross_revenue_and_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross revenue and refunds as positive amounts; MRR is their difference."""
    amount = col(AMOUNT)
    per_month = read_payments(spark, data_dir).groupBy("year_month")
    return per_month.agg(
        sum_money(amount, amount > 0).alias("gross_revenue"),
        sum_money(-amount, amount < 0).alias("refunds"),
    )


def refunded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users with a refund in each game."""
    refunded_user_id = when(col(AMOUNT) < 0, col("user_id"))
    per_game = read_payments(spark, data_dir).groupBy("game_name")
    return per_game.agg(count_distinct(refunded_user_id).alias("refunded_users"))


def average_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's mean payment, rounded exactly to cents."""
    per_game = read_payments(spark, data_dir).groupBy("game_name")
    return per_game.agg(
        rounded_ratio(F.sum(AMOUNT), count("*")).alias("average_payment")
    )


def average_payment_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's mean payment with its 95% confidence interval."""
    return mean_interval(_payment_amount_counts(spark, data_dir))


def median_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's exact median payment."""
    return medians(materialize(_payment_amount_counts(spark, data_dir)))


def commonest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each game's payment amounts, including ties."""
    return modes(_payment_amount_counts(spark, data_dir))


def payment_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Return an equal-width histogram of each game's payment amounts."""
    return histogram(_payment_amount_counts(spark, data_dir), bins)


def _payment_amount_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_payments(spark, data_dir), AMOUNT, ["game_name"])
