"""MRR change attribution, trends and seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    lag,
    struct,
)

from growthledger.functions.numbers import (
    fall,
    to_money,
    sum_money,
    percent_of_previous,
    ratio,
    rise,
)
from growthledger.operators.ordering import get_extreme_rows, top_k
from growthledger.operators.series import decompose_seasonality, fill_months
from growthledger.plans.revenue.payments import (
    AMOUNT,
    closing_month,
    monthly_revenue,
    first_payment_month,
    read_payments,
    read_profiles,
)

# MRR is the product of these three factors.
_MRR_FACTORS = {
    "payers": "double(paid_users)",
    "frequency": "payments / paid_users",
    "price": "double(mrr) / payments",
}


def mrr_change_drivers(
    spark: SparkSession, data_dir: str, per_month: int = 5
) -> DataFrame:
    """Return each month's top (game, language, age band) segments by absolute MRR change."""
    payments = read_payments(spark, data_dir)
    group_cols = ["game_name", "language", "age_band"]
    segment_mrr = (
        monthly_revenue(payments, "user_id", "game_name")
        .join(read_profiles(spark, data_dir), "user_id", "left")
        .groupBy(*group_cols, "year_month")
        .agg(F.sum("mrr").alias("amount"))
    )
    # Also emit each amount as next month's baseline, so segments that drop to zero get a row.
    changes = (
        segment_mrr.selectExpr("*", "explode(array(0, 1)) AS shift")
        .groupBy(add_months("year_month", "shift").alias("year_month"), *group_cols)
        .agg(
            sum_money("amount", col("shift") == 0).alias("mrr"),
            sum_money("amount", col("shift") == 1).alias("previous_mrr"),
        )
        .withColumn("mrr_change", to_money(expr("mrr - previous_mrr")))
        .filter("mrr_change != 0")
        .filter(col("year_month") > first_payment_month(payments))
        .filter(col("year_month") <= closing_month(payments))
    )
    month_total = F.sum("mrr_change").over(Window.partitionBy("year_month"))
    order = [F.abs("mrr_change").desc(), *map(asc_nulls_last, group_cols)]
    top_drivers = top_k(
        changes.withColumn("total_change", to_money(month_total)),
        per_month,
        order,
        ["year_month"],
    )
    return top_drivers.select(
        "year_month",
        "position",
        *group_cols,
        "mrr",
        "previous_mrr",
        "mrr_change",
        "total_change",
    )


def mrr_change_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each game's MRR change into payer count, payment frequency and price effects.

    Effects are Shapley values (marginal contributions averaged over all factor orderings), so they
    sum to ``mrr_change``. A month is included only if the game had payments in the previous month.
    """
    grouped = read_payments(spark, data_dir).groupBy("game_name", "year_month")
    monthly = grouped.agg(
        sum_money(AMOUNT).alias("mrr"),
        count("*").alias("payments"),
        count_distinct("user_id").alias("paid_users"),
    ).withColumns({name: expr(sql) for name, sql in _MRR_FACTORS.items()})
    window = Window.partitionBy("game_name").orderBy("year_month")
    lagged = lag(struct("year_month", "mrr", *_MRR_FACTORS)).over(window)
    paired = monthly.withColumn("old", lagged).filter(
        "add_months(old.year_month, 1) = year_month"
    )

    def shapley(factor: str) -> Column:
        a, b = (other for other in _MRR_FACTORS if other != factor)
        weight = (
            f"(old.{a} * old.{b} + {a} * {b}) / 3 + (old.{a} * {b} + {a} * old.{b}) / 6"
        )
        return expr(f"({factor} - old.{factor}) * ({weight}) AS {factor}_effect")

    mrr_change = to_money(expr("mrr - old.mrr")).alias("mrr_change")
    return paired.select(
        "game_name", "year_month", "mrr", mrr_change, *map(shapley, _MRR_FACTORS)
    )


def game_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR and payment count per game and month, omitting months without payments."""
    return monthly_revenue(read_payments(spark, data_dir), "game_name")


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each game's MRR into trend and seasonality, and add seasonally adjusted MRR."""
    revenue = (
        game_revenue(spark, data_dir).filter("game_name IS NOT NULL").drop("payments")
    )
    series = fill_months(revenue, "year_month", ["game_name"])
    decomposed = decompose_seasonality(series, "year_month", "mrr", ["game_name"])
    return decomposed.withColumn("adjusted_mrr", ratio("mrr", "seasonal_index"))


def game_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR as a percentage of each game's previous month with payments; 0 if no baseline."""
    revenue = _with_previous_mrr(game_revenue(spark, data_dir))
    return revenue.withColumn(
        "percent_of_previous", percent_of_previous("mrr", "previous_mrr")
    )


def game_revenue_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's MRR increases and decreases as positive series for a waterfall chart."""
    return _with_previous_mrr(game_revenue(spark, data_dir)).withColumns(
        {"rise": rise("mrr", "previous_mrr"), "fall": fall("mrr", "previous_mrr")}
    )


def best_and_worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's highest and lowest MRR months, breaking ties by earliest month."""
    return get_extreme_rows(
        game_revenue(spark, data_dir), "year_month", "mrr", ["game_name"]
    ).selectExpr(
        "game_name",
        "highest.year_month AS best_month",
        "highest.mrr AS best_mrr",
        "lowest.year_month AS worst_month",
        "lowest.mrr AS worst_mrr",
    )


def _with_previous_mrr(revenue: DataFrame) -> DataFrame:
    previous_mrr = lag("mrr").over(
        Window.partitionBy("game_name").orderBy("year_month")
    )
    return revenue.select(
        "game_name", "year_month", "mrr", previous_mrr.alias("previous_mrr")
    )
