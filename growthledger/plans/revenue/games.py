"""Cross-sell between games and anomaly detection on daily payment volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    first,
    pmod,
    unix_date,
    var_samp,
)

from growthledger.functions.numbers import sum_money, ratio
from growthledger.operators.series import fill_gaps
from growthledger.plans.revenue.payments import AMOUNT, read_payments


def game_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's payers, revenue and mean days to cross-sell, by the payers' first game.

    ``first_game`` comes from a payer's earliest payment with a non-null game; same-day ties are
    broken by name. The first game's own row includes all its payers, so revenue totals reconcile.
    """
    payments = read_payments(spark, data_dir).filter("game_name IS NOT NULL")
    payer_games = payments.groupBy("user_id", "game_name").agg(
        F.min("payment_date").alias("since"), sum_money(AMOUNT).alias("spent")
    )
    payer_window = Window.partitionBy("user_id").orderBy("since", "game_name")
    game_pairs = payer_games.select(
        first("game_name").over(payer_window).alias("first_game"),
        "game_name",
        datediff("since", first("since").over(payer_window)).alias("days"),
        "spent",
    )
    pair_totals = game_pairs.groupBy("first_game", "game_name").agg(
        count("*").alias("paid_users"),
        sum_money("spent").alias("revenue"),
        avg("days").alias("mean_days_to_first_payment"),
    )
    acquired_payers = F.max("paid_users").over(Window.partitionBy("first_game"))
    return pair_totals.withColumn(
        "share_of_first_game", ratio("paid_users", acquired_payers)
    )


def payment_volume_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 8, deviations: float = 4.0
) -> DataFrame:
    """Detect anomalous daily payment counts per game, such as outages or duplicate loads.

    Each day's baseline is the same weekday in the preceding ``weeks``. Missing days are zero-filled
    up to the latest payment date of any game, so games whose payments stop are also detected. The
    variance is floored at the Poisson variance to avoid false positives after low-variance weeks.
    """
    payments = read_payments(spark, data_dir)
    daily_totals = payments.groupBy(
        "game_name", unix_date("payment_date").alias("day")
    ).agg(count("*").alias("payments"), sum_money(AMOUNT).alias("revenue"))
    last_day = unix_date(payments.select(F.max("payment_date")).scalar())
    weekday_window = Window.partitionBy("game_name", pmod("day", 7))
    baseline_window = weekday_window.orderBy("day").rowsBetween(-weeks, -1)
    with_baseline = fill_gaps(daily_totals, "day", ["game_name"], last=last_day).select(
        "*",
        count("*").over(baseline_window).alias("weeks"),
        avg("payments").over(baseline_window).alias("usual_payments"),
        var_samp("payments").over(baseline_window).alias("variance"),
    )
    scored = with_baseline.filter(col("weeks") == weeks).selectExpr(
        "game_name",
        "date_from_unix_date(day) AS payment_date",
        "payments",
        "revenue",
        "usual_payments",
        "(payments - usual_payments) / sqrt(greatest(variance, usual_payments, 1)) AS deviations",
    )
    return scored.filter(F.round(F.abs("deviations"), 9) > deviations)
