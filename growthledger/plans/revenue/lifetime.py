"""Customer lifetime and lifetime value (LTV) analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lag

from growthledger.functions.dates import calendar_months_between
from growthledger.functions.numbers import sum_money, percent_change, ratio
from growthledger.operators.frequencies import medians
from growthledger.operators.groups import (
    expand_grouping_levels,
    join_group_stats,
    join_group_stats_skewed,
)
from growthledger.operators.ordering import with_running_totals, top_k
from growthledger.plans.revenue.payments import (
    AMOUNT,
    closing_month,
    monthly_revenue,
    payer_history_window,
    payer_lifetimes,
    read_payments,
    read_profiles,
)
from growthledger.sources.scratch import materialize

_SEGMENT_LEVELS = {
    "all": [],
    "language": ["language"],
    "age_band": ["age_band"],
    "both": ["language", "age_band"],
}


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lifetime in months and mean LTV for each first-payment-month cohort."""
    per_cohort = payer_lifetimes(read_payments(spark, data_dir)).groupBy("first_month")
    return per_cohort.agg(
        count("*").alias("users"),
        avg("lifetime_months").alias("mean_lifetime_months"),
        ratio(F.sum("ltv"), count("*")).alias("mean_ltv"),
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's lifetime and LTV, ranked to show revenue concentration.

    Ties share a ``value_rank``. ``cumulative_share`` is the share of total revenue from payers
    with an equal or higher LTV; it is null unless total revenue is positive.
    """
    payers = materialize(payer_lifetimes(read_payments(spark, data_dir)))
    ltv_totals = payers.groupBy("ltv").agg(
        count("*").alias("users"), F.sum("ltv").alias("revenue")
    )
    ltv_ranks = with_running_totals(
        ltv_totals, ["ltv"], ["users", "revenue"], descending=True
    ).select(
        "ltv",
        "users",
        expr("running_users - users + 1 AS value_rank"),
        ratio("running_revenue", "total_revenue").alias("cumulative_share"),
    )
    return join_group_stats_skewed(
        payers, materialize(ltv_ranks), ["ltv"], "users"
    ).drop("users")


def lifetime_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean lifetime, mean and median LTV and ARPPU: overall, by language, age band and both."""
    payers = payer_lifetimes(read_payments(spark, data_dir))
    with_profiles = payers.join(read_profiles(spark, data_dir), "user_id", "left")
    # Pre-aggregate by segment and LTV before replicating rows for the four grouping levels.
    pre_aggregated = with_profiles.groupBy("language", "age_band", "ltv").agg(
        count("*").alias("frequency"),
        F.sum("lifetime_months").alias("lifetime_months"),
        F.sum("paid_months").alias("paid_months"),
        sum_money("ltv").alias("revenue"),
    )
    expanded = expand_grouping_levels(
        materialize(pre_aggregated), "level", _SEGMENT_LEVELS
    )
    segment_cols = ["level", "language", "age_band"]
    users = F.sum("frequency")
    revenue = F.sum("revenue")
    totals = expanded.groupBy(segment_cols).agg(
        users.alias("users"),
        ratio(F.sum("lifetime_months"), users).alias("mean_lifetime_months"),
        ratio(revenue, users).alias("mean_ltv"),
        ratio(revenue, F.sum("paid_months")).alias("arppu"),
    )
    ltv_counts = expanded.selectExpr(*segment_cols, "double(ltv) AS value", "frequency")
    return join_group_stats(
        totals, medians(ltv_counts, "median_ltv"), segment_cols
    ).select(
        *segment_cols,
        "users",
        "mean_lifetime_months",
        "mean_ltv",
        "median_ltv",
        "arppu"
    )


def winback_candidates(
    spark: SparkSession, data_dir: str, per_language: int = 100
) -> DataFrame:
    """The most valuable payers of each language who did not pay in the closing month.

    To shape the offer, each comes with the months they have been away, how often they have come
    back from a break before, and the game they spent most on.
    """
    payments = read_payments(spark, data_dir)
    gap = calendar_months_between(
        lag("year_month").over(payer_history_window()), "year_month"
    )
    history = monthly_revenue(payments, "user_id", "game_name").withColumn("gap", gap)
    # The rows are already partitioned by user, so neither aggregation needs a shuffle.
    payer_games = history.groupBy("user_id", "game_name").agg(
        sum_money("mrr").alias("spent"),
        F.max("year_month").alias("last_month"),
        expr("count_if(gap > 1) AS returns"),
    )
    payers = payer_games.groupBy("user_id").agg(
        sum_money("spent").alias("ltv"),
        F.max("last_month").alias("last_month"),
        F.sum("returns").cast("int").alias("earlier_returns"),
        expr(
            "min_by(game_name, struct(-spent, game_name IS NULL, game_name)) AS top_game"
        ),
    )
    lapsed = payers.withColumn(
        "months_away", calendar_months_between("last_month", closing_month(payments))
    )
    lapsed = lapsed.filter("months_away > 0").join(
        read_profiles(spark, data_dir), "user_id", "left"
    )
    return top_k(lapsed, per_language, [desc("ltv"), "user_id"], ["language"]).select(
        "language",
        "position",
        "user_id",
        "ltv",
        "months_away",
        "earlier_returns",
        "top_game",
    )


def contraction_watchlist(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Return active payers whose spend has dropped by at least half, for outreach before they churn.

    Compares the last ``months`` months, including the closing month, with the preceding ``months``.
    """
    payments = read_payments(spark, data_dir)
    with_recency = payments.withColumn(
        "months_ago", calendar_months_between("year_month", closing_month(payments))
    )
    is_recent = col("months_ago") < months
    per_user = with_recency.filter(col("months_ago") < 2 * months).groupBy("user_id")
    spending = per_user.agg(
        F.min("months_ago").alias("months_away"),
        sum_money(AMOUNT, ~is_recent).alias("earlier_spend"),
        sum_money(AMOUNT, is_recent).alias("recent_spend"),
    )
    at_risk = spending.filter(
        "months_away = 0 AND earlier_spend >= greatest(2 * recent_spend, 0.01)"
    )
    return at_risk.join(read_profiles(spark, data_dir), "user_id", "left").select(
        "user_id",
        "language",
        "age_band",
        "earlier_spend",
        "recent_spend",
        percent_change("recent_spend", "earlier_spend").alias("change_percent"),
    )
