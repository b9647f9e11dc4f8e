"""Payer acquisition, retention, survival analysis and active payer projections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lead,
    least,
    lit,
    product,
    row_number,
    sort_array,
    zeroifnull,
)

from growthledger.functions.dates import month_number, calendar_months_between
from growthledger.functions.numbers import sum_money, ratio, rounded_ratio, total
from growthledger.operators.markov import advance_distribution
from growthledger.operators.series import fill_gaps, fill_months
from growthledger.plans.revenue.payments import (
    AMOUNT,
    closing_month,
    monthly_revenue,
    payer_history_window,
    read_payments,
    read_profiles,
)

# A user's state is the number of months since their last payment, capped at this value.
DORMANT_MONTHS = 3


def new_paid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-time payer counts and first-month revenue by month and acquisition game.

    Users are attributed to the game of their earliest payment; same-day ties are broken by name.
    """
    per_game = read_payments(spark, data_dir).groupBy(
        "user_id", "year_month", "game_name"
    )
    spending = per_game.agg(
        F.min("payment_date").alias("since"), sum_money(AMOUNT).alias("spent")
    )
    attribution_window = Window.partitionBy("user_id").orderBy(
        "year_month", "since", asc_nulls_last("game_name")
    )
    # Same-month rows are peers in the range frame, so the first row sums all games in that month.
    ranked = spending.withColumn(
        "place", row_number().over(attribution_window)
    ).withColumn("spent", F.sum("spent").over(payer_history_window()))
    acquisitions = (
        ranked.filter("place = 1")
        .groupBy("year_month", "game_name")
        .agg(count("*").alias("new_paid_users"), sum_money("spent").alias("new_mrr"))
    )
    monthly_total = F.sum("new_paid_users").over(Window.partitionBy("year_month"))
    return acquisitions.withColumn(
        "share_of_month", ratio("new_paid_users", monthly_total)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort retention matrix: payers and revenue by first payment month and cohort age.

    Every cohort extends to the closing month, and months without payments are zero-filled.
    """
    payments = read_payments(spark, data_dir)
    cohort_months = (
        monthly_revenue(payments, "user_id")
        .withColumn("cohort_month", first("year_month").over(payer_history_window()))
        .groupBy("cohort_month", "year_month")
        .agg(count("*").alias("paid_users"), sum_money("mrr").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("year_month")
    cohort_size = first("paid_users").over(cohort_window)
    return fill_months(
        cohort_months, "year_month", ["cohort_month"], closing_month(payments)
    ).select(
        "cohort_month",
        calendar_months_between("cohort_month", "year_month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "paid_users",
        "revenue",
        ratio("paid_users", cohort_size).alias("retention"),
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "cumulative_revenue_per_user"
        ),
    )


def net_revenue_retention(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return the MRR of each month's payers ``months`` later, as a percentage of starting MRR.

    Net retention lets expansion offset contraction and churn. Gross retention caps each payer at
    their starting MRR, so it reflects only losses.
    """
    payments = read_payments(spark, data_dir)
    payer_window = Window.partitionBy("user_id").orderBy(month_number("year_month"))
    later_mrr = zeroifnull(F.max("mrr").over(payer_window.rangeBetween(months, months)))
    totals = (
        monthly_revenue(payments, "user_id")
        .withColumn("later", later_mrr)
        .filter(add_months("year_month", months) <= closing_month(payments))
        .groupBy(col("year_month").alias("starting_month"))
        .agg(
            count("*").alias("paid_users"),
            sum_money("mrr").alias("starting_mrr"),
            sum_money("later").alias("later_mrr"),
            sum_money(least("mrr", "later")).alias("kept_mrr"),
        )
    )
    return totals.withColumns(
        {
            "net_retention": rounded_ratio("later_mrr", "starting_mrr", 100),
            "gross_retention": rounded_ratio("kept_mrr", "starting_mrr", 100),
        }
    )


def payer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of new payers' consecutive paid months, by language.

    A streak that reaches the closing month is right-censored. Its last month is excluded from the
    risk set, since the following month is not observed.
    """
    payments = read_payments(spark, data_dir)
    payer_window = payer_history_window()
    tenure = calendar_months_between(
        first("year_month").over(payer_window), "year_month"
    )
    initial_streaks = (
        monthly_revenue(payments, "user_id")
        .withColumn("unbroken", tenure == row_number().over(payer_window) - 1)
        .filter("unbroken")
        .groupBy("user_id")
        .agg(count("*").cast("int").alias("months"), F.max("year_month").alias("until"))
        .withColumn("is_open", col("until") == closing_month(payments))
    )
    duration_counts = (
        initial_streaks.join(read_profiles(spark, data_dir), "user_id", "left")
        .groupBy("language", "months")
        .agg(
            expr("count_if(NOT is_open) AS churned"),
            expr("count_if(is_open) AS censored"),
        )
    )
    curve_window = Window.partitionBy("language").orderBy("months")
    survivors = expr("sum(churned + censored)").over(
        curve_window.rowsBetween(1, Window.unboundedFollowing)
    )
    conditional_survival = expr("IF(at_risk > 0, 1 - churned / at_risk, 1)")
    return (
        fill_gaps(duration_counts, "months", ["language"], first=lit(1))
        .withColumn("at_risk", col("churned") + zeroifnull(survivors))
        .withColumn("survival", product(conditional_survival).over(curve_window))
        .select("language", "months", "at_risk", "churned", "censored", "survival")
    )


def payer_state_projection(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Project how many existing users will pay in each future month, by language.

    Uses a Markov chain: each month a user either pays and enters state 0, or advances one state.
    Transition probabilities are estimated per language; a state with no observed exit is absorbing.
    """
    payments = read_payments(spark, data_dir)
    next_month = lead("year_month").over(payer_history_window())
    # Each interval encodes all transitions from a paid month to the next one or the closing month.
    intervals = monthly_revenue(payments, "user_id").select(
        "user_id",
        next_month.isNotNull().alias("pays_again"),
        calendar_months_between(
            "year_month", coalesce(next_month, closing_month(payments))
        ).alias("wait"),
    )
    per_state = (
        intervals.join(read_profiles(spark, data_dir), "user_id", "left")
        .groupBy("language", "pays_again", "wait")
        .agg(count("*").alias("waits"))
        .selectExpr("*", f"explode(sequence(0, {DORMANT_MONTHS})) AS state")
        .groupBy("language", "state")
    )
    transition_count_sql = (
        f"IF(state = {DORMANT_MONTHS}, greatest(wait - state, 0), int(wait > state))"
    )
    state_counts = per_state.agg(
        total(
            "waits", expr(f"NOT pays_again AND least(wait, {DORMANT_MONTHS}) = state")
        ).alias("users"),
        total(
            "waits", expr(f"pays_again AND least(wait - 1, {DORMANT_MONTHS}) = state")
        ).alias("paid"),
        expr(f"sum(waits * {transition_count_sql}) AS moves"),
    )
    transition_probs_sql = f"""transform(sequence(0, {DORMANT_MONTHS}), target -> CASE
        WHEN moves = 0 THEN double(target = state)
        WHEN target = 0 THEN paid / moves
        WHEN target = least(state + 1, {DORMANT_MONTHS}) THEN 1 - paid / moves
        ELSE 0 END)"""
    state_row = expr(
        f"struct(state, double(users) AS users, {transition_probs_sql} AS chances)"
    )
    chains = state_counts.groupBy("language").agg(
        sort_array(collect_list(state_row)).alias("chain")
    )
    expected_counts = advance_distribution(
        col("chain.users"), col("chain.chances"), col("months_ahead")
    )
    return chains.selectExpr(
        "*", f"explode(sequence(1, {months})) AS months_ahead"
    ).select("language", "months_ahead", expected_counts[0].alias("expected_payers"))
