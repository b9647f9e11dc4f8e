"""The recurring-revenue report, with one row per user, game and month.

Each row is compared with the same user's adjacent rows, regardless of gaps, and a user counts as
churned in their last row. For movements by calendar month, see :mod:`.bridge`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lag, lead, row_number

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import (
    to_cents,
    from_cents,
    fall,
    percent_of_previous,
    rise,
)
from growthledger.plans.revenue.payments import AMOUNT
from growthledger.sources.published import publish
from growthledger.sources.scratch import output_or_scratch
from growthledger.sources.tables import check_tables, read_table

GRAIN = ("user_id", "game_name", "year_month")


def payer_game_months(payments: DataFrame) -> DataFrame:
    """Aggregate to the report grain, with previous MRR and first/last flags. Null keys form groups."""
    monthly = payments.groupBy(
        "user_id", "game_name", month_start("payment_date").alias("year_month")
    ).agg(from_cents(F.sum(to_cents(AMOUNT))).alias("mrr"))
    # Break ties within a month by game name so that the previous row is deterministic.
    payer_window = Window.partitionBy("user_id").orderBy(
        asc_nulls_last("year_month"), asc_nulls_last("game_name")
    )
    return monthly.select(
        "*",
        lag("mrr").over(payer_window).alias("previous_mrr"),
        (row_number().over(payer_window) == 1).alias("is_first"),
        lead("year_month").over(payer_window).isNull().alias("is_last"),
    )


def report_metrics(monthly: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` from :func:`payer_game_months` rows and add the report metrics."""
    base_metrics = monthly.selectExpr(
        *passthrough_cols,
        "previous_mrr",
        "nvl2(user_id, 1L, 0L) AS paid_users",
        "mrr",
        "nvl2(user_id, mrr, NULL) AS arppu",
        "nvl2(previous_mrr, 0, mrr) AS new_mrr",
        "IF(is_last, paid_users, 0) AS churned_users",
        "IF(is_last, mrr, 0) AS churned_revenue",
        "CAST(IF(is_first, 0, 100 * churned_users) AS decimal(18, 2)) AS churn_rate",
    )
    change_metrics = {
        "revenue_churn_rate": percent_of_previous("churned_revenue", "previous_mrr"),
        "expansion_mrr": rise("mrr", "previous_mrr"),
        "contraction_mrr": fall("mrr", "previous_mrr"),
    }
    return base_metrics.withColumns(change_metrics).drop("previous_mrr")


def build_revenue_report(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute :func:`report_metrics` from raw payments and user profiles, sorted by month."""
    with_profiles = payer_game_months(payments).join(users, "user_id", "left")
    # A global sort reads its input twice and shuffles it, so add the metrics afterwards.
    ordered = with_profiles.orderBy(
        *map(asc_nulls_last, ["year_month", "user_id", "game_name"])
    )
    return report_metrics(
        ordered, "user_id", "game_name", "language", "age", "year_month"
    )


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish MRR, ARPPU, churn, expansion and contraction per user, game and month."""
    check_tables(spark, data_dir, ["games_payments", "games_paid_users"])
    report = build_revenue_report(
        read_table(spark, data_dir, "games_payments"),
        read_table(spark, data_dir, "games_paid_users"),
    )
    location = f"{output_or_scratch(spark, output_dir)}/revenue_report"
    return publish(report, location, database=database)


def payer_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR per user, game and month; null if all amounts are null."""
    return _compute_single_metric(spark, data_dir, "mrr")


def payer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid user count for each report row: 1, or 0 if ``user_id`` is null."""
    return _compute_single_metric(spark, data_dir, "paid_users")


def payer_arppu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per paid user for each report row; null if ``user_id`` is null."""
    return _compute_single_metric(spark, data_dir, "arppu")


def payer_new_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new MRR: the report row's MRR if the previous MRR is null, otherwise 0."""
    return _compute_single_metric(spark, data_dir, "new_mrr")


def payer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a report row as churned if the user has no subsequent dated row."""
    return _compute_single_metric(spark, data_dir, "churned_users")


def payer_churned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report row's MRR if the user has no subsequent dated row, otherwise 0."""
    return _compute_single_metric(spark, data_dir, "churned_revenue")


def payer_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned users as a percentage of the previous report row's paid users."""
    return _compute_single_metric(spark, data_dir, "churn_rate")


def payer_revenue_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned revenue as a percentage of the previous report row's MRR; it can exceed 100."""
    return _compute_single_metric(spark, data_dir, "revenue_churn_rate")


def payer_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in MRR since the user's previous report row."""
    return _compute_single_metric(spark, data_dir, "expansion_mrr")


def payer_contraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decrease in MRR since the user's previous report row."""
    return _compute_single_metric(spark, data_dir, "contraction_mrr")


def _compute_single_metric(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    """Compute one metric, skipping the full report's join, sort and any unused windows."""
    monthly = payer_game_months(read_table(spark, data_dir, "games_payments"))
    return report_metrics(monthly, *GRAIN).select(*GRAIN, metric)
