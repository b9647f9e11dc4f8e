"""MRR bridge: movements between consecutive calendar months.

All reports here aggregate the same ledger, :func:`mrr_movements`. For any set of users,
``mrr = previous mrr + new + reactivated + expansion - contraction - churned``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, when

from growthledger.functions.dates import in_month_range
from growthledger.functions.numbers import MONEY, sum_money, ratio, rounded_ratio
from growthledger.operators.groups import (
    expand_grouping_levels,
    repartition_for_compute,
)
from growthledger.operators.series import fill_months
from growthledger.plans.revenue.payments import (
    closing_month,
    monthly_revenue,
    payer_history_window,
    read_payments,
    read_profiles,
)
from growthledger.sources.published import publish
from growthledger.sources.scratch import output_or_scratch
from growthledger.sources.tables import check_tables

# The ledger's additive measures: predicates for user counts and expressions for summed amounts.
_USER_COUNTS = {
    "paid_users": "movement != 'churned'",
    "new_users": "movement = 'new'",
    "reactivated_users": "movement = 'reactivated'",
    "churned_users": "movement = 'churned'",
}
_AMOUNTS = {
    "mrr": "mrr",
    "new_mrr": "IF(movement = 'new', mrr, 0)",
    "reactivated_mrr": "IF(movement = 'reactivated', mrr, 0)",
    "expansion_mrr": "IF(movement = 'expansion', mrr_change, 0)",
    "contraction_mrr": "IF(movement = 'contraction', -mrr_change, 0)",
    "churned_revenue": "IF(movement = 'churned', previous_mrr, 0)",
}


def mrr_movements(payments: DataFrame) -> DataFrame:
    """Return one row per user and paid month, plus one for each month in which they churn.

    ``movement`` is ``new``, ``reactivated``, ``expansion``, ``contraction``, ``flat`` or
    ``churned``. Churn is booked in the first unpaid month at the previous month's amount, and
    never after the closing month.
    """
    payer_window = payer_history_window()
    payer_months = monthly_revenue(payments, "user_id").select(
        "user_id",
        col("year_month").alias("paid_month"),
        col("mrr").alias("paid"),
        lag("year_month").over(payer_window).alias("earlier_month"),
        lag("mrr").over(payer_window).alias("earlier_paid"),
        lead("year_month").over(payer_window).alias("later_month"),
        closing_month(payments).alias("closing_month"),
    )
    flagged = payer_months.selectExpr(
        "*",
        "earlier_month <=> add_months(paid_month, -1) AS continues",
        "paid_month < closing_month AND NOT later_month <=> add_months(paid_month, 1) AS lapses",
    )
    ledger_entries = flagged.selectExpr(
        "*", "explode(IF(lapses, array(false, true), array(false))) AS gone"
    )
    return ledger_entries.selectExpr(
        "user_id",
        "IF(gone, add_months(paid_month, 1), paid_month) AS year_month",
        "IF(gone, 0, paid) AS mrr",
        "CASE WHEN gone THEN paid WHEN continues THEN earlier_paid ELSE 0 END AS previous_mrr",
        f"CAST(mrr - previous_mrr AS {MONEY}) AS mrr_change",
        """CASE WHEN gone THEN 'churned'
                WHEN earlier_month IS NULL THEN 'new'
                WHEN NOT continues THEN 'reactivated'
                WHEN mrr_change > 0 THEN 'expansion'
                WHEN mrr_change < 0 THEN 'contraction'
                ELSE 'flat' END AS movement""",
    )


def movement_totals(movements: DataFrame, *by: str) -> DataFrame:
    """Aggregate additive user counts and amounts for each movement type per month and group."""
    return movements.groupBy("year_month", *by).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _USER_COUNTS.items()
        ),
        *(
            F.expr(f"CAST(sum({expr}) AS {MONEY}) AS {name}")
            for name, expr in _AMOUNTS.items()
        ),
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add ARPPU and the user and revenue churn rates to :func:`movement_totals`.

    Churn rates are percentages of the previous month's payers and MRR. Both are derived from the
    movements, so no window is needed and rates stay correct when earlier months are filtered out.
    """
    previous_users = F.expr(
        "paid_users - new_users - reactivated_users + churned_users"
    )
    previous_mrr = F.expr(
        "mrr - new_mrr - reactivated_mrr - expansion_mrr + contraction_mrr + churned_revenue"
    )
    return totals.withColumns(
        {
            "arppu": rounded_ratio("mrr", "paid_users"),
            "churn_rate": rounded_ratio("churned_users", previous_users, 100),
            "revenue_churn_rate": rounded_ratio("churned_revenue", previous_mrr, 100),
        }
    )


def user_mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of MRR movements per payer and calendar month."""
    return mrr_movements(read_payments(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each calendar month's MRR by movement, including months without payments."""
    totals = movement_totals(user_mrr_movements(spark, data_dir))
    return with_rates(fill_months(totals, "year_month")).select(
        "year_month",
        "paid_users",
        "mrr",
        "arppu",
        "new_users",
        "new_mrr",
        "reactivated_users",
        "reactivated_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_users",
        "churned_revenue",
        "churn_rate",
        "revenue_churn_rate",
    )


def revenue_by_segment(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    by: Sequence[str] = ("language", "age_band"),
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute one year's revenue bridge, segmented separately by each profile column in ``by``.

    ``first_month`` and ``last_month`` (``yyyy-MM``) override the year's bounds. The month filter is
    applied after movements are computed; otherwise existing users would be classified as new.
    """
    month_filter = in_month_range(
        "year_month", first_month or f"{year}-01", last_month or f"{year}-12"
    )
    movements = user_mrr_movements(spark, data_dir).filter(month_filter)
    enriched = movements.join(read_profiles(spark, data_dir), "user_id", "left")
    segmented = expand_grouping_levels(
        enriched, "dimension", {name: [name] for name in by}
    ).withColumn("segment", coalesce(*(col(name).cast("string") for name in by)))
    return with_rates(movement_totals(segmented, "dimension", "segment")).select(
        "dimension",
        "segment",
        "year_month",
        "paid_users",
        "mrr",
        "arppu",
        "new_mrr",
        "reactivated_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_users",
        "churned_revenue",
        "churn_rate",
        "revenue_churn_rate",
    )


def payer_tier_migration(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (10, 50, 200)
) -> DataFrame:
    """Count monthly payer transitions between spending tiers, for loyalty scheme design.

    Months without a payment are tier 0. Paid months start at tier 1 and gain a tier for each of the
    dollar ``thresholds`` reached. ``share`` is relative to the month's transitions from that tier.
    """

    def assign_tier(amount_column: str, *unpaid_movements: str) -> Column:
        paid_tier = sum(
            ((col(amount_column) >= threshold).cast("int") for threshold in thresholds),
            lit(1),
        )
        return when(col("movement").isin(*unpaid_movements), 0).otherwise(paid_tier)

    per_transition = user_mrr_movements(spark, data_dir).groupBy(
        "year_month",
        assign_tier("previous_mrr", "new", "reactivated").alias("previous_tier"),
        assign_tier("mrr", "churned").alias("tier"),
    )
    transitions = per_transition.agg(
        count("*").alias("users"), sum_money("mrr_change").alias("mrr_change")
    )
    previous_tier_total = F.sum("users").over(
        Window.partitionBy("year_month", "previous_tier")
    )
    return transitions.withColumn("share", ratio("users", previous_tier_total))


def revenue_dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish movement totals per month, language and age, partitioned by month.

    Measures are additive (no ratios), so a dashboard can filter on any dimension and re-aggregate.
    """
    check_tables(spark, data_dir, ["games_payments", "games_paid_users"])
    movements = user_mrr_movements(spark, data_dir)
    enriched = movements.join(read_profiles(spark, data_dir), "user_id", "left")
    extract = repartition_for_compute(
        movement_totals(enriched, "language", "age"), "year_month"
    )
    location = f"{output_or_scratch(spark, output_dir)}/revenue_dashboard_extract"
    return publish(extract, location, ["year_month"], database)
