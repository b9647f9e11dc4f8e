"""Paying user changes by segment, with a configurable month range and segment columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rank

from growthledger.functions.dates import in_month_range
from growthledger.plans.revenue.bridge import (
    movement_totals,
    user_mrr_movements,
    with_rates,
)
from growthledger.plans.revenue.payments import read_profiles
from growthledger.sources.published import publish
from growthledger.sources.scratch import output_or_scratch
from growthledger.sources.tables import check_tables


def payer_change_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
    by: Sequence[str] = ("language", "age_band", "has_older_device_model"),
    database: str | None = None,
) -> DataFrame:
    """Break down the monthly change in paying users by segment.

    Segments are defined by the profile columns in ``by``. ``driver_rank`` is 1 for the month's
    largest absolute change. Months use the ``yyyy-MM`` format. Users are classified from their
    full history, so narrowing the range only filters rows. Also publishes the MRR bridge for the
    same months and segments as ``segment_bridge``.
    """
    check_tables(spark, data_dir, ["games_payments", "games_paid_users"])
    output_dir = output_or_scratch(spark, output_dir)
    movements = user_mrr_movements(spark, data_dir)
    enriched = movements.filter(
        in_month_range("year_month", first_month, last_month)
    ).join(read_profiles(spark, data_dir), "user_id", "left")
    bridge = with_rates(movement_totals(enriched, *by))
    bridge = publish(bridge, f"{output_dir}/segment_bridge", database=database)

    net_change = expr("new_users + reactivated_users - churned_users")
    window = Window.partitionBy("year_month")
    drivers = bridge.select(
        "year_month",
        *by,
        "paid_users",
        (col("paid_users") - net_change).alias("previous_users"),
        "new_users",
        "reactivated_users",
        "churned_users",
        net_change.alias("users_change"),
        F.sum(net_change).over(window).alias("total_change"),
        rank()
        .over(window.orderBy(F.abs(net_change).desc()))
        .cast("long")
        .alias("driver_rank"),
    )
    return publish(drivers, f"{output_dir}/payer_change_drivers", database=database)
