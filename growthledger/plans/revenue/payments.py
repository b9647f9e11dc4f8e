"""Shared readers and definitions for the revenue analyses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lead, shiftright
from pyspark.sql.window import WindowSpec

from growthledger.functions.dates import month_from_number, month_number, month_start
from growthledger.functions.numbers import band, sum_money
from growthledger.sources.tables import read_table

AMOUNT = "revenue_amount_usd"
AGE_BAND_YEARS = 10


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null user, date and amount, and add ``year_month``.

    Rows are not deduplicated, since a repeat purchase is indistinguishable from a redelivered row.
    Zero amounts and refunds are also kept: any payment makes the user a payer for that month.
    """
    valid_payments = payments.filter(
        f"user_id IS NOT NULL AND payment_date IS NOT NULL AND {AMOUNT} IS NOT NULL"
    )
    return valid_payments.withColumn("year_month", month_start("payment_date"))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments from ``data_dir`` and apply :func:`filter_valid_payments`."""
    return filter_valid_payments(read_table(spark, data_dir, "games_payments"))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user profiles from ``data_dir`` and add ``age_band``.

    The table grows with payment volume, so it is joined to per-user aggregates without a broadcast
    hint. A payer may have no profile.
    """
    users = read_table(spark, data_dir, "games_paid_users")
    return users.withColumn("age_band", band("age", AGE_BAND_YEARS))


def first_payment_month(payments: DataFrame) -> Column:
    """Return the earliest payment month as a scalar subquery."""
    return month_start(payments.select(F.min("payment_date")).scalar())


def closing_month(payments: DataFrame) -> Column:
    """Return the latest payment month as a scalar subquery. Churn after it cannot be observed."""
    return month_start(payments.select(F.max("payment_date")).scalar())


def monthly_revenue(payments: DataFrame, *by: str) -> DataFrame:
    """Aggregate revenue (``mrr``) and payment count (``payments``) by group and month."""
    return payments.groupBy(*by, "year_month").agg(
        sum_money(AMOUNT).alias("mrr"), count("*").alias("payments")
    )


def payer_history_window() -> WindowSpec:
    """Return a window over :func:`monthly_revenue` rows, partitioned by user and ordered by month.

    Skew is not a concern: even an account with most of the payments has only one row per month.
    """
    return Window.partitionBy("user_id").orderBy("year_month")


def with_prev_and_next_month(payer_months: DataFrame) -> DataFrame:
    """Add each payer's previous paid month, its MRR, and the next paid month, regardless of gaps."""
    payer_window = payer_history_window()
    return payer_months.withColumns(
        {
            "previous_month": lag("year_month").over(payer_window),
            "previous_mrr": lag("mrr").over(payer_window),
            "next_month": lead("year_month").over(payer_window),
        }
    )


def payer_lifetimes(payments: DataFrame) -> DataFrame:
    """Return each payer's first and last month, lifetime in months, paid month count and ``ltv``.

    Distinct paid months are counted with 64-bit bitmaps, so the shuffle carries one or two rows
    per payer instead of one per month.
    """
    with_month_number = payments.withColumn("month", month_number("payment_date"))
    bitmap_buckets = with_month_number.groupBy("user_id", shiftright("month", 6)).agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        expr("bit_count(bit_or(shiftleft(1L, month & 63))) AS paid_months"),
        sum_money(AMOUNT).alias("paid"),
    )
    return bitmap_buckets.groupBy("user_id").agg(
        month_from_number(F.min("first")).alias("first_month"),
        month_from_number(F.max("last")).alias("last_month"),
        (F.max("last") - F.min("first") + 1).alias("lifetime_months"),
        F.sum("paid_months").cast("int").alias("paid_months"),
        sum_money("paid").alias("ltv"),
    )
