"""Incremental refresh of the payer-month table from nightly loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, when

from growthledger.functions.numbers import sum_money
from growthledger.plans.revenue.payments import (
    monthly_revenue,
    payer_history_window,
    filter_valid_payments,
)
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.loads import Batch, pending_loads
from growthledger.sources.scratch import cached, output_or_scratch
from growthledger.sources.tables import check_tables, read_table

_SCHEMA = """user_id bigint, year_month date, mrr decimal(18,2), payments bigint,
    previous_month date, previous_mrr decimal(18,2), next_month date"""


def payer_month_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the payer-month table, sorted by ``next_month`` to separate latest rows from history."""
    location = f"{output_dir}/payer_months"
    keys = ["user_id", "year_month"]
    return KeyedTable(spark, location, _SCHEMA, keys, sorted_by="next_month")


def merge_payments(table: KeyedTable, batch: Batch) -> None:
    """Upsert a batch of payments into the table, unless it has already been applied.

    Rows whose ``next_month`` precedes the batch's first month cannot change, so the scan skips
    them. Only the batch's payer-months and their adjacent rows are written, since a late-arriving
    payment also changes the lag and lead columns of adjacent rows.
    """
    if batch.is_in(table):
        return
    payments = filter_valid_payments(batch.rows.filter(batch.dates))
    first_month = lit(batch.first_date and batch.first_date.replace(day=1)).cast("date")
    may_change = col("next_month").isNull() | (col("next_month") >= first_month)
    with cached(monthly_revenue(payments, "user_id")) as incoming:
        existing = table.matching(incoming.select("user_id"), near=may_change)
        table.upsert(
            _recompute_month_links(existing, incoming, first_month), batch.progress
        )


def revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply pending payment loads to the payer-month table and return its contents.

    Each batch commits together with a checkpoint of its loads, so an interrupted run can resume.
    """
    check_tables(spark, data_dir, ["games_payments"])
    table = payer_month_table(spark, output_or_scratch(spark, output_dir))
    for batch in pending_loads(
        table, data_dir, "games_payments", "payment_date", batches
    ):
        merge_payments(table, batch)
    return table.read()


def _recompute_month_links(
    existing: DataFrame, incoming: DataFrame, first_month: Column
) -> DataFrame:
    """Return incoming payer-months and adjacent rows with updated totals and lag/lead columns.

    Of a payer's rows before ``first_month``, only the last is guaranteed to be present and current.
    It keeps its stored lag columns. Earlier rows are not adjacent, so they are never written.
    """
    combined = existing.withColumn("touched", lit(False)).unionByName(
        incoming.withColumn("touched", lit(True)), allowMissingColumns=True
    )
    # Each user has at most two rows per month, so the aggregation and window can share one shuffle.
    merged = (
        combined.repartition("user_id")
        .groupBy("user_id", "year_month")
        .agg(
            sum_money("mrr").alias("mrr"),
            F.sum("payments").alias("payments"),
            *(
                F.max(name).alias(name)
                for name in ("previous_month", "previous_mrr", "touched")
            ),
            F.min("touched").alias("is_new"),
        )
    )
    payer_window = payer_history_window()
    is_before_batch = col("year_month") < first_month
    lag_cols = {
        lag_col: when(is_before_batch, col(lag_col)).otherwise(
            lag(source_col).over(payer_window)
        )
        for lag_col, source_col in {
            "previous_month": "year_month",
            "previous_mrr": "mrr",
        }.items()
    }
    next_month = lead("year_month").over(payer_window)
    is_affected = F.max("touched").over(payer_window.rowsBetween(-1, 1))
    return merged.withColumns(
        {**lag_cols, "next_month": next_month, "affected": is_affected}
    ).filter("affected")
