"""Streaming revenue and payer metrics from payment data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    when,
)

from growthledger.functions.numbers import sum_money, rounded_ratio
from growthledger.operators.groups import join_group_stats
from growthledger.plans.revenue.payments import AMOUNT, filter_valid_payments
from growthledger.streaming.job import StreamingJob, aggregate_with_new_key_flag


class MonthlyRevenue(StreamingJob):
    """Maintain the payment count, MRR, exact payer count and ARPPU per game and month.

    Streaming aggregations do not support exact distinct counts. Instead, the state holds each game's
    monthly totals plus one entry per payer, and each batch adds its new payers to the stored count.
    """

    name = "monthly_revenue"
    inputs = {"games_payments": ("user_id", "game_name", "payment_date", AMOUNT)}
    keys = ("year_month", "game_name")
    schema = """year_month date, game_name string,
        payments bigint, mrr decimal(18,2), paid_users bigint, arppu decimal(18,2)"""

    def transform(self, payments: DataFrame) -> DataFrame:
        # Emit each payment twice: once for its payer, and once with a null user_id for game totals.
        exploded = filter_valid_payments(payments).withColumn(
            "user_id", explode(expr("array(user_id, NULL)"))
        )
        aggregates = count("*").alias("payments"), sum_money(AMOUNT).alias("mrr")
        return aggregate_with_new_key_flag(
            exploded, [*self.keys, "user_id"], *aggregates
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(*self.keys).agg(
            expr("max(IF(user_id IS NULL, payments, NULL)) AS payments"),
            expr("max(IF(user_id IS NULL, mrr, NULL)) AS mrr"),
            expr("count_if(user_id IS NOT NULL AND is_new) AS new_payers"),
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        stored_counts = self.table.read().select(*self.keys, "paid_users")
        updates = join_group_stats(batch, stored_counts, self.keys, "left").withColumn(
            "paid_users", expr("nvl(paid_users, 0) + new_payers")
        )
        self.table.upsert(
            updates.withColumn("arppu", rounded_ratio("mrr", "paid_users")), batch_id
        )


class PayerStatus(StreamingJob):
    """Track each payer's first and last paid month, LTV, and latest streak of consecutive months.

    The state holds each payer's set of paid months, so a late payment can fill a gap. Status also
    depends on the latest month across all payers, so it is computed at read time. Storing it would
    require rewriting every payer's row at the start of each month.
    """

    name = "payer_status"
    inputs = {"games_payments": ("user_id", "payment_date", AMOUNT)}
    keys = ("user_id",)
    schema = "user_id bigint, first_month date, last_month date, ltv decimal(18,2), run_months int"

    def transform(self, payments: DataFrame) -> DataFrame:
        payers = aggregate_with_new_key_flag(
            filter_valid_payments(payments),
            self.keys,
            sort_array(collect_set("year_month"), asc=False).alias("months"),
            sum_money(AMOUNT).alias("ltv"),
        )
        return payers.selectExpr(
            "user_id",
            "array_min(months) AS first_month",
            "months[0] AS last_month",
            "ltv",
            "is_new",
            "size(filter(months, (month, back) -> add_months(month, back) = months[0])) run_months",
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        # The batch inherits the state's partition count. Rebalance so file count tracks data size.
        return batch.hint("rebalance", "user_id")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        payers = self.table.read()
        has_churned = col("last_month") < payers.select(F.max("last_month")).scalar()
        status = (
            when(has_churned, "churned")
            .when(col("first_month") == col("last_month"), "new")
            .when(col("run_months") == 1, "reactivated")
            .otherwise("retained")
        )
        return payers.withColumn("status", status)


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each game's monthly MRR, exact payer count and ARPPU from the payment stream."""
    return MonthlyRevenue(spark, output_dir).catch_up(data_dir)


def stream_payer_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each payer's LTV, streak of paid months and status from the payment stream."""
    return PayerStatus(spark, output_dir).catch_up(data_dir)
