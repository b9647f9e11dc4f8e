"""Monthly ad spend compared with revenue and payer acquisition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    zeroifnull,
)

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import (
    from_cents,
    sum_money,
    ratio,
    rounded_ratio,
    total,
)
from growthledger.operators.ordering import top_k
from growthledger.operators.series import fill_months
from growthledger.plans.advertising.platforms import (
    FACEBOOK_TABLE,
    GOOGLE_TABLE,
    ad_totals,
    campaign_totals,
    read_ads,
)
from growthledger.plans.revenue.outlook import cumulative_cohort_revenue
from growthledger.plans.revenue.payments import (
    monthly_revenue,
    payer_history_window,
    read_payments,
)
from growthledger.sources.tables import read_table


def revenue_vs_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR, new payers, ad spend in dollars and acquisition cost per payer for each month."""
    revenue = (
        monthly_revenue(read_payments(spark, data_dir), "user_id")
        .withColumn("is_new", row_number().over(payer_history_window()) == 1)
        .groupBy("year_month")
        .agg(
            F.sum("mrr").alias("mrr"),
            count_if("is_new").alias("new_paid_users"),
            total("mrr", col("is_new")).alias("new_mrr"),
        )
    )
    spend = _monthly_spend(spark, data_dir, "year_month")
    monthly_totals = (
        revenue.unionByName(spend, allowMissingColumns=True)
        .groupBy("year_month")
        .agg(
            sum_money("mrr").alias("mrr"),
            total("new_paid_users").alias("new_paid_users"),
            sum_money("new_mrr").alias("new_mrr"),
            from_cents(total("total_spend")).alias("ad_spend_usd"),
        )
    )
    return fill_months(monthly_totals, "year_month").withColumns(
        {
            "cost_per_new_payer": rounded_ratio("ad_spend_usd", "new_paid_users"),
            "mrr_per_ad_dollar": rounded_ratio("mrr", "ad_spend_usd"),
        }
    )


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the months each payer cohort takes to recover its acquisition month's ad spend.

    The acquisition month counts as month 1. ``payback_months`` is null if the spend has not yet
    been recovered or if there was no spend.
    """
    spend = _monthly_spend(spark, data_dir, "cohort_month")
    cohort_months = cumulative_cohort_revenue(spark, data_dir).join(
        spend, "cohort_month", "left"
    )
    with_spend_usd = cohort_months.withColumn(
        "ad_spend_usd", from_cents(zeroifnull("total_spend"))
    )
    is_recovered = "ad_spend_usd > 0 AND earned >= ad_spend_usd"
    cohorts = with_spend_usd.groupBy("cohort_month", "cohort_size", "ad_spend_usd").agg(
        count("*").cast("int").alias("months_observed"),
        sum_money("revenue").alias("revenue"),
        expr(f"min(months_since + 1) FILTER (WHERE {is_recovered}) AS payback_months"),
    )
    return cohorts.withColumn("recovered_share", ratio("revenue", "ad_spend_usd"))


def peak_month_campaigns(
    spark: SparkSession, data_dir: str, months: int = 3, per_month: int = 10
) -> DataFrame:
    """Return the top campaigns by value net of spend in each of the highest-MRR months."""
    revenue = monthly_revenue(read_payments(spark, data_dir)).select(
        "year_month", "mrr"
    )
    # The limit bounds the broadcast size, and the join filters out other months before any shuffle.
    peak_months = broadcast(revenue.orderBy(desc("mrr"), "year_month").limit(months))

    def read_peak_ads(table_name: str) -> DataFrame:
        ads = read_table(spark, data_dir, table_name)
        return ads.withColumn("year_month", month_start("ad_date")).join(
            peak_months, "year_month"
        )

    campaigns = read_table(spark, data_dir, "facebook_campaign")
    totals = campaign_totals(
        read_peak_ads(FACEBOOK_TABLE),
        campaigns,
        read_peak_ads(GOOGLE_TABLE),
        "year_month",
        "mrr",
    )
    with_net_value = totals.filter("campaign_name IS NOT NULL").selectExpr(
        "*", "total_value - total_spend AS net_value"
    )
    return top_k(
        with_net_value, per_month, [desc("net_value"), "campaign_name"], ["year_month"]
    ).select(
        "year_month",
        "position",
        "mrr",
        "campaign_name",
        "total_spend",
        "total_value",
        "net_value",
    )


def _monthly_spend(spark: SparkSession, data_dir: str, month_col: str) -> DataFrame:
    ads = read_ads(spark, data_dir).filter("ad_date IS NOT NULL")
    return ad_totals(ads, month_start("ad_date").alias(month_col), measures=["spend"])
