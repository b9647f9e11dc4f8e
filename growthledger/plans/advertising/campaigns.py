"""Campaign performance reports: rankings, KPIs, spend spikes and ad fatigue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, desc, unix_date

from growthledger.functions.numbers import from_cents, integer_divide
from growthledger.operators.frequencies import finite_values, medians
from growthledger.operators.groups import join_group_stats
from growthledger.operators.ordering import top_k, with_rank
from growthledger.plans.advertising.platforms import (
    FACEBOOK_TABLE,
    GOOGLE_TABLE,
    ad_totals,
    campaign_totals,
    roll_up,
    with_kpis,
)
from growthledger.sources.scratch import materialize
from growthledger.sources.tables import read_table


def read_campaign_totals(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Return totals across both platforms per non-null campaign name and the ``by`` columns."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (FACEBOOK_TABLE, "facebook_campaign", GOOGLE_TABLE)
    )
    return campaign_totals(*tables, *by).filter("campaign_name IS NOT NULL")


def campaign_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all campaigns by ROMI, then CTR; ties share a rank and null KPIs sort last.

    ``needs_review`` flags campaigns with above-median spend and below-median ROMI.
    """
    campaigns = materialize(
        with_kpis(read_campaign_totals(spark, data_dir), ["romi", "ctr"])
    )
    measures = campaigns.unpivot([], ["total_spend", "romi"], "measure", "amount")
    median_stats = medians(finite_values(measures, "amount", ["measure"])).selectExpr(
        "max(IF(measure = 'total_spend', median, NULL)) AS median_spend",
        "max(IF(measure = 'romi', median, NULL)) AS median_romi",
    )
    ranked = with_rank(campaigns, ["romi", "ctr"], "romi_rank")
    return join_group_stats(ranked, median_stats, by=[]).selectExpr(
        *ranked.columns,
        "nvl(total_spend > median_spend AND romi < median_romi, false) AS needs_review",
    )


def costliest_campaigns(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` campaigns by total spend, breaking ties by name."""
    totals = read_campaign_totals(spark, data_dir)
    top_campaigns = top_k(totals, count, [desc("total_spend"), "campaign_name"])
    return top_campaigns.select(
        "position", "campaign_name", "total_spend", "total_value"
    )


def campaign_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and value per campaign as exact dollar amounts, to match revenue reports."""
    return read_campaign_totals(spark, data_dir).select(
        "campaign_name",
        from_cents("total_spend").alias("spend_usd"),
        from_cents("total_value").alias("value_usd"),
    )


def campaign_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's cost per click."""
    return _read_campaign_kpi(spark, data_dir, "cpc", "total_spend", "total_clicks")


def campaign_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's cost per thousand impressions."""
    return _read_campaign_kpi(
        spark, data_dir, "cpm", "total_spend", "total_impressions"
    )


def campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's click-through rate as a percentage."""
    return _read_campaign_kpi(
        spark, data_dir, "ctr", "total_clicks", "total_impressions"
    )


def campaign_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's return on marketing investment as a percentage; 0 is break-even."""
    return _read_campaign_kpi(spark, data_dir, "romi", "total_spend", "total_value")


def campaign_spend_spikes(
    spark: SparkSession,
    data_dir: str,
    factor: int = 3,
    look_back_days: int = 28,
    min_days: int = 7,
) -> DataFrame:
    """Find days when a Facebook campaign's spend exceeds ``factor`` times its trailing daily mean.

    The mean covers the preceding ``look_back_days`` and requires at least ``min_days`` with data.
    Days without rows are excluded, so campaign pauses do not lower the baseline.
    """
    ads = read_table(spark, data_dir, FACEBOOK_TABLE)
    valid_ads = ads.filter("campaign_id IS NOT NULL AND ad_date IS NOT NULL")
    daily_totals = ad_totals(
        valid_ads, "campaign_id", "ad_date", measures=("spend", "value")
    )
    trailing_window = (
        Window.partitionBy("campaign_id")
        .orderBy(unix_date("ad_date"))
        .rangeBetween(-look_back_days, -1)
    )
    with_baseline = daily_totals.select(
        "*",
        F.count("*").over(trailing_window).cast("int").alias("baseline_days"),
        F.sum("total_spend").over(trailing_window).alias("earlier_spend"),
    )
    # Cross-multiply to keep the comparison in exact integer arithmetic.
    spikes = with_baseline.filter(
        f"baseline_days >= {min_days} AND earlier_spend > 0"
    ).filter(f"total_spend * baseline_days > {factor} * earlier_spend")
    return spikes.selectExpr(
        "* EXCEPT (earlier_spend)",
        "earlier_spend / baseline_days AS baseline_spend",
        "total_spend / baseline_spend AS spike_ratio",
    )


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Facebook KPIs by week since ad set launch, to detect ad fatigue."""
    ads = read_table(spark, data_dir, FACEBOOK_TABLE)
    valid_ads = ads.filter("adset_id IS NOT NULL AND ad_date IS NOT NULL")
    launch_date = F.min("ad_date").over(Window.partitionBy("adset_id"))
    week_no = (integer_divide(datediff("ad_date", launch_date), 7) + 1).cast("int")
    daily_totals = ad_totals(valid_ads, "adset_id", "ad_date").withColumn(
        "week_no", week_no
    )
    return with_kpis(
        roll_up(
            daily_totals, "week_no", also=[count_distinct("adset_id").alias("adsets")]
        )
    )


def adset_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date on which each Facebook ad set ran."""
    by_adset = read_table(spark, data_dir, FACEBOOK_TABLE).groupBy("adset_id")
    return by_adset.agg(
        F.min("ad_date").alias("first_date"), F.max("ad_date").alias("last_date")
    )


def _read_campaign_kpi(
    spark: SparkSession, data_dir: str, kpi_name: str, *input_cols: str
) -> DataFrame:
    return with_kpis(
        read_campaign_totals(spark, data_dir).select("campaign_name", *input_cols),
        [kpi_name],
    )
