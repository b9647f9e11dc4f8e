"""Spend and ROMI in the campaign export, over time and by campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, stddev_samp

from growthledger.functions.numbers import finite_or_null, total
from growthledger.operators.distributions import (
    FENCE_TOLERANCE,
    distance_beyond_fence,
    tukey_fences,
    box_summary,
    histogram,
)
from growthledger.operators.frequencies import finite_values, percentile_interval
from growthledger.operators.groups import join_group_stats_skewed
from growthledger.plans.ad_export.export import (
    REPORT_YEAR,
    campaign_romi_values,
    filter_campaign_rows,
    read_export,
    filter_by_year,
    aggregate_spend_and_romi,
)
from growthledger.plans.advertising.platforms import kpi


def daily_spend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return total spend for each day in ``year`` that has data, sorted by date."""
    return _daily_spend_and_romi(spark, data_dir, year).select("ad_date", "total_spend")


def daily_romi(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the unweighted mean ROMI for each day in ``year`` that has data, sorted by date."""
    return _daily_spend_and_romi(spark, data_dir, year).select("ad_date", "mean_romi")


def campaign_summary(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each campaign's total spend and unweighted mean daily ROMI for ``year``."""
    return aggregate_spend_and_romi(
        filter_campaign_rows(read_export(spark, data_dir), year), "campaign_name"
    )


def campaign_overall_romi(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each campaign's overall ROMI for ``year`` alongside its mean daily ROMI.

    The mean weights all days equally regardless of spend, and keeps the export's scale, where 1 is
    break-even. Overall ROMI is a ratio of sums, expressed as a percentage.
    """
    per_campaign = filter_campaign_rows(read_export(spark, data_dir), year).groupBy(
        "campaign_name"
    )
    totals = per_campaign.agg(
        count_distinct("ad_date").alias("active_days"),
        total("total_spend").alias("total_spend"),
        total("total_value").alias("total_value"),
        avg(finite_or_null("romi")).alias("mean_romi"),
    )
    return totals.select(
        *totals.columns[:-1], kpi("romi").alias("overall_romi"), "mean_romi"
    )


def campaign_spend_range(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the count, min, mean and max of each campaign's spend values for ``year``."""
    per_campaign = filter_campaign_rows(read_export(spark, data_dir), year).groupBy(
        "campaign_name"
    )
    return per_campaign.agg(
        count("total_spend").alias("n"),
        F.min("total_spend").alias("min_spend"),
        avg("total_spend").alias("mean_spend"),
        F.max("total_spend").alias("max_spend"),
    )


def romi_volatility(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the sample standard deviation of daily ROMI per campaign (null for a single day)."""
    per_campaign = filter_campaign_rows(read_export(spark, data_dir), year).groupBy(
        "campaign_name"
    )
    return per_campaign.agg(stddev_samp(finite_or_null("romi")).alias("romi_std"))


def romi_usual_range(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the central 95% percentile interval of each campaign's daily ROMI."""
    return percentile_interval(campaign_romi_values(read_export(spark, data_dir), year))


def romi_box_summary(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts for each campaign's daily ROMI."""
    return box_summary(campaign_romi_values(read_export(spark, data_dir), year))


def romi_outlier_days(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return rows whose ROMI is outside their campaign's Tukey fences, with side and distance."""
    export = read_export(spark, data_dir)
    valid_df = filter_campaign_rows(export, year).filter(
        finite_or_null("romi").isNotNull()
    )
    fences = tukey_fences(campaign_romi_values(export, year))
    with_fences = join_group_stats_skewed(valid_df, fences, ["campaign_name"], "n")
    return with_fences.select(
        "campaign_name",
        "ad_date",
        "total_spend",
        "romi",
        expr("IF(romi < fence_low, 'low', 'high') AS side"),
        distance_beyond_fence("romi").alias("distance"),
    ).filter(col("distance") > FENCE_TOLERANCE)


def romi_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Return an equal-width histogram of ROMI over the full export."""
    return histogram(finite_values(read_export(spark, data_dir), "romi"), bins)


def _daily_spend_and_romi(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    year_df = filter_by_year(read_export(spark, data_dir), year)
    return aggregate_spend_and_romi(year_df, "ad_date").orderBy("ad_date")
