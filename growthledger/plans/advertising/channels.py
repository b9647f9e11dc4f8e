"""Performance comparisons across platforms, traffic sources and ad formats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lag

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import percent_change, rounded_ratio
from growthledger.functions.text import clean_tag
from growthledger.operators.correlation import correlation_extremes, correlation_matrix
from growthledger.operators.frequencies import finite_values, quantiles
from growthledger.operators.groups import expand_grouping_levels
from growthledger.operators.regression import linear_fit, linear_fit_band
from growthledger.plans.advertising.platforms import (
    KPI_MEASURES,
    MEASURES,
    ad_totals,
    read_ads,
    roll_up,
    with_kpis,
)

_FORMAT_LEVELS = {
    "all": [],
    "format": ["ad_format"],
    "format_source": ["ad_format", "utm_source"],
}


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active days, totals, CPC, CPM, CTR and ROMI per platform."""
    measures = ("spend", "impressions", "clicks", "leads", "value")
    daily_totals = ad_totals(
        read_ads(spark, data_dir), "platform", "ad_date", measures=measures
    )
    return with_kpis(
        roll_up(daily_totals, "platform", also=[count("ad_date").alias("active_days")])
    )


def ad_format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs overall, per ad format, and per format and traffic source, using UTM tags."""
    base_totals = ad_totals(
        read_ads(spark, data_dir),
        clean_tag("url_parameters", "utm_content").alias("ad_format"),
        clean_tag("url_parameters", "utm_source").alias("utm_source"),
    )
    expanded = expand_grouping_levels(base_totals, "level", _FORMAT_LEVELS)
    return with_kpis(roll_up(expanded, "level", "ad_format", "utm_source"))


def ad_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six measures per ad row, zero-filled for tools that cannot skip nulls."""
    return read_ads(spark, data_dir).select("platform", "ad_date", *MEASURES)


def daily_ad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of all six measures across both platforms."""
    return ad_totals(read_ads(spark, data_dir), "ad_date", measures=MEASURES)


def cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per lead by platform and month; null unless the lead count is positive."""
    totals = _monthly_platform_totals(spark, data_dir, "spend", "leads")
    return totals.withColumn(
        "cost_per_lead", rounded_ratio("total_spend", "total_leads")
    )


def platform_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per platform and its percent change from the prior month with data."""
    totals = _monthly_platform_totals(spark, data_dir, "spend").filter(
        "ad_month IS NOT NULL"
    )
    previous_spend = lag("total_spend").over(
        Window.partitionBy("platform").orderBy("ad_month")
    )
    return totals.withColumn(
        "spend_change_percent", percent_change("total_spend", previous_spend)
    )


def platform_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p90 and p99 of daily ad set spend per platform, for setting budget caps."""
    spend_values = finite_values(
        _read_ads_with_nulls(spark, data_dir), "spend", ["platform"]
    )
    return quantiles(spend_values, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def platform_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of spend, impressions, clicks and value per platform."""
    return correlation_matrix(
        _read_ads_with_nulls(spark, data_dir), KPI_MEASURES, ["platform"]
    )


def platform_value_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures most and least correlated with conversion value per platform."""
    candidates = [measure for measure in MEASURES if measure != "value"]
    return correlation_extremes(
        _read_ads_with_nulls(spark, data_dir), "value", candidates, ["platform"]
    )


def platform_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress value on spend per platform; the slope is the marginal value per cent spent."""
    return linear_fit(
        _read_ads_with_nulls(spark, data_dir), "spend", "value", ["platform"]
    )


def platform_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value-on-spend regression lines with 95% confidence bands, to compare platforms."""
    return linear_fit_band(
        _read_ads_with_nulls(spark, data_dir), "spend", "value", ["platform"]
    )


def _read_ads_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ad rows with missing measures left null, so that statistics exclude them."""
    return read_ads(spark, data_dir, zero_fill=False)


def _monthly_platform_totals(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    month = month_start("ad_date").alias("ad_month")
    return ad_totals(read_ads(spark, data_dir), "platform", month, measures=measures)
