"""End-to-end ad spend analysis and exploratory views of the campaign export."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, inline, struct
from pyspark.sql.types import NumericType

from growthledger.functions.dates import parse_date
from growthledger.operators.correlation import (
    aggregate_pairs,
    select_extreme_correlations,
    mirror_correlations,
    pearson,
)
from growthledger.operators.distributions import box_summary, histogram
from growthledger.operators.frequencies import finite_values
from growthledger.operators.ordering import sort_skewed
from growthledger.operators.profiling import profile_entries
from growthledger.operators.regression import (
    confidence_band,
    moment_aggregates,
    with_slope_and_intercept,
)
from growthledger.plans.ad_export.export import (
    REPORT_YEAR,
    TABLE,
    read_export,
    filter_by_year,
    aggregate_spend_and_romi,
)
from growthledger.session import run_concurrently
from growthledger.sources.csv_files import read_input
from growthledger.sources.published import publish_all
from growthledger.sources.scratch import materialize, output_or_scratch


def ad_spend_exploration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    input_format: str = "parquet",
    csv_options: Mapping | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the tables for all ad spend charts and return spend and ROMI by day and by campaign.

    The series, totals and box plots cover ``year``. The histogram, correlations and regression
    cover all rows, including those with unparseable dates. The export is scanned three times: to
    compute summary statistics, to select the year's rows, and to build the histogram.
    """
    export = read_input(spark, data_dir, TABLE, input_format, csv_options)
    output_dir = output_or_scratch(spark, output_dir)
    year_df = filter_by_year(export, year).select(
        "ad_date", "campaign_name", "total_spend", "romi"
    )
    summary, year_df = run_concurrently(
        spark, materialize, [_pairwise_stats(export), year_df]
    )
    campaign_romi = finite_values(
        year_df.filter("campaign_name IS NOT NULL"), "romi", ["campaign_name"]
    )
    romi_stats = summary.filter("column_a = 'romi' AND column_b = 'romi'")
    spend_value_stats = summary.filter(
        "column_a = 'total_spend' AND column_b = 'total_value'"
    )
    romi_range = romi_stats.selectExpr("min_x AS min_value", "max_x AS max_value")
    base_builders = {
        "ad_spend_exploration": lambda: aggregate_by_day_and_campaign(year_df),
        "romi_boxes": lambda: box_summary(campaign_romi),
        "romi_histogram": lambda: histogram(
            finite_values(export, "romi"), ranges=romi_range
        ),
        "ad_export_profile": lambda: romi_stats.select(inline("profile")),
        "unreadable_dates": lambda: romi_stats.select("unreadable_dates"),
        "correlations": lambda: mirror_correlations(summary),
        "spend_value_band": lambda: confidence_band(
            with_slope_and_intercept(spend_value_stats)
        ),
    }
    published = publish_all(spark, output_dir, base_builders, database)
    totals = published["ad_spend_exploration"]
    matrix = published["correlations"]
    value_correlations = matrix.filter(
        "column_b = 'total_value' AND column_a != column_b"
    )

    def select_grain(grain: str, label: str) -> DataFrame:
        return totals.filter(col("grain") == grain).selectExpr(
            label, "total_spend", "mean_romi"
        )

    derived_builders = {
        "daily_series": lambda: select_grain("day", "date(label) AS ad_date").orderBy(
            "ad_date"
        ),
        "campaign_totals": lambda: select_grain("campaign", "label AS campaign_name"),
        "value_correlates": lambda: select_extreme_correlations(value_correlations),
    }
    publish_all(spark, output_dir, derived_builders, database)
    return totals


def aggregate_by_day_and_campaign(df: DataFrame) -> DataFrame:
    """Aggregate spend and mean ROMI per ``grain`` (day or campaign) and ``label`` in one pass."""
    labelled = df.selectExpr(
        "*",
        "stack(2, 'day', string(ad_date), 'campaign', campaign_name) AS (grain, label)",
    )
    return aggregate_spend_and_romi(
        labelled.filter("label IS NOT NULL"), "grain", "label"
    )


def export_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the export rows for ``year``, with dates parsed."""
    return filter_by_year(read_export(spark, data_dir), year)


def export_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows sorted by date, then campaign, with unparseable dates and null names last."""
    df = read_export(spark, data_dir).withColumn("ad_date", parse_date("ad_date"))
    return sort_skewed(df, [asc_nulls_last(column) for column in df.columns])


def export_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export without campaign names, for sharing anonymized metrics."""
    return read_export(spark, data_dir).drop("campaign_name")


def export_campaign_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct campaign names in the export, including spelling variants."""
    return read_export(spark, data_dir).select("campaign_name").distinct()


def export_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its row count and parsed date (null if unparseable)."""
    per_text = read_export(spark, data_dir).groupBy(col("ad_date").alias("date_text"))
    counts = per_text.agg(count("*").alias("export_rows"))
    return counts.withColumn("ad_date", parse_date("date_text"))


def _pairwise_stats(export: DataFrame) -> DataFrame:
    """Compute the moments and Pearson ``r`` for each alphabetically ordered pair of measures.

    Each pair aggregates all rows, so it also includes the export's profile and its count of
    unparseable dates.
    """

    def build_aggregates(x: Column, y: Column) -> list[Column]:
        return [
            *moment_aggregates(x, y),
            pearson(x, y),
            profile_entries(export, within="record").alias("profile"),
            count_if("unreadable").alias("unreadable_dates"),
        ]

    measures = [
        field.name for field in export.schema if isinstance(field.dataType, NumericType)
    ]
    pairs = list(combinations_with_replacement(sorted(measures), 2))
    is_unparseable = col("ad_date").isNotNull() & parse_date("ad_date").isNull()
    passthrough_columns = [
        struct("*").alias("record"),
        is_unparseable.alias("unreadable"),
    ]
    return aggregate_pairs(export, pairs, build_aggregates, carry=passthrough_columns)
