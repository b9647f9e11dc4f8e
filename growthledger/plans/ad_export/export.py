"""Helpers for the campaign export, which has one row per campaign and day, with string dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from growthledger.functions.dates import parse_date
from growthledger.functions.numbers import finite_or_null, total
from growthledger.operators.frequencies import finite_values
from growthledger.operators.groups import with_non_null_column
from growthledger.sources.csv_files import read_input

TABLE = "facebook_ads_data"
MEASURES = ("total_spend", "total_impressions", "total_clicks", "total_value", "romi")
# Candidate predictors of conversion value.
VALUE_CANDIDATES = tuple(measure for measure in MEASURES if measure != "total_value")
REPORT_YEAR = 2021


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full campaign export from ``data_dir``."""
    return read_input(spark, data_dir, TABLE, "parquet")


def filter_by_year(export: DataFrame, year: int) -> DataFrame:
    """Return the rows with a valid date in ``year``, with ``ad_date`` parsed as a date.

    The year filter uses the raw string so that it can be pushed down to the Parquet scan.
    """
    candidates = export.filter(col("ad_date").startswith(f"{year:04d}-"))
    return with_non_null_column(candidates, "ad_date", parse_date("ad_date"))


def filter_campaign_rows(export: DataFrame, year: int) -> DataFrame:
    """Return the rows from :func:`filter_by_year` that have a non-null campaign name."""
    return filter_by_year(export, year).filter("campaign_name IS NOT NULL")


def aggregate_spend_and_romi(df: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``total_spend`` and ``mean_romi``, the unweighted mean of finite exported ROMI."""
    return df.groupBy(*by).agg(
        total("total_spend").alias("total_spend"),
        avg(finite_or_null("romi")).alias("mean_romi"),
    )


def campaign_romi_values(export: DataFrame, year: int) -> DataFrame:
    """Return each campaign's finite daily ROMI values for ``year``.

    Duplicate values are rare, so they are not pre-aggregated.
    """
    return finite_values(filter_campaign_rows(export, year), "romi", ["campaign_name"])
