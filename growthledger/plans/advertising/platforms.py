"""Unified Facebook and Google ad data, and the KPIs shared by all ad reports.

Facebook rows contain IDs that can be resolved to a campaign in two ways. The row's ``campaign_id``
is the campaign it was *booked* under. Its ad set's ``campaign_id`` is the *current* campaign, which
differs if the ad set has been reassigned. Google rows already contain names. Amounts are in cents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from growthledger.functions.numbers import rounded_ratio
from growthledger.operators.lookups import look_up
from growthledger.sources.tables import read_table

FACEBOOK_TABLE = "facebook_ads_basic_daily"
GOOGLE_TABLE = "google_ads_basic_daily"
AD_TABLES = (FACEBOOK_TABLE, "facebook_adset", "facebook_campaign", GOOGLE_TABLE)
MEASURES = ("spend", "impressions", "reach", "clicks", "leads", "value")
KPI_MEASURES = ("spend", "impressions", "clicks", "value")
TOTAL_COLUMNS = tuple(f"total_{measure}" for measure in KPI_MEASURES)
UNIFIED_COLUMNS = (
    "platform",
    "ad_date",
    "campaign_name",
    "adset_name",
    *MEASURES,
    "url_parameters",
)

# Each KPI is a ratio of totals, defined as (numerator, denominator, scale).
KPIS = {
    "cpc": ("total_spend", "total_clicks", 1),
    "cpm": ("total_spend", "total_impressions", 1000),
    "ctr": ("total_clicks", "total_impressions", 100),
    "romi": ("total_value - total_spend", "total_spend", 100),
}


def kpi(name: str) -> Column:
    """Compute a KPI from ``total_*`` to two decimals; null unless the denominator is positive."""
    numerator, denominator, scale = KPIS[name]
    return rounded_ratio(expr(numerator), denominator, scale)


def with_kpis(totals: DataFrame, names: Sequence[str] = tuple(KPIS)) -> DataFrame:
    """Add the named KPI columns (all four by default)."""
    return totals.withColumns({name: kpi(name) for name in names})


def ad_totals(
    ads: DataFrame, *by: str | Column, measures: Sequence[str] = KPI_MEASURES
) -> DataFrame:
    """Compute ``total_<measure>`` per group, treating null measures as 0."""
    return ads.groupBy(*by).agg(
        *(expr(f"nvl(sum({m}), 0) AS total_{m}") for m in measures)
    )


def roll_up(
    totals: DataFrame, *by: str | Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the ``total_*`` columns at a coarser grain, with any extra aggregates in ``also``."""
    total_cols = [name for name in totals.columns if name.startswith("total_")]
    return totals.groupBy(*by).agg(
        *also, *(expr(f"sum({name}) AS {name}") for name in total_cols)
    )


def union_platforms(
    facebook: DataFrame, google: DataFrame, zero_fill: bool = True
) -> DataFrame:
    """Union Facebook and Google rows, adding a ``platform`` column.

    Google's ``conversions`` is renamed to ``leads``. Columns missing from a platform are null.
    ``zero_fill`` replaces null measures with 0, which suits totals but would bias statistics.
    """
    combined = facebook.withColumn("platform", lit("facebook")).unionByName(
        google.withColumnRenamed("conversions", "leads").withColumn(
            "platform", lit("google")
        ),
        allowMissingColumns=True,
    )
    return combined.fillna(0, MEASURES) if zero_fill else combined


def read_ads(spark: SparkSession, data_dir: str, zero_fill: bool = True) -> DataFrame:
    """Read both ad tables via :func:`union_platforms`, for reports that need no Facebook names."""
    return union_platforms(
        read_table(spark, data_dir, FACEBOOK_TABLE),
        read_table(spark, data_dir, GOOGLE_TABLE),
        zero_fill,
    )


def with_booked_campaign(
    facebook: DataFrame, adsets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Left-join booked campaign and ad set names. Rows with unmatched IDs get null names.

    Both lookup tables grow with the fact table, so neither has a broadcast hint. If one is too
    large to broadcast, adaptive query execution splits partitions skewed by always-on campaigns.
    """
    with_campaign = facebook.join(campaigns, "campaign_id", "left")
    return with_campaign.join(adsets.drop("campaign_id"), "adset_id", "left")


def with_current_campaign(
    facebook: DataFrame, adsets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add ad set and current campaign names, dropping rows where either is unmatched.

    The lookup tables are joined first, so the fact table needs only one join, on ``adset_id``.
    """
    adset_lookup = adsets.join(campaigns, "campaign_id")
    return look_up(facebook.drop("campaign_id"), adset_lookup, ["adset_id"])


def campaign_totals(
    facebook: DataFrame, campaigns: DataFrame, google: DataFrame, *by: str
) -> DataFrame:
    """Return totals per booked ``campaign_name`` across platforms; the name is null if unknown.

    Facebook rows are pre-aggregated by ID, so a hot campaign key cannot skew the name join.
    """
    facebook_totals = ad_totals(facebook, *by, "campaign_id").join(
        campaigns, "campaign_id", "left"
    )
    combined = facebook_totals.drop("campaign_id").unionByName(
        ad_totals(google, *by, "campaign_name")
    )
    return roll_up(combined, *by, "campaign_name")


def read_facebook_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the Facebook daily ads, ad set and campaign tables from ``data_dir``."""
    return (
        read_table(spark, data_dir, FACEBOOK_TABLE),
        read_table(spark, data_dir, "facebook_adset"),
        read_table(spark, data_dir, "facebook_campaign"),
    )
