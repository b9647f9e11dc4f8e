"""Published ad tables at row-level, daily and monthly grain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lag

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import percent_change
from growthledger.functions.text import clean_tag, raw_tag
from growthledger.operators.groups import join_group_stats_skewed
from growthledger.plans.advertising.platforms import (
    AD_TABLES,
    FACEBOOK_TABLE,
    GOOGLE_TABLE,
    KPIS,
    TOTAL_COLUMNS,
    UNIFIED_COLUMNS,
    ad_totals,
    read_ads,
    read_facebook_tables,
    union_platforms,
    with_booked_campaign,
    with_current_campaign,
    with_kpis,
)
from growthledger.sources.published import publish, publish_by_month, read_published
from growthledger.sources.scratch import materialize, output_or_scratch
from growthledger.sources.tables import check_tables, read_table

_TRENDED_KPIS = ("cpm", "ctr", "romi")


def build_daily_report(
    facebook: DataFrame, adsets: DataFrame, campaigns: DataFrame, google: DataFrame
) -> DataFrame:
    """Return totals and KPIs grouped and sorted by day, current campaign and cleaned UTM tag."""

    # Extract the tag before the join to avoid shuffling full URL parameter strings.
    def with_utm_campaign(df: DataFrame) -> DataFrame:
        return df.withColumn("utm_campaign", clean_tag("url_parameters"))

    ads = union_platforms(
        with_current_campaign(with_utm_campaign(facebook), adsets, campaigns),
        with_utm_campaign(google),
    )
    keys = ("ad_date", "campaign_name", "utm_campaign")
    # Sorting samples its input first, so add the KPIs afterward to compute them only once.
    totals = ad_totals(ads, *keys).orderBy(*map(asc_nulls_last, keys))
    return with_kpis(totals).select(
        "ad_date", "campaign_name", *TOTAL_COLUMNS, *KPIS, "utm_campaign"
    )


def build_monthly_kpis(ads: DataFrame) -> DataFrame:
    """Aggregate unioned ad rows into totals and KPIs per month and raw campaign tag."""
    totals = ad_totals(
        ads,
        month_start("ad_date").alias("ad_month"),
        raw_tag("url_parameters").alias("utm_campaign"),
    )
    return with_kpis(totals, ["ctr", "cpc", "cpm", "romi"])


def build_monthly_trend(ads: DataFrame) -> DataFrame:
    """Extend :func:`build_monthly_kpis` with the percent change in rounded CPM, CTR and ROMI.

    Each row is compared with the previous row for the same tag, regardless of gaps between months.
    """
    tag_window = Window.partitionBy("utm_campaign").orderBy(asc_nulls_last("ad_month"))
    change_cols = {
        f"{name}_diff_percentage": percent_change(name, lag(name).over(tag_window))
        for name in _TRENDED_KPIS
    }
    trend = build_monthly_kpis(ads).withColumns(change_cols)
    return trend.orderBy(asc_nulls_last("ad_month"), asc_nulls_last("utm_campaign"))


def daily_campaign_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish both platforms' totals, CPC, CPM, CTR and ROMI per day, campaign and cleaned tag.

    Facebook rows are attributed to their ad set's current campaign; unmatched rows are dropped.
    """
    check_tables(spark, data_dir, AD_TABLES)
    report = build_daily_report(
        *read_facebook_tables(spark, data_dir),
        read_table(spark, data_dir, GOOGLE_TABLE),
    )
    location = f"{output_or_scratch(spark, output_dir)}/daily_campaign_report"
    return publish(report, location, database=database)


def monthly_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, CTR, CPC, CPM and ROMI of all ad rows per month and raw campaign tag."""
    return build_monthly_kpis(read_ads(spark, data_dir))


def monthly_campaign_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish monthly KPIs per raw campaign tag, with the percent change in CPM, CTR and ROMI."""
    check_tables(spark, data_dir, [FACEBOOK_TABLE, GOOGLE_TABLE])
    trend = build_monthly_trend(read_ads(spark, data_dir))
    location = f"{output_or_scratch(spark, output_dir)}/monthly_campaign_trend"
    return publish(trend, location, database=database)


def unified_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all rows from both platforms as one table, using booked campaign names.

    The stored table is partitioned by an extra ``ad_month`` column, so :func:`read_unified_ads` can
    prune partitions when reading a date range.
    """
    check_tables(spark, data_dir, AD_TABLES)
    facebook, adsets, campaigns = read_facebook_tables(spark, data_dir)
    # Resolve names for distinct ID pairs first, so the wide rows need one join instead of two.
    join_keys = ["campaign_id", "adset_id"]
    name_lookup = materialize(
        with_booked_campaign(facebook.groupBy(join_keys).count(), adsets, campaigns)
    )
    enriched = join_group_stats_skewed(facebook, name_lookup, join_keys, "count")
    ads = union_platforms(enriched, read_table(spark, data_dir, GOOGLE_TABLE))
    location = f"{output_or_scratch(spark, output_dir)}/unified_ads"
    return publish_by_month(
        ads.select(*UNIFIED_COLUMNS), location, "ad_date", "ad_month", database
    )


def read_unified_ads(
    spark: SparkSession, output_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the published :func:`unified_ads` for an inclusive date range, pruning other months."""
    ads = read_published(spark, f"{output_dir}/unified_ads")
    pruned = ads.filter(col("ad_month").between(start_date.replace(day=1), end_date))
    return pruned.filter(col("ad_date").between(start_date, end_date)).drop("ad_month")


def matched_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's input: Google rows, and Facebook rows with a current campaign."""
    facebook = with_current_campaign(*read_facebook_tables(spark, data_dir))
    return union_platforms(facebook, read_table(spark, data_dir, GOOGLE_TABLE)).select(
        *UNIFIED_COLUMNS
    )
