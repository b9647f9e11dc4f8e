"""Data quality audits for ads: inconsistent UTM tags and orphaned or mismatched join keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from growthledger.functions.dates import month_start
from growthledger.functions.text import clean_tag, normalize_tag, raw_tag
from growthledger.operators.groups import with_non_null_column
from growthledger.operators.sketches import frequent_values
from growthledger.plans.advertising.platforms import (
    ad_totals,
    read_ads,
    read_facebook_tables,
    roll_up,
    with_booked_campaign,
    with_current_campaign,
)

_MONEY_MEASURES = ("spend", "value")


def utm_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw campaign tag with its spend and normalized form.

    ``spellings`` is the number of raw tags that share that normalized form.
    """
    per_tag = read_ads(spark, data_dir).groupBy(
        raw_tag("url_parameters").alias("raw_tag")
    )
    tags = per_tag.agg(
        count("*").alias("ad_rows"),
        F.sum("spend").alias("total_spend"),
        F.min("ad_date").alias("first_date"),
        F.max("ad_date").alias("last_date"),
    )
    cleaned = tags.select(
        "raw_tag", normalize_tag("raw_tag").alias("clean_tag"), *tags.columns[1:]
    )
    return cleaned.withColumn(
        "spellings", count("*").over(Window.partitionBy("clean_tag"))
    )


def approx_frequent_utm_tags(
    spark: SparkSession, data_dir: str, share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Return the normalized campaign tags found in at least ``share`` of all tagged ad rows.

    Uses a sketch to avoid shuffling the long tail of rare tags. Tags with a frequency up to
    ``tolerance`` below ``share`` may also appear.
    """
    tags = with_non_null_column(
        read_ads(spark, data_dir), "utm_campaign", clean_tag("url_parameters")
    )
    frequent_tags = frequent_values(tags, "utm_campaign", share, tolerance)
    return frequent_tags.withColumnRenamed("counted_rows", "tagged_rows")


def link_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ad link with its parsed campaign tag, to find links that need fixing."""
    links = (
        read_ads(spark, data_dir)
        .groupBy("url_parameters")
        .agg(count("*").alias("ad_rows"))
    )
    tagged = links.withColumn("raw_tag", raw_tag("url_parameters"))
    return tagged.withColumn("clean_tag", normalize_tag("raw_tag"))


def ad_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily and monthly ad reports by month and join outcome.

    The daily report drops ``no_adset`` and ``no_campaign`` rows, and attributes ``moved`` rows to a
    different campaign from the one they were booked under. All other rows are ``matched``.
    """
    facebook, adsets, campaigns = read_facebook_tables(spark, data_dir)
    known_campaigns = campaigns.selectExpr("campaign_id", "true AS campaign_known")
    adset_lookup = adsets.join(known_campaigns, "campaign_id", "left").selectExpr(
        "adset_id",
        "true AS adset_known",
        "campaign_known",
        "campaign_id AS current_campaign_id",
    )
    outcome = expr("""CASE WHEN adset_known IS NULL THEN 'no_adset'
                WHEN campaign_known IS NULL THEN 'no_campaign'
                WHEN campaign_id = current_campaign_id THEN 'matched'
                ELSE 'moved' END AS outcome""")
    booked_totals = ad_totals(
        facebook.withColumn("row_count", lit(1)),
        month_start("ad_date").alias("ad_month"),
        "adset_id",
        "campaign_id",
        measures=("row_count", *_MONEY_MEASURES),
    )
    outcome_totals = roll_up(
        booked_totals.join(adset_lookup, "adset_id", "left"),
        "ad_month",
        outcome,
        also=[count_distinct("adset_id").alias("adsets")],
    )
    return outcome_totals.selectExpr(
        "ad_month",
        "outcome",
        "total_row_count AS ad_rows",
        "adsets",
        "total_spend",
        "total_value",
    )


def adsets_by_current_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known ad set's total spend and value, attributed to its current campaign."""
    facebook, adsets, campaigns = read_facebook_tables(spark, data_dir)
    totals = ad_totals(facebook, "adset_id", measures=_MONEY_MEASURES)
    return _select_adset_totals(with_current_campaign(totals, adsets, campaigns))


def adsets_by_booked_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and value per ad set and booked campaign, including unmatched IDs."""
    facebook, adsets, campaigns = read_facebook_tables(spark, data_dir)
    totals = ad_totals(facebook, "campaign_id", "adset_id", measures=_MONEY_MEASURES)
    return _select_adset_totals(with_booked_campaign(totals, adsets, campaigns))


def _select_adset_totals(joined: DataFrame) -> DataFrame:
    return joined.select(
        "campaign_id",
        "campaign_name",
        "adset_id",
        "adset_name",
        "total_spend",
        "total_value",
    )
