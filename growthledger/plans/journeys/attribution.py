"""Attribution of revenue and buyers to campaigns and traffic sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct, unix_date

from growthledger.functions.dates import microseconds
from growthledger.functions.numbers import (
    from_cents,
    sum_money,
    ratio,
    rounded_ratio,
    total,
)
from growthledger.functions.text import clean_tag, raw_tag
from growthledger.operators.groups import with_non_null_column
from growthledger.operators.lookups import find_hot_keys, salted_join
from growthledger.operators.markov import removal_effects
from growthledger.operators.sequences import (
    as_of_join,
    count_path_transitions,
    attribute_to_touchpoints,
)
from growthledger.plans.advertising.platforms import ad_totals, read_ads
from growthledger.plans.journeys.visits import read_actions
from growthledger.plans.revenue.payments import AMOUNT, read_payments, read_profiles

# At two rows per day, each user's bucket fits in the 4,096-row in-memory window buffer.
_AS_OF_BUCKET_DAYS = 2000


def campaign_revenue_attribution(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Attribute each payment to the campaign of the payer's latest tagged visit (last touch).

    The lookback window runs from ``window_days`` before the payment date through that date.
    Unattributed payments get a null tag, so revenue totals reconcile. Both sides are
    pre-aggregated to one row per user and day.
    """
    touches = _last_touch_of_day(spark, data_dir, "utm_campaign")
    payments = _daily_payments(spark, data_dir)
    attributed = as_of_join(
        payments,
        touches,
        ["user_id"],
        "day",
        window_days,
        min_stretch=_AS_OF_BUCKET_DAYS,
    )
    return attributed.groupBy("utm_campaign").agg(
        F.sum("payments").alias("payments"),
        count_distinct("user_id").alias("paid_users"),
        sum_money("revenue").alias("revenue"),
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, window_days: int = 30, half_life_days: float = 7
) -> DataFrame:
    """Split each payment across the payer's campaign touches using time-decay attribution.

    A campaign counts once per day with a touch in the ``window_days`` up to the payment, and each
    touch's weight halves every ``half_life_days``. Unattributed payments get a null tag, so
    ``payments`` and ``revenue`` totals reconcile. A payer is counted under each of their tags.
    """
    tagged_actions = _touches(
        spark, data_dir, "utm_campaign", clean_tag("url_parameters")
    )
    touches = tagged_actions.selectExpr(
        "user_id", "unix_date(date(ts)) AS day", "utm_campaign"
    ).distinct()
    attributed = attribute_to_touchpoints(
        _daily_payments(spark, data_dir),
        touches,
        "user_id",
        "day",
        window_days,
        half_life_days,
    )
    return attributed.groupBy("utm_campaign").agg(
        count_distinct("user_id").alias("paid_users"),
        F.sum("payments").alias("payments"),
        F.round(F.sum("revenue"), 6).alias("revenue"),
    )


def campaign_payback(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compare ad spend with attributed revenue per campaign tag, in dollars.

    Actual revenue is shown alongside the conversion value reported by the ad platforms.
    The null tag holds untagged spend and unattributed payments, so both totals reconcile.
    """
    tag = clean_tag("url_parameters").alias("utm_campaign")
    spend = ad_totals(read_ads(spark, data_dir), tag, measures=("spend", "value"))
    revenue_and_spend = campaign_revenue_attribution(
        spark, data_dir, window_days
    ).unionByName(spend, allowMissingColumns=True)
    totals = revenue_and_spend.groupBy("utm_campaign").agg(
        from_cents(total("total_spend")).alias("ad_spend"),
        from_cents(total("total_value")).alias("reported_value"),
        sum_money("revenue").alias("revenue"),
        total("paid_users").alias("paid_users"),
    )
    return totals.withColumn(
        "revenue_per_ad_dollar", rounded_ratio("revenue", "ad_spend")
    )


def acquisition_by_source(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Return new payer counts and lifetime revenue by language and acquisition source.

    A payer is attributed to the source of their latest visit in the ``window_days`` up to their
    first payment. Unattributed payers get a null source, so every payer is counted once.
    """
    per_user = read_payments(spark, data_dir).groupBy("user_id")
    payers = per_user.agg(
        unix_date(F.min("payment_date")).alias("day"), sum_money(AMOUNT).alias("ltv")
    )
    touches = _last_touch_of_day(spark, data_dir, "utm_source")
    acquisitions = (
        as_of_join(payers, touches, ["user_id"], "day", window_days)
        .join(read_profiles(spark, data_dir), "user_id", "left")
        .groupBy("language", "utm_source")
        .agg(count("*").alias("new_paid_users"), sum_money("ltv").alias("revenue"))
    )
    language_total = F.sum("new_paid_users").over(Window.partitionBy("language"))
    return acquisitions.withColumns(
        {
            "mean_ltv": ratio("revenue", "new_paid_users"),
            "share_of_language": ratio("new_paid_users", language_total),
        }
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's removal effect and its attributed share of buyers.

    A visitor's path is their sequence of sources up to their first purchase. The paths define a
    Markov chain, which credits first and intermediate touches as well as the last one.
    """
    actions = read_actions(spark, data_dir)
    purchases = actions.filter("step = 'purchase'")
    buyers = purchases.groupBy("user_id").agg(F.min("ts").alias("bought_at"))
    touches = _touches(
        spark, data_dir, "utm_source", raw_tag("url_parameters", "utm_source")
    )
    paths = (
        salted_join(
            touches, buyers, ["user_id"], find_hot_keys(actions, ["user_id"]), "left"
        )
        .filter("bought_at IS NULL OR ts <= bought_at")
        .selectExpr(*touches.columns, "bought_at IS NOT NULL AS won")
        .distinct()
    )
    effects = removal_effects(
        count_path_transitions(paths, "user_id", "ts", "utm_source", "won")
    )
    return effects.withColumnsRenamed(
        {"state": "utm_source", "credit": "credited_buyers"}
    )


def _daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the number of ``payments`` and the ``revenue`` per payer and ``day``."""
    payments = read_payments(spark, data_dir).withColumn(
        "day", unix_date("payment_date")
    )
    return payments.groupBy("user_id", "day").agg(
        count("*").alias("payments"), sum_money(AMOUNT).alias("revenue")
    )


def _touches(
    spark: SparkSession, data_dir: str, tag_name: str, tag: Column
) -> DataFrame:
    """Return the user, timestamp and tag value of every action whose URL has the tag."""
    landings = read_actions(spark, data_dir).filter("url_parameters IS NOT NULL")
    return with_non_null_column(landings, tag_name, tag).select(
        "user_id", "ts", tag_name
    )


def _last_touch_of_day(spark: SparkSession, data_dir: str, tag_name: str) -> DataFrame:
    """Return the last cleaned tag per visitor and ``day``, breaking ties by smallest value."""
    touches = _touches(spark, data_dir, tag_name, clean_tag("url_parameters", tag_name))
    per_day = touches.groupBy("user_id", expr("unix_date(date(ts)) AS day"))
    return per_day.agg(
        F.min(struct(-microseconds("ts"), tag_name))[tag_name].alias(tag_name)
    )
