"""Marketing dashboard extract combining ad spend with site visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, struct, when

from growthledger.functions.numbers import total
from growthledger.functions.text import clean_tag
from growthledger.plans.advertising.platforms import (
    FACEBOOK_TABLE,
    GOOGLE_TABLE,
    KPI_MEASURES,
    read_ads,
)
from growthledger.plans.journeys.visits import VISIT_KEYS, read_actions
from growthledger.sources.published import publish_by_month
from growthledger.sources.scratch import output_or_scratch
from growthledger.sources.tables import check_tables

_CONVERSION_STEPS = ("signup", "purchase")


def marketing_dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish ad totals, visits, signups and purchases per day, source and campaign tag.

    Each ad row and visit is counted once; a visit uses the cleaned tags of its first URL with
    parameters. All measures are additive (no ratios), so a dashboard can filter and re-aggregate
    them freely. The table is partitioned by ``report_month``.
    """
    check_tables(spark, data_dir, [FACEBOOK_TABLE, GOOGLE_TABLE, "funnel_events"])
    landing = when(col("url_parameters").isNotNull(), struct("ts", "url_parameters"))
    per_visit = (
        read_actions(spark, data_dir)
        .filter("visit_date IS NOT NULL")
        .groupBy(*VISIT_KEYS)
    )
    visits = per_visit.agg(
        F.min(landing)["url_parameters"].alias("url_parameters"),
        *(bool_or(col("step") == step).alias(step) for step in _CONVERSION_STEPS),
    )
    ads_and_visits = read_ads(spark, data_dir).unionByName(
        visits, allowMissingColumns=True
    )
    extract = ads_and_visits.groupBy(
        coalesce("ad_date", "visit_date").alias("report_date"),
        *(
            clean_tag("url_parameters", tag).alias(tag)
            for tag in ("utm_source", "utm_campaign")
        ),
    ).agg(
        *(total(measure).alias(f"total_{measure}") for measure in KPI_MEASURES),
        count("visit_date").alias("visits"),
        *(count_if(step).alias(f"{step}_visits") for step in _CONVERSION_STEPS),
    )
    location = f"{output_or_scratch(spark, output_dir)}/marketing_dashboard_extract"
    return publish_by_month(extract, location, "report_date", "report_month", database)
