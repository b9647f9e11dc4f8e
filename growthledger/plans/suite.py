"""Refreshing all six standing reports from one entry point."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from growthledger.plans.ad_export import ad_spend_exploration
from growthledger.plans.advertising import daily_campaign_report, monthly_campaign_trend
from growthledger.plans.advertising.platforms import (
    AD_TABLES,
    FACEBOOK_TABLE,
    GOOGLE_TABLE,
)
from growthledger.plans.experiments import experiment_report
from growthledger.plans.revenue import revenue_report
from growthledger.plans.surveys import survey_report
from growthledger.session import run_concurrently
from growthledger.sources.published import (
    read_published,
    record_progress,
    read_progress,
)
from growthledger.sources.scratch import output_or_scratch
from growthledger.sources.tables import check_tables, fingerprint

# Each report, which publishes its result under its own name, and the tables it reads.
REPORTS = {
    revenue_report: ("games_payments", "games_paid_users"),
    daily_campaign_report: AD_TABLES,
    monthly_campaign_trend: (FACEBOOK_TABLE, GOOGLE_TABLE),
    ad_spend_exploration: ("facebook_ads_data",),
    experiment_report: ("ab_test_data",),
    survey_report: ("survey_results_public", "survey_results_schema"),
}

_log = logging.getLogger(__name__)


def report_suite_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Bring every standing report up to date, and return the size of each published table.

    All inputs are checked before anything is written. A finished report is marked with the
    fingerprint of the files it read, and is skipped for as long as they stay the same, unless
    ``force`` is set. So a run that follows a stop redoes only what was unfinished. With
    ``database``, every table that is published also gets a view of its name there.
    """
    check_tables(
        spark, data_dir, sorted({table for used in REPORTS.values() for table in used})
    )
    output_dir = output_or_scratch(spark, output_dir)

    def refresh(report) -> DataFrame:
        location = f"{output_dir}/{report.__name__}"
        inputs = fingerprint(spark, data_dir, REPORTS[report])
        if force or read_progress(spark, location) != inputs:
            report(spark, data_dir, output_dir, database=database)
            record_progress(spark, location, inputs)
        else:
            _log.info("Skipped %s, as its inputs have not changed", report.__name__)
        table = read_published(spark, location)
        return table.select(
            lit(report.__name__).alias("report"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, refresh, REPORTS))
