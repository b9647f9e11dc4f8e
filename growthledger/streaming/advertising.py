"""Streaming campaign KPIs from ad platform data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from growthledger.operators.lookups import look_up
from growthledger.plans.advertising.platforms import (
    FACEBOOK_TABLE,
    GOOGLE_TABLE,
    KPI_MEASURES,
    ad_totals,
    with_kpis,
)
from growthledger.session import configured
from growthledger.sources.tables import read_table
from growthledger.streaming.job import StreamingJob

# Smaller Parquet pages improve data skipping. A batch's files are small and span its whole date
# range, so scans could skip very little at the default of 20,000 rows per page.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class DailyCampaignKpis(StreamingJob):
    """Maintain totals and KPIs per day and booked campaign name.

    The result table serves as the state: each batch is joined to campaign names, aggregated and
    added to the stored totals. Joining per batch rather than on the stream lets the join handle
    skew from always-on campaigns. Names are reloaded from ``data_dir`` for every batch, so new
    campaigns are picked up immediately.
    """

    name = "daily_campaign_kpis"
    inputs = {
        FACEBOOK_TABLE: ("ad_date", "campaign_id", *KPI_MEASURES),
        GOOGLE_TABLE: ("ad_date", "campaign_name", *KPI_MEASURES),
    }
    keys = ("ad_date", "campaign_name")
    day = "unix_date(ad_date)"
    schema = """ad_date date, campaign_name string,
        total_spend bigint, total_impressions bigint, total_clicks bigint, total_value bigint,
        cpc decimal(18,2), cpm decimal(18,2), ctr decimal(18,2), romi decimal(18,2)"""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.data_dir = data_dir

    def transform(self, facebook: DataFrame, google: DataFrame) -> DataFrame:
        google_renamed = google.withColumnRenamed("campaign_name", "own_name")
        return facebook.unionByName(google_renamed, allowMissingColumns=True)

    def condense(self, batch: DataFrame) -> DataFrame:
        campaigns = read_table(self.spark, self.data_dir, "facebook_campaign")
        enriched = look_up(batch, campaigns, ["campaign_id"], "left")
        campaign_name = coalesce("campaign_name", "own_name").alias("campaign_name")
        return ad_totals(enriched, "ad_date", campaign_name)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with configured(batch.sparkSession, _SMALL_PAGE_OPTIONS):
            self.table.upsert(with_kpis(self.table.plus(batch)), batch_id)


def stream_daily_campaign_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily campaign totals and KPIs from the Facebook and Google ad streams."""
    return DailyCampaignKpis(spark, data_dir, output_dir).catch_up(data_dir)
