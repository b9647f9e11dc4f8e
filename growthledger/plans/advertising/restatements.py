"""Maintain the latest row per ad set and day from late-arriving, duplicate or restated data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import percent_change, total
from growthledger.plans.advertising.platforms import FACEBOOK_TABLE, MEASURES
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.loads import Batch, pending_loads
from growthledger.sources.schemas import TABLES, schema_ddl
from growthledger.sources.scratch import output_or_scratch
from growthledger.sources.tables import check_tables, read_table

KEYS = ("ad_date", "adset_id")
_HAS_KEY = "ad_date IS NOT NULL AND adset_id IS NOT NULL"
# Deduplication keeps the greatest row in this sort order. It covers every non-key column, so the
# result is deterministic regardless of arrival order.
PRECEDENCE = ("loaded_at", *MEASURES, "campaign_id", "url_parameters")


class CurrentAds:
    """Manages the current ads table and a quarantine for rows missing a date or ad set ID."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = schema_ddl(FACEBOOK_TABLE)
        self.table = KeyedTable(spark, f"{output_dir}/current_ads", schema, KEYS)
        self.quarantine = KeyedTable(
            spark,
            f"{output_dir}/current_ads_quarantine",
            f"{schema}, file_name string, copies bigint",
            [*TABLES[FACEBOOK_TABLE], "file_name"],
        )

    def apply(self, batch: Batch) -> None:
        """Upsert a batch idempotently. Batches may arrive in any order.

        Progress is recorded last, so an interrupted batch is replayed rather than skipped.
        """
        null_key_groups = batch.rows.filter(f"NOT ({_HAS_KEY})").groupBy(
            batch.rows.columns
        )
        self.quarantine.upsert(null_key_groups.agg(count("*").alias("copies")))

        valid_rows = batch.rows.filter(batch.dates).filter(_HAS_KEY)
        version = struct(*PRECEDENCE)
        incoming = valid_rows.groupBy(*KEYS).agg(F.max(version).alias("offered"))
        existing = (
            self.table.read().filter(batch.dates).select(*KEYS, version.alias("stored"))
        )
        upserts = incoming.join(existing, list(KEYS), "left").filter(
            "nvl(offered > stored, true)"
        )
        self.table.upsert(
            upserts.selectExpr(*KEYS, "offered.*", "stored IS NULL AS is_new"),
            None if batch.is_in(self.table) else batch.progress,
        )


def ads_restatement_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert pending Facebook loads into the current ads table and return the table.

    The most recently loaded row fully replaces earlier versions; its nulls are not coalesced.
    """
    check_tables(spark, data_dir, [FACEBOOK_TABLE])
    current_ads = CurrentAds(spark, output_or_scratch(spark, output_dir))
    for batch in pending_loads(
        current_ads.table, data_dir, FACEBOOK_TABLE, "ad_date", batches
    ):
        current_ads.apply(batch)
    return current_ads.table.read().select(
        *KEYS, "campaign_id", *MEASURES, "url_parameters", "loaded_at"
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and restated rows overstate monthly Facebook spend."""
    raw_ads = read_table(spark, data_dir, FACEBOOK_TABLE).filter(_HAS_KEY)
    daily_totals = raw_ads.groupBy(*KEYS).agg(
        count("*").alias("versions"),
        F.sum("spend").alias("delivered"),
        F.max(struct("loaded_at", "spend"))["spend"].alias("current"),
    )
    monthly_totals = daily_totals.groupBy(month_start("ad_date").alias("ad_month")).agg(
        F.sum("versions").alias("delivered_rows"),
        count("*").alias("current_rows"),
        total("delivered").alias("delivered_spend"),
        total("current").alias("current_spend"),
    )
    overstated_percent = percent_change("delivered_spend", "current_spend")
    return monthly_totals.withColumn("overstated_percent", overstated_percent)
