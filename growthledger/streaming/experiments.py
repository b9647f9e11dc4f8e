"""Streaming daily metrics for running experiments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from growthledger.functions.numbers import ratio
from growthledger.plans.experiments.observations import (
    ARM_KEYS,
    TABLE,
    filter_experiment_rows,
)
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.schemas import TABLES, schema_ddl
from growthledger.sources.scratch import cached
from growthledger.streaming.job import StreamingJob


class ExperimentMonitor(StreamingJob):
    """Maintain deduplicated daily observation and conversion counts per experiment arm.

    Duplicates can arrive at any time, so every observation must be retained. A state store would
    hold the entire input on the executors. Instead, observations are stored in a table with their
    first-seen batch ID, and each batch is deduplicated only against rows in its own date range.
    """

    name = "experiment_monitor"
    inputs = {TABLE: tuple(TABLES[TABLE])}
    keys = ("test_date", *ARM_KEYS)
    schema = """experiment_id bigint, test_group string, test_date date,
        observations bigint, conversions bigint"""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.seen = KeyedTable(
            spark,
            f"{self.location}/_seen",
            f"test_date date, {schema_ddl(TABLE)}, batch_id bigint",
            ["test_date", *TABLES[TABLE]],
        )

    def transform(self, observations: DataFrame) -> DataFrame:
        valid_observations = filter_experiment_rows(observations).filter(
            "test_group IS NOT NULL AND timestamp IS NOT NULL AND conversion IN (0, 1)"
        )
        return valid_observations.withColumn("test_date", col("timestamp").cast("date"))

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if not self.seen.has_applied(batch_id):
            self.seen.insert_missing(
                batch.withColumn("batch_id", lit(batch_id)), batch_id
            )
        # Read the inserted rows back so a restart between the two commits yields the same counts.
        by_day_and_arm = (
            self.seen.read().filter(col("batch_id") == batch_id).groupBy(*self.keys)
        )
        aggregates = count("*").alias("observations"), F.sum("conversion").alias(
            "conversions"
        )
        with cached(by_day_and_arm.agg(*aggregates)) as batch_counts:
            self.table.upsert(self.table.plus(batch_counts), batch_id)

    def result(self) -> DataFrame:
        window = Window.partitionBy(ARM_KEYS).orderBy("test_date")
        cumulative_rate = ratio(
            F.sum("conversions").over(window), F.sum("observations").over(window)
        )
        return self.table.read().withColumn("rate_so_far", cumulative_rate)


def stream_experiment_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each arm's daily counts and cumulative conversion rate from the observation stream."""
    return ExperimentMonitor(spark, output_dir).catch_up(data_dir)
