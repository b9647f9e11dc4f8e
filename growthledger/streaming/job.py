"""Shared checkpoint, state store and result table handling for streaming jobs.

These jobs accept arbitrarily late data, so none uses a watermark. State is stored on disk, in
RocksDB or in the jobs' tables, and does not have to fit in memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, now
from pyspark.sql.streaming import StreamingQuery

from growthledger.session import configured, run_concurrently, task_count
from growthledger.sources.filesystem import Folder
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.scratch import cached, output_or_scratch
from growthledger.sources.streams import stream_table

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stateful streams disable adaptive query execution, but merging their output is a normal batch job.
# Without these settings, even a tiny batch would write one file per shuffle partition.
_MERGE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_start_lock = Lock()


class StreamingJob(ABC):
    """Base class for streaming jobs that maintain the table at ``output_dir/<name>``.

    Each batch's rows and ID are committed atomically. On restart, Spark replays the last batch and
    the write is skipped if the table has already applied it, giving exactly-once results.

    ``inputs`` maps each source table to the columns the job reads. ``schema``, ``keys`` and ``day``
    configure the output :class:`.KeyedTable`.
    """

    name: str
    inputs: Mapping[str, Sequence[str]]
    schema: str
    keys: tuple[str, ...]
    day = "0"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.location = f"{output_or_scratch(spark, output_dir)}/{self.name}"
        self.table = KeyedTable(
            spark, self.location, self.schema, self.keys, day=self.day
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one stream per entry in ``inputs``."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch of query output to the data that :meth:`merge` needs."""
        return batch

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge an entire reduced batch into the table and record ``batch_id`` as applied."""

    def result(self) -> DataFrame:
        """Return the current results."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. It stops once caught up, unless ``every`` sets a trigger interval."""
        checkpoint = f"{self.location}/_checkpoint"
        if self.table.has_applied(0) and not Folder(self.spark, checkpoint).names():
            raise FileNotFoundError(
                f"{checkpoint} is gone; restore it or start a new table"
            )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._process)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A query copies the session config at startup, so the overrides are only needed here.
        with _start_lock, configured(
            self.spark, _missing_state_store_defaults(self.spark)
        ):
            return writer.start()

    def catch_up(self, data_dir: str, min_batches: int = 3) -> DataFrame:
        """Process all new data in ``data_dir`` and return the result."""
        parts_dir = f"{self.location}/_parts"

        def read_input(table: str) -> DataFrame:
            return stream_table(
                self.spark, data_dir, table, self.inputs[table], parts_dir, min_batches
            )

        streams = run_concurrently(self.spark, read_input, self.inputs)
        self.start(*streams).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with configured(batch.sparkSession, _MERGE_SETTINGS), cached(
            self.condense(batch)
        ) as df:
            if self.table.has_applied(batch_id):
                # An already applied batch must still be evaluated to update the state store.
                df.count()
            else:
                self.merge(df, batch_id)


def aggregate_with_new_key_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key, adding an ``is_new`` flag for keys not seen in earlier batches.

    The current timestamp is fixed per batch, even on replay. Unlike streaming ``dropDuplicates``,
    this way of detecting new keys partially aggregates hot keys before the shuffle.
    """
    is_new = expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        stream.withColumn("batch_time", now()).groupBy(*keys).agg(is_new, *aggregates)
    )


def _missing_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that are unset in the session."""
    defaults = {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
