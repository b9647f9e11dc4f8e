"""Incremental, exactly-once ingestion of a table's loads.

A *delivery* is the rows of one load in one file. A job tracks planned deliveries and their batch
numbers in a ledger, and commits the last applied batch number with its table. This supports loads
whose files arrive across several runs, as well as loads that arrive out of order.
"""

import datetime
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    lit,
    percentile_approx,
    unix_micros,
    when,
    xxhash64,
)

from growthledger.operators.lookups import look_up
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.published import write_folder
from growthledger.sources.scratch import cached
from growthledger.sources.tables import read_table, table_files

_DELIVERY_KEYS = ["file", "loaded_at"]
_LEDGER_SCHEMA = """file bigint, loaded_at timestamp_ntz, written_at bigint, checksum decimal(38,0),
    first_date date, last_date date, batch int"""


class RewrittenLoadError(ValueError):
    """An applied load's files were replaced with different rows, which may or may not be new."""


@dataclass(frozen=True)
class Batch:
    """A batch of deliveries, whose ``rows`` include their source ``file_name``.

    ``dates`` is a data-skipping predicate for the batch's date range, starting at ``first_date``.
    ``progress`` must be committed with the rows. It holds the ``ledger`` folder, the ``batch``
    number and ``loaded_through``, the high-water mark of applied load times.
    """

    rows: DataFrame
    dates: Column
    first_date: datetime.date | None
    progress: dict

    def is_in(self, table: KeyedTable) -> bool:
        """Return whether the table has committed this batch or a later one."""
        return (
            table.progress is not None
            and self.progress["batch"] <= table.progress["batch"]
        )


def pending_loads(
    table: KeyedTable, data_dir: str, source: str, date_col: str, num_batches: int
) -> Iterator[Batch]:
    """Yield the ``source`` deliveries not yet applied to ``table`` in batches, oldest load first.

    Yields fewer than ``num_batches`` only if there are fewer loads. Files older than every new file
    are skipped. Applied files may be archived, moved or compacted: a load that reappears unchanged
    in other files is detected by its checksum, while a mismatch raises :class:`RewrittenLoadError`.
    """
    spark = table.spark
    progress = table.progress or {"batch": 0, "loaded_through": ""}
    source_df = read_table(spark, data_dir, source)
    df = source_df.withColumns(_file_identity_columns(source_df))
    deliveries = _reconcile_deliveries(
        table, df, table_files(spark, data_dir, [source]), source_df.columns, date_col
    )
    with cached(deliveries):
        is_new = col("batch").isNull()
        loads = (
            deliveries.filter(is_new)
            .groupBy("loaded_at")
            .agg(F.max("rewritten").alias("rewritten"))
        )
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        cutoffs, rewritten_load = loads.select(
            array_distinct(percentile_approx("loaded_at", quantiles)).cast(
                "array<string>"
            ),
            F.min(when(col("rewritten"), col("loaded_at"))).cast("string"),
        ).first()
        if rewritten_load:
            raise RewrittenLoadError(
                f"The files of the {source} load of {rewritten_load} were replaced after it was applied. "
                "Put them back, and deliver further rows in files of their own."
            )
        if not cutoffs:
            return
        batch_expr = sum(
            (_loaded_after(cutoff).cast("int") for cutoff in cutoffs),
            lit(progress["batch"] + 1),
        )
        planned_df = deliveries.withColumn("batch", coalesce("batch", batch_expr)).drop(
            "rewritten"
        )
        ledger_folder = write_folder(
            planned_df.hint("rebalance"), f"{table.location}/_loads"
        )
    planned_df = _read_ledger(spark, table.location, ledger_folder).filter(
        col("batch") > progress["batch"]
    )
    bounds_df = planned_df.groupBy("batch").agg(
        array(F.min("first_date"), F.max("last_date")),
        array(F.min("written_at"), F.max("written_at")),
    )
    for cutoff, (batch_id, date_range, mtime_range) in zip(
        cutoffs, sorted(bounds_df.collect()), strict=True
    ):
        batch_df = df.filter(
            ~_loaded_after(cutoff) & col("written_at").between(*mtime_range)
        )
        if progress["batch"]:
            batch_keys = planned_df.filter(col("batch") == batch_id).select(
                _DELIVERY_KEYS
            )
            batch_df = look_up(batch_df, batch_keys, _DELIVERY_KEYS)
        high_water_mark = max(cutoff, progress["loaded_through"])
        yield Batch(
            batch_df.select(*source_df.columns, "file_name"),
            col(date_col).between(*date_range),
            date_range[0],
            {
                "ledger": ledger_folder,
                "batch": batch_id,
                "loaded_through": high_water_mark,
            },
        )
        df = df.filter(_loaded_after(cutoff))


def _reconcile_deliveries(
    table: KeyedTable,
    source_df: DataFrame,
    file_listing: DataFrame,
    columns: list[str],
    date_col: str,
) -> DataFrame:
    """Return applied and pending (null ``batch``) deliveries, flagging ``rewritten`` loads."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DELIVERY_KEYS, "written_at").agg(
            F.sum(F.hash(*columns) + 2**31).cast("decimal(38,0)").alias("checksum"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            lit(None).cast("int").alias("batch"),
        )

    if table.progress is None:
        return summarize(source_df).withColumn("rewritten", lit(False))
    ledger = _read_ledger(table.spark, table.location, table.progress["ledger"])
    applied_df = ledger.filter(col("batch") <= table.progress["batch"])
    files = file_listing.withColumns(_file_identity_columns(file_listing))
    oldest_new = files.join(applied_df, "file", "anti").select(F.min("written_at"))
    oldest_planned = ledger.join(applied_df, _DELIVERY_KEYS, "anti").select(
        F.min("written_at")
    )
    min_mtime = (
        oldest_new.union(oldest_planned).toDF("at").select(F.min("at")).first()[0]
    )
    pending_df = summarize(source_df.filter(col("written_at") >= min_mtime)).join(
        applied_df, _DELIVERY_KEYS, "anti"
    )

    existing_files = files.select("file", lit(True).alias("present"))
    deliveries = applied_df.unionByName(pending_df).join(existing_files, "file", "left")
    is_new = col("batch").isNull()
    load_window = Window.partitionBy("loaded_at")
    is_missing = ~is_new & col("present").isNull()
    old_checksum, new_checksum = (
        F.sum(when(cond, col("checksum"))).over(load_window)
        for cond in (is_missing, is_new)
    )
    return (
        deliveries.withColumns(
            {
                "moved": (old_checksum == new_checksum).eqNullSafe(True),
                "rewritten": old_checksum != new_checksum,
            }
        )
        .filter(~(col("moved") & is_missing))
        .withColumn("batch", when(col("moved"), 0).otherwise(col("batch")))
        .drop("present", "moved")
    )


def _file_identity_columns(df: DataFrame) -> dict[str, Column]:
    """Return columns identifying each row's source file. A rewritten file gets a new identity."""
    metadata = df.metadataColumn("_metadata")
    written_at = unix_micros(metadata["file_modification_time"])
    return {
        "file": xxhash64(metadata["file_path"], metadata["file_size"], written_at),
        "file_name": metadata["file_name"],
        "written_at": written_at,
    }


def _read_ledger(spark: SparkSession, location: str, folder: str) -> DataFrame:
    return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{location}/_loads/{folder}")


def _loaded_after(timestamp: str) -> Column:
    return col("loaded_at") > lit(timestamp).cast("timestamp_ntz")
