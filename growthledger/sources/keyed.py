"""Published tables that are updated incrementally through batch upserts."""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from growthledger.operators.groups import join_group_stats
from growthledger.sources.filesystem import Folder
from growthledger.sources.published import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    VERSION,
    Commit,
    Progress,
    latest_commit,
    next_version,
    read_version,
    write_commit,
    write_folder,
)

_FLAGS = ("is_removed", "is_new")
_MAX_SCAN_RANGES = 16


class KeyedTable:
    """A merge-on-read table with one row per key, updated through batch upserts.

    A batch writes only its changed rows, so its cost does not grow with the table. Small change sets
    are compacted once there are more than ``max_change_sets`` in total. Null is a valid key.
    An instance must be the table's only writer and fails on a concurrent commit.

    Files are sorted by ``sorted_by`` (default: the first key) to enable data skipping. If the first
    key is a date or timestamp, ``day`` is a SQL expression for its day number, which lets a batch
    read only the days it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        max_change_sets: int = 32,
        sorted_by: str | None = None,
        day: str = "0",
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.sorted_by = sorted_by or self.keys[0]
        self.day = day
        self._commit = latest_commit(spark, location)

    @property
    def progress(self) -> Progress:
        """The progress marker committed with the last batch, or None before the first commit."""
        return self._commit.progress if self._commit else None

    def has_applied(self, progress: int | str) -> bool:
        """Return whether the batch ending at ``progress`` has already been applied."""
        return self.progress is not None and progress <= self.progress

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        if self._commit is None:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(null_cols).limit(0)
        return read_version(self.spark, self.location, self._commit)

    def matching(
        self, keys_df: DataFrame, near: Column | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a subset of the keys.

        The ``near`` predicate prunes the scan and defaults to the range of the first column of
        ``keys_df``. If it matches a row but not a later version of it, the stale row is returned.

        Callers that join on the keys anyway can disable ``exact``. The result then includes all rows
        that satisfy ``near``, unless ``keys_df`` is small enough for a broadcast semi join.
        """
        if self._commit is None:
            return self.read()
        near = (
            _key_range_filter(keys_df, keys_df.columns[0], self.day)
            if near is None
            else near
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if exact or _is_broadcastable(keys_df):
                return join_group_stats(df, keys_df, keys_df.columns, "left_semi")
            return df

        return read_version(
            self.spark, self.location, self._commit, near, filter_by_keys
        )

    def plus(self, increments: DataFrame) -> DataFrame:
        """Add the stored values to ``increments`` (one row per key); ``is_new`` flags new keys."""
        value_cols = [name for name in increments.columns if name not in self.keys]
        existing_df = self.matching(increments.select(self.keys), exact=False)
        existing_df = existing_df.select(
            *self.keys, struct(*value_cols).alias("stored")
        )
        return join_group_stats(increments, existing_df, self.keys, "left").selectExpr(
            *self.keys,
            *(f"{name} + nvl(stored.{name}, 0) AS {name}" for name in value_cols),
            "stored IS NULL AS is_new",
        )

    def insert_missing(self, rows: DataFrame, progress: Progress = None) -> None:
        """Insert ``rows`` (one per key), skipping keys that already exist."""
        if self._commit is not None:
            scan_filter = _key_range_filter(rows, self.keys[0], self.day)
            existing_keys = read_version(
                self.spark, self.location, self._commit, scan_filter
            ).select(self.keys)
            rows = join_group_stats(rows, existing_keys, self.keys, "left_anti")
        self.upsert(rows.withColumn("is_new", lit(True)), progress)

    def upsert(self, rows: DataFrame, progress: Progress = None) -> None:
        """Upsert ``rows`` (one per key) and record ``progress`` in the same commit.

        Two optional flag columns are supported. ``is_removed`` deletes the row's key. ``is_new`` is
        the caller's guarantee that the key does not exist, so readers need not look for an older row.
        """
        is_removed, is_new = (
            flag if flag in rows.columns else "false" for flag in _FLAGS
        )
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        progress = self.progress if progress is None else progress
        if self._commit is None:
            base_df = (
                rows.filter(f"NOT {is_removed}")
                .select(columns)
                .sortWithinPartitions(self.sorted_by)
            )
            self._advance([write_folder(base_df, self.location)], progress)
            return
        changes = rows.select(
            *columns,
            lit(next_version(self._commit)).cast("long").alias(VERSION),
            expr(
                f"IF({is_removed}, '{DELETE}', IF({is_new}, '{INSERT}', '{UPDATE}'))"
            ).alias(CHANGE),
        )
        self._advance([*self._commit.folders, *self._write_changes(changes)], progress)
        if len(self._commit.writes()) > 1 + self.max_change_sets:
            self._combine_small_writes()

    def compact(self) -> None:
        """Merge all change sets into the base data and rewrite it as plain, sorted Parquet."""
        sorted_df = self.read().orderBy(*dict.fromkeys([self.sorted_by, *self.keys]))
        self._advance([write_folder(sorted_df, self.location)], self.progress)

    def _combine_small_writes(self) -> None:
        """Compact all writes, starting at the first that is no larger than all later ones combined.

        Each row is rewritten about once per doubling of the table, rather than every few batches.
        """
        writes = self._commit.writes()
        sizes = [
            Folder(self.spark, f"{self.location}/{write}").size() for write in writes
        ]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = next(candidates, len(writes) - 2)
        if start == 0:
            self.compact()
            return
        retained_folders = [
            name
            for name in self._commit.folders
            if name.startswith(tuple(writes[:start]))
        ]
        change_sets = (
            self.spark.read.parquet(f"{self.location}/{write}")
            for write in writes[start:]
        )
        combined_df = reduce(DataFrame.unionByName, change_sets).repartitionByRange(
            *self.keys
        )
        self._advance(
            [*retained_folders, *self._write_changes(combined_df)], self.progress
        )

    def _write_changes(self, changes: DataFrame) -> list[str]:
        """Write a change set partitioned by change type and return its partition folders."""
        sorted_df = changes.sortWithinPartitions(CHANGE, self.sorted_by)
        folder = write_folder(sorted_df, self.location, partition_by=[CHANGE])
        entries = Folder(self.spark, f"{self.location}/{folder}").names()
        return [f"{folder}/{name}" for name in entries if name.startswith(CHANGE)]

    def _advance(self, folders: list[str], progress: Progress) -> None:
        version = next_version(self._commit)
        commit = Commit(version, folders, self.schema.jsonValue(), self.keys, progress)
        write_commit(self.spark, self.location, commit)
        self._commit = commit


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold. Reads no data."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes <= sql_conf.autoBroadcastJoinThreshold()


def _key_range_filter(batch: DataFrame, key: str, day: str) -> Column:
    """Build a predicate covering the batch's keys, with one range per run of consecutive days.

    The closest ranges are merged to stay within ``_MAX_SCAN_RANGES``.
    """
    # Collect the bounds as strings; Python datetimes would be converted to the driver's time zone.
    bound_aggs = (agg_fn(key).cast("string") for agg_fn in (F.min, F.max))
    day_bounds = (
        batch.groupBy(expr(f"nvl2(`{key}`, {day}, NULL)")).agg(*bound_aggs).collect()
    )
    days = sorted(row for row in day_bounds if row[0] is not None)
    gaps = [(days[i][0] - days[i - 1][0], i) for i in range(1, len(days))]
    split_points = sorted(
        i for gap, i in nlargest(_MAX_SCAN_RANGES - 1, gaps) if gap > 1
    )
    predicate = isnull(key) if len(days) < len(day_bounds) else lit(False)
    for start, end in pairwise([0, *split_points, len(days)] if days else []):
        bounds = days[start][1], days[end - 1][2]
        predicate |= col(key).between(
            *(lit(bound).cast(batch.schema[key].dataType) for bound in bounds)
        )
    return predicate
