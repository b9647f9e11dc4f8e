"""Versioned output tables with atomic commits.

Each write goes to a new Parquet folder under the table's location and becomes visible once a
numbered commit file referencing it appears in ``_commits``. A failed job leaves the previous version
intact, and in-flight readers keep their snapshot. A table supports one writer at a time. This module
never deletes data; :func:`superseded_folders` lists the folders eligible for cleanup.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc
from pyspark.sql.types import StructType

from growthledger.session import run_concurrently
from growthledger.sources.filesystem import Folder

# Change rows store their commit version and are partitioned by change type.
VERSION = "_version"
CHANGE = "change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_DATA_PREFIX = "data-"

Progress = int | str | dict | None

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    The first entry in ``folders`` holds the base data. The rest hold later change sets, whose
    updates and deletes supersede earlier rows with the same ``keys``. ``progress`` is a
    writer-defined marker of how much input has been applied, committed atomically with the data.
    """

    version: int
    folders: list[str]
    schema: dict
    keys: Sequence[str] = ()
    progress: Progress = None

    def writes(self) -> list[str]:
        """Return this version's top-level data folders, one per write, oldest first."""
        return list(dict.fromkeys(folder.partition("/")[0] for folder in self.folders))


def publish(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    database: str | None = None,
) -> DataFrame:
    """Atomically overwrite the table at ``location`` with ``df`` and return the stored table.

    If ``database`` is given, a view in it, named after the table's folder, is pointed at the new
    version so that dashboards can query the table by a stable name.
    """
    spark = df.sparkSession
    previous_commit = latest_commit(spark, location)
    folder = write_folder(df, location, partition_by)
    commit = Commit(next_version(previous_commit), [folder], df.schema.jsonValue())
    write_commit(spark, location, commit)
    if database:
        expose_as_view(spark, location, f"{database}.`{location.rpartition('/')[2]}`")
    return read_version(spark, location, commit)


def publish_by_month(
    df: DataFrame,
    location: str,
    date_col: str,
    month_col: str,
    database: str | None = None,
) -> DataFrame:
    """:func:`publish` a table partitioned by month, so that date range queries can skip data.

    The stored table is partitioned by a derived ``month_col`` and sorted by ``date_col``. Each month
    is written as one file unless adaptive query execution splits it because of its size.
    """
    monthly_df = df.withColumn(month_col, trunc(date_col, "month")).hint(
        "rebalance", month_col
    )
    return publish(
        monthly_df.sortWithinPartitions(month_col, date_col),
        location,
        [month_col],
        database,
    ).drop(month_col)


def publish_all(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, Callable[[], DataFrame]],
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Build and :func:`publish` several tables concurrently, each to ``output_dir/<name>``."""

    def build_and_publish(name: str) -> DataFrame:
        return publish(tables[name](), f"{output_dir}/{name}", database=database)

    return dict(zip(tables, run_concurrently(spark, build_and_publish, tables)))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of any table written by this library."""
    return read_version(spark, location, _require_latest_commit(spark, location))


def expose_as_view(spark: SparkSession, location: str, view: str) -> None:
    """Create or replace a catalog view over the table's current version, for SQL dashboards."""
    commit = _require_latest_commit(spark, location)
    if len(commit.folders) > 1:
        raise ValueError(
            f"{location} has changes beside its base rows; compact it first"
        )
    columns = ", ".join(
        f"`{name}`" for name in StructType.fromJson(commit.schema).names
    )
    source = f"parquet.`{location}/{commit.folders[0]}`"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source}")


def read_progress(spark: SparkSession, location: str) -> Progress:
    """Return the progress marker from the table's latest commit, if any."""
    commit = latest_commit(spark, location)
    return commit.progress if commit else None


def record_progress(spark: SparkSession, location: str, progress: Progress) -> None:
    """Commit a new progress marker without changing the table's data."""
    commit = _require_latest_commit(spark, location)
    write_commit(
        spark, location, replace(commit, version=commit.version + 1, progress=progress)
    )


def superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List data folders not referenced by the current version: old versions and failed writes.

    They are safe to delete when no job is writing the table or still reading an old version.
    """
    active_folders = _require_latest_commit(spark, location).writes()
    return [
        f"{location}/{name}"
        for name in Folder(spark, location).names()
        if name.startswith(_DATA_PREFIX) and name not in active_folders
    ]


def new_folder_name() -> str:
    """Generate a unique data folder name that will not collide with earlier or failed writes."""
    return f"{_DATA_PREFIX}{uuid4().hex}"


def write_folder(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new, uncommitted data folder and return the folder name."""
    folder = new_folder_name()
    df.write.partitionBy(*partition_by).parquet(f"{location}/{folder}")
    return folder


def read_version(
    spark: SparkSession,
    location: str,
    commit: Commit,
    scan_filter: Column | str = "true",
    filter_by_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the table snapshot at ``commit``.

    ``scan_filter`` applies to every scan. ``filter_by_keys`` can restrict the keys before changes
    are merged.
    """
    schema = StructType.fromJson(commit.schema)
    versioned_schema = StructType([*schema]).add(VERSION, "long")

    def scan(*suffixes: str) -> DataFrame:
        paths = [
            f"{location}/{folder}"
            for folder in commit.folders
            if folder.endswith(suffixes)
        ]
        return spark.read.schema(versioned_schema).parquet(*paths).filter(scan_filter)

    df = filter_by_keys(scan(commit.folders[0], INSERT, UPDATE))
    if any(folder.endswith((UPDATE, DELETE)) for folder in commit.folders):
        # As long as the update and delete files are small, Spark broadcasts them, avoiding a shuffle.
        changes = scan(UPDATE, DELETE).alias("later")
        keys_match = " AND ".join(
            f"stored.`{key}` <=> later.`{key}`" for key in commit.keys
        )
        is_superseded = expr(
            f"{keys_match} AND nvl(stored.{VERSION}, 0) < later.{VERSION}"
        )
        df = df.alias("stored").join(changes, is_superseded, "left_anti")
    # Selecting by name also restores the column order, since Spark puts partition columns last.
    return df.select(schema.names)


def next_version(commit: Commit | None) -> int:
    """Return the version number after ``commit``, or 1 if there is no commit."""
    return commit.version + 1 if commit else 1


def write_commit(spark: SparkSession, location: str, commit: Commit) -> None:
    """Commit a new version. Fails if another writer has already committed that version number."""
    _commits_folder(spark, location).create_text(
        _commit_name(commit.version), json.dumps(asdict(commit))
    )
    progress_suffix = "" if commit.progress is None else f", through {commit.progress}"
    _log.info("Published version %d of %s%s", commit.version, location, progress_suffix)


def latest_commit(spark: SparkSession, location: str) -> Commit | None:
    """Return the latest commit, or None if nothing has been published at ``location``."""
    commits = _commits_folder(spark, location)
    # Versions are consecutive, so binary search avoids listing thousands of streaming commits.
    low, high = 0, 1
    while commits.holds_file(_commit_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if commits.holds_file(_commit_name(mid)):
            low = mid
        else:
            high = mid
    return Commit(**json.loads(commits.read_text(_commit_name(low)))) if low else None


def _require_latest_commit(spark: SparkSession, location: str) -> Commit:
    commit = latest_commit(spark, location)
    if commit is None:
        raise FileNotFoundError(f"No table has been published at {location}")
    return commit


def _commits_folder(spark: SparkSession, location: str) -> Folder:
    return Folder(spark, f"{location}/_commits")


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
