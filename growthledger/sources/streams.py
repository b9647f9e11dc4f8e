"""Streaming file sources for the input tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from growthledger.session import task_count
from growthledger.sources.filesystem import Folder
from growthledger.sources.published import (
    Commit,
    latest_commit,
    new_folder_name,
    write_commit,
)
from growthledger.sources.schemas import schema_ddl
from growthledger.sources.tables import (
    check_tables,
    fingerprint,
    read_table,
    table_files,
    table_path,
)

# Cap the micro-batch size so that an interruption during a large backlog loses little work.
_MAX_FILES_PER_BATCH = 10_000
# Below this row count, a file does not justify the overhead of a separate task.
_MIN_ROWS_PER_TASK = 100_000


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(schema_ddl(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    parts_dir: str,
    min_batches: int,
) -> DataFrame:
    """Stream selected columns, spreading existing files over at least ``min_batches`` batches.

    A directory is read in place and may receive new files. A single file would yield only one
    micro-batch, so its selected columns are first split into part files under ``parts_dir``.
    """
    is_single_file = Folder(spark, str(data_dir)).holds_file(f"{table}.parquet")
    if is_single_file:
        data_dir = _split_into_files(
            spark, data_dir, table, columns, f"{parts_dir}/{table}", min_batches
        )
    num_files = table_files(spark, data_dir, [table]).count()
    if num_files and not is_single_file:
        check_tables(spark, data_dir, [table])
    stream = read_stream(
        spark, table_path(data_dir, table), table, batch_size(num_files, min_batches)
    )
    return stream.select(*columns)


def batch_size(num_files: int, min_batches: int) -> int:
    """Return files per batch for the fewest batches, but at least ``min_batches`` if possible."""
    files_per_batch = math.ceil(num_files / min_batches)
    if files_per_batch * (min_batches - 1) >= num_files:
        files_per_batch -= 1
    return min(max(files_per_batch, 1), _MAX_FILES_PER_BATCH)


def _split_into_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    location: str,
    min_batches: int,
) -> str:
    """Split a table into part files and return their data directory, which is reused on restart."""
    source_fingerprint = fingerprint(spark, data_dir, [table])
    commit = latest_commit(spark, location)
    if commit is None:
        check_tables(spark, data_dir, [table])
        df = read_table(spark, data_dir, table).select(*columns)
        commit = Commit(
            1, [new_folder_name()], df.schema.jsonValue(), progress=source_fingerprint
        )
        rows_per_batch = math.ceil(df.count() / min_batches)
        num_tasks = min(max(rows_per_batch // _MIN_ROWS_PER_TASK, 1), task_count(spark))
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        )
        writer.parquet(table_path(f"{location}/{commit.folders[0]}", table))
        write_commit(spark, location, commit)
    if commit.progress != source_fingerprint:
        raise ValueError(
            f"{table_path(data_dir, table)} was rewritten after the stream had begun to read it. "
            "Deliver new rows as further files in a folder of that name."
        )
    return f"{location}/{commit.folders[0]}"
