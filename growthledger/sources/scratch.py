"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from growthledger.session import is_local
from growthledger.sources.filesystem import Folder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application or scope.

    Without that setting it lies in the warehouse, provided that all executors can reach it.
    """
    root = Folder(spark, _shared_root(spark))
    return root.create_temporary_subfolder("growthledger", _cleanup.get())


@contextmanager
def scratch_scope() -> Iterator[Context]:
    """Yield a scope, and on exit delete the scratch directories created through ``scope.run``."""
    with ExitStack() as cleanup:
        scope = copy_context()
        scope.run(_cleanup.set, cleanup)
        yield scope


def output_or_scratch(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a temporary directory for a trial run."""
    return str(output_dir) if output_dir else scratch_folder(spark)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Downstream steps can prune columns,
    and Spark gets accurate size statistics, so it only broadcasts the result if it is small.
    """
    location = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block, and unpersist it on exit.

    The lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/_scratch"
