"""Readers and schema validation for the input tables.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
Alternatively, pass ``catalog:<database>`` for catalog tables or ``catalog:`` for temporary views.
Jobs that ingest files incrementally require a filesystem directory.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from growthledger.session import run_concurrently
from growthledger.sources.filesystem import Folder
from growthledger.sources.schemas import TABLES, schema_ddl

_CATALOG = "catalog:"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data directory."""
    if str(data_dir).startswith(_CATALOG):
        raise ValueError(
            f"This job follows files, so it needs a folder and not {data_dir}"
        )
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    if str(data_dir).startswith(_CATALOG):
        name = f"{data_dir.removeprefix(_CATALOG)}.{table}".lstrip(".")
        return as_declared(spark.table(name), table)
    return spark.read.schema(schema_ddl(table)).parquet(table_path(data_dir, table))


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in a data directory as a temporary view and return the view names."""
    file_names = set(Folder(spark, str(data_dir)).names())
    tables = [table for table in TABLES if f"{table}.parquet" in file_names]
    for table in tables:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return tables


def as_declared(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a DataFrame's columns to match the table's declared schema."""
    return df.select(
        [col(name).cast(data_type) for name, data_type in TABLES[table].items()]
    )


def check_tables(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Validate table schemas, raising a single :class:`SchemaError` that lists all mismatches.

    Spark reads a declared column that is missing from the files as null, so unattended jobs call
    this first to avoid publishing zeros. It reads one Parquet footer per table and allows extra
    columns. Catalog tables are skipped because reading them already fails on a missing column.
    """

    def find_schema_errors(table: str) -> list[str]:
        try:
            actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]
        return [
            f"{table}.{column} should be {expected} but is {actual_types.get(column, 'missing')}"
            for column, expected in TABLES[table].items()
            if actual_types.get(column) != expected
        ]

    if str(data_dir).startswith(_CATALOG):
        return
    if errors := list(
        chain.from_iterable(run_concurrently(spark, find_schema_errors, tables))
    ):
        raise SchemaError("; ".join(errors))


def table_files(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> DataFrame:
    """List each table file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(data_dir, table) for table in tables])
    return files.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Return a fingerprint that changes whenever a table file is added, removed or rewritten."""
    files = table_files(spark, data_dir, tables)
    count, digest = files.select(
        F.count("*"), bit_xor(xxhash64(*files.columns))
    ).first()
    return f"{count} files, digest {digest}"
