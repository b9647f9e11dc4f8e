"""Corpus reader and column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    xxhash64,
)

from growthledger.sources.filesystem import Folder
from growthledger.sources.tables import table_path

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from a data directory.

    A single small file would be read by one task, so it is repartitioned across all cores.
    """
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    is_single_file = Folder(spark, str(data_dir)).holds_file(f"{table}.parquet")
    if is_single_file and Folder(spark, path).size() < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text, as defined by :func:`words`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``.

    Null IDs belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key_columns() -> dict[str, Column]:
    """Return non-null key columns that identify documents even with null or duplicate IDs.

    The keys sort by ID, nulls last. Rows with the same ID and text count as one document.
    """
    return {
        "_id": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "_mark": xxhash64(col("doc_id").cast("long"), text_or_empty()),
    }


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element in a lambda."""
    return transform(array(value), func)[0]
