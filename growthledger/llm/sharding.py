"""Contiguous shards of near-equal byte size, from global prefix sums. DataFrame functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from growthledger.llm.corpus import read_corpus, text_or_empty
from growthledger.llm.prefix_sums import with_prefix_sums
from growthledger.llm.shuffles import store


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 within a shard) to rows that have a ``size``.

    Rows are sorted by ``order_by``, nulls last, and their cumulative size is split into
    ``num_shards`` equal ranges. Each row is assigned by its midpoint, so a shard deviates from the
    target size by less than the largest row, and a row larger than the target may leave a shard
    empty. Tied and duplicate rows get consecutive slots. A null size or one below 1 counts as 1.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest(col("size").cast("long"), lit(1))
    with_offsets = with_prefix_sums(
        df, {"_start": size, "_place": lit(1)}, [*order_by, "size"]
    )
    total_size = with_offsets.select(F.sum(size)).first()[0] or 1
    doubled_midpoint = (2 * col("_start") + size).cast("decimal(20,0)")
    shard = call_function(
        "div", doubled_midpoint * num_shards, lit(2 * total_size)
    ).cast("int")
    sharded = with_offsets.withColumn("shard", shard).drop("_first")
    shard_starts = sharded.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .withColumn("slot", col("_place") - col("_first"))
        .drop("_start", "_place", "_first")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents as Parquet to a new directory, partitioned by ``shard``.

    A large shard is written by several tasks; each file holds a sorted, contiguous range of slots.
    """
    sized_docs = docs.withColumns({"size": record_size(), "_mark": xxhash64("text")})
    sharded_docs = assign_shards(sized_docs, num_shards, ["doc_id", "_mark"]).drop(
        "_mark"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard, slot and checksum, with shards balanced by byte size."""
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(store(records), num_shards, ["doc_id", "text_crc32"]).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
