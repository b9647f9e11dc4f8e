import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from growthledger.llm.prefix_sums import with_prefix_sums
from growthledger.llm.sharding import assign_shards, shard_manifest, write_shards
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


def expected_manifest(rows, num_shards):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    records = [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_docs
    ]
    total_size = sum(size for _, size, _ in records)
    offset = 0
    slots = Counter()
    for doc_id, size, crc in sorted(records, key=lambda x: (x[0] is None, x[0], x[2])):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield doc_id, size, crc, "bytes", shard, slots[shard], None
        offset += size
        slots[shard] += 1


def test_prefix_sums_span_range_partitions_of_skewed_group(spark, many_tasks):
    rows = [
        (None if n % 7 == 0 else "hot" if n % 2 else f"g{n % 5}", n, n % 11)
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "g string, at long, x long")
    expected = [
        (*row, sum(x for g, _, x in rows[: row[1]] if g == row[0])) for row in rows
    ]
    assert_rows(with_prefix_sums(df, {"before": col("x")}, ["at"], ["g"]), expected)


@pytest.mark.parametrize(
    "rows", [[(n, random_text(n, n % 40)) for n in range(400)], edge_case_rows(), []]
)
def test_manifest_matches_running_sum_reference(spark, corpus_dir, many_tasks, rows):
    manifest_df = shard_manifest(spark, corpus_dir(documents(spark, rows)))
    assert_rows(manifest_df, expected_manifest(rows, 16))
    assert "Python" not in get_physical_plan(manifest_df)


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, many_tasks):
    df = spark.range(0, 400, 1, 8).select(lit(1).alias("doc_id"), lit(5).alias("size"))
    expected = [(shard, slot) for shard in range(4) for slot in range(100)]
    assert_rows(assign_shards(df, 4).select("shard", "slot"), expected)


def test_write_shards_preserves_rows_and_extra_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "text", "note"]
    assert_rows(written_df.select(columns), collect_rows(docs_df.select(columns)))
