"""Approximate nearest neighbours by inner product, over a sharded robust-pruned graph index.

Each shard holds vectors of similar norm, since inner-product search performs poorly on a graph
with widely varying norms. Within a norm band, vectors are hash-partitioned by id, so duplicates
are distributed evenly. Each shard builds its own graph, query blocks are replicated to every
shard, and a window function merges the per-shard results.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    hypot,
    lit,
    log2,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from growthledger.llm import blocks
from growthledger.llm.corpus import read_corpus
from growthledger.llm.shuffles import store, materialize_result
from growthledger.llm.vector_graph import (
    Graph,
    beam_search,
    build_graph,
    augment_to_unit_norm,
)

_INDEX_SCHEMA = (
    "dimension int, shard long, ids array<long>, id_bounds array<long>, vectors array<double>, "
    "edges array<int>, entries array<int>"
)
_QUERIES_PER_BLOCK = 2_048
_BANDS_PER_DOUBLING = 2
_MAX_TASKS = 200_000


def build_index(
    vectors: DataFrame,
    shard_size: int = 8_192,
    degree: int = 32,
    beam: int = 64,
    relaxation: float = 1.2,
) -> DataFrame:
    """Build and materialize an index of ``vec_id`` and ``embedding``, with one row per shard.

    Rows with a null id, or a null, zero or non-finite vector, are dropped. Duplicate ids keep the
    lexicographically smallest vector. Each vector dimension is sharded separately. Within a shard,
    identical vectors are deduplicated into one node that lists all their ids.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        ids, points = _to_ids_and_matrix(table)
        unique_points, node_ids, counts = np.unique(
            points, axis=0, return_inverse=True, return_counts=True
        )
        graph = build_graph(
            augment_to_unit_norm(unique_points), degree, beam, relaxation
        )
        arrays = {
            "ids": ids[np.lexsort((ids, node_ids.ravel()))],
            "id_bounds": blocks.lengths_to_offsets(counts),
            "vectors": unique_points,
            **graph._asdict(),
        }
        key_columns = {"dimension": table["dimension"][:1], "shard": table["group"][:1]}
        return pa.table(
            key_columns | {name: [values.ravel()] for name, values in arrays.items()}
        )

    return materialize_result(
        lambda: _group_vectors(vectors, shard_size, _BANDS_PER_DOUBLING).applyInArrow(
            build_shard, _INDEX_SCHEMA
        )
    )


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = 96) -> DataFrame:
    """Return the approximate top ``k`` matches by inner product, excluding each query's own id.

    Returns ``query_id``, ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and ``score``,
    computed in double precision on the original vectors. Queries are filtered and deduplicated like
    indexed rows, and only match vectors of the same dimension. A wider ``beam`` improves recall.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def pack_queries(table: pa.Table) -> pa.Table:
        ids, points = _to_ids_and_matrix(table)
        key_columns = {"dimension": table["dimension"][:1], "block": table["group"][:1]}
        return pa.table(key_columns | {"query_ids": [ids], "queries": [points.ravel()]})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = {
                    name: batch[name][row].values.to_numpy()
                    for name in batch.column_names
                }
                yield _search_shard(**arrays, k=k, beam=max(beam, 2 * k))

    schema = "dimension int, block long, query_ids array<long>, queries array<double>"
    query_blocks = store(
        _group_vectors(queries, _QUERIES_PER_BLOCK).applyInArrow(pack_queries, schema)
    )
    shard_counts = _group_counts(index, "shard")
    block_counts = _group_counts(query_blocks, "block")
    num_pairs = sum(
        count * block_counts.get(dimension, 0)
        for dimension, count in shard_counts.items()
    )
    num_partitions = min(max(num_pairs, 1), _MAX_TASKS)
    join_keys = ["dimension", "shard", "block"]

    def replicate_rows(df: DataFrame, id_col: str, counts: dict[int, int]) -> DataFrame:
        replica_ids = sequence(lit(0).cast("long"), _lookup_by_dimension(counts) - 1)
        return df.withColumn(id_col, explode(replica_ids)).repartition(
            num_partitions, *join_keys
        )

    blocks.limit_arrow_batch_size(index.sparkSession)
    shard_block_pairs = replicate_rows(index, "block", block_counts).join(
        replicate_rows(query_blocks, "shard", shard_counts).hint("merge"), join_keys
    )
    hits = shard_block_pairs.drop(*join_keys).mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Search all embeddings, using those whose id is divisible by ``query_stride`` as queries."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % query_stride == 0), k
    )


def _group_vectors(
    vectors: DataFrame, group_size: int, bands_per_doubling: int = 0
) -> GroupedData:
    """Hash-partition valid rows into groups of about ``group_size`` per dimension and norm band."""
    values = col("embedding").cast("array<double>")
    norm = aggregate(values, lit(0.0), hypot)
    band = F.round(bands_per_doubling * log2(norm)).cast("int")
    valid_vectors = store(
        vectors.filter(col("vec_id").isNotNull() & (norm > 0) & (norm < math.inf))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumns({"dimension": size("embedding"), "band": band})
    )
    strata, groups_per_dimension = [], Counter()
    for dimension, band, num_rows in sorted(
        valid_vectors.groupBy("dimension", "band").count().collect()
    ):
        num_groups = math.ceil(num_rows / group_size)
        strata.append((dimension, band, groups_per_dimension[dimension], num_groups))
        groups_per_dimension[dimension] += num_groups
    column_names = ["dimension", "band", "first", "groups"]
    layout = vectors.sparkSession.createDataFrame(
        pa.table([*np.reshape(strata, (-1, 4)).T], column_names)
    )
    group_id = (col("first") + pmod(xxhash64("vec_id"), col("groups"))).cast("long")
    num_partitions = min(max(groups_per_dimension.values(), default=1), _MAX_TASKS)
    return (
        valid_vectors.join(broadcast(layout), ["dimension", "band"])
        .withColumns(
            {"group": group_id, "task": (group_id % num_partitions).cast("int")}
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "dimension", "group")
    )


def _group_counts(df: DataFrame, id_col: str) -> dict[int, int]:
    return dict(df.groupBy("dimension").agg(F.max(id_col) + 1).collect())


def _lookup_by_dimension(mapping: dict[int, int]) -> Column:
    dimensions = lit(list(mapping))
    values = lit(list(mapping.values()))
    lookup = map_from_arrays(dimensions.cast("array<int>"), values.cast("array<long>"))
    return lookup[col("dimension")]


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(float)
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)


def _search_shard(
    ids: np.ndarray,
    id_bounds: np.ndarray,
    vectors: np.ndarray,
    edges: np.ndarray,
    entries: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam: int,
) -> pa.RecordBatch:
    """Search one shard for a block of queries, fetching an extra hit to allow for self-matches."""
    vectors, queries = vectors.reshape(len(id_bounds) - 1, -1), queries.reshape(
        len(query_ids), -1
    )
    unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
    augmented_queries = np.pad(unit_queries, [(0, 0), (0, 1)]).astype(np.float32)
    graph = Graph(edges.reshape(len(vectors), -1), entries)
    nodes = beam_search(augment_to_unit_norm(vectors), graph, augmented_queries, beam)

    scores = np.array(
        [(vectors[row] * query).sum(axis=1) for row, query in zip(nodes, queries)]
    )
    top_indices = np.lexsort((ids[id_bounds[:-1]][nodes], -scores, nodes < 0))[
        :, : k + 1
    ]
    nodes, scores = np.take_along_axis(nodes, top_indices, 1), np.take_along_axis(
        scores, top_indices, 1
    )
    ids_per_node = np.where(nodes < 0, 0, np.minimum(np.diff(id_bounds)[nodes], k + 1))
    hit_query_ids = np.repeat(query_ids, ids_per_node.sum(axis=1))
    hit_vec_ids = ids[
        blocks.concat_ranges(id_bounds[nodes.ravel()], ids_per_node.ravel())
    ]
    hits = {
        "query_id": hit_query_ids,
        "vec_id": hit_vec_ids,
        "score": np.repeat(scores.ravel(), ids_per_node.ravel()),
    }
    return pa.record_batch(hits).filter(hit_query_ids != hit_vec_ids)
