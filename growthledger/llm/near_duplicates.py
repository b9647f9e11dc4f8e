"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Exact duplicates are first collapsed into one node. Nodes that share a band form a bucket, but
buckets are never expanded into pairs. Instead, buckets with the same minimum node ID are merged
into a *pool*, and shingle sets are partitioned into *tiles* of bounded size. Each tile returns only
a spanning forest of its verified edges:

1. A pool that fits in one tile is fully compared there. A larger pool is split into tiles that
   compare each member with the minimum node, which connects a near-duplicate cluster in linear time.
2. If a bucket in a larger pool still spans several components, the nodes outside the largest
   component are compared with all other nodes, again tile by tile.

Any two nodes that share a bucket are therefore compared or already connected; no candidates are
dropped by a size cap.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from growthledger.llm import blocks
from growthledger.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from growthledger.llm.corpus import document_key_columns, read_corpus, text_or_empty
from growthledger.llm.shuffles import (
    join_lookup,
    join_skewed_with_counts,
    join_skewed,
    store,
    materialize_result,
)
from growthledger.llm.sketching import band_keys, required_band_count, sketch_sets

_BAND_ROWS = 5
_MISS_RATE = 1e-6
# Approximate number of shingles per block. Each set counts as at least _MIN_SHINGLES.
_BLOCK_SHINGLES = 400_000
_MIN_SHINGLES = 800
_MATRIX_CELLS = 4_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Returns one row per input row: ``doc_id``, ``text_md5``, ``n_shingles``, ``component_id`` (the
    cluster's smallest ID, or null if all are null) and ``kept`` (whether the row has that ID).
    Matching is case-insensitive for ASCII letters. A text shorter than ``width`` words is a single
    shingle; texts that are null or have no words never match. The false negative rate for a pair
    at the threshold is one in a million. ``block_shingles`` bounds per-task memory and does not
    affect which candidates are found.
    """
    clusters_df = _assign_clusters(docs, threshold, width, block_shingles)
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return clusters_df.select(
        "doc_id",
        "text_md5",
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, plus all rows without words.

    The row with the smallest ID (nulls last) is kept. Ties are broken by the smallest text digest,
    then arbitrarily.
    """
    decisions_df = materialize_result(_select_representatives, docs, threshold, width)
    keyed_df = docs.withColumns(
        {"_id": document_key_columns()["_id"], "_md5": _text_digest()}
    )
    has_duplicates = col("_rows") > 1
    flagged_df = join_lookup(
        keyed_df,
        decisions_df.filter(~col("_wins") | has_duplicates),
        ["_id", "_md5"],
        "left",
    )
    result_df = flagged_df.filter(col("_wins").isNull())
    duplicate_keys_df = decisions_df.filter(col("_wins") & has_duplicates)
    if not duplicate_keys_df.isEmpty():
        deduped_df = join_lookup(
            keyed_df, duplicate_keys_df, ["_id", "_md5"]
        ).dropDuplicates(["_id", "_md5"])
        result_df = result_df.unionByName(deduped_df, allowMissingColumns=True)
    return result_df.drop("_id", "_md5", "_rows", "_wins")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus at a Jaccard similarity of 0.85 and flag each cluster's representative."""
    return cluster_near_duplicates(read_corpus(spark, data_dir), 0.85).drop("text_md5")


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _select_representatives(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Select a representative for each multi-row cluster.

    Returns each (ID, digest) pair with its row count (``_rows``) and selection flag (``_wins``).
    """
    members_df = store(
        _assign_clusters(docs, threshold, width, _BLOCK_SHINGLES)
        .filter("grouped")
        .groupBy(
            "root",
            document_key_columns()["_id"].alias("_id"),
            col("text_md5").alias("_md5"),
        )
        .agg(count("*").alias("_rows"))
    )
    member_key = struct("_id", "_md5")
    representatives_df = members_df.groupBy("root").agg(
        F.min(member_key).alias("winner")
    )
    return join_skewed(members_df, representatives_df, ["root"]).select(
        "_id", "_md5", "_rows", (member_key == col("winner")).alias("_wins")
    )


def _assign_clusters(
    docs: DataFrame, threshold: float, width: int, block_shingles: int
) -> DataFrame:
    """Assign rows to clusters, identified by ``root``; ``grouped`` flags multi-row clusters."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        "doc_id",
        _text_digest().alias("text_md5"),
        text_or_empty().cast("binary").alias("text"),
    )
    sketches_df = store(
        _compute_sketches(
            texts, width, required_band_count(threshold, _BAND_ROWS, _MISS_RATE)
        )
    )
    nodes = store(
        sketches_df.filter(col("n_shingles") > 0)
        .groupBy("text_md5", col("n_shingles").alias("size"), "bands")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    roots_df = materialize_result(
        _find_duplicate_components, texts, nodes, exact_threshold, width, block_shingles
    )

    labelled_df = nodes.drop("bands").join(roots_df, "node", "left")
    labelled_df = store(labelled_df.withColumn("root", coalesce("root", "node")))
    clusters_df = store(
        labelled_df.groupBy("root")
        .agg(
            F.min("first_id").alias("least_id"),
            count("*").alias("nodes"),
            F.sum("copies").alias("rows"),
        )
        .filter(col("rows") > 1)
    )
    members_df = store(
        join_skewed_with_counts(labelled_df, clusters_df, ["root"], "nodes")
    )
    return join_skewed_with_counts(
        sketches_df.drop("bands"), members_df, ["text_md5"], "copies", "left"
    ).withColumns(
        {
            "component_id": coalesce("least_id", "doc_id"),
            "grouped": col("root").isNotNull(),
        }
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = blocks.hash_shingles(blocks.hash_words(texts), width)
    sets = [
        blocks.sorted_unique(segment) for segment in np.split(shingles, offsets[1:-1])
    ]
    return np.concatenate(sets), blocks.lengths_to_offsets(
        np.array([len(hashes) for hashes in sets])
    )


def _compute_sketches(texts: DataFrame, width: int, num_bands: int) -> DataFrame:
    def sketch_block(block: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(block, width)
        keys = band_keys(
            sketch_sets(shingles, offsets, num_bands * _BAND_ROWS), _BAND_ROWS
        )
        bands = blocks.to_list_array(keys.ravel(), num_bands * np.arange(len(offsets)))
        return blocks.to_struct_array(n_shingles=np.diff(offsets), bands=bands)

    schema = "n_shingles long, bands array<long>"
    sketches = blocks.map_blocks(
        texts.sparkSession, lambda x: map(sketch_block, x), col("text"), schema
    )
    return texts.withColumn("found", sketches).select("doc_id", "text_md5", "found.*")


def _find_duplicate_components(
    texts: DataFrame,
    nodes: DataFrame,
    threshold: Fraction,
    width: int,
    block_shingles: int,
) -> DataFrame:
    """Find the connected components of the graph of verified near-duplicate edges."""
    load = least(greatest("size", lit(_MIN_SHINGLES)) / block_shingles, lit(1))
    entries_df = nodes.select(
        "node", load.alias("load"), explode("bands").alias("bucket")
    )
    buckets_df = store(
        entries_df.groupBy("bucket")
        .agg(F.min("node").alias("pool"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    candidates_df = store(
        join_skewed_with_counts(entries_df, buckets_df, ["bucket"], "entries")
    )
    members_df = store(candidates_df.select("pool", "node", "load").distinct())
    shingles_df = store(
        _compute_candidate_shingles(
            texts, nodes.join(members_df, "node", "semi"), width
        )
    )

    pools_df = store(
        members_df.groupBy("pool").agg(
            ceil(F.sum("load")).alias("blocks"), count("*").alias("n")
        )
    )
    is_hub = col("node") == col("pool")
    hub_tiles_df = join_skewed_with_counts(members_df, pools_df, ["pool"], "n").select(
        "pool",
        "node",
        (is_hub | (col("blocks") == 1)).alias("row"),
        lit(True).alias("column"),
        explode(
            when(is_hub, _all_block_ids("blocks")).otherwise(array(_block_id("blocks")))
        ).alias("tile"),
    )
    roots_df = connected_components(
        _verify_candidates(hub_tiles_df, shingles_df, threshold)
    )

    large_pools_df = pools_df.filter(col("blocks") > 1).select("pool")
    if large_pools_df.isEmpty():
        return roots_df
    remaining_tiles_df = _remaining_tiles(
        join_lookup(candidates_df, large_pools_df, ["pool"]), roots_df
    )
    return connected_components(
        _verify_candidates(remaining_tiles_df, shingles_df, threshold).unionByName(
            roots_df
        )
    )


def _remaining_tiles(candidates_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes in the same bucket but different components.

    These buckets are pooled by their minimum component ID. Within a pool, each block of nodes
    outside the largest (main) component is paired with every block, inside or outside it.
    """
    labelled_df = candidates_df.join(roots_df, "node", "left").drop("pool")
    labelled_df = store(labelled_df.withColumn("root", coalesce("root", "node")))
    unresolved_buckets_df = store(
        labelled_df.groupBy("bucket")
        .agg(
            F.min("root").alias("pool"),
            F.max("root").alias("last"),
            count("*").alias("n"),
        )
        .filter(col("pool") < col("last"))
    )
    members_df = join_skewed_with_counts(
        labelled_df, unresolved_buckets_df, ["bucket"], "n"
    )
    members_df = store(members_df.select("pool", "node", "root", "load").distinct())
    components_df = members_df.groupBy("pool", "root").agg(
        F.sum("load").alias("load"), count("*").alias("n")
    )
    pools_df = store(
        components_df.groupBy("pool").agg(
            max_by("root", "load").alias("main"),
            ceil(F.max("load")).alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
            F.sum("n").alias("n"),
        )
    )

    # The main component's blocks are numbered last, so a tile's row side is its lower block ID.
    is_outside_main = col("root") != col("main")
    block_id = when(is_outside_main, _block_id("stray_blocks")).otherwise(
        col("stray_blocks") + _block_id("main_blocks")
    )
    num_paired_blocks = col("stray_blocks") + when(
        is_outside_main, col("main_blocks")
    ).otherwise(0)
    return (
        join_skewed_with_counts(members_df, pools_df, ["pool"], "n")
        .withColumns({"own": block_id, "met": num_paired_blocks})
        .withColumn("other", explode(_all_block_ids("met")))
        .select(
            "pool",
            "node",
            (col("own") <= col("other")).alias("row"),
            (col("own") >= col("other")).alias("column"),
            (shiftleft(least("own", "other"), 32) + greatest("own", "other")).alias(
                "tile"
            ),
        )
    )


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _compute_candidate_shingles(
    texts: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    """Compute each candidate node's packed shingle set in a second pass over the texts."""

    def pack_shingles(block: pa.Array) -> pa.Array:
        return blocks.to_binary_array(*_shingle_sets(block, width))

    matched_df = join_lookup(
        texts.drop("doc_id"),
        store(candidates_df.select("text_md5", "node")),
        ["text_md5"],
    )
    shingles = blocks.map_blocks(
        texts.sparkSession, lambda x: map(pack_shingles, x), col("text"), "binary"
    )
    return matched_df.dropDuplicates(["node"]).select(
        "node", shingles.alias("shingles")
    )


def _verify_candidates(
    tiles_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each tile's ``row`` and ``column`` nodes and return a spanning forest of matches."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        rows, columns = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("row", "column")
        )
        data, offsets = blocks.buffers(tile["shingles"].combine_chunks())
        sizes = np.diff(offsets) // 8
        intersection = sum(
            _partial_intersection_sizes(
                np.frombuffer(data, np.int64), offsets // 8, rows, columns
            )
        )
        union = sizes[rows, None] + sizes[columns] - intersection
        row_idx, column_idx = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        return to_star_edges(nodes[rows[row_idx]], nodes[columns[column_idx]])

    return (
        tiles_df.join(shingles_df, "node")
        .groupBy("pool", "tile")
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )


def _partial_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield matrices that sum to the intersection sizes between the ``rows`` and ``columns`` sets.

    Each is a product of incidence matrix slices, restricted to elements that occur at least twice.
    """
    element_ids = pa.array(elements).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    set_ids = blocks.offsets_to_segment_ids(offsets)[is_shared[element_ids]]
    element_ids = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    chunk_size = max(_MATRIX_CELLS // len(offsets), 1)
    for start in range(0, num_shared := np.count_nonzero(is_shared), chunk_size):
        incidence = np.zeros(
            (len(offsets) - 1, min(chunk_size, num_shared - start)), np.float32
        )
        in_chunk = (element_ids >= start) & (element_ids < start + chunk_size)
        incidence[set_ids[in_chunk], element_ids[in_chunk] - start] = 1
        yield (incidence[rows] @ incidence[columns].T).astype(np.int64)
