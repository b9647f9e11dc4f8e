"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from growthledger.llm.shuffles import join_skewed_with_counts, store

EDGE_SCHEMA = "node long, root long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has the same two columns. Each iteration contracts every partition's edges into
    stars, then repoints each edge to its parent's smallest parent (pointer jumping). Edges are
    partitioned by their larger endpoint, so high-degree roots do not cause partition skew.
    """
    forest_df = _contract_edges(edges_df.select("node", "root"))
    while True:
        endpoints_df = forest_df.select(
            "node", col("root").alias("parent")
        ).unionByName(
            forest_df.select(col("root").alias("node")), allowMissingColumns=True
        )
        node_stats_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("lowest"),
            count("*").alias("links"),
            count_if(col("parent").isNull()).alias("children"),
        )
        # Convergence check: in a star forest, a node with a parent has no other edges.
        unconverged_df = store(
            node_stats_df.filter(col("lowest").isNotNull() & (col("links") > 1))
        )
        if unconverged_df.isEmpty():
            return forest_df
        parents_df = unconverged_df.withColumnRenamed("node", "root")
        reparented_df = join_skewed_with_counts(
            forest_df, parents_df, ["root"], "children", "left"
        ).select("node", coalesce("lowest", "root").alias("root"))
        forest_df = _contract_edges(reparented_df)


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = nodes[parents] != nodes
    return pa.table({"node": nodes[is_child], "root": nodes[parents[is_child]]})


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return store(
        edges_df.repartition("node").mapInArrow(_contract_partition, EDGE_SCHEMA)
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield from to_star_edges(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()
