"""Context-tree weighting (CTW): compute byte n-gram probabilities from n-gram counts.

Each byte is predicted bit by bit, and each of its 255 possible bit prefixes has its own context
tree over the preceding bytes. A node predicts the next bit with the Krichevsky-Trofimov (KT)
estimator. Its weighted probability is the mean of its KT probability and the product of its
children's weighted probabilities. This mixes all depths, so the effective context length adapts
to the available counts.

An n-gram is encoded as an integer, with the predicted byte in the lowest eight bits and earlier
bytes above it. Subtrees rooted at two bytes of context are independent and are processed in
parallel. Only the top two levels, at most 257 x 255 nodes regardless of corpus size, are computed
on the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from growthledger.llm.blocks import to_list_array
from growthledger.llm.shuffles import store

SUBTREE_DEPTH = 2
_BIT_POSITIONS = np.arange(8)
_NODE_SCHEMA = "node long, zeros double, ones double, weighted double"


def byte_log_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Score distinct n-grams (``key``, ``trained``, ``seen``); return ``key``, ``seen``, ``value``.

    ``trained`` is the n-gram's count in the training texts and may be 0. ``value`` is the base-10
    log probability of the last byte, given the preceding ``depth`` bytes and all training texts.
    """

    def process_subtree(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        counts = group["trained"].to_numpy()
        probs, roots = _compute_subtree_weights(keys, counts, depth)
        bit_probs = to_list_array(probs, 8 * np.arange(len(keys) + 1))
        ngram_table = pa.table(
            {"key": keys, "seen": group["seen"], "chances": bit_probs}
        )
        return pa.concat_tables(
            [ngram_table, pa.table(roots)], promote_options="default"
        )

    subtree_key = (
        shiftright("key", 8).bitwiseAND(256**SUBTREE_DEPTH - 1).alias("subtree")
    )
    schema = f"key long, seen long, chances array<double>, {_NODE_SCHEMA}"
    weighted_df = store(
        grams.groupBy(subtree_key).applyInArrow(process_subtree, schema)
    )

    top_nodes = (
        weighted_df.filter(col("node").isNotNull())
        .groupBy(col("node").bitwiseAND(_context_mask(SUBTREE_DEPTH - 1)).alias("node"))
        .sum("zeros", "ones", "weighted")
        .toArrow()
    )
    broadcast_weights = grams.sparkSession.sparkContext.broadcast(
        _compute_top_weights(*(column.to_numpy() for column in top_nodes.columns))
    )

    def apply_top_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_terms, child_weights = broadcast_weights.value
        for batch in batches:
            nodes, bits = _decompose_ngrams(batch["key"].to_numpy())
            nodes &= _context_mask(SUBTREE_DEPTH - 1)
            subtree_probs = pc.list_flatten(batch["chances"]).to_numpy()
            log_probs = np.log10(
                local_terms[bits, nodes] + child_weights[nodes] * subtree_probs
            ).reshape(-1, 8)
            yield batch.drop_columns("chances").append_column(
                "value", pa.array(log_probs.sum(axis=1))
            )

    ngrams_df = weighted_df.filter(col("key").isNotNull()).select(
        "key", "seen", "chances"
    )
    return ngrams_df.mapInArrow(apply_top_weights, "key long, seen long, value double")


def _context_mask(depth: int) -> int:
    """Return the bitmask that maps a node ID to its ancestor with ``depth`` bytes of context."""
    return 256 ** (depth + 1) - 1


def _decompose_ngrams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's eight leaf IDs (context, marker bit 1, prefix) and target bits."""
    byte = keys[:, None] & 0xFF
    nodes = (keys[:, None] - byte) | ((byte | 0x100) >> (8 - _BIT_POSITIONS))
    return nodes.ravel(), ((byte >> (7 - _BIT_POSITIONS)) & 1).ravel()


def _compute_level_weights(
    counts: np.ndarray, child_log_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute one level's CTW weights from its bit counts and its children's log probabilities.

    Returns each node's log weighted probability, its contribution to the probability of each bit
    value, and the mixture weight of its child's prediction.
    """
    smoothed = np.vstack([counts + 0.5, counts.sum(axis=0) + 1])
    values, inverse = np.unique(smoothed, return_inverse=True)
    zeros_term, ones_term, total_term = np.fromiter(
        map(math.lgamma, values.tolist()), float
    )[inverse].reshape(3, -1)
    log_kt = zeros_term + ones_term - total_term - math.log(math.pi)
    log_sum = np.logaddexp(log_kt, child_log_probs)
    bit_probs = smoothed[:2] / smoothed[2]
    return (
        log_sum - math.log(2),
        np.exp(log_kt - log_sum) * bit_probs,
        np.exp(child_log_probs - log_sum),
    )


def _aggregate_by_ancestor(
    nodes: np.ndarray, depth: int, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group nodes by ancestor at ``depth``; return ancestors, inverse indices and column sums."""
    ancestors, inverse = np.unique(nodes & _context_mask(depth), return_inverse=True)
    return (
        ancestors,
        inverse,
        np.array([np.bincount(inverse, column) for column in columns], float),
    )


def _compute_subtree_weights(
    keys: np.ndarray, train_counts: np.ndarray, depth: int
) -> tuple[np.ndarray, dict]:
    """Return each bit's predicted probability at the subtree roots, and the roots' statistics."""
    nodes, bits = _decompose_ngrams(keys)
    train_counts = np.repeat(train_counts, 8)
    nodes, node_idx, counts = _aggregate_by_ancestor(
        nodes, depth, train_counts * (1 - bits), train_counts * bits
    )
    log_half_probs, local_terms, _ = _compute_level_weights(
        counts, np.full(len(nodes), -np.inf)
    )
    # Leaves have no children to mix with, so undo the factor of 1/2.
    log_weighted = log_half_probs + math.log(2)
    probs = local_terms[bits, node_idx]
    for level in range(depth - 1, SUBTREE_DEPTH - 1, -1):
        nodes, parent_idx, sums = _aggregate_by_ancestor(
            nodes, level, *counts, log_weighted
        )
        counts, node_idx = sums[:2], parent_idx[node_idx]
        log_weighted, local_terms, child_weights = _compute_level_weights(
            counts, sums[2]
        )
        probs = local_terms[bits, node_idx] + child_weights[node_idx] * probs
    return probs, {
        "node": nodes,
        "zeros": counts[0],
        "ones": counts[1],
        "weighted": log_weighted,
    }


def _compute_top_weights(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, child_log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse the top two levels into two lookup tables.

    A bit's final probability is ``local_terms[bit, node] + child_weights[node] * subtree_prob``.
    """
    local_terms = np.zeros((2, 256, 256))
    child_weights = np.ones((256, 256))
    last_byte, prefix = np.divmod(nodes, 256)
    (
        log_weighted,
        local_terms[:, last_byte, prefix],
        child_weights[last_byte, prefix],
    ) = _compute_level_weights(np.array([zeros, ones]), child_log_probs)
    roots, _, sums = _aggregate_by_ancestor(nodes, 0, zeros, ones, log_weighted)
    _, root_terms, root_child_weights = _compute_level_weights(sums[:2], sums[2])
    local_terms[:, :, roots] = (
        root_terms[:, None, :] + root_child_weights * local_terms[:, :, roots]
    )
    child_weights[:, roots] *= root_child_weights
    return local_terms.reshape(2, -1), child_weights.ravel()
