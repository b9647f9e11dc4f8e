"""Per-shard robust-pruned graph (Vamana; Subramanya et al., 2019) and beam search.

Vectors are augmented with a coordinate that equalizes their norms, which reduces maximum inner
product search to nearest neighbour search. Searches run in batches to vectorize all arithmetic.
"""

from typing import NamedTuple

import numpy as np

_SEARCH_BATCH_SIZE = 256
_ENTRY_POINTS = 32
_EXPANSIONS_PER_STEP = 4


class Graph(NamedTuple):
    """Adjacency lists, padded with self-loops, and the search entry points."""

    edges: np.ndarray
    entries: np.ndarray


def augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate and scale to unit norm, preserving inner-product ranking for any query."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1)
    augmented = np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)


def build_graph(points: np.ndarray, degree: int, beam: int, relaxation: float) -> Graph:
    """Build a Vamana graph over unit vectors, starting from random edges.

    For each batch of points, a greedy search finds candidate neighbours, pruning selects among
    them, and the selected neighbours get back edges. Unreachable nodes become entry points.
    """
    num_points = len(points)
    rng = np.random.default_rng(0)
    edges = rng.integers(num_points, size=(num_points, degree), dtype=np.int32)
    order = rng.permutation(num_points).astype(np.int32)
    medoid = np.argmax(points @ points.mean(axis=0))
    by_norm_desc = np.argsort(points[:, -1])
    entries = np.unique([medoid, *order[:_ENTRY_POINTS], *by_norm_desc[:_ENTRY_POINTS]])
    batch_size = max(num_points // 8, 1)
    for start in range(0, num_points, batch_size):
        batch = order[start : start + batch_size]
        candidates = beam_search(points, Graph(edges, entries), points[batch], beam)
        edges[batch] = robust_prune(
            points, batch, np.hstack([candidates, edges[batch]]), degree, relaxation
        )
        _add_back_edges(points, edges, batch, relaxation)
    return Graph(
        edges,
        np.union1d(entries, _find_unreachable_nodes(edges, entries)).astype(np.int32),
    )


def beam_search(
    points: np.ndarray, graph: Graph, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top ``beam`` nodes found for each query, best first and padded with -1."""
    batches = np.array_split(queries, -(-len(queries) // _SEARCH_BATCH_SIZE))
    return np.vstack([_search_batch(points, graph, batch, beam) for batch in batches])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of candidates.

    Repeatedly selects the nearest candidate and prunes those closer to it than to the node by a
    factor of ``relaxation``. An initial pass without relaxation takes priority, so that a dense
    cluster cannot displace the long-range edges leading out of it.
    """
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
        batch_slice = slice(start, start + _SEARCH_BATCH_SIZE)
        _prune_batch(
            points,
            nodes[batch_slice],
            np.sort(candidates[batch_slice]),
            relaxation,
            neighbours[batch_slice],
        )
    return neighbours


def _search_batch(
    points: np.ndarray, graph: Graph, queries: np.ndarray, beam: int
) -> np.ndarray:
    results = np.full((len(queries), beam), -1, np.int32)
    nodes, beam_scores = results.copy(), np.full(results.shape, -np.inf, np.float32)
    unexpanded = np.zeros(results.shape, bool)
    visited = np.zeros(len(queries) * len(points), np.int32)
    active_ids = np.arange(len(queries))
    candidates = np.tile(graph.entries, (len(queries), 1))
    while len(active_ids):
        # Deduplicate within a step: only the occurrence whose write to `visited` wins is scored.
        flat_indices = (candidates + active_ids[:, None] * len(points)).ravel()
        unvisited = np.flatnonzero(visited.take(flat_indices) == 0)
        visited[flat_indices[unvisited]] = unvisited + 1
        unvisited = unvisited[visited.take(flat_indices[unvisited]) == unvisited + 1]
        scores = np.full(candidates.shape, -np.inf, np.float32)
        query_vectors = queries.take(
            active_ids[unvisited // candidates.shape[1]], axis=0
        )
        scores.flat[unvisited] = np.einsum(
            "ij,ij->i", points.take(candidates.take(unvisited), axis=0), query_vectors
        )

        beam_scores = np.hstack([beam_scores, scores])
        top_indices = (
            _top_k_indices(beam_scores, beam)
            + np.arange(len(candidates))[:, None] * beam_scores.shape[1]
        )
        nodes, beam_scores = np.hstack([nodes, candidates]).take(
            top_indices
        ), beam_scores.take(top_indices)
        unexpanded = np.hstack([unexpanded, scores > -np.inf]).take(top_indices)

        is_active = unexpanded.any(axis=1)
        results[active_ids[~is_active]] = np.where(beam_scores > -np.inf, nodes, -1)[
            ~is_active
        ]
        active_ids, nodes, beam_scores, unexpanded = (
            x[is_active] for x in (active_ids, nodes, beam_scores, unexpanded)
        )
        expand_indices = np.argsort(~unexpanded, axis=1, kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        np.put_along_axis(unexpanded, expand_indices, False, axis=1)
        candidates = np.hstack(
            graph.edges[np.take_along_axis(nodes, expand_indices, axis=1).T]
        )
    return results


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, highest first. Scores must be at most 1.

    Positive floats sort like their bit patterns, and sorting packed (bits, index) pairs is faster
    than argsort.
    """
    packed = (2 - scores).view(np.int32).astype(np.int64) << 32 | np.arange(
        scores.shape[1]
    )
    packed.sort(axis=1)
    return packed[:, :k] & 0xFFFFFFFF


def _prune_batch(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    relaxation: float,
    out: np.ndarray,
) -> None:
    vectors = points[candidates]
    # For unit vectors, one minus the inner product is half the squared distance.
    dist_to_node = 1 - (vectors @ points[nodes][:, :, None])[:, :, 0]
    pairwise_dist = 1 - vectors @ vectors.transpose(0, 2, 1)
    is_invalid = (np.diff(candidates, axis=1, prepend=-1) == 0) | (
        candidates == nodes[:, None]
    )
    dist_to_node[is_invalid] = np.inf
    dist_to_selected = np.full_like(dist_to_node, np.inf)
    num_selected = np.zeros(len(nodes), int)
    for factor in (1, relaxation**2):
        rows = np.flatnonzero(num_selected < out.shape[1])
        while len(rows):
            eligible_dist = np.where(
                factor * dist_to_selected[rows] > dist_to_node[rows],
                dist_to_node[rows],
                np.inf,
            )
            nearest = eligible_dist.argmin(axis=1)
            has_candidate = eligible_dist[np.arange(len(rows)), nearest] < np.inf
            rows = rows[has_candidate]
            nearest = nearest[has_candidate]
            out[rows, num_selected[rows]] = candidates[rows, nearest]
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dist[rows, nearest]
            )
            dist_to_node[rows, nearest] = np.inf
            num_selected[rows] += 1
            rows = rows[num_selected[rows] < out.shape[1]]


def _add_back_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, relaxation: float
) -> None:
    """Add back edges for a batch and re-prune, in rounds of up to ``degree`` new edges per node."""
    degree = edges.shape[1]
    order = np.argsort(edges[batch].ravel(), kind="stable")
    targets = edges[batch].ravel()[order]
    sources = batch[order // degree]
    round_ids, slots = np.divmod(
        np.arange(len(targets)) - targets.searchsorted(targets), degree
    )
    for in_round in (round_ids == round_id for round_id in range(round_ids.max() + 1)):
        nodes, rows = np.unique(targets[in_round], return_inverse=True)
        candidates = np.full((len(nodes), slots[in_round].max() + 1), -1, np.int32)
        candidates[rows, slots[in_round]] = sources[in_round]
        edges[nodes] = robust_prune(
            points, nodes, np.hstack([edges[nodes], candidates]), degree, relaxation
        )


def _find_unreachable_nodes(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges), bool)
    frontier = entries
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return np.flatnonzero(~visited)
