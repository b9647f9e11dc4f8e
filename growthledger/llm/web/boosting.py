"""Gradient-boosted trees for a yes-or-no label, held as arrays that a task can evaluate."""

from typing import NamedTuple

import numpy as np

_BINS = 16
_RIDGE = 1.0
_CONVERGENCE_TOLERANCE = 1e-3


class Forest(NamedTuple):
    """Complete binary trees, a row each. Node 1 is the root, and n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 6,
    rate: float = 0.25,
    feature_share: float = 0.3,
) -> Forest:
    """Fit trees to the logistic loss by Newton steps; ``features`` has a row for each feature.

    Each tree sees a random share of the features, so that the forest does not lean on one cue.
    """
    random = np.random.default_rng(0)
    cuts = np.array([_cut_points(values) for values in features])
    binned = np.array(
        [x.searchsorted(values) for x, values in zip(cuts, features)], np.uint8
    )
    forest = Forest(
        *(np.zeros((trees, 2**depth), kind) for kind in (int, np.float32, float))
    )
    margin = np.zeros(len(labels))
    examples = np.arange(len(labels))
    for tested, thresholds, leaves in zip(*forest):
        chance = (1 + np.tanh(margin / 2)) / 2
        slopes = np.array([labels - chance, chance * (1 - chance)])
        offered = random.permutation(len(features))[
            : max(int(feature_share * len(features)), 1)
        ]
        # Examples that are already fitted have no say in the splits, which saves most of the time.
        unsure = np.flatnonzero(np.abs(slopes[0]) > _CONVERGENCE_TOLERANCE)
        bins, node = binned[offered].take(unsure, axis=1), np.ones(len(labels), int)
        for width in 2 ** np.arange(depth):
            feature, cut = _find_best_splits(
                bins, node[unsure] - width, width, slopes.take(unsure, 1)
            )
            tested[width : 2 * width] = offered[feature]
            thresholds[width : 2 * width] = cuts[offered[feature], cut]
            node = 2 * node + (features[tested[node], examples] > thresholds[node])
        gradient, curvature = (
            np.bincount(node - 2**depth, x, 2**depth) for x in slopes
        )
        leaves[:] = rate * gradient / (curvature + _RIDGE)
        margin += leaves[node - 2**depth]
    return forest


def predict_log_odds(forest: Forest, features: np.ndarray) -> np.ndarray:
    """The forest's log odds of a yes for each column of ``features``."""
    count = features.shape[1]
    width = forest.leaves.shape[1]
    margin = np.zeros(count)
    examples = np.arange(count)
    for rows, thresholds, leaves in zip(forest.features * count, *forest[1:]):
        node = np.ones(count, int)
        for _ in range(width.bit_length() - 1):
            node += node + (
                features.take(rows.take(node) + examples) > thresholds.take(node)
            )
        margin += leaves.take(node - width)
    return margin


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Thresholds midway between values: between all if they are few, else at their quantiles."""
    distinct = np.unique(values)
    middles = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf).astype(np.float32)
    if len(distinct) > _BINS:
        quantiles = np.quantile(
            values[values > distinct[0]], np.arange(1, _BINS - 1) / (_BINS - 1)
        )
        middles = middles[[0, *distinct.searchsorted(quantiles, "right") - 1]]
    return np.pad(middles, (0, _BINS - len(middles)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray, node: np.ndarray, nodes: int, slopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and the bin after which a split gains most."""
    cells = (node * _BINS + bins for bins in binned)
    sums = np.array(
        [[np.bincount(cell, x, nodes * _BINS) for x in slopes] for cell in cells]
    )
    left = sums.reshape(-1, 2, nodes, _BINS).transpose(1, 2, 0, 3).cumsum(axis=-1)
    gain = sum(
        side[0] ** 2 / (side[1] + _RIDGE) for side in (left, left[..., -1:] - left)
    )
    return np.divmod(gain.reshape(nodes, -1).argmax(axis=1), _BINS)
