"""Raking: calibrate sample weights to match all known marginal totals simultaneously."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell whose weighted count falls below this is treated as converging to zero weight.
_MIN_WEIGHTED_ROWS = 1e-6
_TOLERANCE = 1e-7


def rake(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the sampled cells with their per-row ``weight``, which is null if no solution exists.

    ``cells`` has one row per combination of the categorical ``dimensions``, with sample count ``n``
    and population count ``rows``. Every category must occur in the sample. A weight is a product of
    positive per-category factors, chosen so the weighted sample matches the population margins.
    The cell count is bounded by the categories, not the row count, so the solver runs in one task.
    """

    def solve(table: pa.Table) -> pa.Table:
        encoded = [
            table[name].combine_chunks().dictionary_encode("encode")
            for name in dimensions
        ]
        offsets = np.cumsum([0, *(len(column.dictionary) for column in encoded[:-1])])
        category_ids = (
            np.array([column.indices for column in encoded]) + offsets[:, None]
        )
        is_sampled = table["n"].to_numpy() > 0
        targets = _compute_margins(category_ids, table["rows"].to_numpy())
        weights = _solve_weights(
            category_ids[:, is_sampled], table["n"].to_numpy()[is_sampled], targets
        )
        return table.filter(is_sampled).append_column(
            "weight", pa.array(weights, from_pandas=True)
        )

    return cells.groupBy().applyInArrow(
        solve, StructType([*cells.schema]).add("weight", "double")
    )


def _compute_margins(category_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(category_ids.ravel(), np.tile(counts, len(category_ids)))


def _solve_weights(
    category_ids: np.ndarray, sample_counts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve for positive weights by Newton's method on the log factors; NaN if infeasible.

    Infeasibility is detected quickly: either a cell's weight tends to zero or the solver stops
    without matching the targets. Iterative proportional fitting would keep iterating in both cases.
    """
    weighted_counts = (
        sample_counts * targets.sum() / (len(category_ids) * sample_counts.sum())
    )
    while weighted_counts.min() > _MIN_WEIGHTED_ROWS:
        hessian = np.zeros((len(targets), len(targets)))
        np.add.at(
            hessian, (category_ids[:, None], category_ids[None, :]), weighted_counts
        )
        residual = targets - hessian.diagonal()
        scale = np.sqrt(hessian.diagonal())
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), residual / scale, 1e-13)[
                0
            ]
            / scale
        )
        log_update = step[category_ids].sum(axis=0)
        max_update = np.abs(log_update).max()
        weighted_counts *= np.exp(log_update / max(max_update, 1))
        if max_update < _TOLERANCE:
            break
    is_feasible = weighted_counts.min() > _MIN_WEIGHTED_ROWS and np.allclose(
        _compute_margins(category_ids, weighted_counts), targets, 1e-10
    )
    return (
        weighted_counts / sample_counts
        if is_feasible
        else np.full(len(weighted_counts), np.nan)
    )
