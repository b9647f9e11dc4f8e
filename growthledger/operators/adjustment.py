"""Estimate stratum-adjusted treatment effects with one ridge logistic regression per group."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from growthledger.operators.hypothesis import CELLS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 500


def adjusted_effect(
    strata_df: DataFrame, by: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Estimate the adjusted treatment effect for each group that has both arms.

    Returns ``n``, ``odds_ratio``, ``adjusted_rate_a`` and ``adjusted_rate_b``. Each adjusted rate
    is the mean prediction with all observations assigned to that arm.

    ``strata_df`` has one row of 2x2 contingency counts per group and stratum. These are sufficient
    statistics, so each model needs only a few rows regardless of group size. The log odds are the
    sum of an intercept, an arm b coefficient and a per-stratum coefficient, each with an L2
    penalty of ``penalty / 2`` times its square.
    """
    metrics_schema = StructType.fromDDL(
        "n bigint, odds_ratio double, adjusted_rate_a double, adjusted_rate_b double"
    )
    schema = StructType(
        [strata_df.schema[column] for column in by] + metrics_schema.fields
    )

    def fit_group(table: pa.Table) -> pa.Table:
        a0, a1, b0, b1 = (table[cell].to_numpy() for cell in CELLS)
        trials = np.stack([a0 + a1, b0 + b1])
        successes = np.stack([a1, b1])
        coefficients = _fit(trials, successes, penalty)
        rate_a, rate_b = (
            _probabilities(coefficients) @ trials.sum(axis=0) / trials.sum()
        )
        row = {column: table[column][:1] for column in by} | {
            "n": [trials.sum()],
            "odds_ratio": [np.exp(coefficients[1])],
            "adjusted_rate_a": [rate_a],
            "adjusted_rate_b": [rate_b],
        }
        has_both_arms = trials.sum(axis=1).all()
        return pa.table(row).filter([has_both_arms])

    return strata_df.select(*by, *CELLS).groupBy(*by).applyInArrow(fit_group, schema)


def _fit(trials: np.ndarray, successes: np.ndarray, penalty: float) -> np.ndarray:
    """Fit the intercept, arm and stratum coefficients from counts by arm and stratum."""
    coefficients = np.zeros(2 + trials.shape[1])
    for _ in range(_MAX_STEPS):
        step = _newton_step(coefficients, trials, successes, penalty)
        # Cap the change in log odds at 1 so curvature stays stable enough to prevent divergence.
        max_change = np.abs(_log_odds(step)).max()
        coefficients -= step / max(max_change, 1)
        if max_change < 1e-10:
            break
    return coefficients


def _newton_step(
    coefficients: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the Newton step in O(n_strata) time using the Hessian's diagonal stratum block."""
    probabilities = _probabilities(coefficients)
    residuals = trials * probabilities - successes
    weights = trials * probabilities * (1 - probabilities)
    gradient = (
        np.r_[residuals.sum(), residuals[1].sum(), residuals.sum(axis=0)]
        + penalty * coefficients
    )
    cross_block = np.stack([weights.sum(axis=0), weights[1]])
    diagonal = cross_block[0] + penalty
    total_weight, arm_weight = cross_block.sum(axis=1)
    shared_block = np.array(
        [[total_weight + penalty, arm_weight], [arm_weight, arm_weight + penalty]]
    )
    scaled_cross = cross_block / diagonal
    shared_step = np.linalg.solve(
        shared_block - scaled_cross @ cross_block.T,
        gradient[:2] - scaled_cross @ gradient[2:],
    )
    return np.r_[shared_step, (gradient[2:] - shared_step @ cross_block) / diagonal]


def _log_odds(coefficients: np.ndarray) -> np.ndarray:
    log_odds_a = coefficients[0] + coefficients[2:]
    return np.stack([log_odds_a, log_odds_a + coefficients[1]])


def _probabilities(coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_log_odds(coefficients)))
