"""Extrapolation of survival curves beyond the observed periods."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The likelihood grid search is refined around its best point until it is about this wide.
_TOLERANCE = 1e-9
_SEARCH_GRID = np.linspace(-1, 1, 21)
_GRID_REFINEMENTS = 50


def project_survival(
    life_table: DataFrame, period: str, by: Sequence[str], horizon: int
) -> DataFrame:
    """Fit a shifted beta-geometric model (Fader and Hardie, 2007) per group and project survival.

    ``life_table`` has ``at_risk`` and ``churned`` per group and 1-based ``period``, so group size
    is bounded by the number of periods. The model gives each member their own constant churn
    probability. High-risk members churn first, so the group's hazard rate is
    ``first_churn / (1 + settling * (period - 1))``.

    Returns those two parameters, the ``expected_periods`` within the ``horizon``, and the
    ``surviving_share`` beyond it. Groups that never had a member at risk are omitted.
    """
    metric_schema = StructType.fromDDL(
        "first_churn double, settling double, expected_periods double, surviving_share double"
    )
    schema = StructType(
        [life_table.schema[column] for column in by] + metric_schema.fields
    )

    def project_group(table: pa.Table) -> pa.Table:
        arrays = (table[name].to_numpy() for name in (period, "at_risk", "churned"))
        first_churn, hazard_decay = _fit_max_likelihood(*arrays)
        survival = np.cumprod(1 - first_churn / (1 + hazard_decay * np.arange(horizon)))
        metrics = (first_churn, hazard_decay, 1 + survival[:-1].sum(), survival[-1])
        keys = {column: table[column][:1] for column in by}
        return pa.table(
            keys | {name: [value] for name, value in zip(metric_schema.names, metrics)}
        )

    observed = life_table.filter("at_risk > 0").select(
        *by, period, "at_risk", "churned"
    )
    return observed.groupBy(*by).applyInArrow(project_group, schema)


def _fit_max_likelihood(
    periods: np.ndarray, at_risk: np.ndarray, churned: np.ndarray
) -> tuple[float, float]:
    """Fit ``first_churn`` and ``settling`` by maximum likelihood; ties favour lower settling."""
    # The second axis is reparameterized as settling / (1 + settling), so both range from 0 to 1.
    best = np.array([0.5, 0.5])
    for radius in np.geomspace(0.5, _TOLERANCE, _GRID_REFINEMENTS):
        churn_grid, decay_grid = np.clip(
            best[:, None] + radius * _SEARCH_GRID, _TOLERANCE, 1 - _TOLERANCE
        )
        hazard = churn_grid[:, None, None] / (
            1 + np.outer(decay_grid / (1 - decay_grid), periods - 1)
        )
        log_likelihood = np.log(hazard) @ churned + np.log1p(-hazard) @ (
            at_risk - churned
        )
        row, column = np.unravel_index(log_likelihood.argmax(), log_likelihood.shape)
        best = np.array([churn_grid[row], decay_grid[column]])
    # Round so that a parameter clipped at a grid boundary becomes exactly 0 or 1.
    return round(best[0], 8), round(best[1] / (1 - best[1]), 8)
