"""Markov chain operators for advancing a state distribution and computing removal effects."""

import math
import sys
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count_distinct,
    explode,
    lit,
    sequence,
    transform,
    zip_with,
)

from growthledger.functions.numbers import ratio, zero_if_below
from growthledger.operators.groups import repartition_for_compute
from growthledger.session import task_count
from growthledger.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEGLIGIBLE_PROBABILITY = 1e-15
_STATES_PER_BLOCK = 16
_MAX_SEARCH_DIRECTIONS = 6


def advance_distribution(
    distribution: Column, transition_matrix: Column, steps: Column
) -> Column:
    """Advance a distribution by one or more steps, where ``transition_matrix[i][j]`` is P(i -> j)."""

    def apply_transition(current: Column, _: Column) -> Column:
        def sum_inflows(_: Column, state: Column) -> Column:
            inflows = zip_with(
                current, transition_matrix, lambda amount, row: amount * row[state]
            )
            return aggregate(inflows, lit(0.0), lambda acc, inflow: acc + inflow)

        return transform(current, sum_inflows)

    return aggregate(sequence(lit(1), steps), distribution, apply_transition)


def removal_effects(transitions_df: DataFrame) -> DataFrame:
    """Compute ``touches``, ``removal_effect`` and ``credit`` (proportional share of wins) per ``state``.

    ``transitions_df`` is the output of ``count_path_transitions``. The removal effect is the fraction
    of the win probability that passes through a state. Expected visits to the state (touches per
    path) divided by expected visits when starting from it give the probability of ever reaching it,
    which is then multiplied by the probability of winning from there. ``removal_effect`` and
    ``credit`` are null if no path ends in a win.

    States are partitioned across tasks. Each task receives all transition counts, which scale with
    the number of edges rather than the number of paths, and iterates over them for one block of its
    states at a time. The full state-by-state matrix is never built.
    """
    edges_df = materialize(transitions_df.filter("origin IS NOT NULL"))
    num_states = edges_df.select(count_distinct("origin")).first()[0]
    num_tasks = min(
        math.ceil(num_states / _STATES_PER_BLOCK) or 1,
        task_count(edges_df.sparkSession),
    )
    replicated_df = edges_df.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    expected_wins_df = materialize(
        repartition_for_compute(replicated_df, "task")
        .groupBy("task")
        .applyInArrow(
            lambda edges: _expected_wins_through_states(edges, num_tasks),
            "state string, touches long, passing double",
        )
    )
    total_wins = edges_df.select(F.sum("wins")).scalar()
    total_expected_wins = expected_wins_df.select(F.sum("passing")).scalar()
    return expected_wins_df.select(
        "state",
        "touches",
        zero_if_below(ratio("passing", total_wins), _NEGLIGIBLE_PROBABILITY).alias(
            "removal_effect"
        ),
        (
            zero_if_below(
                ratio("passing", total_expected_wins), _NEGLIGIBLE_PROBABILITY
            )
            * total_wins
        ).alias("credit"),
    )


def _expected_wins_through_states(edges: pa.Table, num_tasks: int) -> pa.Table:
    """Compute the expected number of winning paths through each state assigned to this task."""
    edges = edges.sort_by([("origin", "ascending"), ("destination", "ascending")])
    states = edges["origin"].unique()
    origin_offsets = pc.index_in(states, edges["origin"]).to_numpy()
    counts = edges["moves"].to_numpy()
    wins = edges["wins"].to_numpy()
    touches = np.add.reduceat(counts, origin_offsets)
    dest_indices = pc.index_in(edges["destination"], states)
    transient_counts = (counts * dest_indices.is_valid().to_numpy())[:, None]
    dest_indices = dest_indices.fill_null(0).to_numpy()

    def apply_transition(values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(
                transient_counts * values.take(dest_indices, axis=0), origin_offsets
            )
            / touches[:, None]
        )

    assigned_indices = np.arange(edges["task"][0].as_py(), len(states), num_tasks)
    direct_win_prob = np.add.reduceat(wins, origin_offsets) / touches
    expected_wins = (
        touches
        * _solve_expected_rewards(apply_transition, direct_win_prob[:, None], touches)[
            :, 0
        ]
    )
    for block in np.array_split(
        assigned_indices, math.ceil(len(assigned_indices) / _STATES_PER_BLOCK)
    ):
        visit_rewards = (np.arange(len(states))[:, None] == block).astype(float)
        expected_wins[block] /= _solve_expected_rewards(
            apply_transition, visit_rewards, touches
        )[block].diagonal()
    return pa.table(
        {"state": states, "touches": touches, "passing": expected_wins}
    ).take(assigned_indices)


def _solve_expected_rewards(
    apply_transition: Callable[[np.ndarray], np.ndarray],
    rewards: np.ndarray,
    touches: np.ndarray,
) -> np.ndarray:
    """Solve ``x = rewards + apply_transition(x)`` for the expected total per state and reward column.

    Fixed-point iteration would need as many steps as paths spend in the longest cycle. This uses a
    minimal residual method (Orthomin) instead, which always converges when weighted by ``touches``
    because no state has more incoming than outgoing transitions.
    """
    solution = np.zeros_like(rewards)
    residual = rewards.copy()
    directions = deque(maxlen=_MAX_SEARCH_DIRECTIONS)
    weights = touches / touches.sum()
    while (
        unconverged := np.abs(residual).max(axis=0)
        > _NEGLIGIBLE_PROBABILITY * rewards.max(axis=0)
    ).any():
        direction = residual * unconverged
        matvec = direction - apply_transition(direction)
        for prev_direction, prev_matvec in directions:
            projection = weights @ (matvec * prev_matvec)
            direction -= projection * prev_direction
            matvec -= projection * prev_matvec
        norm = np.sqrt(weights @ np.square(matvec))
        norm[norm == 0] = np.inf
        directions.append((direction := direction / norm, matvec := matvec / norm))
        step_size = weights @ (residual * matvec)
        solution += step_size * direction
        residual -= step_size * matvec
    return solution
