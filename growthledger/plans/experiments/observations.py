"""Shared constants and helpers for experiment analyses.

Arm labels are matched exactly, including case. The statistical tests treat each row as an
independent user; :func:`.experiment_integrity_audit` reports violations of that assumption.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthledger.operators.hypothesis import cell_counts, arm_labels, to_two_by_two
from growthledger.sources.tables import read_table

TABLE = "ab_test_data"
# Arm labels in (control, treatment) order.
ARMS = ("a", "b")
EXPERIMENT_KEYS = ["experiment_id"]
ARM_KEYS = ["experiment_id", "test_group"]


def filter_experiment_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``experiment_id``."""
    return df.filter("experiment_id IS NOT NULL")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from ``data_dir``, dropping rows with a null ``experiment_id``."""
    return filter_experiment_rows(read_table(spark, data_dir, TABLE))


def filter_arms(df: DataFrame, arms: Sequence[str] = ARMS) -> DataFrame:
    """Keep rows in the control and treatment arms."""
    return df.filter(col("test_group").isin(*arm_labels(arms).values()))


def filter_binary_outcomes(df: DataFrame, arms: Sequence[str] = ARMS) -> DataFrame:
    """Keep control and treatment rows whose ``conversion`` is 0 or 1."""
    return filter_arms(df, arms).filter("conversion IN (0, 1)")


def count_outcomes(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Count observations by experiment, arm and outcome. Most analyses need only these counts."""
    return cell_counts(
        observations, "test_group", "conversion", [*EXPERIMENT_KEYS, *extra_keys]
    )


def pivot_outcome_counts(
    outcome_counts: DataFrame, arms: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Pivot :func:`count_outcomes` output into one row of 2x2 counts per experiment."""
    return to_two_by_two(
        outcome_counts,
        "test_group",
        "conversion",
        arms,
        [*EXPERIMENT_KEYS, *extra_keys],
    )


def outcome_frequencies(outcome_counts: DataFrame) -> DataFrame:
    """Convert :func:`count_outcomes` output into a frequency table per arm."""
    return outcome_counts.selectExpr(
        *ARM_KEYS, "double(conversion) AS value", "observed AS frequency"
    )
