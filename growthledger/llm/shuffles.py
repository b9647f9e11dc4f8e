"""Helpers for materializing intermediate tables and joining on skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from growthledger.operators.lookups import find_hot_keys, look_up, salted_join
from growthledger.session import configured, task_count
from growthledger.sources.scratch import materialize, scratch_scope

_ROWS_PER_SALT = 50_000
_MAX_SALTED_KEYS = 2_000


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory so that it survives executor loss.

    The upstream shuffle files are no longer needed afterwards, so shuffle cleanup is enabled.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(df.sparkSession, cleanup_conf):
        return materialize(df)


def materialize_result(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``build`` with :func:`store` and delete its intermediate tables."""
    with scratch_scope() as scope:
        return store(scope.run(build, *args))


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, replacing non-key columns of the same name.

    The table is broadcast if its measured size is small; otherwise hot keys in ``df`` are salted.
    """
    return look_up(
        df.drop(*set(lookup.columns).difference(join_keys)), lookup, join_keys, how
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to a large table with one row per key, salting hot keys."""
    return salted_join(df, lookup, join_keys, find_hot_keys(df, join_keys), how)


def join_skewed_with_counts(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_skewed`, for a materialized lookup with per-key row counts in ``count_col``.

    The most frequent keys are salted, and adaptive query execution handles any remaining skew.
    """
    hot_keys = (
        lookup.filter(col(count_col) > _ROWS_PER_SALT)
        .select(xxhash64(*join_keys), count_col)
        .orderBy(desc(count_col))
        .take(_MAX_SALTED_KEYS)
    )
    num_tasks = task_count(df.sparkSession)
    salt_counts = {
        key_hash: min(num_tasks, math.ceil(num_rows / _ROWS_PER_SALT))
        for key_hash, num_rows in hot_keys
    }
    return salted_join(df, lookup, join_keys, salt_counts, how)
