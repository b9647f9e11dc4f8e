"""Skew-aware joins between raw rows and a lookup table with one row per key.

Adaptive query execution (AQE) detects skew by shuffle bytes, but a hot key's rows tend to compress
well. These joins detect skew by row count instead. As in any equi-join, null keys never match.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from growthledger.operators.sketches import frequent_values
from growthledger.session import task_count

MAX_BROADCAST_BYTES = 64 * 2**20
# Detecting less frequent keys would require large sketches, so those are left to AQE.
_MIN_HOT_KEY_SHARE = 0.0005
# Salts hash to tasks at random, so size each one to a fraction of a task's rows.
_SALTS_PER_TASK = 4


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join, broadcasting a small lookup table or else salting hot keys.

    ``lookup_df`` is scanned first to estimate its size, so materialize it if it is expensive.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, find_hot_keys(df, join_keys), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the estimated in-memory size is within the limit.

    Spark's own estimate uses file size, which understates long repeated strings that compress well.
    Supports scalar columns and arrays of numbers or of small numeric structs.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    array_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("array")
    ]
    sizes = [
        *map(octet_length, string_cols),
        *(48 * array_size(name) for name in array_cols),
    ]
    row_bytes = sum(map(zeroifnull, sizes), lit(16 * len(df.columns)).cast("long"))
    return df.select(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Return a map of key hash to salt count for keys with enough rows to fill half a task.

    Sketches the key columns in one pass and returns at most 4,000 keys, most frequent first.
    """
    num_tasks = task_count(df.sparkSession)
    min_share = max(0.5 / num_tasks, _MIN_HOT_KEY_SHARE)
    hashes_df = df.select(xxhash64(*join_keys).alias("mark"))
    hot_keys = frequent_values(hashes_df, "mark", min_share, min_share / 2).collect()
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * num_tasks * count / total)
        for key_hash, count, total in hot_keys
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join with the keys from :func:`find_hot_keys` salted in proportion to their row counts.

    Rows are salted by partition ID, which also spreads out exact duplicates. The lookup row for a
    hot key is replicated once per salt. Even with no hot keys, joining on the salt forces a new
    shuffle of both sides, which AQE needs in order to split less skewed keys.
    """
    num_salts = _salt_count(join_keys, hot_keys)
    # Align the key types, because equal numbers of different types hash differently.
    aligned_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in join_keys}
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = aligned_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _salt_count(join_keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salts for each row's join key."""
    if not hot_keys:
        return lit(1)
    key_hash = xxhash64(*join_keys)
    entries = ", ".join(
        f"{hot_key_hash}L, {num_salts}" for hot_key_hash, num_salts in hot_keys.items()
    )
    # Map lookup time grows with map size, so exclude other keys with a set membership check first.
    return when(key_hash.isin(*hot_keys), expr(f"map({entries})")[key_hash]).otherwise(
        1
    )
