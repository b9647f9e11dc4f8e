"""Approximate aggregations using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

_MERGE_FAN_IN = 256
# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def approximate_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return each group's exact count ``n`` and quantile ``estimates`` of a non-null double column.

    Each task sketches its own rows, and the sketches are merged in two stages.
    """
    sharded = df.withColumn("shard", spark_partition_id() % _MERGE_FAN_IN)
    sketches = sharded.groupBy(*by, "shard").agg(
        count("*").alias("n"),
        kll_sketch_agg_double(column, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(merged, lit(list(probabilities)))
    return sketches.groupBy(*by).agg(
        F.sum("n").alias("n"), estimates.alias("estimates")
    )


def frequent_values(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Find values in at least ``share`` of the non-null rows, in one pass with no large shuffle.

    Returns the value, ``estimated_rows`` and the exact ``counted_rows``. Values with a frequency
    below ``share - tolerance`` never appear, and the estimation error is at most half the
    tolerance. Sketches are merged in two stages so that no single task receives them all.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(3.5 / (tolerance / 2))
    threshold = share - tolerance / 2
    sharded = df.filter(col(column).isNotNull()).select(
        column, (spark_partition_id() % _MERGE_FAN_IN).alias("shard")
    )
    sketches = sharded.groupBy("shard").agg(
        expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
        count("*").alias("counted_rows"),
    )
    # Group by a constant so that empty input, which has no sketch to combine, returns no rows.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("counted_rows").alias("counted_rows"),
    )
    candidates = expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (share - tolerance))})"
    )
    estimates = merged.select(
        inline(candidates).alias(column, "estimated_rows"), "counted_rows"
    )
    return estimates.filter(f"estimated_rows >= {threshold!r}D * counted_rows")
