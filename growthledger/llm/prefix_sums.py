"""Running totals over a global order, without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    zeroifnull,
)

from growthledger.llm.shuffles import store


def with_prefix_sums(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``measures``, grouped by ``by``.

    Rows are range-partitioned on the sort order (nulls last), which spreads a large group over many
    tasks. Each row's sum is the total of the preceding partitions plus a running sum within its
    own. The order of tied rows is unspecified; ties can also be split, by input partition id.
    """
    sort_keys = [asc_nulls_last(name) for name in (*by, *order_by, "_origin")]
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = store(
        df.drop("_carried")
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .withColumn("_range", spark_partition_id())
    ).withColumn("_part", struct("_range", *by))

    preceding_ranges = _preceding_rows_frame(
        Window.partitionBy(*[f"_part.{key}" for key in by]).orderBy("_part")
    )
    totals = partitioned.groupBy("_part").agg(
        *[F.sum(x).alias(name) for name, x in measures.items()]
    )
    preceding_totals = struct(
        *[F.sum(name).over(preceding_ranges).alias(name) for name in measures]
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition.
    offsets = (
        totals.withColumns(
            {
                "_carried": preceding_totals,
                "_begun": count("*").over(preceding_ranges) > 0,
            }
        )
        .filter("_begun")
        .select("_part", "_carried")
    )

    preceding_rows = _preceding_rows_frame(
        Window.partitionBy("_range", *by).orderBy(*sort_keys)
    )
    prefix_sums = {
        name: zeroifnull(col("_carried")[name])
        + zeroifnull(F.sum(x).over(preceding_rows))
        for name, x in measures.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_part", "left")
        .withColumns(prefix_sums)
        .drop("_origin", "_range", "_part", "_carried")
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
