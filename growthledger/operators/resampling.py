"""Bootstrap confidence intervals and uniform sampling.

Every random draw is derived from the row's content and a seed, so results are deterministic
regardless of row order, partitioning or task retries.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    expr,
    inline,
    lit,
    ln,
    percentile,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from growthledger.operators.frequencies import group_columns, means
from growthledger.operators.groups import join_group_stats, repartition_for_compute
from growthledger.operators.regression import (
    evaluate_fit_on_grid,
    finite_points,
    fit_line_with_moments,
)
from growthledger.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLICATES = 1000
_CI_95_QUANTILES = (0.025, 0.975)
_ROWS_PER_CHUNK = 512
# Weights for frequencies up to this come from a lookup table, ten times faster than an RNG.
_POISSON_TABLE_MAX_MEAN = 16
_SAMPLE_BUCKETS = 2**16


def bootstrap_mean_interval(
    counts: DataFrame, replicates: int = REPLICATES, seed: int = 0
) -> DataFrame:
    """Compute ``n``, ``mean`` and its 95% percentile interval (``ci_low``, ``ci_high``) per group.

    ``counts`` is a frequency table. Empty resamples are skipped.
    """
    by = group_columns(counts)
    resamples = resampled_sums(
        counts, {"size": "1", "amount": "value"}, by, replicates, seed
    )
    bounds = resamples.groupBy(*by).agg(
        percentile(try_divide("amount", "size"), _CI_95_QUANTILES).alias("bounds")
    )
    return join_group_stats(means(counts), bounds, by).select(
        *by, "n", "mean", expr("bounds[0] AS ci_low"), expr("bounds[1] AS ci_high")
    )


def bootstrap_fit_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    num_points: int = 100,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Fit a least-squares line and compute its pointwise 95% bootstrap confidence band.

    Returns ``point``, ``x``, ``fit``, ``band_low`` and ``band_high``. Unlike the normal band, this
    does not assume constant residual variance.
    """
    observations = finite_points(df, x, y, by)
    counts = observations.groupBy(*by, "x", "y").agg(F.count("*").alias("frequency"))
    # Shift x by its minimum to keep the sums of squares accurate when x is far from 0.
    origins = observations.groupBy(*by).agg(F.min("x").alias("origin"))
    terms = {
        "size": "1",
        "sx": "x - origin",
        "sy": "y",
        "sxx": "(x - origin) * (x - origin)",
        "sxy": "(x - origin) * y",
    }
    sums = resampled_sums(
        join_group_stats(counts, origins, by), terms, [*by, "origin"], replicates, seed
    )
    refits = sums.filter("size * sxx - sx * sx > 1e-12 * size * sxx").select(
        *by,
        expr("(size * sxy - sx * sy) / (size * sxx - sx * sx) AS slope"),
        expr("(sy - slope * sx) / size - slope * origin AS intercept"),
    )
    # The collected list is bounded: at most one fit per replicate in each group.
    grouped_refits = refits.groupBy(*by).agg(
        expr("collect_list(struct(slope, intercept)) AS refits")
    )
    grid = evaluate_fit_on_grid(
        join_group_stats(fit_line_with_moments(observations, by), grouped_refits, by),
        num_points,
    )
    grid_refits = grid.select(*by, "point", "x", "fit", inline("refits"))
    bands = grid_refits.groupBy(*by, "point", "x", "fit").agg(
        percentile(expr("intercept + slope * x"), _CI_95_QUANTILES).alias("bounds")
    )
    return bands.selectExpr(
        "* EXCEPT (bounds)", "bounds[0] AS band_low", "bounds[1] AS band_high"
    )


def resampled_sums(
    counts: DataFrame,
    terms: Mapping[str, str],
    by: Sequence[str],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sum each SQL expression in ``terms`` per group and bootstrap ``replicate``.

    ``counts`` holds distinct rows with their ``frequency``. This uses the Poisson bootstrap: a
    row's weight in each resample is a Poisson draw with its frequency as the mean, so partitions
    are processed independently. Weights are held in small matrices within each task; generating
    them in SQL would multiply the row count by the number of replicates.
    """
    prepared = repartition_for_compute(counts, *counts.columns).sortWithinPartitions(
        *by, "frequency"
    )
    prepared = prepared.select(
        *by,
        to_json(struct(*by)).alias("_group"),
        xxhash64(lit(seed), *counts.columns).alias("_key"),
        "frequency",
        *(expr(f"double({term})").alias(name) for name, term in terms.items()),
    )
    schema = StructType(
        [counts.schema[column] for column in by]
        + [StructField(name, ArrayType(DoubleType())) for name in terms]
    )
    sum_batches = partial(
        _weighted_sums, by=list(by), terms=list(terms), replicates=replicates
    )
    partial_sums = prepared.mapInArrow(sum_batches, schema).select(
        *by, posexplode(arrays_zip(*terms)).alias("replicate", "sums")
    )
    return partial_sums.groupBy(*by, "replicate").agg(
        *(F.sum(f"sums.{t}").alias(t) for t in terms)
    )


def uniform_sample(
    df: DataFrame, size: int, seed: int = 0, max_shuffled: int = 1_000_000
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement (all if fewer), adding ``population``.

    Each row gets an exponential arrival time and the earliest are kept. Duplicate rows need
    distinct times but hash identically, so they are counted and their earliest arrivals are drawn
    directly: each interarrival time is exponential with a rate equal to the number of remaining
    duplicates. A row with billions of duplicates therefore costs no more than one with ``size``.

    The input is scanned twice and prefiltered until about ``max_shuffled`` rows remain to count.
    """

    def draw_interarrival_time(index_sql: str) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), expr(index_sql), *df.columns), 12)
        return -ln((bits + 0.5) / 2.0**52) / expr(f"_copies - {index_sql}")

    def assign_buckets(
        rows: DataFrame, filter_pass: int
    ) -> tuple[DataFrame, DataFrame, int]:
        bucket = pmod(F.hash(lit(filter_pass), *df.columns), _SAMPLE_BUCKETS).alias(
            "_bucket"
        )
        bucket_counts = materialize(
            rows.groupBy(bucket).agg(F.count("*").alias("_copies"))
        )
        return (
            rows.select("*", bucket),
            bucket_counts,
            bucket_counts.select(F.sum("_copies")).first()[0] or 0,
        )

    candidates, bucket_counts, population = assign_buckets(df, 0)
    # Set the arrival-time cutoff to oversample by twelve standard deviations.
    sample_fraction = (size + 12 * math.sqrt(size) + 150) / max(population, 1)
    within_cutoff = draw_interarrival_time("0L") <= (
        -math.log1p(-sample_fraction) if sample_fraction < 1 else math.inf
    )
    # A row's hash bucket size is an upper bound on its duplicate count. Most rows miss the cutoff
    # even at that bound and are pruned. Duplicates stay together, so the filter can be reapplied.
    pass_rate = min(sample_fraction * population / _SAMPLE_BUCKETS, 1)
    for filter_pass in count(1):
        candidates = (
            candidates.join(broadcast(bucket_counts), "_bucket")
            .filter(within_cutoff)
            .select(*df.columns)
        )
        if pass_rate > 0.5 or population * pass_rate**filter_pass <= max_shuffled:
            break
        candidates, bucket_counts, _ = assign_buckets(
            materialize(candidates), filter_pass
        )
    candidate_counts = (
        candidates.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .filter(within_cutoff)
    )
    top_candidates = (
        candidate_counts.withColumn("_time", draw_interarrival_time("0L"))
        .orderBy("_time", *df.columns)
        .limit(size)
    )
    exploded = top_candidates.selectExpr(
        "*", f"explode(sequence(0L, least(_copies, {size}) - 1)) AS _copy"
    )
    duplicate_window = Window.partitionBy(*df.columns).orderBy("_copy")
    arrivals = exploded.withColumn(
        "_time", F.sum(draw_interarrival_time("_copy")).over(duplicate_window)
    )
    sample = arrivals.orderBy("_time", *df.columns).limit(size)
    return sample.select(*df.columns, lit(population).cast("long").alias("population"))


def _weighted_sums(
    batches: Iterator[pa.RecordBatch], by: list[str], terms: list[str], replicates: int
) -> Iterator[pa.RecordBatch]:
    """Yield weighted sums per term and replicate for each contiguous run of a group's rows."""
    table = _poisson_table()
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            chunk = batch.slice(offset, _ROWS_PER_CHUNK)
            keys = chunk["_key"].to_numpy().view(np.uint64)
            weights = _poisson_weights(
                keys, chunk["frequency"].to_numpy(), replicates, table
            )
            values = np.stack([chunk[term].to_numpy() for term in terms])
            group_ids = chunk["_group"].dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
            runs = [
                slice(start, end) for start, end in zip(starts, [*starts[1:], None])
            ]
            sums = np.stack([values[:, run] @ weights[run] for run in runs], axis=1)
            yield pa.RecordBatch.from_arrays(
                [chunk[column].take(starts) for column in by]
                + [pa.array(list(term_sums)) for term_sums in sums],
                by + terms,
            )


def _poisson_weights(
    keys: np.ndarray, frequencies: np.ndarray, replicates: int, table: np.ndarray
) -> np.ndarray:
    """Draw a Poisson weight per key and replicate, using the key's frequency as the mean."""
    # SplitMix64 (Steele, Lea and Flood, 2014); each 64-bit word yields four 16-bit draws.
    counters = np.arange(1, (replicates + 3) // 4 + 1, dtype=np.uint64)
    words = keys[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ (words >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> 27)) * np.uint64(0x94D049BB133111EB)
    draws = (words ^ (words >> 31)).view(np.uint16)[:, :replicates]
    table_rows = np.minimum(frequencies, _POISSON_TABLE_MAX_MEAN) - 1
    weights = table.take(table_rows[:, None] * table.shape[1] + draws).astype(float)
    for row in np.flatnonzero(frequencies > _POISSON_TABLE_MAX_MEAN):
        weights[row] = np.random.default_rng(keys[row]).poisson(
            frequencies[row], replicates
        )
    return weights


def _poisson_table() -> np.ndarray:
    """Tabulate the Poisson quantile of each 16-bit draw for means 1 to ``_POISSON_TABLE_MAX_MEAN``."""
    rates = np.arange(1, _POISSON_TABLE_MAX_MEAN + 1)[:, None]
    pmf_factors = np.hstack(
        [np.exp(-rates), rates / np.arange(1, 4 * _POISSON_TABLE_MAX_MEAN)]
    )
    probabilities = (np.arange(2**16) + 0.5) / 2**16
    cdfs = np.cumsum(np.cumprod(pmf_factors, axis=1), axis=1)
    return np.stack([np.searchsorted(cdf, probabilities) for cdf in cdfs]).astype(
        np.uint8
    )
