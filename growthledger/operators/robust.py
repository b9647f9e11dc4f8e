"""Huber regression: per-group linear fits that are robust to outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr, min_by, struct

from growthledger.functions.numbers import zero_if_below
from growthledger.operators import ConvergenceError
from growthledger.operators.frequencies import medians
from growthledger.operators.groups import (
    join_group_stats,
    join_group_stats_skewed,
    repartition_for_compute,
)
from growthledger.operators.regression import finite_points, fit_line_with_moments
from growthledger.sources.scratch import cached, materialize, scratch_scope

# The Huber loss has zero curvature at outliers. These factors scale their iteratively reweighted
# least squares (IRLS) weights in the Hessian: 1 gives a slow step that always reduces the loss, and
# 0 gives the Newton step, which is exact once the outliers are known. Each pass tries every factor.
_DAMPING_FACTORS = (1.0, 0.2, 0.03, 1e-3, 1e-9)
_LOSS_TOLERANCE = 1e-6


def huber_fit(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    min_rows: int = 30,
    rows_per_part: int = 4096,
    max_passes: int = 200,
) -> DataFrame:
    """Fit a Huber regression per group.

    Returns ``n``, ``delta``, the minimized ``loss``, ``slope`` and ``intercept``. ``delta``, the
    threshold between quadratic and linear loss, is twice the median absolute least-squares
    residual, with a minimum of 1. Groups need at least ``min_rows`` rows and two distinct x values.

    All groups are fitted together in a few aggregation passes. The points are partitioned once,
    with large groups salted into parts of ``rows_per_part``; after that, only candidate fits are
    shuffled. Raises ``ConvergenceError`` if any fit has not converged after ``max_passes``.
    """
    observations = finite_points(df, x, y, by)
    ols_fits = fit_line_with_moments(observations, by).filter(
        f"n >= {min_rows} AND slope IS NOT NULL"
    )
    ols_fits = materialize(
        ols_fits.withColumn("parts", expr(f"int(ceil(n / {rows_per_part}))"))
    )
    counts = observations.groupBy(*by, "x", "y").agg(count("*").alias("frequency"))
    points = join_group_stats_skewed(counts, ols_fits, by, "n").select(
        struct(*by, expr("pmod(hash(x, y), parts) AS salt")).alias("part"),
        expr("(x - mean_x) / sqrt(var_x) AS u"),
        expr("(y - mean_y) - slope * (x - mean_x) AS residual"),
        "frequency",
    )
    with cached(
        repartition_for_compute(points, "part")
    ) as points, scratch_scope() as scope:
        abs_residuals = points.selectExpr(
            "part.*", "abs(residual) AS value", "frequency"
        ).drop("salt")
        starts = join_group_stats(ols_fits, medians(abs_residuals), by).select(
            *by, "parts", expr("greatest(2 * median, 1) AS delta")
        )
        adjustments = materialize(scope.run(_descend, points, starts, by, max_passes))
    return join_group_stats(adjustments, ols_fits, by).select(
        *by,
        "n",
        "delta",
        zero_if_below("loss", _LOSS_TOLERANCE).alias("loss"),
        expr("slope + tilt / sqrt(var_x)").alias("slope"),
        expr("intercept + lift - tilt * mean_x / sqrt(var_x)").alias("intercept"),
    )


def _descend(
    points: DataFrame, starts: DataFrame, by: Sequence[str], max_passes: int
) -> DataFrame:
    """Minimize ``loss`` over offsets to each OLS fit's intercept (``lift``) and slope (``tilt``)."""
    candidates = starts.withColumn(
        "tried", expr("array(struct(0D AS lift, 0D AS tilt))")
    )
    converged_fits = []
    for _ in range(max_passes):
        metrics = Observation()
        best_fits = _select_best_candidates(points, candidates, by)
        best_fits = materialize(
            best_fits.observe(metrics, expr("count_if(NOT settled) AS unsettled"))
        )
        converged_fits.append(best_fits.filter("settled"))
        if not metrics.get.get("unsettled"):
            break
        candidates_sql = ", ".join(
            f"struct(lift + {intercept_step} AS lift, tilt + {slope_step} AS tilt)"
            for intercept_step, slope_step in map(_damped_newton_step, _DAMPING_FACTORS)
        )
        candidates = best_fits.filter("NOT settled").select(
            *starts.columns, expr(f"array({candidates_sql}) AS tried")
        )
    else:
        raise ConvergenceError(
            f"Some Huber fits were still improving after {max_passes} passes"
        )
    return reduce(DataFrame.unionByName, converged_fits).select(
        *by, "delta", "loss", "lift", "tilt"
    )


def _select_best_candidates(
    points: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's lowest-loss candidate fit with its gradient and Hessian terms."""
    salted_candidates = candidates.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS salt"
    )
    salted_candidates = salted_candidates.withColumn("part", struct(*by, "salt"))
    residuals = (
        points.join(salted_candidates, "part")
        .selectExpr("*", "posexplode(tried) AS (trial, line)")
        .selectExpr(
            "*",
            "residual - line.lift - line.tilt * u AS error",
            "greatest(least(error, delta), -delta) AS pull",
            "IF(abs(error) <= delta, frequency, 0D) AS near",
            "IF(abs(error) <= delta, 0D, frequency * delta / abs(error)) AS far",
        )
    )
    sums = expr("""struct(
            max(line.lift) AS lift, max(line.tilt) AS tilt,
            sum(frequency * pull * (error - pull / 2)) AS loss,
            sum(frequency * pull) AS pull0, sum(frequency * pull * u) AS pull1,
            sum(near) AS near0, sum(near * u) AS near1, sum(near * u * u) AS near2,
            sum(far) AS far0, sum(far * u) AS far1, sum(far * u * u) AS far2)""")
    group_keys = [*by, "parts", "delta"]
    candidate_stats = residuals.groupBy(*group_keys, "trial").agg(sums.alias("sums"))
    best_fits = candidate_stats.groupBy(*group_keys).agg(
        min_by("sums", "sums.loss").alias("sums")
    )
    intercept_step, slope_step = _damped_newton_step(1.0)
    predicted_decrease = f"pull0 * {intercept_step} + pull1 * {slope_step}"
    return best_fits.select(*group_keys, "sums.*").withColumn(
        "settled", expr(f"nvl({predicted_decrease}, 0) <= 1e-16 * greatest(loss, 1)")
    )


def _damped_newton_step(damping: float) -> tuple[str, str]:
    """Build SQL for the damped Newton step in the intercept and slope, using Cramer's rule."""
    h0, h1, h2 = (f"(near{power} + {damping!r}D * far{power})" for power in range(3))
    determinant = f"{h0} * {h2} - {h1} * {h1}"
    return (
        f"try_divide({h2} * pull0 - {h1} * pull1, {determinant})",
        f"try_divide({h0} * pull1 - {h1} * pull0, {determinant})",
    )
