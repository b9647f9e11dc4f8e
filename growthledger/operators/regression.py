"""Least-squares regression from moments computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    regr_sxy,
    var_pop,
    when,
)

from growthledger.functions.numbers import finite_or_null, total, zero_if_below
from growthledger.functions.probability import Z_95

# Coefficients smaller than this are rounding error and are reported as 0.
_NOISE_TOLERANCE = 1e-9
# Features are collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def finite_points(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return rows where both measures are finite, with the measures aliased to ``x`` and ``y``."""
    points = df.select(*by, finite_or_null(x).alias("x"), finite_or_null(y).alias("y"))
    return points.filter("x IS NOT NULL AND y IS NOT NULL")


def fit_line_with_moments(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a line per group to the output of :func:`finite_points`, keeping the moment columns."""
    return with_slope_and_intercept(
        points.groupBy(*by).agg(*moment_aggregates(col("x"), col("y")))
    )


def moment_aggregates(x: Column, y: Column) -> list[Column]:
    """Build the aggregates for a linear fit. ``x`` and ``y`` must be null in the same rows."""
    # Merging partial variances leaves rounding error, so detect constants with min and max.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return [
        count(x).alias("n"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        when(x_varies, var_pop(x)).otherwise(0).alias("var_x"),
        when(y_varies, var_pop(y)).otherwise(0).alias("var_y"),
        when(y_varies, covar_pop(x, y)).otherwise(0).alias("covariance"),
    ]


def with_slope_and_intercept(moments: DataFrame) -> DataFrame:
    """Add ``slope`` and ``intercept`` computed from the :func:`moment_aggregates` columns."""
    return moments.selectExpr(
        "*",
        "try_divide(covariance, var_x) AS slope",
        "mean_y - slope * mean_x AS intercept",
    )


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``n``, ``slope``, ``intercept`` and ``r2``.

    The coefficients are null if x is constant, and ``r2`` is null if either measure is constant.
    """
    fits = fit_line_with_moments(finite_points(df, x, y, by), by).withColumn(
        "r2",
        expr("IF(var_x > 0 AND var_y > 0, least(slope * covariance / var_y, 1), NULL)"),
    )
    stat_columns = [
        zero_if_below(name, _NOISE_TOLERANCE).alias(name)
        for name in ("slope", "intercept", "r2")
    ]
    return fits.select(*by, "n", *stat_columns)


def evaluate_fit_on_grid(fits: DataFrame, num_points: int) -> DataFrame:
    """Evaluate fits from :func:`fit_line_with_moments` at evenly spaced x values.

    Adds ``point``, ``x`` and ``fit``.
    """
    grid = fits.filter("slope IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point"
    )
    return grid.selectExpr(
        "*",
        f"min_x + point * (max_x - min_x) / {num_points - 1} AS x",
        "intercept + slope * x AS fit",
    )


def linear_fit_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    num_points: int = 100,
    z: float = Z_95,
) -> DataFrame:
    """Fit a line and compute its normal confidence band over the range of x.

    Returns ``point``, ``x``, ``fit``, ``band_low`` and ``band_high``. A group needs at least three
    rows and two distinct x values. The band assumes constant residual variance (homoscedasticity).
    """
    return confidence_band(
        fit_line_with_moments(finite_points(df, x, y, by), by), by, num_points, z
    )


def confidence_band(
    fits: DataFrame, by: Sequence[str] = (), num_points: int = 100, z: float = Z_95
) -> DataFrame:
    """Compute :func:`linear_fit_band` from the output of :func:`fit_line_with_moments`."""
    standard_error = expr(
        "sqrt(greatest(var_y - slope * covariance, 0) / (n - 2) * (1 + pow(x - mean_x, 2) / var_x))"
    )
    return evaluate_fit_on_grid(fits.filter("n >= 3"), num_points).select(
        *by,
        "point",
        "x",
        "fit",
        (col("fit") - z * standard_error).alias("band_low"),
        (col("fit") + z * standard_error).alias("band_high"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients keyed by column name."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit ``target`` on ``features`` by ordinary least squares; None if the fit is not unique.

    The columns must have no missing values. Spark aggregates the data to one row of means and
    covariances, and only the normal equations, one per feature, are solved on the driver.
    """
    columns = [*features, target]
    moments = df.agg(
        array(*map(avg, columns)).alias("means"),
        array(*(covar_pop(a, b) for a in features for b in columns)).alias(
            "covariances"
        ),
        array(*(F.min(name) < F.max(name) for name in features)).alias("varies"),
    ).first()
    if not all(moments.varies):
        return None
    covariances = np.reshape(moments.covariances, (len(features), len(columns)))
    inverse = _invert_covariance(covariances[:, :-1])
    if inverse is None:
        return None
    weights = inverse @ covariances[:, -1]
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))


def fixed_effects_fit(
    df: DataFrame, features: Sequence[str], target: str, strata: Sequence[str]
) -> DataFrame:
    """Fit least squares with a fixed effect per stratum, using only within-stratum variation.

    Returns each ``feature`` with ``n``, ``coefficient`` and ``standard_error``; the last two are
    null if the fit is not unique. The columns must have no missing values. Centred moments are
    summed across strata without estimating the intercepts, so this scales to any number of strata.
    """
    columns = [*features, target]
    varies = {name: F.min(name) < F.max(name) for name in columns}
    # Sort each pair so Spark computes the symmetric matrix entries only once.
    pairs = [sorted((a, b)) for a in columns for b in columns]
    cross_products = [when(varies[a] & varies[b], regr_sxy(a, b)) for a, b in pairs]
    stratum_moments = df.groupBy(*strata).agg(
        count("*").alias("n"), array(*cross_products).alias("sums")
    )
    n, num_strata, *sums = stratum_moments.agg(
        total("n"),
        count("*"),
        *(total(col("sums")[i]) for i in range(len(cross_products))),
    ).first()
    scatter = np.reshape(sums, (len(columns), len(columns)))
    inverse = _invert_covariance(scatter[:-1, :-1])
    dof = n - num_strata - len(features)
    weights = standard_errors = pa.nulls(len(features), pa.float64())
    if inverse is not None:
        weights = inverse @ scatter[:-1, -1]
        if dof > 0:
            residual_variance = (
                max(scatter[-1, -1] - weights @ scatter[:-1, -1], 0) / dof
            )
            standard_errors = np.sqrt(residual_variance * np.diag(inverse))
    results = {
        "n": [n] * len(features),
        "coefficient": weights,
        "standard_error": standard_errors,
    }
    return df.sparkSession.createDataFrame(
        pa.table({"feature": list(features), **results})
    )


def _invert_covariance(covariances: np.ndarray) -> np.ndarray | None:
    """Invert the covariance matrix, or return None if any feature is constant or collinear."""
    std_devs = np.sqrt(np.diag(covariances))
    scale = np.outer(std_devs, std_devs)
    if (
        not std_devs.all()
        or np.linalg.eigvalsh(covariances / scale).min() < _COLLINEARITY_TOLERANCE
    ):
        return None
    return np.linalg.inv(covariances / scale) / scale
