"""Fit MLlib models and return them as native column expressions, so scoring needs no UDF."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from growthledger.operators import ConvergenceError
from growthledger.sources.scratch import cached, materialize

# Keeps coefficients finite when features are collinear or separate the labels perfectly.
_RIDGE = 1e-3
# Maps each family to its inverse link and its default prediction for empty training data.
_FAMILIES = {
    "binomial": ("1 / (1 + exp(-({})))", 0.5),
    "poisson": ("exp(least({}, 700))", 0.0),
}
MAX_ITERATIONS = 100
_KMEANS_ATTEMPTS = 20


def fit_glm(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    family: str,
    exposure: str = "1",
    weight: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> Column:
    """Fit a ``binomial`` or ``poisson`` GLM and return its prediction as a column expression.

    The model predicts the label per unit of ``exposure``, a positive SQL expression. An exposure
    that reflects each row's scale keeps very large accounts from becoming outliers. Exposure is
    also the sample weight, unless the ``weight`` expression overrides it.

    Each iteration is one aggregation over all rows. If the label or all features are constant, the
    mean rate is the exact fit. Raises ``ConvergenceError`` if the fit does not converge.
    """
    inverse_link, default_rate = _FAMILIES[family]
    examples_df = training_df.selectExpr(
        *(f"double({name}) AS {name}" for name in feature_cols),
        f"double({label}) / double({exposure}) AS label",
        f"double({weight or exposure}) AS weight",
    )
    with cached(examples_df):
        column_profile = examples_df.selectExpr(
            *(
                f"min({name}) < max({name}) AS {name}"
                for name in [*feature_cols, "label"]
            ),
            f"nvl(sum(label * weight) / sum(weight), {default_rate}) AS _mean",
        ).first()
        varying_cols = [name for name in feature_cols if column_profile[name]]
        if not (varying_cols and column_profile["label"]):
            return column_profile["_mean"] * expr(exposure)

        # MLlib initializes a Poisson fit from the labels, clipped to a minimum of 0.1. If that is
        # far below the mean, the first step overshoots, so rescale the label to a mean of 0.1.
        label_scale = column_profile["_mean"] / 0.1 if family == "poisson" else 1.0
        # One extra iteration distinguishes converging on the last iteration from hitting the limit.
        regression = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=_RIDGE,
            tol=1e-3,
            maxIter=max_iterations + 1,
        )
        model = regression.fit(
            examples_df.select(
                _to_feature_vector(varying_cols),
                (col("label") / label_scale).alias("label"),
                "weight",
            )
        )
    if model.summary.numIterations > max_iterations:
        raise ConvergenceError(
            f"The fit of {label} did not settle in {max_iterations} iterations"
        )
    # Round to 7 decimal places for reproducibility; later digits depend on task completion order.
    terms = [
        f"{coefficient:.7f}D * {name}"
        for name, coefficient in zip(varying_cols, model.coefficients)
    ]
    rate = expr(inverse_link.format(" + ".join([f"{model.intercept:.7f}D", *terms])))
    return label_scale * rate * expr(exposure)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Constant columns become 0."""
    column_stats = df.selectExpr(
        *(
            f"array(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), NULL))"
            for c in columns
        )
    ).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(columns, column_stats)
        }
    )


def fit_kmeans(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> Column:
    """Fit k-means and return a column expression for the index of the nearest centroid.

    Clusters are indexed in ascending order of their last feature. Duplicate points are first
    aggregated into one weighted point. An initialization that leaves a cluster empty is retried,
    so all ``k`` clusters are used if there are at least ``k`` distinct points.
    """
    points_df = materialize(df.groupBy(*feature_cols).agg(count("*").alias("weight")))
    sample_points = points_df.select(*feature_cols).take(k + 1)
    centroids = (
        sample_points
        if len(sample_points) <= k
        else _fit_centres(points_df, feature_cols, k, seed)
    )
    if not centroids:
        return lit(0)
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(feature_cols, centroid)
        )
        for centroid in sorted(centroids, key=lambda centroid: centroid[::-1])
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def _fit_centres(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> list[list[float]]:
    vectors_df = points_df.select(_to_feature_vector(feature_cols), "weight")
    kmeans = KMeans(k=k, weightCol="weight", tol=1e-3, maxIter=500)
    for attempt in range(_KMEANS_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_KMEANS_ATTEMPTS} attempts"
    )


def _to_feature_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(array(*columns)).alias("features")
