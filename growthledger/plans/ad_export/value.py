"""Correlation and regression analyses of conversion value, using all years of the export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from growthledger.functions.dates import parse_date
from growthledger.operators.correlation import correlation_extremes, correlation_matrix
from growthledger.operators.evaluation import prediction_errors
from growthledger.operators.groups import expand_with_overall_scope
from growthledger.operators.ranks import rank_correlations
from growthledger.operators.regression import (
    fit_least_squares,
    linear_fit,
    linear_fit_band,
)
from growthledger.operators.resampling import bootstrap_fit_band, uniform_sample
from growthledger.operators.robust import huber_fit
from growthledger.plans.ad_export.export import MEASURES, VALUE_CANDIDATES, read_export

_SCOPE_KEYS = ["scope", "campaign_name"]
_FEATURES = {
    "total_spend": "coef_spend",
    "total_impressions": "coef_impressions",
    "total_clicks": "coef_clicks",
}


def ad_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the export's measures, for the heat map."""
    return correlation_matrix(read_export(spark, data_dir), MEASURES)


def value_correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures most and least correlated with value, overall and per campaign."""
    # A placeholder row keeps the overall scope in the result even if the export is empty.
    overall = spark.sql("SELECT 'all' AS scope")
    scoped = _read_scoped_export(spark, data_dir).unionByName(
        overall, allowMissingColumns=True
    )
    return correlation_extremes(scoped, "total_value", VALUE_CANDIDATES, _SCOPE_KEYS)


def value_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's rank correlation with value, which is robust to outliers."""
    return rank_correlations(
        read_export(spark, data_dir), "total_value", VALUE_CANDIDATES
    )


def spend_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of value on spend, overall and per campaign."""
    return linear_fit(
        _read_scoped_export(spark, data_dir), "total_spend", "total_value", _SCOPE_KEYS
    )


def spend_value_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value-on-spend regression line and normal 95% confidence band at 100 points."""
    return linear_fit_band(read_export(spark, data_dir), "total_spend", "total_value")


def spend_value_bootstrap_band(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the value-on-spend regression line and bootstrap 95% confidence band at 100 points.

    Uses 1,000 resamples. The variance of value grows with spend (heteroscedasticity), which makes
    the normal band too narrow.
    """
    return bootstrap_fit_band(
        read_export(spark, data_dir), "total_spend", "total_value", seed=seed
    )


def spend_value_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample for the scatter plot, with the ``population`` size."""
    points = read_export(spark, data_dir).select(
        "ad_date", "campaign_name", "total_spend", "total_value"
    )
    points = points.filter("total_spend IS NOT NULL AND total_value IS NOT NULL")
    return uniform_sample(points, size, seed)


def robust_spend_value_fit(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Fit a Huber regression of value on spend per campaign, to limit the influence of outliers."""
    campaign_df = read_export(spark, data_dir).filter("campaign_name IS NOT NULL")
    return huber_fit(
        campaign_df, "total_spend", "total_value", ["campaign_name"], min_rows
    )


def ad_value_regression(
    spark: SparkSession, data_dir: str, test_from: int = 2022
) -> DataFrame:
    """Regress value on spend, impressions and clicks, and evaluate the model on later years.

    Returns one row. If the training data has no unique solution, only the counts are non-null.
    """
    df = read_export(spark, data_dir).select(
        parse_date("ad_date").alias("ad_date"), *_FEATURES, "total_value"
    )
    df = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in df.columns))
    is_test = col("ad_date") >= date(test_from, 1, 1).isoformat()
    train = df.filter(~is_test)
    test = df.filter(is_test)
    model = fit_least_squares(train, list(_FEATURES), "total_value")
    null_double = lit(None).cast("double")
    scored = test.withColumn("predicted", model.prediction() if model else null_double)
    return prediction_errors(scored, "total_value", "predicted").select(
        train.select(count("*")).scalar().alias("n_train"),
        col("n").alias("n_test"),
        (lit(model.intercept) if model else null_double).alias("intercept"),
        *(
            (lit(model.coefficients[feature]) if model else null_double).alias(name)
            for feature, name in _FEATURES.items()
        ),
        col("rmse").alias("test_rmse"),
        col("r2").alias("test_r2"),
    )


def _read_scoped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_with_overall_scope(
        read_export(spark, data_dir), "campaign_name", "campaign"
    )
