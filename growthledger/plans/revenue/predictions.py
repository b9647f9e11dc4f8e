"""Payer-level models: churn prediction, future value prediction and RFM clustering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    least,
    lit,
    lower,
    row_number,
    trim,
)

from growthledger.functions.dates import calendar_months_between
from growthledger.functions.numbers import MONEY, sum_money
from growthledger.operators.evaluation import (
    classification_quality,
    prediction_errors,
    top_share,
)
from growthledger.operators.frequencies import finite_values, quantiles
from growthledger.operators.groups import join_group_stats
from growthledger.operators.learning import (
    MAX_ITERATIONS,
    fit_glm,
    fit_kmeans,
    standardize,
)
from growthledger.operators.series import with_run_length
from growthledger.plans.revenue.payments import (
    AMOUNT,
    closing_month,
    monthly_revenue,
    payer_history_window,
    read_payments,
    read_profiles,
)
from growthledger.sources.published import publish
from growthledger.sources.scratch import materialize, output_or_scratch

# Log-transform counts and amounts so one very large shared account cannot dominate the coefficients.
_CHURN_FEATURES = {
    "log_payments": "ln(payments)",
    "log_mrr": "ln(1 + greatest(mrr, 0))",
    "log_run": "ln(run_months)",
    "log_paid_months": "ln(paid_months)",
    "log_tenure": "ln(1 + tenure)",
    "log_usual_payments": "ln(payments_so_far / paid_months)",
    "is_new": "double(tenure = 0)",
    "season_sine": "sin(month(year_month) * pi() / 6)",
    "season_cosine": "cos(month(year_month) * pi() / 6)",
    "older_device": "double(has_older_device_model IS TRUE)",
    "decades_over_30": "IF(age BETWEEN 5 AND 100, age - 30, 0) / 10",
}
# Future value is modelled as a multiple of the payer's average spend per paid month.
_AVG_MONTHLY_SPEND = "1 + greatest(double(past_value), 0) / paid_months"
_VOLUME_FEATURES = {
    "log_value": "ln(1 + greatest(past_value, 0))",
    "log_recent_value": "ln(1 + greatest(recent_value, 0))",
    "log_payments": "ln(1 + payments)",
    "log_latest_payments": "ln(1 + latest_payments)",
}
_VALUE_FEATURES = {
    **_VOLUME_FEATURES,
    "log_months_away": "ln(1 + months_away)",
    "log_paid_months": "ln(1 + paid_months)",
    "log_tenure": "ln(1 + tenure)",
    "is_paying": "double(months_away = 0)",
    "older_device": "double(has_older_device_model IS TRUE)",
}
_CLUSTER_COORDINATES = {
    "recency": "double(months_away)",
    "frequency": "ln(1 + payments)",
    "value": "ln(1 + greatest(ltv, 0))",
}
# Pseudo-count, in payer-months, for smoothing each language's churn rate towards the overall rate.
_LANGUAGE_PRIOR = 200
# Lag of each training snapshot, in months before the latest possible one. Using one snapshot per
# quarter avoids seasonal bias.
_SNAPSHOT_LAGS = (0, 3, 6, 9)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backtest: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each payer's probability of not paying next month, to target retention offers.

    Trains a logistic regression on all earlier payer-months. With ``backtest``, the closing month
    is held out: the previous month's payers are scored and evaluation metrics are published as
    ``churn_quality``. Otherwise the closing month's payers are scored and ``churned`` is null.
    Nothing is published if the fit does not converge.
    """
    months_left = col("months_left")
    scoring_offset = 1 if backtest else 0
    examples = materialize(
        _build_churn_examples(read_payments(spark, data_dir))
        .filter(months_left >= scoring_offset)
        .join(read_profiles(spark, data_dir), "user_id", "left")
        .withColumn("language", lower(trim("language")))
    ).withColumns({name: expr(sql) for name, sql in _CHURN_FEATURES.items()})
    is_training = months_left > scoring_offset
    examples = _with_language_target_encoding(examples, examples.filter(is_training))

    feature_cols = [*_CHURN_FEATURES, "language_churn"]
    probability = fit_glm(
        examples.filter(is_training),
        feature_cols,
        "churned",
        "binomial",
        max_iterations=max_iterations,
    )
    scores = examples.filter(months_left == scoring_offset).select(
        "user_id", "churned", probability.alias("churn_probability")
    )
    output_dir = output_or_scratch(spark, output_dir)
    scores = publish(scores, f"{output_dir}/churn_prediction")
    if backtest:
        metrics = classification_quality(scores, "churned", "churn_probability")
        publish(metrics, f"{output_dir}/churn_quality")
    return scores


def future_value_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 6,
    backtest: bool = True,
    level_off_at: float = 0.995,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each payer's spend over ``horizon`` months, as a forward-looking lifetime value.

    Trains a Poisson regression on snapshots whose label windows end before the prediction period.
    With ``backtest``, that period is the last months of the data and evaluation metrics are
    published as ``future_value_quality``. Otherwise it is in the future and ``actual_value`` is null.

    The prediction is a multiple of the payer's average monthly spend. Volume features and sample
    weights are winsorized at the ``level_off_at`` quantile of the training set, so a very large
    shared account counts as a single high spender. Spend above the cap is not modelled and is
    extrapolated at its trailing three-month run rate. Raises an error if the fit does not
    converge.
    """
    cutoff = horizon if backtest else 0
    cutoffs = [cutoff, *(cutoff + horizon + lag for lag in _SNAPSHOT_LAGS)]
    snapshots = _value_snapshots(read_payments(spark, data_dir), cutoffs, horizon)
    with_profiles = materialize(
        snapshots.join(read_profiles(spark, data_dir), "user_id", "left")
    )
    examples = with_profiles.withColumns(
        {name: expr(sql) for name, sql in _VALUE_FEATURES.items()}
    )
    is_training = col("cutoff") > cutoff
    avg_spend = expr(_AVG_MONTHLY_SPEND)
    examples = _winsorize_features(
        examples.withColumn("say", avg_spend), is_training, level_off_at
    )

    training = examples.filter(is_training).withColumn(
        "spend", expr("greatest(actual_value, 0)")
    )
    feature_cols = list(_VALUE_FEATURES)
    glm_forecast = fit_glm(
        training,
        feature_cols,
        "spend",
        "poisson",
        _AVG_MONTHLY_SPEND,
        "say",
        max_iterations,
    )
    run_rate_forecast = horizon * expr("greatest(recent_value, 0) / 3")
    prediction = run_rate_forecast + (glm_forecast - run_rate_forecast) * (
        col("say") / avg_spend
    )
    scores = examples.filter(f"cutoff = {cutoff}").select(
        "user_id",
        "past_value",
        expr("IF(cutoff > 0, actual_value, NULL) AS actual_value"),
        prediction.alias("predicted_value"),
    )
    output_dir = output_or_scratch(spark, output_dir)
    scores = publish(scores, f"{output_dir}/future_value_prediction")
    if backtest:
        errors = prediction_errors(scores, "actual_value", "predicted_value")
        top_quintile_share = top_share(scores, "actual_value", "predicted_value", 0.2)
        publish(
            join_group_stats(errors, top_quintile_share, by=[]),
            f"{output_dir}/future_value_quality",
        )
    return scores


def payer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster payers by recency, frequency and monetary value; cluster 0 has the lowest value.

    Each cluster's size and centroid, in standardized and original units, are published as
    ``cluster_centres``.
    """
    payments = read_payments(spark, data_dir)
    payers = payments.groupBy("user_id").agg(
        F.max("payment_date").alias("last_paid"),
        count("*").alias("payments"),
        sum_money(AMOUNT).alias("ltv"),
    )
    recency = calendar_months_between("last_paid", closing_month(payments)).alias(
        "months_away"
    )
    payers = materialize(payers.select("user_id", recency, "payments", "ltv"))
    feature_cols = list(_CLUSTER_COORDINATES)
    features = payers.withColumns(
        {name: expr(sql) for name, sql in _CLUSTER_COORDINATES.items()}
    )
    features = standardize(features, feature_cols)
    clustered = features.withColumn("cluster", fit_kmeans(features, feature_cols, k))
    centroids = clustered.groupBy("cluster").agg(
        count("*").alias("users"),
        *(avg(name).alias(name) for name in feature_cols),
        *(
            avg(name).cast("double").alias(f"mean_{name}")
            for name in payers.columns[1:]
        ),
    )
    publish(centroids, f"{output_or_scratch(spark, output_dir)}/cluster_centres")
    return clustered.drop(*feature_cols)


def _build_churn_examples(payments: DataFrame) -> DataFrame:
    """Build one example per payer-month, with point-in-time features and a ``churned`` label."""
    payer_window = payer_history_window()
    cumulative_window = payer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    payer_months = with_run_length(
        monthly_revenue(payments, "user_id"), "year_month", ["user_id"]
    )
    with_features = payer_months.withColumns(
        {
            "paid_months": row_number().over(payer_window),
            "payments_so_far": F.sum("payments").over(cumulative_window),
            "tenure": calendar_months_between(
                first("year_month").over(cumulative_window), "year_month"
            ),
            "next_month": lead("year_month").over(payer_window),
            "months_left": calendar_months_between(
                "year_month", closing_month(payments)
            ),
        }
    )
    return with_features.selectExpr(
        "* EXCEPT (next_month)",
        "IF(months_left > 0, NOT next_month <=> add_months(year_month, 1), NULL) AS churned",
    )


def _with_language_target_encoding(
    examples: DataFrame, training: DataFrame
) -> DataFrame:
    """Add each language's smoothed churn rate minus the overall rate; 0 for unseen languages.

    Target encoding needs only one feature, regardless of the number of languages.
    """
    churned = col("churned").cast("double")
    counts = materialize(
        training.groupBy("language").agg(
            count("*").alias("n"), F.sum(churned).alias("lost")
        )
    )
    overall_rate = counts.select(F.sum("lost") / F.sum("n")).scalar()
    excess_rate = (col("lost") - overall_rate * col("n")) / (col("n") + _LANGUAGE_PRIOR)
    encodings = counts.select("language", excess_rate.alias("language_churn"))
    return join_group_stats(examples, encodings, ["language"], "left").fillna(
        0, ["language_churn"]
    )


def _winsorize_features(
    examples: DataFrame, is_training: Column, quantile: float
) -> DataFrame:
    """Cap the volume features and the sample weight (``say``) at their training-set ``quantile``."""
    unpivoted = examples.filter(is_training).unpivot(
        [], [*_VOLUME_FEATURES, "say"], "feature", "amount"
    )
    upper_bounds = quantiles(
        finite_values(unpivoted, "amount", ["feature"]), {"ceiling": quantile}
    )
    return examples.withColumns(
        {
            row.feature: least(row.feature, lit(row.ceiling))
            for row in upper_bounds.collect()
        }
    )


def _value_snapshots(
    payments: DataFrame, cutoffs: list[int], horizon: int
) -> DataFrame:
    """Snapshot each payer ``cutoff`` months before the closing month, labelled with later spend."""
    months_left = calendar_months_between("year_month", closing_month(payments))
    # Repartition by user before exploding the cutoffs to avoid shuffling the replicated rows.
    payer_months = (
        monthly_revenue(payments, "user_id")
        .withColumn("months_left", months_left)
        .repartition("user_id")
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("ago", expr("months_left - cutoff"))
        .filter(f"ago >= -{horizon}")
    )
    snapshots = payer_months.groupBy("user_id", "cutoff").agg(
        expr("min(IF(ago >= 0, ago, NULL)) AS months_away"),
        expr("max(ago) AS tenure"),
        expr("count_if(ago >= 0) AS paid_months"),
        expr("sum(IF(ago >= 0, payments, 0)) AS payments"),
        expr("sum(IF(ago = 0, payments, 0)) AS latest_payments"),
        expr("sum(IF(ago BETWEEN 0 AND 2, double(mrr), 0)) AS recent_value"),
        expr(f"CAST(sum(IF(ago >= 0, mrr, 0)) AS {MONEY}) AS past_value"),
        expr(f"CAST(sum(IF(ago < 0, mrr, 0)) AS {MONEY}) AS actual_value"),
    )
    return snapshots.filter("paid_months > 0")
