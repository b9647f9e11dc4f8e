"""Evaluation metrics for classification, ranking and regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from growthledger.functions.numbers import ratio
from growthledger.operators.ordering import with_running_totals


def classification_quality(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute binary classification metrics as a single row.

    Returns ``n``, ``positive_share``, ``mean_probability``, ``brier_score`` and exact ``auc``. ROC
    AUC is the probability that a positive row scores above a negative one, counting ties as 0.5.
    """
    scores_df = df.groupBy(col(probability_col).alias("score")).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked_df = with_running_totals(scores_df, ["score"], ["negatives"])
    return ranked_df.selectExpr(
        "nvl(sum(positives + negatives), 0) AS n",
        "try_divide(sum(positives), n) AS positive_share",
        "try_divide(sum(score * (positives + negatives)), n) AS mean_probability",
        "try_divide(sum(positives * pow(1 - score, 2) + negatives * score * score), n)"
        " AS brier_score",
        "try_divide(sum(positives * (running_negatives - negatives / 2)),"
        " double(sum(positives)) * sum(negatives)) AS auc",
    )


def top_share(
    df: DataFrame, actual_col: str, prediction_col: str, fraction: float
) -> DataFrame:
    """Compute the share of total actual value in the top ``fraction`` of rows by prediction.

    Returns a single row with ``top_share``. Rows tied at the cutoff are prorated.
    """
    scores_df = df.groupBy(prediction_col).agg(
        count("*").alias("size"), F.sum(actual_col).cast("double").alias("amount")
    )
    ranked_df = with_running_totals(
        scores_df, [prediction_col], ["size"], descending=True
    )
    remaining_rows_sql = f"ceil({fraction} * total_size) - (running_size - size)"
    top_amount = expr(
        f"sum(amount * greatest(least(({remaining_rows_sql}) / size, 1), 0))"
    )
    return ranked_df.select(ratio(top_amount, F.sum("amount")).alias("top_share"))


def prediction_errors(
    df: DataFrame, actual_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics per group, ignoring rows with a null actual value.

    Returns ``n``, ``rmse``, ``r2``, ``relative_error`` (total absolute error divided by total
    actual value) and ``predicted_share`` (total prediction divided by total actual value).
    """
    pairs_df = df.filter(col(actual_col).isNotNull()).select(
        *by, col(actual_col).cast("double").alias("y"), col(prediction_col).alias("fit")
    )
    mse_sql = "avg((y - fit) * (y - fit))"
    return pairs_df.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"sqrt({mse_sql}) AS rmse"),
        expr(f"IF(min(y) < max(y), 1 - {mse_sql} / var_pop(y), NULL) AS r2"),
        ratio(expr("sum(abs(y - fit))"), F.sum("y")).alias("relative_error"),
        ratio(F.sum("fit"), F.sum("y")).alias("predicted_share"),
    )
