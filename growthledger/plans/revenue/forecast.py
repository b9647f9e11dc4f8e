"""Per-game MRR forecasts using a linear trend with multiplicative seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, month

from growthledger.functions.dates import calendar_months_between
from growthledger.functions.numbers import ratio
from growthledger.operators.evaluation import prediction_errors
from growthledger.operators.groups import join_group_stats, expand_with_overall_scope
from growthledger.operators.series import decompose_seasonality, fill_months
from growthledger.plans.revenue.payments import monthly_revenue, read_payments
from growthledger.sources.published import publish
from growthledger.sources.scratch import materialize, output_or_scratch

# At least two years are needed to compare every month of the year with a centred trend.
_SEASONALITY_TRAINING_MONTHS = 24
_GROWTH_TRAINING_MONTHS = 12
# Payment count at which a game's seasonal index has the same weight as the pooled index.
_SHRINKAGE_PRIOR_PAYMENTS = 1000


def mrr_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out: int = 3,
    months: int = 6,
) -> DataFrame:
    """Forecast each game's MRR from its trend and seasonality, to help plan for weak months.

    The last ``held_out`` months are excluded from training, so the forecast overlaps the actuals.
    The holdout error is published as ``mrr_forecast_error``. A game must have payments in each of
    the 24 months before the holdout period.
    """
    revenue = materialize(monthly_revenue(read_payments(spark, data_dir), "game_name"))
    cutoff = add_months(revenue.select(F.max("year_month")).scalar(), -held_out)
    horizon = (
        fit_growth_and_seasonality(revenue, cutoff)
        .selectExpr("*", f"explode(sequence(1, {months})) AS step")
        .withColumn("year_month", add_months(cutoff, "step"))
    )
    forecast = join_group_stats(
        horizon, revenue, ["game_name", "year_month"], "left"
    ).selectExpr(
        "game_name",
        "year_month",
        f"IF(step <= {held_out}, nvl(mrr, 0), NULL) AS actual_mrr",
        "greatest((level + growth * step) * seasons[month(year_month)], 0) AS forecast_mrr",
    )
    output_dir = output_or_scratch(spark, output_dir)
    forecast = publish(forecast, f"{output_dir}/mrr_forecast")
    scoped_forecast = expand_with_overall_scope(forecast, "game_name", "game")
    errors = prediction_errors(
        scoped_forecast, "actual_mrr", "forecast_mrr", ["scope", "game_name"]
    )
    publish(errors, f"{output_dir}/mrr_forecast_error")
    return forecast


def fit_growth_and_seasonality(revenue: DataFrame, cutoff: Column) -> DataFrame:
    """Fit each game's cutoff ``level``, monthly ``growth`` and 12 seasonal indexes (``seasons``).

    Seasonal indexes of small games are noisy, so they are shrunk towards the indexes pooled across
    all games. The linear trend is fitted to the last twelve months of seasonally adjusted MRR.
    """
    training_data = revenue.filter("game_name IS NOT NULL").filter(
        col("year_month") <= cutoff
    )
    series = fill_months(training_data, "year_month", ["game_name"])
    decomposed = decompose_seasonality(
        series, "year_month", "mrr", ["game_name"]
    ).withColumns(
        {
            "step": calendar_months_between(cutoff, "year_month"),
            "month_of_year": month("year_month"),
        }
    )
    per_month_of_year = decomposed.filter("trend > 0").groupBy("month_of_year")
    pooled_indexes = per_month_of_year.agg(
        ratio(F.sum("mrr"), F.sum("trend")).alias("common_index")
    )
    blended = join_group_stats(
        decomposed, pooled_indexes, ["month_of_year"], "left"
    ).selectExpr(
        "*",
        f"payments / (payments + {_SHRINKAGE_PRIOR_PAYMENTS}) AS weight",
        "weight * seasonal_index + (1 - weight) * common_index AS blend",
        "IF(blend > 0, blend, 1) AS season",
    )
    recent_filter = f"FILTER (WHERE step > -{_GROWTH_TRAINING_MONTHS})"
    models = blended.groupBy("game_name").agg(
        expr(
            f"count_if(payments > 0 AND step > -{_SEASONALITY_TRAINING_MONTHS}) AS paid_months"
        ),
        expr(f"regr_intercept(mrr / season, step) {recent_filter} AS level"),
        expr(f"regr_slope(mrr / season, step) {recent_filter} AS growth"),
        expr(
            f"map_from_entries(array_agg(struct(month_of_year, season)) {recent_filter}) AS seasons"
        ),
    )
    return models.filter(f"paid_months = {_SEASONALITY_TRAINING_MONTHS}").drop(
        "paid_months"
    )
