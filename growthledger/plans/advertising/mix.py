"""Marketing mix model of ad effects on revenue and new payers, net of trend and seasonality.

Spark aggregates payments and ads to one row per day. A small regression is then fitted for each
combination of outcome and adstock half-life, and the fit with the lowest holdout error is selected
per outcome. The estimates are associations, not causal effects: spend gets credit even if it only
tracks demand more closely than the seasonality features do.
"""

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lit,
    unix_date,
)

from growthledger.functions.dates import month_start
from growthledger.functions.numbers import total
from growthledger.plans.advertising.platforms import read_ads
from growthledger.plans.revenue.payments import AMOUNT, read_payments

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLATFORMS = ["facebook", "google"]
_OUTCOMES = ["mrr", "new_paid_users"]
_COMPONENTS = ["growth", "season", *_PLATFORMS, "unexplained"]
# Candidate adstock half-lives, in days.
_HALF_LIVES = [1, 3, 7, 14, 28]
_HOLDOUT_FRACTION = 0.2
_YEARLY_FOURIER_ORDER = 3
# A revenue gap longer than this many days ends a trading period.
_MAX_GAP_DAYS = 31
_DAYS_PER_YEAR = 365.25
_FIT_SCHEMA = """outcome string, half_life_days int, day int, held_out_error double,
    baseline_error double, component string, contribution double, standard_error double"""


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly MRR and new payers into trend, seasonality, per-platform ads and residual.

    A month's contributions sum to its actual value, and their changes sum to its actual change.
    ``held_out_error`` is the absolute error as a fraction of actuals (WAPE) on the last 20% of
    days, with the model trained on the earlier days only. Each platform's contribution has a
    ``standard_error`` that assumes independent daily noise; a contribution within two standard
    errors of zero may be due to chance. ``baseline_error`` is the holdout error using only trend
    and seasonality, and ``ads_help`` indicates whether the full model beats it. If it does not,
    the decomposition should not be used for budgeting.

    The model is fitted on the observed days of the longest trading period. Anything outside that
    period, such as a row with an outlier date, is assigned to the ``unexplained`` component.
    """
    daily_totals = _daily_series(
        read_payments(spark, data_dir), read_ads(spark, data_dir)
    )
    return fit_media_mix_model(daily_totals)


def fit_media_mix_model(daily_totals: DataFrame) -> DataFrame:
    """Fit the model on one row per observed ``day`` with both outcomes and per-platform spend."""
    candidates = (
        daily_totals.withColumn("trading", col("mrr") != 0)
        .unpivot(["day", "trading", *_PLATFORMS], _OUTCOMES, "outcome", "actual")
        .withColumn("half_life_days", explode(lit(_HALF_LIVES)))
    )
    fits = candidates.groupBy("outcome", "half_life_days").applyInPandas(
        _decompose, _FIT_SCHEMA
    )
    error_window = Window.partitionBy("outcome").orderBy(
        "held_out_error", "half_life_days"
    )
    best_fits = fits.withColumn("place", F.rank().over(error_window)).where("place = 1")
    month = month_start(date_from_unix_date("day")).alias("year_month")
    fit_cols = ["half_life_days", "held_out_error", "baseline_error"]
    contributions = best_fits.groupBy("outcome", month, "component", *fit_cols).agg(
        expr("nvl(held_out_error < baseline_error - 1e-9, false) AS ads_help"),
        *(F.sum(name).alias(name) for name in ("contribution", "standard_error")),
    )
    month_window = Window.partitionBy("outcome", "component").orderBy("year_month")
    return contributions.withColumn(
        "change", col("contribution") - lag("contribution").over(month_window)
    )


def _daily_series(payments: DataFrame, ads: DataFrame) -> DataFrame:
    revenue = payments.select(
        col("payment_date").alias("date"), col(AMOUNT).alias("mrr")
    )
    new_payers = payments.groupBy("user_id").agg(
        F.min("payment_date").alias("date"), lit(1).alias("new_paid_users")
    )
    spend = ads.where("ad_date IS NOT NULL").selectExpr(
        "ad_date AS date",
        *(f"IF(platform = '{name}', spend, 0) AS {name}" for name in _PLATFORMS),
    )
    combined = revenue.unionByName(new_payers, allowMissingColumns=True).unionByName(
        spend, allowMissingColumns=True
    )
    return combined.groupBy(unix_date("date").alias("day")).agg(
        *(total(name).cast("double").alias(name) for name in _OUTCOMES + _PLATFORMS)
    )


def _decompose(series: pd.DataFrame) -> pd.DataFrame:
    """Fit one outcome at one half-life and return daily contributions per component."""
    series = series.sort_values("day", ignore_index=True)
    period = _select_main_period(series)
    actual = period["actual"].to_numpy()
    terms, components = _build_design_matrix(period)
    is_media = np.isin(components, _PLATFORMS)

    effects = np.zeros((len(series), len(components)))
    effects[period.index] = terms * _fit_constrained_least_squares(
        terms, actual, is_media
    )
    contributions = {
        name: effects[:, components == name].sum(axis=1) for name in _COMPONENTS
    }
    contributions["unexplained"] = series["actual"].to_numpy() - effects.sum(axis=1)
    residuals = contributions["unexplained"][period.index]
    std_errors = {
        name: pd.Series(
            _effect_standard_errors(terms, components == name, residuals), period.index
        )
        for name in _PLATFORMS
    }
    daily_fit = series[["outcome", "half_life_days", "day"]].assign(
        held_out_error=_holdout_error(terms, actual, is_media),
        baseline_error=_holdout_error(terms[:, ~is_media], actual, is_media[~is_media]),
    )
    return pd.concat(
        daily_fit.assign(
            component=name,
            contribution=contribution,
            standard_error=std_errors.get(name, np.nan),
        )
        for name, contribution in contributions.items()
    )


def _select_main_period(series: pd.DataFrame) -> pd.DataFrame:
    """Return the period with the most trading days, or all rows if there are no trading days."""
    trading_days = series["day"][series["trading"]]
    if trading_days.empty:
        return series
    period_ids = (trading_days.diff() > _MAX_GAP_DAYS).cumsum()
    longest_period = trading_days[period_ids == period_ids.mode().max()]
    return series[series["day"].between(longest_period.min(), longest_period.max())]


def _holdout_error(
    terms: np.ndarray, actual: np.ndarray, is_media: np.ndarray
) -> float:
    n_train = len(actual) - int(len(actual) * _HOLDOUT_FRACTION)
    forecast = terms[n_train:] @ _fit_constrained_least_squares(
        terms[:n_train], actual[:n_train], is_media
    )
    holdout_total = np.abs(actual[n_train:]).sum()
    return (
        np.abs(forecast - actual[n_train:]).sum() / holdout_total
        if holdout_total
        else np.nan
    )


def _build_design_matrix(series: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and the component label of each column."""
    days = series["day"].to_numpy()
    years = (days - days[0]) / _DAYS_PER_YEAR
    daily_spend = (
        series.set_index("day")[_PLATFORMS]
        .reindex(range(days[0], days[-1] + 1))
        .fillna(0)
    )
    adstock = (
        daily_spend.clip(lower=0).ewm(halflife=series["half_life_days"].iloc[0]).mean()
    )
    terms = [("growth", np.ones(len(series))), ("growth", years)]
    for feature in _seasonality_features(days, years):
        # The trend interaction lets seasonal amplitude scale with business growth.
        terms += [("season", feature), ("season", feature * years)]
    for platform in _PLATFORMS:
        platform_adstock = adstock[platform].loc[days]
        # The square root models diminishing returns on spend.
        terms.append(
            (
                platform,
                np.sqrt(platform_adstock.to_numpy() / (platform_adstock.max() or 1)),
            )
        )
    components, columns = zip(*terms)
    return np.column_stack(columns), np.array(components)


def _seasonality_features(days: np.ndarray, years: np.ndarray) -> Iterator[np.ndarray]:
    """Yield weekly, monthly and yearly seasonality features, each with approximately zero mean.

    Budgets follow the same calendar as demand, so any omitted seasonality would be attributed to
    ads. A seasonal cycle can only be separated from the trend once it has repeated.
    """
    dates = days.astype("datetime64[D]")
    months = dates.astype("datetime64[M]")
    if years[-1] >= 0.25:
        yield from ((days % 7 == weekday) - 1 / 7 for weekday in range(6))
        mid_month_offset = (dates - months).astype(int) / 29.5 - 0.5
        yield from (mid_month_offset, mid_month_offset**2 - 1 / 12)
    if years[-1] >= 2:
        yield from ((months.astype(int) % 12 == month) - 1 / 12 for month in range(11))
        for harmonic, trig_func in product(
            range(1, _YEARLY_FOURIER_ORDER + 1), (np.sin, np.cos)
        ):
            yield trig_func(2 * np.pi * harmonic * years)


def _effect_standard_errors(
    terms: np.ndarray, term_mask: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return daily standard errors of one term's effect; NaN if it is collinear with the others."""
    term = terms[:, term_mask].ravel()
    other_terms = terms[:, ~term_mask]
    weights, _, rank, _ = np.linalg.lstsq(other_terms, term, rcond=None)
    term_rss = np.square(term - other_terms @ weights).sum()
    dof = len(term) - rank - 1
    if term_rss < 1e-12 or dof < 1:
        return term * np.nan
    return term * np.sqrt(np.square(residuals).sum() / dof / term_rss)


def _fit_constrained_least_squares(
    terms: np.ndarray, actual: np.ndarray, is_media: np.ndarray
) -> np.ndarray:
    """Fit least squares with non-negative media weights by searching all subsets of platforms."""
    feasible_solutions = []
    for included in product([False, True], repeat=is_media.sum()):
        column_mask = ~is_media
        column_mask[is_media] = included
        weights = np.zeros(len(column_mask))
        weights[column_mask] = np.linalg.lstsq(
            terms[:, column_mask], actual, rcond=None
        )[0]
        if (weights[is_media] >= 0).all():
            feasible_solutions.append(weights)
    return min(
        feasible_solutions,
        key=lambda weights: np.square(terms @ weights - actual).sum(),
    )
