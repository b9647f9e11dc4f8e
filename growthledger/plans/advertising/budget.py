"""Ad budget reallocation based on marginal return.

Each campaign's value is modeled as proportional to ``spend ** elasticity``, with elasticity below
1. The optimal allocation of a fixed budget then equalizes marginal returns across campaigns,
subject to a limit on each campaign's spend change.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_sub,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    median,
    when,
)

from growthledger.functions.numbers import total
from growthledger.plans.advertising.campaigns import read_campaign_totals
from growthledger.sources.scratch import cached, materialize

_MIN_ELASTICITY, _MAX_ELASTICITY = 0.1, 0.9
# Initial estimate, and the fallback when no campaign's spend varies.
_DEFAULT_ELASTICITY = 0.5
# Variation in log spend required before a campaign's own slope outweighs the pooled slope.
_PRIOR_STRENGTH = 5.0
# Grid-search the common marginal return between e^-50 and e^50, narrowing the grid on each pass.
_LOG_RETURN_LIMIT = 50.0
_GRID_STEPS = 32
_PASSES = 3


def budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    max_change: float = 0.5,
    since: str | None = None,
    budget_days: int = 28,
    idle_days: int = 7,
) -> DataFrame:
    """Propose spend per active campaign to maximize value for the same total budget.

    The budget is their spend in the last ``budget_days`` of the data, or from ``since``
    (``yyyy-MM-dd``) onward. Campaigns with no spend in the last ``idle_days`` are considered ended
    and get no budget. Response curves are fitted on the full history.

    Spend changes are capped at the fraction ``max_change``, because the curves are only reliable
    near observed spend levels. Amounts are in cents.
    """
    with cached(read_campaign_totals(spark, data_dir, "ad_date")) as daily_totals:
        ad_date = col("ad_date")
        end_date = lit(_last_active_spend_date(daily_totals)).cast("date")

        def in_last_days(num_days: int) -> Column:
            return ad_date.between(date_sub(end_date, num_days - 1), end_date)

        in_budget_period = (
            ad_date >= date.fromisoformat(since) if since else in_last_days(budget_days)
        )
        curves = fit_response_curves(
            daily_totals,
            in_budget_period,
            in_last_days(idle_days) & (col("total_spend") > 0),
        )
    return reallocate_budget(curves, max_change)


def fit_response_curves(
    daily_totals: DataFrame,
    in_budget_period: Column | None = None,
    is_active: Column | None = None,
) -> DataFrame:
    """Compute ``current_spend``, ``current_value`` and ``elasticity`` per campaign.

    ``in_budget_period`` selects the days included in the current totals. These totals are 0 for
    campaigns with no day matching ``is_active``.

    Elasticity is estimated with one Fisher scoring step of a Poisson regression of value on log
    spend, starting from square-root returns. Unlike a log-log fit, this includes zero-value days.
    The less a campaign's spend varies, the more its estimate is shrunk toward the pooled estimate.
    """

    def weighted_mean_sql(value: str, weight: str) -> str:
        return (
            f"try_divide(sum({weight} * {value}), sum(nvl2({value}, {weight}, NULL)))"
        )

    is_running = lit(True) if is_active is None else bool_or(is_active)
    log_spend = "ln(total_spend)"
    expected = f"pow(greatest(total_spend, 0), {_DEFAULT_ELASTICITY})"
    moments = daily_totals.groupBy("campaign_name").agg(
        when(is_running, total("total_spend", in_budget_period))
        .otherwise(0)
        .alias("current_spend"),
        when(is_running, total("total_value", in_budget_period))
        .otherwise(0)
        .alias("current_value"),
        expr(f"count({log_spend}) AS n"),
        expr(
            f"{weighted_mean_sql(log_spend, 'greatest(total_value, 0)')} AS earned_at"
        ),
        expr(f"{weighted_mean_sql(log_spend, expected)} AS expected_at"),
        expr(
            f"{weighted_mean_sql(f'pow({log_spend}, 2)', expected)} AS expected_square"
        ),
    )
    campaigns = materialize(
        moments.selectExpr(
            "campaign_name",
            "current_spend",
            "current_value",
            "nvl2(earned_at, n * greatest(expected_square - pow(expected_at, 2), 0), 0) AS sxx",
            f"{_DEFAULT_ELASTICITY} * sxx + nvl(n * (earned_at - expected_at), 0) AS sxy",
        )
    )
    pooled_elasticity = campaigns.selectExpr(
        f"IF(sum(sxx) > 1e-6, sum(sxy) / sum(sxx), {_DEFAULT_ELASTICITY})"
    ).first()[0]
    shrunk_elasticity = f"(sxy + {_PRIOR_STRENGTH} * {pooled_elasticity!r}D) / (sxx + {_PRIOR_STRENGTH})"
    return campaigns.selectExpr(
        "* EXCEPT (sxx, sxy)",
        f"greatest(least({shrunk_elasticity}, {_MAX_ELASTICITY}), {_MIN_ELASTICITY}) AS elasticity",
    )


def reallocate_budget(curves: DataFrame, max_change: float) -> DataFrame:
    """Add ``proposed_spend``, ``expected_value`` and ``marginal_return`` to the response curves."""
    if not 0 <= max_change < 1:
        raise ValueError("max_change must be at least 0 and below 1")

    def spend_multiplier(log_return: Column) -> Column:
        """Return the bounded spend multiplier for a target log marginal return."""
        current_log_return = expr(
            "ln(try_divide(elasticity * current_value, current_spend))"
        )
        # Zero-value campaigns rank last and retain budget only when the others reach their caps.
        current_log_return = greatest(current_log_return, lit(1 - _LOG_RETURN_LIMIT))
        unconstrained = exp((current_log_return - log_return) / (1 - col("elasticity")))
        clamped = greatest(
            least(unconstrained, lit(1 + max_change)), lit(1 - max_change)
        )
        return when(col("current_spend") > 0, clamped).otherwise(1.0)

    overspend = F.sum((spend_multiplier(col("log_return")) - 1) * col("current_spend"))
    (low, overspend_low), (high, overspend_high) = (-_LOG_RETURN_LIMIT, 0.0), (
        _LOG_RETURN_LIMIT,
        0.0,
    )
    for _ in range(_PASSES):
        grid = [
            low + (high - low) * step / _GRID_STEPS for step in range(_GRID_STEPS + 1)
        ]
        candidates = curves.withColumn(
            "log_return", explode(expr(f"array{tuple(grid)}"))
        )
        results = (
            candidates.groupBy(col("log_return").cast("double"))
            .agg(overspend)
            .collect()
        )
        low, overspend_low = max(
            (row for row in results if row[1] >= 0), default=(low, overspend_low)
        )
        high, overspend_high = min(
            (row for row in results if row[1] < 0), default=(high, overspend_high)
        )

    # Interpolate between the two bracketing allocations to match the budget exactly.
    weight = overspend_low / (overspend_low - overspend_high) if overspend_low else 0.0
    scale = (1 - weight) * spend_multiplier(lit(low)) + weight * spend_multiplier(
        lit(high)
    )
    return curves.withColumn("scale", scale).selectExpr(
        "* EXCEPT (scale)",
        "current_spend * scale AS proposed_spend",
        "current_value * pow(scale, elasticity) AS expected_value",
        "IF(current_spend > 0, elasticity * expected_value / proposed_spend, NULL)"
        " AS marginal_return",
    )


def _last_active_spend_date(daily_totals: DataFrame) -> date | None:
    """Return the last date with at least 10% of the median daily spend, to skip outlier dates."""
    by_date = daily_totals.filter("ad_date IS NOT NULL AND total_spend > 0").groupBy(
        "ad_date"
    )
    daily_spend = by_date.agg(F.sum("total_spend").alias("spend"))
    median_spend = daily_spend.select(median("spend")).scalar()
    return (
        daily_spend.filter(10 * col("spend") >= median_spend)
        .select(F.max("ad_date"))
        .first()[0]
    )
