"""Annual compensation analysis. Outliers are retained, so medians are more reliable than means."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lit,
    ln,
    log10,
    log2,
    map_from_arrays,
    nanvl,
    split,
    trim,
)

from growthledger.functions.numbers import finite_or_null, ratio
from growthledger.functions.probability import Z_95
from growthledger.operators.distributions import box_summary, density
from growthledger.operators.frequencies import (
    QUARTILES,
    describe,
    finite_values,
    medians,
    quantiles,
    value_counts,
)
from growthledger.operators.groups import expand_with_overall_scope
from growthledger.operators.lookups import look_up
from growthledger.operators.ordering import sort_skewed, top_k
from growthledger.operators.profiling import all_present
from growthledger.operators.regression import fixed_effects_fit
from growthledger.operators.sketches import approximate_quantiles
from growthledger.plans.surveys.responses import (
    OPTION_SEPARATOR,
    PAY,
    learns_online,
    read_responses,
    uses_python,
    with_remote_flag,
    works_remotely,
)
from growthledger.sources.scratch import materialize

_PERMILLES = (25, 250, 500, 750, 975)


def pay_by_segment(responses: DataFrame) -> DataFrame:
    """Compute mean and median pay by ``country`` and ``uses_python``, excluding null keys."""
    valid_responses = responses.filter(
        "country IS NOT NULL AND uses_python IS NOT NULL"
    )
    return describe(valid_responses, PAY, ["country", "uses_python"]).selectExpr(
        "country",
        "uses_python",
        "row_count AS responses",
        "n",
        "mean AS mean_comp",
        "median AS median_comp",
    )


def best_paid(responses: DataFrame, count: int = 5) -> DataFrame:
    """Return pay and education for the top ``count`` responses by pay."""
    pay, order = _prepare_pay_ranking(responses)
    return top_k(pay, count, order).select("position", *pay.columns)


def compensation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median pay per country for Python users and non-users."""
    return pay_by_segment(
        read_responses(spark, data_dir).withColumn("uses_python", uses_python())
    )


def top_earners(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return pay and education for the highest-paid respondents."""
    return best_paid(read_responses(spark, data_dir), count)


def pay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay and education for all responses, sorted by pay descending with nulls last."""
    pay, order = _prepare_pay_ranking(read_responses(spark, data_dir))
    return sort_skewed(pay, order)


def pay_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total responses and responses that report pay, per country."""
    responses = read_responses(spark, data_dir)
    return responses.groupBy("country").agg(
        F.count("*").alias("responses"),
        count_if(all_present(responses, [PAY])).alias("with_pay"),
    )


def compensation_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay quartiles and median country-normalized pay per education level.

    Education and pay both vary by country. Dividing pay by the country median keeps country from
    confounding the effect of education.
    """
    pay = _relative_pay(read_responses(spark, data_dir), "ed_level")
    stacked = pay.filter("ed_level IS NOT NULL").selectExpr(
        "ed_level", "stack(2, false, value, true, relative) AS (is_relative, amount)"
    )
    quartiles = quantiles(
        finite_values(stacked, "amount", ["ed_level", "is_relative"]), QUARTILES
    )
    return quartiles.groupBy("ed_level").agg(
        *(
            expr(f"max(IF(is_relative, NULL, {name})) AS {name}")
            for name in ["n", *QUARTILES]
        ),
        expr("max(IF(is_relative, median, NULL)) AS median_relative_pay"),
    )


def compensation_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of country-normalized pay per programming language.

    A median of 1.1 means the language's users typically earn 10% more than their country's median.
    A response counts once for each language selected.
    """
    language_col = "language_have_worked_with"
    pay = _relative_pay(read_responses(spark, data_dir), language_col)
    languages = array_distinct(split(trim(language_col), f" *{OPTION_SEPARATOR} *"))
    exploded = pay.withColumn("language", explode(languages)).filter("language != ''")
    return quantiles(finite_values(exploded, "relative", ["language"]), QUARTILES)


def pay_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay premiums for Python use, remote work, online learning and experience.

    Regresses log pay on all four features, using complete cases and country-by-education fixed
    effects. ``premium_percent`` is reported with a 95% confidence interval. For experience, it is
    the premium per doubling of ``1 + work_exp``. These associations are not necessarily causal.
    """
    features = {
        "python": uses_python(),
        "remote_work": works_remotely(),
        "online_learning": learns_online(),
        "experience": log2(1 + finite_or_null("work_exp")),
    }
    strata = ["country", "ed_level"]
    model_input = read_responses(spark, data_dir).select(
        *strata,
        *(feature.cast("double").alias(name) for name, feature in features.items()),
        ln(finite_or_null(PAY)).alias("log_pay"),
    )
    return fixed_effects_fit(
        model_input.dropna(), list(features), "log_pay", strata
    ).selectExpr(
        "feature AS factor",
        "n",
        "100 * expm1(coefficient) AS premium_percent",
        f"100 * expm1(coefficient - {Z_95}D * standard_error) AS premium_low",
        f"100 * expm1(coefficient + {Z_95}D * standard_error) AS premium_high",
    )


def compensation_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for pay per country, including outlier counts."""
    return box_summary(finite_values(read_responses(spark, data_dir), PAY, ["country"]))


def compensation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of log10 pay for remote and non-remote workers."""
    positive_pay = with_remote_flag(read_responses(spark, data_dir)).filter(
        f"{PAY} > 0"
    )
    return density(value_counts(positive_pay, log10(PAY), ["is_remote"]))


def approx_compensation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay quantiles overall and per country in one pass, shuffling only sketches."""
    pay = finite_values(read_responses(spark, data_dir), PAY, ["country"])
    probabilities = [permille / 1000 for permille in _PERMILLES]
    scoped = expand_with_overall_scope(pay, "country", "country")
    estimates = approximate_quantiles(
        scoped, "value", probabilities, ["scope", "country"]
    )
    by_permille = explode(map_from_arrays(lit(list(_PERMILLES)), "estimates"))
    return estimates.select("*", by_permille.alias("permille", "estimate")).select(
        "scope", "country", "permille", "n", "estimate"
    )


def _relative_pay(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return finite pay as ``value`` and its ratio to the country median as ``relative``."""
    pay = finite_values(responses, PAY, ["country", *extra_cols])
    country_medians = materialize(medians(pay.drop(*extra_cols), "country_median"))
    joined = look_up(pay, country_medians, ["country"], "left")
    return joined.withColumn("relative", ratio("value", "country_median"))


def _prepare_pay_ranking(responses: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the projection and sort order for pay rankings, replacing NaN pay with null."""
    pay = responses.select("response_id", nanvl(PAY, lit(None)).alias(PAY), "ed_level")
    return pay, [
        desc_nulls_last(PAY),
        *map(asc_nulls_last, ["response_id", "ed_level"]),
    ]
