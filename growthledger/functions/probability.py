"""Tail probabilities and log probability mass functions for significance tests.

Spark SQL has no incomplete beta or gamma function. The tail functions call Apache Commons Math,
which ships with every Spark distribution, so no Python worker is needed. They are intended for
aggregated results with one row per test.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sqrt, try_reflect, when

from growthledger.functions.columns import ColumnOrName, as_column

# Standard normal critical value for a two-sided 95% interval.
Z_95 = 1.959964
# Probabilities and densities below this are reported as 0.
NEGLIGIBLE_PROBABILITY = 1e-12

# Above this threshold the beta function's argument is so close to 1 that it loses more precision
# than the corrected normal approximation (Abramowitz and Stegun 26.7.8).
_LARGE_DOF = 1e6


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability, or 1 for zero degrees of freedom."""
    dof = as_column(dof)
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, as_column(statistic) / 2
    )
    return when(dof == 0, 1.0).otherwise(p_value)


def normal_two_sided_p(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", lit(0.5), F.pow(z, 2.0) / 2
    )


def student_t_two_sided_p(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    t = as_column(t)
    dof = as_column(dof).cast("double")
    t_squared = t * t
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, lit(0.5)
    )
    z = t * (1 - 0.25 / dof) / sqrt(1 + t_squared / (2 * dof))
    return when(dof > _LARGE_DOF, normal_two_sided_p(z)).when(dof > 0, exact_p)


def poisson_log_pmf(count: str, mean: str) -> Column:
    """Return the Poisson log probability of ``count``; both arguments are SQL expressions.

    Large counts use the saddle-point form (Loader, 2000), which avoids subtracting huge
    log-factorials and so stays accurate for counts in the trillions.
    """
    k, m = f"double({count})", f"({mean})"
    return expr(f"""CASE
            WHEN {k} = 0 THEN -{m}
            WHEN {k} <= 20 THEN {k} * ln({m}) - {m} - ln(factorial(int({k})))
            ELSE ({k} - {m}) - {k} * log1p(({k} - {m}) / {m}) - ln(2 * pi() * {k}) / 2
                 - (1 / 12 - (1 / 360 - 1 / (1260 * {k} * {k})) / ({k} * {k})) / {k}
        END""")


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return try_reflect(java_class, lit(method), *double_args).cast("double")
