"""Significance tests, run for any number of groups in one job.

Rows are first aggregated to moments or cell counts. P-values below 1e-12 are reported as 0, and
undefined statistics are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    when,
)

from growthledger.functions.columns import ColumnOrName
from growthledger.functions.numbers import finite_or_null, total, zero_if_below
from growthledger.functions.probability import (
    NEGLIGIBLE_PROBABILITY,
    chi_square_tail,
    poisson_log_pmf,
    student_t_two_sided_p,
)
from growthledger.operators.groups import join_group_stats, repartition_for_compute

ALPHA = 0.05
CELLS = ("a0", "a1", "b0", "b1")

# Relative tolerance within which a table's probability ties with that of the observed table.
_FISHER_TIE_TOLERANCE = 1e-7
_FISHER_TABLES_PER_BLOCK = 10_000


def arm_labels(arms: Sequence[str]) -> dict[str, str]:
    """Map ``a`` to the control label and ``b`` to the treatment label."""
    if isinstance(arms, str) or len(arms) != 2 or arms[0] == arms[1]:
        raise ValueError(f"arms must be two different labels, not {arms!r}")
    return dict(zip("ab", arms))


def is_significant(
    p_value: ColumnOrName, alpha: float = ALPHA, places: int = 12
) -> Column:
    """Return whether the p-value is strictly below ``alpha``, or null if the p-value is null.

    Small tables can give p-values of exactly alpha. Rounding stops float error from flipping those.
    """
    return F.round(p_value, places) < alpha


def with_p_value(df: DataFrame, tail_probability: Column) -> DataFrame:
    """Add a tail probability as ``p_value``, evaluating it once and setting negligible values to 0."""
    with_p_value_df = df.withColumn("p_value", tail_probability)
    return with_p_value_df.withColumn(
        "p_value", zero_if_below("p_value", NEGLIGIBLE_PROBABILITY)
    )


def t_test(
    df: DataFrame,
    arm_col: str,
    value_col: str,
    arms: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Student's two-sided, pooled-variance t-test on the mean difference ``arms[0] - arms[1]``.

    Returns ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``t``, ``dof`` and ``p_value`` per group.
    """
    arm_values = [
        when(col(arm_col) == label, finite_or_null(value_col)).alias(arm)
        for arm, label in arm_labels(arms).items()
    ]
    # Merging partial variances introduces rounding error, so detect constant arms with min = max.
    sum_of_squares = " + ".join(
        f"IF(min({arm}) = max({arm}), 0, var_pop({arm}) * count({arm}))" for arm in "ab"
    )
    grouped = df.select(*by, *arm_values).groupBy(*by)
    return _pooled_t_test(
        grouped.agg(
            *(count(arm).alias(f"n_{arm}") for arm in "ab"),
            *(avg(arm).alias(f"mean_{arm}") for arm in "ab"),
            expr(sum_of_squares).alias("squares"),
        )
    )


def covariate_adjusted_test(
    df: DataFrame,
    treatment_col: str,
    value_col: str,
    covariate_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Estimate the effect of the ``treatment_col`` flag on the mean, controlling for a covariate.

    Uses analysis of covariance (ANCOVA) with a common slope for both arms. Returns ``n``,
    ``raw_effect``, the adjusted ``effect`` with its ``standard_error`` and ``p_value``, and the
    fraction of variance the covariate explains. Columns must be non-null; groups need both arms.
    """
    x = f"double({covariate_col})"
    y = f"double({value_col})"
    arm_stats_df = df.groupBy(*by, treatment_col).agg(
        expr("count(*) AS size"),
        expr(f"IF({treatment_col}, 1, -1) * avg({x}) AS signed_x"),
        expr(f"IF({treatment_col}, 1, -1) * avg({y}) AS signed_y"),
        expr(f"IF(min({x}) < max({x}), regr_sxx({y}, {x}), 0) AS xx"),
        expr(f"IF(min({y}) < max({y}), regr_syy({y}, {x}), 0) AS yy"),
        expr(f"regr_sxy({y}, {x}) AS xy"),
    )
    pooled_df = arm_stats_df.groupBy(*by).agg(
        expr("count(*) AS arms"),
        expr("sum(1 / size) AS sparseness"),
        *(F.sum(name).alias(name) for name in arm_stats_df.columns[len(by) + 1 :]),
    )
    fitted_df = pooled_df.filter("arms = 2").selectExpr(
        "*",
        "nvl(try_divide(xy, xx), 0) AS slope",
        "signed_y - slope * signed_x AS effect",
        "size - IF(xx > 0, 3, 2) AS dof",
        "IF(dof > 0 AND yy - slope * xy > 1e-12 * yy, (yy - slope * xy) / dof, NULL) AS noise",
        "sqrt(noise * (sparseness + nvl(try_divide(pow(signed_x, 2), xx), 0))) AS standard_error",
    )
    results_df = with_p_value(
        fitted_df, student_t_two_sided_p(expr("effect / standard_error"), "dof")
    )
    return results_df.selectExpr(
        *by,
        "size AS n",
        "signed_y AS raw_effect",
        "effect",
        "standard_error",
        "p_value",
        "try_divide(slope * xy, yy) AS variance_removed",
    )


def cell_counts(
    df: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each label combination that occurs as ``observed``, excluding rows with a null label."""
    labelled_df = df.filter(f"`{row}` IS NOT NULL AND `{column}` IS NOT NULL")
    return labelled_df.groupBy(*by, row, column).agg(count("*").alias("observed"))


def contingency_table(
    cells_df: DataFrame, row: str, column: str, by: Sequence[str]
) -> DataFrame:
    """Fill in the empty cells of :func:`cell_counts` and add the ``expected`` counts.

    The result is the cross product of each group's row and column labels, so it is only suitable
    for low-cardinality categories. :func:`chi_square_test` does not need it.
    """
    rows_df = cells_df.groupBy(*by, row).agg(F.sum("observed").alias("row_total"))
    columns_df = cells_df.groupBy(*by, column).agg(
        F.sum("observed").alias("column_total")
    )
    columns_df = columns_df.withColumn(
        "n", F.sum("column_total").over(Window.partitionBy(*by))
    )
    return join_group_stats(
        join_group_stats(rows_df, columns_df, by), cells_df, [*by, row, column], "left"
    ).select(
        *by,
        row,
        column,
        expr("nvl(observed, 0) AS observed"),
        expr("double(row_total) * column_total / n AS expected"),
    )


def chi_square_test(
    cells_df: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's independence test on :func:`cell_counts`: ``n``, ``dof``, ``chi2``, ``p_value``.

    Yates' correction is applied at one degree of freedom. Each empty cell contributes exactly its
    expected count, and these sum to n minus the expected counts of the non-empty cells, so a
    large, sparse table never has to be densified.
    """
    sizes_df = cells_df.groupBy(*by).agg(
        F.sum("observed").alias("n"),
        ((count_distinct(row) - 1) * (count_distinct(column) - 1)).alias("dof"),
    )
    margins = {
        "r": F.sum("observed").over(Window.partitionBy(*by, row)),
        "c": F.sum("observed").over(Window.partitionBy(*by, column)),
    }
    non_empty_cells_term = (
        "sum(pow(observed - double(r) * c / n, 2) / (double(r) * c / n))"
    )
    empty_cells_term = (
        "double(CAST(n AS decimal(18, 0)) * n - sum(CAST(r AS decimal(18, 0)) * c)) / n"
    )
    chi2 = f"""CASE dof WHEN 0 THEN 0D WHEN 1 THEN max({_yates_chi_square("observed", "r", "c", "n")})
               ELSE {non_empty_cells_term} + {empty_cells_term} END"""
    joined_df = join_group_stats(cells_df.withColumns(margins), sizes_df, by)
    return _with_chi_square_p(
        joined_df.groupBy(*sizes_df.columns).agg(expr(chi2).alias("chi2"))
    )


def to_two_by_two(
    cells_df: DataFrame,
    arm_col: str,
    outcome_col: str,
    arms: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot :func:`cell_counts` into ``a0``, ``a1``, ``b0`` and ``b1``: two arms by outcome 0 or 1.

    Other arms and outcomes are filtered out, as are groups with no remaining rows.
    """
    counts = [
        total(
            "observed", (col(arm_col) == label) & (col(outcome_col) == outcome)
        ).alias(f"{arm}{outcome}")
        for arm, label in arm_labels(arms).items()
        for outcome in (0, 1)
    ]
    filtered_df = cells_df.filter(
        col(arm_col).isin(*arms) & col(outcome_col).isin(0, 1)
    )
    return filtered_df.groupBy(*by).agg(*counts)


def two_by_two_t_test(tables_df: DataFrame) -> DataFrame:
    """Run :func:`t_test` on binary outcomes, deriving moments from :func:`to_two_by_two` counts."""
    return _pooled_t_test(
        tables_df.selectExpr(
            "*",
            "a0 + a1 AS n_a",
            "b0 + b1 AS n_b",
            "try_divide(a1, a0 + a1) AS mean_a",
            "try_divide(b1, b0 + b1) AS mean_b",
            "a0 * try_divide(a1, a0 + a1) + b0 * try_divide(b1, b0 + b1) AS squares",
        )
    )


def two_by_two_chi_square(tables_df: DataFrame) -> DataFrame:
    """Run :func:`chi_square_test` on :func:`to_two_by_two` counts without an additional shuffle."""
    corrected_chi2 = _yates_chi_square(
        "a0", "(a0 + a1)", "(a0 + b0)", "(a0 + a1 + b0 + b1)"
    )
    return _with_chi_square_p(
        tables_df.selectExpr(
            "*",
            "IF(least(a0 + a1, b0 + b1, a0 + b0, a1 + b1) > 0, 1L, 0L) AS dof",
            f"nvl({corrected_chi2}, 0D) AS chi2",
        )
    )


def fisher_exact_test(tables_df: DataFrame) -> DataFrame:
    """Add Fisher's two-sided ``p_value`` and the ``odds_ratio`` to :func:`to_two_by_two` counts.

    Tables with the same margins are determined by their first cell, ``k``. A table's probability is
    proportional to the product of its cells' Poisson probabilities at their expected counts. This
    needs no cumulative product, so even a single huge test is evaluated in parallel. By Bernstein's
    inequality, tables more than 12 standard deviations plus 50 from the expected ``k`` have a total
    probability under 1e-30, far below the precision of the smallest reported p-value, and are skipped.
    """
    margins_df = tables_df.selectExpr(
        "*",
        "a0 + a1 AS a",
        "b0 + b1 AS b",
        "a0 + b0 AS zeros",
        "(a0 + b0) / (a + b) AS zero_rate",
    )
    tail_cutoff = (
        "12 * sqrt(zero_rate * (1 - zero_rate) * a * b / greatest(a + b - 1, 1)) + 50"
    )
    blocks_df = margins_df.withColumn(
        "observed_log_weight", _log_weight("a0")
    ).selectExpr(
        "*",
        f"greatest(0, zeros - b, floor(a * zero_rate - ({tail_cutoff}))) AS first_k",
        f"least(a, zeros, ceil(a * zero_rate + ({tail_cutoff}))) AS last_k",
    )
    block_size = _FISHER_TABLES_PER_BLOCK
    blocks_df = blocks_df.selectExpr(
        "*", f"explode(sequence(first_k, last_k, {block_size}L)) AS block"
    )
    weighted_df = (
        repartition_for_compute(blocks_df, *tables_df.columns, "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {block_size - 1}, last_k))) AS k",
        )
        .withColumn("log_weight", _log_weight("k"))
    )
    is_as_extreme = (
        f"log_weight <= observed_log_weight + log1p({_FISHER_TIE_TOLERANCE})"
    )
    p_value = expr(
        f"sum(IF({is_as_extreme}, exp(log_weight), 0)) / sum(exp(log_weight))"
    )
    return weighted_df.groupBy(*tables_df.columns).agg(
        expr("try_divide(double(a0) * b1, double(a1) * b0) AS odds_ratio"),
        zero_if_below(p_value, NEGLIGIBLE_PROBABILITY).alias("p_value"),
    )


def sequential_test(
    tables_df: DataFrame, period_col: str, by: Sequence[str], typical_lift: float
) -> DataFrame:
    """Compute an always-valid ``p_value`` from per-period :func:`to_two_by_two` counts.

    Uses the mixture sequential probability ratio test (mSPRT; Johari et al., 2017) on cumulative
    counts, testing zero lift against a normal prior with standard deviation ``typical_lift``. Also
    returns cumulative ``n_a``, ``n_b`` and ``lift`` (b's rate minus a's). The p-value never increases.
    """
    running_window = Window.partitionBy(*by).orderBy(period_col)
    cumulative_df = tables_df.withColumns(
        {cell: F.sum(cell).over(running_window) for cell in CELLS}
    )
    prior_variance = f"{typical_lift**2!r}D"
    likelihood_ratio_df = cumulative_df.selectExpr(
        *by,
        period_col,
        "a0 + a1 AS n_a",
        "b0 + b1 AS n_b",
        "try_divide(b1, n_b) - try_divide(a1, n_a) AS lift",
        "try_divide(double(a0 + b0) * (a1 + b1), double(n_a + n_b) * n_a * n_b) AS noise",
        f"noise / (noise + {prior_variance}) AS doubt",
        "sqrt(try_divide(exp(-(1 - doubt) * try_divide(lift * lift, noise)), doubt)) AS odds",
    )
    results_df = with_p_value(
        likelihood_ratio_df, least(F.min("odds").over(running_window), lit(1.0))
    )
    return results_df.drop("noise", "doubt", "odds")


def with_q_values(tests_df: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``, correcting for multiple testing within each family."""
    descending_window = Window.partitionBy(*family_cols).orderBy(desc("p_value"))
    family_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_tests = count("*").over(family_window)
    # Derive the rank from the descending order so that tied p-values share their maximum rank.
    rank = num_tests - F.rank().over(descending_window) + 1
    adjusted_df = tests_df.withColumn("q_value", col("p_value") * (num_tests / rank))
    return adjusted_df.withColumn("q_value", F.min("q_value").over(descending_window))


def _pooled_t_test(moments_df: DataFrame) -> DataFrame:
    """Compute a t-test from arm sizes, arm means and the sum of squared deviations, ``squares``."""
    standard_error = "sqrt(squares / (n_a + n_b - 2) * (1 / n_a + 1 / n_b))"
    t_stats_df = moments_df.selectExpr(
        "* EXCEPT (squares)",
        f"IF(squares > 0, (mean_a - mean_b) / {standard_error}, NULL) AS t",
        "IF(squares > 0, n_a + n_b - 2, NULL) AS dof",
    )
    return with_p_value(t_stats_df, student_t_two_sided_p("t", "dof"))


def _with_chi_square_p(df: DataFrame) -> DataFrame:
    return with_p_value(df, chi_square_tail("chi2", "dof"))


def _yates_chi_square(cell: str, row_total: str, col_total: str, n: str) -> str:
    """Build SQL for a 2x2 table's Yates-corrected chi-square from any one cell and its margins.

    All four cells deviate equally from their expected counts. The result is null if a margin is 0.
    """
    deviation = (
        f"greatest(abs({cell} - double({row_total}) * {col_total} / {n}) - 0.5D, 0D)"
    )
    margin_product = (
        f"double({row_total}) * ({n} - {row_total}) * {col_total} * ({n} - {col_total})"
    )
    return f"try_divide(pow({deviation}, 2) * pow({n}, 3), {margin_product})"


def _log_weight(k: str) -> Column:
    return (
        poisson_log_pmf(k, "a * zero_rate")
        + poisson_log_pmf(f"a - {k}", "a * (a + b - zeros + 0D) / (a + b)")
        + poisson_log_pmf(f"zeros - {k}", "b * zero_rate")
        + poisson_log_pmf(f"b - zeros + {k}", "b * (a + b - zeros + 0D) / (a + b)")
    )
