"""Rank-based statistics that are robust to outliers.

Ties are aggregated first and assigned their average rank. No group is sorted in a single task;
see :mod:`growthledger.operators.ordering`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, zeroifnull

from growthledger.functions.numbers import finite_or_null, zero_if_below
from growthledger.functions.probability import normal_two_sided_p
from growthledger.operators.frequencies import finite_values
from growthledger.operators.groups import join_group_stats_skewed
from growthledger.operators.hypothesis import with_p_value
from growthledger.operators.ordering import with_running_totals
from growthledger.sources.scratch import materialize

# Log-rank statistics smaller than this are reported as 0.
_NOISE_TOLERANCE = 1e-9


def with_centred_ranks(counts: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add each distinct value's ``rank``, centred on the mean rank of its group.

    ``counts`` has one row per group and value, with its ``frequency``. Centring keeps rank sums
    accurate over trillions of rows.
    """
    return with_running_totals(counts, [value], ["frequency"], by).select(
        *counts.columns,
        expr("running_frequency - (frequency + total_frequency) / 2 AS rank"),
    )


def rank_sum_test(
    df: DataFrame, treatment: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on ``value``, split by the ``treatment`` flag.

    Returns ``n_a``, ``n_b``, ``superiority``, ``z`` and ``p_value``. Superiority is the probability
    that a treatment row outranks a control row, with ties counting half. ``z`` is corrected for
    ties and continuity, and is null if an arm is empty or all values are equal.
    """
    values = finite_values(
        df.filter(col(treatment).isNotNull()), value, [*by, treatment]
    )
    counts = values.groupBy(*by, "value").agg(
        count("*").alias("frequency"), count_if(treatment).alias("in_b")
    )
    ranked = with_centred_ranks(materialize(counts), "value", by)
    sums = ranked.groupBy(*by).agg(
        expr("sum(frequency - in_b) AS n_a"),
        expr("sum(in_b) AS n_b"),
        expr("sum(in_b * rank) AS lead"),
        expr("sum(frequency * rank * rank) AS squares"),
    )
    variance = "try_divide(squares * n_a * n_b, double(n_a + n_b) * (n_a + n_b - 1))"
    test_stats = sums.selectExpr(
        "* EXCEPT (lead, squares)",
        "0.5D + try_divide(lead, double(n_a) * n_b) AS superiority",
        f"try_divide(lead - signum(lead) / 2, sqrt({variance})) AS z",
    )
    return with_p_value(test_stats, normal_two_sided_p("z"))


def log_rank_test(
    df: DataFrame, treatment: str, duration: str, event: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a log-rank test comparing survival between the arms of the ``treatment`` flag.

    ``duration`` is a whole number of periods. Rows without an ``event`` are right-censored and at
    risk only before their last period, whose outcome is unknown. Returns ``n_a``, ``n_b``,
    ``ended_a``, ``ended_b``, ``z`` and ``p_value``; the last two are null if the variance is zero.
    """
    duration_counts = df.groupBy(*by, duration).agg(
        count("*").alias("spells"),
        count_if(treatment).alias("spells_b"),
        count_if(event).alias("ends"),
        count_if(col(event) & col(treatment)).alias("ends_b"),
    )
    survivor_window = Window.partitionBy(*by).orderBy(desc(duration))
    survivor_window = survivor_window.rowsBetween(Window.unboundedPreceding, -1)
    at_risk = {
        f"risk{suffix}": zeroifnull(F.sum(f"spells{suffix}").over(survivor_window))
        + col(f"ends{suffix}")
        for suffix in ("", "_b")
    }
    risk_table = duration_counts.withColumns(at_risk).selectExpr(
        "*", "try_divide(risk_b, risk) AS share"
    )
    variance = "sum(try_divide(ends * share * (1 - share) * (risk - ends), risk - 1))"
    test_stats = risk_table.groupBy(*by).agg(
        expr("sum(spells - spells_b) AS n_a"),
        expr("sum(spells_b) AS n_b"),
        expr("sum(ends - ends_b) AS ended_a"),
        expr("sum(ends_b) AS ended_b"),
        expr(f"try_divide(sum(ends_b - ends * share), sqrt({variance})) AS z"),
    )
    results = with_p_value(test_stats, normal_two_sided_p("z"))
    return results.withColumns(
        {name: zero_if_below(name, _NOISE_TOLERANCE) for name in ("z", "p_value")}
    )


def rank_correlations(
    df: DataFrame, target: str, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and Spearman's ``rho`` between each ``measure`` and ``target``, per group.

    Only rows where both values are finite are used; measures with no such rows are omitted. ``rho``
    is null if either value is constant over those rows.
    """
    cleaned = df.select(
        *by,
        finite_or_null(target).alias("y"),
        *(finite_or_null(c).alias(c) for c in measures),
    )
    unpivoted = cleaned.unpivot([*by, "y"], None, "measure", "x")
    group_keys = [*by, "measure"]
    complete_pairs = unpivoted.filter("x IS NOT NULL AND y IS NOT NULL")
    pair_counts = materialize(
        complete_pairs.groupBy(*group_keys, "x", "y").agg(count("*").alias("copies"))
    )

    ranked = pair_counts
    for axis in ("x", "y"):
        counts = pair_counts.groupBy(*group_keys, axis).agg(
            F.sum("copies").alias("frequency")
        )
        ranks = with_centred_ranks(counts, axis, group_keys).withColumnRenamed(
            "rank", f"{axis}_rank"
        )
        ranked = join_group_stats_skewed(
            ranked, materialize(ranks), [*group_keys, axis], "frequency"
        )
        ranked = ranked.drop("frequency")
    denominator = "sqrt(sum(copies * x_rank * x_rank) * sum(copies * y_rank * y_rank))"
    return ranked.groupBy(group_keys).agg(
        F.sum("copies").alias("n"),
        expr(f"try_divide(sum(copies * x_rank * y_rank), {denominator}) AS rho"),
    )
