"""Check descriptive stats and hypothesis tests against known values, NumPy and exact arithmetic."""

import math
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from growthledger.operators import (
    correlation,
    distributions,
    frequencies,
    hypothesis,
    regression,
)
from growthledger.operators.evaluation import classification_quality, top_share
from growthledger.operators.frequencies import value_counts
from growthledger.operators.groups import count_distinct_ids
from growthledger.operators.ordering import with_rank
from tests.support.compare import assert_rows, collect_rows

X = [1, 1, 2, 4, 4, 5, 6, 30]
Y = [2, 3, 5, 7, 9, 10, 13, 58]
CONTINGENCY_TABLE_SCHEMA = "a0 long, a1 long, b0 long, b1 long"


@pytest.fixture(scope="module")
def points(spark):
    invalid_rows = [(None, 1.0), (math.nan, 2.0), (math.inf, 3.0)]
    valid_rows = [(float(x), float(y)) for x, y in zip(X, Y)]
    return spark.createDataFrame(valid_rows + invalid_rows, "x double, y double")


def test_central_tendency_returns_every_mode(points):
    result_df = frequencies.central_tendency(value_counts(points, "x"))
    assert_rows(result_df, [(1, 2, 8, 6.625, 4), (4, 2, 8, 6.625, 4)])


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(points):
    edges = [1, 8.25, 15.5, 22.75, 30]
    expected = zip(range(4), edges, edges[1:], [7, 0, 0, 1])
    assert_rows(distributions.histogram(value_counts(points, "x"), bins=4), expected)


def test_box_summary(points):
    assert_rows(
        distributions.box_summary(value_counts(points, "x")),
        [(8, 1.75, 4, 5.25, 1, 6, 1)],
    )


def test_linear_fit_and_correlation_match_numpy(points):
    slope, intercept = np.polyfit(X, Y, 1)
    r = np.corrcoef(X, Y)[0, 1]
    assert_rows(regression.linear_fit(points, "x", "y"), [(8, slope, intercept, r**2)])
    assert_rows(correlation.correlations(points, [("x", "y")]), [("x", "y", 8, r)])


@pytest.mark.parametrize("unit", [1e-120, 1e120])
def test_correlation_is_scale_invariant(points, unit):
    scaled_df = points.select(
        (points.x * unit).alias("x"), (points.y * unit).alias("y")
    )
    result_df = correlation.correlations(scaled_df, [("x", "y")])
    assert_rows(result_df, [("x", "y", 8, np.corrcoef(X, Y)[0, 1])])


@pytest.mark.parametrize("max_rows", [20, 1000])
def test_quantiles_are_exact_across_magnitudes(spark, max_rows):
    rng = np.random.default_rng(0)
    samples = {
        "signed": np.r_[rng.normal(size=500), 0.0, -0.0],
        "wide": rng.choice([-1, 1], 500) * 10 ** rng.uniform(-300, 300, 500),
        "narrow": 5e15 + rng.integers(0, 300, 500),
        "tied": np.r_[np.full(400, 4.99), rng.lognormal(size=100)],
        None: np.array([7.0]),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    counts = value_counts(
        spark.createDataFrame(rows, "name string, x double"), "x", ["name"]
    )
    probabilities = {
        "least": 0.0,
        "low": 0.025,
        "middle": 0.5,
        "high": 0.9,
        "greatest": 1.0,
    }
    levels = list(probabilities.values())
    expected = [(name, len(x), *np.quantile(x, levels)) for name, x in samples.items()]
    assert_rows(
        frequencies.quantiles(counts, probabilities, max_rows),
        expected,
        tolerance=1e-13,
    )


def test_auto_histogram_and_density_match_numpy(spark):
    values = np.r_[np.random.default_rng(1).normal(size=5000), 60.0]
    counts = value_counts(
        spark.createDataFrame([(v,) for v in values.tolist()], "x double"), "x"
    )
    bin_counts, edges = np.histogram(values, "auto")
    expected_bins = zip(range(len(bin_counts)), edges, edges[1:], bin_counts)
    assert_rows(distributions.auto_histogram(counts), expected_bins)

    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
    kde /= bandwidth * math.sqrt(2 * math.pi)
    assert_rows(
        distributions.density(counts), zip(range(200), grid, kde * (kde >= 1e-12))
    )


def test_stddev_is_numerically_stable_for_large_clustered_values(spark):
    df = spark.createDataFrame(
        [(1e12 + offset,) for offset in (1, 1, 2, 4)], "x double"
    )
    assert frequencies.moments(value_counts(df, "x")).first()["std"] == pytest.approx(
        2**0.5
    )


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(1000, numPartitions=21).selectExpr(
        "0.1D AS x", "id AS y", "id % 2 AS arm"
    )
    assert_rows(regression.linear_fit(df, "x", "y"), [(1000, None, None, None)])
    assert_rows(correlation.correlations(df, [("x", "y")]), [("x", "y", 1000, None)])
    assert hypothesis.t_test(df, "arm", "x", (0, 1)).first().t is None


def test_with_rank_ranks_ties_equally_and_nulls_last(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, -5, 0, 9000, 9001]), rng.choice([None, 1, 2]))
        for _ in range(60)
    ]

    def sort_key(row):
        return [-math.inf if value is None else value for value in row]

    expected = [
        (*row, 1 + sum(sort_key(other) > sort_key(row) for other in rows))
        for row in rows
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "a int, b int"), ["a", "b"], "rank"
    )
    assert_rows(ranked_df, expected)


def test_count_distinct_ids_handles_negative_ids_and_word_boundaries(spark):
    ids = [0, 0, 63, 64, -1, -1, -64, -65, 2**63 - 1, -(2**63), None]
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    assert collect_rows(count_distinct_ids(df, "id", [], "ids")) == [(8,)]


def fisher_exact_p_value(a0: int, a1: int, b0: int, b1: int) -> float:
    n_a, n_b, n_0 = a0 + a1, b0 + b1, a0 + b0
    weights = [
        math.comb(n_a, k) * math.comb(n_b, n_0 - k) for k in range(min(n_a, n_0) + 1)
    ]
    p = Fraction(
        sum(w for w in weights if w * 10**7 <= weights[a0] * (10**7 + 1)), sum(weights)
    )
    return float(p) if p >= 1e-12 else 0.0


def test_fisher_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    tables = {(1, 0, 0, 0), (0, 0, 3, 4), (5, 0, 7, 0), (9, 3, 3, 9), (50, 0, 0, 50)}
    tables |= {
        (30, 30, 30, 30),
        (1500, 400, 1400, 500),
        (1500, 400, 1320, 580),
        (2000, 1, 3, 2),
    }
    tables |= {
        tuple(rng.randint(1, size) for _ in range(4)) for size in (5, 40, 200) * 10
    }
    result_df = hypothesis.fisher_exact_test(
        spark.createDataFrame(list(tables), CONTINGENCY_TABLE_SCHEMA)
    )
    expected = [(*table, fisher_exact_p_value(*table)) for table in tables]
    assert_rows(result_df.drop("odds_ratio"), expected, tolerance=1e-10)


def test_fisher_matches_chi_square_for_large_samples(spark):
    base_count, delta = 25 * 10**9, 200_000
    rows = [
        (base_count + delta, base_count - delta, base_count - delta, base_count + delta)
    ]
    df = spark.createDataFrame(rows, CONTINGENCY_TABLE_SCHEMA)
    chi_square_p = hypothesis.two_by_two_chi_square(df).first().p_value
    assert 0.01 < chi_square_p < 0.02
    assert hypothesis.fisher_exact_test(df).first().p_value == pytest.approx(
        chi_square_p
    )


def test_chi_square_includes_unobserved_cells(spark):
    cells = [(i, i, 10**11) for i in range(3)]
    diagonal_df = spark.createDataFrame(cells, "r int, c int, observed long")
    assert_rows(
        hypothesis.chi_square_test(diagonal_df, "r", "c"), [(3 * 10**11, 4, 6e11, 0.0)]
    )


def test_sequential_test_controls_false_positive_rate_and_has_high_power(spark):
    rng = np.random.default_rng(4)
    rows = []
    for effect, experiment, day in product([0.0, 0.03], range(200), range(40)):
        a1, b1 = rng.binomial(200, [0.1, 0.1 + effect]).tolist()
        rows.append((effect, experiment, day, 200 - a1, a1, 200 - b1, b1))
    df = spark.createDataFrame(
        rows, f"effect double, experiment int, day int, {CONTINGENCY_TABLE_SCHEMA}"
    )
    results = hypothesis.sequential_test(
        df, "day", ["effect", "experiment"], 0.03
    ).toPandas()
    rejected = results.groupby(["effect", "experiment"]).p_value.min() < 0.05
    assert rejected[0.0].mean() <= 0.05 and rejected[0.03].mean() >= 0.95


def test_q_values_are_monotone_and_equal_for_ties(spark):
    p_values = [0.01, 0.02, 0.02, 0.021, 0.9]
    df = spark.createDataFrame([(1, p) for p in p_values], "family int, p_value double")
    expected = zip([1] * 5, p_values, [0.02625] * 4 + [0.9])
    assert_rows(hypothesis.with_q_values(df, ["family"]), expected)


def test_least_squares_returns_none_for_collinear_or_constant_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a",
        "id * id % 7 AS b",
        "2 * a - 3 * b AS mix",
        "4 AS flat",
        "1 + a + 2 * b AS y",
    )
    model = regression.fit_least_squares(df, ["a", "b"], "y")
    assert (model.intercept, *model.coefficients.values()) == pytest.approx((1, 1, 2))
    assert regression.fit_least_squares(df, ["a", "b", "mix"], "y") is None
    assert regression.fit_least_squares(df, ["a", "flat"], "y") is None


def test_evaluation_metrics_give_tied_scores_half_credit(spark):
    rows = [(True, 0.9, 6.0), (True, 0.5, 2.0), (False, 0.5, 0.0), (False, 0.1, 2.0)]
    scores_df = spark.createDataFrame(
        rows, "label boolean, score double, amount double"
    )
    assert_rows(
        classification_quality(scores_df, "label", "score"),
        [(4, 0.5, 0.5, 0.13, 0.875)],
    )
    assert collect_rows(top_share(scores_df, "amount", "score", 0.5)) == [(0.7,)]
