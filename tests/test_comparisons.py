"""Test audience and pay comparisons against reference implementations and known synthetic effects."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from growthledger.plans import experiments, surveys
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_rows, write_tables


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_audience_differences_match_reference_implementation(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    contingency_tables = defaultdict(Counter)
    effects_by_experiment = defaultdict(list)
    for row in read_rows(data_dir, "ab_test_data"):
        contingency_tables[row["experiment_id"], row["segment"]][
            row["test_group"], row["conversion"]
        ] += 1
    for (experiment, segment), counts in contingency_tables.items():
        a0, a1, b0, b1 = (counts[arm, outcome] for arm in "ab" for outcome in (0, 1))
        if None not in (experiment, segment) and min(
            a0 + a1, b0 + b1, a0 + b0, a1 + b1
        ):
            pooled_rate = (a1 + b1) / (a0 + a1 + b0 + b1)
            variance = pooled_rate * (1 - pooled_rate) * (1 / (a0 + a1) + 1 / (b0 + b1))
            effects_by_experiment[experiment].append(
                (b1 / (b0 + b1) - a1 / (a0 + a1), 1 / variance)
            )
    expected = []
    for experiment, segment_effects in effects_by_experiment.items():
        lifts, weights = np.transpose(segment_effects)
        pooled_lift = np.average(lifts, weights=weights)
        expected.append(
            (
                experiment,
                len(lifts),
                100 * pooled_lift,
                weights @ (lifts - pooled_lift) ** 2,
            )
        )
    actual_df = experiments.audience_difference_test(spark, data_dir)
    assert_rows(actual_df.drop("p_value", "significant"), expected)


def test_audience_difference_is_significant_only_for_heterogeneous_lifts(
    spark, tmp_path
):
    rates = {
        (1, "x"): (10, 30),
        (1, "y"): (10, 10),
        (2, "x"): (10, 20),
        (2, "y"): (30, 40),
    }
    rows = [
        (user, None, arm, int(user % 100 < rate), experiment, segment)
        for (experiment, segment), arm_rates in rates.items()
        for arm, rate in zip("ab", arm_rates)
        for user in range(500)
    ]
    actual_df = experiments.audience_difference_test(
        spark, write_tables(tmp_path, ab_test_data=rows)
    )
    assert_rows(
        actual_df.select("experiment_id", "significant"), [(1, True), (2, False)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_pay_premiums_match_ols_with_stratum_fixed_effects(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    strata, features, log_pay = [], [], []
    for row in read_rows(data_dir, "survey_results_public"):
        _, *answers = row.values()
        years, work_mode, languages, learning, country, amount, education = answers
        if None not in answers and -1 < years < math.inf and 0 < amount < math.inf:
            flags = (
                "python" in languages.lower(),
                work_mode == "Remote",
                "online" in learning.lower(),
            )
            features.append([*flags, math.log2(1 + years)])
            strata.append((country, education))
            log_pay.append(math.log(amount))
    design = np.hstack(
        [features, [[stratum == level for level in set(strata)] for stratum in strata]]
    )
    coefs, [rss], rank, _ = np.linalg.lstsq(design, log_pay)
    std_errors = np.sqrt(
        rss / (len(log_pay) - rank) * np.diag(np.linalg.inv(design.T @ design))
    )
    factor_names = ["python", "remote_work", "online_learning", "experience"]
    expected = [
        (
            name,
            len(log_pay),
            *100 * np.expm1(coef + 1.959964 * std_error * np.array([0, -1, 1])),
        )
        for name, coef, std_error in zip(factor_names, coefs, std_errors)
    ]
    assert_rows(surveys.pay_premiums(spark, data_dir), expected)


def test_pay_premiums_are_null_without_responses(spark, empty_dir):
    actual_df = surveys.pay_premiums(spark, empty_dir).drop("factor")
    assert collect_rows(actual_df) == [(0, None, None, None)] * 4
