import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import struct

from growthledger.functions import dates, numbers, probability, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Return a helper that evaluates an expression on rows, parametrized with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, schema, rows):
        result_df = session.createDataFrame(rows, schema).select(expression)
        return [row[0] for row in result_df.collect()]

    return evaluate_expression


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value > 0 else -hundredths) / 100


def test_rounded_ratio_is_exact_for_ties_and_large_totals(evaluate):
    rng = random.Random(0)
    pairs = [
        (201, 200_000),
        (-201, 200_000),
        (57, 200_000),
        (2**63 - 1, 10**7),
        (-(2**63), 10**7),
    ]
    pairs += [(5 * 10**12 + offset, 10**18) for offset in (-1, 0, 1)]
    pairs += [
        (rng.randint(-(10**power), 10**power), rng.randint(1, 10**power))
        for power in range(19)
    ]
    actual = evaluate(numbers.rounded_ratio("n", "d", 1000), "n long, d long", pairs)
    assert actual == [
        round_half_away_from_zero(Fraction(1000 * n, d)) for n, d in pairs
    ]


def test_rounded_ratio_preserves_decimal_precision(evaluate):
    pairs = [(Decimal("2.01"), Decimal("2.00")), (Decimal("-0.01"), Decimal("0.08"))]
    actual = evaluate(
        numbers.rounded_ratio("n", "d"), "n decimal(18,2), d decimal(18,2)", pairs
    )
    assert actual == [Decimal("1.01"), Decimal("-0.13")]


@pytest.mark.parametrize("divide", [numbers.ratio, numbers.rounded_ratio])
def test_ratio_is_null_for_null_input_or_non_positive_denominator(evaluate, divide):
    pairs = [(1, 0), (1, -2), (1, None), (None, 1)]
    assert evaluate(divide("n", "d"), "n long, d long", pairs) == [None] * 4


def test_change_metrics_handle_null_zero_and_negative_baselines(evaluate):
    pairs = [(100, -50), (5, 0), (5, None), (None, 4), (3, 4), (0, 4)]

    def evaluate_pairs(func):
        return evaluate(func("now", "base"), "now long, base long", pairs)

    assert evaluate_pairs(numbers.percent_change) == [-300, None, None, None, -25, -100]
    assert evaluate_pairs(numbers.percent_of_previous) == [0, 0, 0, None, 75, 0]
    assert evaluate_pairs(numbers.rise) == [150, 5, 0, 0, 0, 0]
    assert evaluate_pairs(numbers.fall) == [0, 0, 0, 0, 1, 4]


def test_finite_or_null_and_band(evaluate):
    values = [(math.nan,), (math.inf,), (-math.inf,), (1.5,)]
    assert evaluate(numbers.finite_or_null("x"), "x double", values) == [
        None,
        None,
        None,
        1.5,
    ]
    assert evaluate(numbers.band("x", 10), "x int", [(-1,), (0,), (39,)]) == [
        -10,
        0,
        30,
    ]
    assert evaluate(numbers.band("x", 10), "x int", [(-(2**31),)]) == [None]


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    inputs = [
        "2020-02-29",
        "2021-02-29",
        "2021-2-03",
        "2021-02-03\n",
        "2021-02-03 ",
        "0000-01-01",
    ]
    actual = evaluate(dates.parse_date("t"), "t string", [(t,) for t in inputs])
    assert actual == [date(2020, 2, 29)] + [None] * 5


def test_parse_timestamp_preserves_time_in_dst_gap(evaluate):
    inputs = [
        ("2021-03-14 02:30:00.25",),
        ("2021-03-14 24:00:00",),
        ("2021-03-14 02:30",),
    ]
    actual = evaluate(dates.parse_timestamp("t"), "t string", inputs)
    assert actual == [datetime(2021, 3, 14, 2, 30, 0, 250_000), None, None]


def test_strict_parsing_raises_on_invalid_input_but_allows_null(evaluate):
    strict_expr = dates.parse_date("t", strict=True)
    assert evaluate(strict_expr, "t string", [(None,)]) == [None]
    with pytest.raises(SparkRuntimeException, match="Unreadable date: 31.04.2021"):
        evaluate(strict_expr, "t string", [("31.04.2021",)])


def test_elapsed_days_counts_24_hour_periods_and_ignores_dst(evaluate):
    intervals = [
        (datetime(2023, 7, 1, 23), datetime(2023, 7, 3, 1)),
        (datetime(2021, 3, 13, 2, 45), datetime(2021, 3, 14, 2, 30)),
        (datetime(1969, 12, 31, 12), datetime(1970, 1, 1, 12)),
    ]
    actual = evaluate(
        dates.elapsed_days("a", "b"), "a timestamp_ntz, b timestamp_ntz", intervals
    )
    assert actual == [2, 1, 2]


def test_campaign_tags(evaluate):
    cases = {
        "a=1&utm_campaign=Promo&b=2": ("Promo", "promo"),
        "utm_campaign=NaN": ("NaN", None),
        "utm_campaign=x#top": ("x", "x"),
        "utm_campaign=a%20B$c": ("a%20B", "a%20b"),
        "utm_campaign= ЗИМА": (" ЗИМА", " зима"),
        "old_utm_campaign=x&utm_campaign=y": ("x", "x"),
        "utm_campaign=&utm_campaign=y": ("y", "y"),
        "utm_campaign=&b=2": (None, None),
        "UTM_CAMPAIGN=x": (None, None),
        None: (None, None),
    }
    tags_expr = struct(text.raw_tag("url"), text.clean_tag("url"))
    assert evaluate(tags_expr, "url string", [(url,) for url in cases]) == list(
        cases.values()
    )


def test_format_percent(evaluate):
    pairs = [(0, 3), (1, 8), (1, 800), (2500, 2), (1, 0)]
    actual = evaluate(
        text.format_percent("part", "whole"), "part long, whole long", pairs
    )
    assert actual == ["0.00%", "12.50%", "0.13%", "125000.00%", None]


def test_student_t_p_value_matches_closed_forms_and_normal_limit(evaluate):
    cases = {
        (0.0, 7): 1.0,
        (-3.0, 1): 1 - 2 * math.atan(3) / math.pi,
        (3.0, 2): 1 - 3 / math.sqrt(11),
        (6.0, 10**13): math.erfc(6 / math.sqrt(2)),
    }
    actual = evaluate(
        probability.student_t_two_sided_p("t", "dof"), "t double, dof long", list(cases)
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-9, abs=0)


def test_student_t_p_value_is_null_without_statistic_or_degrees_of_freedom(evaluate):
    cases = [(None, 5), (None, 10**9), (1.0, None), (1.0, 0)]
    actual = evaluate(
        probability.student_t_two_sided_p("t", "dof"), "t double, dof long", cases
    )
    assert actual == [None] * 4


def test_student_t_p_value_is_continuous_at_approximation_threshold(evaluate):
    cases = [(6.0, 10**6), (6.0, 10**6 + 1)]
    below, above = evaluate(
        probability.student_t_two_sided_p("t", "dof"), "t double, dof long", cases
    )
    assert above == pytest.approx(below, rel=1e-7, abs=0)


def test_chi_square_tail_matches_closed_forms(evaluate):
    cases = {
        (4.0, 1): math.erfc(math.sqrt(2)),
        (40.0, 2): math.exp(-20),
        (0.0, 0): 1,
        (0.0, 3): 1,
    }
    actual = evaluate(
        probability.chi_square_tail("x", "dof"), "x double, dof long", list(cases)
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-9, abs=0)


def test_poisson_log_pmf_is_accurate_across_approximation_threshold(evaluate):
    cases = [(k, mean) for k in (0, 1, 20, 21, 500) for mean in (0.25, 19.5, 700.0)]
    actual = evaluate(probability.poisson_log_pmf("k", "m"), "k long, m double", cases)
    expected = [k * math.log(mean) - mean - math.lgamma(k + 1) for k, mean in cases]
    assert actual == pytest.approx(expected, abs=1e-11)
