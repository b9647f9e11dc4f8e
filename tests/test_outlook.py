"""Tests for projections, attribution and anomaly detection on synthetic or hand-computed cases."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from growthledger.operators.survival import project_survival
from growthledger.plans import advertising, journeys, revenue
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_tables

JAN, FEB, MAR = (date(2022, month, 1) for month in range(1, 4))
LIFE_TABLE_SCHEMA = "kind string, month int, at_risk long, churned long"
PAYMENTS = [
    (1, "g1", "2022-01-05", "10.00"),
    (1, "g2", "2022-02-05", "10.00"),
    (1, "g1", "2022-03-05", "10.00"),
    (2, "g1", "2022-02-07", "30.00"),
    (3, "g2", "2022-03-09", "8.00"),
]


def beta_geometric_survival(a: float, b: float, months: int) -> float:
    log_beta = math.lgamma(b + months) - math.lgamma(a + b + months)
    return math.exp(log_beta - math.lgamma(b) + math.lgamma(a + b))


@pytest.mark.parametrize(("a", "b"), [(0.7, 1.2), (5.0, 40.0), (0.2, 0.1)])
def test_projects_five_year_survival_from_one_year(spark, a, b):
    curve = [beta_geometric_survival(a, b, month) for month in range(61)]
    survivors = [round(1e12 * prob) for prob in curve]
    rows = [
        (None, month, survivors[month - 1], survivors[month - 1] - survivors[month])
        for month in range(1, 13)
    ]
    df = project_survival(
        spark.createDataFrame(rows, LIFE_TABLE_SCHEMA), "month", ["kind"], 60
    )
    expected = (None, a / (a + b), 1 / (a + b), sum(curve[:60]), curve[60])
    assert_rows(df, [expected], tolerance=1e-4)


def test_sparse_groups_have_finite_expected_lifetimes(spark):
    rows = [
        ("leave", 1, 5, 5),
        ("stay", 1, 5, 0),
        ("once", 1, 4, 1),
        ("unseen", 1, 0, 0),
    ]
    df = project_survival(
        spark.createDataFrame(rows, LIFE_TABLE_SCHEMA), "month", ["kind"], 60
    )
    expected = [("leave", 1.0), ("stay", 60.0), ("once", 4.0)]
    assert_rows(df.select("kind", "expected_periods"), expected, tolerance=1e-5)


def test_six_month_fit_predicts_two_year_payer_survival(spark, sample_dir):
    df = revenue.payer_survival_curve(spark, sample_dir).filter("language = 'en'")
    [projected] = project_survival(
        df.filter("months <= 6"), "months", ["language"], 24
    ).collect()
    observed = 1 + sum(row.survival for row in df.filter("months < 24").collect())
    assert projected.expected_periods == pytest.approx(observed, rel=0.15)


def test_recent_cohorts_are_projected_from_older_cohort_growth(spark, tmp_path):
    folder = write_tables(tmp_path, games_payments=PAYMENTS)
    columns = ("cohort_month", "months_observed", "projected_revenue")
    projected_df = revenue.cohort_value_projection(spark, folder, horizon=3).select(
        *columns
    )
    assert_rows(
        projected_df, [(JAN, 3, 30.0), (FEB, 2, 30 * 1.5), (MAR, 1, 8 * 1.25 * 1.5)]
    )
    beyond_history_df = revenue.cohort_value_projection(spark, folder, horizon=4)
    assert collect_rows(beyond_history_df.select("projected_revenue").distinct()) == [
        (None,)
    ]


def test_cohort_payback_is_first_month_revenue_covers_spend(spark, tmp_path):
    ads = [
        {"ad_date": "2022-01-31", "spend": 2000},
        {"ad_date": "2022-02-01", "spend": 6000},
    ]
    folder = write_tables(tmp_path, games_payments=PAYMENTS, google_ads_basic_daily=ads)
    payback_df = advertising.cohort_payback(spark, folder)
    expected = [(JAN, 2, 1.5), (FEB, None, 0.5), (MAR, None, None)]
    assert_rows(
        payback_df.select("cohort_month", "payback_months", "recovered_share"), expected
    )


def test_attribution_weight_has_seven_day_half_life(spark, tmp_path):
    visits = [("2022-02-07", "new"), ("2022-02-07", "New"), ("2022-01-31", "old")]
    visits += [("2022-01-07", "too_early"), ("2022-02-08", "too_late")]
    events = [
        (2, day, f"{day} 12:00:00", "view", f"utm_campaign={tag}")
        for day, tag in visits
    ]
    folder = write_tables(tmp_path, games_payments=PAYMENTS, funnel_events=events)
    expected = [("new", 1, 2 / 3, 20.0), ("old", 1, 1 / 3, 10.0), (None, 2, 4.0, 38.0)]
    assert_rows(journeys.multi_touch_attribution(spark, folder), expected)


def test_volume_anomalies_flag_outage_and_duplicate_load_but_not_weekends(
    spark, tmp_path
):
    days = [JAN + timedelta(days=offset) for offset in range(70)]
    counts = {day: 100 if day.weekday() > 4 else 25 for day in days} | {
        days[60]: 0,
        days[65]: 50,
    }
    payments = [
        (1, "g1", day, "1.00") for day, count in counts.items() for _ in range(count)
    ]
    df = revenue.payment_volume_anomalies(
        spark, write_tables(tmp_path, games_payments=payments)
    )
    outage = ("g1", days[60], 0, Decimal(0), 25.0, -5.0)
    assert_rows(df, [outage, ("g1", days[65], 50, Decimal(50), 25.0, 5.0)])
