"""Tests on small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from growthledger.plans import advertising, experiments, journeys, revenue, surveys
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_tables

JAN, FEB, MAR, APR = (date(2022, month, 1) for month in range(1, 5))
PAYMENTS = [
    (1, "g1", "2022-01-05", "10.00"),
    (1, "g1", "2022-01-20", "5.00"),
    (1, "g1", "2022-02-03", "20.00"),
    (1, "g1", "2022-04-10", "8.00"),
    (2, "g1", "2022-02-14", "30.00"),
    (3, "g1", "2022-03-01", "4.00"),
    (3, "g2", "2022-03-09", "6.00"),
    (3, "g2", "2022-04-02", "7.00"),
]


def to_decimals(*values):
    return tuple(value and Decimal(value) for value in values)


def test_revenue_report_compares_adjacent_rows_and_flags_churn_on_last_row(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, games_payments=PAYMENTS, games_paid_users=[(1, "uk")]
    )
    report_df = revenue.revenue_report(spark, input_dir).drop(
        "age", "paid_users", "arppu"
    )
    assert_rows(
        report_df,
        [
            (1, "g1", "uk", JAN, 15, 15, 0, 0, 0, 0, 0, 0),
            (1, "g1", "uk", FEB, 20, 0, 0, 0, 0, 0, 5, 0),
            (2, "g1", None, FEB, 30, 30, 1, 30, 0, 0, 0, 0),
            (3, "g1", None, MAR, 4, 4, 0, 0, 0, 0, 0, 0),
            (3, "g2", None, MAR, 6, 0, 0, 0, 0, 0, 2, 0),
            (1, "g1", "uk", APR, 8, 0, 1, 8, 100, 40, 0, 12),
            (3, "g2", None, APR, 7, 0, 1, 7, 100, Decimal("116.67"), 1, 0),
        ],
    )


def test_revenue_bridge_compares_calendar_months(spark, tmp_path):
    bridge_df = revenue.revenue_bridge(
        spark, write_tables(tmp_path, games_payments=PAYMENTS)
    )
    assert_rows(
        bridge_df,
        [
            (JAN, 1, 15, 15, 1, 15, 0, 0, 0, 0, 0, 0, None, None),
            (FEB, 2, 50, 25, 1, 30, 0, 0, 5, 0, 0, 0, 0, 0),
            (MAR, 1, 10, 10, 1, 10, 0, 0, 0, 0, 2, 50, 100, 100),
            (APR, 2, 15, Decimal("7.5"), 0, 0, 1, 8, 0, 3, 0, 0, 0, 0),
        ],
    )


def test_revenue_bridge_reconciles_mrr_month_over_month(spark, sample_dir):
    previous_mrr = 0
    for row in (
        revenue.revenue_bridge(spark, sample_dir).orderBy("year_month").collect()
    ):
        added_mrr = row.new_mrr + row.reactivated_mrr + row.expansion_mrr
        assert (
            row.mrr
            == previous_mrr + added_mrr - row.contraction_mrr - row.churned_revenue
        )
        previous_mrr = row.mrr


def test_lifetime_value_counts_distinct_paid_months_across_years(spark, tmp_path):
    days = [
        date(2010 + month // 12, month % 12 + 1, day)
        for month in range(150)
        for day in (1, 9)
    ]
    payments = [(1, "g", day, "1.00") for day in days if day.month != 3]
    ltv_df = revenue.customer_lifetime_value(
        spark, write_tables(tmp_path, games_payments=payments)
    )
    assert_rows(
        ltv_df, [(1, date(2010, 1, 1), date(2022, 6, 1), 150, 137, 274, 1, 1.0)]
    )


def test_campaign_trend_rounds_half_up_and_handles_zero_and_negative_baselines(
    spark, tmp_path
):
    columns = ("ad_date", "spend", "impressions", "clicks", "value")
    rows = [
        ("2021-01-31", 201, 10000, 200, 201),
        ("2021-02-01", 100, 4000, 0, 50),
        ("2021-04-15", 57, 3000, 200, 114),
        ("2021-05-15", None, 0, None, 10),
    ]
    input_dir = write_tables(
        tmp_path, google_ads_basic_daily=[dict(zip(columns, r)) for r in rows]
    )
    trend_df = advertising.monthly_campaign_trend(spark, input_dir).orderBy("ad_month")
    assert [row[6:] for row in collect_rows(trend_df)] == [
        to_decimals("2.00", "1.01", "20.10", "0.00", None, None, None),
        to_decimals("0.00", None, "25.00", "-50.00", "24.38", "-100.00", None),
        to_decimals("6.67", "0.29", "19.00", "100.00", "-24.00", None, "-300.00"),
        (None,) * 7,
    ]


def test_reassigned_adset_has_different_current_and_booked_campaigns(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        facebook_campaign=[(1, "old"), (2, "new")],
        facebook_adset=[(10, "moved", 2)],
        facebook_ads_basic_daily=[("2022-01-01", 1, 10, 5), ("2022-01-01", 1, 99, 7)],
    )
    daily_df = advertising.daily_campaign_report(spark, input_dir)
    assert_rows(daily_df.select("campaign_name", "total_spend"), [("new", 5)])
    unified_df = advertising.unified_ads(spark, input_dir)
    assert_rows(unified_df.select("campaign_name", "spend"), [("old", 5), ("old", 7)])
    reconciled_df = advertising.ad_join_reconciliation(spark, input_dir)
    assert_rows(
        reconciled_df.select("outcome", "total_spend"), [("moved", 5), ("no_adset", 7)]
    )


def test_spend_spike_must_exceed_3x_baseline_with_7_days_of_history(spark, tmp_path):
    def make_rows(campaign_id, history_days, last_spend):
        history = [
            (date(2022, 1, 1 + day), campaign_id, 1, 10) for day in range(history_days)
        ]
        return [*history, (date(2022, 1, 29), campaign_id, 1, last_spend)]

    rows = make_rows(1, 7, 31) + make_rows(2, 7, 30) + make_rows(3, 6, 99)
    input_dir = write_tables(tmp_path, facebook_ads_basic_daily=rows)
    spikes_df = advertising.campaign_spend_spikes(spark, input_dir)
    assert_rows(spikes_df, [(1, date(2022, 1, 29), 31, 0, 7, 10.0, 3.1)])


def test_significance_tests_disagree_on_small_sample(spark, tmp_path):
    rows = [(user_id, None, "a", int(user_id < 2), 1) for user_id in range(20)]
    rows += [(user_id, None, "b", int(user_id < 28), 1) for user_id in range(20, 40)]
    assert_rows(
        experiments.experiment_report(spark, write_tables(tmp_path, ab_test_data=rows)),
        [
            (1, "t", -2.276361, 38, 0.028545, True),
            (1, "chi_square", 3.333333, 1, 0.067889, False),
            (1, "fisher", 6.0, None, 0.064833, False),
        ],
        tolerance=2e-5,
    )


def test_funnel_counts_any_occurrence_strictly_after_previous_step(spark, tmp_path):
    events_by_user = {
        1: [(0, "click"), (1, "view"), (2, "click"), (3, "signup"), (4, "purchase")],
        2: [(1, "view"), (1, "click"), (2, "signup")],
        3: [(1, "view"), (2, "click"), (3, "purchase"), (4, "signup")],
        4: [(1, "click")],
    }
    rows = [
        (user_id, "2022-01-09", f"2022-01-09 10:0{minute}:00", step)
        for user_id, events in events_by_user.items()
        for minute, step in events
    ]
    funnel_df = journeys.marketing_funnel(
        spark, write_tables(tmp_path, funnel_events=rows)
    )
    assert_rows(funnel_df.select("step_no", "visits"), [(1, 3), (2, 2), (3, 2), (4, 1)])


def test_survey_filters_match_substrings_and_answer_counts_match_exactly(
    spark, tmp_path
):
    responses = [
        (1, None, "Remote", "Python;SQL", None, "A", 100.0),
        (2, None, "Remote", "C;MicroPython", None, "A", 300.0),
        (3, None, "On site", "Go", None, "A", 300.0),
        (4, None, "Remote", None, None, "B", 50.0),
        (5, None, None, "python", None, None, None),
    ]
    input_dir = write_tables(tmp_path, survey_results_public=responses)
    compensation_df = surveys.compensation_by_segment(spark, input_dir)
    assert_rows(
        compensation_df, [("A", True, 2, 2, 200, 200), ("A", False, 1, 1, 300, 300)]
    )
    answers_df = surveys.answer_counts(spark, input_dir).filter(
        "answer IN ('Python', 'Remote')"
    )
    assert_rows(answers_df.drop("question"), [("Python", 1, 20), ("Remote", 3, 60)])
    top_earners_df = surveys.top_earners(spark, input_dir, count=2)
    assert_rows(top_earners_df.select("position", "response_id"), [(1, 2), (2, 3)])
