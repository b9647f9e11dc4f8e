"""Test metrics against hand-computed or brute-force results, covering nulls, ties and boundaries."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from growthledger.operators.raking import rake
from growthledger.plans import advertising, experiments, journeys, revenue, surveys
from growthledger.sources.published import read_published
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_rows, write_tables

DECEMBER, JANUARY, FEBRUARY, MARCH = date(2021, 12, 1), *(
    date(2022, n, 1) for n in (1, 2, 3)
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def payers(tmp_path_factory) -> str:
    """Write payer data: user 1 skips February, user 2 pays once, user 3 pays 0.00 and has no profile."""
    payments = [(1, "g", "2021-12-31", "10.00"), *2 * [(1, "g", "2022-01-01", "2.00")]]
    payments += [(1, "g", "2022-03-31", "6.00"), (2, None, "2021-12-01", "4.00")]
    payments += [(3, "g", "2022-03-01", "0.00"), (None, "g", "2022-09-01", "9.00")]
    payments += [(2, "g", "2022-02-01", None)]
    users = [(1, "en", False, 29), (2, "en", None, 30)]
    data_dir = tmp_path_factory.mktemp("payers")
    return write_tables(data_dir, games_payments=payments, games_paid_users=users)


def test_cohort_retention(spark, payers):
    expected = [
        (DECEMBER, 0, 2, 2, 14, 1.0, 7.0),
        (DECEMBER, 1, 2, 1, 4, 0.5, 9.0),
        (DECEMBER, 2, 2, 0, 0, 0.0, 9.0),
        (DECEMBER, 3, 2, 1, 6, 0.5, 12.0),
        (MARCH, 0, 1, 1, 0, 1.0, 0.0),
    ]
    assert_rows(revenue.cohort_retention(spark, payers), expected)


def test_revenue_by_segment(spark, payers):
    expected = [
        ("language", "en", JANUARY, 1, 4, 4, 0, 0, 0, 6, 1, 4, 50, 28.57),
        ("language", "en", FEBRUARY, 0, 0, None, 0, 0, 0, 0, 1, 4, 100, 100),
        ("language", "en", MARCH, 1, 6, 6, 0, 6, 0, 0, 0, 0, None, None),
        ("language", None, MARCH, 1, 0, 0, 0, 0, 0, 0, 0, 0, None, None),
        ("age_band", "30", JANUARY, 0, 0, None, 0, 0, 0, 0, 1, 4, 100, 100),
    ]
    actual_df = revenue.revenue_by_segment(spark, payers).where(
        "dimension = 'language' OR segment = '30'"
    )
    assert_rows(
        actual_df.withColumn("revenue_churn_rate", actual_df[-1].cast("double")),
        expected,
    )
    filtered_df = revenue.revenue_by_segment(
        spark,
        payers,
        by=["has_older_device_model"],
        first_month="2021-12",
        last_month="2021-12",
    )
    assert_rows(filtered_df.select("segment", "new_mrr"), [("false", 10), (None, 4)])


def test_payer_change_drivers_use_full_history_for_date_range(spark, payers, tmp_path):
    drivers_df = revenue.payer_change_drivers(
        spark, payers, tmp_path, "2022-02", "2022-03", ["language"]
    )
    expected = [
        (FEBRUARY, "en", 0, 1, 0, 0, 1, -1, -1, 1),
        (MARCH, "en", 1, 0, 0, 1, 0, 1, 2, 1),
        (MARCH, None, 1, 0, 1, 0, 0, 1, 2, 1),
    ]
    assert_rows(drivers_df, expected)
    bridge_df = read_published(spark, f"{tmp_path}/segment_bridge")
    assert_rows(
        bridge_df.select("reactivated_mrr", "churned_revenue"), [(0, 4), (6, 0), (0, 0)]
    )


def test_payer_state_projection(spark, payers):
    # The "en" state sequences are 0, 0, 1, 0 and 0, 1, 2, 3. The null segment has no transitions yet.
    transition_matrix = np.array(
        [[1 / 3, 2 / 3, 0, 0], [0.5, 0, 0.5, 0], [0, 0, 0, 1], [0, 0, 0, 1]]
    )
    english_rows = [
        ("en", n, np.linalg.matrix_power(transition_matrix, n)[0, 0])
        for n in range(1, 13)
    ]
    unknown_rows = [(None, n, 1.0) for n in range(1, 13)]
    assert_rows(
        revenue.payer_state_projection(spark, payers), english_rows + unknown_rows
    )


def test_campaign_revenue_attribution(spark, tmp_path):
    touches = [
        (1, "03-01 00:00:00", "B"),
        (1, "03-01 00:00:00", "a"),
        (1, "03-20 10:00:00", "NaN"),
    ]
    touches += [
        (2, "03-05 23:59:59", "late"),
        (2, "03-06 00:00:00", "later"),
        (None, "03-05 01:00:00", "x"),
    ]
    events = [
        (user, None, f"2022-{ts}", None, f"utm_campaign={tag}")
        for user, ts, tag in touches
    ]
    payments = [*2 * [(1, "g", "2022-03-31", "1.00")], (1, "g", "2022-04-01", "4.00")]
    payments += [
        (2, "g", "2022-03-05", "-8.00"),
        (3, "g", "2022-03-05", "16.00"),
        (2, "g", None, "1.00"),
    ]
    data_dir = write_tables(tmp_path, funnel_events=events, games_payments=payments)
    expected = [("a", 2, 1, 2), ("late", 1, 1, -8), (None, 2, 2, 20)]
    assert_rows(journeys.campaign_revenue_attribution(spark, data_dir), expected)


@pytest.mark.parametrize("window_days", [0, 30, 2500])
def test_attribution_window_spans_time_bucket_boundaries(spark, tmp_path, window_days):
    boundaries = [
        date(1970, 1, 1) + timedelta(days) for days in (-2000, 0, 2501, 20_000)
    ]
    visit_dates = [
        boundary + timedelta(offset)
        for boundary in boundaries
        for offset in (-31, -30, -1, 0, 1)
    ]
    events = [
        (user, None, f"{day} 23:59", None, "utm_campaign=a")
        for user, day in enumerate(visit_dates)
    ]
    events += [
        (0, None, None, None, "utm_campaign=b"),
        (0, None, f"{visit_dates[0]} 23:59:30", None, None),
    ]
    payments = [
        (user, "g", day + timedelta(delay), amount)
        for user, day in enumerate(visit_dates)
        for delay, amount in (
            (-1, "1"),
            (0, "10"),
            (window_days, "10"),
            (window_days + 1, "1"),
        )
    ]
    payments += [(None, "g", visit_dates[0], "5"), (0, "g", visit_dates[0], None)]
    data_dir = write_tables(tmp_path, funnel_events=2 * events, games_payments=payments)
    attributed_df = journeys.campaign_revenue_attribution(spark, data_dir, window_days)
    assert_rows(attributed_df, [("a", 40, 20, 400), (None, 40, 20, 40)])


def test_campaign_ranking(spark, tmp_path):
    campaigns = [
        ("a", 100, 200),
        ("b", 200, 400),
        ("median", 300, 0),
        ("costly", 900, 900),
    ]
    campaigns += [
        ("free", None, 5),
        ("top", 400, 1200),
        ("even", 500, 750),
        (None, 7, 7),
    ]
    rows = [
        dict(campaign_name=n, spend=s, value=v, impressions=8, clicks=1)
        for n, s, v in campaigns
    ]
    ranking_df = advertising.campaign_ranking(
        spark, write_tables(tmp_path, google_ads_basic_daily=rows)
    )
    expected = [("top", 200, 1, False), ("a", 100, 2, False), ("b", 100, 2, False)]
    expected += [
        ("even", 50, 4, True),
        ("costly", 0, 5, True),
        ("median", -100, 6, False),
    ]
    columns = ["campaign_name", "romi", "romi_rank", "needs_review"]
    assert_rows(ranking_df.select(columns), [*expected, ("free", None, 7, False)])


def test_lift_over_time(spark, tmp_path):
    exposures = [
        ("01 12:00:00", "a", 0),
        ("01 12:00:00", "a", 1),
        ("08 11:59:59.999999", "b", 1),
    ]
    exposures += [
        ("08 12:00:00", "b", 0),
        ("01 00:00:00", "c", 1),
        ("01 00:00:00", "a", None),
    ]
    rows = [(1, f"2022-03-{ts}", arm, outcome, 7) for ts, arm, outcome in exposures] + [
        (1, None, "a", 1, 7)
    ]
    lifts_df = experiments.lift_over_time(
        spark, write_tables(tmp_path, ab_test_data=rows)
    )
    assert_rows(lifts_df, [(7, 1, 2, 1, 50.0, 50.0), (7, 2, 0, 1, None, 0.0)])


def test_control_baseline_deduplicates_users_per_experiment(spark, tmp_path):
    exposures = [(1, 1, 1), (1, 1, 2), (2, 0, 1), (2, 0, 1), (3, 0, 2), (None, 0, 2)]
    rows = [
        (user, None, "a", outcome, experiment, "phone")
        for user, outcome, experiment in exposures
    ]
    baseline_df = experiments.control_baseline(
        spark, write_tables(tmp_path, ab_test_data=rows)
    )
    assert_rows(baseline_df, [("phone", 6, 4, 2, 0.5, "50.00%")])


def test_platform_statistics_match_pandas_null_handling(spark, sample_dir):
    measures = ["spend", "impressions", "reach", "clicks", "leads", "value"]
    ads = pd.DataFrame(read_rows(sample_dir, "facebook_ads_basic_daily"))[measures]
    points = ads[["spend", "value"]].dropna()
    corr = ads.corr()
    coefs = np.polyfit(points.spend, points.value, 1)
    value_corr = corr.value.drop("value")
    assert len(points) < ads.spend.count() < len(ads)

    def run_for_facebook(analysis):
        return (
            analysis(spark, sample_dir).where("platform = 'facebook'").drop("platform")
        )

    spend_stats = (ads.spend.count(), *ads.spend.quantile([0.5, 0.9, 0.99]))
    assert_rows(run_for_facebook(advertising.platform_spend_percentiles), [spend_stats])
    extremes = (
        value_corr.idxmax(),
        value_corr.max(),
        value_corr.idxmin(),
        value_corr.min(),
    )
    assert_rows(run_for_facebook(advertising.platform_value_correlates), [extremes])
    assert_rows(
        run_for_facebook(advertising.platform_value_fit),
        [(len(points), *coefs, corr.value.spend**2)],
    )
    for a, b, n, actual in collect_rows(
        run_for_facebook(advertising.platform_correlations)
    ):
        assert (n, actual) == (len(ads[[a, b]].dropna()), pytest.approx(corr[a][b]))
    band = run_for_facebook(advertising.platform_value_band).toPandas()
    assert band.fit.to_numpy() == pytest.approx(np.polyval(coefs, band.x))


def test_density_can_be_scaled_to_histogram_counts(spark, odd_dir):
    group_cols = ["experiment_id", "test_group"]
    bins = (
        experiments.conversion_histogram(spark, odd_dir).toPandas().groupby(group_cols)
    )
    scale = bins.n.sum() * (bins.bin_high.first() - bins.bin_low.first())
    curves = experiments.conversion_density(
        spark, odd_dir, histogram_scale=True
    ).toPandas()
    expected = curves.density * curves.join(scale.rename("scale"), on=group_cols).scale
    assert len(curves) and curves.height.to_numpy() == pytest.approx(
        expected.to_numpy()
    )


def test_experiment_retention_matches_reference_log_rank_test(spark, folder):
    payment_dates = defaultdict(set)
    exposures = defaultdict(list)
    streaks = defaultdict(list)
    for row in read_rows(folder, "games_payments"):
        if None not in (row["user_id"], row["payment_date"], row["revenue_amount_usd"]):
            payment_dates[row["user_id"]].add(row["payment_date"])
    paid_months = {
        user: {12 * day.year + day.month for day in days}
        for user, days in payment_dates.items()
    }
    last_month = max(map(max, paid_months.values()))
    for row in read_rows(folder, "ab_test_data"):
        key = row["experiment_id"], row["user_id"]
        if None not in (*key, row["timestamp"]) and row["test_group"] in ("a", "b"):
            exposures[key].append((row["timestamp"].date(), row["test_group"]))
    for (experiment, user), user_exposures in exposures.items():
        start, arm = min(user_exposures)
        first_payment = min(
            (day for day in payment_dates[user] if 0 <= (day - start).days < 30),
            default=None,
        )
        if first_payment and all(
            exposed_arm == arm for _, exposed_arm in user_exposures
        ):
            month = 12 * first_payment.year + first_payment.month
            duration = 1
            while month + duration in paid_months[user]:
                duration += 1
            streaks[experiment].append(
                (arm == "b", duration, month + duration <= last_month)
            )
    expected = []
    for experiment, experiment_streaks in streaks.items():
        treated, duration, churned = map(np.array, zip(*experiment_streaks))
        excess_events = variance = 0.0
        for k in set(duration[churned]):
            events = churned & (duration == k)
            at_risk = events | (duration > k)
            n = at_risk.sum()
            d = events.sum()
            treated_share = treated[at_risk].mean()
            excess_events += treated[events].sum() - d * treated_share
            variance += (
                d * treated_share * (1 - treated_share) * (n - d) / max(n - 1, 1)
            )
        log_rank_result = (None, None, None)
        if variance:
            p = math.erfc(abs(z := excess_events / variance**0.5) / 2**0.5)
            log_rank_result = (z, p, p < 0.05)
        counts = [
            x.sum() for x in (~treated, treated, churned & ~treated, churned & treated)
        ]
        expected.append((experiment, *counts, *log_rank_result))
    assert_rows(experiments.experiment_retention_test(spark, folder), expected)


def test_language_combinations_match_brute_force_itemset_counts(spark, folder):
    baskets = defaultdict(set)
    for row in read_rows(folder, "survey_results_public"):
        languages = {
            x.strip(" ") for x in (row["language_have_worked_with"] or "").split(";")
        } - {""}
        if languages and row["response_id"] is not None:
            baskets[row["response_id"]] |= languages
    n, counts = len(baskets), Counter()
    for basket in baskets.values():
        counts.update(
            x
            for size in range(len(basket))
            for x in combinations(sorted(basket), size + 1)
        )
    expected = [
        (
            ";".join(x),
            len(x),
            users,
            users / n,
            users / n / math.prod(counts[item,] / n for item in x),
        )
        for x, users in counts.items()
        if len(x) > 1 and 100 * users >= n
    ]
    assert expected
    assert_rows(surveys.language_combinations(spark, folder), expected)


def test_language_combinations_min_support_is_inclusive(spark, tmp_path):
    answers = ["A;B"] * 7 + ["A;C"] * 6 + ["C"] * 687
    rows = [
        dict(response_id=n, language_have_worked_with=x) for n, x in enumerate(answers)
    ]
    actual_df = surveys.language_combinations(
        spark, write_tables(tmp_path, survey_results_public=rows)
    )
    assert_rows(actual_df, [("A;B", 2, 7, 0.01, 700 / 13)])


def test_nonresponse_weights_match_iterative_proportional_fitting(
    spark, sample_dir, tmp_path
):
    questions = ["country", "ed_level", "remote_work"]
    responses = pd.DataFrame(read_rows(sample_dir, "survey_results_public"))
    responses["weight"] = np.isfinite(responses.converted_comp_yearly) * 1.0
    answers = [responses[question].fillna("skipped") for question in questions]
    responses = responses[
        np.all([responses.weight.groupby(x).transform("max") for x in answers], axis=0)
    ].copy()
    for answer in answers * 60:
        responses["weight"] /= responses.weight.groupby(answer).transform("mean")
    cells = responses[responses.weight > 0].groupby(questions, dropna=False)
    expected = [
        (
            *cell[questions].iloc[0],
            len(cell),
            cell.converted_comp_yearly.mean(),
            cell.weight.iloc[0],
        )
        for _, cell in cells
    ]
    assert_rows(
        surveys.survey_nonresponse_weights(spark, sample_dir, tmp_path), expected
    )

    margins = read_published(spark, f"{tmp_path}/weight_margins").toPandas()
    assert margins.summed_weight.to_numpy() == pytest.approx(margins.target.to_numpy())
    weighted = read_published(spark, f"{tmp_path}/weighted_responses").toPandas()
    mean = np.average(weighted.converted_comp_yearly, weights=weighted.weight)
    overall = (
        read_published(spark, f"{tmp_path}/weighted_pay").where("scope = 'all'").first()
    )
    assert (weighted.weight.sum(), overall.weighted_mean_comp) == pytest.approx(
        (len(responses), mean)
    )


@pytest.mark.parametrize(
    ("silent", "weights"), [(1, [1.0, 3.0, 3.0]), (2, [None] * 3), (3, [None] * 3)]
)
def test_rake_returns_null_weights_without_a_positive_solution(spark, silent, weights):
    # The margins force the first cell's weighted count to 2 - silent (the last cell's nonrespondents).
    cells = [
        ("a", "x", 1, 2),
        ("a", None, 1, 2),
        ("b", "x", 1, 2),
        ("b", None, 0, silent),
    ]
    cells_df = spark.createDataFrame(
        cells, "one string, other string, n long, rows long"
    )
    assert_rows(
        rake(cells_df, ["one", "other"]).select("weight"), [(x,) for x in weights]
    )
