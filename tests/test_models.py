"""Tests for models and solvers using brute-force references, synthetic effects and holdout data."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from growthledger.operators import ConvergenceError
from growthledger.operators.learning import fit_glm
from growthledger.operators.markov import removal_effects
from growthledger.operators.robust import huber_fit
from growthledger.plans import ad_export, advertising, experiments, journeys, revenue
from growthledger.plans.advertising.budget import reallocate_budget, fit_response_curves
from growthledger.plans.advertising.mix import fit_media_mix_model
from growthledger.sources.published import read_published
from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.tables import read_rows, write_tables

TRANSITION_SCHEMA = "origin string, destination string, moves long, wins long"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def write_payments_with_altered_future(sample_dir, tmp_path, cutoff: date) -> str:
    """Write the sample payments before the cutoff, plus one payment in the sample's last month."""
    payments = read_rows(sample_dir, "games_payments")
    history = [
        row for row in payments if row["payment_date"] and row["payment_date"] < cutoff
    ]
    return write_tables(
        tmp_path / "other",
        games_payments=[*history, (1, "other", "2022-12-31", "999.00")],
        games_paid_users=read_rows(sample_dir, "games_paid_users"),
    )


def test_churn_scores_are_predictive_and_calibrated_without_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = revenue.churn_prediction(spark, sample_dir, tmp_path)
    pdf = scores_df.toPandas()
    churned, retained = (
        pdf.churn_probability[pdf.churned == flag].values for flag in (True, False)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc > 0.68
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.08)
    assert read_published(
        spark, f"{tmp_path}/churn_quality"
    ).first().auc == pytest.approx(auc)

    altered_dir = write_payments_with_altered_future(
        sample_dir, tmp_path, date(2022, 12, 1)
    )
    altered_df = revenue.churn_prediction(spark, altered_dir)
    assert_rows(altered_df.drop("churned"), collect_rows(scores_df.drop("churned")))


def test_future_value_identifies_top_payers_without_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = revenue.future_value_prediction(spark, sample_dir, tmp_path)
    pdf = scores_df.toPandas().sort_values("predicted_value", ascending=False)
    actual = pdf.actual_value.astype(float)
    top_quintile_share = actual.head(math.ceil(len(pdf) / 5)).sum() / actual.sum()
    assert top_quintile_share > 0.77
    assert pdf.predicted_value.sum() == pytest.approx(actual.sum(), rel=0.2)
    metrics = read_published(spark, f"{tmp_path}/future_value_quality").first()
    assert metrics.top_share == pytest.approx(top_quintile_share, abs=0.01)

    altered_dir = write_payments_with_altered_future(
        sample_dir, tmp_path, date(2022, 7, 1)
    )
    altered_df = revenue.future_value_prediction(spark, altered_dir)
    assert_rows(
        altered_df.drop("actual_value"), collect_rows(scores_df.drop("actual_value"))
    )


@pytest.mark.parametrize(
    ("model", "outcome", "since"),
    [
        (revenue.churn_prediction, "churned", date(2022, 12, 1)),
        (revenue.future_value_prediction, "actual_value", date(2022, 7, 1)),
    ],
)
def test_backtest_scores_match_live_run_at_cutoff(
    spark, sample_dir, tmp_path, model, outcome, since
):
    payments = read_rows(sample_dir, "games_payments")
    history = [
        row for row in payments if row["payment_date"] and row["payment_date"] < since
    ]
    users = read_rows(sample_dir, "games_paid_users")
    snapshot_dir = write_tables(
        tmp_path, games_payments=history, games_paid_users=users
    )
    live_df = model(spark, snapshot_dir, backtest=False)
    assert_rows(live_df.select(outcome).distinct(), [(None,)])
    assert_rows(
        live_df.drop(outcome), collect_rows(model(spark, sample_dir).drop(outcome))
    )


def test_future_value_is_robust_to_outlier_account(spark, sample_dir, tmp_path):
    months = [
        date(year, month, 1) for year in (2020, 2021, 2022) for month in range(1, 13)
    ]
    payments = read_rows(sample_dir, "games_payments") + [
        (0, "g", m, "9000000.00") for m in months
    ]
    df = revenue.future_value_prediction(
        spark, write_tables(tmp_path, games_payments=payments)
    )
    pdf = df.toPandas().astype(float).sort_values("predicted_value", ascending=False)
    outlier = pdf[pdf.user_id == 0]
    others = pdf[pdf.user_id != 0]
    for users in (outlier, others):
        assert users.predicted_value.sum() == pytest.approx(
            users.actual_value.sum(), rel=0.25
        )
    assert (
        others.actual_value.head(len(others) // 5).sum()
        > 0.75 * others.actual_value.sum()
    )


def test_mrr_forecast_is_accurate_on_holdout_months(spark, sample_root, tmp_path):
    large_dir = str(sample_root / "sf0.1")
    forecast_df = revenue.mrr_forecast(spark, large_dir, tmp_path)
    pdf = forecast_df.toPandas()
    assert (
        pdf.groupby("game_name")
        .actual_mrr.agg(["size", "count"])
        .eq([6, 3])
        .all(axis=None)
    )
    holdout = pdf.dropna().astype({"actual_mrr": float})
    error = (
        holdout.forecast_mrr - holdout.actual_mrr
    ).abs().sum() / holdout.actual_mrr.sum()
    assert error < 0.12
    metrics_df = read_published(spark, f"{tmp_path}/mrr_forecast_error").where(
        "scope = 'all'"
    )
    assert metrics_df.first().relative_error == pytest.approx(error)

    altered_df = revenue.mrr_forecast(
        spark,
        write_payments_with_altered_future(large_dir, tmp_path, date(2022, 10, 1)),
    )
    assert_rows(
        altered_df.drop("actual_mrr"), collect_rows(forecast_df.drop("actual_mrr"))
    )


def test_models_return_predictions_without_training_data(spark, tmp_path):
    payments = [(1, "g", "2022-11-01", "5.00"), (2, "g", "2022-12-01", "5.00")]
    churn_dir = write_tables(tmp_path / "a", games_payments=payments)
    assert collect_rows(revenue.churn_prediction(spark, churn_dir)) == [(1, True, 0.5)]
    value_dir = write_tables(
        tmp_path / "b", games_payments=[*payments, (1, "g", "2022-06-30", "2.00")]
    )
    assert collect_rows(revenue.future_value_prediction(spark, value_dir)) == [
        (1, 2, 5, 0.0)
    ]


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_glm_fit_maximizes_likelihood(spark, family):
    rng = np.random.default_rng(3)
    x = rng.exponential(size=4000)
    y = (
        rng.random(len(x)) < 0.2 + x / 10
        if family == "binomial"
        else rng.poisson(2 + 3 * x)
    )
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    fitted = df.select(fit_glm(df, ["x"], "y", family)).toArrow()[0].to_numpy()
    gradient = [(y - fitted).mean(), ((y - fitted) * x).mean()]
    assert gradient == pytest.approx([0, 0], abs=0.002 * y.mean())


@pytest.mark.parametrize(
    "model", [revenue.churn_prediction, revenue.future_value_prediction]
)
def test_unconverged_fit_publishes_nothing(spark, sample_dir, tmp_path, model):
    with pytest.raises(ConvergenceError):
        model(spark, sample_dir, tmp_path, max_iterations=1)
    assert not any(tmp_path.iterdir())


def test_unconverged_huber_fit_raises(spark):
    points_df = spark.range(40).selectExpr(
        "0 AS name", "id AS x", "IF(id = 39, 1e6, id) AS y"
    )
    with pytest.raises(ConvergenceError):
        huber_fit(points_df, "x", "y", ["name"], max_passes=1)


def test_payer_clusters_are_converged_kmeans_solution(spark, folder, tmp_path):
    payers = revenue.payer_clusters(spark, folder, tmp_path).toPandas()
    ltv = payers.ltv.astype(float).clip(lower=0)
    features = np.column_stack(
        [payers.months_away, np.log1p(payers.payments), np.log1p(ltv)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.stack([features[payers.cluster == k].mean(axis=0) for k in range(5)])
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == payers.cluster).mean() >= 0.995
    assert distances.min(axis=1).sum() < 0.3 * np.square(features).sum()
    published_df = read_published(spark, f"{tmp_path}/cluster_centres")
    expected = [(k, (payers.cluster == k).sum(), *centroids[k]) for k in range(5)]
    assert_rows(
        published_df.select("cluster", "users", "recency", "frequency", "value"),
        expected,
    )


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_payers(spark, tmp_path, distinct):
    amounts = [1] * 200 + [100, 101, 102, 103, 10**9][: distinct - 1]
    payments = [
        (user, "g", "2022-01-01", Decimal(amount))
        for user, amount in enumerate(amounts)
    ]
    payers_df = revenue.payer_clusters(
        spark, write_tables(tmp_path, games_payments=payments)
    )
    assignments = collect_rows(payers_df.select("ltv", "cluster").distinct())
    assert len(assignments) == distinct
    assert {cluster for _, cluster in assignments} == set(range(min(distinct, 5)))


def test_value_regression_matches_numpy(spark, folder):
    _, rows = run_sql(
        r"""SELECT year(TRY_CAST(ad_date AS DATE)), total_value, 1, COLUMNS('total_[sic]')
            FROM facebook_ads_data WHERE regexp_full_match(ad_date, '2\d{3}-\d\d-\d\d')""",
        folder,
    )
    data = np.array([row for row in rows if None not in row], dtype=float)
    train = data[data[:, 0] < 2022]
    test = data[data[:, 0] >= 2022]
    weights = np.linalg.lstsq(train[:, 2:], train[:, 1])[0]
    mse = np.square(test[:, 2:] @ weights - test[:, 1]).mean()
    expected = (len(train), len(test), *weights, mse**0.5, 1 - mse / test[:, 1].var())
    assert_rows(ad_export.ad_value_regression(spark, folder), [expected])


def assert_minimizes_huber_loss(fit, x: np.ndarray, y: np.ndarray) -> None:
    """Assert the fit minimizes Huber loss. The loss is convex, so a zero gradient is sufficient."""
    delta = max(2 * np.median(np.abs(y - np.polyval(np.polyfit(x, y, 1), x))), 1)
    residuals = y - fit.intercept - fit.slope * x
    clipped = np.clip(residuals, -delta, delta)
    assert (fit.n, fit.delta) == (len(x), pytest.approx(delta))
    assert fit.loss == pytest.approx(
        (clipped * (residuals - clipped / 2)).sum(), rel=1e-9, abs=1e-6
    )
    gradient = [clipped.mean(), (clipped * (x - x.mean()) / x.std()).mean()]
    assert gradient == pytest.approx([0, 0], abs=1e-6 * delta)


def test_robust_fit_minimizes_huber_loss_per_campaign(spark, folder):
    ads_pdf = pd.DataFrame(read_rows(folder, "facebook_ads_data"))
    campaigns = ads_pdf.dropna(subset=["total_spend", "total_value"]).groupby(
        "campaign_name"
    )
    eligible = {
        name: g for name, g in campaigns if len(g) >= 30 and g.total_spend.nunique() > 1
    }
    fits = ad_export.robust_spend_value_fit(spark, folder).collect()
    assert sorted(fit.campaign_name for fit in fits) == sorted(eligible)
    for fit in fits:
        group = eligible[fit.campaign_name]
        assert_minimizes_huber_loss(
            fit, group.total_spend.values, group.total_value.values
        )


@pytest.mark.parametrize("rows_per_part", [7, 1000])
def test_huber_fit_handles_edge_cases_with_and_without_chunking(spark, rows_per_part):
    rng = np.random.default_rng(4)
    x = np.arange(40.0)
    skewed_x = np.r_[np.full(37, 100.0), 500, 500, 900]
    groups = {
        "exact": (x, 3 * x + 5),
        "heavy tails": (x, 3 * x + 50 * rng.standard_cauchy(40)),
        "one wild point": (x, np.r_[x[:-1], 1e9]),
        "only outliers off the main spend": (
            skewed_x,
            np.r_[rng.normal(size=37), 9e4, -5e4, 7],
        ),
        None: (1e9 + x, rng.normal(size=40) * 1e4),
    }
    rows = [
        (name, *map(float, point)) for name, xy in groups.items() for point in zip(*xy)
    ]
    points_df = spark.createDataFrame(rows, "name string, spend double, gain double")
    fits = huber_fit(
        points_df, "spend", "gain", ["name"], rows_per_part=rows_per_part
    ).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        assert_minimizes_huber_loss(fit, *groups[fit.name])


def test_adjusted_effects_match_dense_row_level_fit(spark, folder):
    pdf = pd.DataFrame(read_rows(folder, "ab_test_data"))
    pdf = pdf[pdf.test_group.isin(["a", "b"]) & pdf.conversion.isin([0, 1])]
    expected = []
    for experiment, group in pdf.groupby("experiment_id"):
        if group.test_group.nunique() < 2:
            continue
        strata = pd.get_dummies(group.segment, dummy_na=True)
        design = np.column_stack([np.ones(len(group)), group.test_group == "b", strata])
        weights = np.zeros(design.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-design @ weights))
            hessian = design.T * (p * (1 - p)) @ design + np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian, design.T @ (p - group.conversion.values) + weights
            )
        base_logit = weights[0] + design[:, 2:] @ weights[2:]
        rates = [
            (1 / (1 + np.exp(-base_logit - arm * weights[1]))).mean() for arm in (0, 1)
        ]
        expected.append((int(experiment), len(group), np.exp(weights[1]), *rates))
    assert_rows(experiments.adjusted_treatment_effect(spark, folder), expected)


def get_exposed_user_revenue(folder: str) -> pd.DataFrame:
    """Return each single-arm user's 30-day revenue before and starting from first exposure."""
    columns, rows = run_sql(
        """WITH users AS (
               SELECT experiment_id, user_id, min(test_group) = 'b' AS changed,
                      min(timestamp)::DATE AS seen
               FROM ab_test_data
               WHERE test_group IN ('a', 'b') AND user_id IS NOT NULL AND timestamp IS NOT NULL
               GROUP BY ALL HAVING count(DISTINCT test_group) = 1)
           SELECT experiment_id, changed,
                  sum(revenue_amount_usd) FILTER (seen - payment_date BETWEEN 1 AND 30) AS earlier,
                  sum(revenue_amount_usd) FILTER (payment_date - seen BETWEEN 0 AND 29) AS later
           FROM users LEFT JOIN games_payments USING (user_id)
           GROUP BY experiment_id, user_id, changed""",
        folder,
    )
    return (
        pd.DataFrame(rows, columns=columns)
        .astype(float)
        .fillna({"earlier": 0, "later": 0})
    )


def test_rank_test_matches_pairwise_comparison(spark, folder):
    expected = []
    for experiment, users in get_exposed_user_revenue(folder).groupby("experiment_id"):
        a, b = (users.later[users.changed == arm].to_numpy() for arm in (0, 1))
        n = len(users)
        n_pairs = len(a) * len(b)
        ties = users.later.value_counts()
        centered_u = np.sign(b[:, None] - a).sum() / 2
        test_result = (None, None, None)
        if n_pairs and len(ties) > 1:
            variance = n_pairs / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
            z = np.sign(centered_u) * (abs(centered_u) - 0.5) / math.sqrt(variance)
            p = math.erfc(abs(z) / math.sqrt(2))
            test_result = (z, p, p < 0.05)
        superiority = 0.5 + centered_u / n_pairs if n_pairs else None
        expected.append((int(experiment), len(a), len(b), superiority, *test_result))
    assert_rows(experiments.experiment_revenue_rank_test(spark, folder), expected)


def test_variance_reduced_effects_match_user_level_regression(spark, folder):
    results = experiments.variance_reduced_revenue_test(spark, folder).collect()
    users = get_exposed_user_revenue(folder)
    assert len(results) == (users.groupby("experiment_id").changed.nunique() == 2).sum()
    for result in results:
        group = users[users.experiment_id == result.experiment_id].assign(intercept=1)
        use_covariate = group.groupby("changed").earlier.nunique().max() > 1
        design = group[
            ["changed", "intercept", "earlier"][: 2 + use_covariate]
        ].to_numpy()
        weights = np.linalg.lstsq(design, group.later)[0]
        assert result.effect == pytest.approx(weights[0], abs=1e-9)
        rss = np.square(design @ weights - group.later).sum()
        dof = len(group) - 2 - use_covariate
        if rss < 1e-15:
            assert result.standard_error is None and result.p_value is None
        else:
            variance = rss / dof * np.linalg.inv(design.T @ design)[0, 0]
            assert result.standard_error == pytest.approx(variance**0.5)


def compute_conversion_probability(
    transitions: Counter, removed_source: str | None
) -> float:
    """Iterate the Markov chain to get P(conversion), dropping paths through `removed_source`."""
    out_counts = Counter()
    for (origin, _), count in transitions.items():
        out_counts[origin] += count
    state_probs = {"<start>": 1.0}
    conversion_prob = 0.0
    while sum(state_probs.values()) > 1e-16:
        next_probs = defaultdict(float)
        for (origin, destination), count in transitions.items():
            next_probs[destination] += (
                state_probs.get(origin, 0) * count / out_counts[origin]
            )
        conversion_prob += next_probs["<won>"]
        state_probs = {
            state: prob for state, prob in next_probs.items() if state != removed_source
        }
    return conversion_prob


def test_removal_effects_match_brute_force_removal(spark, folder):
    touches = defaultdict(set)
    purchases = defaultdict(list)
    for row in read_rows(folder, "funnel_events"):
        if row["user_id"] is None or row["ts"] is None:
            continue
        if row["step"] == "purchase":
            purchases[row["user_id"]].append(row["ts"])
        if source := re.search("utm_source=([^&#$]+)", row["url_parameters"] or ""):
            touches[row["user_id"]].add((row["ts"], source[1]))
    transitions, visits, conversions = Counter(), Counter(), 0
    for user, user_touches in touches.items():
        purchase_ts = min(purchases[user], default=None)
        if path := [
            source
            for ts, source in sorted(user_touches)
            if not purchase_ts or ts <= purchase_ts
        ]:
            transitions.update(
                zip(["<start>", *path], [*path, "<won>" if purchase_ts else "<lost>"])
            )
            visits.update(path)
            conversions += bool(purchase_ts)
    baseline = compute_conversion_probability(transitions, None)
    effects = {
        source: 1 - compute_conversion_probability(transitions, source) / baseline
        for source in visits
    }
    expected = [
        (s, visits[s], e, conversions * e / sum(effects.values()))
        for s, e in effects.items()
    ]
    assert_rows(journeys.channel_removal_effect(spark, folder), expected)


def test_removal_effects_on_large_graph_match_iterative_reference(spark):
    rng = np.random.default_rng(9)
    names = [f"source {number}" for number in range(3000)]
    transitions = Counter()
    for _ in range(3):
        transitions.update(zip(names, rng.permutation(names).tolist()))
    rows = [(*edge, count, 0) for edge, count in transitions.items()]
    for name, conversions in zip(names, rng.integers(4, size=len(names)).tolist()):
        transitions.update(
            {
                ("<start>", name): 3,
                (name, "<won>"): conversions,
                (name, "<lost>"): 3 - conversions,
            }
        )
        rows.append((name, None, 3, conversions))
    effects_df = removal_effects(spark.createDataFrame(rows, TRANSITION_SCHEMA))
    actual = dict(collect_rows(effects_df.select("state", "removal_effect")))
    baseline = compute_conversion_probability(transitions, None)
    assert len(actual) == len(names)
    for name in names[::1000]:
        assert actual[name] == pytest.approx(
            1 - compute_conversion_probability(transitions, name) / baseline
        )


def test_removal_effects_handle_cycle_with_low_exit_probability(spark):
    edges = [
        ("a", "b", 10**6, 0),
        ("b", "a", 10**6 - 1, 0),
        ("b", None, 1, 1),
        ("c", None, 3, 3),
    ]
    df = removal_effects(spark.createDataFrame(edges, TRANSITION_SCHEMA))
    assert_rows(
        df.select("state", "removal_effect"), [("a", 0.25), ("b", 0.25), ("c", 0.75)]
    )


def test_removal_effects_match_hand_computed_example(spark):
    # Paths: a -> a -> b converts; the single-touch paths b and c do not.
    edges = [(None, "a", 1, 0), (None, "b", 1, 0), (None, "c", 1, 0), ("a", "a", 1, 0)]
    edges += [("a", "b", 1, 0), ("b", None, 2, 1), ("c", None, 1, 0)]
    transitions_df = spark.createDataFrame(edges, TRANSITION_SCHEMA)
    expected = [("a", 2, 0.5, 1 / 3), ("b", 2, 1.0, 2 / 3), ("c", 1, 0.0, 0.0)]
    assert_rows(removal_effects(transitions_df), expected)


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    events = [(1, None, "2022-01-01 10:00:00", "view", "utm_source=mail")]
    df = journeys.channel_removal_effect(
        spark, write_tables(tmp_path, funnel_events=events)
    )
    assert collect_rows(df) == [("mail", 1, None, None)]


def test_mix_model_recovers_synthetic_ad_effect(spark):
    rng = np.random.default_rng(5)
    day = np.arange(1096)
    facebook, google = (np.repeat(rng.uniform(0, 9000, 137), 8) for _ in range(2))
    true_effect = 4 * np.sqrt(pd.Series(facebook).ewm(halflife=7).mean())
    baseline = (
        500 + day + 80 * np.sin(2 * np.pi * day / 365.25) + rng.normal(0, 5, len(day))
    )
    series = {"day": day, "mrr": baseline + true_effect, "new_paid_users": baseline}
    daily_df = spark.createDataFrame(
        pd.DataFrame({**series, "facebook": facebook, "google": google})
    )
    components = fit_media_mix_model(daily_df).toPandas()
    shares = (
        components.groupby(["outcome", "component"]).contribution.sum()
        / true_effect.sum()
    )
    assert shares["mrr", "facebook"] == pytest.approx(1, abs=0.03)
    assert 0 <= shares["mrr", "google"] < 0.03
    assert 0 <= shares["new_paid_users", "facebook"] < 0.03
    assert set(components.query("outcome == 'mrr'").half_life_days) == {7}
    assert components.held_out_error.max() < 0.01
    assert components.query("outcome == 'mrr'").ads_help.all()


def test_mix_model_does_not_attribute_seasonality_to_ads(spark):
    rng = np.random.default_rng(6)
    day = np.arange(1096)
    dates = pd.to_datetime(day, unit="D")
    season = rng.uniform(0.6, 1.6, 12)[dates.month - 1] + 0.3 * (dates.weekday >= 5)
    demand = (500 + day) * season + rng.normal(0, 30, len(day))
    spend = {
        name: 900 * season * rng.uniform(0.7, 1.3, 1096)
        for name in ("facebook", "google")
    }
    pdf = pd.DataFrame({"day": day, "mrr": demand, "new_paid_users": demand, **spend})
    components = (
        fit_media_mix_model(spark.createDataFrame(pdf))
        .where("outcome = 'mrr'")
        .toPandas()
    )
    ads = (
        components.groupby("component")[["contribution", "standard_error"]]
        .sum()
        .loc[list(spend)]
    )
    assert (ads.contribution < 3 * ads.standard_error).all()
    assert ads.contribution.sum() < 0.15 * demand.sum()


def test_mix_components_sum_to_monthly_actuals(spark, sample_dir):
    components_df = advertising.marketing_mix_model(spark, sample_dir)
    monthly_df = components_df.groupBy("year_month").pivot(
        "outcome", ["mrr", "new_paid_users"]
    )
    actuals_df = revenue.revenue_bridge(spark, sample_dir).select(
        "year_month", "mrr", "new_users"
    )
    assert_rows(monthly_df.sum("contribution"), collect_rows(actuals_df))


def test_outlier_dates_do_not_change_ad_share(spark, sample_dir, tmp_path):
    names = ("games_payments", "facebook_ads_basic_daily", "google_ads_basic_daily")
    tables = {name: read_rows(sample_dir, name) for name in names}
    tables["google_ads_basic_daily"] += [
        dict(ad_date=x, spend=0) for x in ("1970-01-01", "2023-01-20")
    ]
    tables["games_payments"].append((1, "g", "2099-01-01", "1.00"))

    def compute_ad_share(folder: str) -> float:
        pdf = (
            advertising.marketing_mix_model(spark, folder)
            .where("outcome = 'mrr'")
            .toPandas()
        )
        assert (pdf.ads_help == (pdf.held_out_error < pdf.baseline_error - 1e-9)).all()
        totals = pdf.groupby("component").contribution.sum()
        return (totals.facebook + totals.google) / totals.sum()

    share_with_outliers = compute_ad_share(write_tables(tmp_path, **tables))
    assert share_with_outliers == pytest.approx(compute_ad_share(sample_dir), abs=1e-4)


def test_reallocation_defaults_to_active_campaigns_and_recent_spend(spark, tmp_path):
    ads = [("2022-05-31", "weak", 100, 50), ("2022-05-25", "good", 100, 400)]
    ads += [("2022-05-03", "good", 100, 400), ("2022-05-24", "ended", 100, 900)]
    ads += [("2099-01-01", "stray", 1, 9)]
    rows = [
        dict(ad_date=day, campaign_name=name, spend=s, value=v)
        for day, name, s, v in ads
    ]
    budget_df = advertising.budget_reallocation(
        spark, write_tables(tmp_path, google_ads_basic_daily=rows)
    )
    expected = [("ended", 0), ("stray", 0), ("weak", 50), ("good", 150)]
    assert_rows(budget_df.select("campaign_name", "proposed_spend"), expected)


def test_elasticity_includes_zero_value_days(spark):
    # Each sale is worth 50; spend only affects the sale probability, which scales as spend**0.7.
    rows = [
        ("c", spend, 50 * (day < spend**0.7))
        for spend in (20, 50, 200)
        for day in range(60)
    ]
    df = spark.createDataFrame(
        rows, "campaign_name string, total_spend long, total_value long"
    )
    assert fit_response_curves(df).first().elasticity == pytest.approx(0.7, abs=0.05)


def test_reallocation_preserves_total_budget_and_is_optimal(spark, folder):
    pdf = advertising.budget_reallocation(spark, folder).toPandas()
    assert pdf.proposed_spend.sum() == pytest.approx(pdf.current_spend.sum(), rel=1e-9)
    assert pdf.expected_value.sum() > pdf.current_value.sum()
    funded = pdf[pdf.current_spend > 0]
    scale = (funded.proposed_spend / funded.current_spend).round(2)
    assert scale.between(0.5, 1.5).all()
    below_cap, above_floor = (
        funded.marginal_return[mask] for mask in (scale < 1.5, scale > 0.5)
    )
    assert below_cap.max() <= above_floor.min() * 1.01


def test_campaign_ended_before_since_date_gets_no_budget(spark, tmp_path):
    ads = [
        ("2020-05-01", "ended", 900),
        ("2022-05-01", "weak", 50),
        ("2022-05-01", "good", 400),
    ]
    rows = [
        dict(ad_date=day, campaign_name=name, spend=100, value=v)
        for day, name, v in ads
    ]
    folder = write_tables(tmp_path, google_ads_basic_daily=rows)
    budget_df = advertising.budget_reallocation(spark, folder, since="2022-01-01")
    expected = [("ended", 0), ("weak", 50), ("good", 150)]
    assert_rows(budget_df.select("campaign_name", "proposed_spend"), expected)


def test_sqrt_response_allocates_budget_by_squared_coefficient(spark):
    coefs = {"weak": 3, "strong": 4}
    rows = [
        (name, k * k, coef * k)
        for name, coef in coefs.items()
        for k in (10, 20, 30, 60)
    ]
    df = spark.createDataFrame(
        rows, "campaign_name string, total_spend long, total_value long"
    )
    budget_df = reallocate_budget(fit_response_curves(df), max_change=0.9)
    expected = [("weak", 0.5, 3600), ("strong", 0.5, 6400)]
    assert_rows(
        budget_df.select("campaign_name", "elasticity", "proposed_spend"), expected
    )
