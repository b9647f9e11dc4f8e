"""Sketches, samples and bootstraps match exact results within their error bounds."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from growthledger.operators.resampling import bootstrap_mean_interval, uniform_sample
from growthledger.operators.sketches import frequent_values
from growthledger.plans import ad_export, advertising, experiments, revenue, surveys
from growthledger.plans.revenue.audience import payers_by_period
from growthledger.sources.published import read_published
from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.tables import read_rows, write_tables


@pytest.fixture(params=["large", "odd"])
def folder(request, sample_root, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_root / "sf0.1")


def test_approx_paid_users_matches_exact_counts_and_stored_sketches(
    spark, folder, tmp_path
):
    _, exact = run_sql(
        """SELECT game_name, grain,
                  IF(grain = 'all', NULL, date_trunc(grain, payment_date)::DATE),
                  sum(revenue_amount_usd), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM games_payments)
           WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
           GROUP BY ALL""",
        folder,
    )
    actual = collect_rows(revenue.approx_paid_users(spark, folder, tmp_path))
    expected = {row[:4]: pytest.approx(row[4], rel=0.03, abs=1) for row in exact}
    assert {row[:4]: row[4] for row in actual} == expected
    assert_rows(
        payers_by_period(read_published(spark, f"{tmp_path}/payer_sketches")), actual
    )


def test_approx_compensation_quantiles_are_within_rank_error(spark, folder):
    responses = pd.DataFrame(read_rows(folder, "survey_results_public"))
    valid_responses = responses[np.isfinite(responses.converted_comp_yearly)]
    groups = {None: valid_responses, **dict(list(valid_responses.groupby("country")))}
    estimates = surveys.approx_compensation_quantiles(spark, folder).collect()
    assert Counter(row.country for row in estimates) == dict.fromkeys(groups, 5)
    for row in estimates:
        pay = groups[row.country].converted_comp_yearly
        quantile = row.permille / 1000
        assert row.n == len(pay)
        assert (pay < row.estimate).sum() <= (quantile + 0.001) * row.n + 1
        assert (pay <= row.estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_frequent_tags_match_exact_audit(spark, folder):
    audit = advertising.utm_tag_audit(spark, folder).toPandas()
    exact = audit.groupby("clean_tag").ad_rows.sum()
    actual = advertising.approx_frequent_utm_tags(spark, folder).collect()
    required, allowed = (
        set(exact.index[exact >= share * exact.sum()]) for share in (0.01, 0.008)
    )
    assert required and required <= {row.utm_campaign for row in actual} <= allowed
    for row in actual:
        assert row.tagged_rows == exact.sum()
        assert abs(row.estimated_rows - exact[row.utm_campaign]) <= 0.001 * exact.sum()


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 130 = 1 THEN 'out' ELSE string(id) END AS tag"
    tags_df = spark.range(1_000_000, numPartitions=20).selectExpr(tag_expr)
    actual = collect_rows(frequent_values(tags_df, "tag", share=0.01, tolerance=0.002))
    assert actual == [("in", pytest.approx(10_000, abs=1000), 1_000_000)]


def binomial_quantile(n: int, p: float, q: float) -> float:
    k = np.arange(n + 1)
    log_choose = np.r_[0, np.cumsum(np.log((n - k[:-1]) / k[1:]))]
    pmf = np.exp(log_choose + k * math.log(p) + (n - k) * math.log1p(-p))
    return np.searchsorted(np.cumsum(pmf), q) / n


def test_bootstrap_intervals_match_binomial_quantiles(spark, folder):
    arms = experiments.conversion_bootstrap_interval(spark, folder).collect()
    assert any(arm.n >= 30 for arm in arms)
    for arm in arms:
        assert 0 <= arm.ci_low <= arm.ci_high <= 1
        if arm.mean in (0, 1):
            assert arm.ci_low == arm.ci_high == arm.mean
        elif arm.n >= 30:
            bounds = [
                binomial_quantile(arm.n, arm.mean, q)
                for q in (0.005, 0.06, 0.94, 0.995)
            ]
            assert bounds[0] - 1 / arm.n <= arm.ci_low <= bounds[1] + 1 / arm.n
            assert bounds[2] - 1 / arm.n <= arm.ci_high <= bounds[3] + 1 / arm.n


def test_bootstrap_scales_to_a_trillion_rows_using_frequency_counts(spark):
    outcomes = [(0.0, 9 * 10**11), (1.0, 10**11)]
    counts_df = spark.createDataFrame(outcomes, "value double, frequency long")
    interval = bootstrap_mean_interval(counts_df).first()
    assert interval.ci_high - interval.ci_low == pytest.approx(
        2 * 1.96 * 0.3e-6, rel=0.1
    )


def read_spend_and_value(data_dir: str) -> np.ndarray:
    export = pd.DataFrame(read_rows(data_dir, "facebook_ads_data"))
    return export[["total_spend", "total_value"]].dropna().to_numpy().T


def test_bootstrap_band_matches_numpy_resampling_on_small_skewed_sample(spark, odd_dir):
    x, y = read_spend_and_value(odd_dir)
    resamples = np.random.default_rng(7).integers(len(x), size=(10_000, len(x)))
    coefs = np.array([np.polyfit(x[indices], y[indices], 1) for indices in resamples])
    for row in ad_export.spend_value_bootstrap_band(spark, odd_dir).collect():
        predictions = coefs @ [row.x, 1]
        # Allow 1.5 percentage points: three standard errors of a 2.5% tail with 1,000 resamples.
        assert (predictions < row.band_low).mean() == pytest.approx(0.025, abs=0.015)
        assert (predictions > row.band_high).mean() == pytest.approx(0.025, abs=0.015)


def test_bootstrap_band_half_width_is_two_robust_standard_errors_on_large_sample(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.1")
    x, y = read_spend_and_value(data_dir)
    coefs = np.polyfit(x, y, 1)
    x_centered = x - x.mean()
    band = (
        ad_export.spend_value_bootstrap_band(spark, data_dir).orderBy("point").collect()
    )
    assert [row.x for row in band] == pytest.approx(np.linspace(x.min(), x.max(), 100))
    for row in band:
        influence = (
            1 / len(x) + (row.x - x.mean()) * x_centered / np.square(x_centered).sum()
        )
        std_error = np.linalg.norm((y - np.polyval(coefs, x)) * influence)
        assert row.fit == pytest.approx(np.polyval(coefs, row.x))
        assert 1.5 < (row.fit - row.band_low) / std_error < 2.4
        assert 1.5 < (row.band_high - row.fit) / std_error < 2.4


def test_scatter_sample_is_representative_subset(spark, folder):
    _, population = run_sql(
        """SELECT ad_date, campaign_name, total_spend, total_value FROM facebook_ads_data
           WHERE total_spend IS NOT NULL AND total_value IS NOT NULL""",
        folder,
    )
    sample = collect_rows(ad_export.spend_value_scatter_sample(spark, folder))
    assert len(sample) == min(2000, len(population))
    assert {row[4] for row in sample} == {len(population)}
    assert Counter(row[:4] for row in sample) <= Counter(population)
    for get_value in (lambda row: row[0] or "", lambda row: row[2], lambda row: row[3]):
        all_values, sampled = (
            np.sort([get_value(row) for row in rows]) for rows in (population, sample)
        )
        ecdfs = [
            values.searchsorted(all_values, "right") / len(values)
            for values in (all_values, sampled)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.045


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS x")
    duplicate_count = uniform_sample(df, 1500).where("x = -1").count()
    assert duplicate_count == pytest.approx(500, abs=60)


@pytest.mark.parametrize(
    "analysis",
    [
        ad_export.spend_value_scatter_sample,
        ad_export.spend_value_bootstrap_band,
        experiments.conversion_bootstrap_interval,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, sample_dir, tmp_path, analysis
):
    tables = {
        name: read_rows(sample_dir, name)
        for name in ("facebook_ads_data", "ab_test_data")
    }
    for rows in tables.values():
        random.Random(6).shuffle(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    shuffled_df = analysis(session, write_tables(tmp_path, **tables))
    assert_rows(shuffled_df, collect_rows(analysis(spark, sample_dir)), tolerance=1e-11)
