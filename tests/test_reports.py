"""Tests for report job outputs from Parquet and CSV inputs, run individually and as a suite."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from growthledger.catalog import load_equivalent_sql
from growthledger.plans import (
    ad_export,
    advertising,
    experiments,
    revenue,
    suite,
    surveys,
)
from growthledger.plans.advertising.reports import read_unified_ads
from growthledger.sources.published import latest_commit, read_published
from growthledger.sources.schemas import TABLES
from growthledger.sources.tables import SchemaError
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.tables import (
    csv_record,
    generate_edge_case_tables,
    write_table,
    write_tables,
)

# Maps each report's side outputs to the standalone analysis that produces the same rows.
SIDE_OUTPUTS = {
    ad_export.ad_spend_exploration: {
        "campaign_totals": ad_export.campaign_summary,
        "romi_boxes": ad_export.romi_box_summary,
        "romi_histogram": ad_export.romi_histogram,
        "correlations": ad_export.ad_correlation_matrix,
        "spend_value_band": ad_export.spend_value_fit_band,
    },
    experiments.experiment_report: {
        "arm_summary": experiments.arm_summary,
        "experiment_periods": experiments.experiment_period,
        "contingency_tables": experiments.conversion_crosstab,
        "arm_histograms": experiments.conversion_histogram,
        "arm_densities": experiments.conversion_density,
        "arm_intervals": experiments.conversion_intervals,
    },
    surveys.survey_report: {
        "summary_by_experience": surveys.work_exp_grouped_summary,
        "pay_by_segment": surveys.compensation_by_segment,
        "top_earners": surveys.top_earners,
    },
}


def get_latest_commit_folder(spark, output_dir: Path, table: str) -> Path:
    return output_dir / table / latest_commit(spark, f"{output_dir}/{table}").folders[0]


@pytest.fixture(scope="module")
def both_formats(tmp_path_factory) -> str:
    """Edge-case tables as Parquet and CSV. Empty strings become null, as CSV conflates the two."""
    input_dir = tmp_path_factory.mktemp("formats")
    tables = {
        table: [tuple(None if value == "" else value for value in row) for row in rows]
        for table, rows in generate_edge_case_tables(seed=2).items()
    }
    for table, rows in tables.items():
        header = [name.title().replace("_", "") for name in TABLES[table]]
        (input_dir / f"{table}.csv").write_bytes(
            "\n".join(map(csv_record, [header, *rows])).encode()
        )
    return write_tables(input_dir, **tables)


def test_ad_spend_exploration_filters_by_year_and_counts_unparseable_dates(
    spark, tmp_path
):
    rows = [("2020-05-01", "a", 1, 5, 9, 2, 0.5), ("Total", "a", 2, 5, 1, 4)]
    rows.append((None, "a", 3, 5, 1, 6))
    input_dir = write_tables(tmp_path / "in", facebook_ads_data=rows)
    result_df = ad_export.ad_spend_exploration(spark, input_dir, tmp_path, year=2020)
    assert_rows(result_df, [("day", "2020-05-01", 1, 0.5), ("campaign", "a", 1, 0.5)])
    assert collect_rows(read_published(spark, f"{tmp_path}/unreadable_dates")) == [(1,)]
    correlates_df = read_published(spark, f"{tmp_path}/value_correlates")
    assert_rows(correlates_df, [("total_spend", 1.0, "total_clicks", -(0.75**0.5))])


@pytest.mark.parametrize("arms", ["ab", ["a"], ["a", "a"], ["a", "b", "c"]])
def test_experiment_report_requires_exactly_two_distinct_arms(
    spark, odd_dir, tmp_path, arms
):
    with pytest.raises(ValueError, match="two different labels"):
        experiments.experiment_report(spark, odd_dir, tmp_path / "out", arms=arms)
    assert not (tmp_path / "out").exists()


def test_verdict_agreement_matches_experiment_report(spark, odd_dir):
    query = f"""SELECT experiment_id, count(significant) AS tests,
                       count(*) FILTER (significant) AS significant_tests,
                       count(DISTINCT significant) = 1 AS unanimous
                FROM ({load_equivalent_sql(experiments.experiment_report)}) GROUP BY experiment_id"""
    assert_matches_sql(experiments.verdict_agreement(spark, odd_dir), query, odd_dir)


def test_swapping_arms_preserves_p_values_and_alpha_controls_significance(
    spark, odd_dir
):
    _, rows = run_sql(load_equivalent_sql(experiments.experiment_report), odd_dir)
    swapped_df = experiments.experiment_report(
        spark, odd_dir, arms=("b", "a"), alpha=0.6
    )
    expected = [(key, test, p, p and p < 0.6) for key, test, _, _, p, _ in rows]
    assert_rows(swapped_df.drop("statistic", "dof"), expected)


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (revenue.revenue_report, ["year_month", "user_id", "game_name"]),
        (advertising.daily_campaign_report, ["ad_date", "campaign_name"]),
        (advertising.monthly_campaign_trend, ["ad_month", "utm_campaign"]),
    ],
)
def test_report_output_is_globally_sorted_across_files(
    spark, odd_dir, tmp_path, report, order
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    report(session, odd_dir, tmp_path)
    files = sorted(
        get_latest_commit_folder(spark, tmp_path, report.__name__).glob("*.parquet")
    )
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        [(row[column] is None, row[column]) for column in order] for row in rows
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("job", "month"),
    [
        (revenue.revenue_dashboard_extract, "year_month"),
        (advertising.unified_ads, "ad_month"),
    ],
)
def test_month_filter_prunes_partitions(spark, odd_dir, tmp_path, job, month):
    job(spark, odd_dir, tmp_path)
    for file in get_latest_commit_folder(spark, tmp_path, job.__name__).glob(
        "*/*.parquet"
    ):
        if file.parent.name != f"{month}=2021-03-01":
            file.write_text("corrupted on purpose, so that reading it would fail")
    march_df = read_published(spark, f"{tmp_path}/{job.__name__}").filter(
        f"{month} = '2021-03-01'"
    )
    assert collect_rows(march_df)


def test_read_unified_ads_filters_by_date_range(spark, odd_dir, tmp_path):
    start_date = date(2021, 3, 20)
    end_date = date(2021, 4, 2)
    rows = collect_rows(advertising.unified_ads(spark, odd_dir, tmp_path))
    expected = [row for row in rows if row[1] and start_date <= row[1] <= end_date]
    assert_rows(read_unified_ads(spark, str(tmp_path), start_date, end_date), expected)


@pytest.mark.parametrize("report", suite.REPORTS)
def test_renamed_column_raises_schema_error_instead_of_reading_as_null(
    spark, tmp_path, report
):
    input_dir = write_tables(tmp_path / "in")
    path = f"{input_dir}/{suite.REPORTS[report][0]}.parquet"
    table = pq.read_table(path)
    pq.write_table(table.rename_columns({table.column_names[3]: "renamed"}), path)
    with pytest.raises(SchemaError, match="but is missing"):
        report(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_suite_validates_all_input_schemas_before_writing(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    pq.write_table(
        pa.table({"campaign_id": ["7"]}), f"{input_dir}/facebook_campaign.parquet"
    )
    with pytest.raises(
        SchemaError, match="campaign_id should be bigint but is string.*missing"
    ):
        suite.report_suite_refresh(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
