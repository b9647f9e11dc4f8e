"""Tests for the scan volume, shuffle size and output file count of jobs."""

from collections import Counter
from datetime import date, timedelta
from hashlib import sha512

import pytest
from pyspark.sql.functions import col, spark_partition_id

from growthledger import streaming
from growthledger.operators.ordering import with_running_totals
from growthledger.operators.resampling import uniform_sample
from growthledger.plans import (
    ad_export,
    advertising,
    ingest,
    journeys,
    revenue,
    surveys,
)
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.published import latest_commit, read_published
from growthledger.sources.scratch import cached
from tests.support.compare import assert_rows, get_physical_plan, collect_rows
from tests.support.event_log import event_log, rows_scanned, total_shuffle_write
from tests.support.tables import read_rows, write_table, write_tables


@pytest.fixture
def session(spark):
    """Return an isolated session with auto-broadcast disabled and untruncated paths in plans."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return isolated_session


@pytest.mark.parametrize(
    ("analysis", "table", "scans"),
    [
        (ad_export.ad_spend_exploration, "facebook_ads_data", 3),
        (ad_export.spend_value_scatter_sample, "facebook_ads_data", 2),
        (surveys.survey_report, "survey_results_public", 2),
        (surveys.compensation_by_segment, "survey_results_public", 2),
        (journeys.marketing_funnel, "funnel_events", 1),
        (journeys.funnel_by_source, "funnel_events", 1),
        (journeys.visitor_funnel, "funnel_events", 1),
    ],
)
def test_scan_budget(session, sample_dir, tmp_path, analysis, table, scans):
    with event_log(session, tmp_path / "log"):
        analysis(session, sample_dir).collect()
    scanned = rows_scanned(tmp_path / "log", f"{table}.parquet")
    assert 0 < scanned <= scans * len(read_rows(sample_dir, table))


def test_incremental_refresh_prunes_payer_months_scan(session, tmp_path):
    session.conf.set("parquet.page.row.count.limit", 500)
    payments_dir = tmp_path / "games_payments.parquet"
    output_dir = f"{tmp_path}/out"
    session.range(36_000).selectExpr(
        "id % 1000 AS user_id",
        "'g' AS game_name",
        "add_months(DATE '2020-01-15', int(id div 1000)) AS payment_date",
        "CAST(1 AS decimal(18,2)) AS revenue_amount_usd",
        "TIMESTAMP_NTZ '2022-12-16 03:00:00' AS loaded_at",
    ).write.parquet(str(payments_dir))
    revenue.revenue_incremental_refresh(session, str(tmp_path), output_dir)
    new_payments = [
        (user, "g", "2023-01-01", "2.00", "2023-01-02 03:00:00") for user in (0, 999)
    ]
    write_table(payments_dir / "night.parquet", "games_payments", new_payments)
    with event_log(session, tmp_path / "log"):
        refreshed_df = revenue.revenue_incremental_refresh(
            session, str(tmp_path), output_dir
        )
    assert 0 < rows_scanned(tmp_path / "log", "payer_months/data-") <= 3_000
    assert refreshed_df.filter(col("next_month") == date(2023, 1, 1)).count() == 2


def test_lookup_with_one_old_key_avoids_full_scan(session, tmp_path):
    session.conf.set("parquet.page.row.count.limit", 500)
    table = KeyedTable(
        session, f"{tmp_path}/t", "slot long", ["slot"], day="slot div 24"
    )
    table.upsert(session.range(40_000, numPartitions=1).toDF("slot"))
    keys_df = session.sql("VALUES (3L), (39990L), (39999L), (NULL) AS (slot)")
    with event_log(session, tmp_path / "log"):
        assert_rows(table.matching(keys_df), [(3,), (39_990,), (39_999,)])
    assert 0 < rows_scanned(tmp_path / "log", "/t/data-") <= 1_500


def test_late_ad_rows_scan_only_affected_dates(session, tmp_path):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(600)]
    write_table(tmp_path / "facebook_campaign.parquet", "facebook_campaign", [(1, "0")])

    def ingest_batch(name, facebook_rows, google_rows):
        for table, key, rows in (
            ("facebook_ads_basic_daily", "campaign_id", facebook_rows),
            ("google_ads_basic_daily", "campaign_name", google_rows),
        ):
            records = [dict(zip(("ad_date", key, "spend"), row)) for row in rows]
            write_table(
                tmp_path / f"{table}.parquet" / f"{name}.parquet", table, records
            )
        return streaming.stream_daily_campaign_kpis(
            session, str(tmp_path), f"{tmp_path}/out"
        )

    ingest_batch(
        "history",
        [(None, None, 1)],
        [(day, str(n), 1) for day in days for n in range(100)],
    )
    late_rows = [(days[0], 1, 10), (days[0], 1, 10), (None, 99, 5), (days[-1], None, 7)]
    with event_log(session, tmp_path / "log"):
        kpis_df = ingest_batch(
            "late", late_rows, [(days[-1], "5", 2), (days[-1], "6", None)]
        )
    assert 0 < rows_scanned(tmp_path / "log", "daily_campaign_kpis/data-") <= 15_000
    changed_df = kpis_df.filter("total_spend != 1").select(
        "ad_date", "campaign_name", "total_spend"
    )
    expected = [
        (days[0], "0", 21),
        (None, None, 6),
        (days[-1], None, 7),
        (days[-1], "5", 3),
    ]
    assert_rows(changed_df, expected)
    assert kpis_df.count() == 60_002


@pytest.mark.parametrize(("batch_rows", "is_narrowed"), [(10, True), (20_000, False)])
def test_plus_uses_semi_join_prefilter_only_for_small_batches(
    session, tmp_path, batch_rows, is_narrowed
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    table = KeyedTable(session, str(tmp_path), "id long, amount long", ["id"])
    table.upsert(session.range(1000).selectExpr("nullif(id, 0) AS id", "1L AS amount"))
    table.upsert(
        session.sql("VALUES (2, 5, false), (4, 0, true) AS (id, amount, is_removed)")
    )
    batch_df = session.range(batch_rows).selectExpr(
        "nullif(2 * id, 0) AS id", "10L AS amount"
    )
    with cached(batch_df):
        totals_df = table.plus(batch_df)
        assert ("LeftSemi" in get_physical_plan(totals_df)) == is_narrowed
        stored = {None: 1, 2: 5} | {key: 1 for key in range(5, 1000)}
        keys = [2 * n or None for n in range(batch_rows)]
        assert_rows(
            totals_df,
            [(key, 10 + stored.get(key, 0), key not in stored) for key in keys],
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_audit_avoids_shuffling_valid_rows_and_every_duplicate(
    session, tmp_path, broadcast_limit
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    original_conf = session.conf.getAll
    # Use high-entropy URL parameters so compression cannot hide the shuffle size.
    url_params = [sha512(str(n).encode()).hexdigest() for n in range(20_000)]
    valid_rows = [
        dict(ad_date="2023-01-01", spend=1, url_parameters=param)
        for param in url_params
    ]
    # Spark's hash functions skip nulls, so these two distinct rows collide.
    collisions = [
        dict(ad_date="2023-01-01", spend=1, **{name: 7}) for name in ("reach", "clicks")
    ]
    rows = [*valid_rows, *collisions, *10_000 * valid_rows[:1], *3 * [{}]]
    folder = write_tables(tmp_path / "in", google_ads_basic_daily=rows)
    with event_log(session, tmp_path / "log"):
        ingest.input_quality_audit(session, folder, tmp_path)
    assert (
        total_shuffle_write(tmp_path / "log", "Bytes") < sum(map(len, url_params)) / 3
    )
    assert total_shuffle_write(tmp_path / "log", "Records") < 21_000
    quarantine_df = read_published(
        session, f"{tmp_path}/google_ads_basic_daily_quarantine"
    )
    expected = [
        (None, "missing_date", 3),
        (None, "missing_amount", 3),
        (None, "repeated", 2),
    ]
    expected.append((url_params[0], "repeated", 10_000))
    assert_rows(
        quarantine_df.select("url_parameters", "rule", "failing_copies"), expected
    )
    assert session.conf.getAll == original_conf


def test_attribution_merges_each_visit_once_and_colocates_payer_rows(session, tmp_path):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    months = [
        (user, f"2022-{month:02d}") for user in range(100) for month in range(1, 13)
    ]
    visits = [
        (user, None, f"{month}-01 12:00", None, "utm_campaign=a")
        for user, month in months
    ]
    payments = [(user, "g", f"{month}-02", "1.00") for user, month in months]
    folder = write_tables(
        tmp_path / "in", funnel_events=visits, games_payments=payments
    )
    with event_log(session, tmp_path / "log"):
        assert_rows(
            journeys.campaign_revenue_attribution(session, folder),
            [("a", 1200, 100, 1200)],
        )
    # Each row is shuffled twice (daily aggregation, merge), plus one record per payer and per task.
    assert (
        total_shuffle_write(tmp_path / "log", "Records")
        <= 2 * (len(visits) + len(payments)) + 100 + 8
    )


def test_clicks_table_is_append_only(spark, odd_dir, tmp_path):
    streaming.stream_click_to_purchase(spark, odd_dir, tmp_path)
    _, *change_dirs = latest_commit(
        spark, f"{tmp_path}/click_to_purchase/_clicks"
    ).folders
    assert change_dirs and all(folder.endswith("insert") for folder in change_dirs)


@pytest.mark.parametrize(
    "job", [advertising.unified_ads, journeys.marketing_dashboard_extract]
)
def test_small_month_partition_is_written_as_one_file(
    session, sample_dir, tmp_path, job
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    job(session, sample_dir, tmp_path)
    file_counts = Counter(file.parent for file in tmp_path.rglob("part-*.parquet"))
    assert len(file_counts) > 30 and set(file_counts.values()) == {1}


def test_quantile_sketches_preserve_scan_parallelism(session, sample_dir):
    assert "Coalesce" not in get_physical_plan(
        surveys.approx_compensation_quantiles(session, sample_dir)
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_split_skewed_range_across_partitions(session, descending):
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(4_000).selectExpr(
        "id", "1.0001D + id / 1e9 AS x", "1 AS one"
    )
    totals_df = with_running_totals(
        skewed_df, ["x"], ["one"], descending=descending, max_rows=100
    )
    rows = collect_rows(
        totals_df.select("id", "running_one", "total_one", spark_partition_id())
    )
    assert all(
        row[1:3] == (4_000 - row[0] if descending else row[0] + 1, 4_000)
        for row in rows
    )
    assert max(Counter(row[3] for row in rows).values()) < 1_500


def test_extra_filter_pass_reduces_shuffle_without_changing_sample(session):
    df = session.range(400_000).selectExpr("IF(id % 50 = 0, -1, id) AS x")
    sample_df = uniform_sample(df, 500, max_shuffled=1_000)
    assert_rows(sample_df, collect_rows(uniform_sample(df, 500)))
    assert "Range (" not in get_physical_plan(sample_df)
