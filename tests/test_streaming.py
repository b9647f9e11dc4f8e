"""Tests for streaming jobs: checkpoint recovery, new file discovery and late-arriving data."""

import math
from datetime import datetime

import pytest

from growthledger import streaming
from growthledger.sources.streams import batch_size, read_stream
from growthledger.streaming.revenue import MonthlyRevenue
from tests.support.compare import assert_rows
from tests.support.tables import write_table, write_tables

STREAMS = {
    "daily_campaign_kpis": streaming.stream_daily_campaign_kpis,
    "monthly_revenue": streaming.stream_monthly_revenue,
    "payer_status": streaming.stream_payer_status,
    "experiment_monitor": streaming.stream_experiment_monitor,
    "visit_sessions": streaming.stream_visit_sessions,
    "click_to_purchase": streaming.stream_click_to_purchase,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file to a source table and runs a stream until it catches up."""

    def append_and_process(stream, table, rows):
        table_dir = tmp_path / "in" / f"{table}.parquet"
        write_table(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
        )
        return stream(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    return append_and_process


def at(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2022-01-01 {time_str}")


def actions(*events: tuple[str, str]) -> list[tuple]:
    return [(1, None, at(time_str), step) for time_str, step in events]


def test_batch_size_targets_batch_count_and_is_capped():
    batch_counts = {n: math.ceil(n / batch_size(n, 3)) for n in (0, 2, 3, 4, 5, 8, 26)}
    assert batch_counts == {0: 0, 2: 2, 3: 3, 4: 4, 5: 3, 8: 3, 26: 3}
    assert batch_size(7, 1) == 7 and batch_size(800_000, 3) == 10_000


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "games_payments.parquet").mkdir()
    assert_rows(streaming.stream_monthly_revenue(spark, str(tmp_path)), [])


def test_overwritten_single_file_source_raises(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", funnel_events=actions(("10:00", "view")))
    streaming.stream_visit_sessions(spark, input_dir, tmp_path)
    write_tables(
        tmp_path / "in", funnel_events=actions(("10:00", "view"), ("10:01", "click"))
    )
    with pytest.raises(ValueError, match="was rewritten"):
        streaming.stream_visit_sessions(spark, input_dir, tmp_path)


def test_existing_table_with_missing_checkpoint_raises(spark, odd_dir, tmp_path):
    job = MonthlyRevenue(spark, tmp_path)
    job.table.upsert(job.table.read(), progress=7)
    with pytest.raises(FileNotFoundError, match="_checkpoint is gone"):
        job.catch_up(odd_dir)


def test_running_stream_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = MonthlyRevenue(spark, tmp_path)
    query = job.start(
        read_stream(spark, str(landing_dir), "games_payments", 10), every="1 second"
    )
    try:
        for file_index, users in enumerate([(1, 2), (2, 3)]):
            tmp_file = tmp_path / f"{file_index}.parquet"
            write_table(
                tmp_file,
                "games_payments",
                [(u, "g", "2022-01-05", "1.50") for u in users],
            )
            tmp_file.rename(landing_dir / tmp_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().drop("year_month"), [("g", 4, 6, 3, 2)])


def test_late_events_merge_sessions_and_update_session_start(deliver):
    stream = streaming.stream_visit_sessions
    table = "funnel_events"
    df = deliver(stream, table, actions(("10:00", "view"), ("11:00", "signup")))
    assert_rows(
        df, [(1, at("10:00"), at("10:00"), 1, 1), (1, at("11:00"), at("11:00"), 1, 3)]
    )
    events = actions(
        ("10:30", "scroll"), ("09:45", "click"), ("11:30:00.000001", "View")
    )
    new_session = (1, at("11:30:00.000001"), at("11:30:00.000001"), 1, 0)
    assert_rows(
        deliver(stream, table, events),
        [(1, at("09:45"), at("11:00"), 4, 3), new_session],
    )


def test_late_clicks_update_last_click_attribution(deliver):
    stream = streaming.stream_click_to_purchase
    table = "funnel_events"
    initial_events = actions(
        ("11:10", "purchase"), ("11:10", "click"), ("10:09:59", "click")
    )
    assert_rows(deliver(stream, table, initial_events), [(1, at("11:10"), None, None)])
    result_df = deliver(stream, table, actions(("10:10", "click")))
    assert_rows(result_df, [(1, at("11:10"), at("10:10"), 3600)])
    result_df = deliver(
        stream, table, actions(("11:09:58.5", "click"), ("11:10", "purchase"))
    )
    assert_rows(result_df, [(1, at("11:10"), at("11:09:58.5"), 1)])


def test_late_payment_fills_gap_and_new_month_marks_inactive_payers_churned(
    spark, deliver
):
    def process_payments(*payments):
        rows = [
            (user_id, "g", payment_date, "1.00") for user_id, payment_date in payments
        ]
        payers_df = deliver(streaming.stream_payer_status, "games_payments", rows)
        return payers_df.select("user_id", "run_months", "status")

    original_conf = spark.conf.getAll
    assert_rows(
        process_payments((1, "2022-01-31"), (1, "2022-03-01")), [(1, 1, "reactivated")]
    )
    assert_rows(process_payments((1, "2022-02-10")), [(1, 3, "retained")])
    assert_rows(process_payments((2, "2022-04-01")), [(1, 3, "churned"), (2, 1, "new")])
    assert spark.conf.getAll == original_conf
