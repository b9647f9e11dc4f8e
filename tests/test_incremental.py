"""Incrementally updated tables match a full recompute regardless of batching, load order or retries."""

import os
from collections import Counter

import pytest

from growthledger.catalog import load_equivalent_sql
from growthledger.plans.advertising import ads_restatement_upsert
from growthledger.plans.advertising.platforms import FACEBOOK_TABLE
from growthledger.plans.advertising.restatements import CurrentAds
from growthledger.plans.revenue import revenue_incremental_refresh
from growthledger.plans.revenue.refresh import merge_payments, payer_month_table
from growthledger.sources.loads import RewrittenLoadError, pending_loads
from growthledger.sources.published import latest_commit
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.faults import stopping_at
from tests.support.tables import read_rows, write_table, write_tables

JOBS = {
    "payer_months": revenue_incremental_refresh,
    "current_ads": ads_restatement_upsert,
}


def get_payment_batches(spark, data_dir, output_dir, num_batches: int) -> list:
    table = payer_month_table(spark, str(output_dir))
    return list(
        pending_loads(
            table, str(data_dir), "games_payments", "payment_date", num_batches
        )
    )


def test_batches_contain_complete_loads_in_order_and_each_row_once(
    spark, odd_dir, tmp_path
):
    batches = get_payment_batches(spark, odd_dir, tmp_path, 3)
    load_times = [
        sorted(row.loaded_at for row in batch.rows.collect()) for batch in batches
    ]
    assert [str(times[-1]) for times in load_times] == [
        x.progress["loaded_through"] for x in batches
    ]
    assert (
        len(load_times) == 3
        and load_times[0][-1] < load_times[1][0]
        and load_times[1][-1] < load_times[2][0]
    )
    assert sum(map(len, load_times)) == len(read_rows(odd_dir, "games_payments"))


def test_batches_skip_already_processed_files(spark, tmp_path):
    old_file, new_file = (
        tmp_path / "games_payments.parquet" / name for name in ("old", "new")
    )
    write_table(
        old_file, "games_payments", [{"user_id": 1, "loaded_at": "2022-01-01 03:00:00"}]
    )
    os.utime(old_file, (1, 1))
    revenue_incremental_refresh(spark, str(tmp_path), tmp_path / "out")
    write_table(
        new_file, "games_payments", [{"user_id": 2, "loaded_at": "2022-01-02 03:00:00"}]
    )
    old_file.write_text(
        "corrupted on purpose, so that reading it would fail".ljust(
            old_file.stat().st_size
        )
    )
    os.utime(old_file, (1, 1))
    [batch] = get_payment_batches(spark, tmp_path, tmp_path / "out", 3)
    assert_rows(batch.rows.select("user_id"), [(2,)])


@pytest.mark.parametrize(
    ("table", "source"),
    [("payer_months", "games_payments"), ("current_ads", FACEBOOK_TABLE)],
)
def test_handles_partial_and_late_arriving_loads(
    spark, odd_dir, tmp_path, table, source
):
    rows = read_rows(odd_dir, source)
    job = JOBS[table]
    min_loaded_at = min(row["loaded_at"] for row in rows)
    newer_rows = [row for row in rows if row["loaded_at"] > min_loaded_at]
    deliveries = [
        newer_rows[::2],
        newer_rows[1::2],
        [row for row in rows if row["loaded_at"] == min_loaded_at],
    ]
    for index, delivered_rows in enumerate(deliveries):
        write_table(
            tmp_path / f"{source}.parquet" / f"night {index}", source, delivered_rows
        )
        result_df = job(spark, str(tmp_path), tmp_path / "out", batches=2)
    assert_matches_sql(result_df, load_equivalent_sql(job), odd_dir)


def test_compacted_loads_are_counted_once_and_modified_loads_are_rejected(
    spark, tmp_path
):
    first, second, third = (
        (1, "g", "2022-01-05", f"{n}.00", "2022-01-06 03:00:00") for n in (1, 2, 4)
    )
    next_load_row = (1, "g", "2022-01-06", "8.00", "2022-01-07 03:00:00")

    def write_and_refresh(subdir: str, *files: list):
        for index, rows in enumerate(files):
            write_table(
                tmp_path / subdir / f"games_payments.parquet/{index}",
                "games_payments",
                rows,
            )
        return (
            revenue_incremental_refresh(spark, f"{tmp_path}/{subdir}", tmp_path)
            .first()
            .mrr
        )

    assert write_and_refresh("parts", [first], [second]) == 3
    assert write_and_refresh("compacted", [first, second, next_load_row]) == 11
    with pytest.raises(RewrittenLoadError, match="2022-01-06 03:00:00"):
        write_and_refresh("altered", [first, second, third, next_load_row])


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize("table", JOBS)
def test_interrupted_job_resumes_and_rerun_is_noop(
    spark, odd_dir, tmp_path, table, committed
):
    job = JOBS[table]
    with stopping_at(table, version=2, committed=committed):
        job(spark, odd_dir, tmp_path, batches=4)
    assert_matches_sql(
        job(spark, odd_dir, tmp_path, batches=1), load_equivalent_sql(job), odd_dir
    )
    final_commit = latest_commit(spark, f"{tmp_path}/{table}")
    job(spark, odd_dir, tmp_path)
    assert latest_commit(spark, f"{tmp_path}/{table}") == final_commit


def test_merge_payments_is_idempotent(spark, odd_dir, tmp_path):
    table = payer_month_table(spark, str(tmp_path))
    for batch in 2 * get_payment_batches(spark, odd_dir, tmp_path, 2):
        merge_payments(table, batch)
    assert_matches_sql(
        table.read(), load_equivalent_sql(revenue_incremental_refresh), odd_dir
    )


def test_late_payment_rewrites_only_its_month_and_adjacent_paid_months(spark, tmp_path):
    payments = [
        (user, "g", f"2022-0{month}-01", "1.00", "2022-08-01 03:00:00")
        for user in (1, 2)
        for month in (1, 2, 5, 6)
    ]
    output_dir = f"{tmp_path}/out"
    initial_dir = write_tables(tmp_path / "a", games_payments=payments)
    revenue_incremental_refresh(spark, initial_dir, output_dir)
    payments.append((1, "g", "2022-04-09", "7.00", "2022-08-02 03:00:00"))
    updated_dir = write_tables(tmp_path / "b", games_payments=payments)
    refreshed_df = revenue_incremental_refresh(spark, updated_dir, output_dir)
    assert_matches_sql(
        refreshed_df, load_equivalent_sql(revenue_incremental_refresh), updated_dir
    )
    changes_dir = (
        latest_commit(spark, f"{output_dir}/payer_months").folders[-1].partition("/")[0]
    )
    written_df = spark.read.parquet(f"{output_dir}/payer_months/{changes_dir}")
    assert_rows(
        written_df.selectExpr("user_id", "month(year_month)"), [(1, 2), (1, 4), (1, 5)]
    )


def test_stale_rows_in_pruned_history_do_not_reappear(spark, tmp_path):
    months = [1, 8, 1, 2, 3, 2, 6, 7, 9]
    payments = [
        (
            1,
            "g",
            f"2022-0{month}-01",
            f"{2**load_day}.00",
            f"2022-10-0{load_day} 03:00:00",
        )
        for load_day, month in enumerate(months, start=1)
    ]
    data_dir = write_tables(tmp_path, games_payments=payments)
    refreshed_df = revenue_incremental_refresh(spark, data_dir, batches=len(months))
    assert_matches_sql(
        refreshed_df, load_equivalent_sql(revenue_incremental_refresh), data_dir
    )


def test_ad_upsert_handles_out_of_order_and_duplicate_batches(spark, odd_dir, tmp_path):
    current_ads = CurrentAds(spark, str(tmp_path))
    batches = list(
        pending_loads(current_ads.table, odd_dir, FACEBOOK_TABLE, "ad_date", 3)
    )
    for batch in [*reversed(batches), batches[1]]:
        current_ads.apply(batch)
    columns = ", ".join(current_ads.table.schema.names)
    sql = f"SELECT {columns} FROM ({load_equivalent_sql(ads_restatement_upsert)})"
    assert_matches_sql(current_ads.table.read(), sql, odd_dir)
    rows = read_rows(odd_dir, FACEBOOK_TABLE)
    null_key_counts = Counter(
        tuple(r.values()) for r in rows if None in (r["ad_date"], r["adset_id"])
    )
    quarantined_df = current_ads.quarantine.read().drop("file_name")
    assert_rows(
        quarantined_df, [(*row, count) for row, count in null_key_counts.items()]
    )
