"""Tests for published tables, keyed tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from growthledger.plans.revenue import older_device_users, revenue_report
from growthledger.session import task_count
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.published import (
    expose_as_view,
    latest_commit,
    publish,
    read_published,
    superseded_folders,
)
from growthledger.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.support.compare import assert_rows, collect_rows

SCHEMA = "name string, day int, amount long"


def make_keyed_table(spark, table_dir: Path, **options) -> KeyedTable:
    return KeyedTable(spark, str(table_dir), SCHEMA, ["day", "name"], **options)


def test_publish_replaces_table_with_snapshot_isolation(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    snapshot_df = publish(spark.range(2), str(tmp_path))
    publish(spark.range(5, 6), str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), [(5,)])
    assert_rows(snapshot_df, [(0,), (1,)])
    assert len(superseded_folders(spark, str(tmp_path))) == 1
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    bad_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id < 99, id, raise_error('no')) id"
    )
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish(bad_df, str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), [(0,)])


def test_analyses_can_read_published_tables_through_the_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    for language in ("en", "uk"):
        users_df = spark.range(3).selectExpr(
            "int(id) AS user_id",
            f"'{language}' AS language",
            "id = 0 AS has_older_device_model",
            "9 AS age",
        )
        publish(users_df, f"{tmp_path}/users")
        expose_as_view(spark, f"{tmp_path}/users", "shop.games_paid_users")
        assert_rows(older_device_users(spark, "catalog:shop"), [(language, 3, 1)])


def test_catalog_view_points_to_latest_report(spark, sample_dir, odd_dir, tmp_path):
    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path}/catalog'")
    for input_dir in (sample_dir, odd_dir):
        report_df = revenue_report(spark, input_dir, tmp_path, database="reports")
        assert_rows(spark.table("reports.revenue_report"), collect_rows(report_df))


@pytest.mark.parametrize("max_change_sets", [1, 32])
def test_upsert_applies_inserts_updates_and_deletes(spark, tmp_path, max_change_sets):
    batches = [
        [("a", 1, 1), (None, None, 2), ("b", 1, 3), ("never", 1, -1)],
        [("a", 1, None), ("a", 2, 4)],
        [(None, None, 5), ("b", 1, -1), ("a", 2, -1)],
        [],
        [("b", 1, 6)],
    ]
    latest_by_key = {}
    for batch_id, rows in enumerate(batches):
        table = make_keyed_table(spark, tmp_path, max_change_sets=max_change_sets)
        assert not table.has_applied(batch_id)
        batch_df = spark.createDataFrame(rows, SCHEMA)
        table.upsert(batch_df.selectExpr("*", "amount <=> -1 AS is_removed"), batch_id)
        assert table.has_applied(batch_id)
        latest_by_key |= {row[:2]: row for row in rows}
        expected = [row for row in latest_by_key.values() if row[2] != -1]
        assert_rows(read_published(spark, str(tmp_path)), expected)
        assert len(latest_commit(spark, str(tmp_path)).writes()) <= max_change_sets + 1


def test_compaction_rewrites_base_only_when_changes_exceed_base_size(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long, amount long", ["id"], max_change_sets=2
    )
    table.upsert(spark.range(20_000).selectExpr("id", "xxhash64(id) AS amount"))
    [base_write] = latest_commit(spark, str(tmp_path)).writes()
    for batch_id in range(6):
        updates_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id", f"{batch_id} AS amount"
        )
        table.upsert(updates_df.selectExpr("*", "id = 1 AS is_removed"))
    writes = latest_commit(spark, str(tmp_path)).writes()
    assert writes[0] == base_write and len(writes) <= 3
    expected = [(key, min(key, 5)) for key in range(8) if key != 1]
    assert_rows(table.matching(spark.range(8)), expected)

    for _ in range(2):
        table.upsert(spark.range(30_000).selectExpr("id", "xxhash64(id, 1) AS amount"))
    assert base_write not in latest_commit(spark, str(tmp_path)).writes()
    assert (
        table.read().filter("amount = xxhash64(id, 1)").count()
        == table.read().count()
        == 30_000
    )


def test_plus_accumulates_amounts_by_key(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(
        spark.createDataFrame([("a", 1, 1), (None, None, 2), ("c", 9, 3)], SCHEMA)
    )
    batch_df = spark.createDataFrame(
        [("a", 1, 10), (None, None, 20), ("a", 2, 30)], SCHEMA
    )
    for _ in range(2):
        table.upsert(table.plus(batch_df))
    assert_rows(
        table.read(), [("a", 1, 21), (None, None, 42), ("a", 2, 60), ("c", 9, 3)]
    )


def test_timestamp_ntz_keys_match_regardless_of_session_time_zone(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "seen timestamp_ntz, amount long", ["seen"]
    )
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2021-03-14 02:30:00.000001' AS seen, 1L AS amount"
    )
    table.upsert(df)
    assert_rows(table.plus(df).select("amount", "is_new"), [(2, False)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    writer = make_keyed_table(spark, tmp_path)
    stale_writer = make_keyed_table(spark, tmp_path)
    writer.upsert(spark.createDataFrame([("a", 1, 1)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(spark.createDataFrame([("b", 1, 2)], SCHEMA))
    assert_rows(make_keyed_table(spark, tmp_path).read(), [("a", 1, 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(base_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(KeyError), scratch_scope() as scope:
        scoped_df = scope.run(materialize, spark.range(3))
        scoped_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        unscoped_df = materialize(scoped_df)
        assert scoped_file.exists()
        raise KeyError
    assert not scoped_file.exists() and unscoped_df.count() == 3


def cluster(conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession for a YARN cluster with only two active cores."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_does_not_fall_back_to_local_disk_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(
            cluster({"spark.sql.warehouse.dir": "file:/home/user/spark-warehouse"})
        )


def test_task_count_is_not_limited_by_active_executors():
    assert task_count(cluster({"spark.sql.shuffle.partitions": "200"})) == 200
