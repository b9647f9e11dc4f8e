"""Tests for the query plan properties that let jobs scale to large, skewed data."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from growthledger import streaming
from growthledger.operators.frequencies import finite_values, quantiles
from growthledger.operators.groups import join_group_stats, join_group_stats_skewed
from growthledger.operators.lookups import fits_broadcast, find_hot_keys, look_up
from growthledger.operators.ordering import sort_skewed
from growthledger.plans import ad_export, advertising, ingest, journeys, revenue
from growthledger.plans.advertising.platforms import with_booked_campaign
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.scratch import materialize
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def large(spark):
    """A session that simulates large data: auto-broadcast disabled and low skew thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def unadaptive(spark):
    """A session with adaptive query execution (AQE) and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_skewed_df(spark) -> DataFrame:
    return spark.range(120_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS campaign_id",
        "id AS adset_id",
        "xxhash64(id) AS spend",
    )


def test_join_group_stats_uses_skew_join_for_hot_key(large):
    df = make_skewed_df(large)
    joined_df = join_group_stats(df, df.groupBy("campaign_id").count(), ["campaign_id"])
    aggregated_df = joined_df.groupBy("campaign_id", "count").agg(F.max("spend"))
    assert len(aggregated_df.collect()) == 5000
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_join_group_stats_skewed_balances_partitions_without_aqe(unadaptive):
    df = make_skewed_df(unadaptive).selectExpr("nullif(campaign_id, 0) AS campaign_id")
    counts_df = (
        df.filter("NOT campaign_id <=> 7")
        .groupBy("campaign_id")
        .agg(count("*").alias("n"))
    )
    joined_df = join_group_stats_skewed(
        df, materialize(counts_df), ["campaign_id"], "n"
    )
    expected = [(campaign_id, n, n) for campaign_id, n in collect_rows(counts_df)]
    assert_rows(joined_df.groupBy("campaign_id", "n").count(), expected)
    partition_sizes = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", ["0", "NULL", "-1"])
def test_large_lookup_join_distributes_hot_key_across_partitions(
    unadaptive, how, hot_key
):
    join_key = expr(f"IF(campaign_id = 0, {hot_key}, campaign_id)")
    df = make_skewed_df(unadaptive).withColumn("campaign_id", join_key)
    lookup_df = unadaptive.range(4500).selectExpr(
        "int(id) AS campaign_id", "string(id) AS name"
    )
    actual = look_up(df, lookup_df, ["campaign_id"], how)
    expected = df.join(lookup_df, "campaign_id", how)
    assert actual.columns == expected.columns
    assert Counter(collect_rows(actual)) == Counter(collect_rows(expected))
    partition_sizes = dict(
        collect_rows(actual.groupBy(spark_partition_id()).count())
    ).values()
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_fits_broadcast_compares_measured_size_to_threshold(spark, unadaptive):
    assert fits_broadcast(
        spark.range(1000).selectExpr("id", "repeat('x', 100) AS name")
    )
    assert not fits_broadcast(
        spark.range(1000).selectExpr("id", "repeat('x', 100000) AS name")
    )
    assert not fits_broadcast(unadaptive.range(1))


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(1000), ["id"]) == {}
    assert find_hot_keys(spark.range(0), ["id"]) == {}


def test_sort_skewed_splits_duplicate_keys_across_partitions(unadaptive):
    sorted_df = sort_skewed(
        make_skewed_df(unadaptive).select("campaign_id"), ["campaign_id"]
    )
    keys, partition_ids = zip(
        *collect_rows(sorted_df.withColumn("task", spark_partition_id()))
    )
    assert list(keys) == sorted(keys)
    assert (
        len(
            {partition_id for key, partition_id in zip(keys, partition_ids) if key == 0}
        )
        > 1
    )


def test_quantiles_splits_clustered_values_across_buckets(large):
    df = finite_values(
        large.range(50_001).selectExpr("1.7e9 + id / 100 AS seconds"), "seconds"
    )
    median_df = quantiles(df, {"median": 0.5}, max_rows=1000)
    assert "distance" in get_physical_plan(median_df)
    assert collect_rows(median_df) == [(50_001, 1.7e9 + 250)]


def test_with_booked_campaign_uses_skew_join_for_hot_key(large):
    campaigns = large.range(5000).selectExpr(
        "id + 0 AS campaign_id", "string(id) AS campaign_name"
    )
    adsets = large.range(100).selectExpr("id AS adset_id", "string(id) AS adset_name")
    joined_df = with_booked_campaign(make_skewed_df(large), adsets, campaigns)
    assert len(joined_df.collect()) == 120_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("analysis", "shuffles"),
    [
        (revenue.user_mrr_movements, 2),
        (revenue.payer_expansion, 2),
        (revenue.revenue_bridge, 3),
        (advertising.monthly_campaign_kpis, 1),
        (advertising.campaign_spend_spikes, 2),
        (ad_export.ad_correlation_matrix, 1),
        (ad_export.romi_histogram, 1),
    ],
)
def test_shuffle_budget(large, sample_dir, analysis, shuffles):
    assert (
        get_physical_plan(analysis(large, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


def test_daily_spend_pushes_down_year_filter_and_prunes_columns(large, sample_dir):
    plan = get_physical_plan(ad_export.daily_spend(large, sample_dir))
    assert "StringStartsWith(ad_date,2021-)" in plan
    assert "ReadSchema: struct<ad_date:string,total_spend:bigint>" in plan


@pytest.mark.parametrize(
    "analysis", [revenue.winback_candidates, ingest.export_preview]
)
def test_top_n_applies_partial_limit_before_shuffle(large, sample_dir, analysis):
    lines = get_physical_plan(analysis(large, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


@pytest.mark.parametrize(
    "job",
    [
        revenue.revenue_incremental_refresh,
        streaming.stream_click_to_purchase,
        streaming.stream_payer_status,
    ],
)
def test_small_batches_do_not_write_a_file_per_shuffle_partition(
    large, odd_dir, tmp_path, job
):
    job(large, odd_dir, tmp_path)
    files_per_folder = Counter(file.parent for file in tmp_path.rglob("part-*.parquet"))
    assert max(files_per_folder.values()) <= 4


def test_keyed_table_read_avoids_shuffle_after_small_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, amount long", ["id"])
    table.upsert(spark.range(1000).selectExpr("id", "1 AS amount"))
    table.upsert(table.plus(spark.range(990, 2000).selectExpr("id", "1 AS amount")))
    assert "Exchange hashpartitioning" not in get_physical_plan(table.read())
    assert tuple(table.read().selectExpr("count(*)", "sum(amount)").first()) == (
        2000,
        2010,
    )


@pytest.mark.parametrize(
    "analysis", [ingest.input_quality_audit, journeys.channel_removal_effect]
)
def test_salting_hot_keys_preserves_results(spark, large, odd_dir, analysis):
    assert_rows(analysis(large, odd_dir), collect_rows(analysis(spark, odd_dir)))
