"""Tests for query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from lakewright.operators.joins import lookup_join
from lakewright.operators.ordered import lag_value, with_window_measures, assign_slices
from lakewright.plans.changes import queries as changes
from lakewright.plans.changes.state import STUDENT_BASE
from lakewright.plans.trips import queries as trips
from lakewright.plans.trips.layers import TAXI_TRIPS, gold_trips, silver_trips
from lakewright.plans.users import queries as users
from tests.helpers import physical_plan, count_shuffle_records


@pytest.fixture(autouse=True)
def whole_scan_descriptions(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


def test_gold_prunes_columns_pushes_down_filters_and_shuffles_once(spark, small_dir):
    plan = physical_plan(gold_trips(silver_trips(TAXI_TRIPS.read(spark, small_dir))))
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 6
    assert "GreaterThan(trip_distance,0.0), GreaterThan(fare_amount,0.0)" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        trips.trip_check_report,
        trips.trip_column_profile,
        trips.trip_layer_reconciliation,
        trips.trip_month_drift,
        trips.trip_peak_concurrency,
        users.user_signup_cohorts,
        changes.cdc_lag_quantiles_approx,
    ],
)
def test_reports_use_single_scan_without_joins_or_python_udfs(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [trips.trip_refund_matching, trips.trip_net_revenue, trips.trip_stratified_sample],
)
def test_selective_queries_shuffle_small_fraction_of_trips(spark, large_dir, query):
    assert (
        count_shuffle_records(query(spark, large_dir))
        < TAXI_TRIPS.read(spark, large_dir).count() / 20
    )


def test_slice_summaries_are_not_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    sliced_df = assign_slices(
        spark.range(1000).selectExpr("0 AS key", "id", "repeat('x', 99) AS name"),
        ["key"],
        col("id"),
    )
    assert "Broadcast" not in physical_plan(
        with_window_measures(sliced_df, ["key"], before=lag_value(col("name")))
    )


def test_read_repartitions_only_tables_with_few_input_splits(spark, tmp_path, setting):
    cores = spark.sparkContext.defaultParallelism
    students_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "sha1(string(id)) AS name"
    )
    students_df.write.parquet(str(tmp_path / "student_base.parquet"))
    assert (
        "Exchange"
        in physical_plan(STUDENT_BASE.read(spark, str(tmp_path), spread_by="id"))
    ) == (cores > 2)
    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert "Exchange" not in physical_plan(
        STUDENT_BASE.read(spark, str(tmp_path), spread_by="id")
    )


def test_large_lookup_join_does_not_shuffle_hot_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 24_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup_join(
        skewed_df, spark.range(24_000).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_sizes_df.collect()]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 3000


def test_lookup_broadcast_decision_uses_uncompressed_size(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "100k")
    lookup_df = spark.range(1000).selectExpr("id", "repeat('x', 500) AS text")
    assert "SortMergeJoin" in physical_plan(
        lookup_join(spark.range(10), lookup_df, ["id"], "left")
    )
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(spark.range(10), lookup_df.select("id"), ["id"], "left")
    )
