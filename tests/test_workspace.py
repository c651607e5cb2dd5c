"""Tests for storage and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakewright.files import HadoopFileSystem
from lakewright.workspace import scratch_scope, get_shared_folder, store, tidy_step
from tests.compare import collect_sorted_rows


def make_fake_session(master, **conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_never_falls_back_to_local_disk_on_cluster():
    assert (
        get_shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    assert get_shared_folder(make_fake_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_store_collects_metrics_and_reads_from_shared_folder(spark):
    materialized = store(spark.range(5), total=F.sum("id"))
    assert (materialized.row_count, materialized.measures) == (5, {"total": 10})
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.rows.inputFiles()
    )


def test_size_bytes_reports_uncompressed_data_size(spark):
    df = spark.range(1000).selectExpr(
        "repeat('x', 500) AS text", "array(struct(repeat('y', 500) AS y)) AS nested"
    )
    assert 1_000_000 < store(df).size_bytes < 1_100_000


def test_scratch_scope_deletes_only_results_stored_in_scope(spark):
    fs = HadoopFileSystem(spark)
    outer_result = store(spark.range(1))
    with scratch_scope(spark):
        inner_result = store(spark.range(2))
        assert inner_result.path.startswith(get_shared_folder(spark)) and fs.exists(
            inner_result.path
        )
    assert not fs.exists(inner_result.path)
    assert collect_sorted_rows(outer_result.rows) == [(0,)]


def test_tidy_step_retains_only_final_result(spark):
    fs = HadoopFileSystem(spark)
    paths_before = set(fs.glob(get_shared_folder(spark), "*"))
    with tidy_step(spark) as store_result:
        result = store_result(store(spark.range(5)).rows.filter("id > 2"))
    assert set(fs.glob(get_shared_folder(spark), "*")) - paths_before == {
        fs.qualified(result.path)
    }
    assert collect_sorted_rows(result.rows) == [(3,), (4,)]
