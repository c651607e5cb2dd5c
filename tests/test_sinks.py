"""Tests for sink retries, interrupted writes and column matching."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem
from lakewright.locations import read_table
from lakewright.operators.keyed import sum_per_key
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.catalog import TABLE, VIEW, Catalog, Entry
from lakewright.sinks.jdbc import JdbcTable
from lakewright.sinks.merged_table import MergedTable, MergeSpec
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sinks.views import register_in_catalog
from lakewright.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.helpers import failing, get_file_mtimes, expect_job_failure


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "id bigint, name string")


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_append_is_idempotent_and_matches_columns_by_name(spark, tmp_path, pairs, kind):
    table = kind(spark, str(tmp_path / "table"))
    with pytest.raises(MissingInputError):
        table.read()
    assert table.append(pairs((1, "a")), "2025-07-15T00:00/*")
    mtimes_before = get_file_mtimes(tmp_path)
    assert not table.append(pairs((9, "again")), "2025-07-15T00:00/*")
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert table.append(
        create_local_df(spark, [("dropped", 2)], "note string, ID int"), "second"
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None)]


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_failed_append_is_not_visible_and_can_be_retried(spark, tmp_path, pairs, kind):
    table = kind(spark, str(tmp_path)).create(pairs().schema)
    with expect_job_failure():
        table.append(failing(pairs((1, "a"))), "first")
    assert table.read().isEmpty()
    assert table.append(pairs((1, "a")), "first")
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_read_ignores_uncommitted_files(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path)).create(pairs().schema)
    no_marker_writer = pairs((1, "a")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/data/added-stopped")
    assert table.read().isEmpty()
    assert table.append(pairs((1, "a")), "first")
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_replace_is_atomic(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path))
    old_df = table.replace(pairs((1, "a"), (2, "b")), step="first")
    with expect_job_failure():
        table.replace(failing(old_df), step="second")
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(1, "a"), (2, "b")],
        {"step": "first"},
    )

    table.replace(table.read().filter("id = 2"), step="third")
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(2, "b")],
        {"step": "third"},
    )
    assert old_df.count() == 2
    unused_dirs = {Path(folder).name for folder in table.unused_folders()}
    assert Path(old_df.inputFiles()[0]).parent.name in unused_dirs
    assert Path(table.read().inputFiles()[0]).parent.name not in unused_dirs


def test_other_sessions_see_the_registered_version(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path)).start_as(pairs((1, "a")))
    register_in_catalog(table, "default.released")
    table.append(pairs((2, "b")))
    assert collect_sorted_rows(spark.newSession().table("released")) == [(1, "a")]
    register_in_catalog(table, "default.released")
    assert collect_sorted_rows(spark.newSession().table("released")) == [
        (1, "a"),
        (2, "b"),
    ]


def test_marker_file_is_never_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    fs.create_text(f"{tmp_path}/marker", "first")
    with pytest.raises(FileExistsError):
        fs.create_text(f"{tmp_path}/marker", "second")
    assert fs.read_text(f"{tmp_path}/marker") == "first"


def test_merge_rewrites_only_affected_partitions_and_exposes_one_row_per_key(
    spark, tmp_path
):
    def make_amounts_df(*keys):
        return create_local_df(
            spark, [(key, 1) for key in keys], "key bigint, amount bigint"
        )

    def finalize(df):
        return df.selectExpr("*", "10 * amount AS shown")

    def make_table(partition_expr):
        merge_spec = MergeSpec(
            partial(sum_per_key, keys=["key"]),
            partition_expr,
            finalize,
            hidden=["amount"],
        )
        return MergedTable(spark, str(tmp_path), merge_spec)

    make_table("key div 10").merge_batch(make_amounts_df(1, 2, 11, -25), "a")
    files_before = set(read_table(spark, str(tmp_path)).inputFiles())
    for load_id in "bb":
        make_table("key div 1000").merge_batch(make_amounts_df(2, 3, 40), load_id)

    expected = [(1, 10), (2, 20), (3, 10), (11, 10), (-25, 10), (40, 10)]
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path)), expected)
    assert_same_rows(register_in_catalog(snapshot_table, "default.merged"), expected)
    (rewritten_file,) = files_before - set(snapshot_table.read().inputFiles())
    assert [Path(folder).parts[-2:] for folder in snapshot_table.unused_folders()] == [
        Path(rewritten_file).parts[-3:-1]
    ]


def test_compaction_sorts_across_loads_and_preserves_load_ids(
    spark, tmp_path, monkeypatch
):
    def make_names_df(load_id):
        return spark.range(load_id, 3000, 6, 1).selectExpr(
            "sha1(string(id div 2)) AS name"
        )

    table = AppendTable(spark, str(tmp_path), order_by=["name"])
    for load_id in range(6):
        table.append(make_names_df(load_id), str(load_id))
    rows_before = collect_sorted_rows(table.read())
    with expect_job_failure():
        table.compact(keep=failing)
    assert len(table.folders()) == 6

    total_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    files = sorted(
        SnapshotTable(spark, str(tmp_path)).compact(total_bytes // 3 + 1).inputFiles()
    )
    assert len(files) == 3 and len(table.folders()) == 1
    assert [
        (name,) for file in files for name in pq.read_table(file)["name"].to_pylist()
    ] == rows_before

    monkeypatch.setattr(
        HadoopFileSystem, "glob", lambda *_: pytest.fail("the table was listed")
    )
    assert not table.append(make_names_df(0), "0") and not table.append(
        make_names_df(5), "5"
    )
    assert table.append(make_names_df(0), "later") and table.read().count() == 3500
    manifest_sizes = [
        path.stat().st_size for path in sorted(tmp_path.glob("_versions/*.json"))
    ]
    assert manifest_sizes[5] == manifest_sizes[0]


def test_compaction_preserves_concurrent_append(spark, tmp_path, pairs):
    def append_during_compaction(df):
        AppendTable(spark, str(tmp_path)).append(pairs((2, "b")), "second")
        return df

    table = SnapshotTable(spark, str(tmp_path)).start_as(pairs((1, "a")))
    assert collect_sorted_rows(table.compact(keep=append_during_compaction)) == [
        (1, "a"),
        (2, "b"),
    ] and table.holds("second")


def test_hidden_column_is_returned_by_replace_but_excluded_from_reads(
    spark, tmp_path, pairs
):
    table = SnapshotTable(spark, str(tmp_path))
    assert collect_sorted_rows(table.replace(pairs((1, "a")), hidden=["name"])) == [
        (1, "a")
    ]
    table.append(pairs((2, "b")))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(register_in_catalog(table, "default.plain"))
        == [(1,), (2,)]
    )


def test_published_views_read_current_data_in_new_sessions_and_catalog_copies(
    spark, tmp_path, pairs
):
    root = tmp_path / "house"
    table = AppendTable(spark, f"{root}/people")
    catalog = Catalog(spark, str(root))
    with pytest.raises(MissingInputError):
        catalog.attach()
    table.append(pairs((1, "a")), "first")
    pairs((9, "z")).write.parquet(f"{root}_annex")
    entries = {
        "names": Entry(VIEW, "SELECT name FROM own"),
        "own": Entry(VIEW, "TABLE people EXCEPT TABLE guests"),
        "people": Entry(TABLE, table.path),
        "guests": Entry(TABLE, f"{root}_annex"),
    }
    catalog.publish(entries)
    mtimes_before = get_file_mtimes(root)
    catalog.publish(entries)
    assert get_file_mtimes(root) == mtimes_before

    shutil.copytree(root, tmp_path / "copy")
    table.append(pairs((2, "b")), "second")
    for folder, expected in [("house", [("a",), ("b",)]), ("copy", [("a",)])]:
        session = spark.newSession()
        Catalog(session, str(tmp_path / folder)).attach()
        assert collect_sorted_rows(session.sql("SELECT * FROM names")) == expected


def test_jdbc_options_are_scoped_per_table_and_connection():
    # The URL and password are dummy test values.
    connection_options = {
        "user": "loader",
        "password": "made-up",
        "ssl": "true",
        "sslmode": "strict",
    }
    ddl_options = {
        "createTableOptions": "ORDER BY (first_name)",
        "createTableColumnTypes": "id CHAR(36)",
    }
    options = {
        **connection_options,
        **ddl_options,
        "driver": "example.Connector",
        "loadsTableOptions": "ORDER BY load_name",
    }
    table = JdbcTable("jdbc:warehouse://db.example/app", "people", options)

    assert table.connection_options() == connection_options
    target_options = {
        **connection_options,
        **ddl_options,
        "driver": "example.Connector",
        "numPartitions": "16",
    }
    assert (
        table.table_options("people")
        == table.table_options("people_0123456789ab")
        == target_options
    )
    assert table.table_options("people_loads") == {
        **connection_options,
        "driver": "example.Connector",
        "createTableOptions": "ORDER BY load_name",
        "createTableColumnTypes": "load_name VARCHAR(255)",
    }


def test_jdbc_append_is_idempotent(spark, database_url, pairs):
    table = JdbcTable(database_url, "people")
    with expect_job_failure():
        table.append(failing(pairs((7, "lost"))), "first")
    assert table.append(pairs((1, "a"), (1, "a"), (2, None)), "first")
    assert not table.append(pairs((1, "a")), "first")
    assert table.append(pairs((3, "c")).select("name", "id"), "second")
    assert collect_sorted_rows(spark.read.jdbc(database_url, "people")) == [
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    tables_df = spark.read.jdbc(
        database_url,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed",
    )
    assert collect_sorted_rows(tables_df) == [("PEOPLE",), ("PEOPLE_LOADS",)]


def test_jdbc_task_retry_does_not_duplicate_rows(
    spark, database_url, pairs, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    pending_duplicates = [pairs((1, "a"))]

    def write_with_duplicate_commit(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if mode == "append" and pending_duplicates:
            original_jdbc(pending_duplicates.pop().write, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicate_commit)
    JdbcTable(database_url, "people").append(pairs((1, "a"), (2, "b")), "first")
    assert not pending_duplicates and collect_sorted_rows(
        spark.read.jdbc(database_url, "people")
    ) == [(1, "a"), (2, "b")]
