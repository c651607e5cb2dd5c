"""Tests for the lake and table output of the trip jobs, including crash recovery and reruns."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem
from lakewright.locations import read_table
from lakewright.plans.trips import commands, loading, marts, sql, upkeep
from lakewright.plans.trips.lake import LOADED_MARKER, TripLake
from lakewright.plans.trips.lakehouse import Lakehouse
from lakewright.plans.trips.layers import PICKUP, TAXI_TRIPS
from lakewright.plans.trips.months import Month, rows_per_month
from lakewright.plans.trips.published_files import read_published
from lakewright.plans.trips.quality import monthly_check_report
from lakewright.sinks.snapshot_table import SnapshotTable
from tests import odd_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.helpers import failing, get_file_mtimes, make_source_df, expect_job_failure
from tests.odd_rows import make_trip

MARCH, APRIL, MAY = (Month(2025, number) for number in (3, 4, 5))
IN_JUNE = date(2025, 6, 15)
IN_JULY = date(2025, 7, 15)


@pytest.fixture
def published(spark):
    return make_source_df(
        spark,
        TAXI_TRIPS,
        [
            make_trip(month=3),
            make_trip(),
            make_trip(passenger_count=0),
            make_trip(month=5, fare_amount=30.0),
        ],
    )


@pytest.fixture
def lake(spark, tmp_path):
    return TripLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def killed_before_marking(monkeypatch):
    """Return a job runner that simulates a crash, with no cleanup, just before the month is marked as loaded."""
    original_move = HadoopFileSystem.move

    def run_until_crash(month, job):
        def move_or_exit(fs, source, target):
            if target.endswith(f"{month.partition}/{LOADED_MARKER}"):
                raise SystemExit
            original_move(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(HadoopFileSystem, "move", move_or_exit)
            job()

    return run_until_crash


def test_expected_month_handles_year_boundary():
    assert [str(Month.expected_on(date(2025, month, 1))) for month in (1, 2, 3)] == [
        "2024-11",
        "2024-12",
        "2025-01",
    ]


def test_ingest_zero_pads_month_and_is_idempotent(published, lake):
    assert loading.ingest_month(IN_JUNE, published, lake).action == "loaded"
    assert [path.name for path in Path(lake.root).glob("yellow_tripdata/*/*")] == [
        "month=04"
    ]
    mtimes_before = get_file_mtimes(lake.root)
    assert loading.ingest_month(IN_JUNE, published, lake).action == "up_to_date"
    assert (
        loading.ingest_month(date(2025, 8, 1), published, lake).action
        == "not_published"
    )
    assert get_file_mtimes(lake.root) == mtimes_before


def test_interrupted_backfill_resumes_without_duplicates(
    published, lake, killed_before_marking
):
    killed_before_marking(APRIL, lambda: loading.backfill(published, lake))
    assert lake.months() == [MARCH]
    report_df = loading.backfill(published, lake).select(
        "month", "action", "rows_written"
    )
    assert collect_sorted_rows(report_df) == [
        (3, "present", 0),
        (4, "backfilled", 2),
        (5, "backfilled", 1),
    ]
    assert_same_rows(lake.read(), published)


def test_restate_month_overwrites_only_target_partition(spark, published, lake):
    lake.write(published)
    other_month_mtimes = get_file_mtimes(lake.path(MARCH)) | get_file_mtimes(
        lake.path(MAY)
    )
    corrected_df = make_source_df(
        spark,
        TAXI_TRIPS,
        [make_trip(fare_amount=11.0), make_trip(month=5, fare_amount=99.0)],
    )
    with expect_job_failure():
        upkeep.restate_month(lake, APRIL, failing(corrected_df))
    assert_same_rows(lake.read(), published)

    upkeep.restate_month(lake, APRIL, corrected_df)
    assert collect_sorted_rows(lake.read().select("month", "fare_amount")) == [
        (3, 10.0),
        (4, 11.0),
        (5, 30.0),
    ]
    upkeep.restate_month(lake, APRIL, corrected_df.filter("false"))
    assert rows_per_month(lake.read()) == {MARCH: 1, MAY: 1}
    assert (
        get_file_mtimes(lake.path(MARCH)) | get_file_mtimes(lake.path(MAY))
        == other_month_mtimes
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    published, lake, killed_before_marking
):
    lake.write(published)
    killed_before_marking(APRIL, lambda: upkeep.compact(lake))
    assert_same_rows(lake.read(), published)
    upkeep.compact(lake)
    assert_same_rows(lake.read(), published)


def test_compaction_sorts_rows_within_and_across_files(spark, sample_dir, lake):
    trips_df = TAXI_TRIPS.read(spark, sample_dir).dropna(
        subset=["pulocationid", PICKUP]
    )
    lake.write(trips_df.repartition(12), [APRIL])
    assert upkeep.build_partition_inventory(lake).first().needs_compaction
    upkeep.compact(lake, target_bytes=lake.size(APRIL) // 3 + 1)
    files = sorted(Path(lake.path(APRIL)).glob("*.parquet"))
    sort_keys = [
        (row["pulocationid"], row[PICKUP])
        for path in files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(files) == 3 and sort_keys == sorted(sort_keys)
    assert_same_rows(lake.read(), trips_df.filter("year = 2025 AND month = 4"))


def test_partition_inventory_matches_file_system(published, lake):
    lake.write(published.coalesce(1), [APRIL])
    odd_rows.write_table(
        Path(lake.path(MAY)) / "by hand.parquet", TAXI_TRIPS, [make_trip()]
    )
    odd_rows.write_table(
        Path(lake.root, "yellow_tripdata/year=2025/month=3/a.parquet"),
        TAXI_TRIPS,
        [make_trip()],
    )
    april_bytes, may_bytes = (
        next(Path(lake.path(month)).glob("*.parquet")).stat().st_size
        for month in (APRIL, MAY)
    )
    assert collect_sorted_rows(
        upkeep.build_partition_inventory(lake).drop("folder")
    ) == [
        (2025, 3, 1, 0, may_bytes, 0, False, "misnamed"),
        (2025, 4, 1, 0, april_bytes, 2, False, None),
        (2025, 5, 1, 0, may_bytes, 0, False, "not_loaded"),
    ]


@pytest.mark.parametrize("content", [b"", b"PAR1 and then the download broke off"])
def test_corrupt_month_file_is_reported_and_not_treated_as_loaded(
    spark, published, lake, content
):
    Path(lake.path(APRIL)).mkdir(parents=True)
    Path(lake.path(APRIL), APRIL.file_name).write_bytes(content)
    assert lake.months() == [] and lake.read().isEmpty()
    assert collect_sorted_rows(
        upkeep.build_partition_inventory(lake).select("empty_files", "problem")
    ) == [(int(not content), "not_loaded")]
    assert collect_sorted_rows(commands.audit(spark, lake.root).select("problem")) == (
        [] if content else [("empty",)]
    )
    assert loading.ingest_month(IN_JUNE, published, lake).action == "loaded"
    assert lake.read().count() == 2


@pytest.mark.parametrize("marker_first", [True, False])
@pytest.mark.parametrize("moving", ["/_replaced/", "/_staging/"])
def test_interrupted_move_never_exposes_partial_partition(
    spark, lake, monkeypatch, moving, marker_first
):
    month_dfs = (
        make_source_df(spark, TAXI_TRIPS, [make_trip(fare_amount=fare)] * 4)
        for fare in (1.0, 2.0)
    )
    old_df, new_df = (df.coalesce(1).repartition(4) for df in month_dfs)
    lake.write(old_df)
    original_move = HadoopFileSystem.move

    def move_two_objects_and_exit(fs, source, target):
        if not Path(source).is_dir() or moving not in source + target:
            return original_move(fs, source, target)
        for path in sorted(Path(source).glob("[!.]*"), reverse=not marker_first)[:2]:
            original_move(fs, str(path), f"{target}/{path.name}")
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(HadoopFileSystem, "move", move_two_objects_and_exit)
        lake.write(new_df)
    assert collect_sorted_rows(lake.read()) in ([], collect_sorted_rows(old_df))
    lake.recover()
    assert_same_rows(lake.read(), old_df)
    lake.write(new_df)
    assert_same_rows(lake.read(), new_df)


def test_files_with_schema_drift_are_read_with_unified_schema(spark, lake, tmp_path):
    columns_by_month = {
        MAY: {
            "VendorID": pa.array([1], pa.int32()),
            "passenger_count": [2.0],
            "dropped_since": ["x"],
        },
        APRIL: {"vendorid": [2], "passenger_count": [3], "Airport_fee": [1.75]},
    }
    for month, columns in columns_by_month.items():
        for folder in (Path(lake.path(month)), tmp_path / "downloads"):
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.table(columns), folder / month.file_name)
    expected_df = make_source_df(
        spark,
        TAXI_TRIPS,
        [
            {"vendorid": 1, "passenger_count": 2, "year": 2025, "month": 5},
            {
                "vendorid": 2,
                "passenger_count": 3,
                "airport_fee": 1.75,
                "year": 2025,
                "month": 4,
            },
        ],
    )
    bronze = SnapshotTable(spark, str(tmp_path / "bronze"))
    upkeep.unify_schemas(f"{lake.root}/yellow_tripdata", bronze)
    for actual_df in (
        bronze.read(),
        lake.read(),
        read_published(spark, str(tmp_path / "downloads")),
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_repartition_by_pickup_month_is_idempotent(spark, tmp_path):
    trips_df = make_source_df(
        spark,
        TAXI_TRIPS,
        [
            make_trip(),
            make_trip(month=5),
            make_trip(None),
            make_trip("2009-01-01 00:00"),
        ],
    )
    root = str(tmp_path / "refiled")
    quarantine = SnapshotTable(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        upkeep.repartition_by_pickup_month(trips_df, root, quarantine)
        repartitioned_df = TripLake(spark, root, upkeep.REPARTITIONED_DDL).read()
        assert collect_sorted_rows(repartitioned_df.select("month", "file_month")) == [
            (4, 4),
            (4, 5),
        ]
        assert quarantine.read().count() == 2


def test_stages_run_separately_and_report_failed_checks(
    spark, published, lake, tmp_path
):
    lake.write(published)
    lakehouse = Lakehouse(lake, str(tmp_path / "house"))
    with pytest.raises(MissingInputError):
        lakehouse.run(stages=["silver"])
    with pytest.raises(ValueError):
        lakehouse.run(stages=["platinum"])
    assert list(lakehouse.run(stages=["silver", "bronze"])) == ["bronze", "silver"]

    report_df = lakehouse.run(stages=["gold", "checks"])["checks"]
    assert collect_sorted_rows(
        report_df.filter("NOT passed").select("check_name", "failures")
    ) == [("passengers_positive", 1)]
    assert collect_sorted_rows(
        spark.sql("SELECT month, trip_count FROM gold_trips")
    ) == [(4, 2)]
    assert collect_sorted_rows(
        monthly_check_report(published, ["silver"]).select("layer").distinct()
    ) == [("silver",)]


def test_refresh_completes_pending_stages_and_is_idempotent(
    spark, published, lake, tmp_path
):
    lakehouse = Lakehouse(lake, str(tmp_path / "house"))
    lakehouse.refresh(IN_JUNE, published)
    loading.ingest_month(IN_JULY, published, lake)
    lakehouse.build_bronze(*MAY)
    completed_stage_mtimes = get_file_mtimes(lake.root) | get_file_mtimes(
        lakehouse.bronze.path
    )
    assert collect_sorted_rows(
        lakehouse.refresh(IN_JULY, published).select("month", "total_fare")
    ) == [(5, 30.0)]
    assert (
        get_file_mtimes(lake.root) | get_file_mtimes(lakehouse.bronze.path)
        == completed_stage_mtimes
    )

    mtimes_before = get_file_mtimes(tmp_path)
    lakehouse.refresh(IN_JULY, published)
    assert get_file_mtimes(tmp_path) == mtimes_before and lake.months() == [APRIL, MAY]

    lake.write(
        make_source_df(spark, TAXI_TRIPS, [make_trip(month=5, fare_amount=31.0)])
    )
    assert lakehouse.refresh(IN_JULY, published).first().total_fare == 31.0


def test_failed_daily_mart_load_is_not_committed(spark, published, tmp_path):
    mart = marts.DailyMart(spark, str(tmp_path))
    mart.load(published, [APRIL])
    with expect_job_failure():
        mart.load(failing(published), [MAY])
    assert mart.loaded_months() == {APRIL}
    mart.load(published, [APRIL, MAY])
    assert collect_sorted_rows(
        mart.read().select("trip_count", "total_fare", "source_months")
    ) == [(3, 50.0, 2)]


def test_daily_mart_loads_late_arriving_month(spark, published, tmp_path):
    mart = marts.DailyMart(spark, str(tmp_path))
    mart.load(published.filter("month = 4"), [APRIL, MAY])
    mart.load(published, [APRIL, MAY])
    mart_df = read_table(spark, str(tmp_path))
    assert mart_df.columns[2:] == [
        "trip_count",
        "avg_trip_distance",
        "total_fare",
        "total_tip",
        "source_months",
    ]
    assert collect_sorted_rows(mart_df.select("trip_count", "source_months")) == [
        (3, 2)
    ]
