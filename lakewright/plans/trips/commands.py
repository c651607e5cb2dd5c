"""Ingest monthly trip files into a data lake and build the bronze, silver and gold layers from it.

`source` is a directory of downloads named yellow_tripdata_YYYY-MM.parquet, or a Parquet table with year and month
columns. `lake` is the directory or bucket that holds yellow_tripdata/year=YYYY/month=MM.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem
from lakewright.plans.trips import listing, loading, marts, quality, upkeep
from lakewright.plans.trips.lake import TripLake
from lakewright.plans.trips.lakehouse import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    STAGES,
    Lakehouse,
)
from lakewright.plans.trips.layers import TAXI_TRIPS
from lakewright.plans.trips.months import Month, in_months
from lakewright.plans.trips.published_files import read_published
from lakewright.sinks.catalog import Catalog
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.object_store import list_objects
from lakewright.streaming.runner import RunPolicy


def ingest(
    spark: SparkSession, source: str, lake: str, run_date: date | None = None
) -> DataFrame:
    """Ingest the month two months before `run_date` (default: today), unless already loaded or not yet published."""
    return loading.ingest_on(
        [run_date or date.today()], read_published(spark, source), TripLake(spark, lake)
    )


def backfill(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Ingest every published month that is missing from the lake."""
    return loading.backfill(read_published(spark, source), TripLake(spark, lake))


def build(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    year: str = DEFAULT_YEAR,
    month: str = DEFAULT_MONTH,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Build the selected stages for one month of the lake and return the last stage's result.

    The layers are published in the warehouse's catalog as bronze_trips, silver_trips and gold_trips.
    """
    lakehouse = Lakehouse(TripLake(spark, lake), warehouse)
    results = lakehouse.run(year, month, stages)
    Catalog(spark, warehouse).publish(lakehouse.catalog_entries())
    return list(results.values())[-1]


def refresh(
    spark: SparkSession,
    source: str,
    lake: str,
    warehouse: str,
    run_date: date | None = None,
) -> DataFrame | None:
    """Ingest a new month, if available, and bring all stages up to date. Intended to run on a schedule.

    Resumes an interrupted run and writes nothing if already up to date. Publishes the layers in the warehouse's
    catalog and returns the data quality report, if one exists.
    """
    lakehouse = Lakehouse(TripLake(spark, lake), warehouse)
    lakehouse.refresh(run_date or date.today(), read_published(spark, source))
    Catalog(spark, warehouse).publish(lakehouse.catalog_entries())
    return lakehouse.check_results.read() if lakehouse.check_results.exists() else None


def check(
    spark: SparkSession, lake: str, layers: Sequence[str] = quality.CHECKED_LAYERS
) -> DataFrame:
    """Run the data quality checks on the selected layers for every month in the lake."""
    return quality.monthly_check_report(TripLake(spark, lake).read(), layers)


def restate(
    spark: SparkSession, source: str, lake: str, month: Month, allow_empty: bool = False
) -> DataFrame:
    """Overwrite one month partition of the lake with the corrected trips in the source.

    A source with no rows for that month is more likely a wrong path than a correction, so it requires `allow_empty`.
    """
    corrected_trips = read_published(spark, source).filter(in_months([month]))
    if not allow_empty and corrected_trips.isEmpty():
        raise MissingInputError(f"no trips of {month} at {source}")
    return upkeep.restate_month(TripLake(spark, lake), month, corrected_trips)


def compact(
    spark: SparkSession,
    lake: str,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
    months: Sequence[Month] = (),
) -> DataFrame:
    """Compact the selected month partitions (default: all) into files sorted by pickup zone and time."""
    return upkeep.compact(TripLake(spark, lake), target_bytes, months or None)


def inventory(
    spark: SparkSession, lake: str, target_bytes: int = upkeep.TARGET_FILE_BYTES
) -> DataFrame:
    """List each partition's file, byte and row counts, whether readers skip it, and whether it needs compaction."""
    return upkeep.build_partition_inventory(TripLake(spark, lake), target_bytes)


def audit(spark: SparkSession, lake: str) -> DataFrame:
    """Find copies of the source files that are empty, misplaced or duplicated."""
    return listing.layout_audit(list_objects(spark, lake, bucket_name=lake))


def refile(spark: SparkSession, lake: str, target: str, quarantine: str) -> DataFrame:
    """Write a copy of the lake to `target`, partitioned by pickup month, and quarantine trips with invalid dates."""
    if HadoopFileSystem(spark).qualified(target) == HadoopFileSystem(spark).qualified(
        lake
    ):
        raise ValueError("the refiled lake cannot replace the one that it is made from")
    return upkeep.repartition_by_pickup_month(
        TripLake(spark, lake).read(), target, SnapshotTable(spark, quarantine)
    )


def unify(spark: SparkSession, folder: str, bronze: str) -> DataFrame:
    """Load year=YYYY/month=MM partitions with schema drift into a single bronze table."""
    return upkeep.unify_schemas(folder, SnapshotTable(spark, bronze))


def daily_mart(spark: SparkSession, lake: str, mart: str) -> DataFrame:
    """Incrementally load the lake's new months into the mart of trips per day and pickup zone.

    Months already in the mart are never reprocessed. After restating one, rebuild the mart at a new path.
    """
    trip_lake = TripLake(spark, lake)
    trip_mart = marts.DailyMart(spark, mart)
    trip_mart.load(trip_lake.read(), trip_lake.months())
    return trip_mart.read()


def follow(
    spark: SparkSession, inbox: str, warehouse: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Stream new trip files from the inbox into a silver table and a monthly gold table, and return the gold table."""
    layers = marts.StreamingLayers(spark, f"{warehouse}/streamed")
    layers.follow(TAXI_TRIPS.watch(spark, inbox), policy)
    return layers.gold()


def zone_windows(
    spark: SparkSession, inbox: str, table: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Stream new trip files from the inbox into a table of demand per zone over one-hour sliding windows."""
    return marts.stream_zone_windows(TAXI_TRIPS.watch(spark, inbox), table, policy)
