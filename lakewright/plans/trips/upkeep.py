"""Trip lake maintenance jobs: restatement, compaction and repartitioning of late-arriving rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    regexp_extract,
    when,
)

from lakewright.functions.money import exact_sum
from lakewright.plans.trips.lake import TripLake
from lakewright.plans.trips.layers import FILE_MONTH, PICKUP, TAXI_TRIPS
from lakewright.plans.trips.months import (
    FEED,
    Month,
    file_month_number,
    in_months,
    month_number_of,
    rows_per_month,
)
from lakewright.plans.trips.published_files import read_month_folders
from lakewright.sinks.snapshot_table import TARGET_FILE_BYTES, SnapshotTable
from lakewright.sources.object_store import list_objects
from lakewright.workspace import store

LAKE_SORT_COLUMNS = ("pulocationid", PICKUP)
REPARTITIONED_DDL = f"{TAXI_TRIPS.ddl}, file_year int, file_month int"


def restate_month(lake: TripLake, month: Month, corrected_df: DataFrame) -> DataFrame:
    """Overwrite one month with the publisher's corrected trips. Returns the lake's monthly row and fare totals."""
    lake.write(corrected_df, [month])
    totals_df = (
        lake.read()
        .groupBy(*FILE_MONTH)
        .agg(
            count("*").alias("row_count"), exact_sum("fare_amount").alias("total_fare")
        )
    )
    return totals_df.withColumn("replaced", in_months([month]))


def build_partition_inventory(
    lake: TripLake, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report each month partition's file count, size, readable row count and whether it needs compaction.

    Readers skip partitions with a `problem`: 'misnamed' for an invalid folder name such as month=3, or 'not_loaded'
    when a run was interrupted, a download is corrupt, or files were added manually.
    """
    pattern = rf"^({FEED}/year=([^/]*)/month=([^/]*))/"
    folder, year, month = (
        regexp_extract("object_key", pattern, group) for group in (1, 2, 3)
    )
    partitions_df = (
        list_objects(lake.spark, lake.root, bucket_name=lake.root)
        .filter(col("object_key").rlike(pattern))
        .groupBy(
            folder.alias("folder"),
            year.try_cast("int").alias("year"),
            month.try_cast("int").alias("month"),
        )
        .agg(
            count("*").alias("file_count"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    expected_path = format_string(f"{FEED}/year=%d/month=%02d", *FILE_MONTH)
    counts_df = (
        lake.read()
        .groupBy(*FILE_MONTH)
        .count()
        .select(expected_path.alias("folder"), col("count").alias("row_count"))
    )
    has_valid_name = (col("folder") == expected_path) & col("month").between(1, 12)
    is_loaded = col("folder").isin(
        [loaded_month.folder for loaded_month in lake.months()]
    )
    status_columns = {
        "needs_compaction": is_loaded
        & (col("file_count") > 2 * ceil(col("size_bytes") / target_bytes)),
        "problem": when(is_loaded, None)
        .when(has_valid_name, "not_loaded")
        .otherwise("misnamed"),
    }
    return (
        partitions_df.join(counts_df, "folder", "left")
        .fillna({"row_count": 0})
        .withColumns(status_columns)
    )


def compact(
    lake: TripLake,
    target_bytes: int = TARGET_FILE_BYTES,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Rewrite month partitions into files of about `target_bytes`, sorted by zone and pickup time for data skipping.

    Returns summary statistics per month and zone after compaction.
    """
    lake.recover()
    months = [month for month in lake.months() if months is None or month in months]
    num_files = sum(math.ceil(lake.size(month) / target_bytes) for month in months)
    lake.write(lake.read(months), months, order_by=LAKE_SORT_COLUMNS, files=num_files)
    return (
        lake.read(months)
        .groupBy(*FILE_MONTH, "pulocationid")
        .agg(
            count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            exact_sum("fare_amount").alias("total_fare"),
        )
    )


def unify_schemas(source_dir: str, bronze_table: SnapshotTable) -> DataFrame:
    """Load month folders with any historical schema into one bronze table with the current schema.

    Returns monthly totals of the columns affected by schema changes, so that a dropped column can be detected.
    """
    return (
        bronze_table.replace(read_month_folders(bronze_table.spark, source_dir))
        .groupBy(*FILE_MONTH)
        .agg(
            count("*").alias("row_count"),
            F.sum("passenger_count").alias("passengers"),
            exact_sum("airport_fee").alias("airport_fees"),
            exact_sum("cbd_congestion_fee").alias("cbd_fees"),
            count("cbd_congestion_fee").alias("cbd_fee_rows"),
        )
    )


def _with_pickup_partitions(trips_df: DataFrame) -> DataFrame:
    renamed_df = trips_df.withColumnsRenamed(
        {"year": "file_year", "month": "file_month"}
    )
    return renamed_df.withColumns({"year": F.year(PICKUP), "month": F.month(PICKUP)})


def repartition_by_pickup_month(
    trips_df: DataFrame, lake_root: str, quarantine_table: SnapshotTable
) -> DataFrame:
    """Write a lake partitioned by pickup month, preserving each row's `file_year` and `file_month`.

    Trips whose pickup is not in any published month are treated as invalid and written to `quarantine_table`.
    Returns row counts for both outputs by file month and pickup month.
    """
    published_months = list(rows_per_month(trips_df))
    pickup_month = month_number_of(PICKUP)
    months_late = file_month_number() - pickup_month
    has_valid_month = coalesce(
        pickup_month.isin([month.number for month in published_months]), lit(False)
    )

    # Shuffle only the few rows that change partition. Without the shuffle, they would produce many small files.
    mismatched_df = store(trips_df.filter(~months_late.eqNullSafe(0))).rows
    moved_df = _with_pickup_partitions(mismatched_df.filter(has_valid_month)).hint(
        "rebalance", *FILE_MONTH
    )
    lake = TripLake(trips_df.sparkSession, lake_root, REPARTITIONED_DDL)
    lake.write(
        _with_pickup_partitions(trips_df.filter(months_late == 0)).union(moved_df),
        published_months,
    )
    quarantined_df = quarantine_table.replace(mismatched_df.filter(~has_valid_month))

    lake_df = lake.read(published_months).select(
        col("file_year").alias("year"), col("file_month").alias("month"), PICKUP
    )
    status_df = lake_df.withColumn(
        "status", when(months_late == 0, "on_time").otherwise("moved")
    ).unionByName(
        quarantined_df.select(*FILE_MONTH, PICKUP, lit("set_aside").alias("status"))
    )
    return status_df.groupBy(
        *FILE_MONTH,
        F.year(PICKUP).alias("pickup_year"),
        F.month(PICKUP).alias("pickup_month"),
        "status",
        months_late.alias("months_late"),
    ).agg(count("*").alias("row_count"))
