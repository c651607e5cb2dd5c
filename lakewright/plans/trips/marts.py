"""Incremental data marts that merge new trips into stored aggregates instead of running a full refresh."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, count, lit, window

from lakewright.operators.keyed import sum_per_key
from lakewright.plans.trips.layers import (
    FILE_MONTH,
    GOLD_KEYS,
    PICKUP,
    finalize_aggregates,
    partial_aggregates,
    silver_trips,
)
from lakewright.plans.trips.months import Month, in_months
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.merged_table import MergedTable, MergeSpec, partition_by_month
from lakewright.streaming.merge import merge_stream
from lakewright.streaming.runner import RunPolicy, run_stream
from lakewright.workspace import store

DAILY_KEYS = ("trip_date", "pulocationid")
MONTHLY_KEYS = (*FILE_MONTH, *GOLD_KEYS)
WINDOW_KEYS = ("pulocationid", "window_start", "window_end")


def _gold_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    partition_expr: str,
    *extra_cols: str,
) -> MergedTable:
    """Return a gold table that exposes average distance and stores the underlying sum for later merges."""

    def finalize(totals: DataFrame) -> DataFrame:
        return finalize_aggregates(totals, keys, *extra_cols, "total_distance")

    return MergedTable(
        spark,
        path,
        MergeSpec(
            partial(sum_per_key, keys=keys),
            partition_expr,
            finalize,
            ["total_distance"],
        ),
    )


class DailyMart:
    """Trip aggregates by pickup date and zone, regardless of which monthly file each trip came from."""

    def __init__(self, spark: SparkSession, path: str):
        self.totals = _gold_table(
            spark, path, DAILY_KEYS, partition_by_month("trip_date"), "source_months"
        )

    def loaded_months(self) -> set[Month]:
        """Return the file months already loaded into the mart."""
        return {
            Month.parse(month) for month in self.totals.stored.notes().get("months", [])
        }

    def load(self, trips: DataFrame, months: Iterable[Month]) -> None:
        """Merge the file `months` that are not yet loaded, recording them in the same commit as their data.

        A month with no valid trips is not marked as loaded, so a later load can pick it up once its file arrives.
        """
        loaded_months = self.loaded_months()
        new_months = set(months) - loaded_months
        if not new_months and self.totals.stored.exists():
            return
        totals = partial_aggregates(
            silver_trips(trips.filter(in_months(new_months))),
            [*DAILY_KEYS, *FILE_MONTH],
        )
        file_totals = store(totals, months=collect_set(concat_ws("-", *FILE_MONTH)))
        updates = sum_per_key(
            file_totals.rows.drop(*FILE_MONTH).withColumn("source_months", lit(1)),
            DAILY_KEYS,
        )
        observed_months = set(map(Month.parse, file_totals.measures["months"]))
        self.totals.merge(
            updates, months=sorted(map(str, loaded_months | observed_months))
        )

    def read(self) -> DataFrame:
        """Return one row per date and zone, with the number of file months that contributed to it."""
        return self.totals.read()


class StreamingLayers:
    """Silver and monthly gold tables under `root`, populated from a stream of trip files."""

    def __init__(self, spark: SparkSession, root: str):
        self.silver = AppendTable(spark, f"{root}/silver_trips")
        self.totals = _gold_table(
            spark, f"{root}/gold_trips", MONTHLY_KEYS, "coalesce(year * 100 + month, 0)"
        )
        self.checkpoint = f"{root}/_checkpoint"

    def follow(self, trips: DataFrame, policy: RunPolicy = RunPolicy()) -> None:
        """Append each micro-batch to silver, then merge the stored rows into gold to keep the two consistent."""

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            self.silver.append(batch_df, load_id)
            self.totals.merge_batch(
                partial_aggregates(self.silver.read(load_id), MONTHLY_KEYS), load_id
            )

        stream = silver_trips(trips)
        self.totals.create(partial_aggregates(stream, MONTHLY_KEYS))
        run_stream(stream, write_batch, self.checkpoint, policy)

    def gold(self) -> DataFrame:
        """Return one row per file month, vendor, pickup zone and payment type."""
        return self.totals.read()


def zone_windows(
    trips: DataFrame, length: str = "1 hour", step: str = "30 minutes"
) -> DataFrame:
    """Aggregate silver trip counts and fares per pickup zone over sliding windows of pickup time."""
    return (
        silver_trips(trips)
        .filter(col("pulocationid").isNotNull())
        .groupBy("pulocationid", window(PICKUP, length, step))
        .agg(count("*").alias("trip_count"), F.sum("fare_amount").alias("total_fare"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*WINDOW_KEYS, "trip_count", "total_fare")
    )


def stream_zone_windows(
    trips: DataFrame, path: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Incrementally merge a trip stream's `zone_windows` aggregates into the table at `path` and return the table."""
    merge_spec = MergeSpec(
        partial(sum_per_key, keys=WINDOW_KEYS), partition_by_month("window_start")
    )
    return merge_stream(
        trips, MergedTable(trips.sparkSession, path, merge_spec), zone_windows, policy
    )
