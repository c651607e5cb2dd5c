"""Medallion tables for a single month, and the scheduled refresh that updates them to the latest month."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from lakewright.operators.checks import check_report, log_report, write_with_checks
from lakewright.plans.trips.lake import TripLake
from lakewright.plans.trips.layers import (
    FILE_MONTH,
    GOLD_KEYS,
    gold_trips,
    silver_trips,
)
from lakewright.plans.trips.loading import ingest_month
from lakewright.plans.trips.months import Month
from lakewright.plans.trips.quality import TRIP_CHECKS
from lakewright.sinks.catalog import TABLE, VIEW, Entry
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sinks.views import publish_view

STAGES = ("bronze", "silver", "gold", "checks")

# The month to build when none is specified.
DEFAULT_YEAR = "2025"
DEFAULT_MONTH = "04"

GOLD_VIEW = """
    SELECT year, month, vendorid, pulocationid, payment_type, count(*) AS trip_count,
           avg(trip_distance) AS avg_trip_distance, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
    FROM silver_trips GROUP BY ALL ORDER BY total_fare DESC
"""


class Lakehouse:
    """Bronze and silver tables under `root` and a gold view, published as `bronze_trips`, `silver_trips`, `gold_trips`.

    Each table records its source load ID in its metadata, so later runs can detect stale stages.
    """

    def __init__(self, lake: TripLake, root: str):
        self.lake = lake
        self.bronze = SnapshotTable(lake.spark, f"{root}/bronze_trips")
        self.silver = SnapshotTable(lake.spark, f"{root}/silver_trips")
        self.check_results = SnapshotTable(lake.spark, f"{root}/trip_checks")
        self._unstored_report: DataFrame | None = None

    def build_bronze(
        self, year: int | str = DEFAULT_YEAR, month: int | str = DEFAULT_MONTH
    ) -> DataFrame:
        """Overwrite bronze with one month of data from the lake."""
        target_month = Month.of(year, month)
        snapshot = self.bronze.replace(
            self.lake.read([target_month]), built_from=self.lake.load_id(target_month)
        )
        return publish_view(snapshot, "bronze_trips")

    def build_silver(self) -> DataFrame:
        """Overwrite silver with valid bronze trips, collecting check metrics for `run_checks` during the write."""
        write = partial(self.silver.replace, **self.bronze.notes())
        self._unstored_report = write_with_checks(
            silver_trips(self.bronze.read()), TRIP_CHECKS, write
        )
        return publish_view(self.silver.read(), "silver_trips")

    def publish_gold(self) -> DataFrame:
        """Publish gold as a view on silver, sorted by fare revenue in descending order."""
        gold = gold_trips(self.silver.read(), [*FILE_MONTH, *GOLD_KEYS])
        return publish_view(gold.orderBy(desc("total_fare")), "gold_trips")

    def catalog_entries(self) -> dict[str, Entry]:
        """Return warehouse catalog entries for the layers that have been built."""
        entries = (
            {"bronze_trips": Entry(TABLE, self.bronze.path)}
            if self.bronze.exists()
            else {}
        )
        if self.silver.exists():
            entries |= {
                "silver_trips": Entry(TABLE, self.silver.path),
                "gold_trips": Entry(VIEW, GOLD_VIEW),
            }
        return entries

    def run_checks(self) -> DataFrame:
        """Run data quality checks on silver, then store and log each check's failure count."""
        pending_report, self._unstored_report = self._unstored_report, None
        report = (
            check_report(self.silver.read(), TRIP_CHECKS)
            if pending_report is None
            else pending_report
        )
        model_report = report.select(lit("silver_trips").alias("model"), "*")
        snapshot = self.check_results.replace(model_report, **self.silver.notes())
        log_report(snapshot)
        return snapshot

    def run(
        self,
        year: int | str = DEFAULT_YEAR,
        month: int | str = DEFAULT_MONTH,
        stages: Sequence[str] = STAGES,
    ) -> dict[str, DataFrame]:
        """Run the selected stages for one month in pipeline order and return the results by stage."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        stage_runners = {
            "bronze": lambda: self.build_bronze(year, month),
            "silver": self.build_silver,
            "gold": self.publish_gold,
            "checks": self.run_checks,
        }
        return {
            stage: run_stage()
            for stage, run_stage in stage_runners.items()
            if stage in stages
        }

    def refresh(self, run_date: date, source_df: DataFrame) -> DataFrame:
        """Ingest the expected month, update every stage to the lake's latest month, and return gold.

        Up-to-date stages are skipped, so an interrupted run resumes with the remaining stages and nothing is
        written if everything is current.
        """
        ingest_month(run_date, source_df, self.lake)
        months = self.lake.months()
        if not months:
            return gold_trips(silver_trips(self.lake.read()), [*FILE_MONTH, *GOLD_KEYS])
        latest_load_id = self.lake.load_id(months[-1])
        tables = {
            "bronze": self.bronze,
            "silver": self.silver,
            "checks": self.check_results,
        }
        stale_stages = [
            stage
            for stage, table in tables.items()
            if table.notes().get("built_from") != latest_load_id
        ]
        return self.run(*months[-1], stages=[*stale_stages, "gold"])["gold"]
