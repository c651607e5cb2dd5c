"""Import published inflation data and build the staging and warehouse layers from it.

All tables are stored under the `warehouse` directory. `source` is a Parquet table that overrides the imported one.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakewright.locations import read_table
from lakewright.operators.layout import union_all
from lakewright.plans.inflation import releases
from lakewright.plans.inflation.series import yearly_rates
from lakewright.plans.inflation.warehouse import (
    COUNTRY_INFLATION,
    LAYERS,
    Warehouse,
    staging_entries,
    warehouse_views,
)
from lakewright.sinks.catalog import Catalog
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.csv_files import read_lines
from lakewright.sources.tables import require_path


def _source_path(warehouse: str, source: str | None) -> str:
    return source or f"{warehouse}/{COUNTRY_INFLATION.name}"


def _read_source(spark: SparkSession, warehouse: str, source: str | None) -> DataFrame:
    return read_table(spark, _source_path(warehouse, source), COUNTRY_INFLATION)


def import_csv(spark: SparkSession, inbox: str, warehouse: str) -> DataFrame:
    """Overwrite the warehouse's source table with the CSV files in the inbox. Invalid lines go to rejected_lines."""
    table = SnapshotTable(spark, f"{warehouse}/{COUNTRY_INFLATION.name}")
    return releases.import_release(
        read_lines(spark, inbox),
        table,
        SnapshotTable(spark, f"{warehouse}/rejected_lines"),
    )


def build(
    spark: SparkSession,
    warehouse: str,
    source: str | None = None,
    layers: Sequence[str] = tuple(LAYERS),
    load_time: datetime | None = None,
) -> DataFrame:
    """Build and validate the selected layers in order, and return each data quality check's failure count.

    The models are published in the warehouse's catalog: stg_countries and stg_inflation as views, dwh_countries and
    dwh_inflation as tables.
    """
    dwh = Warehouse(_read_source(spark, warehouse, source), warehouse)
    reports = dwh.run(layers, load_time)
    Catalog(spark, warehouse).publish(
        staging_entries(_source_path(warehouse, source)) | dwh.catalog_entries()
    )
    return union_all(reports.values())


def publish_views(
    spark: SparkSession,
    warehouse: str,
    source: str | None = None,
    load_time: datetime | None = None,
) -> None:
    """Publish both layers as non-materialized views over the source table, with a fixed load time (default: now)."""
    staging = staging_entries(
        require_path(spark, _source_path(warehouse, source), "table")
    )
    Catalog(spark, warehouse).publish(
        staging | warehouse_views(load_time or datetime.now(UTC))
    )


def check(
    spark: SparkSession,
    warehouse: str,
    source: str | None = None,
    layers: Sequence[str] = tuple(LAYERS),
) -> DataFrame:
    """Run data quality checks on the selected layers without rebuilding them."""
    return union_all(
        Warehouse(_read_source(spark, warehouse, source), warehouse)
        .run(layers, build=False)
        .values()
    )


def failing_rows(
    spark: SparkSession,
    warehouse: str,
    model: str,
    check_name: str,
    source: str | None = None,
) -> DataFrame:
    """Show the rows that fail a given check on a model, or the duplicate keys for a uniqueness check."""
    return Warehouse(_read_source(spark, warehouse, source), warehouse).failing_rows(
        model, check_name
    )


def merge_release(
    spark: SparkSession, inbox: str, warehouse: str, source: str | None = None
) -> DataFrame:
    """Upsert the release in the inbox into the series table, initializing it from the source table if needed."""
    series_table = SnapshotTable(spark, f"{warehouse}/inflation_series")
    if not series_table.exists():
        series_table.replace(yearly_rates(_read_source(spark, warehouse, source)))
    return releases.merge_release(read_lines(spark, inbox), series_table)
