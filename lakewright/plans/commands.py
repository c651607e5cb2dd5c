"""Commands to initialize a job's table from existing data, and to publish, query and maintain job output tables."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.locations import read_table
from lakewright.sinks.catalog import TABLE, VIEW, Catalog, Entry
from lakewright.sinks.snapshot_table import TARGET_FILE_BYTES, SnapshotTable
from lakewright.sinks.views import register_in_catalog
from lakewright.sources.tables import require_path, create_local_df


def adopt(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Initialize a table, such as users or sales, by copying existing Parquet data, unless the table already exists."""
    return SnapshotTable(spark, path).start_as(read_table(spark, source)).read()


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's committed rows to display, query with --sql, or export as plain Parquet with --output."""
    return read_table(spark, path)


def publish(spark: SparkSession, warehouse: str, name: str, path: str) -> None:
    """Publish a table, such as a streaming sink, under a persistent name in a warehouse's catalog."""
    Catalog(spark, warehouse).publish(
        {name: Entry(TABLE, require_path(spark, path, "table"))}
    )


def publish_view(
    spark: SparkSession, warehouse: str, name: str, select: str
) -> DataFrame:
    """Add a view over published tables and views to a warehouse's catalog."""
    catalog = Catalog(spark, warehouse)
    catalog.attach()
    view_df = spark.sql(select)
    catalog.publish({name: Entry(VIEW, select)})
    return view_df


def query(spark: SparkSession, warehouse: str) -> DataFrame:
    """List a warehouse's published tables and views. Use --sql to query them by name."""
    catalog = Catalog(spark, warehouse)
    catalog.attach()
    entries = [
        (name, kind, " ".join(definition.split()))
        for name, (kind, definition) in catalog.entries().items()
    ]
    return create_local_df(
        spark, entries, "name string, kind string, definition string"
    )


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table's small files into larger ones, preserving its sort order if it has one.

    A stream writing to the table resumes where it left off, and batch replays remain idempotent.
    """
    return SnapshotTable(spark, path).compact(target_bytes)


def register(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register a table's current version in the Spark catalog under a name such as analytics.silver_trips."""
    return register_in_catalog(SnapshotTable(spark, path), name)


def unused_folders(spark: SparkSession, path: str) -> DataFrame:
    """List the directories left by a table's old versions and aborted writes.

    Nothing is deleted. A retention job may remove them when no job is writing the table or reading an old version.
    """
    return create_local_df(
        spark,
        [(folder,) for folder in SnapshotTable(spark, path).unused_folders()],
        "folder string",
    )
