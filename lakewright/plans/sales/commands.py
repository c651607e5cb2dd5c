"""Load CSV sales exports into the sales table, validate the table and export it.

`inbox` is a directory of CSV files, each with its own header; it is never modified. `target` is a directory or
jdbc:...#TABLE. The `state` directory holds rejected lines, copies with renamed headers, the ingestion ledger and the
streaming checkpoint. `load` is a load ID, such as the delivery date: rerunning a job with the same ID is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewright.locations import open_sink, read_table
from lakewright.plans.sales import loading, reports
from lakewright.plans.sales.csv_format import SALES_ORDERS, header_audit
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.csv_files import read_lines
from lakewright.streaming.runner import RunPolicy


def _sales_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path).create(SALES_ORDERS.schema)


def audit_headers(spark: SparkSession, inbox: str) -> DataFrame:
    """Show how each file's headers would be renamed, and which columns are unknown or missing."""
    return header_audit(read_lines(spark, inbox))


def append(spark: SparkSession, inbox: str, target: str, state: str, load: str) -> None:
    """Rename the files' headers and append their orders to the sales table, matching columns by name."""
    lines = read_lines(spark, inbox)
    rejected_table = AppendTable(spark, f"{state}/rejected_lines")
    loading.load_exports(
        lines,
        open_sink(spark, target, _sales_table),
        rejected_table,
        f"{state}/renamed",
        load,
    )


def upsert(
    spark: SparkSession, inbox: str, table: str, state: str, load: str
) -> DataFrame:
    """Upsert the files' orders by order ID, so that resent and corrected orders replace their existing rows."""
    lines = read_lines(spark, inbox)
    rejected_table = AppendTable(spark, f"{state}/rejected_lines")
    return loading.upsert_orders(
        lines, _sales_table(spark, table), rejected_table, load
    )


def watch(
    spark: SparkSession,
    inbox: str,
    target: str,
    state: str,
    files_per_batch: int | None = None,
    policy: RunPolicy = RunPolicy(),
) -> DataFrame:
    """Load each new file in the inbox exactly once and return the per-file ingestion ledger."""
    return loading.watch_exports(
        spark,
        inbox,
        open_sink(spark, target, _sales_table),
        state,
        files_per_batch,
        policy,
    )


def check(spark: SparkSession, table: str) -> DataFrame:
    """Check the sales table for null and duplicate IDs, invalid dates and inconsistent totals."""
    return reports.check_sales(read_table(spark, table, SALES_ORDERS))


def export(spark: SparkSession, table: str, folder: str) -> None:
    """Write the sales table to a new directory as CSV files, partitioned by order year."""
    loading.export_orders(read_table(spark, table, SALES_ORDERS), folder)
