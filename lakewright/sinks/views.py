"""Temporary and catalog views that expose models to SQL queries."""

from pyspark.sql import DataFrame

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem, escape_glob
from lakewright.functions.names import quoted
from lakewright.sinks.snapshot_table import SnapshotTable


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view, recomputed on every read, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_in_catalog(table: SnapshotTable, name: str) -> DataFrame:
    """Register the table's current snapshot as a persistent view in Spark's catalog for other sessions and SQL tools.

    The view is pinned to that snapshot until it is registered again, so new data can be validated before publishing.
    """
    spark, folders = table.spark, table.folders()
    if not folders:
        raise MissingInputError(f"no rows were ever written to {table.path}")
    path_glob = f"{escape_glob(HadoopFileSystem(spark).qualified(table.path))}/data/{{{','.join(folders)}}}"
    columns = ", ".join(map(quoted, table.schema().names))
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.{quoted(path_glob)}"
    )
    return spark.table(name)
