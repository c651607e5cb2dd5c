"""A table with one row per key, updated incrementally by merging in aggregates of new rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from lakewright.sinks.snapshot_table import SnapshotTable, Transform
from lakewright.workspace import store


def partition_by_month(date_column: str) -> str:
    """Return a SQL expression that partitions a date or timestamp column by month, with nulls in partition 0."""
    return f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a SQL expression that hashes `key` into `spark.lakewright.buckets` partitions (default: one per core)."""
    num_buckets = (
        spark.conf.get("spark.lakewright.buckets", None)
        or spark.sparkContext.defaultParallelism
    )
    return f"pmod(xxhash64({key}), {int(num_buckets)})"


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for merging updates into a table.

    `combine` reduces any mix of existing rows and updates to one row per key. `partition` is an integer SQL
    expression that must be equal for all rows that can be combined. `finish` adds derived columns that `combine`
    cannot merge, such as a mean, and `hidden` lists the internal columns that only `combine` needs.
    """

    combine: Transform
    partition: str
    finish: Transform = lambda df: df
    hidden: Sequence[str] = ()


class MergedTable:
    """An upsert table that rewrites only the affected partitions on merge. Readers always see one row per key."""

    def __init__(self, spark: SparkSession, path: str, merge_spec: MergeSpec):
        self.stored = SnapshotTable(spark, path)
        self.merging = merge_spec

    def read(self) -> DataFrame:
        """Return the current merged result, with one row per key."""
        return self.stored.read()

    def create(self, updates: DataFrame) -> None:
        """Create an empty table if none exists, deriving its schema from `updates`, which may be a stream."""
        self.stored.create(
            self.merging.finish(updates).drop(*self.merging.hidden).schema
        )

    def merge(self, updates: DataFrame, **notes: Any) -> None:
        """Merge `updates`, which must have one row per key, and save the `notes` metadata in the same commit."""
        # Reuse the table's original partition expression so partitioning does not change with cluster size.
        partition_expr = self.stored.notes().get("partition", self.merging.partition)
        if self.stored.folders():
            batch = store(updates, touched=collect_set(expr(partition_expr)))
            existing_df = self.stored.read_partitions(
                set(batch.measures["touched"]), updates.schema
            )
            updates = self.merging.combine(batch.rows.unionByName(existing_df)).select(
                updates.columns
            )
        result_df = self.merging.finish(updates)
        self.stored.replace_partitions(
            result_df,
            expr(partition_expr),
            self.merging.hidden,
            **notes,
            partition=partition_expr,
        )

    def merge_batch(self, updates: DataFrame, load: str) -> None:
        """Merge a micro-batch idempotently. Only the last load is checked, as a stream never replays earlier ones."""
        if self.stored.notes().get("last_load") != load:
            self.merge(updates, last_load=load)
