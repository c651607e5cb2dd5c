"""Replicate a database-wide CDC feed: forward the allowlisted tables' events and maintain a replica of each table."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, collect_set, lit

from lakewright.operators.keyed import first_per_key
from lakewright.operators.layout import union_all
from lakewright.operators.quarantine import filter_accepted
from lakewright.plans.changes.change_log import parse_change
from lakewright.plans.changes.feed import table_events
from lakewright.sinks import Sink
from lakewright.sinks.merged_table import MergedTable, MergeSpec, partition_by_hash
from lakewright.streaming.runner import RunPolicy, run_stream
from lakewright.workspace import store

ARRIVAL_ORDER = ("topic", "msg_partition", "msg_offset")


def _latest_per_id(states: DataFrame) -> DataFrame:
    """Return the first delivery of each id's highest lsn, with the id's total delivery count."""
    return first_per_key(
        states,
        ["id"],
        [bitwise_not("last_lsn"), *ARRIVAL_ORDER],
        deliveries=F.sum("deliveries"),
    )


def _latest_states(events: DataFrame) -> DataFrame:
    states = filter_accepted(parse_change(events)).selectExpr(
        "id",
        "if(op = 'd', NULL, new_name) AS name",
        "op = 'd' AS is_deleted",
        "lsn AS last_lsn",
        *ARRIVAL_ORDER,
        "1L AS deliveries",
    )
    return _latest_per_id(states)


def replica_table(spark: SparkSession, root: str, source_table: str) -> MergedTable:
    """Return a source table's replica. It uses soft deletes, so a late-arriving older change cannot restore an id."""
    merge_spec = MergeSpec(
        _latest_per_id, partition_by_hash(spark, "id"), hidden=ARRIVAL_ORDER
    )
    return MergedTable(spark, f"{root}/{quote(source_table, safe='')}", merge_spec)


def replicate_feed(
    messages: DataFrame,
    destinations: Mapping[str, Sink],
    root: str,
    policy: RunPolicy = RunPolicy(),
) -> DataFrame:
    """Stream each `schema.table`'s events unchanged to its sink, and merge them into its replica under `root`.

    Tables not in `destinations` are skipped. Returns the union of all replicas with a `source_table` column.
    """
    if not destinations:
        raise ValueError("list at least one table to replicate")
    events = table_events(messages).filter(col("source_table").isin(list(destinations)))
    replicas = {
        name: replica_table(messages.sparkSession, root, name) for name in destinations
    }
    for replica in replicas.values():
        replica.create(_latest_states(events))

    def process_batch(batch: DataFrame, load_id: str) -> None:
        materialized = store(batch, tables=collect_set("source_table"))
        for name in materialized.measures["tables"]:
            table_messages = materialized.rows.filter(
                col("source_table") == name
            ).select(messages.columns)
            destinations[name].append(table_messages, load_id)
            replicas[name].merge_batch(_latest_states(table_messages), load_id)

    run_stream(events, process_batch, f"{root}/_checkpoint", policy)
    return union_all(
        table.read().select(lit(name).alias("source_table"), "*")
        for name, table in replicas.items()
    )
