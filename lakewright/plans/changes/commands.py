"""Ingest a database's CDC feed, and derive current state and history from it.

A `source` is kafka://HOST:PORT/TOPIC or a landing directory; `messages` is a landing directory read as one batch.
A `target` is a directory or jdbc:...#TABLE. The `state` directory holds a stream's checkpoint and quarantined messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakewright.locations import open_sink, open_stream, read_table
from lakewright.plans.changes import feed
from lakewright.plans.changes.change_log import read_envelopes, write_change_log
from lakewright.plans.changes.feed import CDC_MESSAGES, STUDENT_TABLE, STUDENT_TOPIC
from lakewright.plans.changes.history import version_history
from lakewright.plans.changes.replication import replicate_feed
from lakewright.plans.changes.state import (
    STUDENT_BASE,
    current_state,
    stream_to_replica,
    merge_changes,
    replay_raw,
)
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.tables import create_local_df
from lakewright.streaming.runner import RunPolicy


def _read_base_snapshot(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        read_table(spark, path, STUDENT_BASE)
        if path
        else create_local_df(spark, [], STUDENT_BASE.schema)
    )


def land(
    spark: SparkSession,
    source: str,
    target: str,
    state: str,
    topic: str = STUDENT_TOPIC,
    policy: RunPolicy = RunPolicy(),
) -> None:
    """Append every change event of the topic to a single-column raw table exactly once, without parsing it."""
    raw_sink = open_sink(spark, target, feed.raw_table)
    feed.land_raw(
        open_stream(spark, source, CDC_MESSAGES),
        topic,
        raw_sink,
        f"{state}/_land",
        policy,
    )


def forward(
    spark: SparkSession,
    messages: str,
    destination: str,
    load: str,
    tables: Sequence[str] = (STUDENT_TABLE,),
) -> DataFrame:
    """Forward the events of the listed tables and count the events that are filtered out.

    Each table is written to DESTINATION/schema.table, where the destination is a directory or kafka://HOST:PORT.
    """
    sinks = {name: open_sink(spark, f"{destination}/{name}") for name in tables}
    return feed.forward_tables(read_table(spark, messages, CDC_MESSAGES), sinks, load)


def follow(
    spark: SparkSession,
    source: str,
    destination: str,
    replicas: str,
    tables: Sequence[str] = (STUDENT_TABLE,),
    policy: RunPolicy = RunPolicy(),
) -> DataFrame:
    """Stream the whole feed, forward the events of the listed tables, and maintain a replica of each.

    A Kafka source may list several comma-separated topics. Each table's events are written to
    DESTINATION/schema.table, and its replica to REPLICAS/schema.table.
    """
    sinks = {name: open_sink(spark, f"{destination}/{name}") for name in tables}
    return replicate_feed(
        open_stream(spark, source, CDC_MESSAGES), sinks, replicas, policy
    )


def rebuild(
    spark: SparkSession, messages: str, warehouse: str, topic: str = STUDENT_TOPIC
) -> DataFrame:
    """Rebuild the student_changes, student_history and students tables from the full feed, and return students."""

    def open_table(name: str) -> SnapshotTable:
        return SnapshotTable(spark, f"{warehouse}/{name}")

    envelopes = read_envelopes(read_table(spark, messages, CDC_MESSAGES), topic)
    changes = write_change_log(
        envelopes, open_table("student_changes"), open_table("unusable_changes")
    )
    open_table("student_history").replace(version_history(changes))
    return open_table("students").replace(current_state(changes))


def replay(spark: SparkSession, raw: str, students: str) -> DataFrame:
    """Rebuild the current students table using only the raw landing table."""
    return SnapshotTable(spark, students).replace(replay_raw(read_table(spark, raw)))


def merge(
    spark: SparkSession,
    messages: str,
    students: str,
    base: str | None = None,
    topic: str = STUDENT_TOPIC,
) -> DataFrame:
    """Merge a batch of changes into a copy of the student table, which starts from the base snapshot or empty."""
    envelopes = read_envelopes(read_table(spark, messages, CDC_MESSAGES), topic)
    return merge_changes(
        envelopes,
        SnapshotTable(spark, students).start_as(_read_base_snapshot(spark, base)),
    )


def replicate(
    spark: SparkSession,
    source: str,
    replica: str,
    state: str,
    base: str | None = None,
    topic: str = STUDENT_TOPIC,
    policy: RunPolicy = RunPolicy(),
) -> DataFrame:
    """Maintain a replica of the student table from the CDC stream, handling late and duplicate events."""
    messages = open_stream(spark, source, CDC_MESSAGES)
    quarantine_table = AppendTable(spark, f"{state}/unusable_messages")
    return stream_to_replica(
        messages,
        _read_base_snapshot(spark, base),
        replica,
        quarantine_table,
        topic,
        policy,
    )
