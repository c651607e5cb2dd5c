"""Current state, point-in-time snapshots and a streaming replica of the student table. The highest lsn per id wins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from lakewright.functions.times import timestamp_ntz_literal
from lakewright.operators.keyed import last_per_key
from lakewright.operators.quarantine import filter_accepted, parsed_once
from lakewright.plans.changes.change_log import (
    DELIVERY_ORDER,
    change_deliveries,
    read_envelopes,
    invalid_messages,
    parse_change,
)
from lakewright.plans.changes.feed import STUDENT_TOPIC
from lakewright.sinks import Sink
from lakewright.sinks.merged_table import MergedTable, MergeSpec, partition_by_hash
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.tables import SourceTable
from lakewright.streaming.runner import RunPolicy, run_stream

STUDENT_BASE = SourceTable("student_base", "id bigint, name string")


def _as_states(envelopes: DataFrame) -> DataFrame:
    """Map each delivered change to the row state it would produce for its id."""
    is_deleted = col("op") == "d"
    return change_deliveries(envelopes).select(
        "id",
        when(~is_deleted, col("new_name")).alias("name"),
        is_deleted.alias("is_deleted"),
        col("lsn").alias("last_lsn"),
        *DELIVERY_ORDER,
    )


def _latest_per_id(states: DataFrame) -> DataFrame:
    """Return the first delivery of each id's highest lsn. A null lsn ranks below any change."""
    return last_per_key(
        states,
        ["id"],
        ["last_lsn", *[bitwise_not(col_name) for col_name in DELIVERY_ORDER]],
    )


def current_state(changes: DataFrame) -> DataFrame:
    """Return the current students, using only the output of `deduplicate_changes`."""
    latest = last_per_key(
        changes.select("id", "new_name", "op", "lsn"),
        ["id"],
        ["lsn"],
        change_count=count("*"),
    )
    return latest.filter("op <> 'd'").toDF(
        "id", "name", "last_op", "last_lsn", "change_count"
    )


def replay_raw(raw: DataFrame) -> DataFrame:
    """Rebuild the current students from the raw landing table, for use after old messages expire from the topic.

    The raw table has no offsets, so ties on id and lsn are broken by op and name instead.
    """
    events = filter_accepted(
        parse_change(raw.withColumnRenamed("raw", "msg_value"))
    ).select("id", "new_name", "op", "lsn")
    latest = last_per_key(
        events, ["id"], ["lsn", "op", "new_name"], landed_events=count("*")
    )
    return latest.filter("op <> 'd'").toDF(
        "id", "name", "last_op", "last_lsn", "landed_events"
    )


def merge_changes(envelopes: DataFrame, students: SnapshotTable) -> DataFrame:
    """Merge a batch of changes into the student snapshot and return it, with each row's merge outcome in `action`.

    Assumes the batch is newer than the snapshot. For out-of-order changes, see `stream_to_replica`.
    """
    existing = students.read().select("id", struct("name").alias("old"))
    is_untouched = col("last_lsn").isNull()
    action = (
        when(is_untouched, "untouched")
        .when(col("old").isNull(), "inserted")
        .when(col("name").eqNullSafe(col("old.name")), "unchanged")
        .otherwise("updated")
    )
    name = when(is_untouched, col("old.name")).otherwise(col("name"))
    merged = existing.join(_latest_per_id(_as_states(envelopes)), "id", "full").filter(
        is_untouched | ~col("is_deleted")
    )
    return students.replace(
        merged.select("id", name.alias("name"), action.alias("action"), "last_lsn"),
        ["action"],
    )


def states_as_of(
    base: DataFrame, changes: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the table as of each timestamp, using a single aggregation over the output of `deduplicate_changes`."""
    base_changes = base.select(
        "id", lit("r").alias("op"), col("name").alias("new_name")
    )

    def latest_change_as_of(timestamp: datetime) -> Column:
        is_visible = col("lsn").isNull() | (
            col("committed_at") <= timestamp_ntz_literal(timestamp)
        )
        latest_change = F.max(when(is_visible, struct("lsn", "op", "new_name")))
        return struct(
            timestamp_ntz_literal(timestamp).alias("as_of"),
            latest_change.alias("change"),
        )

    return (
        changes.unionByName(base_changes, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            array(*map(latest_change_as_of, dict.fromkeys(timestamps))).alias("states")
        )
        .select("id", inline("states"))
        .filter("change.op <> 'd'")
        .selectExpr("as_of", "id", "change.new_name AS name", "change.lsn AS last_lsn")
    )


def stream_to_replica(
    messages: DataFrame,
    base: DataFrame,
    path: str,
    quarantine: Sink,
    topic: str = STUDENT_TOPIC,
    policy: RunPolicy = RunPolicy(),
) -> DataFrame:
    """Merge a stream of changes into the replica at `path`, initialized from `base`, and return the replica.

    Deleted ids are soft-deleted and keep their lsn, so a late-arriving older change cannot restore them.
    """
    null_ordering_cols = {
        name: lit(None).cast("bigint") for name in ("last_lsn", *DELIVERY_ORDER)
    }
    spark = messages.sparkSession
    replica = MergedTable(
        spark,
        path,
        MergeSpec(
            _latest_per_id, partition_by_hash(spark, "id"), hidden=DELIVERY_ORDER
        ),
    )
    if not replica.stored.exists():
        replica.merge(
            base.withColumns({"is_deleted": lit(False), **null_ordering_cols})
        )

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        with parsed_once(read_envelopes(batch, topic), "msg_value") as envelopes:
            quarantine.append(invalid_messages(envelopes), load_id)
            replica.merge_batch(_latest_per_id(_as_states(envelopes)), load_id)

    run_stream(messages, merge_batch, f"{path}/_checkpoint", policy)
    return replica.read()
