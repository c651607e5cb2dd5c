"""Parse CDC envelopes into a typed log of student changes. The log sequence number `lsn` defines their order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from lakewright.functions.times import from_epoch_millis
from lakewright.operators.keyed import first_per_key
from lakewright.operators.quarantine import (
    filter_accepted,
    parsed_once,
    filter_rejected,
)
from lakewright.plans.changes.feed import (
    CDC_MESSAGES,
    OPERATIONS,
    STUDENT_TOPIC,
    filter_topic,
    with_envelope,
)
from lakewright.sinks.snapshot_table import SnapshotTable

ENVELOPE_DDL = """
    before struct<id: bigint, name: string>, after struct<id: bigint, name: string>,
    op string, source struct<lsn: bigint, ts_ms: bigint>
"""
CHANGE_COLUMNS = ("id", "lsn", "op", "old_name", "new_name", "committed_at")
DELIVERY_ORDER = ("msg_partition", "msg_offset")


def parse_change(messages: DataFrame) -> DataFrame:
    """Parse `msg_value` into typed change columns, adding a rejection `reason` for invalid messages."""
    op = col("envelope.op")
    change_cols = {
        "id": when(op == "d", col("envelope.before.id")).otherwise(
            col("envelope.after.id")
        ),
        "lsn": col("envelope.source.lsn"),
        "op": op,
        "old_name": col("envelope.before.name"),
        "new_name": col("envelope.after.name"),
        "committed_at": from_epoch_millis(col("envelope.source.ts_ms")),
    }
    reason = (
        when(col("envelope").isNull(), "malformed")
        .when(op.isNull() | ~op.isin(*OPERATIONS), "unknown_op")
        .when(change_cols["lsn"].isNull(), "no_lsn")
        .when(change_cols["id"].isNull(), "no_id")
    )
    return (
        with_envelope(messages, ENVELOPE_DDL)
        .withColumns({**change_cols, "reason": reason})
        .drop("envelope")
    )


def read_envelopes(messages: DataFrame, topic: str = STUDENT_TOPIC) -> DataFrame:
    """Return the topic's messages, parsed with `parse_change`."""
    return parse_change(filter_topic(messages, topic))


def invalid_messages(envelopes: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and rejection reason."""
    return filter_rejected(envelopes).select(*CDC_MESSAGES.schema.names, "reason")


def change_deliveries(envelopes: DataFrame) -> DataFrame:
    """Return one row per delivery of a valid change, including duplicates."""
    return filter_accepted(envelopes).select(*CHANGE_COLUMNS, *DELIVERY_ORDER)


def deduplicate_changes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate changes on `id` and `lsn`, keeping the first delivery and adding a `deliveries` count."""
    changes = first_per_key(
        change_deliveries(envelopes),
        ["id", "lsn"],
        DELIVERY_ORDER,
        deliveries=count("*"),
    )
    return changes.drop(*DELIVERY_ORDER)


def write_change_log(
    envelopes: DataFrame, log_table: SnapshotTable, quarantine_table: SnapshotTable
) -> DataFrame:
    """Quarantine invalid messages, then write and return the deduplicated changes."""
    with parsed_once(envelopes, "msg_value") as parsed_df:
        quarantine_table.replace(invalid_messages(parsed_df))
        return log_table.replace(deduplicate_changes(parsed_df))
