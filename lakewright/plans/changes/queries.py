"""Change data capture (CDC) jobs. Each reads a directory of source tables and writes any output to a new scratch path.

A change is keyed by student id and log sequence number (`lsn`), which also defines the authoritative order.
Redelivered changes are deduplicated, keeping the first delivery.
"""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.changes import feed, history, state
from lakewright.plans.changes.change_log import (
    deduplicate_changes,
    read_envelopes,
    invalid_messages,
    write_change_log,
)
from lakewright.plans.changes.feed import CDC_MESSAGES, STUDENT_TABLE, STUDENT_TOPIC
from lakewright.plans.changes.state import STUDENT_BASE
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.workspace import new_scratch_path

AS_OF_TIMESTAMPS = (datetime(2025, 6, 8), datetime(2025, 6, 15), datetime(2025, 6, 29))


def _read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CDC_MESSAGES.read(spark, tables_dir, spread_by="msg_offset")


def _load_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(_read_messages(spark, tables_dir))


def _read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_changes(_load_envelopes(spark, tables_dir))


def student_cdc_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the student topic into a new raw table.

    Every message value is written once, verbatim, even if malformed. Only tombstones (null values) are skipped.
    """
    root = new_scratch_path(spark, "landing")
    raw_table = feed.raw_table(spark, f"{root}/raw_cdc_student")
    feed.land_raw(
        CDC_MESSAGES.stream(spark, tables_dir),
        STUDENT_TOPIC,
        raw_table,
        f"{root}/_checkpoint",
    )
    return raw_table.read()


def student_raw_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the student topic, then rebuild the current student state from the raw table alone.

    `landed_events` counts each student's events in that table, including redeliveries.
    """
    return state.replay_raw(student_cdc_landing(spark, tables_dir))


def cdc_table_allowlist(
    spark: SparkSession, tables_dir: str, allowed: Sequence[str] = (STUDENT_TABLE,)
) -> DataFrame:
    """Route each allowlisted table's events to its own directory, and reconcile received and forwarded counts.

    Returns one row per table and operation. The allowlist requires an exact match on `schema.table`.
    """
    root = new_scratch_path(spark, "forwarded")
    load_id = CDC_MESSAGES.name
    destinations = {
        name: AppendTable(spark, f"{root}/{quote(name, safe='')}") for name in allowed
    }
    counts = feed.forward_tables(
        _read_messages(spark, tables_dir), destinations, load_id
    )
    return feed.reconcile_forwarded(counts, destinations, load_id)


def cdc_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the lag between a change's commit and its arrival in the topic.

    Returns the exact maximum lag in milliseconds and the approximate median, 95th and 99th percentiles per topic
    and arrival date.
    """
    return feed.lag_quantiles(_read_messages(spark, tables_dir))


def student_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed, deduplicated change log.

    Each row has the operation, the old and new name, the commit time and the delivery count.
    """
    root = new_scratch_path(spark, "change_log")
    change_log = SnapshotTable(spark, f"{root}/student_changes")
    quarantine = SnapshotTable(spark, f"{root}/unusable")
    return write_change_log(_load_envelopes(spark, tables_dir), change_log, quarantine)


def student_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine and return the student topic's invalid messages.

    The reason is the first match of 'malformed', 'unknown_op', 'no_lsn' or 'no_id'. Each row may be a lost change.
    """
    quarantine = SnapshotTable(spark, new_scratch_path(spark, "unusable_changes"))
    return quarantine.replace(
        invalid_messages(_load_envelopes(spark, tables_dir))
    ).drop("topic", "msg_key")


def student_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current student state, derived from the change log alone.

    Returns each id's latest change and total change count, excluding ids whose latest change is a delete.
    """
    return SnapshotTable(spark, new_scratch_path(spark, "students")).replace(
        state.current_state(_read_changes(spark, tables_dir))
    )


def student_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change log into a copy of the base table.

    Returns the table without deleted ids, with each row marked 'untouched', 'inserted', 'updated' or 'unchanged'.
    """
    students = SnapshotTable(spark, new_scratch_path(spark, "students")).start_as(
        STUDENT_BASE.read(spark, tables_dir)
    )
    return state.merge_changes(_load_envelopes(spark, tables_dir), students)


def student_state_as_of(
    spark: SparkSession, tables_dir: str, moments: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Return point-in-time snapshots of the student table.

    For each timestamp in `moments`, changes committed by then are applied to the base table, regardless of arrival time.
    """
    return state.states_as_of(
        STUDENT_BASE.read(spark, tables_dir), _read_changes(spark, tables_dir), moments
    )


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of every student.

    A version is valid from the change that set its name until the next rename or delete; `is_current` marks open ones.
    """
    versions = history.version_history(_read_changes(spark, tables_dir))
    return SnapshotTable(spark, new_scratch_path(spark, "student_history")).replace(
        versions
    )


def student_image_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find changes whose before-image indicates a missed change.

    Each is compared with the previous change or base row; `problem` is 'already_present', 'not_present' or 'name_mismatch'.
    """
    return history.audit_before_images(
        STUDENT_BASE.read(spark, tables_dir), _read_changes(spark, tables_dir)
    )


def student_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count joiners, leavers and total students per day.

    The headcount starts from the base table. Days without commits are included; changes with no commit time are ignored.
    """
    return history.daily_headcount(
        STUDENT_BASE.read(spark, tables_dir), _read_changes(spark, tables_dir)
    )


def student_id_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each student id change to the student's final id.

    `move_count` is the number of id changes from this one to the final id, inclusive.
    """
    return history.id_lineage(_read_changes(spark, tables_dir))
