"""Publish fetched users to a topic, stream the topic into tables, and maintain the keyed users table.

A `source` or `target` is kafka://HOST:PORT/TOPIC or a folder; a target may also be jdbc:...#TABLE. The `state` folder
holds a job's checkpoint and quarantined rows. `load` identifies a batch, for example by its date: rerunning a job
with the same load id is idempotent.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakewright.locations import open_sink, open_stream, read_table
from lakewright.plans.users import erasure, keyed_table, landed_files, streams
from lakewright.plans.users.keyed_table import STORED_USERS
from lakewright.plans.users.messages import USER_MESSAGES
from lakewright.plans.users.responses import USER_RESPONSES
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.tables import create_local_df
from lakewright.streaming.runner import RunPolicy


def _users_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path).create(STORED_USERS.schema)


def load_json(
    spark: SparkSession, inbox: str, responses: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Load each new .json file in the inbox as one row of the responses table read by `publish` and `save`."""
    return landed_files.get_response_statuses(
        landed_files.load_response_files(spark, inbox, responses, policy)
    ).drop("body")


def publish(
    spark: SparkSession,
    responses: str,
    target: str,
    state: str,
    policy: RunPolicy = streams.PUBLISH_POLICY,
) -> None:
    """Publish the user in each newly landed response as a flat JSON message, skipping invalid responses."""
    topic = open_sink(spark, target, streams.topic_table)
    skipped_table = AppendTable(spark, f"{state}/skipped_responses")
    streams.publish_users(
        open_stream(spark, responses, USER_RESPONSES),
        topic,
        skipped_table,
        f"{state}/_publish",
        policy,
    )


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    state: str,
    policy: RunPolicy = RunPolicy(),
) -> None:
    """Append each valid message from the topic to the created_users table exactly once."""
    users_sink = open_sink(spark, target, streams.created_users_table)
    invalid_table = AppendTable(spark, f"{state}/invalid_messages")
    streams.ingest_users(
        open_stream(spark, source, USER_MESSAGES),
        users_sink,
        invalid_table,
        f"{state}/_ingest",
        policy,
    )


def deliver(
    spark: SparkSession,
    source: str,
    target: str,
    state: str,
    policy: RunPolicy = RunPolicy(),
) -> None:
    """Write each user message's topic position, id and email address to the target."""
    messages_df = open_stream(spark, source, USER_MESSAGES)
    streams.deliver_messages(
        messages_df, open_sink(spark, target), f"{state}/_deliver", policy
    )


def first_messages(
    spark: SparkSession, source: str, table: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Deduplicate the topic into a table with one row per user."""
    return streams.track_first_messages(
        open_stream(spark, source, USER_MESSAGES), table, policy
    )


def sessions(
    spark: SparkSession, source: str, table: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Maintain a table of producer activity sessions per topic partition."""
    return streams.track_sessions(
        open_stream(spark, source, USER_MESSAGES), table, policy
    )


def known_counts(
    spark: SparkSession,
    source: str,
    users: str,
    table: str,
    policy: RunPolicy = RunPolicy(),
) -> DataFrame:
    """Maintain a table of hourly counts of known (already in the users table), new and invalid sign-ups."""
    messages_df = open_stream(spark, source, USER_MESSAGES)
    return streams.track_known_counts(
        messages_df, read_table(spark, users, STORED_USERS), table, policy
    )


def save(
    spark: SparkSession,
    responses: str,
    users: str,
    state: str,
    load: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert the user in each landed response into the users table, with their age as of `run_time` (default: now)."""
    responses_df = read_table(spark, responses, USER_RESPONSES)
    rejected_table = AppendTable(spark, f"{state}/rejected_responses")
    return keyed_table.save_fetched_users(
        responses_df, _users_table(spark, users), rejected_table, load, run_time
    )


def insert(
    spark: SparkSession,
    messages: str,
    users: str,
    state: str,
    load: str,
    run_time: datetime | None = None,
    fail_on_duplicate: bool = False,
) -> DataFrame:
    """Insert users from a folder of messages into the users table, rejecting existing and repeated ids."""
    messages_df = read_table(spark, messages, USER_MESSAGES)
    users_table = _users_table(spark, users)
    duplicates_table = AppendTable(spark, f"{state}/refused_users")
    invalid_table = AppendTable(spark, f"{state}/unusable_messages")
    return keyed_table.insert_users(
        messages_df,
        users_table,
        duplicates_table,
        invalid_table,
        load,
        run_time,
        fail_on_duplicate,
    )


def upsert(
    spark: SparkSession, messages: str, users: str, run_time: datetime | None = None
) -> DataFrame:
    """Upsert each user's latest message from a folder of messages into the users table."""
    return keyed_table.upsert_users(
        read_table(spark, messages, USER_MESSAGES), _users_table(spark, users), run_time
    )


def refresh_ages(
    spark: SparkSession, users: str, at: datetime | None = None, calendar: bool = False
) -> DataFrame:
    """Recompute stored ages as of `at` (default: now) and return the changes. `calendar` counts birthdays, not days."""
    return keyed_table.refresh_ages(
        SnapshotTable(spark, users), at or datetime.now(UTC), calendar
    )


def erase(
    spark: SparkSession, tables: Sequence[str], state: str, emails: Sequence[str]
) -> DataFrame:
    """Erase all accounts matching the email addresses from the given tables, such as users and created_users.

    Returns the folders of old table versions that still contain erased rows. Erasure is complete only once those
    are removed; until then the job fails under --strict.
    """
    target_tables = [SnapshotTable(spark, path) for path in tables]
    erased_ids_table = SnapshotTable(spark, f"{state}/erased_ids")
    erasure.erase_accounts(
        create_local_df(spark, [(email,) for email in emails], "email string"),
        target_tables,
        erased_ids_table,
    )
    return erasure.find_unpurged_folders(target_tables, erased_ids_table).selectExpr(
        "*", "false AS passed"
    )
