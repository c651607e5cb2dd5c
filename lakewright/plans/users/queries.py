"""User jobs that run on a folder of source tables. Each job writes any output to a new folder in the workspace.

A user message is a UTF-8 JSON object whose id is a UUID; ids are compared in lowercase. Messages are ordered by
timestamp, then partition, then offset.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from lakewright.operators.layout import union_all
from lakewright.plans import RUN_TIME
from lakewright.plans.users import (
    erasure,
    identity,
    keyed_table,
    responses,
    streams,
    topic_audit,
)
from lakewright.plans.users.keyed_table import STORED_USERS
from lakewright.plans.users.messages import (
    USER_MESSAGES,
    USER_TOPIC,
    decode,
    split_messages,
)
from lakewright.plans.users.responses import USER_RESPONSES
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.tables import create_local_df
from lakewright.streaming.runner import RunPolicy
from lakewright.workspace import new_scratch_path


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return USER_RESPONSES.read(spark, tables_dir, spread_by="response_id")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return USER_MESSAGES.read(spark, tables_dir, spread_by="msg_offset")


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return USER_MESSAGES.stream(spark, tables_dir, spread_by="msg_offset")


def _users_table(spark: SparkSession, tables_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, new_scratch_path(spark, "users")).start_as(
        STORED_USERS.read(spark, tables_dir)
    )


def _publish_user_topic(spark: SparkSession, tables_dir: str) -> AppendTable:
    root = new_scratch_path(spark, "publish")
    topic = streams.topic_table(spark, f"{root}/{USER_TOPIC}")
    skipped_table = AppendTable(spark, f"{root}/skipped_responses")
    responses_df = USER_RESPONSES.stream(spark, tables_dir, spread_by="response_id")
    streams.publish_users(
        responses_df, topic, skipped_table, f"{root}/_checkpoint", RunPolicy()
    )
    return topic


def _ingest_created_users(messages_df: DataFrame) -> AppendTable:
    spark = messages_df.sparkSession
    root = new_scratch_path(spark, "ingest")
    created_users_table = streams.created_users_table(spark, f"{root}/created_users")
    streams.ingest_users(
        messages_df,
        created_users_table,
        AppendTable(spark, f"{root}/invalid"),
        f"{root}/_checkpoint",
    )
    return created_users_table


def user_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all responses to a file-backed topic, with no time limit, and return the decoded messages.

    Returns one row per response whose first user is complete. Ids derive from the response and are stable on retry.
    """
    fields = list(responses.flat_fields())
    return decode(_publish_user_topic(spark, tables_dir).read(), fields).select(
        "response_id", "id", *fields
    )


def user_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a new created_users table.

    Returns one row per valid message, without deduplication. Invalid messages are quarantined and fields outside
    the table schema are dropped.
    """
    return _ingest_created_users(_message_stream(spark, tables_dir)).read()


def user_fetch_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pipeline end to end, from landed responses through the topic into the created_users table.

    Shows that producer and consumer agree on the message format: every published user arrives, minus the birth date.
    """
    return _ingest_created_users(_publish_user_topic(spark, tables_dir).stream()).read()


def user_enrich_and_save(
    spark: SparkSession, tables_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Enrich the fetched users with their age and save them to a new users table.

    Returns one saved row per response whose first user is complete and has a parseable birth date.
    """
    root = new_scratch_path(spark, "enrich")
    users_table = SnapshotTable(spark, f"{root}/users")
    rejected_table = AppendTable(spark, f"{root}/rejected_responses")
    responses_df = _responses(spark, tables_dir)
    return keyed_table.save_fetched_users(
        responses_df, users_table, rejected_table, run_time.isoformat(), run_time
    )


def user_documents_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every response into one row per user.

    Values are kept as raw strings. Missing fields are null, as is an address with any missing component.
    """
    return responses.flatten_users(_responses(spark, tables_dir))


def user_signup_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate fetched users by country, registration year and gender.

    Includes only users with parseable birth and registration dates. Email addresses are compared case-insensitively.
    """
    return responses.build_signup_cohorts(_responses(spark, tables_dir))


def user_response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine responses that cannot be saved as a user, and return the rejection reasons.

    Reports the first matching reason, with a `detail`: 'malformed', 'no_results', 'missing_field' or 'bad_dob'.
    """
    validated_df = responses.extract_first_users(
        _responses(spark, tables_dir), need_birth_date=True
    )
    quarantine_table = SnapshotTable(
        spark, new_scratch_path(spark, "rejected_responses")
    )
    return quarantine_table.replace(
        responses.get_rejected_responses(validated_df)
    ).drop("body")


def user_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the topic into valid and invalid message tables, and return the rejection reasons.

    Reports the first matching reason: 'no_value', 'malformed', 'missing_field' or 'bad_id'.
    """
    root = new_scratch_path(spark, "messages")
    valid_table = AppendTable(spark, f"{root}/valid")
    invalid_table = AppendTable(spark, f"{root}/invalid")
    split_messages(_messages(spark, tables_dir), valid_table, invalid_table, USER_TOPIC)
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return invalid_table.read().select(
        "msg_partition", "msg_offset", "reason", "missing_fields", value_bytes
    )


def user_keyed_insert(
    spark: SparkSession, tables_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert the topic's users into a copy of the users table, rejecting existing and repeated ids.

    Returns one row per user message with a parseable birth date; `outcome` is 'inserted', 'exists' or 'repeated'.
    """
    root = new_scratch_path(spark, "insert")
    duplicates_table = AppendTable(spark, f"{root}/refused")
    invalid_table = AppendTable(spark, f"{root}/unusable")
    messages_df = _messages(spark, tables_dir)
    users_table = _users_table(spark, tables_dir)
    return keyed_table.insert_users(
        messages_df,
        users_table,
        duplicates_table,
        invalid_table,
        run_time.isoformat(),
        run_time,
    )


def user_upsert(
    spark: SparkSession, tables_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert each user's latest message into a copy of the users table.

    Returns the table with each row marked 'inserted', 'updated' or 'unchanged'. Fields missing from a message keep
    their stored values.
    """
    messages_df = _messages(spark, tables_dir)
    return keyed_table.upsert_users(
        messages_df, _users_table(spark, tables_dir), run_time
    ).drop("age")


def user_age_refresh(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Refresh stale ages in a copy of the users table, and return the changes.

    Age is whole days since birth divided by 365.25, truncated toward zero, or null if the birth date cannot be parsed.
    """
    return keyed_table.refresh_ages(_users_table(spark, tables_dir), at)


def user_erasure(
    spark: SparkSession,
    tables_dir: str,
    emails: Sequence[str] = ("noreply@example.com",),
) -> DataFrame:
    """Erase the accounts matching `emails` from copies of the users and created_users tables.

    Returns the remaining rows. All of an account's rows are deleted from both tables, even those with another email.
    """
    created_users_table = _ingest_created_users(_message_stream(spark, tables_dir))
    tables = {
        "users": _users_table(spark, tables_dir),
        "created_users": created_users_table,
    }
    requests_df = create_local_df(spark, [(email,) for email in emails], "email string")
    erasure.erase_accounts(
        requests_df,
        list(tables.values()),
        SnapshotTable(spark, new_scratch_path(spark, "erased_ids")),
    )
    columns = ("id", "first_name", "last_name", "email")
    return union_all(
        table.read().select(lit(name).alias("table_name"), *columns)
        for name, table in tables.items()
    )


def user_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the message stream into one row per user.

    Names and address come from the user's first message; later messages only update the count and `last_seen`.
    """
    return streams.track_first_messages(
        _message_stream(spark, tables_dir), new_scratch_path(spark, "first_messages")
    )


def user_stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize producer activity from the message stream.

    A session is a sequence of messages in one partition with no gap longer than five minutes.
    """
    return streams.track_sessions(
        _message_stream(spark, tables_dir), new_scratch_path(spark, "sessions")
    )


def user_stream_known_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain hourly counts of known, new and invalid sign-ups from the message stream.

    A sign-up is known if its id is in the users table, which the stream doesn't modify.
    """
    messages_df = _message_stream(spark, tables_dir)
    users_df = STORED_USERS.read(spark, tables_dir)
    return streams.track_known_counts(
        messages_df, users_df, new_scratch_path(spark, "known_counts")
    )


def user_topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missing offsets, late messages and resends per partition.

    A message is late if a preceding message in its partition is more than ten minutes newer. It is a resend if its
    payload duplicates an earlier one.
    """
    return topic_audit.audit_offsets(USER_MESSAGES.read(spark, tables_dir))


def user_message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift by comparing the fields and types that producers send with the reader schema.

    Returns one row per top-level field and JSON type. Fields where `in_reader_schema` is false are dropped on read.
    """
    return topic_audit.detect_schema_drift(_messages(spark, tables_dir))


def user_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily email sketches and use them to estimate distinct emails per day, per week and overall.

    The estimates have a standard error of about 1%; the message count is exact.
    """
    sketches_df = topic_audit.build_daily_email_sketches(_messages(spark, tables_dir))
    return topic_audit.estimate_distinct_emails(
        SnapshotTable(spark, new_scratch_path(spark, "email_sketches")).replace(
            sketches_df
        )
    )


def user_fuzzy_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find account pairs with the same birth date and similar names.

    Uses each user's latest message. Finds every pair within an edit distance of two, however common the birth date.
    """
    return identity.find_fuzzy_matches(_messages(spark, tables_dir))


def user_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts by shared email addresses and phone numbers.

    Returns one row per id, with the smallest id and the size of its connected component.
    """
    return identity.build_identity_clusters(_messages(spark, tables_dir))
