"""Decode and validate messages from the users_created topic. Each message is a flat JSON object."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from lakewright.functions.json_text import parse_object, decode_utf8
from lakewright.functions.text import canonical_uuid
from lakewright.operators.layout import with_column_evaluated_once
from lakewright.operators.quarantine import (
    filter_accepted,
    parsed_once,
    filter_rejected,
)
from lakewright.sinks import Sink
from lakewright.sources.tables import SourceTable

USER_MESSAGES = SourceTable(
    "user_messages",
    "msg_partition bigint, msg_offset bigint, msg_ts timestamp_ntz, msg_value binary",
)
USER_TOPIC = "users_created"

# Sort key for ordering messages across partitions.
MESSAGE_ORDER = ("msg_ts", "msg_partition", "msg_offset")

# Columns of the created_users table. Producers also send dob, which the table doesn't store.
READER_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "registered_date",
    "phone",
    "picture",
)


def with_document(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `document` struct with `fields` parsed as strings, or null if the value is not a UTF-8 JSON object."""
    ddl = ", ".join(f"{name} string" for name in fields)
    return with_column_evaluated_once(
        messages_df, "document", parse_object(decode_utf8(col("msg_value")), ddl)
    )


def decode(messages_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add the lowercase `id` (null unless the message has a valid UUID) and the raw values of `fields`."""
    field_columns = {name: col("document")[name] for name in fields}
    parsed_df = with_document(messages_df, ["id", *fields])
    return with_column_evaluated_once(
        parsed_df, "id", canonical_uuid(col("document.id"))
    ).withColumns(field_columns)


def extract_user_messages(
    messages_df: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the partition, offset, timestamp, id and `fields` of each message with a valid id."""
    users_df = decode(messages_df, fields).filter("id IS NOT NULL")
    return users_df.select("msg_partition", "msg_offset", "msg_ts", "id", *fields)


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Decode `READER_FIELDS` from each message, adding a rejection `reason` and any `missing_fields` if invalid."""
    missing_fields = concat_ws(
        ",", *[when(col("document")[name].isNull(), name) for name in READER_FIELDS]
    )
    reason = (
        when(col("msg_value").isNull(), "no_value")
        .when(col("document").isNull(), "malformed")
        .when(col("absent") != "", "missing_field")
        .when(col("id").isNull(), "bad_id")
    )
    return (
        decode(messages_df, READER_FIELDS[1:])
        .withColumn("absent", missing_fields)
        .withColumns(
            {
                "reason": reason,
                "missing_fields": when(reason == "missing_field", col("absent")),
            }
        )
        .drop("document", "absent")
    )


def split_messages(
    messages_df: DataFrame, valid_sink: Sink, invalid_sink: Sink, load_id: str
) -> None:
    """Append decoded valid messages to `valid_sink`, and the rest to `invalid_sink` with their raw bytes and reason."""
    with parsed_once(validate_messages(messages_df), "msg_value") as validated_df:
        invalid_sink.append(filter_rejected(validated_df).drop(*READER_FIELDS), load_id)
        valid_sink.append(filter_accepted(validated_df).select(*READER_FIELDS), load_id)
