"""Streaming jobs that produce to and consume from the created-users topic. Each resumes from its checkpoint."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from lakewright.functions.json_text import encode_object
from lakewright.functions.times import (
    MICROS_PER_MINUTE,
    to_epoch_micros,
    floor_div,
    truncate_to_hour,
    micros_between,
)
from lakewright.operators.keyed import first_per_key, sum_per_key
from lakewright.operators.prefilter import bloom_prefilter
from lakewright.operators.quarantine import filter_accepted, parsed_once
from lakewright.plans.users.messages import (
    READER_FIELDS,
    extract_user_messages,
    decode,
    split_messages,
    with_document,
)
from lakewright.plans.users.responses import (
    extract_first_users,
    flat_fields,
    get_rejected_responses,
    user_id,
)
from lakewright.sinks import Sink
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.merged_table import (
    MergedTable,
    MergeSpec,
    partition_by_hash,
    partition_by_month,
)
from lakewright.streaming.merge import merge_stream
from lakewright.streaming.runner import RunPolicy, run_stream
from lakewright.workspace import store

PUBLISH_POLICY = RunPolicy(time_limit_seconds=360)
FIRST_MESSAGE_FIELDS = ("first_name", "last_name", "email")
SESSION_GAP_MICROS = 5 * MICROS_PER_MINUTE


def topic_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a file-based table that emulates the topic, creating it if needed."""
    return AppendTable(spark, path).create(
        StructType.fromDDL("response_id bigint, msg_value binary")
    )


def publish_users(
    responses: DataFrame,
    topic: Sink,
    rejected_table: AppendTable,
    checkpoint: str,
    policy: RunPolicy = PUBLISH_POLICY,
) -> None:
    """Publish the first user of each streamed response as a keyless JSON message, and record rejected responses.

    `response_id` is sent with each message, as a column for file sinks or a header for Kafka. Rejected responses
    are written last, so that write also serves as the batch's commit marker, which a broker cannot provide.
    """

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        if rejected_table.holds(load_id):
            return
        with parsed_once(
            extract_first_users(batch_df, need_birth_date=False), "body"
        ) as validated_df:
            users_df = filter_accepted(validated_df).withColumn("id", user_id())
            topic.append(
                users_df.select(
                    "response_id",
                    encode_object("id", *flat_fields()).alias("msg_value"),
                ),
                load_id,
            )
            rejected_table.append(get_rejected_responses(validated_df), load_id)

    run_stream(responses, publish_batch, checkpoint, policy)


def created_users_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the file-based created_users table, sorted by first and last name, creating it if needed."""
    schema = StructType([StructField(name, StringType()) for name in READER_FIELDS])
    return AppendTable(spark, path, order_by=("first_name", "last_name")).create(schema)


def ingest_users(
    messages: DataFrame,
    users_sink: Sink,
    invalid_sink: Sink,
    checkpoint: str,
    policy: RunPolicy = RunPolicy(),
) -> None:
    """Append each valid message in the stream to `users_sink` (a file-based or database table) exactly once."""
    run_stream(
        messages,
        lambda batch_df, load_id: split_messages(
            batch_df, users_sink, invalid_sink, load_id
        ),
        checkpoint,
        policy,
    )


def deliver_messages(
    messages: DataFrame, sink: Sink, checkpoint: str, policy: RunPolicy = RunPolicy()
) -> int:
    """Write each user message's topic position, ID and email to `sink` exactly once. Return the number of attempts."""
    return run_stream(
        extract_user_messages(messages, ["email"]), sink.append, checkpoint, policy
    )


def _deduplicate_users(rows: DataFrame) -> DataFrame:
    order_by = ["first_seen", "msg_partition", "msg_offset"]
    return first_per_key(
        rows,
        ["id"],
        order_by,
        last_seen=F.max("last_seen"),
        message_count=F.sum("message_count"),
    )


def first_messages(messages: DataFrame) -> DataFrame:
    """Return each user's first message, with their total message count and last-seen timestamp."""
    initial_stats = {
        "first_seen": col("msg_ts"),
        "last_seen": col("msg_ts"),
        "message_count": lit(1),
    }
    return _deduplicate_users(
        extract_user_messages(messages, FIRST_MESSAGE_FIELDS)
        .withColumns(initial_stats)
        .drop("msg_ts")
    )


def track_first_messages(
    messages: DataFrame, path: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Maintain and return a table at `path` with each user's earliest message, even if it arrives out of order."""
    spark = messages.sparkSession
    merge_spec = MergeSpec(
        _deduplicate_users,
        partition_by_hash(spark, "id"),
        hidden=["msg_partition", "msg_offset"],
    )
    return merge_stream(
        messages, MergedTable(spark, path, merge_spec), first_messages, policy
    )


def _aggregate_spans(spans: DataFrame, group_col: str) -> DataFrame:
    aggregated_df = spans.groupBy("msg_partition", group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("message_count").alias("message_count"),
        F.sum("unreadable").alias("unreadable"),
    )
    return aggregated_df.drop(group_col)


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge intervals in the same topic partition that overlap or are within the session gap of each other."""
    window = Window.partitionBy("msg_partition").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "after_gap",
        micros_between(previous_max_end, col("session_start")) > SESSION_GAP_MICROS,
    )
    return _aggregate_spans(
        flagged_df.withColumn("session_no", count_if("after_gap").over(window)),
        "session_no",
    )


def sessions(messages: DataFrame) -> DataFrame:
    """Sessionize messages per topic partition, ending a session after more than five minutes of inactivity.

    Messages in the same five-minute bucket always share a session, so they are pre-aggregated. This limits the
    window's input to 288 rows per partition per day, regardless of message volume.
    """
    spans = with_document(messages, []).select(
        "msg_partition",
        floor_div(to_epoch_micros(col("msg_ts")), SESSION_GAP_MICROS).alias("cell"),
        col("msg_ts").alias("session_start"),
        col("msg_ts").alias("session_end"),
        lit(1).alias("message_count"),
        col("document").isNull().cast("int").alias("unreadable"),
    )
    return _merge_sessions(_aggregate_spans(spans, "cell"))


def track_sessions(
    messages: DataFrame, path: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Maintain and return a table of the stream's `sessions` at `path`. A late message can merge two stored sessions."""
    table = MergedTable(
        messages.sparkSession,
        path,
        MergeSpec(_merge_sessions, "coalesce(msg_partition, -1)"),
    )
    return merge_stream(messages, table, sessions, policy)


def hourly_known_counts(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Count messages per hour by whether their user ID is known (present in `users`), new or unusable.

    Messages are pre-aggregated by hour and ID, so a hot key contributes only one row per hour to the join. A Bloom
    filter drops most unmatched rows of `users` during the scan.
    """
    count = col("count")
    counts_by_id = store(
        decode(messages)
        .groupBy(truncate_to_hour(col("msg_ts")).alias("hour_start"), "id")
        .count()
    )
    category = (
        when(col("id").isNull(), "unusable")
        .when(col("is_known"), "known")
        .otherwise("new")
    )
    category_counts = [
        F.sum(when(category == name, count).otherwise(0)).alias(f"{name}_count")
        for name in ("known", "new", "unusable")
    ]
    known_ids_df = bloom_prefilter(users.select("id"), counts_by_id, ["id"]).withColumn(
        "is_known", lit(True)
    )
    joined_df = counts_by_id.rows.join(known_ids_df, "id", "left")
    return joined_df.groupBy("hour_start").agg(
        F.sum(count).alias("message_count"), *category_counts
    )


def track_known_counts(
    messages: DataFrame, users: DataFrame, path: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Maintain and return a table of the stream's `hourly_known_counts` at `path`."""
    merge_spec = MergeSpec(
        partial(sum_per_key, keys=["hour_start"]), partition_by_month("hour_start")
    )
    table = MergedTable(messages.sparkSession, path, merge_spec)
    return merge_stream(
        messages, table, partial(hourly_known_counts, users=users), policy
    )
