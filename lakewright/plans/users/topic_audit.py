"""Audit the user topic for missing and late messages, schema drift and distinct email counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    row_number,
    sha2,
    unhex,
    unix_date,
)

from lakewright.functions.json_text import field_types, normalize_object_values
from lakewright.functions.text import normalize_text
from lakewright.functions.times import MICROS_PER_MINUTE, micros_between
from lakewright.operators.ordered import (
    preceding_max,
    with_window_measures,
    assign_slices,
)
from lakewright.plans.users.messages import READER_FIELDS, MESSAGE_ORDER, with_document

LATENESS_THRESHOLD_MICROS = 10 * MICROS_PER_MINUTE
# 2**14 registers: 16 KB per daily sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _count_resent_messages(messages: DataFrame) -> DataFrame:
    """Count messages with a previously sent payload, per partition. Uses SHA-256 digests to avoid shuffling payloads.

    Duplicates are pre-aggregated, so the window processes one row per partition however often a payload repeats.
    """
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    payload_counts_df = (
        messages.filter("msg_value IS NOT NULL")
        .groupBy(digest, "msg_partition")
        .agg(count("*").alias("copies"), F.min("msg_ts").alias("first_sent"))
    )
    has_original = (
        row_number().over(
            Window.partitionBy("digest").orderBy("first_sent", "msg_partition")
        )
        == 1
    )
    resent_df = payload_counts_df.withColumn(
        "resent", col("copies") - has_original.cast("int")
    )
    return resent_df.groupBy("msg_partition").agg(
        F.sum("resent").alias("resent_messages")
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, late messages and resent messages for each topic partition.

    A skewed partition may hold most of the topic, so each partition is processed in offset slices.
    """
    offset = col("msg_offset")
    timestamp = col("msg_ts")
    sliced_df = assign_slices(
        messages.select(*MESSAGE_ORDER), ["msg_partition"], offset, stored=True
    )
    windowed_df = with_window_measures(
        sliced_df,
        ["msg_partition"],
        offset_before=preceding_max(offset),
        latest_before=preceding_max(timestamp),
    )
    partition_stats_df = windowed_df.groupBy("msg_partition").agg(
        count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - count("*") + 1).alias("missing_offsets"),
        count_if(offset - col("offset_before") > 1).alias("gap_count"),
        count_if(
            micros_between(timestamp, col("latest_before")) > LATENESS_THRESHOLD_MICROS
        ).alias("late_messages"),
    )
    return partition_stats_df.join(
        _count_resent_messages(messages), "msg_partition", "left"
    ).fillna({"resent_messages": 0})


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level field and JSON type sent by producers, and whether the field is in the reader schema."""
    shape_stats_df = (
        with_document(messages, [])
        .filter("document IS NOT NULL")
        .groupBy(
            normalize_object_values(col("msg_value").cast("string")).alias("shape")
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_ts").alias("first"),
            F.max("msg_ts").alias("last"),
        )
    )
    return (
        shape_stats_df.select("*", inline(field_types(col("shape"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_reader_schema", col("field_name").isin(*READER_FIELDS))
    )


def build_daily_email_sketches(messages: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of email addresses per day. Sketches can be merged across any set of days."""
    email = normalize_text(col("document.email"))
    return (
        with_document(messages, ["email"])
        .filter(email != "")
        .groupBy(col("msg_ts").cast("date").alias("msg_date"))
        .agg(
            count("*").alias("message_count"),
            hll_sketch_agg(email, HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_emails(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct emails. The windows process only one small row per day."""
    date_window = Window.orderBy(unix_date("msg_date"))
    merged_sketch = hll_union_agg("sketch")
    return sketches.select(
        "msg_date",
        "message_count",
        hll_sketch_estimate("sketch").alias("emails_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "emails_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("emails_to_date"),
    )


def estimate_distinct_emails_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct emails in an inclusive date range using only the daily sketches."""
    in_range_df = sketches.filter(col("msg_date").between(start_date, end_date))
    return in_range_df.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("emails"))
