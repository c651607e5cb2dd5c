"""Ingest the raw CDC feed, route its events by table, and measure its lag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, try_subtract, when
from pyspark.sql.types import StructType

from lakewright.functions.json_text import parse_object
from lakewright.functions.times import to_epoch_micros, floor_div
from lakewright.operators.layout import with_column_evaluated_once, union_all
from lakewright.operators.quantiles import estimated_quantiles
from lakewright.sinks import Sink
from lakewright.sinks.append_table import AppendTable
from lakewright.sources.tables import SourceTable
from lakewright.streaming.runner import RunPolicy, run_stream
from lakewright.workspace import cached, store

CDC_MESSAGES = SourceTable(
    "cdc_messages",
    "topic string, msg_partition bigint, msg_offset bigint, msg_ts timestamp_ntz, msg_key string, msg_value string",
)

# The captured table, its topic, and the envelope's operation codes for insert, update, delete and snapshot read.
STUDENT_TABLE = "public.student"
STUDENT_TOPIC = "dbserver1.public.student"
OPERATIONS = ("c", "u", "d", "r")


def with_envelope(messages: DataFrame, schema_ddl: str) -> DataFrame:
    """Add `envelope`: the message value parsed with `schema_ddl`, or null if the value is not a JSON object."""
    return with_column_evaluated_once(
        messages, "envelope", parse_object(col("msg_value"), schema_ddl)
    )


def filter_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Return the topic's messages, excluding tombstones, which only mark a key for removal by log compaction."""
    return messages.filter((col("topic") == topic) & col("msg_value").isNotNull())


def raw_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the single-column landing table at `path`, creating it if it does not exist."""
    return AppendTable(spark, path).create(StructType.fromDDL("raw string"))


def land_raw(
    messages: DataFrame,
    topic: str,
    target: Sink,
    checkpoint: str,
    policy: RunPolicy = RunPolicy(),
) -> None:
    """Append each of the topic's streamed messages to `target` exactly once, as unparsed text."""
    run_stream(
        filter_topic(messages, topic).select(col("msg_value").alias("raw")),
        target.append,
        checkpoint,
        policy,
    )


def table_events(messages: DataFrame) -> DataFrame:
    """Return the change events from all topics, adding `source_table` (as schema.table) and `op`."""
    source_table = concat(
        "envelope.source.schema", lit("."), "envelope.source.table"
    ).alias("source_table")
    return (
        with_envelope(
            messages, "op string, source struct<schema: string, table: string>"
        )
        .select(*messages.columns, source_table, "envelope.op")
        .filter(col("op").isin(*OPERATIONS) & col("source_table").isNotNull())
    )


def forward_tables(
    messages: DataFrame, destinations: Mapping[str, Sink], load_id: str
) -> DataFrame:
    """Forward the events of each listed `schema.table`, unchanged, to its destination, and filter out all others.

    Returns event counts per table and operation, with an `allowed` flag for the listed tables.
    """
    source_table = col("source_table")
    events = table_events(messages)
    is_allowed = source_table.isin(list(destinations))
    with cached(
        events.withColumn("msg_value", when(is_allowed, col("msg_value")))
    ) as cached_df:
        for name, destination in destinations.items():
            destination.append(cached_df.filter(source_table == name), load_id)
        counts = store(
            cached_df.groupBy(source_table, "op").agg(count("*").alias("event_count"))
        ).rows
    return counts.withColumn("allowed", is_allowed)


def reconcile_forwarded(
    counts: DataFrame, destinations: Mapping[str, AppendTable], load_id: str
) -> DataFrame:
    """Add `forwarded`, the number of events found in the destinations, to the result of `forward_tables`."""
    if not destinations:
        return counts.withColumn("forwarded", lit(0).cast("bigint"))
    keys = ["source_table", "op"]
    forwarded_events = union_all(
        table.read(load_id).select(keys) for table in destinations.values()
    )
    forwarded_counts = forwarded_events.groupBy(keys).agg(count("*").alias("forwarded"))
    return counts.join(forwarded_counts, keys, "left").fillna({"forwarded": 0})


def lag_quantiles(messages: DataFrame) -> DataFrame:
    """Compute the exact maximum and approximate percentiles of commit-to-arrival lag (ms) per topic and day."""
    commit_ts_ms = col("envelope.source.ts_ms")
    lag_ms = try_subtract(floor_div(to_epoch_micros(col("msg_ts")), 1000), commit_ts_ms)
    return (
        with_envelope(messages, "source struct<ts_ms: bigint>")
        .filter(commit_ts_ms.isNotNull())
        .select(
            "topic",
            col("msg_ts").cast("date").alias("arrival_date"),
            lag_ms.alias("lag"),
        )
        .groupBy("topic", "arrival_date")
        .agg(
            count("*").alias("message_count"),
            F.max("lag").alias("max_lag_ms"),
            *estimated_quantiles(col("lag"), p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )
