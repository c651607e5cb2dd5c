"""Kafka source and sink. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, unix_millis

from lakewright.functions.times import from_epoch_millis
from lakewright.session import get_shuffle_parallelism

# Maximum time a send may block waiting for the broker before the write fails.
MAX_BLOCK_MILLIS = 5000
BATCH_MESSAGES_PER_TASK = 250_000


def from_kafka_records(records: DataFrame, payload_type: str = "binary") -> DataFrame:
    """Convert Kafka records to the message schema used by the jobs."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("msg_ts"),
        col("key").cast(payload_type).alias("msg_key"),
        col("value").cast(payload_type).alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Build Kafka records from `msg_value` and the optional `msg_key`, with all other columns as headers."""
    key = col("msg_key") if "msg_key" in messages.columns else lit(None)
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("msg_key", "msg_value")
    ]
    return messages.select(
        key.cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its bootstrap servers. `options` go to Spark's Kafka connector and override the defaults."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, tasks: int) -> dict[str, str]:
        """Return the source options. New streams start at the earliest offset; restarts resume from the checkpoint.

        A backlog is consumed in bounded micro-batches, and large Kafka partitions are split across `tasks` tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
            "maxOffsetsPerTrigger": str(tasks * BATCH_MESSAGES_PER_TASK),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the sink options. Sends fail fast if the broker is unavailable, leaving retries to the runner."""
        target = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**target, "kafka.max.block.ms": str(MAX_BLOCK_MILLIS), **self.options}

    def stream(self, spark: SparkSession, payload_type: str = "binary") -> DataFrame:
        """Read the topic as a stream, casting keys and values to `payload_type` (binary or string)."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.read_options(get_shuffle_parallelism(spark)))
            .load()
        )
        return from_kafka_records(records, payload_type)

    def append(self, rows: DataFrame, load: str) -> bool:
        """Publish messages with at-least-once delivery. The `load` header lets consumers detect replayed batches."""
        to_kafka_records(rows.withColumn("load", lit(load))).write.format(
            "kafka"
        ).options(**self.write_options()).save()
        return True
