"""Resolve command-line location strings to sources and sinks.

    kafka://HOST:PORT[,HOST:PORT]/TOPIC    a Kafka topic
    jdbc:...#TABLE                         a database table
    anything else                          a directory on any file system that Spark can access

Keep passwords and other connector options out of location strings. They are read from Spark configuration keys
prefixed with `spark.lakewright.kafka.` and `spark.lakewright.jdbc.`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakewright.sinks import Sink
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.jdbc import JdbcTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.kafka import KafkaTopic
from lakewright.sources.tables import SourceTable, require_path

KAFKA_SCHEME = "kafka://"


def _get_connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    prefix = f"spark.lakewright.{connector}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def _parse_kafka_location(spark: SparkSession, location: str) -> KafkaTopic:
    servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"write a topic as {KAFKA_SCHEME}HOST:PORT/TOPIC")
    return KafkaTopic(servers, topic, _get_connector_options(spark, "kafka"))


def _parse_jdbc_location(spark: SparkSession, location: str) -> JdbcTable:
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError("write a database table as jdbc:...#TABLE")
    return JdbcTable(url, table, _get_connector_options(spark, "jdbc"))


def open_sink(
    spark: SparkSession,
    location: str,
    table_factory: Callable[[SparkSession, str], Sink] = AppendTable,
) -> Sink:
    """Open a sink to append to. If the location is a directory, `table_factory` creates the table."""
    if location.startswith(KAFKA_SCHEME):
        return _parse_kafka_location(spark, location)
    if location.startswith("jdbc:"):
        return _parse_jdbc_location(spark, location)
    return table_factory(spark, location)


def open_stream(spark: SparkSession, location: str, table: SourceTable) -> DataFrame:
    """Stream `table`'s rows from a Kafka topic, another job's append table, or files in a landing directory."""
    if location.startswith(KAFKA_SCHEME):
        payload_type = table.schema["msg_value"].dataType.simpleString()
        return (
            _parse_kafka_location(spark, location)
            .stream(spark, payload_type)
            .select(table.schema.names)
        )
    append_table = AppendTable(spark, location)
    return (
        append_table.stream(table.schema)
        if append_table.exists()
        else table.watch(spark, location)
    )


def read_table(
    spark: SparkSession, path: str, table: SourceTable | None = None
) -> DataFrame:
    """Read a job's output table or plain Parquet files. If `table` is given, select only its columns."""
    if (snapshot_table := SnapshotTable(spark, path)).exists():
        return snapshot_table.read().select(table.schema.names if table else "*")
    return (
        table.read_path(spark, path)
        if table
        else spark.read.parquet(require_path(spark, path, "table"))
    )
