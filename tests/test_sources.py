"""Tests for file sources, Kafka topics and location parsing. Hosts and credentials are dummy test values."""

import os
from datetime import UTC, datetime

import pytest

from lakewright.errors import MissingInputError
from lakewright.locations import open_sink, read_table
from lakewright.plans.changes.state import STUDENT_BASE
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.jdbc import JdbcTable
from lakewright.sources.kafka import KafkaTopic, from_kafka_records, to_kafka_records
from lakewright.sources.tables import create_local_df
from lakewright.streaming.runner import run_stream
from tests.compare import collect_sorted_rows
from tests.odd_rows import write_table


@pytest.mark.parametrize("read", [STUDENT_BASE.read, STUDENT_BASE.stream, read_table])
def test_missing_input_raises_error_with_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_stream_ingests_file_with_old_mtime(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    target = AppendTable(spark, str(tmp_path / "target"))
    for i, modified_at in enumerate([datetime(2025, 7, 1), datetime(2024, 1, 1)]):
        write_table(landing_dir / f"{i}.parquet", STUDENT_BASE, [(i, "Ana")])
        os.utime(
            landing_dir / f"{i}.parquet",
            (modified_at.timestamp(), modified_at.timestamp()),
        )
        run_stream(
            STUDENT_BASE.watch(spark, str(landing_dir)),
            target.append,
            str(tmp_path / "checkpoint"),
        )
    assert collect_sorted_rows(target.read()) == [(0, "Ana"), (1, "Ana")]


def test_kafka_records_round_trip(spark):
    records_df = create_local_df(
        spark,
        [("users", 2, 2**40, datetime(2025, 3, 9, 7, 30, tzinfo=UTC), None, b"\xff")],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    messages_df = from_kafka_records(records_df)
    assert collect_sorted_rows(messages_df) == [
        ("users", 2, 2**40, datetime(2025, 3, 9, 7, 30), None, b"\xff")
    ]
    record = to_kafka_records(messages_df.select("msg_partition", "msg_value")).first()
    assert (record.key, record.value, list(map(tuple, record.headers))) == (
        None,
        b"\xff",
        [("msg_partition", b"2")],
    )


def test_kafka_topic_is_read_from_earliest_offset_in_bounded_batches():
    options = KafkaTopic(
        "broker.example:9092", "users", {"minPartitions": "3"}
    ).read_options(tasks=4)
    assert (options["subscribe"], options["startingOffsets"]) == ("users", "earliest")
    assert (options["maxOffsetsPerTrigger"], options["minPartitions"]) == (
        "1000000",
        "3",
    )


def test_open_sink_reads_secrets_from_session_config(spark, setting):
    setting("spark.lakewright.jdbc.password", "made-up")
    table = open_sink(spark, "jdbc:warehouse://db.example/default#created_users")
    assert table == JdbcTable(
        "jdbc:warehouse://db.example/default", "created_users", {"password": "made-up"}
    )
    assert "made-up" not in repr(table)
    assert open_sink(spark, "kafka://a.example:1,b.example:2/users") == KafkaTopic(
        "a.example:1,b.example:2", "users"
    )
    for incomplete_uri in ("kafka://a.example:1", "jdbc:warehouse://db.example"):
        with pytest.raises(ValueError):
            open_sink(spark, incomplete_uri)
