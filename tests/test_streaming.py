"""Tests for stream termination, failure handling and checkpoint recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from lakewright.plans.changes.state import STUDENT_BASE
from lakewright.sinks.append_table import AppendTable
from lakewright.streaming.runner import RunPolicy, run_stream
from tests.compare import collect_sorted_rows
from tests.helpers import NO_DELAY_POLICY, FlakySink, get_file_mtimes
from tests.odd_rows import write_table

STUDENTS = [(student_id, "Ana") for student_id in range(6)]


@pytest.fixture
def target(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "target")).create(STUDENT_BASE.schema)


@pytest.fixture
def run(spark, tmp_path):
    """Write one file per student and return a function that streams the files to a sink."""
    for student in STUDENTS:
        write_table(
            tmp_path / "inbox" / f"{student[0]}.parquet", STUDENT_BASE, [student]
        )

    def stream_to_sink(sink, policy=NO_DELAY_POLICY, files_per_batch=3):
        stream = STUDENT_BASE.watch(spark, str(tmp_path / "inbox"), files_per_batch)
        return run_stream(stream, sink.append, str(tmp_path / "checkpoint"), policy)

    return stream_to_sink


@pytest.mark.parametrize("stores_first", [True, False])
def test_failed_batch_is_replayed_without_data_loss_or_duplicates(
    run, target, stores_first
):
    assert run(FlakySink(target, stores_first=stores_first)) == 2
    assert collect_sorted_rows(target.read()) == STUDENTS
    mtimes_before = get_file_mtimes(target.path)
    assert run(target) == 1
    assert get_file_mtimes(target.path) == mtimes_before


def test_raises_last_error_when_retries_are_exhausted(run, target):
    sink = FlakySink(target, failures=3, stores_first=False)
    with pytest.raises(StreamingQueryException, match="did not answer"):
        run(sink, RunPolicy(attempts=2, pause_seconds=0))
    assert sink.failures == 1 and target.read().isEmpty()


def test_retry_limit_applies_per_batch(run, target):
    class FailOncePerBatchSink:
        def append(self, df, load_id):
            if target.append(df, load_id):
                raise ConnectionError("the target did not answer")

    assert (
        run(
            FailOncePerBatchSink(),
            RunPolicy(attempts=2, pause_seconds=0),
            files_per_batch=2,
        )
        == 4
    )
    assert collect_sorted_rows(target.read()) == STUDENTS


def test_two_streams_can_share_a_target(spark, tmp_path, run, target):
    run(target)
    run_stream(
        STUDENT_BASE.watch(spark, str(tmp_path / "inbox")),
        target.append,
        str(tmp_path / "other_checkpoint"),
    )
    assert collect_sorted_rows(target.read()) == sorted(STUDENTS * 2)


def test_time_limit_defers_remaining_batches_to_next_run(run, target):
    run(target, RunPolicy(time_limit_seconds=0), files_per_batch=1)
    assert target.read().count() == 1
    run(target)
    assert collect_sorted_rows(target.read()) == STUDENTS


def test_continuous_run_stops_at_time_limit(run, target):
    for _ in ("with input", "without"):
        run(
            target,
            RunPolicy(interval="1 hour", time_limit_seconds=1),
            files_per_batch=6,
        )
    assert collect_sorted_rows(target.read()) == STUDENTS
