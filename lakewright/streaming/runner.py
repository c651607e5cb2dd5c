"""Run a checkpointed stream in micro-batches with a bounded number of retries."""

import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Generator
from contextlib import closing
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_diff
from pyspark.sql.streaming import StreamingQuery

from lakewright.workspace import scratch_scope

log = logging.getLogger(__name__)

POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class RunPolicy:
    """Trigger, time limit and retry settings for a run.

    Without an `interval` (such as "30 seconds"), a run ends once it has processed all input available at its start.
    After `time_limit_seconds`, it finishes the current batch and leaves the remaining input for the next run.
    It fails after `attempts` consecutive failures on the same batch, so sporadic errors never add up to end a long run.
    """

    attempts: int = 5
    pause_seconds: float = 15
    time_limit_seconds: float | None = None
    interval: str | None = None


class _TimeLimitedRun:
    """Passes micro-batches to a handler until the deadline, then rejects new ones so that none is interrupted."""

    def __init__(self, handler: BatchHandler, time_limit_seconds: float | None):
        self.handle = handler
        self.deadline = (
            math.inf
            if time_limit_seconds is None
            else time.monotonic() + time_limit_seconds
        )
        self.is_over = False
        self.last_batch_id: int | None = None

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_over:
            raise TimeoutError(
                "the run's time is up; this batch is left to the next run"
            )
        # Batch IDs reset with a new checkpoint, so the load name includes the checkpoint's query ID to stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            self.handle(batch_df, f"{query_id}-{batch_id}")
        self.last_batch_id = batch_id
        if time.monotonic() > self.deadline:
            self.is_over = True

    def wait_for(self, query: StreamingQuery) -> None:
        while not self.is_over and not query.awaitTermination(POLL_SECONDS):
            if time.monotonic() > self.deadline and query.status["message"].startswith(
                "Waiting"
            ):
                self.is_over = True


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    policy: RunPolicy = RunPolicy(),
) -> int:
    """Call `handler(batch_df, load)` for each batch not yet committed to the checkpoint; return the attempt count.

    An error in `handler` fails the attempt. The retry replays the batch under the same `load` name, which lets
    sinks detect the replay. Once retries are exhausted, the last error is raised.
    """
    run = _TimeLimitedRun(handler, policy.time_limit_seconds)
    trigger = (
        {"processingTime": policy.interval}
        if policy.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(run.take_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
    )
    failures_after_batch = Counter()
    while True:
        query = writer.start()
        try:
            run.wait_for(query)
            break
        except StreamingQueryException:
            if run.is_over:
                break
            failures_after_batch[run.last_batch_id] += 1
            if failures_after_batch[run.last_batch_id] >= policy.attempts:
                raise
            log.warning(
                "the stream failed and starts again in %s seconds", policy.pause_seconds
            )
        finally:
            query.stop()
        time.sleep(policy.pause_seconds)
    return failures_after_batch.total() + 1


def run_polling(
    load_batches: Callable[[], Generator[None, None, None]],
    policy: RunPolicy = RunPolicy(),
) -> None:
    """Like `run_stream`, for a job that polls for its own input. `load_batches` yields after loading each batch.

    It is called again after a failure and at every interval, and must resume from the data already in its target.
    """
    deadline = (
        math.inf
        if policy.time_limit_seconds is None
        else time.monotonic() + policy.time_limit_seconds
    )
    interval = _parse_interval_seconds(policy.interval) if policy.interval else None
    consecutive_failures = 0
    while True:
        start_time = time.monotonic()
        try:
            with closing(load_batches()) as batches:
                for _ in batches:
                    consecutive_failures = 0
                    if time.monotonic() > deadline:
                        return
        except Exception:
            consecutive_failures += 1
            if consecutive_failures >= policy.attempts:
                raise
            log.warning(
                "the load failed and starts again in %s seconds",
                policy.pause_seconds,
                exc_info=True,
            )
            time.sleep(policy.pause_seconds)
            continue
        if interval is None:
            return
        consecutive_failures = 0
        time.sleep(max(min(start_time + interval, deadline) - time.monotonic(), 0))
        if time.monotonic() >= deadline:
            return


def _parse_interval_seconds(interval: str) -> float:
    """Parse a trigger interval string, such as "30 seconds", into a number of seconds."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    duration = timestamp_diff(
        "MILLISECOND", epoch, epoch + lit(interval).cast("interval")
    )
    if (
        millis := SparkSession.active().range(1).select(duration).first()[0]
    ) is None or millis < 0:
        raise ValueError(f"not an interval: {interval}")
    return millis / 1000
