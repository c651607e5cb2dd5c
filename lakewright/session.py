"""SparkSession setup with defaults tuned for these jobs.

The jobs also run in any other session: results do not depend on the session time zone or ANSI mode.
"""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allow enough groups for one sketch per zone; above this, a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Streaming and iterative jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Cached data is only read twice before being unpersisted, so compression isn't worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this row count, launching another task takes longer than processing the rows.
MIN_TASK_ROWS = 200_000


def build_session(
    app_name: str = "lakewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for queries run inside the block, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting, such as "64m", in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, expected_rows: float) -> int:
    """Estimate the task count for a fan-out step, which Spark would otherwise size from its small input."""
    return max(
        1, min(math.ceil(expected_rows / MIN_TASK_ROWS), get_shuffle_parallelism(spark))
    )
