"""Scratch space that outlives any executor: new folders below `spark.checkpoint.dir`."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lakewright.files import HadoopFileSystem
from lakewright.functions.names import quoted
from lakewright.session import temporary_setting

# Use small row groups and check their size from the first row to limit writer and reader memory usage.
BULK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


@functools.cache
def _create_local_scratch_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lakewright-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    return f"file://{_create_local_scratch_folder().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every `new_scratch_path` allocated in the block, so long-running jobs do not fill the disk.

    Paths allocated outside a scope are retained, since a DataFrame returned to the caller may still read them.
    """
    with HadoopFileSystem(spark).temporary_folder(get_shared_folder(spark)) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized in the shared folder, with the metrics observed during the write.

    `size_bytes` estimates the in-memory size, which can be hundreds of times the size on disk.
    """

    rows: DataFrame
    path: str
    row_count: int
    size_bytes: int
    measures: dict[str, Any]

    def select(self, *columns: str | Column) -> "Stored":
        """Select a subset of columns, optionally aliased. The recorded size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def renamed(self, *names: str) -> "Stored":
        """Rename all columns by position."""
        return replace(self, rows=self.rows.toDF(*names))


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: 8 bytes plus any string, binary, struct or array content."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _size_in_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {_size_in_bytes_sql('item', data_type.elementType)}), 8L)"
    return "8L"


def _materialize_at(
    path: str, options: Mapping[str, str], rows: DataFrame, /, **measures: Column
) -> Stored:
    row_size_sql = " + ".join(
        _size_in_bytes_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    size_metrics = [
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS size_bytes"),
    ]
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *size_metrics,
        *[measure.alias(name) for name, measure in measures.items()],
    )
    observed_df.write.options(**options).parquet(path)
    metrics = dict(observation.get)
    row_count = metrics.pop("row_count")
    size_bytes = metrics.pop("size_bytes")
    return Stored(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        path,
        row_count,
        size_bytes,
        metrics,
    )


def store(rows: DataFrame, **measures: Column) -> Stored:
    """Materialize `rows` and truncate their lineage, collecting size and the aggregate `measures` in the same pass.

    Parquet is used rather than `checkpoint()` because later steps can then prune columns, and the optimizer
    sees the real size instead of an estimate that squares with every iteration of a loop.
    """
    return _materialize_at(
        new_scratch_path(rows.sparkSession, "stored"), {}, rows, **measures
    )


def store_bulky(rows: DataFrame, **measures: Column) -> Stored:
    """Like `store`, but tuned for rows with long strings or packed arrays."""
    return _materialize_at(
        new_scratch_path(rows.sparkSession, "stored"),
        BULK_WRITE_OPTIONS,
        rows,
        **measures,
    )


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[Callable[..., Stored]]:
    """Scope one step of a long job so that only its result remains on disk.

    Yields a function like `store_bulky` that materializes that single result. Intermediate data is deleted on exit,
    and each query's shuffle files are removed when the query ends rather than at the next JVM garbage collection.
    """
    store_result = functools.partial(
        _materialize_at, new_scratch_path(spark, "stored"), BULK_WRITE_OPTIONS
    )
    with temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        with scratch_scope(spark):
            yield store_result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across several writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
