"""Readers for input directories with too many files to track on the driver.

Spark's file sources keep metadata for every file in driver memory. Here the listing is a DataFrame, so a job can
join it against the files already loaded and open only those it needs.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, length, lit
from pyspark.sql.types import StructType

from lakewright.files import HadoopFileSystem, escape_glob
from lakewright.functions.times import from_epoch_millis
from lakewright.operators.layout import union_all
from lakewright.session import get_shuffle_parallelism, temporary_setting
from lakewright.sources.object_store import read_objects
from lakewright.sources.tables import require_path, read_parquet, create_local_df
from lakewright.workspace import store

LISTING_PAGE_SIZE = 50_000
CONTENT_BYTES_PER_BATCH = 8 * 1024**2
# Names that Spark's readers ignore. Writers use such directories for in-progress files and metadata.
HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*$")


@dataclass(frozen=True)
class MountedInbox:
    """An input directory mounted at `path` on every executor. Listing and reading both run on the executors."""

    spark: SparkSession
    path: str
    files_per_read = 500_000

    def names(self, suffix: str) -> DataFrame:
        """Recursively list the `object_key` of each file ending in `suffix`, scanning each level in parallel."""
        root = self.path

        def scan_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[bytes, bool]]:
            for folder in (
                os.fsdecode(key)
                for batch in batches
                for key in batch["key"].to_pylist()
            ):
                with os.scandir(f"{root}/{folder}") as listing:
                    for entry in listing:
                        if entry.is_dir() and not HIDDEN_NAME_PATTERN.match(entry.name):
                            yield os.fsencode(f"{folder}{entry.name}/"), True
                        elif entry.is_file() and entry.name.endswith(suffix):
                            yield os.fsencode(folder + entry.name), False

        def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in batched(scan_folders(batches), LISTING_PAGE_SIZE):
                yield pa.record_batch(
                    list(zip(*page, strict=True)), ["key", "is_folder"]
                )

        folders_df = create_local_df(self.spark, [(b"",)], "key binary")
        file_dfs = []
        while True:
            level = store(
                folders_df.mapInArrow(list_pages, "key binary, is_folder boolean"),
                folders=count_if("is_folder"),
            )
            file_dfs.append(level.rows.filter("NOT is_folder"))
            if not (num_folders := level.measures["folders"]):
                return union_all(file_dfs).select(
                    col("key").cast("string").alias("object_key")
                )
            folders_df = level.rows.filter("is_folder").repartition(
                min(num_folders, get_shuffle_parallelism(self.spark)), "key"
            )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Read the file for each `object_key`, adding `size_bytes`, `last_modified` and `content` columns."""
        root = self.path

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, mtimes, buffered_bytes = [], [], 0
                for end, key in enumerate(
                    batch["object_key"].cast(pa.binary()).to_pylist(), 1
                ):
                    with open(f"{root}/{os.fsdecode(key)}", "rb", buffering=0) as file:
                        contents.append(file.read())
                        mtimes.append(os.fstat(file.fileno()).st_mtime_ns // 1_000_000)
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= CONTENT_BYTES_PER_BATCH or end == len(batch):
                        chunk = batch[end - len(contents) : end].append_column(
                            "millis", pa.array(mtimes, pa.int64())
                        )
                        yield chunk.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, mtimes, buffered_bytes = [], [], 0

        repartitioned_df = keys_df.repartition(
            get_shuffle_parallelism(self.spark), "object_key"
        )
        return repartitioned_df.mapInArrow(
            read_files, f"{keys_df.schema.toDDL()}, millis bigint, content binary"
        ).select(
            *keys_df.columns,
            length("content").cast("bigint").alias("size_bytes"),
            from_epoch_millis(col("millis")).alias("last_modified"),
            "content",
        )


@dataclass(frozen=True)
class RemoteInbox:
    """An input directory accessible only through Spark's connectors.

    The driver holds one page of object keys at a time and no file content.
    """

    spark: SparkSession
    path: str
    files_per_read = 20_000

    def names(self, suffix: str) -> DataFrame:
        """Recursively list the `object_key` of each file ending in `suffix`, skipping paths hidden from Spark."""
        keys = (
            key
            for key in HadoopFileSystem(self.spark).walk(self.path, HIDDEN_NAME_PATTERN)
            if key.endswith(suffix)
        )
        schema = StructType.fromDDL("object_key string")
        paths = [
            store(create_local_df(self.spark, list(zip(page)), schema)).path
            for page in batched(keys, LISTING_PAGE_SIZE)
        ]
        return read_parquet(self.spark, paths, schema)

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Like `MountedInbox.read`, for at most `files_per_read` rows. `last_modified` is null for empty files."""
        paths = [
            escape_glob(f"{self.path}/{row.object_key}")
            for row in keys_df.select("object_key").collect()
        ]
        parallelism = str(get_shuffle_parallelism(self.spark))
        # Cap file listing parallelism, as Spark starts one task per path by default.
        with temporary_setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            files_df = read_objects(self.spark, self.path, paths)
        joined_df = keys_df.join(files_df.hint("merge"), "object_key", "left").fillna(
            {"size_bytes": 0}
        )
        return joined_df.withColumn("content", coalesce("content", lit(b"")))


def open_inbox(spark: SparkSession, folder: str) -> MountedInbox | RemoteInbox:
    """Return a reader for `folder` that skips hidden directories. Raise `MissingInputError` if `folder` is missing."""
    uri = HadoopFileSystem(spark).qualified(require_path(spark, folder, "folder"))
    if uri.startswith("file:"):
        return MountedInbox(spark, uri.removeprefix("file:"))
    return RemoteInbox(spark, uri)
