"""Source table definitions with the schemas that jobs rely on and clear errors for missing inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem, escape_glob
from lakewright.session import get_conf_bytes, get_shuffle_parallelism

BATCH_BYTES_PER_TASK = 128 * 1024**2
# Below this much compressed text, task startup takes longer than parsing.
MIN_REPARTITION_BYTES = 64 * 1024


@dataclass(frozen=True)
class SourceTable:
    """A source table stored as a Parquet file or directory at `<tables_dir>/<name>.parquet`."""

    name: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. Parsing the DDL requires an active SparkSession."""
        return StructType.fromDDL(self.ddl)

    def path(self, tables_dir: str) -> str:
        """Return the table's path under `tables_dir`."""
        return f"{tables_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, tables_dir: str, spread_by: str | None = None
    ) -> DataFrame:
        """Read the table from `tables_dir`.

        A small table has fewer input splits than there are cores, leaving most cores idle during expensive parsing.
        Set `spread_by` to repartition it by that column. A table with enough splits is never shuffled.
        """
        path = self.path(tables_dir)
        return self._spread(self.read_path(spark, path), path, spread_by)

    def stream(
        self, spark: SparkSession, tables_dir: str, spread_by: str | None = None
    ) -> DataFrame:
        """Like `read`, but return a streaming DataFrame over the table's files."""
        path = self.path(tables_dir)
        return self._spread(self.watch(spark, path), path, spread_by)

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit path."""
        return spark.read.schema(self.schema).parquet(
            require_path(spark, path, f"table {self.name}")
        )

    def watch(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from an explicit path, starting with existing files and reading each file once."""
        if not HadoopFileSystem(spark).is_folder(
            require_path(spark, path, f"table {self.name}")
        ):
            # The streaming file source only accepts a single file as a glob pattern.
            folder, slash, name = escape_glob(path).rpartition("/")
            path = f"{folder}{slash}{{{name}}}"
        return (
            create_file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .parquet(path)
            .select(self.schema.names)
        )

    def _spread(self, df: DataFrame, path: str, column: str | None) -> DataFrame:
        if column is None:
            return df
        spark = df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        size_bytes = HadoopFileSystem(spark).size(path)
        split_bytes = min(
            get_conf_bytes(spark, f"spark.sql.files.{name}")
            for name in ("openCostInBytes", "maxPartitionBytes")
        )
        if (
            size_bytes >= num_cores * split_bytes
            or len(self.read_path(spark, path).inputFiles()) >= num_cores
        ):
            return df
        num_partitions = min(num_cores, size_bytes // MIN_REPARTITION_BYTES)
        return df.repartition(num_partitions, column) if num_partitions > 2 else df


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists, otherwise raise `MissingInputError` with the input's `description`."""
    if not HadoopFileSystem(spark).exists(path):
        raise MissingInputError(f"upstream {description} is missing: nothing at {path}")
    return path


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that consumes a backlog in bounded micro-batches, sized for one wave of tasks by default.

    The stream tracks files within `spark.lakewright.maxFileAge` of its newest file and ignores older ones.
    Late-arriving files that were copied in can have any timestamp, so the default age is effectively unlimited.
    """
    reader = spark.readStream.option(
        "maxFileAge", spark.conf.get("spark.lakewright.maxFileAge", "36500d")
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_shuffle_parallelism(spark)
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if `paths` is empty."""
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as run metadata, as a local relation that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
