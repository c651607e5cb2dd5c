"""Read raw source files, handling schema drift: columns were added, renamed and retyped over the years."""

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakewright.files import HadoopFileSystem
from lakewright.operators.layout import conform_to_schema, union_all
from lakewright.plans.trips.layers import TAXI_TRIPS
from lakewright.plans.trips.months import FEED, Month
from lakewright.sources.tables import create_local_df

MAX_CONCURRENT_FOOTER_READS = 8
PARQUET_MAGIC = b"PAR1"


def list_complete_files(
    fs: HadoopFileSystem, directory: str, pattern: str
) -> list[str]:
    """List matching Parquet files, skipping empty or truncated ones such as failed downloads."""
    paths = fs.glob(directory, pattern)
    return [
        path
        for path in paths
        if fs.is_folder(path) or fs.ends_with(path, PARQUET_MAGIC)
    ]


def _read_schemas(spark: SparkSession, paths: Sequence[str]) -> list[StructType]:
    """Read each path's schema from a Parquet footer."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(lambda path: spark.read.parquet(path).schema, paths))


def _union_trip_scans(spark: SparkSession, scans: Sequence[DataFrame]) -> DataFrame:
    if not scans:
        return create_local_df(spark, [], TAXI_TRIPS.ddl)
    return union_all(conform_to_schema(scan, TAXI_TRIPS.schema) for scan in scans)


def read_month_folders(
    spark: SparkSession, base_path: str, months: Sequence[Month] | None = None
) -> DataFrame:
    """Read `base_path/year=YYYY/month=MM` partitions into the current schema, with one scan per source schema."""
    if months is None:
        months = list(
            filter(
                None,
                map(
                    Month.in_path,
                    HadoopFileSystem(spark).glob(base_path, "year=*/month=*"),
                ),
            )
        )
    paths = [f"{base_path}/{month.partition}" for month in months]
    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, _read_schemas(spark, paths), strict=True):
        paths_by_schema[schema].append(path)
    scans = [
        spark.read.schema(schema).option("basePath", base_path).parquet(*scan_paths)
        for schema, scan_paths in paths_by_schema.items()
    ]
    return _union_trip_scans(spark, scans)


def read_downloads(spark: SparkSession, directory: str) -> DataFrame:
    """Read downloaded source files into the current schema, deriving year and month from each file name.

    Incomplete downloads are treated as unpublished. Filtering on the file month prunes the scans of other months.
    """
    name_pattern = re.compile(rf"/{FEED}_(\d{{4}})-(0[1-9]|1[0-2])\.parquet$")
    paths = [
        path
        for path in list_complete_files(HadoopFileSystem(spark), directory, "*.parquet")
        if name_pattern.search(path)
    ]
    scans = []
    for path, schema in zip(paths, _read_schemas(spark, paths), strict=True):
        year, month = Month.of(*name_pattern.search(path).groups())
        scans.append(
            spark.read.schema(schema)
            .parquet(path)
            .withColumns({"year": lit(year), "month": lit(month)})
        )
    return _union_trip_scans(spark, scans)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from a directory of downloads with their original names, or a table with year and month columns."""
    if HadoopFileSystem(spark).glob(path, f"{FEED}_????-??.parquet"):
        return read_downloads(spark, path)
    return TAXI_TRIPS.read_path(spark, path)
