"""The trip lake: plain Parquet in `yellow_tripdata/year=YYYY/month=MM`, which any engine can read."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lpad
from pyspark.sql.types import StructType

from lakewright.files import HadoopFileSystem
from lakewright.operators.layout import (
    conform_to_schema,
    range_partition_and_sort,
    union_all,
)
from lakewright.plans.trips.layers import FILE_MONTH, TAXI_TRIPS
from lakewright.plans.trips.months import FEED, Month, in_months
from lakewright.plans.trips.published_files import (
    read_month_folders,
    list_complete_files,
)
from lakewright.sources.tables import read_parquet, create_local_df

LOADED_MARKER = "_LOADED"
PUBLISHED_FILE_GLOB = f"{FEED}_????-??.parquet"


class TripLake:
    """A month-partitioned data lake under `root`, which may be a directory or a bucket.

    Each partition is written to `_staging`, moved into place and committed with a marker that lists its files. A
    month is considered loaded only if all listed files exist, or if it holds a complete copy of the source file.
    This excludes partial writes, even on object stores where directory moves are not atomic. Overwritten data is
    moved to `_replaced` and never deleted. Until the new partition is committed, `read` falls back to that backup,
    and `recover` restores it after an interrupted write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, ddl: str = TAXI_TRIPS.ddl):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(ddl)
        self._files = HadoopFileSystem(spark)
        self._feed = f"{root}/{FEED}"

    def path(self, month: Month) -> str:
        """Return the month's partition path, whether or not it exists."""
        return f"{self.root}/{month.folder}"

    def months(self) -> list[Month]:
        """Return the loaded months in chronological order, based on the file listing."""
        return sorted(self._homes())

    def load_id(self, month: Month) -> str:
        """Return a version ID for the month's data, which changes whenever the month is rewritten."""
        marker_path = f"{self.path(month)}/{LOADED_MARKER}"
        return (
            f"{month} {self._files.read_text(marker_path).split()[0]}"
            if self._files.exists(marker_path)
            else str(month)
        )

    def size(self, month: Month) -> int:
        """Return the size of the month's partition in bytes."""
        return self._files.size(self.path(month))

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read trips for `months` (default: all), scanning only those partitions. Unloaded months yield no rows."""
        base_paths = self._homes()
        months_by_base_path = defaultdict(set)
        for month in base_paths if months is None else base_paths.keys() & months:
            months_by_base_path[base_paths[month]].add(month)
        if not months_by_base_path:
            return create_local_df(self.spark, [], self.schema)
        return union_all(
            self._read_below(base_path, selected)
            for base_path, selected in months_by_base_path.items()
        )

    def write(
        self,
        trips: DataFrame,
        months: Sequence[Month] | None = None,
        order_by: Sequence[str] = (),
        files: int | None = None,
    ) -> None:
        """Overwrite each of `months` with its rows from `trips`, even if there are none. Other months are untouched.

        `months` defaults to every month in `trips`. Source files are already split by month, so rows are written
        without a shuffle. With `order_by`, rows are instead range-partitioned into about `files` files in total,
        and each month is sorted within and across its files.
        """
        if months is not None:
            if not months:
                return
            trips = trips.filter(in_months(months))
        self.recover()
        run_id = uuid.uuid4().hex
        # Zero-pad the month, or April would be written to month=4 beside an existing month=04 and be read twice.
        df = conform_to_schema(trips, self.schema).withColumn(
            "month", lpad(col("month").cast("string"), 2, "0")
        )
        if order_by:
            df = range_partition_and_sort(df, [*FILE_MONTH, *order_by], files)
        if months and len(months) == 1:
            # Write directly to the partition path to avoid the per-task sort that `partitionBy` adds.
            df.drop(*FILE_MONTH).write.parquet(
                f"{self._staging(run_id)}/{months[0].partition}"
            )
        else:
            df.write.partitionBy(*FILE_MONTH).parquet(self._staging(run_id))
        if months is None:
            months = [
                Month.in_path(path)
                for path in self._files.glob(self._staging(run_id), "year=*/month=*")
            ]
        try:
            for month in months:
                self._publish(run_id, month)
        except Exception:
            self.recover()
            raise

    def recover(self) -> None:
        """Roll back partition overwrites that were interrupted at any step, restoring the previous data."""
        pending_commits = self._pending()
        loaded_months = self._months_below(self._feed) if pending_commits else ()
        for path, run_id, month in pending_commits:
            if month not in loaded_months:
                target_dir = self.path(month)
                backup_dir = f"{self._replaced(run_id)}/{month.partition}"
                for name in self._names(target_dir) & set(
                    self._files.read_text(path).split()
                ):
                    self._files.move(
                        f"{target_dir}/{name}",
                        f"{self._staging(run_id)}/undone-{uuid.uuid4().hex}/{name}",
                    )
                for name in self._names(backup_dir) - self._names(target_dir):
                    self._files.move(f"{backup_dir}/{name}", f"{target_dir}/{name}")
            self._files.move(path, f"{path}.settled-{uuid.uuid4().hex}")

    def _names(self, directory: str) -> set[str]:
        return {path.rpartition("/")[2] for path in self._files.glob(directory, "*")}

    def _pending(self) -> list[tuple[str, str, Month]]:
        """Return the pending marker path, run ID and month of each unfinished commit."""
        path_parts = {
            path: path.split("/")[-2:]
            for path in self._files.glob(self.root, "_staging/*/*.pending")
        }
        return [
            (path, run_id, Month.parse(name.removesuffix(".pending")))
            for path, (run_id, name) in path_parts.items()
        ]

    def _written_below(self, base_path: str) -> set[Month]:
        """Return the months under `base_path` that have a commit marker and every file it lists."""
        paths = set(self._files.glob(base_path, "year=*/month=*/*"))
        months = set()
        for directory, _, name in (path.rpartition("/") for path in paths):
            if name == LOADED_MARKER:
                _, *expected_files = self._files.read_text(
                    f"{directory}/{name}"
                ).split()
                if paths.issuperset(f"{directory}/{file}" for file in expected_files):
                    months.add(Month.in_path(directory))
        return months - {None}

    def _months_below(self, base_path: str) -> set[Month]:
        source_files = list_complete_files(
            self._files, base_path, f"year=*/month=*/{PUBLISHED_FILE_GLOB}"
        )
        return self._written_below(base_path) | set(
            filter(None, map(Month.in_path, source_files))
        )

    def _homes(self) -> dict[Month, str]:
        """Map each loaded month to the base path containing its year=YYYY/month=MM partition."""
        base_paths = dict.fromkeys(self._months_below(self._feed), self._feed)
        for _, run_id, month in self._pending():
            if month not in base_paths and month in self._months_below(
                self._replaced(run_id)
            ):
                base_paths[month] = self._replaced(run_id)
        return base_paths

    def _read_below(self, base_path: str, months: set[Month]) -> DataFrame:
        """Read committed months in one scan, and copied source files separately because their schemas may differ."""
        committed = months & self._written_below(base_path)
        paths = [f"{base_path}/{month.partition}" for month in sorted(committed)]
        trips = read_parquet(self.spark, paths, self.schema, basePath=base_path).select(
            self.schema.names
        )
        if months == committed:
            return trips
        return trips.unionByName(
            conform_to_schema(
                read_month_folders(self.spark, base_path, sorted(months - committed)),
                self.schema,
            )
        )

    def _staging(self, run_id: str) -> str:
        return f"{self.root}/_staging/{run_id}"

    def _replaced(self, run_id: str) -> str:
        return f"{self.root}/_replaced/{run_id}"

    def _publish(self, run_id: str, month: Month) -> None:
        """Write a pending marker, swap in the staged partition, then commit by renaming the marker to `_LOADED`."""
        staged_dir = f"{self._staging(run_id)}/{month.partition}"
        pending_marker = f"{self._staging(run_id)}/{month}.pending"
        self._files.create_text(
            pending_marker,
            "\n".join([run_id, *sorted(self._names(staged_dir) - {"_SUCCESS"})]),
        )
        if self._files.exists(self.path(month)):
            self._files.move(
                self.path(month), f"{self._replaced(run_id)}/{month.partition}"
            )
        if self._files.exists(staged_dir):
            self._files.move(staged_dir, self.path(month))
        self._files.move(pending_marker, f"{self.path(month)}/{LOADED_MARKER}")
