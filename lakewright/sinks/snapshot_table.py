"""A versioned Parquet table with atomic overwrites and appends."""

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem
from lakewright.operators.layout import conform_to_schema, range_partition_and_sort
from lakewright.sinks.versions import VersionLog
from lakewright.sources.tables import read_parquet

TARGET_FILE_BYTES = 256 * 1024**2
PARTITION_COLUMN = "partition_no"
ADDED = "added"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A version log entry. `folders` lists the full snapshot if `whole` is set, otherwise what `load` appended."""

    number: int = 0
    schema: dict[str, Any] | None = None
    order_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    whole: bool = True
    load: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A table that writes each change to a new directory and commits it atomically with a small version file.

    Spark's built-in overwrite deletes before it writes. Here readers see either the old version or the new one,
    never a mix, and a job can read the table it is overwriting. Commit metadata (`notes`) is saved in the version
    file, so a job's recorded progress is always consistent with the data. The cost of an append does not grow with
    the table's history, but reads open one directory per append until `compact` is called. `order_by` sets a new
    table's sort order for appended and compacted files.

    Only one job may write to a table at a time. Old versions remain until a retention job removes `unused_folders()`.
    """

    def __init__(self, spark: SparkSession, path: str, order_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self._order_by = list(order_by)
        self._files = HadoopFileSystem(spark)
        self._versions = VersionLog(self._files, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._versions.newest() > 0

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved with the latest commit."""
        return self._current().notes

    def schema(self) -> StructType:
        """Return the schema exposed to readers."""
        return StructType.fromJson(self._existing().schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_version(self._existing())

    def read_partitions(
        self, partitions: Collection[int], schema: StructType
    ) -> DataFrame:
        """Read selected partitions written by `replace_partitions`. `schema` may include any column in the files."""
        return self._read(
            [
                folder
                for folder in self.folders()
                if _parse_partition_number(folder) in partitions
            ],
            schema,
        )

    def create(self, schema: StructType) -> Self:
        """Create an empty table if none exists."""
        if not self.exists():
            self._commit(self._current(), schema, [])
        return self

    def start_as(self, rows: DataFrame) -> Self:
        """Initialize the table with `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)
        return self

    def replace(
        self, rows: DataFrame, hidden: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table with `rows` and read them back. Only the returned DataFrame has the `hidden` columns."""
        current = self._current()
        folder = self._write(rows)
        self._commit(current, rows.drop(*hidden).schema, [folder], notes=notes)
        return self._read([folder], rows.schema)

    def replace_partitions(
        self, rows: DataFrame, by: Column, hidden: Sequence[str] = (), **notes: Any
    ) -> None:
        """Like `replace`, but overwrite only the partitions in `rows`. `by` is an integer partition expression."""
        current = self._current()
        folder = self._write(
            rows.withColumn(PARTITION_COLUMN, by).hint("rebalance", PARTITION_COLUMN),
            PARTITION_COLUMN,
        )
        new_folders = [
            f"{folder}/{_basename(path)}"
            for path in self._files.glob(self._at(folder), f"{PARTITION_COLUMN}=*")
        ]
        replaced_partitions = set(map(_parse_partition_number, new_folders))
        retained_folders = [
            old
            for old in self._folders(current)
            if _parse_partition_number(old) not in replaced_partitions
        ]
        self._commit(
            current,
            rows.drop(*hidden).schema,
            [*retained_folders, *new_folders],
            notes=notes,
        )

    def holds(self, load: str) -> bool:
        """Return whether `load` was ever committed, even if the table has since been overwritten or compacted."""
        return self._version_of(load) is not None

    def append(self, rows: DataFrame, load: str | None = None, **notes: Any) -> bool:
        """Append `rows`, matching columns by name. Skip the write and return False if `load` is already committed."""
        current = self._current()
        if load is not None and self.holds(load):
            return False
        schema = StructType.fromJson(current.schema) if current.schema else rows.schema
        rows = conform_to_schema(rows, schema)
        folder = self._write(
            (
                range_partition_and_sort(rows, current.order_by)
                if current.order_by
                else rows
            ),
            kind=ADDED,
        )
        self._commit(current, schema, [folder], whole=False, load=load, notes=notes)
        return True

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, keep: Transform = lambda rows: rows
    ) -> DataFrame:
        """Compact the table, optionally filtered by `keep`, into files of about `target_bytes`, and return it.

        If the table has a sort order, it is applied within and across files. Commit metadata and load names are
        preserved, as are loads appended concurrently by a running stream.
        """
        current = self._existing()
        folders = self._folders(current)
        if any(_parse_partition_number(folder) is not None for folder in folders):
            raise ValueError(
                f"{self.path} is kept in partitions, which every merge compacts"
            )
        num_files = max(
            math.ceil(
                sum(self._files.size(self._at(folder)) for folder in folders)
                / target_bytes
            ),
            1,
        )
        df = keep(self._read_version(current))
        df = (
            range_partition_and_sort(df, current.order_by, num_files)
            if current.order_by
            else df.repartition(num_files)
        )
        compacted_folder = self._write(df)
        latest = self._current()
        latest_folders = set(self._folders(latest))
        if not latest_folders.issuperset(folders):
            raise RuntimeError(f"{self.path} was replaced while it was being compacted")
        appended_folders = sorted(latest_folders.difference(folders))
        return self._read_version(
            self._commit(
                latest,
                df.schema,
                [compacted_folder, *appended_folders],
                notes=latest.notes,
            )
        )

    def folders(self) -> list[str]:
        """Return the directories that make up the current snapshot, relative to `data`."""
        return self._folders(self._current())

    def unused_folders(self) -> list[str]:
        """Return data directories from old versions and aborted writes that the current snapshot does not reference."""
        referenced, unreferenced = set(self.folders()), []
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        for path in self._files.glob(self.path, "data/*"):
            if _basename(path) in partially_referenced:
                partitions = self._files.glob(path, f"{PARTITION_COLUMN}=*")
                unreferenced += [
                    part
                    for part in partitions
                    if f"{_basename(path)}/{_basename(part)}" not in referenced
                ]
            elif _basename(path) not in referenced:
                unreferenced.append(path)
        return unreferenced

    def _version(self, number: int) -> Version:
        return Version(**{"order_by": self._order_by, **self._versions.read(number)})

    def _current(self) -> Version:
        return self._version(self._versions.newest())

    def _existing(self) -> Version:
        if not (current := self._current()).number:
            raise MissingInputError(f"no table at {self.path}")
        return current

    def _receipt(self, load: str) -> str:
        return f"{self.path}/_loads/load={quote(load, safe='')}"

    def _version_of(self, load: str) -> Version | None:
        if (current := self._current()).load == load:
            return current
        marker_path = self._receipt(load)
        return (
            self._version(int(self._files.read_text(marker_path)))
            if self._files.exists(marker_path)
            else None
        )

    def _folders(self, version: Version) -> list[str]:
        folders = list(version.folders)
        while not version.whole:
            version = self._version(version.number - 1)
            folders += version.folders
        return folders

    def _at(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return read_parquet(self.spark, list(map(self._at, folders)), schema)

    def _read_version(self, version: Version) -> DataFrame:
        return self._read(self._folders(version), StructType.fromJson(version.schema))

    def _write(self, rows: DataFrame, *partition_by: str, kind: str = "written") -> str:
        folder = f"{kind}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(self._at(folder))
        return folder

    def _commit(
        self,
        base: Version,
        schema: StructType,
        folders: Sequence[str],
        **version_fields: Any,
    ) -> Version:
        """Commit the next version, first writing a marker file so `base`'s load is still found once superseded."""
        if base.load is not None and not self._files.exists(self._receipt(base.load)):
            self._files.create_text(self._receipt(base.load), str(base.number))
        new_version = Version(
            base.number + 1,
            schema.toNullable().jsonValue(),
            base.order_by,
            folders,
            **version_fields,
        )
        self._versions.write(new_version.number, asdict(new_version))
        return new_version


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _parse_partition_number(folder: str) -> int | None:
    _, separator, value = folder.rpartition(f"/{PARTITION_COLUMN}=")
    return int(value) if separator else None
