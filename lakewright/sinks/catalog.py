"""A persistent catalog of tables and views, stored in the warehouse itself so that no metastore is needed."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakewright.errors import MissingInputError
from lakewright.files import HadoopFileSystem
from lakewright.locations import read_table
from lakewright.operators.layout import union_all
from lakewright.sinks.versions import VersionLog
from lakewright.sinks.views import publish_view

SOURCE, TABLE, VIEW = "source", "table", "view"


class Entry(NamedTuple):
    """A catalog entry: the SQL of a VIEW, or the path of a TABLE (written by a job) or SOURCE (read by views)."""

    kind: str
    definition: str


class Catalog:
    """Catalog of the warehouse at `root`. Views are not materialized, so they reflect their underlying tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.qualified(root).rstrip("/")
        self._versions = VersionLog(self._files, f"{self.root}/_catalog")

    def _entries(self, version: int) -> dict[str, Entry]:
        return {
            name: Entry(*entry) for name, entry in self._versions.read(version).items()
        }

    def entries(self) -> dict[str, Entry]:
        """Return all entries by name, in the order they were first published."""
        return self._entries(self._versions.newest())

    def _portable(self, entry: Entry) -> Entry:
        """Convert a path under the root to a relative path, so that the warehouse can be moved or copied."""
        if entry.kind == VIEW:
            return entry
        path = self._files.qualified(entry.definition)
        return Entry(
            entry.kind,
            path.removeprefix(self.root) if path.startswith(f"{self.root}/") else path,
        )

    def publish(self, entries: Mapping[str, Entry]) -> None:
        """Atomically upsert entries, writing a new catalog version only if something changed."""
        if invalid_names := [name for name in entries if not name.isidentifier()]:
            raise ValueError(f"not plain names: {invalid_names}")
        version = self._versions.newest()
        current_entries = self._entries(version)
        updated_entries = current_entries | {
            name: self._portable(entry) for name, entry in entries.items()
        }
        if updated_entries != current_entries:
            self._versions.write(version + 1, updated_entries)

    def attach(self) -> dict[str, DataFrame]:
        """Register every entry as a temporary view in this session, using each table's current snapshot."""
        if not (entries := self.entries()):
            raise MissingInputError(f"nothing was published in {self.root}")
        models = {}
        views = {name: sql for name, (kind, sql) in entries.items() if kind == VIEW}
        for name, (_, location) in entries.items():
            self.spark.catalog.dropTempView(name)
            if name not in views:
                path = self.root + location if location.startswith("/") else location
                models[name] = publish_view(read_table(self.spark, path), name)
        # A view may depend on another that is not registered yet, so retry failed views on the next pass.
        while pending_views := [name for name in views if name not in models]:
            errors = []
            for name in pending_views:
                try:
                    models[name] = publish_view(self.spark.sql(views[name]), name)
                except AnalysisException as error:
                    errors.append(error)
            if len(errors) == len(pending_views):
                raise errors[0]
        return models

    def row_counts(self) -> DataFrame:
        """Return one row (model_name, kind, row_count) per table and view."""
        models, entries = self.attach(), self.entries()
        return union_all(
            models[name].selectExpr(
                f"'{name}' AS model_name", f"'{kind}' AS kind", "count(*) AS row_count"
            )
            for name, (kind, _) in entries.items()
            if kind != SOURCE
        )
