"""A table that streaming or scheduled jobs append to and that consumers can read incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakewright.files import escape_glob
from lakewright.sinks.snapshot_table import ADDED, SnapshotTable
from lakewright.sources.tables import create_file_stream_reader


class AppendTable(SnapshotTable):
    """A table whose loads can be read individually or streamed, even after compaction, until retention removes them."""

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read all committed loads, or only `load_id` if given."""
        if load_id is None:
            return super().read()
        version = self._version_of(load_id)
        return self._read(version.folders if version else [], self.schema())

    def stream(self, schema: StructType | None = None) -> DataFrame:
        """Stream rows as they are appended, so the table can emulate a topic. Columns missing from the table are null.

        As with a topic, delivery is at-least-once: files from a write attempt interrupted mid-commit are also read.
        """
        reader = create_file_stream_reader(self.spark).schema(schema or self.schema())
        return reader.parquet(f"{escape_glob(self.path)}/data/{ADDED}-*")
