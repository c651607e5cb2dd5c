"""Sinks with idempotent, atomic writes. None of them deletes files."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """A destination for appended rows: a directory, a database table or a topic."""

    def append(self, rows: DataFrame, load: str) -> bool:
        """Append `rows` under the load ID `load`. Return False without writing if that load is already committed."""
