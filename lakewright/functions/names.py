"""Helpers for quoting column names and avoiding name collisions."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, treating dots and backticks literally."""
    return f"`{name.replace('`', '``')}`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
