"""Split validated rows into accepted and rejected. A row is rejected if its `reason` is not null."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lakewright.workspace import cached


def filter_accepted(judged: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return judged.filter("reason IS NULL")


def filter_rejected(judged: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return judged.filter("reason IS NOT NULL")


@contextmanager
def parsed_once(judged: DataFrame, raw: str) -> Iterator[DataFrame]:
    """Cache parsed rows while the accepted and rejected outputs are written, to avoid parsing twice.

    The `raw` input column is kept only for rejected rows, which roughly halves the cache size on the executors.
    """
    with cached(
        judged.withColumn(raw, when(col("reason").isNotNull(), col(raw)))
    ) as cached_df:
        yield cached_df
