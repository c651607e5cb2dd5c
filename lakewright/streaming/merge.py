"""Streaming aggregations that use the result table as their state.

Spark's state store needs a watermark to stay bounded, and watermarks drop late rows. These jobs must count every
row however late it arrives, so each micro-batch is aggregated independently and merged into the target table.
Executors hold no state between batches.
"""

from pyspark.sql import DataFrame

from lakewright.sinks.merged_table import MergedTable
from lakewright.sinks.snapshot_table import Transform
from lakewright.sources.tables import create_local_df
from lakewright.streaming.runner import RunPolicy, run_stream


def merge_stream(
    stream: DataFrame, table: MergedTable, aggregate: Transform, policy: RunPolicy
) -> DataFrame:
    """Incrementally maintain `table` as the result of `aggregate` over all input so far, and return its contents.

    The checkpoint is stored in the table's directory, so the two are moved, copied and dropped together.
    """

    def merge_batch(batch_df: DataFrame, load: str) -> None:
        table.merge_batch(aggregate(batch_df), load)

    run_stream(stream, merge_batch, f"{table.stored.path}/_checkpoint", policy)
    if not table.stored.exists():
        table.create(aggregate(create_local_df(stream.sparkSession, [], stream.schema)))
    return table.read()
