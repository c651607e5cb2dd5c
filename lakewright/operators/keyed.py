"""Reduce a DataFrame to one row per key. Map-side partial aggregation keeps hot keys from causing skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def _select_row_per_key(
    selector: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggs
    ]
    selected_row = selector(struct(*value_cols), struct(*order_by)).alias("_picked")
    grouped_df = rows.groupBy(*keys).agg(
        selected_row, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return grouped_df.select(*keys, "_picked.*", *aggs)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, with the aggregates `aggs` computed over all rows of the key."""
    return _select_row_per_key(min_by, rows, keys, order_by, aggs)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with the aggregates `aggs` computed over all rows of the key."""
    return _select_row_per_key(max_by, rows, keys, order_by, aggs)
