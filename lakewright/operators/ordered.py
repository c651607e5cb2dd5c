"""Window functions that scale to groups of any size.

A plain window sorts a whole group in one task. Here `assign_slices` splits large groups into consecutive slices, and
`with_window_measures` evaluates the window per slice, then combines the result with one-row summaries of the group's
other slices:

    changes = assign_slices(changes, ["id"], F.col("lsn"))
    with_window_measures(changes, ["id"], name_before=lag_value(F.col("name")), change_no=running_sum(F.lit(1)))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakewright.operators.joins import broadcast_if_small
from lakewright.operators.layout import with_column_evaluated_once
from lakewright.session import get_shuffle_parallelism
from lakewright.workspace import store

SLICES_PER_TASK = 8
MIN_SLICE_ROWS = 200
MAX_SLICES = 65_536


@dataclass(frozen=True)
class WindowMeasure:
    """A window function in four steps: evaluate per slice, summarize each slice, evaluate across summaries, combine."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    value_struct = struct(value.alias("value"))
    return WindowMeasure(
        within=lambda window: offset_fn(value_struct).over(window),
        summary=boundary_agg(value_struct, "_order"),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda in_slice, cross_slice: coalesce(in_slice, cross_slice)["value"],
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return a measure for the value in the group's previous row, like `lag`."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the value in the group's next row, like `lead`."""
    return _offset_measure(value, lead, min_by)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the group's cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda in_slice, cross_slice: in_slice + coalesce(cross_slice, lit(0)),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda in_slice, cross_slice: coalesce(cross_slice, in_slice),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over the group's preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    stored: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add `_order` and `_slice` for `with_window_measures`. `order_by` must be non-null and unique within a group.

    The input is read three times, so it is first materialized in the shared directory unless already `stored`.
    A row starts a new slice if its hash is in the lowest 1/`slice_rows` of the range. This needs no sort, is
    deterministic across task retries, and by default keeps the number of boundaries near a fixed multiple of the
    task count regardless of row count. The boundaries are measured, and broadcast unless the sort keys are very large.
    """
    if stored:
        row_count = rows.count()
    else:
        table = store(rows)
        rows, row_count = table.rows, table.row_count
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_parallelism(rows.sparkSession), MAX_SLICES
    )
    slice_rows = slice_rows or max(row_count // num_slices, MIN_SLICE_ROWS)

    rows = rows.withColumns({"_order": order_by, "_group": xxhash64(*keys)})
    is_boundary = (
        shiftrightunsigned(xxhash64("_group", "_order"), 2) < 2**62 // slice_rows
    )
    boundaries = (
        rows.filter(is_boundary)
        .groupBy("_group")
        .agg(sort_array(collect_set("_order")).alias("_cuts"))
    )
    rows = rows.join(
        broadcast_if_small(store(boundaries.withColumn("_slice", lit(0)))),
        "_group",
        "left",
    )

    # Binary search for the number of boundaries at or before the row. Groups without boundaries keep a null slice.
    for power in reversed(range((2 * row_count // slice_rows).bit_length())):
        candidate_slice = col("_slice") + 2**power
        boundary_reached = get("_cuts", candidate_slice - 1) <= col("_order")
        rows = rows.withColumn(
            "_slice", when(boundary_reached, candidate_slice).otherwise(col("_slice"))
        )
    # If inlined into a filter on `_slice`, the search expression would triple in size with each step.
    return with_column_evaluated_once(rows, "_slice", col("_slice")).drop(
        "_group", "_cuts"
    )


def with_window_measures(
    rows: DataFrame, keys: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure to the output of `assign_slices`. Further calls on the result reuse its shuffle.

    Summaries are shuffled to the partitions that hold their slices, so even large ones are never broadcast.
    """
    slice_key = struct(*keys, "_slice").alias("_place")
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_cols = {
        f"_{name}": measure.across(col(f"_{name}"), summary_window)
        for name, measure in measures.items()
    }
    summaries = (
        rows.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*[measure.summary.alias(f"_{name}") for name, measure in measures.items()])
        .withColumns(cross_slice_cols)
        .select(slice_key, *cross_slice_cols)
    )
    slice_window = Window.partitionBy("_place").orderBy("_order")
    return (
        (rows if "_place" in rows.columns else rows.select("*", slice_key))
        .withColumns(
            {name: measure.within(slice_window) for name, measure in measures.items()}
        )
        .join(summaries.hint("shuffle_hash"), "_place", "left")
        .withColumns(
            {
                name: measure.combine(col(name), col(f"_{name}"))
                for name, measure in measures.items()
            }
        )
        .drop(*cross_slice_cols)
    )


def with_rank(rows: DataFrame, name: str, order_by: Column) -> DataFrame:
    """Add a global 1-based row number by a unique `order_by`, avoiding a single-partition sort."""
    sliced_df = assign_slices(rows.withColumn("_all", lit(0)), ["_all"], order_by)
    return with_window_measures(
        sliced_df, ["_all"], **{name: running_sum(lit(1))}
    ).select(name, *rows.columns)


def nulls_last(column: str) -> Column:
    """Return a field for a struct sort key that sorts `column` ascending with nulls last."""
    return struct(
        col(column).isNull().alias("is_null"), col(column).alias("value")
    ).alias(column)
