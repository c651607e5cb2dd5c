"""Exact quantiles computed from value counts, so that no task has to hold all rows of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from lakewright.functions.times import floor_div

# Limits the relative rank error of `percentile_approx` to 0.05%.
SKETCH_ACCURACY = 2000


def with_cumulative_weight(
    counts: DataFrame, keys: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Add `through`, the cumulative weight up to and including each value, and the group's `total` weight.

    Intended for low-cardinality values, such as days or cents, where `counts` has few rows per group regardless of
    input size. For other values, compute the same two columns with `ordered.with_window_measures`.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    return counts.withColumns(
        {
            "through": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile_position(percent: int) -> Column:
    """Return the 1-based nearest rank for `percent` of the group's `total`. 50 gives the lower median's rank."""
    return floor_div(col("total") * percent + 99, 100)


def value_at(value: Column, rank: Column) -> Column:
    """Return an aggregate for the value at `rank` in ascending order. Requires the cumulative weight `through`."""
    return F.min(when(col("through") >= rank, value))


def lower_medians(
    df: DataFrame, keys: Sequence[str], value: Column, min_rows: int = 1
) -> DataFrame:
    """Compute the exact lower `median` of a non-null, low-cardinality value per group of at least `min_rows` rows."""
    counts = df.groupBy(*keys, value.alias("value")).count()
    eligible_df = with_cumulative_weight(
        counts, keys, col("value"), col("count")
    ).filter(col("total") >= min_rows)
    return eligible_df.groupBy(*keys).agg(
        value_at(col("value"), percentile_position(50)).alias("median")
    )


def estimated_quantiles(value: Column, **quantiles: float) -> list[Column]:
    """Return one approximate aggregate per named quantile, all computed from a single mergeable sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
