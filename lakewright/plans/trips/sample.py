"""Reproducible, weighted stratified sampling of silver trips for quick test runs of the marts."""

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    xxhash64,
)

from lakewright.operators.quantiles import with_cumulative_weight
from lakewright.plans.trips.layers import FILE_MONTH, PICKUP
from lakewright.workspace import store

STRATUM_KEYS = (*FILE_MONTH, "fare_category")
SAMPLED_COLUMNS = (
    "vendorid",
    PICKUP,
    "pulocationid",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "tip_amount",
)
SAMPLE_HASH_BITS = 62


def _with_file_position(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return `df` and its file name and row index columns, materializing it first if it has no file metadata."""
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return _with_file_position(store(df).rows)
    return df, [file_metadata["file_name"], file_metadata["row_index"]]


def stratified_sample(
    silver: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Sample exactly `fraction` of each file month and fare category, rounded up, and add sampling weights.

    Each trip is hashed on the seed, its values and its position in its Parquet file, and the lowest hashes are
    selected. The sample is therefore independent of partitioning and stable across task retries. Row counts per
    hash bin determine which bins are included in full. Bins halve in width toward the expected cutoff, so the
    boundary bin, which must be ranked, is small. Little more than the sample itself is shuffled.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    columns = [*STRATUM_KEYS, *SAMPLED_COLUMNS]
    trips, row_position = _with_file_position(silver.select(columns))
    row_hash = shiftrightunsigned(
        xxhash64(lit(seed), *columns, *row_position), 64 - SAMPLE_HASH_BITS
    )
    cutoff_offset = col("ticket") - int(fraction * 2**SAMPLE_HASH_BITS)
    hashed = trips.select(*columns, row_hash.alias("ticket"))
    hashed = hashed.withColumn(
        "bin", (signum(cutoff_offset) * log2(F.abs(cutoff_offset) + 1)).cast("int")
    )

    # There are only three boundary rows per month, so they are small enough to broadcast.
    sample_size = ceil(col("total") * lit(Decimal(str(fraction)))).cast("bigint")
    rows_needed = sample_size - (col("through") - col("count"))
    boundary_bins = (
        with_cumulative_weight(
            hashed.groupBy(*STRATUM_KEYS, "bin").count(),
            STRATUM_KEYS,
            col("bin"),
            col("count"),
        )
        .filter(rows_needed.between(1, col("count")))
        .select(
            *STRATUM_KEYS,
            col("total").alias("stratum_rows"),
            (col("total") / sample_size).alias("weight"),
            col("bin").alias("border_bin"),
            rows_needed.alias("from_border"),
        )
    )
    row_position = row_number().over(
        Window.partitionBy(*STRATUM_KEYS, "bin").orderBy("ticket")
    )
    return (
        hashed.join(broadcast(boundary_bins), list(STRATUM_KEYS))
        .filter("bin <= border_bin")
        .withColumn("place", row_position)
        .filter("bin < border_bin OR place <= from_border")
        .select(*STRATUM_KEYS, "stratum_rows", "weight", *SAMPLED_COLUMNS)
    )
