"""Medallion models for trips: bronze (raw), silver (validated) and gold (aggregated)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from lakewright.functions.money import exact_sum
from lakewright.functions.times import micros_between, minutes_between, rounded_minutes
from lakewright.operators.ordered import nulls_last, with_rank
from lakewright.sources.tables import SourceTable

# The twenty source columns, followed by the month and year partition columns derived from the file path.
TAXI_TRIPS = SourceTable(
    "taxi_trips",
    """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint,
    trip_distance double, ratecodeid bigint, store_and_fwd_flag string, pulocationid bigint, dolocationid bigint,
    payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double,
    cbd_congestion_fee double, month int, year int
    """,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FILE_MONTH = ("year", "month")
ROUTE = ("pulocationid", "dolocationid")
GOLD_KEYS = ("vendorid", "pulocationid", "payment_type")

# Exclusive lower bounds for the High and Medium fare categories. All other fares are Low.
HIGH_FARE = 50
MEDIUM_FARE = 20


def is_silver() -> Column:
    """Return a predicate for valid trips: positive distance and fare. Evaluates to null if validity is unknown."""
    return (col("trip_distance") > 0) & (col("fare_amount") > 0)


def trip_micros() -> Column:
    """Return the trip duration in microseconds."""
    return micros_between(col(PICKUP), col(DROPOFF))


def trip_minutes() -> Column:
    """Return the unrounded trip duration in minutes."""
    return minutes_between(col(PICKUP), col(DROPOFF))


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Filter to valid trips and add duration, fare category and date. Supports streaming DataFrames."""
    fare = col("fare_amount")
    return bronze.filter(is_silver()).withColumns(
        {
            "trip_duration_minutes": rounded_minutes(trip_micros()),
            "fare_category": when(fare > HIGH_FARE, "High")
            .when(fare > MEDIUM_FARE, "Medium")
            .otherwise("Low"),
            "trip_date": col(PICKUP).cast("date"),
        }
    )


def filter_known_routes(silver: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zones."""
    return silver.filter(
        col("pulocationid").isNotNull() & col("dolocationid").isNotNull()
    )


def gold_trips(silver: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Aggregate trip count, average distance, total fares and total tips by `keys`."""
    return finalize_aggregates(partial_aggregates(silver, keys), keys)


def partial_aggregates(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute additive gold aggregates for incremental merges, keeping distance as a sum rather than an average."""
    return silver.groupBy(*keys).agg(
        count("*").alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tip"),
    )


def finalize_aggregates(
    totals: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Compute the final gold metrics from the output of `partial_aggregates`, keeping `extra_cols`."""
    avg_distance = (col("total_distance") / col("trip_count")).alias(
        "avg_trip_distance"
    )
    return totals.select(
        *keys, "trip_count", avg_distance, "total_fare", "total_tip", *extra_cols
    )


def ranked_gold(silver: DataFrame) -> DataFrame:
    """Rank gold aggregates by fare revenue, with totals exact to the cent. Break ties by key, nulls last."""
    totals = silver.groupBy(*GOLD_KEYS).agg(
        count("*").alias("trip_count"),
        avg("trip_distance").alias("avg_trip_distance"),
        exact_sum("fare_amount").alias("total_fare"),
        exact_sum("tip_amount").alias("total_tip"),
    )
    return with_rank(
        totals,
        "fare_rank",
        struct(-col("total_fare"), *[nulls_last(key) for key in GOLD_KEYS]),
    )
