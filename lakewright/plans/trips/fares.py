"""Detect refunded fares and per-route fare outliers, which pass data quality checks but still distort revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit

from lakewright.functions.money import to_cents, from_cents
from lakewright.operators.joins import lookup_join
from lakewright.operators.prefilter import bloom_prefilter
from lakewright.operators.quantiles import (
    with_cumulative_weight,
    percentile_position,
    value_at,
)
from lakewright.plans.trips.layers import (
    DROPOFF,
    PICKUP,
    ROUTE,
    is_silver,
    filter_known_routes,
)
from lakewright.workspace import store

TRIP_MATCH_KEYS = ("vendorid", PICKUP, DROPOFF, *ROUTE)
MIN_ROUTE_TRIPS = 5
OUTLIER_MAD_THRESHOLD = 5
MIN_MAD_CENTS = 100


def _refunded_trips(bronze: DataFrame) -> DataFrame:
    """Count `charges`, `refunds` and `silver_charges` for each trip and fare (`cents`) that has a refund.

    Refunds are rare, so a Bloom filter drops most non-matching charges at the scan. Charges and refunds are unioned
    and counted rather than joined, which avoids a many-to-many join on duplicate trips.
    """
    keys = [*TRIP_MATCH_KEYS, "cents"]
    fare_cents = F.abs(to_cents("fare_amount")).alias("cents")
    refunds = store(
        bronze.filter("fare_amount < 0")
        .select(*TRIP_MATCH_KEYS, fare_cents)
        .filter("cents > 0")
    )
    charges = bronze.filter("fare_amount > 0").select(
        *TRIP_MATCH_KEYS, fare_cents, is_silver().eqNullSafe(True).alias("in_silver")
    )
    return (
        bloom_prefilter(charges, refunds, keys)
        .unionByName(refunds.rows, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.count("in_silver").alias("charges"),
            count_if(col("in_silver").isNull()).alias("refunds"),
            count_if("in_silver").alias("silver_charges"),
        )
        .filter("refunds > 0")
    )


def match_refunds(bronze: DataFrame) -> DataFrame:
    """Match refunds to charges by trip and fare, returning one row per group that has a refund."""
    matched_count = least("charges", "refunds")
    return _refunded_trips(bronze).select(
        *TRIP_MATCH_KEYS,
        from_cents(col("cents"), 18).alias("fare"),
        "charges",
        "refunds",
        matched_count.alias("matched"),
        (col("refunds") - matched_count).alias("unmatched_refunds"),
        from_cents(matched_count * col("cents")).alias("cancelled_fare"),
    )


def net_revenue(bronze: DataFrame) -> DataFrame:
    """Return gross fares (as reported in gold) and fares net of refunds per vendor and pickup zone."""
    keys = ["vendorid", "pulocationid"]
    refunded_count = least("silver_charges", "refunds")
    charges = bronze.filter(is_silver()).select(
        *keys, to_cents("fare_amount").alias("gross"), lit(0), lit(0)
    )
    refunds = _refunded_trips(bronze).select(
        *keys, lit(None), refunded_count, refunded_count * col("cents")
    )
    return (
        charges.union(refunds)
        .toDF(*keys, "gross", "refunded_trips", "refunded")
        .groupBy(keys)
        .agg(
            F.count("gross").alias("trip_count"),
            F.sum("refunded_trips").alias("refunded_trips"),
            from_cents(F.sum("gross")).alias("gross_fare"),
            from_cents(F.sum("refunded")).alias("refunded_fare"),
            from_cents(F.sum("gross") - F.sum("refunded")).alias("net_fare"),
        )
        .filter("trip_count > 0")
    )


def route_fare_stats(silver: DataFrame) -> DataFrame:
    """Compute each route's exact `median` fare and median absolute deviation (`spread`) in cents from fare counts."""
    fare_cents, count = col("cents"), col("count")
    fare_counts = (
        filter_known_routes(silver)
        .groupBy(*ROUTE, to_cents("fare_amount").alias("cents"))
        .count()
    )
    median = value_at(fare_cents, percentile_position(50)).over(
        Window.partitionBy(*ROUTE)
    )
    with_median = (
        with_cumulative_weight(fare_counts, ROUTE, fare_cents, count)
        .filter(col("total") >= MIN_ROUTE_TRIPS)
        .withColumn("median", median)
    )
    deviation = F.abs(fare_cents - col("median"))
    return (
        with_cumulative_weight(with_median, ROUTE, deviation, count)
        .groupBy(*ROUTE, "median")
        .agg(
            value_at(deviation, percentile_position(50)).alias("spread"),
            F.sum(count).alias("route_trips"),
        )
    )


def fare_outliers(silver: DataFrame) -> DataFrame:
    """Return trips whose fare is more than five median absolute deviations from the route median."""
    trips = lookup_join(filter_known_routes(silver), route_fare_stats(silver), ROUTE)
    fare_cents = to_cents("fare_amount")
    max_deviation = OUTLIER_MAD_THRESHOLD * greatest("spread", lit(MIN_MAD_CENTS))
    return trips.filter(F.abs(fare_cents - col("median")) > max_deviation).select(
        *ROUTE,
        "vendorid",
        PICKUP,
        "trip_distance",
        from_cents(fare_cents, 18).alias("fare"),
        from_cents(col("median"), 18).alias("median_fare"),
        from_cents(col("spread"), 18).alias("fare_spread"),
        "route_trips",
    )
