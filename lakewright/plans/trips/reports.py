"""Trip demand reports. Each aggregates the trips first, so window functions only run on aggregated rows."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    split,
    struct,
    unix_date,
    when,
)

from lakewright.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    to_epoch_micros,
    floor_div,
    from_epoch_micros,
    utc_date,
)
from lakewright.operators.quantiles import estimated_quantiles
from lakewright.plans.trips.layers import (
    DROPOFF,
    PICKUP,
    ROUTE,
    filter_known_routes,
    trip_micros,
    trip_minutes,
)
from lakewright.session import get_shuffle_parallelism


def daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate trips, fares and mean duration per day and fare category, with daily share and rolling 7-day count."""
    daily_totals = (
        silver.filter(col(PICKUP).isNotNull())
        .groupBy("trip_date", "fare_category")
        .agg(
            count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_fare"),
            avg(when(col(DROPOFF) >= col(PICKUP), trip_minutes())).alias("avg_minutes"),
        )
    )
    rolling_7d_window = (
        Window.partitionBy("fare_category")
        .orderBy(unix_date("trip_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumns(
        {
            "day_share": col("trip_count")
            / F.sum("trip_count").over(Window.partitionBy("trip_date")),
            "trips_7d": F.sum("trip_count").over(rolling_7d_window),
        }
    )


def top_routes(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent destinations per pickup zone, with their share of the zone's trips."""
    route_stats = (
        filter_known_routes(silver)
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("avg_fare"),
            avg("trip_distance").alias("avg_distance"),
        )
    )
    zone_window = Window.partitionBy("pulocationid")
    return route_stats.select(
        "pulocationid",
        row_number()
        .over(zone_window.orderBy(desc("trip_count"), "dolocationid"))
        .alias("route_rank"),
        "dolocationid",
        "trip_count",
        (col("trip_count") / F.sum("trip_count").over(zone_window)).alias("zone_share"),
        "avg_fare",
        "avg_distance",
    ).filter(col("route_rank") <= top_n)


def _concurrency_deltas(silver: DataFrame) -> DataFrame:
    """Compute the net change in active trips per vendor and timestamp, with each day starting from zero.

    A trip that spans midnight has no end event on its first day and gets a new start event at midnight.
    """

    def make_event(epoch_micros: Column, delta: int) -> Column:
        return struct(epoch_micros.alias("at"), lit(delta).alias("change"))

    start, end = col("start"), col("end")
    midnight = end - pmod(end, lit(MICROS_PER_DAY))
    events = array(
        make_event(start, 1),
        make_event(when((start < midnight) & (midnight < end), midnight), 1),
        make_event(when(midnight < end, end), -1),
    )
    return (
        silver.filter(trip_micros().between(1, MICROS_PER_DAY))
        .select(
            "vendorid",
            to_epoch_micros(col(PICKUP)).alias("start"),
            to_epoch_micros(col(DROPOFF)).alias("end"),
        )
        .select("vendorid", inline(events))
        .filter(col("at").isNotNull())
        .groupBy("vendorid", "at")
        .agg(F.sum("change").alias("change"))
    )


def peak_concurrency(silver: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and day, and when that peak was first reached.

    Partitioning by vendor and day can be heavily skewed, so the sweep line runs per minute first. Each minute is
    reduced to its net change and local peak, and the daily peak is derived from at most 1,440 of these rows.
    """
    minute_window = Window.partitionBy("vendorid", "minute").orderBy("at")
    minute_stats = (
        _concurrency_deltas(silver)
        .withColumn("minute", floor_div(col("at"), MICROS_PER_MINUTE))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("vendorid", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            max_by("at", struct("level", -col("at"))).alias("at"),
        )
    )
    day_window = Window.partitionBy("vendorid", "service_date").orderBy("minute")
    return (
        minute_stats.withColumn("service_date", utc_date(col("at")))
        .withColumn(
            "level", col("level") + F.sum("change").over(day_window) - col("change")
        )
        .groupBy("vendorid", "service_date")
        .agg(
            F.max("level").alias("peak_trips"),
            from_epoch_micros(max_by("at", struct("level", -col("at")))).alias(
                "peak_at"
            ),
        )
    )


def duration_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trip duration in seconds per pickup zone."""
    duration_seconds = trip_micros() / MICROS_PER_SECOND
    quantile_exprs = estimated_quantiles(
        duration_seconds, p50_seconds=0.5, p90_seconds=0.9, p99_seconds=0.99
    )
    valid_trips = silver.filter(col(DROPOFF) >= col(PICKUP))
    return valid_trips.groupBy("pulocationid").agg(
        count("*").alias("trip_count"), *quantile_exprs
    )


def frequent_routes(silver: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find all routes with at least `min_support` of the trips, and none below half that, in one fixed-memory pass.

    A frequent-items sketch with m counters has an error of at most 3.5/m of all trips, regardless of row order. It is
    sized to keep this below a quarter of `min_support`. Partial sketches are merged in two stages so that no single
    task receives them all.
    """
    num_counters = math.ceil(16 / min_support)
    merge_bucket = pmod(
        spark_partition_id(), lit(get_shuffle_parallelism(silver.sparkSession))
    )
    partial_sketches = (
        filter_known_routes(silver)
        .select(concat_ws(" ", *ROUTE).alias("route"), merge_bucket.alias("lot"))
        .groupBy("lot")
        .agg(
            expr(f"approx_top_k_accumulate(route, {num_counters})").alias("sketch"),
            count("*").alias("trips"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark fails when combining zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("trips").alias("total_trips"),
    )
    zone_ids = split("item", " ").cast("array<bigint>")
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {num_counters})")),
            "total_trips",
        )
        .filter(col("count") >= col("total_trips") * (0.75 * min_support))
        .select(
            zone_ids[0].alias("pulocationid"),
            zone_ids[1].alias("dolocationid"),
            col("count").alias("trip_estimate"),
            "total_trips",
        )
    )
