"""Zone network analytics: PageRank, shortest travel times, demand clustering and forecasting."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from lakewright.operators.graphs import page_rank, shortest_paths
from lakewright.operators.kmeans import k_means
from lakewright.operators.quantiles import lower_medians
from lakewright.plans.trips.layers import DROPOFF, PICKUP, ROUTE, filter_known_routes
from lakewright.workspace import store

MAX_LEG_SECONDS = 3 * 3600
MIN_LEG_TRIPS = 3
MIN_PROFILE_TRIPS = 20
DAY_QUARTERS = 4
RECENT_WEEKS = 4
# Above this trip count, a zone's own weekly pattern gets more weight than the network-wide pattern.
MIN_WEEKLY_PATTERN_TRIPS = 200


def compute_zone_pagerank(silver_df: DataFrame) -> DataFrame:
    """Compute each zone's PageRank: its long-run share of stops for a cab that always picks up where it dropped off."""
    edges_df = (
        filter_known_routes(silver_df)
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges_df).toDF("zone_id", "pickups", "dropoffs", "score")


def compute_median_leg_durations(silver_df: DataFrame) -> DataFrame:
    """Compute the exact `median` duration in whole seconds for each inter-zone route with enough plausible trips."""
    duration_seconds = (col(DROPOFF) - col(PICKUP)).cast("bigint")
    valid_df = silver_df.filter("pulocationid <> dolocationid").filter(
        duration_seconds.between(1, MAX_LEG_SECONDS)
    )
    return lower_medians(valid_df, ROUTE, duration_seconds, MIN_LEG_TRIPS)


def compute_shortest_travel_times(silver_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, including pairs with few or no direct trips."""
    paths_df = shortest_paths(
        compute_median_leg_durations(silver_df).toDF("source", "target", "cost")
    )
    return paths_df.toDF("from_zone", "to_zone", "travel_seconds", "legs")


def cluster_zones_by_demand(silver_df: DataFrame) -> DataFrame:
    """Group pickup zones into four k-means clusters by hourly trip share, seeded by the busiest quarter of the day."""
    hourly_df = (
        silver_df.filter(col("pulocationid").isNotNull() & col(PICKUP).isNotNull())
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
    )
    zones_df = hourly_df.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    counts = transform(
        sequence(lit(0), lit(23)), lambda hour: coalesce(col("by_hour")[hour], lit(0))
    )
    quarter_totals = transform(
        sequence(lit(0), lit(DAY_QUARTERS - 1)),
        lambda quarter: aggregate(
            F.slice(counts, quarter * 6 + 1, 6), lit(0.0), lambda acc, x: acc + x
        ),
    )
    profiles_df = zones_df.filter(col("trip_count") >= MIN_PROFILE_TRIPS).select(
        "pulocationid",
        "trip_count",
        transform(counts, lambda count: count / col("trip_count")).alias("profile"),
        array_position(quarter_totals, array_max(quarter_totals)).alias(
            "busiest_quarter"
        ),
    )
    clustered_df = k_means(
        store(profiles_df).rows, "profile", 24, DAY_QUARTERS, col("busiest_quarter")
    )
    return clustered_df.selectExpr(
        "pulocationid",
        "trip_count",
        "cluster AS cluster_no",
        "distance AS centre_distance",
    )


def forecast_demand(
    silver_df: DataFrame, train_start: date, train_end: date, days_ahead: int
) -> DataFrame:
    """Forecast daily pickups per zone for `days_ahead` days after the training period, `train_start` to `train_end`.

    The forecast is the product of the network's recent weekly trip count, the zone's long-run share of trips and
    the weekday's share of the zone's weekly trips. The result also includes the actual count and a seasonal naive
    baseline: the count on the same weekday in the last training week.
    """
    trip_date = col("trip_date")
    count = col("count")
    forecast_end = train_end + timedelta(days_ahead)
    age_days = datediff(lit(train_end), trip_date)
    train_days = (train_end - train_start).days + 1
    recent_days = min(7 * RECENT_WEEKS, train_days)
    weekday_counts = Counter(
        (train_start + timedelta(offset)).weekday() for offset in range(train_days)
    )

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def weekday_mean(weekday: int) -> Column:
        return sum_trips_if((age_days >= 0) & (F.weekday(trip_date) == weekday)) / max(
            weekday_counts[weekday], 1
        )

    trips_df = silver_df.filter(
        col("pulocationid").isNotNull() & trip_date.between(train_start, forecast_end)
    )
    zones_df = (
        trips_df.groupBy("pulocationid", trip_date)
        .count()
        .groupBy("pulocationid")
        .agg(
            sum_trips_if(age_days >= 0).alias("trips"),
            sum_trips_if(age_days.between(0, recent_days - 1)).alias("recent"),
            array(*map(weekday_mean, range(7))).alias("week"),
            map_from_entries(
                collect_list(when(age_days < 7, struct(trip_date, count)))
            ).alias("by_day"),
        )
    )
    zone_stats = store(
        zones_df.filter("trips > 0"),
        trips=F.sum("trips"),
        recent=F.sum("recent"),
        **{f"weekday_{weekday}": F.sum(col("week")[weekday]) for weekday in range(7)},
    )
    network_totals = {name: value or 0 for name, value in zone_stats.measures.items()}

    def weekday_share(profile: Column) -> Column:
        return get(profile, F.weekday(trip_date)) / aggregate(
            profile, lit(0.0), lambda acc, x: acc + x
        )

    def trip_count_on(day: Column) -> Column:
        return coalesce(col("by_day")[day], lit(0))

    zone_trips = col("trips")
    zone_weight = zone_trips / (zone_trips + MIN_WEEKLY_PATTERN_TRIPS)
    network_profile = lit(
        [float(network_totals[f"weekday_{weekday}"]) for weekday in range(7)]
    )
    blended_share = zone_weight * weekday_share(col("week")) + (
        1 - zone_weight
    ) * weekday_share(network_profile)
    weekly_trips = (
        zone_trips
        / network_totals["trips"]
        * (network_totals["recent"] * 7 / recent_days)
    )
    forecast_dates = sequence(lit(train_end + timedelta(1)), lit(forecast_end))
    return zone_stats.rows.withColumn("trip_date", explode(forecast_dates)).select(
        "pulocationid",
        "trip_date",
        trip_count_on(trip_date).alias("actual_trips"),
        trip_count_on(date_sub(lit(train_end), pmod(age_days, lit(7)))).alias(
            "baseline_trips"
        ),
        (weekly_trips * blended_share).alias("forecast_trips"),
    )
