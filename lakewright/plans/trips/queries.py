"""Trip job entry points. Each reads a directory of source tables and writes any output to a new workspace directory.

`year` and `month` always refer to a trip's source file, regardless of its pickup time. Trips have no primary key, so
identical rows count as separate trips. A null vendor, zone or payment type forms its own group.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans import RUN_TIME
from lakewright.plans.trips import (
    fares,
    listing,
    loading,
    marts,
    predictions,
    quality,
    reports,
    sample,
    upkeep,
    zones,
)
from lakewright.plans.trips.lake import TripLake
from lakewright.plans.trips.lakehouse import Lakehouse
from lakewright.plans.trips.layers import (
    DROPOFF,
    FILE_MONTH,
    PICKUP,
    TAXI_TRIPS,
    ranked_gold,
    silver_trips,
)
from lakewright.plans.trips.months import Month, rows_per_month
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.workspace import new_scratch_path

RUN_DATE = RUN_TIME.date()
LATEST_MONTH = Month.expected_on(RUN_DATE)
INGEST_DATES = (
    date(2025, 1, 15),
    date(2025, 6, 15),
    date(2025, 7, 15),
    date(2025, 7, 20),
    date(2025, 8, 15),
)
HOME_BUCKET = "lake"


def _read_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_trips(TAXI_TRIPS.read(spark, tables_dir))


def _new_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(
        TripLake(spark, new_scratch_path(spark, "lake")),
        new_scratch_path(spark, "lakehouse"),
    )


def trip_month_ingest(
    spark: SparkSession, tables_dir: str, run_dates: Sequence[date] = INGEST_DATES
) -> DataFrame:
    """Run the monthly ingest against a new lake for each run date and report the outcomes.

    Each run targets the month two months earlier and reports 'loaded', 'up_to_date' or 'not_published', along with
    the number of rows written and the lake's total row count afterwards.
    """
    return loading.ingest_on(
        run_dates,
        TAXI_TRIPS.read(spark, tables_dir),
        TripLake(spark, new_scratch_path(spark, "lake")),
    )


def trip_bronze_month(
    spark: SparkSession, tables_dir: str, year: str = "2025", month: str = "05"
) -> DataFrame:
    """Land all trips, build bronze for the default month, then overwrite it with the requested month.

    Returns bronze with exactly that month's rows, including invalid ones. Nothing remains from the first build.
    """
    lakehouse = _new_lakehouse(spark)
    lakehouse.lake.write(TAXI_TRIPS.read(spark, tables_dir))
    lakehouse.build_bronze()
    return lakehouse.build_bronze(year, month)


def trip_lakehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all trips, build and validate the layers for the default month, and return gold.

    Gold holds the trip count, mean distance, total fares and total tips per vendor, pickup zone and payment type.
    Failed checks are logged and stored but do not block the pipeline.
    """
    lakehouse = _new_lakehouse(spark)
    lakehouse.lake.write(TAXI_TRIPS.read(spark, tables_dir))
    return lakehouse.run()["gold"].drop(*FILE_MONTH)


def trip_monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return gold after a June refresh, a July run that stops after ingestion, and a refresh the next day.

    The last run finds July's target month already ingested and only rebuilds the layers, so gold covers just that month.
    """
    lakehouse = _new_lakehouse(spark)
    published_trips = TAXI_TRIPS.read(spark, tables_dir)
    lakehouse.refresh(date(2025, 6, 15), published_trips)
    loading.ingest_month(date(2025, 7, 15), published_trips, lakehouse.lake)
    return lakehouse.refresh(date(2025, 7, 16), published_trips)


def trip_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid trips for all months to silver, adding duration, fare category and trip date.

    A trip is valid if its distance and fare are positive. Duration is in minutes, rounded to two decimals, and may be
    negative. The category is High for fares above 50, Medium above 20, and Low otherwise.
    """
    return SnapshotTable(spark, new_scratch_path(spark, "silver_trips")).replace(
        _read_silver(spark, tables_dir)
    )


def trip_gold_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank combinations of vendor, pickup zone and payment type by fare revenue across all months.

    Totals are summed in integer cents, so the ranking is deterministic.
    """
    return ranked_gold(_read_silver(spark, tables_dir))


def trip_gold_incremental(
    spark: SparkSession, tables_dir: str, resent: Month = Month(2025, 4)
) -> DataFrame:
    """Load the daily mart in four batches: the months before `resent`, `resent`, later months, and `resent` again.

    Late-arriving trips are merged into their original trip dates and the duplicate batch is skipped, so the result
    matches a full rebuild.
    """
    trips = TAXI_TRIPS.read(spark, tables_dir)
    months = list(rows_per_month(trips))
    earlier = [month for month in months if month < resent]
    later = [month for month in months if month > resent]
    mart = marts.DailyMart(spark, new_scratch_path(spark, "daily_mart"))
    for batch_months in (earlier, [resent], later, [resent]):
        mart.load(trips, batch_months)
    return mart.read()


def trip_stream_zone_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the trip stream into demand per pickup zone over one-hour sliding windows.

    The slide interval is 30 minutes, so each silver trip with a pickup time and zone falls into two windows.
    """
    return marts.stream_zone_windows(
        TAXI_TRIPS.stream(spark, tables_dir), new_scratch_path(spark, "zone_windows")
    )


def trip_late_row_refiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repartition all trips by pickup month and report row counts per file month and pickup month.

    The status is 'on_time', 'moved' (to another published month) or 'set_aside' (quarantined).
    """
    quarantine = SnapshotTable(spark, new_scratch_path(spark, "undatable_trips"))
    return upkeep.repartition_by_pickup_month(
        TAXI_TRIPS.read(spark, tables_dir), new_scratch_path(spark, "lake"), quarantine
    )


def trip_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four data quality checks on bronze and silver for each month.

    Rows where a condition evaluates to null count as `undecided`, not as failures.
    """
    return quality.monthly_check_report(TAXI_TRIPS.read(spark, tables_dir))


def trip_check_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the full record of every failing trip and return the columns needed to trace it.

    `reasons` lists all of the row's violations, and `in_silver` indicates whether it still reaches the marts.
    """
    failed_rows = quality.failing_trips(TAXI_TRIPS.read(spark, tables_dir))
    quarantined = SnapshotTable(
        spark, new_scratch_path(spark, "failing_trips")
    ).replace(failed_rows)
    checked_columns = ("passenger_count", "trip_distance", "fare_amount")
    return quarantined.select(
        *FILE_MONTH,
        "vendorid",
        PICKUP,
        DROPOFF,
        "pulocationid",
        *checked_columns,
        "reasons",
        "in_silver"
    )


def trip_layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile row counts and fare totals across the layers for each month.

    Each bronze row is dropped for invalid distance, dropped for invalid fare, or kept in silver. Duplicates are
    counted but not removed.
    """
    return quality.reconcile_layers(TAXI_TRIPS.read(spark, tables_dir))


def trip_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every measure column in each monthly file.

    Null, zero, negative and distinct counts, along with the range and mean, help identify bad source files.
    """
    return quality.column_profile(TAXI_TRIPS.read(spark, tables_dir))


def trip_month_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in payment type, pickup zone, pickup hour and fare category.

    `drift` ranges from 0 (identical distributions) to 1 (no overlap).
    """
    return quality.month_drift(_read_silver(spark, tables_dir))


def trip_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and duration per day and fare category.

    Each row also includes the category's share of the day's trips and its rolling count over seven calendar days.
    """
    return reports.daily_summary(_read_silver(spark, tables_dir))


def trip_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent destinations for each pickup zone.

    Ties are broken by the lower zone ID. `zone_share` is relative to all trips from the pickup zone.
    """
    return reports.top_routes(_read_silver(spark, tables_dir))


def trip_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and day.

    This is the fleet size the vendor needed. Dropoff time is exclusive, and trips over 24 hours are ignored.
    """
    return reports.peak_concurrency(_read_silver(spark, tables_dir))


def trip_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trip duration per pickup zone.

    Each estimate is an observed duration, with a rank error of at most 0.05% of the zone's trip count.
    """
    return reports.duration_quantiles(_read_silver(spark, tables_dir))


def trip_heavy_routes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy-hitter routes and estimate their trip counts.

    Includes every route with at least 0.2% of trips and none below 0.1%. The count error is under 0.05% of all trips.
    """
    return reports.frequent_routes(_read_silver(spark, tables_dir))


def trip_refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match refunds to the charges they cancel.

    A refund has the same vendor, timestamps and zones as its charge, with the fare negated. Each refund cancels at
    most one charge.
    """
    return fares.match_refunds(TAXI_TRIPS.read(spark, tables_dir))


def trip_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute gross and net fare revenue per vendor and pickup zone.

    Silver drops refunds but keeps the original charges, so gold reports `gross_fare`; `net_fare` deducts the refunds.
    """
    return fares.net_revenue(TAXI_TRIPS.read(spark, tables_dir))


def trip_fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route.

    An outlier is more than five median absolute deviations, and more than 5.00, from the route's exact median fare.
    """
    return fares.fare_outliers(_read_silver(spark, tables_dir))


def trip_stratified_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Draw a weighted sample of silver trips, stratified by month and fare category.

    Each stratum contributes exactly `fraction` of its trips, rounded up. The same seed and input give the same sample.
    """
    return sample.stratified_sample(_read_silver(spark, tables_dir), fraction, seed)


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph.

    The score is the share of stops a cab would make in the zone on a random walk along observed trips.
    """
    return zones.compute_zone_pagerank(_read_silver(spark, tables_dir))


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortest travel time between all pairs of connected zones.

    Each edge is weighted by the median duration of at least three observed trips. Ties are broken by fewest hops.
    """
    return zones.compute_shortest_travel_times(_read_silver(spark, tables_dir))


def zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile.

    Zones with fewer than 20 trips are excluded. `centre_distance` measures how atypical a zone is for its cluster.
    """
    return zones.cluster_zones_by_demand(_read_silver(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily pickups per zone for May 2025 from the previous eleven months.

    Each row also includes the actual count and a baseline: the count for the same weekday in the last training week.
    """
    return zones.forecast_demand(
        _read_silver(spark, tables_dir),
        date(2024, 6, 1),
        date(2025, 4, 30),
        days_ahead=31,
    )


def trip_fare_model(
    spark: SparkSession, tables_dir: str, first_scored: Month = LATEST_MONTH
) -> DataFrame:
    """Predict fares for the latest trips with a model trained on earlier months.

    The features are distance, duration and rate code, with no amounts, so a large residual suggests a faulty meter.
    """
    return predictions.expected_fares(_read_silver(spark, tables_dir), first_scored)


def trip_duration_model(
    spark: SparkSession, tables_dir: str, first_scored: Month = LATEST_MONTH
) -> DataFrame:
    """Predict the duration of the latest trips as of pickup time.

    Only trips of up to three hours are included. The features are distance, hour, and pickup and dropoff zones.
    """
    return predictions.expected_durations(_read_silver(spark, tables_dir), first_scored)


def trip_tip_model(
    spark: SparkSession, tables_dir: str, first_scored: Month = LATEST_MONTH
) -> DataFrame:
    """Predict the tip probability for the latest card-paid trips.

    The model is trained on earlier months, using distance, hour, vendor, rate code and pickup zone as features.
    """
    return predictions.tip_chances(_read_silver(spark, tables_dir), first_scored)


def trip_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every trip with its anomaly score and the signal that drives it.

    High scores flag issues that the rule-based checks miss, such as a fare inconsistent with the trip distance.
    """
    return predictions.anomaly_scores(TAXI_TRIPS.read(spark, tables_dir))
