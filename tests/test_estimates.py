"""Validate queries that have no SQL equivalent against exact results, brute force or held-out data."""

import math
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median
from lakewright.plans.inflation import queries as inflation
from lakewright.plans.inflation import series
from lakewright.plans.inflation.warehouse import COUNTRY_INFLATION
from lakewright.plans.trips import predictions, zones
from lakewright.plans.trips import queries as trips
from lakewright.plans.trips.layers import DROPOFF, PICKUP, TAXI_TRIPS, silver_trips
from lakewright.plans.trips.months import Month
from lakewright.plans.trips.reports import frequent_routes
from lakewright.plans.trips.sample import stratified_sample
from lakewright.plans.trips.sql import SILVER_TRIPS
from lakewright.plans.users import topic_audit
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.helpers import make_source_df
from tests.odd_rows import make_trip

MAY = Month(2025, 5)
SILVER = f"(SELECT *, epoch_us({DROPOFF}) - epoch_us({PICKUP}) AS micros FROM ({SILVER_TRIPS}))"
ROUTES = f"""
    SELECT pulocationid, dolocationid, count(*) FROM {SILVER}
    WHERE pulocationid + dolocationid IS NOT NULL GROUP BY ALL"""


def run_reference_query(query: str, tables_dir: str) -> list[tuple]:
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(query).fetchall()


def collect_column_arrays(df, *columns: str) -> list[np.ndarray]:
    return [np.array(values) for values in zip(*df.select(*columns).collect())]


def assert_near_quantiles(estimates: dict[float, float], sorted_values: list) -> None:
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - 0.005) * len(sorted_values))
        max_rank = math.ceil((quantile + 0.005) * len(sorted_values))
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


@pytest.fixture(params=["small_dir", "sample_dir"])
def training_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_routes(result_rows, routes: list[tuple]) -> None:
    exact_counts = {route[:2]: route[2] for route in routes}
    total = sum(exact_counts.values())
    estimates = {row[:2]: row.trip_estimate for row in result_rows}
    assert {row.total_trips for row in result_rows} == {total}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert (
            exact_counts[route] >= 0.001 * total
            and abs(estimate - exact_counts[route]) <= 0.0005 * total
        )


def test_heavy_routes_with_more_routes_than_counters(spark):
    trips_df = spark.range(300_000).selectExpr(
        "1L AS pulocationid",
        "if(id % 2 = 0, -id, 3000 div (id % 997 + 1)) AS dolocationid",
    )
    assert_heavy_routes(
        frequent_routes(trips_df).collect(),
        collect_sorted_rows(trips_df.groupBy(trips_df.columns).count()),
    )


def test_distinct_email_estimate_deduplicates_across_days(spark):
    messages_df = spark.range(90_000).selectExpr(
        "timestampadd(DAY, id % 3, timestamp_ntz'2025-06-01') AS msg_ts",
        "CAST(to_json(struct(id % 20000 AS email)) AS binary) AS msg_value",
    )
    sketches_df = topic_audit.build_daily_email_sketches(messages_df)
    estimate_df = topic_audit.estimate_distinct_emails_between(
        sketches_df, date(2025, 6, 1), date(2025, 6, 2)
    )
    assert estimate_df.first().emails == pytest.approx(20_000, rel=0.05)


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    silver_df = silver_trips(TAXI_TRIPS.read(spark, sample_dir))
    baseline_rows = collect_sorted_rows(stratified_sample(silver_df, 0.07, seed=1))
    assert baseline_rows == collect_sorted_rows(
        stratified_sample(silver_df.repartition(5), 0.07, seed=1)
    )
    assert baseline_rows != collect_sorted_rows(
        stratified_sample(silver_df, 0.07, seed=2)
    )


def test_duplicate_rows_are_sampled_individually(spark):
    rows = [make_trip(vendorid=0)] * 1000 + [
        make_trip(vendorid=i + 1) for i in range(2000)
    ]
    sampled_rows = stratified_sample(
        silver_trips(make_source_df(spark, TAXI_TRIPS, rows)), 0.07
    ).collect()
    assert len(sampled_rows) == 210
    assert 45 < sum(row.vendorid == 0 for row in sampled_rows) < 95


def test_demand_clusters(spark, training_dir):
    query = f"""SELECT pulocationid, list(hour({PICKUP})) FROM {SILVER}
        WHERE pulocationid IS NOT NULL AND {PICKUP} IS NOT NULL GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1"""
    hours_by_zone = dict(run_reference_query(query, training_dir))
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_zone.values()
        ]
    )
    clustered_df = trips.zone_demand_clusters(spark, training_dir).orderBy(
        "pulocationid"
    )
    zone_ids, trip_counts, labels, distances = collect_column_arrays(
        clustered_df, *clustered_df.columns
    )
    assert dict(zip(zone_ids, trip_counts)) == {
        zone_id: len(hours) for zone_id, hours in hours_by_zone.items()
    }
    assert set(labels) == {0, 1, 2, 3}

    centroid_distances = np.array(
        [
            np.linalg.norm(profiles - profiles[labels == label].mean(0), axis=1)
            for label in range(4)
        ]
    )
    assert distances == pytest.approx(centroid_distances[labels, range(len(labels))])
    assert distances == pytest.approx(centroid_distances.min(0))
    peak_periods = np.array(
        [np.bincount(np.array(hours) // 6).argmax() for hours in hours_by_zone.values()]
    )
    baseline_inertia = sum(
        profiles[peak_periods == p].var(0).sum() * (peak_periods == p).sum()
        for p in set(peak_periods)
    )
    assert (distances**2).sum() <= baseline_inertia + 1e-12


def test_demand_forecast_beats_seasonal_naive_baseline(spark, training_dir):
    counts = dict(
        run_reference_query(
            f"SELECT (pulocationid, trip_date), count(*) FROM {SILVER} GROUP BY ALL",
            training_dir,
        )
    )
    training_zones = {
        zone
        for zone, day in counts
        if zone and day and date(2024, 6, 1) <= day <= date(2025, 4, 30)
    }
    forecast_rows = trips.zone_demand_forecast(spark, training_dir).collect()
    may_dates = [date(2025, 5, day + 1) for day in range(31)]
    assert sorted(row[:2] for row in forecast_rows) == [
        (zone, day) for zone in sorted(training_zones) for day in may_dates
    ]
    for zone, day, actual, baseline, forecast in forecast_rows:
        same_weekday = date(2025, 4, 24 + (day.day - 1) % 7)
        assert (actual, baseline) == (
            counts.get((zone, day), 0),
            counts.get((zone, same_weekday), 0),
        )
        assert 0 <= forecast < math.inf
    actual, baseline, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(baseline - actual)


def test_demand_forecast_does_not_leak_future_data(spark, small_dir):
    silver_df = silver_trips(TAXI_TRIPS.read(spark, small_dir))
    with_may_df, without_may_df = (
        zones.forecast_demand(trips_df, date(2024, 6, 1), date(2025, 4, 30), 31).drop(
            "actual_trips"
        )
        for trips_df in (silver_df, silver_df.filter("trip_date < '2025-05-01'"))
    )
    assert_same_rows(with_may_df, without_may_df)


def test_fare_model_halves_median_baseline_error(spark, training_dir):
    ((median_fare, holdout_count),) = run_reference_query(
        f"SELECT median(fare_amount) FILTER ((year, month) < (2025, 5)), count(*) FILTER (month = 5) FROM {SILVER}",
        training_dir,
    )
    fare, predicted = collect_column_arrays(
        trips.trip_fare_model(spark, training_dir), "fare_amount", "predicted_fare"
    )
    assert len(fare) == holdout_count
    assert np.median(abs(predicted - fare)) <= 0.5 * np.median(abs(median_fare - fare))


def test_duration_model_beats_median_baseline(spark, training_dir):
    ((median_minutes, holdout_count),) = run_reference_query(
        f"""SELECT median(micros / 6e7) FILTER ((year, month) < (2025, 5)), count(*) FILTER (month = 5) FROM {SILVER}
        WHERE micros BETWEEN 1 AND 180 * 6e7""",
        training_dir,
    )
    minutes, predicted = collect_column_arrays(
        trips.trip_duration_model(spark, training_dir), "minutes", "predicted_minutes"
    )
    assert len(minutes) == holdout_count and (predicted > 0).all()
    assert np.median(abs(predicted - minutes)) <= 0.45 * np.median(
        abs(median_minutes - minutes)
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    tipped, probability = collect_column_arrays(
        trips.trip_tip_model(spark, sample_dir), "tipped", "tip_chance"
    )
    assert (
        np.sign(np.subtract.outer(probability[tipped], probability[~tipped])).mean() + 1
    ) / 2 >= 0.65
    assert abs(probability.mean() - tipped.mean()) <= 0.05


@pytest.mark.parametrize(
    ("model", "column", "other_value"),
    [
        (predictions.expected_fares, "fare_amount", "fare_amount * 3"),
        (predictions.expected_durations, DROPOFF, f"{PICKUP} + INTERVAL 1 MINUTE"),
        (predictions.tip_chances, "tip_amount", "tip_amount * 0"),
    ],
)
def test_models_do_not_leak_holdout_labels(
    spark, small_dir, model, column, other_value
):
    silver_df = silver_trips(TAXI_TRIPS.read(spark, small_dir)).filter(
        "trip_duration_minutes BETWEEN 1 AND 170"
    )
    altered_df = silver_df.withColumn(
        column, expr(f"if(month = 5, {other_value}, {column})")
    )
    before, after = (
        sorted(row[-1] for row in model(trips_df, MAY).collect())
        for trips_df in (silver_df, altered_df)
    )
    assert after == pytest.approx(before)


def test_fare_model_learns_fare_per_rate_code(spark):
    fares_by_code = {3: 20.0, 99: 70.0, None: 45.0}
    training_rows = [
        make_trip(ratecodeid=code, fare_amount=fare)
        for code, fare in fares_by_code.items()
    ] * 50
    holdout_rows = [
        make_trip(ratecodeid=code, fare_amount=fare, month=5)
        for code, fare in {**fares_by_code, 19: 45.0}.items()
    ]
    for row in predictions.expected_fares(
        silver_trips(make_source_df(spark, TAXI_TRIPS, training_rows + holdout_rows)),
        MAY,
    ).collect():
        assert row.predicted_fare == pytest.approx(row.fare_amount, abs=1)


def test_duration_model_learns_duration_per_zone(spark):
    base_trips = [
        make_trip(pulocationid=zone, month=month)
        for zone in (1, 301)
        for month in (4, 5)
    ]
    trips_df = make_source_df(spark, TAXI_TRIPS, base_trips * 99)
    with_dropoff_df = trips_df.withColumn(
        DROPOFF, expr(f"{PICKUP} + if(pulocationid = 1, 5, 40) * INTERVAL 1 MINUTE")
    )
    for row in predictions.expected_durations(
        silver_trips(with_dropoff_df), MAY
    ).collect():
        assert row.predicted_minutes == pytest.approx(row.minutes, rel=0.1)


def test_injected_anomalies_get_high_scores(spark, sample_dir):
    bronze_df = TAXI_TRIPS.read(spark, sample_dir)
    ((pickup_zone, dropoff_zone, _),) = run_reference_query(
        f"{ROUTES} ORDER BY 3 DESC LIMIT 1", sample_dir
    )
    valid_df = silver_trips(bronze_df).filter(
        f"pulocationid = {pickup_zone} AND dolocationid = {dropoff_zone} AND tip_amount > 0"
    )
    typical_trip = (
        valid_df.orderBy(
            F.abs(col("fare_amount") - valid_df.agg(median("fare_amount")).first()[0])
        )
        .first()
        .asDict()
    )

    def add_charge(column: str, amount: float) -> dict:
        return {
            column: typical_trip[column] + amount,
            "total_amount": typical_trip["total_amount"] + amount,
        }

    anomalies = {
        "price": add_charge("fare_amount", 20 * typical_trip["fare_amount"]),
        "tip": add_charge("tip_amount", 10 * typical_trip["fare_amount"]),
        "unexplained": {"total_amount": typical_trip["total_amount"] + 30},
        "pace": {
            DROPOFF: typical_trip[PICKUP]
            + 100 * (typical_trip[DROPOFF] - typical_trip[PICKUP])
        },
    }
    anomalous_rows = [
        typical_trip | overrides | {"store_and_fwd_flag": name}
        for name, overrides in anomalies.items()
    ]
    injected_df = make_source_df(spark, TAXI_TRIPS, anomalous_rows)
    scored_rows = predictions.anomaly_scores(bronze_df.union(injected_df)).collect()
    scores = np.array([row.anomaly_score for row in scored_rows])
    assert (
        len(scored_rows) == bronze_df.count() + len(anomalies)
        and np.isfinite(scores).all()
    )
    scored_anomalies = {
        row.store_and_fwd_flag: row
        for row in scored_rows
        if row.store_and_fwd_flag in anomalies
    }
    assert {name: row.main_signal for name, row in scored_anomalies.items()} == {
        name: name for name in anomalies
    }
    assert min(row.anomaly_score for row in scored_anomalies.values()) > max(
        np.quantile(scores, 0.95), 4 * np.median(scores)
    )


def test_inflation_forecast_beats_median_baseline(spark, training_dir):
    rates_df = series.yearly_rates(COUNTRY_INFLATION.read(spark, training_dir))
    rates_by_key = {row[:3]: row[3] for row in rates_df.collect()}
    median_rate = np.median(
        [rate for key, rate in rates_by_key.items() if key[2] < 2019]
    )
    forecast_df = inflation.inflation_forecast(spark, training_dir)
    prior_year_keys = {
        key: (*key[:2], key[2] - 1) for key in rates_by_key if key[2] >= 2019
    }
    expected = [
        (*key, rates_by_key[key], rates_by_key[prior_key])
        for key, prior_key in prior_year_keys.items()
        if prior_key in rates_by_key
    ]
    assert_same_rows(forecast_df.drop("forecast_rate"), expected)
    actual, forecast = collect_column_arrays(
        forecast_df, "inflation_rate", "forecast_rate"
    )
    assert abs(forecast - actual).mean() <= 0.8 * abs(median_rate - actual).mean()


def test_inflation_forecast_does_not_leak_target_year(spark, small_dir):
    rates_df = series.yearly_rates(COUNTRY_INFLATION.read(spark, small_dir))
    altered_df = rates_df.withColumn(
        "inflation_rate", expr("if(year >= 2021, 500, inflation_rate)")
    )
    before_df, after_df = (
        series.forecast(df, 2019).filter("year <= 2021").drop("inflation_rate")
        for df in (rates_df, altered_df)
    )
    assert_same_rows(after_df, before_df)
