"""Verify that each model recovers a known pattern from synthetic data mixed with edge-case rows."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from lakewright.plans.inflation import series
from lakewright.plans.inflation.warehouse import COUNTRY_INFLATION
from lakewright.plans.trips import predictions, zones
from lakewright.plans.trips.layers import TAXI_TRIPS, silver_trips
from lakewright.plans.trips.months import Month
from lakewright.plans.trips.reports import frequent_routes
from tests import odd_rows
from tests.helpers import make_source_df
from tests.odd_rows import make_trip

MAY = Month(2025, 5)
# Vendor ID reserved for trips that follow the known pattern.
REGULAR = 7


@pytest.fixture
def silver(spark):
    return lambda trip_rows: silver_trips(
        make_source_df(spark, TAXI_TRIPS, [*trip_rows, *odd_rows.trips()])
    )


@pytest.fixture(scope="module")
def rides():
    """Generate trips with a base fare of 3, plus 2.50 per mile and 0.50 per minute.

    Rush hour doubles the duration, and zone 1 has a higher tip probability.
    """
    rng = Random(9)

    def make_random_trip(month):
        miles = rng.uniform(1, 12)
        hour = rng.choice([3, 8])
        zone = rng.choice([1, 2])
        minutes = miles * (6 if hour == 8 else 3)
        return make_trip(
            f"2025-{month:02d}-10 {hour:02d}:00",
            minutes * 60,
            month=month,
            vendorid=REGULAR,
            trip_distance=miles,
            pulocationid=zone,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
            tip_amount=float(rng.random() < (0.9 if zone == 1 else 0.2)),
        )

    return [make_random_trip(month) for month in [3, 4] * 500 + [5] * 200]


def held_out(scored_df, *columns):
    return np.array(
        scored_df.filter(f"vendorid = {REGULAR}").select(*columns).collect()
    ).T


def test_fare_model_learns_fare_formula(silver, rides):
    fare, predicted = held_out(
        predictions.expected_fares(silver(rides), MAY), "fare_amount", "predicted_fare"
    )
    assert len(fare) == 200 and predicted == pytest.approx(fare, abs=0.5)


def test_duration_model_learns_rush_hour_effect(silver, rides):
    minutes, predicted = held_out(
        predictions.expected_durations(silver(rides), MAY),
        "minutes",
        "predicted_minutes",
    )
    assert len(minutes) == 200 and predicted == pytest.approx(minutes, rel=0.1)


def test_tip_model_learns_tip_probability_per_zone(silver, rides):
    zone, probability = held_out(
        predictions.tip_chances(silver(rides), MAY), "pulocationid", "tip_chance"
    )
    assert probability == pytest.approx(np.where(zone == 1, 0.9, 0.2), abs=0.1)


def test_clustering_separates_peak_hours_within_same_six_hour_period(silver):
    peak_hours = {100 + i: (1, 4, 13, 16)[i % 4] for i in range(12)}
    trip_rows = [
        make_trip(f"2025-04-10 {hour:02d}:00", pulocationid=zone)
        for zone, hour in peak_hours.items()
    ] * 20
    trip_rows += [
        make_trip(f"2025-04-10 {zone % 24:02d}:00", pulocationid=zone)
        for zone in peak_hours
    ]
    clustered_rows = zones.cluster_zones_by_demand(
        silver(trip_rows).filter("pulocationid IS DISTINCT FROM 10")
    ).collect()
    assert {row.pulocationid for row in clustered_rows} == set(peak_hours)
    assert (
        len({(peak_hours[row.pulocationid], row.cluster_no) for row in clustered_rows})
        == 4
    )
    assert {row.cluster_no for row in clustered_rows} == {0, 1, 2, 3}


def test_demand_forecast_learns_weekly_seasonality(silver):
    days = [date(2023, 1, 2) + timedelta(offset) for offset in range(70)]
    trip_rows = [
        make_trip(f"{day} 12:00", pulocationid=zone)
        for day in days
        for zone in (1, 2, 2, None)
        for _ in range(3 if day.weekday() >= 5 else 1)
    ]
    forecast_rows = zones.forecast_demand(
        silver(trip_rows), days[0], days[55], days_ahead=14
    ).collect()
    assert len(forecast_rows) == 28 and {row.actual_trips for row in forecast_rows} == {
        1,
        2,
        3,
        6,
    }
    assert [row.forecast_trips for row in forecast_rows] == pytest.approx(
        [row.actual_trips for row in forecast_rows]
    )


def test_inflation_forecast_beats_prior_year_baseline(spark):
    rng = Random(10)
    noisy_rows = [
        (f"C{mean_rate}", "", "", "", "", "CPI.ALL", "", year, rng.gauss(mean_rate, 1))
        for mean_rate in range(2, 22)
        for year in range(1990, 2025)
    ]
    rates_df = series.yearly_rates(
        make_source_df(
            spark, COUNTRY_INFLATION, [*noisy_rows, *odd_rows.country_inflation()]
        )
    )
    forecast_rows = series.forecast(rates_df, 2019).collect()
    assert np.isfinite([row.forecast_rate for row in forecast_rows]).all()
    actual, previous, forecast = np.array(
        [row[3:] for row in forecast_rows if row.country_code != "AL"]
    ).T
    assert (
        len(actual) == 120
        and abs(forecast - actual).mean() < 0.8 * abs(previous - actual).mean()
    )


def test_frequent_routes_is_empty_without_valid_routes(spark):
    assert (
        frequent_routes(
            silver_trips(
                make_source_df(spark, TAXI_TRIPS, [make_trip(pulocationid=None)])
            )
        ).collect()
        == []
    )
