"""Fare, duration and tip models. Each trains on the file months before `first_scored` and scores the rest.

Meter data is dirty, so inputs are range-checked and imputed first to keep nulls and extreme values out of the models.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    rint,
    when,
)

from lakewright.operators.joins import lookup_join
from lakewright.operators.outliers import with_anomaly_score
from lakewright.operators.quantiles import lower_medians
from lakewright.operators.regression import FeatureSpec, fit_linear, fit_logistic
from lakewright.plans.trips.layers import (
    PICKUP,
    ROUTE,
    is_silver,
    filter_known_routes,
    trip_minutes,
)
from lakewright.plans.trips.months import Month, file_month_number, months_before

MAX_TRIP_MILES = 100
MAX_TRIP_MINUTES = 180
TYPICAL_MINUTES_PER_MILE = 5
TYPICAL_MILES = 2
FLAT_RATE_CODE = 2
CARD_PAYMENT = 1
SURCHARGES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

FARE_FEATURES = FeatureSpec(
    numbers=["metered_miles", "metered_minutes"],
    categories=["ratecodeid"],
    steps={"metered_miles": 0.25, "metered_minutes": 2, "label": 0.5},
)
DURATION_FEATURES = FeatureSpec(
    numbers=["log_miles", "log_miles_squared"],
    categories=["hour", "pulocationid", "dolocationid"],
    steps={"log_miles": 0.25, "log_miles_squared": 4},
)
TIP_FEATURES = FeatureSpec(
    numbers=["miles"],
    categories=["hour", "vendorid", "ratecodeid", "pulocationid"],
    steps={"miles": 4},
)


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def _null_if_out_of_range(value: Column, upper_bound: float) -> Column:
    return when((value > 0) & (value <= upper_bound), value)


def expected_fares(silver: DataFrame, first_scored: Month) -> DataFrame:
    """Predict fares with a linear model of miles and minutes, plus a base fare per rate code.

    Tariffs change over time, so sample weights decay with a half-life of one month.
    """
    miles, minutes = col("miles"), col("minutes")
    is_metered = (~col("ratecodeid").eqNullSafe(FLAT_RATE_CODE)).cast("double")
    cleaned_cols = {
        "miles": _null_if_out_of_range(col("trip_distance"), MAX_TRIP_MILES),
        "minutes": _null_if_out_of_range(trip_minutes(), MAX_TRIP_MINUTES),
    }
    imputed_miles = coalesce(
        miles, minutes / TYPICAL_MINUTES_PER_MILE, lit(TYPICAL_MILES)
    )
    trips = silver.withColumns(cleaned_cols).withColumns(
        {
            "metered_miles": is_metered * imputed_miles,
            "metered_minutes": is_metered
            * coalesce(minutes, imputed_miles * TYPICAL_MINUTES_PER_MILE),
        }
    )
    is_train = months_before(first_scored)
    sample_weight = F.pow(
        0.5, least(first_scored.number - 1 - file_month_number(), lit(24))
    )
    model = fit_linear(
        trips.filter(is_train),
        FARE_FEATURES,
        col("fare_amount"),
        sample_weight,
        prior_rows=0.1,
        refits=2,
        usual_error=1,
    )
    predicted_fare = greatest(model.predict(), lit(0.0)).alias("predicted_fare")
    return trips.filter(~is_train).select(
        "vendorid", PICKUP, *ROUTE, "trip_distance", "fare_amount", predicted_fare
    )


def expected_durations(silver: DataFrame, first_scored: Month) -> DataFrame:
    """Predict trip duration from features available at pickup.

    The model is linear in log duration, so the hour and both zones have multiplicative effects on pace.
    """
    miles = col("trip_distance")
    minutes = col("minutes")
    log_miles = log(
        coalesce(_null_if_out_of_range(miles, MAX_TRIP_MILES), lit(TYPICAL_MILES)) + 0.1
    )
    trips = (
        silver.withColumn(
            "minutes", _null_if_out_of_range(trip_minutes(), MAX_TRIP_MINUTES)
        )
        .filter(minutes.isNotNull())
        .withColumns(
            {
                "log_miles": log_miles,
                "log_miles_squared": log_miles * log_miles,
                "hour": hour(PICKUP),
            }
        )
    )
    is_train = months_before(first_scored)
    sample_weight = when((miles * 60 / minutes).between(1, 80), 1.0).otherwise(0.001)
    model = fit_linear(
        trips.filter(is_train),
        DURATION_FEATURES,
        log(minutes),
        sample_weight,
        prior_rows=3,
    )
    predicted_minutes = _clamp(exp(model.predict()), 0.1, MAX_TRIP_MINUTES).alias(
        "predicted_minutes"
    )
    return trips.filter(~is_train).select(
        "vendorid", PICKUP, *ROUTE, "trip_distance", "minutes", predicted_minutes
    )


def tip_chances(silver: DataFrame, first_scored: Month) -> DataFrame:
    """Predict tip probability for card-paid trips. Other trips are excluded because cash tips are never recorded."""
    miles = coalesce(
        _null_if_out_of_range(col("trip_distance"), MAX_TRIP_MILES), lit(TYPICAL_MILES)
    )
    trips = silver.filter(
        (col("payment_type") == CARD_PAYMENT) & col("tip_amount").isNotNull()
    ).withColumns(
        {"tipped": col("tip_amount") > 0, "miles": miles, "hour": hour(PICKUP)}
    )
    is_train = months_before(first_scored)
    probability = fit_logistic(
        trips.filter(is_train), TIP_FEATURES, col("tipped"), prior_rows=2
    ).chance()
    return trips.filter(~is_train).select(
        "vendorid",
        PICKUP,
        *ROUTE,
        "fare_amount",
        "tipped",
        probability.alias("tip_chance")
    )


def anomaly_scores(bronze: DataFrame, min_route_trips: int = 5) -> DataFrame:
    """Add each trip's `anomaly_score` (about 2 for a typical trip) and its top contributor, `main_signal`.

    Signals use the asinh transform, which is logarithmic for large values but also defined for zero and negative
    ones. `detour` is relative to the route's median distance, `pace` and `price` to the trip distance, and `tip` to
    the fare. `unexplained` is the total minus its itemized charges. Null signals are treated as neutral.
    """
    miles = col("trip_distance")
    fare = col("fare_amount")
    tip = col("tip_amount")
    valid_trips = filter_known_routes(bronze.filter(is_silver()))
    route_medians = lower_medians(
        valid_trips, ROUTE, rint(asinh(miles) * 100) / 100, min_route_trips
    )
    surcharges = sum(coalesce(col_name, lit(0.0)) for col_name in SURCHARGES)
    signals = {
        "distance": asinh(miles),
        "detour": coalesce(asinh(miles) - col("median"), lit(0.0)),
        "pace": asinh(trip_minutes()) - asinh(miles),
        "price": asinh(fare) - asinh(miles),
        "tip": asinh(tip / greatest(F.abs(fare), lit(1.0))),
        "surcharges": asinh(surcharges),
        "unexplained": asinh(col("total_amount") - fare - tip - surcharges),
    }
    trips = lookup_join(bronze, route_medians, ROUTE, "left").withColumns(signals)
    return with_anomaly_score(trips, list(signals)).select(
        *bronze.columns, "anomaly_score", "main_signal"
    )
