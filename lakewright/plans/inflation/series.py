"""Inflation time series: one rate per country, indicator and year.

Duplicates and revisions are aggregated first, so a window over a series sees at most one row per year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    percentile,
    product,
    sequence,
    sqrt,
    when,
)

from lakewright.operators.regression import FeatureSpec, fit_linear
from lakewright.plans.inflation.warehouse import drop_missing_rates
from lakewright.workspace import store

SERIES_KEYS = ("country_code", "indicator_code")
SERIES_YEAR_KEYS = (*SERIES_KEYS, "year")

# A series' baseline level is the rolling median of this many preceding rates.
LEVEL_YEARS = 25
# A rate is a surge if it exceeds the level by more than SURGE_POINTS + SURGE_MULTIPLE * abs(level).
SURGE_POINTS = 10
SURGE_MULTIPLE = 2
FORECAST_INPUTS = ("level", "swing", "earlier_swing", "young_surge", "old_surge")
FORECAST_FEATURES = FeatureSpec(
    FORECAST_INPUTS, steps=dict.fromkeys([*FORECAST_INPUTS, "label"], 0.5)
)


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("year")


def valid_series_rows(source: DataFrame) -> DataFrame:
    """Return the rows that have a country code, an indicator code, a year and a rate."""
    return drop_missing_rates(source).filter(
        "country_code <> '' AND indicator_code <> '' AND year IS NOT NULL"
    )


def yearly_rates(source: DataFrame) -> DataFrame:
    """Deduplicate to one rate per series and year, keeping the maximum."""
    return (
        valid_series_rows(source)
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(F.max("inflation_rate").alias("inflation_rate"))
    )


def price_index(rates: DataFrame) -> DataFrame:
    """Compound the rates into a price index that is rebased to 100 after every gap.

    Rates of -100% or lower are dropped, since prices cannot fall that far.
    """
    rate = col("inflation_rate")
    year = col("year")
    is_segment_start = ~F.lag(year).over(_series_window()).eqNullSafe(year - 1)
    segment_window = Window.partitionBy(*SERIES_KEYS, "base_year").orderBy("year")
    return (
        rates.filter(rate > -100)
        .withColumn("base_year", when(is_segment_start, year - 1))
        .withColumn("base_year", F.max("base_year").over(_series_window()))
        .withColumn("price_index", 100 * product(1 + rate / 100).over(segment_window))
        .withColumn("rate_change", rate - F.lag(rate).over(segment_window))
    )


def interpolate_gaps(rates: DataFrame) -> DataFrame:
    """Fill missing years by linear interpolation between the neighbouring rates."""
    rate = col("inflation_rate")
    step = col("step")
    span = col("span")
    with_next_rate = rates.withColumns(
        {
            "span": coalesce(lead("year").over(_series_window()) - col("year"), lit(1)),
            "next_rate": lead(rate).over(_series_window()),
        }
    )
    return with_next_rate.withColumn(
        "step", explode(sequence(lit(0), span - 1))
    ).select(
        *SERIES_KEYS,
        (col("year") + step).alias("year"),
        when(step == 0, rate)
        .otherwise(rate + (col("next_rate") - rate) * step / span)
        .alias("inflation_rate"),
        (step > 0).alias("interpolated"),
        when(step == 0, 0).otherwise(span - 1).alias("gap_years"),
    )


def _forecast_inputs(rates: DataFrame) -> DataFrame:
    """Build features for rows whose previous year has a rate, using only data from earlier years."""
    level = col("level")
    surge_threshold = SURGE_POINTS + SURGE_MULTIPLE * F.abs(level)

    def get_deviation(lag: int) -> Column:
        return coalesce(col(f"back_{lag}") - level, lit(0.0))

    def get_inlier_deviation(lag: int) -> Column:
        return when(
            F.abs(get_deviation(lag)) <= surge_threshold, get_deviation(lag)
        ).otherwise(0.0)

    surge = when(get_deviation(1) > surge_threshold, sqrt(get_deviation(1))).otherwise(
        0.0
    )
    is_sustained_surge = (get_deviation(2) > surge_threshold) & (
        get_deviation(3) > surge_threshold
    )
    lag_columns = {
        f"back_{lag}": F.lag("inflation_rate", lag).over(_series_window())
        for lag in (1, 2, 3)
    }
    return (
        rates.withColumns(lag_columns)
        .withColumn(
            "level",
            percentile("inflation_rate", 0.5).over(
                _series_window().rowsBetween(-LEVEL_YEARS, -1)
            ),
        )
        .withColumn("previous_year", F.lag("year").over(_series_window()))
        .filter("previous_year = year - 1")
        .select(
            *rates.columns,
            col("back_1").alias("previous_rate"),
            level,
            get_inlier_deviation(1).alias("swing"),
            get_inlier_deviation(2).alias("earlier_swing"),
            when(is_sustained_surge, 0.0).otherwise(surge).alias("young_surge"),
            when(is_sustained_surge, surge).otherwise(0.0).alias("old_surge"),
        )
    )


def forecast(rates: DataFrame, first_year: int) -> DataFrame:
    """Make one-year-ahead forecasts from `first_year` on, using a single model fitted to all series before that year.

    Rates revert toward their series' baseline level. Surges are modelled separately from normal fluctuations, since
    they last a few years and then end abruptly. Robust regression keeps hyperinflation from dominating the fit.
    """
    features = store(_forecast_inputs(rates)).rows
    is_training = col("year") < first_year
    initial_weight = 1 / (1 + F.abs("level") + col("young_surge") + col("old_surge"))
    model = fit_linear(
        features.filter(is_training),
        FORECAST_FEATURES,
        col("inflation_rate"),
        initial_weight,
        refits=3,
        usual_error=1,
    )
    return features.filter(~is_training).select(
        *rates.columns, "previous_rate", model.predict().alias("forecast_rate")
    )
