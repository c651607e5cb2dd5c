"""A regional inflation summary and diagnostics for rows that fail the warehouse's uniqueness checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from lakewright.functions.text import null_if_empty
from lakewright.operators.joins import lookup_join
from lakewright.operators.ordered import (
    group_sum,
    running_sum,
    with_window_measures,
    assign_slices,
)
from lakewright.operators.quantiles import percentile_position, value_at
from lakewright.plans.inflation.series import valid_series_rows
from lakewright.plans.inflation.warehouse import drop_missing_rates
from lakewright.workspace import store


def code_conflicts(source: DataFrame) -> DataFrame:
    """For each country code with multiple names, return every name with its row count and year range."""
    name_stats = (
        source.filter("country_code IS NOT NULL")
        .groupBy("country_code", "country_name")
        .agg(
            count("*").alias("source_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    name_stats = store(name_stats).rows
    conflicts = (
        name_stats.groupBy("country_code")
        .agg(count("*").alias("name_count"))
        .filter("name_count > 1")
    )
    return lookup_join(name_stats, conflicts, ["country_code"]).select(
        "country_code",
        "country_name",
        "name_count",
        "source_rows",
        "first_year",
        "last_year",
    )


def duplicate_keys(source: DataFrame) -> DataFrame:
    """Return duplicate (country, year) keys with their cause: conflicting rates, repeats or multiple indicators."""
    indicator_stats = (
        drop_missing_rates(source)
        .groupBy("country_code", "year", "indicator_code")
        .agg(
            count("*").alias("rows"),
            F.min("inflation_rate").alias("low"),
            F.max("inflation_rate").alias("high"),
        )
    )
    cause = (
        when(bool_or(col("low") != col("high")), "conflict")
        .when(F.max("rows") > 1, "repeat")
        .otherwise("several_indicators")
    )
    return (
        indicator_stats.groupBy("country_code", "year")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("indicator_count"),
            cause.alias("cause"),
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
        )
        .filter("row_count > 1")
    )


def region_summary(source: DataFrame) -> DataFrame:
    """Compute the exact median rate, rate range and highest-rate country per region, indicator and year.

    Group size grows with the number of reporting areas, so the median is derived from ranks computed in slices.
    """
    group_keys = ("region", "indicator_code", "year")
    rate = col("rate")
    country_rates = (
        valid_series_rows(source)
        .withColumn("region", null_if_empty(col("region")))
        .groupBy(*group_keys, "country_code")
        .agg(F.max("inflation_rate").alias("rate"))
    )
    sliced_rates = assign_slices(
        country_rates, group_keys, struct(rate, "country_code")
    )
    ranked = with_window_measures(
        sliced_rates, group_keys, through=running_sum(lit(1)), total=group_sum(lit(1))
    )
    lower_median_rank = percentile_position(50)
    upper_median_rank = col("total") + 1 - lower_median_rank
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("country_count"),
        (
            (value_at(rate, lower_median_rank) + value_at(rate, upper_median_rank)) / 2
        ).alias("median_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        min_by("country_code", struct(-rate, "country_code")).alias("top_country_code"),
        count_if(rate < 0).alias("deflation_count"),
    )
