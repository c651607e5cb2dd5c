"""Plan loads and audit any number of lakes from an object store listing, without reading data files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_set,
    count,
    explode,
    format_string,
    lit,
    regexp_extract,
    sequence,
    when,
)

from lakewright.functions.text import null_if_empty
from lakewright.operators.joins import lookup_join
from lakewright.plans.trips.months import FEED, Month, month_number, year_and_month

VALID_MONTH_PATTERN = "(?:0[1-9]|1[0-2])"


def _extract_year_month(month_pattern: str = VALID_MONTH_PATTERN) -> Column:
    """Extract the first YYYY-MM from a monthly file's name. Return null for all other objects."""
    key = col("object_key")
    year_month = regexp_extract(key, rf"{FEED}_(\d{{4}}-{month_pattern})\.parquet", 1)
    return when(key.startswith(f"{FEED}/"), null_if_empty(year_month))


def _to_month_number(year_month: Column) -> Column:
    return month_number(
        year_month.substr(1, 4).cast("int"), year_month.substr(6, 2).cast("int")
    )


def _expected_object_key(year_month: Column) -> Column:
    return format_string(
        f"{FEED}/year=%s/month=%s/{FEED}_%s.parquet",
        year_month.substr(1, 4),
        year_month.substr(6, 2),
        year_month,
    )


def listed_months(objects: DataFrame, bucket_name: str) -> list[Month]:
    """Return the months with a file in the bucket. Collects at most 12 rows per year regardless of listing size."""
    year_months = (
        objects.filter(col("bucket_name") == bucket_name)
        .select(_extract_year_month().alias("stamp"))
        .distinct()
        .dropna()
    )
    return sorted(
        Month(*row)
        for row in year_months.select(
            *year_and_month(_to_month_number(col("stamp")))
        ).collect()
    )


def load_plan(objects: DataFrame, run_date: date) -> DataFrame:
    """Return each bucket's latest loaded month and whether the month expected on `run_date` needs loading."""
    expected_month = str(Month.expected_on(run_date))
    bucket_stats = (
        objects.select("bucket_name", _extract_year_month().alias("stamp"))
        .groupBy("bucket_name")
        .agg(
            count("stamp").alias("month_files"),
            F.max(_to_month_number(col("stamp"))).alias("latest"),
        )
    )
    latest_year, latest_month = year_and_month(col("latest"))
    needs_load = ~col("latest").eqNullSafe(_to_month_number(lit(expected_month)))
    return bucket_stats.select(
        "bucket_name",
        "month_files",
        latest_year.alias("latest_year"),
        latest_month.alias("latest_month"),
        when(needs_load, "load").otherwise("skip").alias("action"),
        when(needs_load, _expected_object_key(lit(expected_month))).alias("target_key"),
    )


def missing_months(objects: DataFrame, run_date: date) -> DataFrame:
    """Return the months with no file, from each bucket's earliest month through the one expected on `run_date`."""
    expected_month_num = Month.expected_on(run_date).number
    month_num = col("number")
    months_by_bucket = (
        objects.select("bucket_name", _extract_year_month().alias("stamp"))
        .select("bucket_name", _to_month_number(col("stamp")).alias("number"))
        .groupBy("bucket_name")
        .agg(
            collect_set(when(month_num <= expected_month_num, month_num)).alias(
                "months"
            )
        )
    )
    missing = array_except(
        sequence(array_min("months"), lit(expected_month_num)), "months"
    )
    return (
        months_by_bucket.select("bucket_name", explode(missing).alias("number"))
        .select("bucket_name", *year_and_month(month_num))
        .withColumn(
            "target_key",
            _expected_object_key(format_string("%04d-%02d", "year", "month")),
        )
    )


def layout_audit(objects: DataFrame) -> DataFrame:
    """Report monthly files that appear loaded but are misplaced, duplicated, empty or named with an invalid month."""
    files = (
        objects.withColumn("stamp", _extract_year_month(r"\d\d"))
        .filter(col("stamp").isNotNull())
        .withColumn("proper_key", _expected_object_key(col("stamp")))
    )
    has_expected_key = col("object_key") == col("proper_key")
    has_invalid_month = ~col("stamp").rlike(f"-{VALID_MONTH_PATTERN}")
    canonical_files = files.filter(has_expected_key).select(
        "bucket_name", "proper_key", lit(True).alias("has_original")
    )
    invalid_files = files.filter(
        has_invalid_month | ~has_expected_key | (col("size_bytes") == 0)
    )
    problem = (
        when(has_invalid_month, "bad_month")
        .when(has_expected_key, "empty")
        .when(col("has_original"), "stray_copy")
        .otherwise("misplaced")
    )
    return lookup_join(
        invalid_files, canonical_files, ["bucket_name", "proper_key"], "left"
    ).select(
        "bucket_name",
        "object_key",
        "size_bytes",
        "proper_key",
        problem.alias("problem"),
    )
