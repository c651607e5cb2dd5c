"""Inflation jobs. Each reads a directory of source tables and writes any output to a new scratch path.

A rate of 0 denotes missing data. A series is keyed by country and indicator; if it has multiple rates for
one year, the maximum is used.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans import RUN_TIME
from lakewright.plans.inflation import reports, series
from lakewright.plans.inflation.releases import (
    INFLATION_CSV,
    import_release,
    merge_release,
)
from lakewright.plans.inflation.warehouse import (
    COUNTRY_INFLATION,
    Warehouse,
    all_models,
    check_failures,
    check_models,
)
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.workspace import new_scratch_path


def _read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return INFLATION_CSV.read(spark, tables_dir, spread_by="line_no")


def _read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.yearly_rates(COUNTRY_INFLATION.read(spark, tables_dir))


def inflation_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the published CSV files into a new typed, sorted source table.

    A valid line has nine fields, a year up to 65535 and a numeric or empty rate; other lines are quarantined.
    """
    root = new_scratch_path(spark, "inflation")
    table = SnapshotTable(spark, f"{root}/country_inflation")
    quarantine = SnapshotTable(spark, f"{root}/rejected_lines")
    return import_release(_read_lines(spark, tables_dir), table, quarantine)


def inflation_warehouse_run(
    spark: SparkSession, tables_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and validate both layers, and return the warehouse's inflation table.

    It contains every source row that has a rate, all with the same load time. Failed checks don't stop the run.
    """
    warehouse = Warehouse(
        COUNTRY_INFLATION.read(spark, tables_dir), new_scratch_path(spark, "warehouse")
    )
    warehouse.run(load_time=load_time)
    return warehouse.model("dwh_inflation")


def country_dimension(
    spark: SparkSession, tables_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the warehouse's country dimension.

    Returns one row per distinct code and name, without normalization, so two spellings of a name produce two rows.
    """
    warehouse = Warehouse(
        COUNTRY_INFLATION.read(spark, tables_dir), new_scratch_path(spark, "warehouse")
    )
    warehouse.build(["stg_countries", "dwh_countries"], load_time)
    return warehouse.model("dwh_countries")


def inflation_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the data quality checks on both layers.

    Returns one row per model and check, counting failing rows or, for uniqueness checks, duplicate keys.
    """
    return check_models(all_models(COUNTRY_INFLATION.read(spark, tables_dir), RUN_TIME))


def inflation_check_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the country codes and years that fail each data quality check.

    `row_count` is the number of failing rows in the model. The year is null for the country models.
    """
    return check_failures(
        all_models(COUNTRY_INFLATION.read(spark, tables_dir), RUN_TIME)
    )


def country_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the conflicting names of each country code that has more than one.

    Each name includes its row count and its first and last year, to help distinguish renames from misspellings.
    """
    return reports.code_conflicts(COUNTRY_INFLATION.read(spark, tables_dir))


def inflation_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify violations of the warehouse's unique key on country and year.

    `cause` is 'conflict' (differing rates), 'repeat' (a duplicated rate) or 'several_indicators' (one row for each).
    """
    return reports.duplicate_keys(COUNTRY_INFLATION.read(spark, tables_dir))


def inflation_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize inflation by region, indicator and year.

    Uses one rate per country to compute the exact median, range, highest-rate country code and deflation count.
    """
    return reports.region_summary(COUNTRY_INFLATION.read(spark, tables_dir))


def inflation_release_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the published release into the series derived from the source table.

    Returns the series with old and new rates, with each row marked 'inserted', 'kept', 'confirmed' or 'revised'.
    """
    series_table = SnapshotTable(
        spark, new_scratch_path(spark, "inflation_series")
    ).start_as(_read_rates(spark, tables_dir))
    return merge_release(_read_lines(spark, tables_dir), series_table)


def inflation_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a price index for each series.

    The index cannot be chained across gaps, so it is 100 in the `base_year` before each run of consecutive years.
    """
    return series.price_index(_read_rates(spark, tables_dir))


def inflation_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate the missing years in each series.

    Does not extrapolate beyond a series' first or last year. `gap_years` is the length of the filled gap.
    """
    return series.interpolate_gaps(_read_rates(spark, tables_dir))


def inflation_forecast(
    spark: SparkSession, tables_dir: str, first_year: int = 2019
) -> DataFrame:
    """Backtest one-year-ahead forecasts against the actual rates of recent years.

    The model is fitted on the years before `first_year`, and each forecast uses only data from earlier years.
    """
    return series.forecast(_read_rates(spark, tables_dir), first_year)
