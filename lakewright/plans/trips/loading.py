"""Ingest and backfill monthly trip data into the lake."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from lakewright.operators.layout import union_all
from lakewright.plans.trips.lake import TripLake
from lakewright.plans.trips.layers import FILE_MONTH
from lakewright.plans.trips.months import Month, in_months, rows_per_month
from lakewright.sources.tables import create_local_df


@dataclass(frozen=True)
class IngestResult:
    """Outcome of ingesting the expected month: 'loaded', 'up_to_date' or 'not_published'."""

    month: Month
    action: str


def ingest_month(run_date: date, source_df: DataFrame, lake: TripLake) -> IngestResult:
    """Ingest the month expected on `run_date` if it is published and not yet loaded. Does not backfill gaps."""
    month = Month.expected_on(run_date)
    lake.recover()
    if month in lake.months():
        return IngestResult(month, "up_to_date")
    if source_df.filter(in_months([month])).isEmpty():
        return IngestResult(month, "not_published")
    lake.write(source_df, [month])
    return IngestResult(month, "loaded")


def ingest_on(
    run_dates: Iterable[date], source_df: DataFrame, lake: TripLake
) -> DataFrame:
    """Run `ingest_month` for each date in order. Return one row per run with the lake's row count after that run."""
    reports = []
    for run_date in run_dates:
        result = ingest_month(run_date, source_df, lake)
        report = lake.read().agg(
            lit(run_date).alias("run_date"),
            lit(result.month.year).alias("year"),
            lit(result.month.month).alias("month"),
            lit(result.action).alias("action"),
            lit(result.month.folder).alias("folder"),
            count_if(
                in_months([result.month] if result.action == "loaded" else [])
            ).alias("rows_written"),
            count("*").alias("lake_rows"),
        )
        reports.append(report)
    return union_all(reports)


def backfill(
    source_df: DataFrame, lake: TripLake, excluded_months: Iterable[Month] = ()
) -> DataFrame:
    """Load all source months missing from the lake in one write, skipping `excluded_months` (loaded elsewhere).

    Return one row per source month with its source row count and the number of rows written by this run.
    """
    source_counts = rows_per_month(source_df)
    lake.recover()
    missing_months = sorted(
        set(source_counts) - set(excluded_months) - set(lake.months())
    )
    lake.write(source_df, missing_months)
    plan = create_local_df(
        lake.spark,
        [
            (
                *month,
                "backfilled" if month in missing_months else "present",
                month.folder,
                row_count,
            )
            for month, row_count in source_counts.items()
        ],
        "year int, month int, action string, folder string, source_rows bigint",
    )
    written_counts = (
        lake.read(missing_months)
        .groupBy(*FILE_MONTH)
        .agg(count("*").alias("rows_written"))
    )
    return plan.join(written_counts, list(FILE_MONTH), "left").fillna(
        {"rows_written": 0}
    )
