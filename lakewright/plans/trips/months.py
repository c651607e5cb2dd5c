"""Helpers for file months, the partitions in which trips are published, ingested and overwritten."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

# The source feed name and its expected publication lag in months.
FEED = "yellow_tripdata"
PUBLICATION_LAG_MONTHS = 2


class Month(NamedTuple):
    """A calendar month. Instances sort chronologically."""

    year: int
    month: int

    @classmethod
    def of(cls, year: int | str, month: int | str) -> "Month":
        """Create a validated month from integers or strings such as '2025' and '04'."""
        first_day = date(int(year), int(month), 1)
        return cls(first_day.year, first_day.month)

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a YYYY-MM string."""
        year, _, month = text.partition("-")
        return cls.of(year, month)

    @classmethod
    def in_path(cls, path: str) -> "Month | None":
        """Parse the innermost year=YYYY/month=MM partition in `path`, or return None if there is none."""
        matches = re.findall(r"/year=(\d{1,4})/month=(0[1-9]|1[0-2])(?=/|$)", path)
        return cls.of(*matches[-1]) if matches else None

    @classmethod
    def expected_on(cls, run_date: date) -> "Month":
        """Return the latest month that should have been published by `run_date`."""
        year, month = divmod(
            cls(run_date.year, run_date.month).number - PUBLICATION_LAG_MONTHS, 12
        )
        return cls(year, month + 1)

    @property
    def number(self) -> int:
        """The number of months since the start of year 0."""
        return self.year * 12 + self.month - 1

    @property
    def partition(self) -> str:
        """The partition path relative to the feed directory, with the month zero-padded."""
        return f"year={self.year}/month={self.month:02d}"

    @property
    def folder(self) -> str:
        """The partition path relative to the lake root."""
        return f"{FEED}/{self.partition}"

    @property
    def file_name(self) -> str:
        """The source file name for this month."""
        return f"{FEED}_{self}.parquet"

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since the start of year 0, like `Month.number`."""
    return year * 12 + month - 1


def file_month_number() -> Column:
    """Return the month number of a trip's source file."""
    return month_number(col("year"), col("month"))


def month_number_of(date_col: str) -> Column:
    """Return the month number of a date or timestamp column."""
    return month_number(F.year(date_col), F.month(date_col))


def year_and_month(month_num: Column) -> tuple[Column, Column]:
    """Split a month number into `year` and `month` columns."""
    return floor(month_num / 12).cast("int").alias("year"), (
        pmod(month_num, lit(12)) + 1
    ).cast("int").alias("month")


def in_months(months: Iterable[Month]) -> Column:
    """Build a file month predicate that supports partition and row group pruning."""
    months_by_year = defaultdict(list)
    for month in months:
        months_by_year[month.year].append(month.month)
    condition = lit(False)
    for year, month_values in months_by_year.items():
        condition |= (col("year") == year) & col("month").isin(month_values)
    return condition


def months_before(cutoff: Month) -> Column:
    """Build a predicate for file months before `cutoff`."""
    return (col("year") < cutoff.year) | (
        (col("year") == cutoff.year) & (col("month") < cutoff.month)
    )


def rows_per_month(trips: DataFrame) -> dict[Month, int]:
    """Return the row count for each file month in `trips`. Collects at most 12 rows per year."""
    counts = trips.groupBy("year", "month").count().collect()
    return {Month(year, month): row_count for year, month, row_count in sorted(counts)}
