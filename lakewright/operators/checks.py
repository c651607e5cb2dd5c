"""Data quality checks that report failures without dropping rows."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from lakewright.operators.layout import union_all

log = logging.getLogger(__name__)

CHECK_RESULT_TYPE = "struct<check_name: string, rows_checked: bigint, failures: bigint, undecided: bigint>"


@dataclass(frozen=True)
class ConditionCheck:
    """A row-level SQL condition. As with a SQL CHECK constraint, a row fails on false but not on null."""

    name: str
    condition: str

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows for which the condition is false."""
        return df.filter(~expr(self.condition))


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check on `columns`. Nulls compare as equal, unless `skip_nulls` exempts keys containing a null."""

    name: str
    columns: tuple[str, ...]
    skip_nulls: bool = False

    def occurrences(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count the `occurrences` of each key and flag duplicates as `repeated`."""
        is_duplicate = col("occurrences") > 1
        for column in self.columns if self.skip_nulls else ():
            is_duplicate &= col(column).isNotNull()
        return (
            df.groupBy(*by, *self.columns)
            .agg(count("*").alias("occurrences"))
            .withColumn("repeated", is_duplicate)
        )

    def failing(self, df: DataFrame) -> DataFrame:
        """Return one row per duplicate key, with its occurrence count."""
        return self.occurrences(df).filter("repeated").drop("repeated")


Check = ConditionCheck | UniqueCheck


def not_null(name: str, column: str) -> ConditionCheck:
    """Create a check that `column` contains no nulls."""
    return ConditionCheck(name, f"{column} IS NOT NULL")


def _condition_results(checks: Sequence[ConditionCheck]) -> Column:
    """Build an aggregate expression that returns an array with one CHECK_RESULT_TYPE struct per check."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            count("*").alias("rows_checked"),
            count_if(~expr(check.condition)).alias("failures"),
            count_if(expr(check.condition).isNull()).alias("undecided"),
        )
        for check in checks
    ]
    return array(*results)


def _condition_report(
    df: DataFrame, checks: Sequence[ConditionCheck], by: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(_condition_results(checks).alias("results"))
        .select(*by, inline("results"))
    )


def _unique_report(df: DataFrame, check: UniqueCheck, by: Sequence[str]) -> DataFrame:
    return (
        check.occurrences(df, by)
        .groupBy(*by)
        .agg(
            lit(check.name).alias("check_name"),
            coalesce(F.sum("occurrences"), lit(0)).alias("rows_checked"),
            count_if("repeated").alias("failures"),
            lit(0).cast("bigint").alias("undecided"),
        )
    )


def check_report(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and group: check_name, rows_checked, failures, undecided (null conditions) and passed.

    All condition checks share one scan. Each uniqueness check adds a scan of its own columns.
    """
    condition_checks = [check for check in checks if isinstance(check, ConditionCheck)]
    reports = [_condition_report(df, condition_checks, by)] if condition_checks else []
    reports += [
        _unique_report(df, check, by)
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    return union_all(reports).withColumn("passed", col("failures") == 0)


def write_with_checks(
    df: DataFrame,
    checks: Sequence[ConditionCheck],
    write: Callable[[DataFrame], object],
) -> DataFrame:
    """Write `df` and return its `check_report`, using metrics observed during the write to avoid a second scan."""
    observation = Observation()
    write(df.observe(observation, to_json(_condition_results(checks)).alias("results")))
    results = inline(
        from_json(lit(observation.get["results"]), f"array<{CHECK_RESULT_TYPE}>")
    )
    return (
        df.sparkSession.range(0, 1, 1, 1)
        .select(results)
        .withColumn("passed", col("failures") == 0)
    )


def log_report(report: DataFrame) -> None:
    """Log each check's failure count. The report has one row per model and check."""
    for row in report.select("model", "check_name", "failures").collect():
        level = logging.WARNING if row.failures else logging.INFO
        log.log(
            level,
            "check %s on %s: %d failures",
            row.check_name,
            row.model,
            row.failures,
        )
