"""Parse, import and merge inflation data releases published as CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lakewright.functions.csv_text import parse_record
from lakewright.functions.text import read_double
from lakewright.operators.keyed import last_per_key
from lakewright.operators.layout import (
    with_column_evaluated_once,
    range_partition_and_sort,
)
from lakewright.operators.quarantine import (
    filter_accepted,
    parsed_once,
    filter_rejected,
)
from lakewright.plans.inflation.series import SERIES_YEAR_KEYS, valid_series_rows
from lakewright.plans.inflation.warehouse import COUNTRY_INFLATION
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.csv_files import LINES_DDL, data_lines
from lakewright.sources.tables import SourceTable

INFLATION_CSV = SourceTable("inflation_csv", LINES_DDL)
SOURCE_ORDER = ("country_code", "year")
MAX_YEAR = 65_535


def read_release(lines: DataFrame) -> DataFrame:
    """Parse each data line into the source table's schema, adding a rejection `reason` that is null for valid lines."""
    col_names = COUNTRY_INFLATION.schema.names
    raw_cols = {name: coalesce(f"record.{name}", lit("")) for name in col_names}
    typed_cols = {
        "year": when(
            raw_cols["year"].rlike(r"^\d+\z"), raw_cols["year"].try_cast("int")
        ),
        "inflation_rate": when(raw_cols["inflation_rate"] == "", 0.0).otherwise(
            read_double(raw_cols["inflation_rate"])
        ),
    }
    reason = (
        when(
            col("record").isNull() | col("record.miscounted").isNotNull(), "field_count"
        )
        .when(col("year").isNull() | (col("year") > MAX_YEAR), "bad_year")
        .when(col("inflation_rate").isNull(), "bad_rate")
    )
    records = with_column_evaluated_once(
        data_lines(lines), "record", parse_record(col("line_text"), col_names)
    )
    typed_record = struct(
        *[value.alias(name) for name, value in (raw_cols | typed_cols).items()]
    )
    typed_lines = with_column_evaluated_once(records, "typed", typed_record).select(
        *records.columns, "typed.*"
    )
    return typed_lines.withColumn("reason", reason).drop("record")


def import_release(
    lines: DataFrame, table: SnapshotTable, quarantine: SnapshotTable
) -> DataFrame:
    """Quarantine invalid lines, overwrite the source table with the rest sorted by country and year, and return it."""
    with parsed_once(read_release(lines), "line_text") as parsed:
        quarantine.replace(filter_rejected(parsed).select(*lines.columns, "reason"))
        return table.replace(
            range_partition_and_sort(
                filter_accepted(parsed).select(COUNTRY_INFLATION.schema.names),
                SOURCE_ORDER,
            )
        )


def merge_release(lines: DataFrame, series_table: SnapshotTable) -> DataFrame:
    """Upsert a release into the series table, keeping the last line for each series and year.

    Each returned row has its previous rate in `old_rate` and its merge outcome in `action`.
    """
    valid_rows = valid_series_rows(filter_accepted(read_release(lines)))
    rates = valid_rows.select(
        *SERIES_YEAR_KEYS,
        "file_name",
        "line_no",
        col("inflation_rate").alias("new_rate"),
    )
    updates = last_per_key(rates, SERIES_YEAR_KEYS, ["file_name", "line_no"])
    existing = series_table.read().select(
        *SERIES_YEAR_KEYS, col("inflation_rate").alias("old_rate")
    )
    old_rate = col("old_rate")
    new_rate = col("new_rate")
    action = (
        when(old_rate.isNull(), "inserted")
        .when(new_rate.isNull(), "kept")
        .when(old_rate == new_rate, "confirmed")
    )
    merged = existing.join(updates, list(SERIES_YEAR_KEYS), "full").select(
        *SERIES_YEAR_KEYS,
        old_rate,
        coalesce(new_rate, old_rate).alias("inflation_rate"),
        action.otherwise("revised").alias("action"),
    )
    return series_table.replace(merged, hidden=["old_rate", "action"])
