"""Tests for the data stored and published by the inflation jobs."""

import pyarrow.parquet as pq
import pytest
from lakewright.plans.inflation.releases import (
    INFLATION_CSV,
    import_release,
    merge_release,
    read_release,
)
from lakewright.plans.inflation.series import yearly_rates
from tests.compare import collect_sorted_rows
from tests.helpers import make_source_df


def test_csv_opening_quote_is_recognized_only_at_field_start(spark):
    names = ['O"Hara', '"O""Hara, B"', 'a"b"c""', '"open', '"closed"early']
    lines = [
        ("a.csv", line_no, f"A,{name},r,s,i,C,n,2020,1.5")
        for line_no, name in enumerate(names, 2)
    ]
    assert collect_sorted_rows(
        read_release(make_source_df(spark, INFLATION_CSV, lines)).select(
            "line_no", "country_name", "reason"
        )
    ) == [
        (2, 'O"Hara', None),
        (3, 'O"Hara, B', None),
        (4, 'a"b"c""', None),
        (5, "", "field_count"),
        (6, "", "field_count"),
    ]
