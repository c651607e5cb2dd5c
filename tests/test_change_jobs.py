"""Tests for CDC jobs with late-arriving events, failures and reruns."""

from lakewright.locations import read_table
from lakewright.plans.changes import sql, state
from lakewright.plans.changes.feed import CDC_MESSAGES, STUDENT_TOPIC
from lakewright.plans.changes.state import STUDENT_BASE
from lakewright.sinks.append_table import AppendTable
from tests.compare import collect_sorted_rows
from tests.helpers import simulate_file_arrivals, make_source_df
from tests.odd_rows import JUNE, make_cdc_envelope, write_table


def test_late_update_does_not_restore_deleted_student(spark, tmp_path):
    base_df = make_source_df(spark, STUDENT_BASE, [(1, "Ana")])
    dead_letter_table = AppendTable(spark, str(tmp_path / "unusable"))
    inbox = tmp_path / "inbox"
    for offset, value in enumerate(
        [make_cdc_envelope("d", 1, 20), make_cdc_envelope("u", 1, 10, "Bo")]
    ):
        write_table(
            inbox / f"{offset}.parquet",
            CDC_MESSAGES,
            [(STUDENT_TOPIC, 0, offset, JUNE, None, value)],
        )
        replica_df = state.stream_to_replica(
            CDC_MESSAGES.watch(spark, str(inbox)),
            base_df,
            str(tmp_path / "replica"),
            dead_letter_table,
        )
    assert collect_sorted_rows(replica_df) == [(1, None, True, 20)]
