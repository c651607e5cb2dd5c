"""Tests for user streams, file ingestion and account erasure under failures, restarts and reruns."""

import json
import sys
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from lakewright.errors import MissingInputError
from lakewright.locations import read_table
from lakewright.plans.users import erasure, landed_files, sql, streams
from lakewright.plans.users.messages import READER_FIELDS
from lakewright.plans.users.responses import USER_RESPONSES, flatten_users
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.inbox import MountedInbox, RemoteInbox
from lakewright.sources.tables import create_local_df
from lakewright.streaming import runner
from lakewright.streaming.runner import RunPolicy
from tests import odd_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.helpers import (
    NO_DELAY_POLICY,
    FlakySink,
    simulate_file_arrivals,
    get_file_mtimes,
    make_source_df,
)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: AppendTable(spark, str(tmp_path / name))


def test_each_response_is_published_or_skipped_exactly_once(spark, tmp_path, table):
    responses = odd_rows.user_responses()
    topic = table("topic")
    skipped = table("skipped")
    flaky_sink = FlakySink(topic)
    for stream in simulate_file_arrivals(
        spark, USER_RESPONSES, responses, tmp_path / "inbox", count=2
    ):
        streams.publish_users(
            stream, flaky_sink, skipped, str(tmp_path / "checkpoint"), NO_DELAY_POLICY
        )
    published = {
        row.response_id: json.loads(row.msg_value) for row in topic.read().collect()
    }
    processed_ids_df = (
        topic.read().select("response_id").union(skipped.read().select("response_id"))
    )
    assert_same_rows(processed_ids_df, [response[:1] for response in responses])
    assert all(
        set(message) == {*READER_FIELDS, "dob"} for message in published.values()
    )
    assert len({message["id"] for message in published.values()}) == len(published)
    assert published[responses[0][0]]["address"] == "7 Elm Row, Ashby, Nor, Aland"


def flatten_response_bodies(spark, *bodies):
    rows = [
        (response_id, odd_rows.JUNE, body) for response_id, body in enumerate(bodies)
    ]
    return flatten_users(make_source_df(spark, USER_RESPONSES, rows))


@pytest.mark.parametrize("other_element", ["", ", 7"])
def test_numeric_literals_are_preserved_verbatim(spark, other_element):
    literals = [
        "12.50",
        "1e2",
        "12345678.0",
        "-0",
        "-1.0E-7",
        "123456789012345678901234567890",
    ]
    user_template = '{{"gender": "a: 1.50, \\"b\\": 2.0}}", "location": {{"postcode" : {0} }}, "phone": {0}}}'
    flattened_df = flatten_response_bodies(
        spark,
        *(
            f'{{"results": [{user_template.format(number)}{other_element}]}}'
            for number in literals
        ),
    )
    actual_df = flattened_df.filter("result_index = 0").select(
        "gender", "post_code", "phone"
    )
    assert_same_rows(
        actual_df, [('a: 1.50, "b": 2.0}', number, number) for number in literals]
    )


def test_json_encoded_string_is_not_parsed_as_user(spark):
    body = json.dumps(
        {
            "results": [
                json.dumps({"gender": "quoted"}),
                {"gender": "real"},
                [{"gender": "nested"}],
            ]
        }
    )
    assert collect_sorted_rows(
        flatten_response_bodies(spark, body).select("result_index", "gender")
    ) == [(0, None), (1, "real"), (2, None)]


def test_each_landed_file_is_ingested_exactly_once_despite_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    target_path = str(tmp_path / "responses")
    with pytest.raises(MissingInputError):
        landed_files.load_response_files(spark, str(landing_dir), target_path)
    original_append = AppendTable.append
    failures = [ConnectionError("the target did not answer")]

    def append_and_fail_once(*args, **kwargs):
        original_append(*args, **kwargs)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(AppendTable, "append", append_and_fail_once)
    first_batch = {
        "a b+%.json": '{\r\n"results": [1, {}]}\n',
        "empty.json": "",
        "notes.txt": "{}",
    }
    second_batch = {
        "cut.json": '{"results": [',
        "none.json": '{"results": "é"}',
        "also empty.json": "",
    }
    landing_dir.mkdir()
    for batch in ({}, first_batch, second_batch, {}):
        for name, body in batch.items():
            (landing_dir / name).write_bytes(body.encode())
        responses_df = landed_files.load_response_files(
            spark, str(landing_dir), target_path, NO_DELAY_POLICY
        )

    assert collect_sorted_rows(
        responses_df.filter("fetched_at IS NOT NULL").select("response_id")
    ) == [(1,), (2,), (3,), (4,), (5,)]
    assert collect_sorted_rows(landed_files.get_response_statuses(responses_df)) == [
        ("a b+%.json", 23, first_batch["a b+%.json"], "ok", 2),
        ("also empty.json", 0, "", "malformed", 0),
        ("cut.json", 13, second_batch["cut.json"], "malformed", 0),
        ("empty.json", 0, "", "malformed", 0),
        ("none.json", 17, second_batch["none.json"], "no_results", 0),
    ]


def test_driver_does_not_index_every_landed_file(spark, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    for i in range(2000):
        (landing_dir / f"{i}.json").write_text(str(i))
    files_discovered = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    count_before = files_discovered.getCount()
    responses_df = landed_files.load_response_files(
        spark, str(landing_dir), str(tmp_path / "responses"), NO_DELAY_POLICY
    )
    assert files_discovered.getCount() - count_before < 500
    assert_same_rows(
        responses_df.select("file_name", "body"),
        [(f"{i}.json", str(i)) for i in range(2000)],
    )


@pytest.mark.parametrize("kind", [MountedInbox, RemoteInbox])
def test_nested_landing_dir_loads_in_batches_and_resumes_after_time_limit(
    spark, tmp_path, monkeypatch, setting, kind
):
    bodies = {
        "a [1]*+%20.json": "{}",
        "b.json": "",
        "day=1/a.json": "é\r\n",
        "day=1/x.json/c.json": "[]",
    }
    for name, body in {**bodies, "_temporary/d.json": "{"}.items():
        (path := tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    setting("fs.viewfs.mounttable.landing.link./files", tmp_path.as_uri())
    monkeypatch.setattr(kind, "files_per_read", 3)
    landing_dir = (
        "viewfs://landing/files/inbox"
        if kind is RemoteInbox
        else str(tmp_path / "inbox")
    )
    expected = [
        (response_id, *file) for response_id, file in enumerate(bodies.items(), 1)
    ]
    for time_limit, expected_count in ((0, 3), (None, 4), (None, 4)):
        policy = RunPolicy(attempts=1, time_limit_seconds=time_limit)
        responses_df = landed_files.load_response_files(
            spark, landing_dir, str(tmp_path / "responses"), policy
        )
        assert (
            collect_sorted_rows(responses_df.select("response_id", "file_name", "body"))
            == expected[:expected_count]
        )


def test_interval_polling_loads_files_as_they_arrive(spark, tmp_path, monkeypatch):
    (landing_dir := tmp_path / "inbox").mkdir()
    pending_files = ["_b.json", "a.json"]
    target_path = str(tmp_path / "responses")

    def write_next_file_or_exit(seconds):
        assert 3000 < seconds < 3600
        (
            landing_dir / (pending_files.pop() if pending_files else sys.exit())
        ).write_text("{}")

    monkeypatch.setattr(
        runner,
        "time",
        SimpleNamespace(monotonic=time.monotonic, sleep=write_next_file_or_exit),
    )
    with pytest.raises(SystemExit):
        landed_files.load_response_files(
            spark,
            str(landing_dir),
            target_path,
            RunPolicy(attempts=1, interval="1 hour"),
        )
    responses_df = AppendTable(spark, target_path).read()
    assert collect_sorted_rows(responses_df.select("response_id", "file_name")) == [
        (1, "a.json"),
        (2, "_b.json"),
    ]


def test_resumed_erasure_deletes_same_ids_from_both_tables(
    spark, tmp_path, monkeypatch
):
    # The accounts are dummy test data.
    rows_by_table = {
        "users": [("1", " Gone@Example.org "), ("2", None), ("3", "other@example.org")],
        "created": [
            ("1", "other@example.org"),
            ("2", "two@example.org"),
            ("2", "two@example.org"),
            (None, None),
        ],
    }
    tables = [
        SnapshotTable(spark, str(tmp_path / name)).start_as(
            create_local_df(spark, rows, "id string, email string")
        )
        for name, rows in rows_by_table.items()
    ]
    requests_df = create_local_df(
        spark, [("GONE@example.org",), (None,)], "email string"
    )
    erasure_log = SnapshotTable(spark, str(tmp_path / "erased"))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(tables[1], "compact", lambda **_: sys.exit())
        erasure.erase_accounts(requests_df, tables, erasure_log)

    erasure.erase_accounts(requests_df, tables, erasure_log)
    for table, rows in zip(tables, rows_by_table.values()):
        assert_same_rows(table.read(), rows[1:])
    unpurged_dirs = {
        Path(row.folder).name
        for row in erasure.find_unpurged_folders(tables, erasure_log).collect()
    }
    assert (
        unpurged_dirs
        == {Path(folder).name for table in tables for folder in table.unused_folders()}
        and len(unpurged_dirs) == 2
    )
    mtimes_before = get_file_mtimes(tmp_path)
    erasure.erase_accounts(requests_df, tables, erasure_log)
    assert get_file_mtimes(tmp_path) == mtimes_before
