"""Test repeated-passage detection against a brute-force set of all sliding windows."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import bucket_pointers, queries, suffix_dedup
from lakewright.llm.batches import lengths_to_offsets
from lakewright.llm.suffix_dedup import find_repeats, remaining_bytes, remaining_text
from lakewright.sources.tables import create_local_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose

small_alphabet_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abab", b"a" * 9]), max_size=40
).map(b"".join)


@settings(max_examples=200, deadline=None, database=None)
@given(data=small_alphabet_bytes, depth=st.integers(1, 40))
def test_bucket_pointers_order_suffixes_by_prefix(data, depth):
    pointers = bucket_pointers.compute_bucket_pointers(
        np.frombuffer(data, np.uint8), depth
    )
    prefixes = [
        data[start : start + depth].ljust(depth, b"\x00") for start in range(len(data))
    ]
    assert np.unique(pointers, return_inverse=True)[1].tolist() == list(
        map(sorted(set(prefixes)).index, prefixes)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(small_alphabet_bytes, max_size=5),
    length=st.integers(1, 20),
    gram=st.integers(1, 20),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length, gram
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    positions, anchor_by_window = [], {}
    runs = bucket_pointers.split_anchored_runs(data, offsets, length, min(gram, length))
    for text_index, start, count, anchor, may_repeat in zip(*runs):
        windows = [
            texts[text_index][offset : offset + length]
            for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == count
        positions += [(text_index, offset) for offset in range(start, start + count)]
    assert positions == [
        (index, offset)
        for index, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def assert_equals_brute_force(repeats_df, texts, min_length):
    rows = in_id_order(
        repeats_df.withColumns({"bytes": remaining_bytes(), "whole": remaining_text()})
    )
    for row, text, spans in zip(
        rows, texts, brute_force.find_repeated_spans(texts, min_length), strict=True
    ):
        segments = brute_force.segments_outside_spans(text, spans)
        assert (list(map(tuple, row.repeats)), row.bytes) == (spans, b"".join(segments))
        assert row.whole == (
            text and "".join(segment.decode(errors="ignore") for segment in segments)
        )


def test_handles_boundaries_overlaps_and_split_multibyte_characters(docs_of):
    passage = "".join(Random(1).choices("abcdefgh", k=100))
    long_text = generate_prose(5, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage[:50],
        passage[50:],
        passage,
        f"<{passage[:99]}>",
        f"<{passage}>",
        passage * 2,
    ]
    texts += [
        "z" * 100,
        "y" * 101,
        "xy" * 51,
        f"é{passage[::-1]}😀 a",
        f"ĩ{passage[::-1]}😁 b",
        long_text,
        long_text[9:],
    ]
    assert_equals_brute_force(find_repeats(docs_of(texts)), texts, 100)


@pytest.mark.parametrize("length", [12, 100])
def test_handles_frequent_passage_distributed_across_shards(
    docs_of, setting, monkeypatch, length
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5000)
    rng = Random(length)
    passage = generate_prose(0, 60)
    texts = [
        f"{generate_prose(seed, 8)}{passage[rng.randrange(90) : -rng.randrange(1, 90)]}!"
        for seed in range(1, 250)
    ]
    assert_equals_brute_force(
        find_repeats(docs_of(texts), length, runs_per_anchor=12), texts, length
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text_a = generate_prose(1, 40)
    text_b = generate_prose(2, 40)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (9, text_a),
        (-3, text_b + "a"),
        (-3, text_b + "b"),
    ]
    repeat_counts_df = find_repeats(
        create_local_df(spark, rows, "doc_id bigint, text string")
    ).selectExpr("doc_id", "size(repeats)")
    assert_same_rows(
        repeat_counts_df, [(None, 1), (4, 0), (4, 0), (9, 1), (-3, 0), (-3, 1)]
    )


def test_query_matches_brute_force(spark, small_dir, small_corpus):
    texts = [doc["text"] for doc in small_corpus]
    actual = in_id_order(queries.repeated_passages(spark, small_dir))
    for row, text, spans in zip(
        actual, texts, brute_force.find_repeated_spans(texts), strict=True
    ):
        size = len(text.encode())
        retained_bytes = b"".join(brute_force.segments_outside_spans(text, spans))
        assert row[1:] == (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
