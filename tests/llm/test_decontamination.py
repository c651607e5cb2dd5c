"""Tests for spaced-seed contamination detection against a brute-force comparison of all item-document pairs."""

from itertools import combinations
from random import Random

import pytest

from lakewright.llm import decontamination, queries
from lakewright.llm.decontamination import (
    MIN_MATCHING_WORDS,
    SEED_MASKS,
    WINDOW_WORDS,
    find_contamination,
)
from lakewright.llm.tables import BENCHMARK
from tests.helpers import make_source_df
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose


def test_seed_masks_tolerate_every_allowed_mismatch_pattern():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for mismatches in combinations(
        range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHING_WORDS
    ):
        assert any(placement.isdisjoint(mismatches) for placement in placements)


@pytest.mark.parametrize(("threshold", "filter_bits"), [("10m", 1 << 27), ("-1", 64)])
def test_matches_brute_force_on_mutated_and_truncated_passages(
    spark, docs_of, setting, monkeypatch, threshold, filter_bits
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = Random(1)
    items = [
        generate_prose(seed, word_count)
        for seed, word_count in enumerate([6, 7, 12, 13, 15, 16, 20, 40])
    ]

    def make_leaked_text(seed):
        words = rng.choice(items).split()[rng.choice([0, 0, 2]) :]
        mutated = " ".join(
            "other" if rng.random() < 0.05 * (seed % 6) else word for word in words
        )
        return rng.choice(
            [
                mutated,
                f"{generate_prose(seed, 9)} {mutated.upper().replace(' ', ' -- ')}\n{generate_prose(-seed, 9)}",
            ]
        )

    texts, items = [*EDGE_CASE_TEXTS, *map(make_leaked_text, range(100, 400))], [
        *items,
        None,
        "",
    ]
    results = in_id_order(
        find_contamination(
            docs_of(texts), make_source_df(spark, BENCHMARK, list(enumerate(items)))
        )
    )
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if brute_force.overlaps(text, item)
        ]
        for text in texts
    ]
    assert [(row.contaminated, row.item_ids) for row in results] == [
        (bool(item_ids), item_ids) for item_ids in expected
    ]
    assert 80 < sum(map(bool, expected)) < 220


def test_short_items_tolerate_allowed_mismatches_at_any_position(spark, docs_of):
    max_mismatches = {7: 1, 8: 1, 9: 1, 10: 1, 11: 2, 12: 2, 13: 2, 14: 2, 15: 2}
    items = {length: generate_prose(length, length) for length in max_mismatches}
    cases = {}
    for length, item in items.items():
        for count in range(max_mismatches[length] + 2):
            for mismatches in combinations(range(length), count):
                mutated = " ".join(
                    "other" if position in mismatches else word
                    for position, word in enumerate(item.split())
                )
                for text in (
                    mutated,
                    f"{generate_prose(1, 20)} {mutated} {generate_prose(2, 20)}",
                ):
                    cases[text] = [length] if count <= max_mismatches[length] else []
    results = in_id_order(
        find_contamination(
            docs_of(list(cases)), make_source_df(spark, BENCHMARK, list(items.items()))
        )
    )
    assert [row.item_ids for row in results] == list(cases.values())


def test_items_below_min_length_match_only_whole_documents_and_are_logged(
    spark, docs_of, caplog
):
    items = [generate_prose(length, length) for length in range(1, 8)]
    texts = [
        *map(str.upper, items),
        *(f"{item} {generate_prose(9, 20)}" for item in items),
    ]
    results = in_id_order(
        find_contamination(
            docs_of(texts), make_source_df(spark, BENCHMARK, list(enumerate(items)))
        )
    )
    assert [row.item_ids for row in results] == [[item_id] for item_id in range(7)] + [
        []
    ] * 6 + [[6]]
    assert "6 benchmark items have under 7 words" in caplog.text


def test_handles_unspaced_scripts_and_null_item_ids(spark, docs_of):
    item = "一二三四五六七八九十百千万円年月"
    benchmark_df = make_source_df(spark, BENCHMARK, [(None, item), (None, item)])
    results = in_id_order(
        find_contamination(
            docs_of([f"本日{item.replace('八', '人')}です", item[:12]]), benchmark_df
        )
    )
    assert [row[2:] for row in results] == [(True, [], 2), (False, [], None)]


def test_query_finds_exactly_the_leaked_items(spark, small_dir, small_corpus):
    items = BENCHMARK.read(spark, small_dir).orderBy("item_id").collect()
    expected = [
        [item_id for item_id, item in items if brute_force.overlaps(doc["text"], item)]
        for doc in small_corpus
    ]
    assert [
        row.item_ids
        for row in in_id_order(queries.benchmark_overlaps(spark, small_dir))
    ] == expected
    assert any(expected)
