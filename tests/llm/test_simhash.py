"""Test SimHash fingerprints and near-duplicate clusters against a brute-force, all-pairs reference."""

from itertools import combinations
from random import Random

import pytest

from lakewright.llm import hamming, queries
from lakewright.llm.hamming import cluster_by_hamming_distance, variant_masks
from lakewright.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_classes,
)
from lakewright.sources.tables import create_local_df
from lakewright.workspace import store
from tests.compare import assert_same_rows
from tests.helpers import count_shuffle_records
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose


def test_simhash_matches_brute_force_on_edge_cases():
    for text in [*EDGE_CASE_TEXTS, "a b c d", "a a a a a b", generate_prose(1, 300)]:
        assert compute_simhash((text or "").encode()) % 2**64 == brute_force.simhash(
            text
        )


def test_any_three_bit_flips_leave_at_least_one_variant_unchanged():
    masks = variant_masks(0, segments=2)
    assert len(masks) == 64
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 2048), (3, 2048), (3, 25), (4, 2048)]
)
def test_clustering_handles_chains_skewed_buckets_and_near_misses(
    spark, distance, bucket_limit
):
    rng = Random(distance)

    def flip_random_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints[-5:]), rng.randint(1, 6))
        )
    fingerprints += [
        flip_random_bits(fingerprints[50], rng.randint(2, 9), range(32))
        for _ in range(300)
    ]
    fingerprints += [fingerprints[200] ^ low_bits for low_bits in range(0, 256, 3)]
    signed = [value - (value >> 63 << 64) for value in fingerprints]

    clusters_df = cluster_by_hamming_distance(
        create_local_df(spark, list(zip(signed)), "fingerprint bigint"),
        distance,
        bucket_limit,
    )
    expected = set(
        zip(
            signed,
            brute_force.cluster_fingerprints(fingerprints, signed, distance),
            strict=True,
        )
    )
    assert_same_rows(clusters_df, [pair for pair in expected if pair[0] != pair[1]])


def test_fingerprints_are_not_shuffled_once_per_variant(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, shuffle_record_counts = Random(5), []
    fingerprints = [rng.getrandbits(62) for _ in range(2000)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(63), 3))
        for value in fingerprints[:20]
    ]

    def store_spy(df, **metrics):
        shuffle_record_counts.append(count_shuffle_records(df))
        return store(df, **metrics)

    monkeypatch.setattr(hamming, "store", store_spy)
    clusters_df = cluster_by_hamming_distance(
        create_local_df(
            spark, list(zip(fingerprints + near_duplicates)), "fingerprint bigint"
        ),
        3,
    )
    assert_same_rows(
        clusters_df,
        [
            (max(pair), min(pair))
            for pair in zip(fingerprints, near_duplicates, strict=False)
        ],
    )
    assert sum(shuffle_record_counts) < 20 * len(fingerprints)


def test_handles_null_ids_blank_texts_and_duplicate_rows(spark):
    text_a, text_b, text_c = (generate_prose(seed, 3000) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (3, text_a + " More."),
        (None, text_b),
        (9, None),
        (8, " "),
        (5, text_c),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string")
    clusters_df = near_duplicate_classes(docs).drop("fingerprint")
    assert_same_rows(
        clusters_df,
        [(7, 3), (7, 3), (None, 3), (3, 3), (None, None), (9, 8), (8, 8), (5, 5)],
    )
    assert_same_rows(
        drop_near_duplicates(docs.union(docs)), [rows[3], rows[4], rows[6], rows[7]]
    )


def test_query_matches_brute_force(spark, small_dir, small_corpus):
    ids = [doc["doc_id"] for doc in small_corpus]
    fingerprints = [brute_force.simhash(doc["text"]) for doc in small_corpus]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        brute_force.cluster_fingerprints(fingerprints, ids),
        strict=True,
    )
    assert list(
        map(tuple, in_id_order(queries.simhash_classes(spark, small_dir)))
    ) == list(expected)
