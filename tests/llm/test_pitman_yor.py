"""Test Gibbs sampling against the Chinese restaurant process, and the model's counts, normalisation and perplexity."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakewright.llm import all_reduce, queries, token_blocks
from lakewright.llm.hashing import group_hashes, uniform_from_keys, word_hashes
from lakewright.llm.pitman_yor import SamplerConfig, score_documents
from lakewright.llm.seating import PitmanYorProcess
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order

FAST_SAMPLER = SamplerConfig(burn_in=1, samples=2)


def sequential_seating_distribution(process, customers, other_tables, parent_prob):
    """Return the exact distribution of a dish's table count by seating each customer at an existing or new table."""
    weights = np.eye(1, customers + 1)[0]
    tables = np.arange(customers + 1)
    for seated in range(customers):
        new_table_weights = (
            weights
            * (process.strength + process.discount * (other_tables + tables))
            * parent_prob
        )
        weights = weights * np.maximum(seated - process.discount * tables, 0) + np.roll(
            new_table_weights, 1
        )
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.95])
@pytest.mark.parametrize(
    ("customers", "other_tables", "parent"),
    [
        (2, 0, 0.5),
        (7, 30, 0.01),
        (300, 500, 0.05),
        (600, 3, 1e-6),
        (2000, 10**4, 0.02),
        (2000, 10**6, 0.01),
    ],
)
def test_sampled_table_counts_match_sequential_seating_distribution(
    discount, customers, other_tables, parent
):
    process = PitmanYorProcess(discount, 2.0)
    keys = np.arange(4000, dtype=np.uint64)
    dish_params = (
        np.full(len(keys), value) for value in (customers, other_tables, parent)
    )
    samples = process.draw_tables(
        *dish_params, uniform_from_keys(keys, 0), uniform_from_keys(keys, 1)
    )
    empirical_pmf = np.bincount(samples, minlength=customers + 1) / len(keys)
    assert (
        np.abs(
            (
                empirical_pmf
                - sequential_seating_distribution(
                    process, customers, other_tables, parent
                )
            ).cumsum()
        ).max()
        < 0.06
    )


@settings(deadline=None, database=None)
@given(numbers=st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varint_encoding_and_array_packing_round_trip(numbers):
    values = np.array(numbers, np.int64)
    encoded_chunks = all_reduce.to_varints(
        values[:, None], np.array([0, midpoint := len(values) // 2, len(values)])
    )
    decoded = [
        all_reduce.from_varints(np.frombuffer(chunk, np.uint8)).tolist()
        for chunk in encoded_chunks.to_pylist()
    ]
    assert decoded == [numbers[:midpoint], numbers[midpoint:]]
    assert (
        all_reduce.unpack_arrays(all_reduce.pack_arrays(values=values))[
            "values"
        ].tolist()
        == numbers
    )


@settings(deadline=None, database=None)
@given(
    numbers=st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(0, 20)
        | st.integers(2**64 - 20, 2**64 - 1)
    )
)
def test_group_hashes_distinguishes_hashes_differing_only_in_low_bits(numbers):
    hashes = np.array(numbers, np.uint64)
    groups = group_hashes(hashes)
    assert groups.order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert (
        groups.distinct.tolist()
        == hashes[groups.order[groups.starts]].tolist()
        == sorted(set(numbers))
    )
    assert groups.distinct[groups.group].tolist() == numbers


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["a"],
        [" ", ""],
        [*EDGE_CASE_TEXTS, " A\x0b\x1cÉ\xa0b\x85\0 \r\n", "a B " * 500],
    ],
)
def test_tokenize_block_hashes_each_distinct_word_once(monkeypatch, texts):
    texts, hashed_words = [(text or "").encode() for text in texts], []
    monkeypatch.setattr(
        token_blocks,
        "word_hashes",
        lambda words: hashed_words.extend(words) or word_hashes(words),
    )
    rows = [
        {"doc_id": 1, "training": True, "bytes": text}
        for text in [b"of another block", *texts]
    ]
    block = token_blocks._tokenize_block(pa.RecordBatch.from_pylist(rows)[1:])

    expected = [
        word
        for text in texts
        for word in [*text.lower().split(), token_blocks.END_TOKEN]
    ]
    assert block.words[block.tokens].tolist() == word_hashes(expected).tolist()
    assert block.lengths.tolist() == [len(text.split()) + 1 for text in texts]
    assert len(hashed_words) - 1 <= len(block.words) == len(set(expected))


def test_text_probabilities_sum_to_one(docs_of):
    """With one known word plus the unknown token, texts of up to twelve words cover almost all the probability mass."""
    training_texts = ["", "a", "a", "a", "a a"] * 300
    held_out_texts = [
        " ".join(words)
        for length in range(13)
        for words in product(["a", "unknown"], repeat=length)
    ]
    scores = score_documents(
        docs_of([*held_out_texts, *training_texts]),
        col("doc_id") >= len(held_out_texts),
        FAST_SAMPLER,
    )
    assert sum(
        10**row.score for row in scores.filter("held_out").collect()
    ) == pytest.approx(1, abs=1e-6)


def test_scores_are_independent_of_block_size_and_all_reduce_topology(
    docs_of, monkeypatch
):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abcdefg", range(7, 0, -1), k=100)) for _ in range(200)),
    ]
    is_training = col("doc_id") % 5 != 0
    baseline = in_id_order(
        score_documents(docs_of(texts).coalesce(1), is_training, FAST_SAMPLER)
    )
    monkeypatch.setattr(all_reduce, "NUMBERS_PER_SHARD", 3000)
    monkeypatch.setattr(all_reduce, "TEAM_SIZE", 3)
    partitioned = in_id_order(
        score_documents(
            docs_of(texts).repartition(3), is_training, FAST_SAMPLER, block_bytes=3000
        )
    )

    assert [row.score for row in partitioned] == pytest.approx(
        [row.score for row in baseline], rel=1e-12
    )
    expected = brute_force.add_one_unigram_scores(
        texts, [doc_id % 5 != 0 for doc_id in range(len(texts))]
    )
    assert np.array([row[2:6] for row in partitioned]) == pytest.approx(
        np.array(expected)
    )


def test_held_out_perplexity_approaches_source_perplexity(docs_of):
    rng = Random(3)
    words = [f"w{index}" for index in range(200)]
    transitions = {word: rng.sample(words, 4) for word in words}

    def generate_random_walk():
        path = ["w0"]
        while len(path) < 300:
            path.append(rng.choice(transitions[path[-1]]))
        return path

    texts = [
        " ".join(rng.sample(generate_random_walk(), 300)),
        *(" ".join(generate_random_walk()) for _ in range(150)),
    ]
    shuffled, *unshuffled = in_id_order(
        score_documents(docs_of(texts), col("doc_id") > 10, FAST_SAMPLER)
    )
    assert (
        all(4 < row.perplexity < 5.5 for row in unshuffled[:10])
        and shuffled.perplexity > 200
    )


def test_scores_are_zero_without_training_data(docs_of):
    scores = score_documents(
        docs_of(["a b", None]),
        lit(None).cast("boolean"),
        SamplerConfig(burn_in=0, samples=1),
    )
    assert [row[1:7] for row in in_id_order(scores)] == [
        (True, 3, 0, 0, 0.0, 0.0),
        (True, 1, 0, 0, 0.0, 0.0),
    ]


def test_query_holds_out_one_seventh_and_beats_unigram_baseline(
    spark, small_dir, small_corpus
):
    is_training = [
        zlib.crc32(str(doc["doc_id"]).encode()) % 7 != 2 for doc in small_corpus
    ]
    rows = in_id_order(queries.language_model_scores(spark, small_dir))
    assert [not row.held_out for row in rows] == is_training
    expected = brute_force.add_one_unigram_scores(
        [doc["text"] for doc in small_corpus], is_training
    )
    assert np.array([row[2:6] for row in rows]) == pytest.approx(np.array(expected))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
