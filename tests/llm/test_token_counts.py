"""Test prefix token counts against encoding each prefix with the tokenizers library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from lakewright.llm import queries
from lakewright.llm.token_counts import (
    MergeHistory,
    PrefixCounter,
    count_prefixes,
    tokens_in_prefix,
    truncate_to_budget,
)
from lakewright.llm.tokenizer_files import (
    MERGES_FILE,
    compile_split_pattern,
    read_merge_list,
    tokenizer_path,
)
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'",
    "r",
    "e",
    "l",
    "ve",
    "s",
    "the",
    "7",
    "é",
    "😀",
    "!",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_merge_list(tokenizer_path(MERGES_FILE))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixCounter(
        MergeHistory(tokenizer.merges),
        tokenizer.special_strings,
        compile_split_pattern(),
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(MERGES_FILE))


def count_tokens(counter, text):
    return counter(pa.array([text.encode()]))[0].as_py()


def count_prefix_tokens(reference_tokenizer, text):
    return [
        len(reference_tokenizer.encode(text[:end], add_special_tokens=False))
        for end in range(len(text) + 1)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_prefix_counts_match_reference_tokenizer(counter, library, text):
    assert count_tokens(counter, text) == count_prefix_tokens(library, text)


@pytest.mark.parametrize("seed", range(10))
def test_skips_unreachable_merges(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        if (
            "".join(pair := (rng.choice(tokens[:9]), rng.choice(tokens[:9])))
            not in tokens
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    reference_tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    history = MergeHistory([(left.encode(), right.encode()) for left, right in merges])
    counter = PrefixCounter(history, [], compile_split_pattern())
    text = "".join(rng.choices(tokens, k=60))
    assert count_tokens(counter, text) == count_prefix_tokens(reference_tokenizer, text)


def test_prefix_lookup_and_truncation_use_persisted_counts(
    spark, tmp_path, docs_of, tokenizer, library
):
    texts = [text and text[:300] for text in [*EDGE_CASE_TEXTS, generate_prose(1, 50)]]
    count_prefixes(docs_of(texts), tokenizer).write.parquet(str(tmp_path / "counted"))
    derived_columns = {
        "of_nine": tokens_in_prefix(9),
        "cut": truncate_to_budget(5),
        "never": truncate_to_budget(-1),
    }
    for row in (
        spark.read.parquet(str(tmp_path / "counted"))
        .withColumns(derived_columns)
        .collect()
    ):
        counts = count_prefix_tokens(library, text := row.text or "")
        assert (row.prefix_tokens, row.n_tokens, row.of_nine) == (
            counts,
            counts[-1],
            counts[:10][-1],
        )
        assert (row.cut, row.never) == (
            text[: max(end for end, count in enumerate(counts) if count <= 5)],
            None,
        )


def test_counts_tokens_in_very_long_word(counter, library):
    text = "".join(Random(2).choices("etaoin", k=100_000))
    assert count_tokens(counter, text)[-1] == len(library.encode(text))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_merge_list(tokenizer_path("word_bpe_49k.json"))


def test_query_token_counts_match_reference_tokenizer(
    spark, small_dir, small_corpus, library
):
    for row, doc in zip(
        in_id_order(queries.token_budgets(spark, small_dir)), small_corpus, strict=True
    ):
        token_count = len(library.encode(doc["text"], add_special_tokens=False))
        assert row[:4] == (
            doc["doc_id"],
            len(doc["text"].encode()),
            token_count,
            token_count > 1024,
        )
        assert len(library.encode(doc["text"][: row.chars_within_limit])) == min(
            token_count, 1024
        )
