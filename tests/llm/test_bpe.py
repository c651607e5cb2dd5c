"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import bpe, queries
from lakewright.llm.tokenizer_files import (
    RANKS_FILE,
    SINGLE_BYTES,
    SPLIT_PATTERN,
    read_ranks,
    tokenizer_path,
)
from lakewright.sources.tables import create_local_df
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order


def make_codec_and_reference(ranks):
    reference = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.BytePairCodec(ranks), reference


def encode_texts(codec, texts):
    return codec.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def both(request):
    return make_codec_and_reference(read_ranks(tokenizer_path(request.param)))


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("ab '\nst0é", max_size=80), max_size=20))
def test_matches_tiktoken_on_arbitrary_text(both, texts):
    codec, reference = both
    assert encode_texts(codec, texts) == list(map(reference.encode_ordinary, texts))


def test_matches_tiktoken_at_bucket_width_boundaries(both):
    codec, reference = both
    rng = Random(1)
    lengths = [width + offset for width in bpe.MergeRankTable for offset in (0, 1)]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*lengths, 50_000]
        for alphabet in ("a", "thein")
    ]
    assert encode_texts(codec, texts) == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_with_random_merge_ranks(seed):
    rng = Random(seed)
    words = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)
    )
    codec, reference = make_codec_and_reference(
        {token: rank for rank, token in enumerate([*SINGLE_BYTES, *words])}
    )
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 40), 2000]
        for _ in range(5)
    ]
    assert encode_texts(codec, texts) == list(map(reference.encode_ordinary, texts))


def test_edge_case_texts_round_trip(docs_of, both):
    codec, reference = both
    for row in bpe.decode(bpe.encode(docs_of(EDGE_CASE_TEXTS), codec), codec).collect():
        assert (row.token_ids, row.decoded) == (
            reference.encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark):
    codec = bpe.BytePairCodec({token: rank for rank, token in enumerate(SINGLE_BYTES)})
    tokens_df = create_local_df(
        spark,
        [([97, 255],), ([97, 256],), ([-5],), ([None],), ([],), (None,)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(tokens_df, codec).collect()] == [
        b"a\xff",
        None,
        None,
        None,
        b"",
        b"",
    ]


def test_query_hashes_token_ids_and_decoded_bytes(
    spark, small_dir, small_corpus, library_encoding
):
    for row, doc in zip(
        in_id_order(queries.bpe_round_trip(spark, small_dir)), small_corpus, strict=True
    ):
        ids = library_encoding.encode_ordinary(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        assert tuple(row) == (doc["doc_id"], len(ids), *digests)
