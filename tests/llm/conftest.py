"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
import tiktoken

from lakewright.llm.tokenizer_files import (
    RANKS_FILE,
    SPLIT_PATTERN,
    read_ranks,
    tokenizer_path,
)
from lakewright.sources.tables import create_local_df


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from texts, using each text's index as its `doc_id`."""
    return lambda texts: create_local_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


@pytest.fixture(scope="session")
def small_corpus(small_dir) -> list[dict]:
    """Return the sample documents sorted by `doc_id`."""
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    ranks = read_ranks(tokenizer_path(RANKS_FILE))
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
