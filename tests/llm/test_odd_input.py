"""Edge cases every operator must handle: empty input, nulls, duplicates, very long texts and column name collisions."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, when

from lakewright.functions.names import quoted
from lakewright.llm import bpe
from lakewright.llm.decontamination import find_contamination
from lakewright.llm.language_id import identify_language, train_dictionaries
from lakewright.llm.licenses import scan_licenses
from lakewright.llm.pitman_yor import SamplerConfig, score_documents
from lakewright.llm.quality import judge_quality, compute_text_metrics
from lakewright.llm.queries import URL_RULES
from lakewright.llm.simhash import near_duplicate_classes
from lakewright.llm.suffix_dedup import find_repeats
from lakewright.llm.token_counts import count_prefixes
from lakewright.llm.tokenizer_files import (
    MERGES_FILE,
    RANKS_FILE,
    read_merge_list,
    read_ranks,
    tokenizer_path,
)
from lakewright.llm.url_filter import apply_url_rules, create_rules_df
from lakewright.sources.tables import create_local_df
from tests.compare import assert_same_rows
from tests.helpers import physical_plan
from tests.llm.texts import generate_prose

OPERATORS = {
    "bpe": lambda docs: bpe.encode_and_decode(
        docs, bpe.BytePairCodec(read_ranks(tokenizer_path(RANKS_FILE)))
    ),
    "quality": judge_quality,
    "simhash": near_duplicate_classes,
    "repeats": find_repeats,
    "language_model": lambda docs: score_documents(
        docs, col("doc_id") > 1, SamplerConfig(burn_in=0, samples=1)
    ),
    "token_counts": lambda docs: count_prefixes(
        docs, read_merge_list(tokenizer_path(MERGES_FILE))
    ),
    "urls": lambda docs: apply_url_rules(
        docs, create_rules_df(docs.sparkSession, URL_RULES)
    ),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    ),
    "language": lambda docs: identify_language(docs, train_dictionaries(docs)),
    "licenses": scan_licenses,
}
INTERNAL_COLUMN_NAMES = [
    "_value",
    "_KEY",
    "_key_",
    "_finding",
    "_measures",
    "_place",
    "m",
    "key",
    "bytes",
    "start",
    "a.b`c",
]
RESULT_COLUMN_NAMES = [
    "token_ids",
    "N_TOKENS",
    "kept",
    "fingerprint",
    "repeats",
    "score",
    "rule",
    "contaminated",
    "license",
]


def edge_case_docs(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, None),
        (3, generate_prose(1, 40)),
        (3, generate_prose(1, 40)),
        (3, "same id"),
    ]
    rows += [
        (4, generate_prose(2, 150_000)),
        (5, "x" * 200_000),
        (6, "All rights reserved. " * 10_000),
        (-(2**63), "lowest"),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string").union(
        spark.sql("SELECT 7, string(X'61FF20C3')")
    )
    extra_columns = {
        "lang": when(col("doc_id") > 2, "xx"),
        "url": left("text", lit(30)),
        "html": col("text"),
    }
    return docs.withColumns(
        extra_columns
        | {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES]}
    )


def check_operator(spark, name, is_empty):
    docs = edge_case_docs(spark).where(lit(not is_empty))
    result_df = OPERATORS[name](docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    passthrough_columns = [
        quoted(column)
        for column in ["doc_id", *INTERNAL_COLUMN_NAMES]
        if column in result_df.columns
    ]
    assert len(passthrough_columns) == (
        1 if name in ("simhash", "language_model") else 1 + len(INTERNAL_COLUMN_NAMES)
    )
    rows = result_df.select(
        *passthrough_columns, F.hash(*map(quoted, result_df.columns))
    ).collect()
    assert_same_rows([row[:-1] for row in rows], docs.select(passthrough_columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, name):
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda is_empty: check_operator(spark.newSession(), name, is_empty),
                [False, True],
            )
        )


@pytest.mark.parametrize("name", ["quality", "urls", "licenses"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, name):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "text AS url", "text AS html"
    )
    plans = physical_plan(OPERATORS[name](docs)) + physical_plan(
        docs.select(compute_text_metrics(col("text")))
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("name", ["bpe", "token_counts", "language"])
def test_python_udf_is_evaluated_once_without_shuffle(spark, name):
    result_df = OPERATORS[name](
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text", "'xx' AS lang")
    )
    plan = physical_plan(result_df.dropna())
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
