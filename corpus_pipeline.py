"""Corpus preprocessing pipeline: quality filtering, two deduplication passes, decontamination and tokenization.

Cheap stages run first to reduce the input to the expensive ones. Each stage is materialized to shared storage and
read back by the next, so losing an executor recomputes at most part of one stage. All stages but the last return
the `documents` table schema. Extra input columns are ignored, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lakewright.llm import bpe
from lakewright.llm.decontamination import find_contamination
from lakewright.llm.quality import judge_quality
from lakewright.llm.simhash import drop_near_duplicates
from lakewright.llm.suffix_dedup import find_repeats, remaining_text
from lakewright.llm.tables import BENCHMARK, DOCUMENTS, read_documents
from lakewright.llm.tokenizer_files import RANKS_FILE, read_ranks, tokenizer_path
from lakewright.operators.layout import conform_to_schema
from lakewright.session import build_session
from lakewright.workspace import scratch_scope, tidy_step


def _as_documents(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, DOCUMENTS.schema)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules. Documents with null or empty text are dropped."""
    return _as_documents(judge_quality(_as_documents(docs)).filter("kept"))


def keep_one_per_near_duplicate_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(_as_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, respecting character boundaries.

    Modified documents get a recomputed `n_chars` and are dropped if only whitespace remains. Others are unchanged.
    """
    has_no_repeats = size("repeats") == 0
    deduped_df = find_repeats(_as_documents(docs)).withColumn("text", remaining_text())
    with_length_df = deduped_df.withColumn(
        "n_chars", when(has_no_repeats, col("n_chars")).otherwise(length("text"))
    )
    return _as_documents(
        with_length_df.filter(has_no_repeats | col("text").rlike(r"\S"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    flagged_df = find_contamination(_as_documents(docs), BENCHMARK.read(spark, sf_dir))
    return _as_documents(flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and lossless round-trip flag. Null text yields no tokens."""
    codec = bpe.BytePairCodec(read_ranks(tokenizer_path(RANKS_FILE)))
    return bpe.encode_and_decode(_as_documents(docs), codec).selectExpr(
        "doc_id",
        "lang",
        "source",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "token_ids",
        "decoded = CAST(coalesce(text, '') AS binary) AS lossless",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_near_duplicate_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with tidy_step(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, options.tables_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
