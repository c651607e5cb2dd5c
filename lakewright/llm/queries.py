"""Queries that run each corpus operator on a directory of tables with the production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lakewright.llm import bpe, simhash
from lakewright.llm.columns import text_bytes
from lakewright.llm.decontamination import find_contamination
from lakewright.llm.language_id import identify_language, train_dictionaries
from lakewright.llm.licenses import scan_licenses
from lakewright.llm.pitman_yor import score_documents
from lakewright.llm.quality import judge_quality
from lakewright.llm.suffix_dedup import find_repeats, remaining_bytes
from lakewright.llm.tables import BENCHMARK, PAGES, read_documents
from lakewright.llm.token_counts import chars_within_budget, count_prefixes
from lakewright.llm.tokenizer_files import (
    MERGES_FILE,
    RANKS_FILE,
    read_merge_list,
    read_ranks,
    tokenizer_path,
)
from lakewright.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def _is_held_out(n_folds: int, fold: int = 2) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = bpe.BytePairCodec(read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir)))
    return bpe.encode_and_decode(read_documents(spark, tables_dir), codec).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's base metrics, quality probability and failed rules, and whether it is kept."""
    return judge_quality(read_documents(spark, tables_dir), carry=["doc_id"])


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicate_classes(read_documents(spark, tables_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier passages of 100+ bytes, and a digest of the remainder."""
    n_removed = aggregate(
        "repeats",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeats(read_documents(spark, tables_dir)).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a Pitman-Yor model trained on 6/7 of the corpus."""
    return score_documents(read_documents(spark, tables_dir), training=~_is_held_out(7))


def token_budgets(
    spark: SparkSession,
    tables_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds `limit` tokens, and how many characters fit."""
    tokenizer = read_merge_list(tokenizer_path(MERGES_FILE, tokenizer_dir))
    docs = read_documents(spark, tables_dir).withColumn(
        "n_bytes", length(text_bytes()).cast("bigint")
    )
    return count_prefixes(docs, tokenizer).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        chars_within_budget(limit).alias("chars_within_limit"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the matching rule or blocked alias."""
    verdicts_df = apply_url_rules(
        PAGES.read(spark, tables_dir), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, the matching item ids and the first match position."""
    contamination_df = find_contamination(
        read_documents(spark, tables_dir), BENCHMARK.read(spark, tables_dir)
    )
    return contamination_df.select(
        "doc_id", "contaminated", "item_ids", "first_hit_word"
    )


def language_guesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on 3/4 of the labels, and flag low-margin predictions as rejected."""
    docs = read_documents(spark, tables_dir).withColumn("held_out", _is_held_out(4))
    return identify_language(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") != col("best_language")).alias("rejected"),
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses detected in each document and its effective license."""
    licenses_df = scan_licenses(read_documents(spark, tables_dir))
    return licenses_df.select(
        "doc_id", "license", "license_family", "license_dice", "licenses"
    )
