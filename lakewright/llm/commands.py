"""Filter, deduplicate, score and tokenize a corpus.

`documents` is a Parquet table with doc_id and text columns. Every job returns a table: write it with --output and
pass that directory to the next job, or filter it with --sql first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8

from lakewright.llm import (
    bpe,
    language_id,
    licenses,
    simhash,
    suffix_dedup,
    token_counts,
    url_filter,
)
from lakewright.llm.decontamination import find_contamination
from lakewright.llm.pitman_yor import SamplerConfig, score_documents
from lakewright.llm.quality import judge_quality
from lakewright.llm.tokenizer_files import (
    MERGES_FILE,
    RANKS_FILE,
    read_merge_list,
    read_ranks,
    tokenizer_path,
)
from lakewright.locations import read_table
from lakewright.sources.csv_files import read_csv
from lakewright.sources.tables import require_path


def _load_codec(ranks: str | None) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(read_ranks(ranks or tokenizer_path(RANKS_FILE)))


def judge_urls(
    spark: SparkSession, pages: str, rules: str, redirects: str | None = None
) -> DataFrame:
    """Allow or block pages (url, html) using a CSV of rules (verdict, rule) and optional redirects (url, target)."""
    rules_df = read_csv(
        spark, require_path(spark, rules, "rule list"), "verdict string, rule string"
    )
    return url_filter.apply_url_rules(
        read_table(spark, pages),
        rules_df,
        read_table(spark, redirects) if redirects else None,
    )


def identify_language(
    spark: SparkSession,
    documents: str,
    labelled: str,
    min_margin: float = language_id.MIN_MARGIN,
) -> DataFrame:
    """Add each document's language, using dictionaries trained on a table of labelled texts (lang, text)."""
    dictionaries = language_id.train_dictionaries(read_table(spark, labelled))
    return language_id.identify_language(
        read_table(spark, documents), dictionaries, min_margin
    )


def scan_licenses(
    spark: SparkSession, documents: str, min_dice: float = licenses.MIN_DICE
) -> DataFrame:
    """Add the licenses detected in each document."""
    return licenses.scan_licenses(read_table(spark, documents), min_dice=min_dice)


def quality(
    spark: SparkSession, documents: str, min_probability: float = 0.5
) -> DataFrame:
    """Add each document's probability of being good quality, the rules it failed, and a `kept` flag."""
    return judge_quality(read_table(spark, documents), min_probability=min_probability)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        read_table(spark, documents), shingle_words, max_distance
    )


def cut_repeats(
    spark: SparkSession, documents: str, length: int = suffix_dedup.MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove duplicate substrings of at least `length` bytes, keeping first occurrences, and list the removed spans."""
    docs_with_repeats = suffix_dedup.find_repeats(read_table(spark, documents), length)
    return docs_with_repeats.withColumn("text", suffix_dedup.remaining_text())


def find_leaks(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Add a `contaminated` flag marking documents that overlap the benchmark (item_id, text)."""
    return find_contamination(
        read_table(spark, documents), read_table(spark, benchmark)
    )


def score(
    spark: SparkSession,
    documents: str,
    train_where: str = "true",
    sampler: SamplerConfig = SamplerConfig(),
) -> DataFrame:
    """Compute each document's perplexity under a language model trained on the documents matching a SQL predicate."""
    return score_documents(read_table(spark, documents), expr(train_where), sampler)


def truncate(
    spark: SparkSession, documents: str, budget: int, tokenizer: str | None = None
) -> DataFrame:
    """Truncate each text to its longest prefix of at most `budget` tokens. `n_tokens` is the count before truncation."""
    merges = read_merge_list(tokenizer or tokenizer_path(MERGES_FILE))
    docs_with_counts = token_counts.count_prefixes(read_table(spark, documents), merges)
    return docs_with_counts.withColumn(
        "text", token_counts.truncate_to_budget(budget)
    ).drop("prefix_tokens")


def encode(spark: SparkSession, documents: str, ranks: str | None = None) -> DataFrame:
    """Replace each text with its token ids, using a .tiktoken ranks file."""
    return bpe.encode(read_table(spark, documents), _load_codec(ranks)).drop("text")


def decode(spark: SparkSession, tokens: str, ranks: str | None = None) -> DataFrame:
    """Replace the token ids produced by `encode` with the decoded text."""
    decoded_df = bpe.decode(read_table(spark, tokens), _load_codec(ranks))
    return decoded_df.withColumn(
        "text", make_valid_utf8(col("decoded").cast("string"))
    ).drop("token_ids", "decoded")
