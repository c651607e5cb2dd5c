"""Similarity self-join for texts within edit distance 2, avoiding an all-pairs comparison within each block.

Each distinct text generates signatures, chosen so that any two texts within two edits share at least one. Only texts
that share a signature are compared. Oversized buckets are split by generating new signatures from the remaining text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import union_all
from lakewright.session import get_shuffle_parallelism, estimate_task_count
from lakewright.workspace import Stored, store

MAX_EDITS = 2
# A block or signature bucket with more distinct texts than this is considered oversized.
LARGE_BUCKET_THRESHOLD = 200
# The number of two-character deletions grows quadratically with the text length.
MAX_LENGTH_FOR_DELETIONS = 24
TYPICAL_SIGNATURES_PER_TEXT = 120
TEXT_COLUMNS = ("block", "text", "rows")
PAIRS_PER_TASK = 1_000_000


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by splitting each text into three segments (Li et al., "Pass-Join").

    Two edits leave one segment of the shorter text intact, shifted by at most two positions in the longer text.
    Each text emits its own segments and the substrings that could match a segment of a shorter text.
    After the shared segment is removed, the remainders (`rest`) of a matching pair are still within two edits.
    """
    signatures = []
    for length_diff in range(MAX_EDITS + 1):
        shorter_length = f"(length(rest) - {length_diff})"
        for segment, shifts in enumerate(
            [[0], range(length_diff - 1, 2), [length_diff]]
        ):
            start, end = (
                f"int({shorter_length} * {boundary} div 3)"
                for boundary in (segment, segment + 1)
            )
            for span in (f"{start} + {shift + 1}, {end} - {start}" for shift in shifts):
                signature = f"xxhash64(signature, {shorter_length}, {segment}, substr(rest, {span}))"
                signatures.append(
                    f"struct({signature} AS signature, overlay(rest, '', {span}) AS rest)"
                )
    return texts.selectExpr(
        f"inline(array_distinct(array({', '.join(signatures)})))", *TEXT_COLUMNS
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by deleting up to two characters from each text.

    These far outnumber segment signatures, but only similar texts share one. The two positions past the end of the
    text are no-op deletions. In a run of identical characters all deletions are equivalent, so the first suffices.
    """
    return (
        texts.selectExpr("*", "explode(sequence(2, length(rest) + 2)) AS later")
        .selectExpr("*", "overlay(rest, '', later, 1) AS less")
        .selectExpr("*", "explode(sequence(1, later - 1)) AS earlier")
        .filter(
            "earlier = 1 OR substr(less, earlier, 1) <> substr(less, earlier - 1, 1)"
        )
        .selectExpr(
            "xxhash64(signature, overlay(less, '', earlier, 1)) AS signature",
            "NULL AS rest",
            *TEXT_COLUMNS,
        )
    )


def _refine_signatures(texts: DataFrame, count: int, bucket_limit: int) -> DataFrame:
    """Replace each `signature` with more selective ones, keeping buckets with at least two texts (`peers`)."""
    texts = texts.repartition(
        estimate_task_count(texts.sparkSession, count * TYPICAL_SIGNATURES_PER_TEXT),
        "block",
        "text",
    )
    length = F.length("rest")
    is_oversized = col("peers") > bucket_limit
    # A text just under the length limit may match one above it, so it emits both signature types.
    deletion_texts = texts.filter(is_oversized & (length <= MAX_LENGTH_FOR_DELETIONS))
    segment_texts = texts.filter(
        ~is_oversized | (length > MAX_LENGTH_FOR_DELETIONS - MAX_EDITS)
    )
    return _with_bucket_size(
        _segment_signatures(segment_texts).union(_deletion_signatures(deletion_texts))
    )


def _with_bucket_size(signatures: DataFrame) -> DataFrame:
    bucket_sizes = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("peers"))
        .filter("peers > 1")
    )
    return lookup_join(signatures, bucket_sizes, ["signature"])


def _similar_text_pairs(texts: Stored, bucket_limit: int) -> DataFrame:
    """Return unique pairs of different texts within two edits, as (block, text_a, rows_a, text_b, rows_b)."""
    spark = texts.rows.sparkSession
    size = col("peers")
    needs_split = (size > bucket_limit) & col("rest").isNotNull()
    pending = _with_bucket_size(
        texts.rows.selectExpr(
            "xxhash64(block) AS signature", "text AS rest", *TEXT_COLUMNS
        )
    )
    count = texts.row_count
    comparisons = 0
    finalized = []
    while count or not finalized:
        refined = store(
            _refine_signatures(pending, count, bucket_limit),
            count=count_if(needs_split),
            comparisons=F.sum(when(~needs_split, size)),
        )
        finalized.append(refined.rows.filter(~needs_split))
        pending = refined.rows.filter(needs_split)
        count = refined.measures["count"]
        comparisons += refined.measures["comparisons"] or 0

    # Any remaining oversized bucket holds mutually similar texts. Salt it to spread the comparisons across tasks.
    num_salts = least(
        ceil(F.pow(size, 2) / PAIRS_PER_TASK), lit(get_shuffle_parallelism(spark))
    )
    join_keys = ["signature", "block", "tile"]
    num_tasks = estimate_task_count(spark, comparisons)

    def salt_side(side: str, salt: Column) -> DataFrame:
        columns = col("text").alias(f"text_{side}"), col("rows").alias(f"rows_{side}")
        return (
            union_all(finalized)
            .select("signature", "block", salt.alias("tile"), *columns)
            .repartition(num_tasks, *join_keys)
        )

    left = salt_side("a", pmod(xxhash64("text"), num_salts))
    right = salt_side("b", explode(sequence(lit(0), num_salts - 1)))
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(
            (col("text_a") < col("text_b"))
            & (levenshtein("text_a", "text_b", MAX_EDITS) >= 0)
        )
        .drop("signature", "tile")
        .distinct()
    )


def find_similar_pairs(
    df: DataFrame, bucket_limit: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Find all pairs of rows in the same block within two edits, as (id_a, id_b, block, distance).

    `df` has columns (id, block, text) with unique IDs. Texts are deduplicated before matching and joined back to
    their IDs afterwards. The join is salted so that the IDs of very frequent texts are paired across several tasks.
    """
    df = store(df.select("id", "block", "text")).rows
    texts = store(df.groupBy("block", "text").agg(F.count("*").alias("rows")))
    exact_matches = texts.rows.filter("rows > 1").select(
        "block", "text", "rows", "text", "rows"
    )
    num_tasks = ceil(col("rows_a").cast("double") * col("rows_b") / PAIRS_PER_TASK)
    matches = store(
        _similar_text_pairs(texts, bucket_limit)
        .union(exact_matches)
        .select(
            "block",
            "text_a",
            "text_b",
            least(num_tasks, lit(get_shuffle_parallelism(df.sparkSession))).alias(
                "tasks"
            ),
        )
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
    ).rows

    def join_ids(side: str) -> DataFrame:
        return matches.join(
            df.toDF(f"id_{side}", "block", f"text_{side}"), ["block", f"text_{side}"]
        )

    left = join_ids("a").withColumn("task", pmod(xxhash64("id_a"), "tasks"))
    right = join_ids("b").withColumn(
        "task", explode(sequence(lit(0), col("tasks") - 1))
    )
    return (
        left.join(right.hint("merge"), [*matches.columns, "task"])
        .filter("text_a <> text_b OR id_a < id_b")
        .select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            "block",
            "distance",
        )
    )
