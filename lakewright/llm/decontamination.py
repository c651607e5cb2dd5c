"""Detect benchmark contamination in training documents, using spaced seeds to tolerate word substitutions.

A document overlaps a benchmark item if 13 of 16 consecutive words match at some alignment, which includes every
shared 13-gram. A seed is the hash of the words selected by a mask. The masks below are lossless: for any three
substitutions in 16 words, at least one mask avoids all three. Joining documents and items on their seeds therefore
finds every overlap, and each candidate hit is verified against its surrounding words. Shorter items allow the same
fraction of substitutions, rounded down, and use lower-weight masks where the standard ones could miss a match.

A bounded-size bitmap of the benchmark seeds prefilters document seeds during the scan. Documents are shuffled
only to join the results back, and only if the results are too large to broadcast.
"""

import logging
import sys
import unicodedata
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)

from lakewright.llm.batches import (
    Batches,
    chunk_slices,
    decoded,
    concat_ranges,
    list_array,
    map_batches,
    lengths_to_offsets,
)
from lakewright.llm.columns import document_key, let, text_bytes, join_document_results
from lakewright.llm.hashing import GOLDEN_GAMMA, mix64
from lakewright.operators.joins import salted_join
from lakewright.workspace import Stored, store, tidy_step

log = logging.getLogger(__name__)

WINDOW_WORDS = 16
MIN_MATCHING_WORDS = 13
SEED_MASKS = ("1111111", "111010111", "11100100111", "1100010100111")
SEED_WORDS = 7
# For items of 7 to 12 words: at least one mask still matches with one substitution in 7 words, or two in 11.
SHORT_ITEM_MASKS = ("11111", "111101", "110111", "110010011")
# Word offsets, relative to a seed's start, covered by any window that contains the seed.
CONTEXT_OFFSETS = np.arange(SEED_WORDS - WINDOW_WORDS, WINDOW_WORDS)
FILTER_BITS_PER_SEED = 2048
MAX_FILTER_BITS = 1 << 27
TEXT_CHUNK_BYTES = 256 * 1024
SEED_SCHEMA = "seed bigint, position int, n_words int, around array<int>"

SEPARATOR, IN_WORD, OWN_WORD = range(3)

# (mask, min_words, max_words): each mask applies only to texts with a word count in that range.
Masks = list[tuple[str, int, int]]
WHOLE_TEXT_MASKS = [
    ("1" * n_words, n_words, n_words) for n_words in range(1, SEED_WORDS)
]
ITEM_MASKS = [
    *WHOLE_TEXT_MASKS,
    *((mask, SEED_WORDS, MIN_MATCHING_WORDS - 1) for mask in SHORT_ITEM_MASKS),
    *((mask, MIN_MATCHING_WORDS, sys.maxsize) for mask in SEED_MASKS),
]


@cache
def _build_char_classes() -> np.ndarray:
    """Map each code point to its character class. In scripts written without spaces, each character is a word."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(characters), SEPARATOR, np.uint8)
    for kind, pattern in [
        (IN_WORD, r"[\p{L}\p{M}\p{N}]+"),
        (OWN_WORD, r"[\p{Han}\p{Hiragana}\p{Katakana}]+"),
    ]:
        for match in regex.finditer(pattern, characters):
            kinds[match.start() : match.end()] = kind
    return kinds


def _hash_words(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash words after NFKC normalization and case folding. Return the hashes and each text's offset into them."""
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() + " " for text in texts
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    kind = kinds[code_points]
    is_word_start = (kind == OWN_WORD) | (kind == IN_WORD) & (
        np.roll(kind, 1) != IN_WORD
    )
    word_chars = code_points[kind != SEPARATOR]
    starts = np.flatnonzero(is_word_start[kind != SEPARATOR])
    char_positions = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(word_chars))
    )
    hashes = np.add.reduceat(
        mix64((char_positions << 32 | word_chars).view(np.uint64)), starts
    )
    return hashes, np.searchsorted(
        np.flatnonzero(is_word_start), lengths_to_offsets(list(map(len, normalized)))
    )


def _generate_seed_batches(
    kinds: np.ndarray, masks: Masks, bitmap: np.ndarray, batches: Batches
) -> Batches:
    """Yield the seeds of (key, bytes) rows that pass the bitmap filter. Out-of-bounds words in `around` are 0."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["bytes"], TEXT_CHUNK_BYTES)
    ):
        word_hashes, offsets = _hash_words(decoded(chunk["bytes"]), kinds)
        padded = np.append(word_hashes, np.zeros(WINDOW_WORDS, np.uint64))
        word_counts = np.diff(offsets)
        for mask, min_words, max_words in masks:
            if not (
                mask_applies := (word_counts >= min_words) & (word_counts <= max_words)
            ).any():
                continue
            seeds = np.zeros(len(word_hashes), np.uint64)
            for shift, mask_bit in enumerate(mask):
                seeds *= GOLDEN_GAMMA
                if mask_bit == "1":
                    seeds += padded[shift : shift + len(word_hashes)]
            bit_indices = seeds.view(np.int64) & 8 * len(bitmap) - 1
            hits = np.flatnonzero(bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)
            next_text_indices = np.searchsorted(offsets, hits, "right")
            hits = hits[
                mask_applies[next_text_indices - 1]
                & (hits + len(mask) <= offsets[next_text_indices])
            ]
            for hit_pos in np.array_split(hits, len(hits) // 50_000 + 1):
                text_indices = np.searchsorted(offsets, hit_pos, "right") - 1
                context_pos = hit_pos[:, None] + CONTEXT_OFFSETS
                in_bounds = (context_pos >= offsets[text_indices, None]) & (
                    context_pos < offsets[text_indices + 1, None]
                )
                context = np.where(
                    in_bounds, padded[context_pos].astype(np.int32) | 1, 0
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"].take(text_indices),
                        "seed": seeds[hit_pos].view(np.int64),
                        "position": (hit_pos - offsets[text_indices]).astype(np.int32),
                        "n_words": word_counts[text_indices].astype(np.int32),
                        "around": list_array(
                            context.ravel(),
                            np.arange(len(hit_pos) + 1) * len(CONTEXT_OFFSETS),
                        ),
                    }
                )


def _extract_seeds(
    texts: DataFrame, key: Column, masks: Masks, bitmap: np.ndarray
) -> DataFrame:
    keyed_texts = texts.select(key.alias("key"), text_bytes().alias("bytes"))
    key_type = keyed_texts.schema["key"].dataType.simpleString()
    return map_batches(
        keyed_texts,
        partial(_generate_seed_batches, _build_char_classes(), masks, bitmap),
        f"key {key_type}, {SEED_SCHEMA}",
    )


def _build_seed_bitmap(seeds: Stored) -> np.ndarray:
    """Set one bit per seed in a bitmap of at most MAX_FILTER_BITS. False positives only send more seeds to the join."""
    n_bits = min(FILTER_BITS_PER_SEED << seeds.row_count.bit_length(), MAX_FILTER_BITS)
    bit = pmod("seed", lit(n_bits)) + 1
    buckets = seeds.rows.groupBy(bitmap_bucket_number(bit)).agg(
        bitmap_construct_agg(bitmap_bit_position(bit))
    )
    bitmap = np.zeros(n_bits // 8, np.uint8)
    for bucket_number, bucket in buckets.collect():
        bitmap[(bucket_number - 1) * len(bucket) : bucket_number * len(bucket)] = (
            np.frombuffer(bucket, np.uint8)[: len(bitmap)]
        )
    return bitmap


def _is_overlap(
    match_bits: Column, text_word_count: Column, item_word_count: Column
) -> Column:
    """Check whether any window of `match_bits`, which has one bit per context word, contains enough matches."""
    shifts = range(len(CONTEXT_OFFSETS) - WINDOW_WORDS + 1)
    match_counts = (
        bit_count(shiftright(match_bits, shift).bitwiseAND((1 << WINDOW_WORDS) - 1))
        for shift in shifts
    )
    min_matches = ceil(
        least(item_word_count, lit(WINDOW_WORDS)) * MIN_MATCHING_WORDS / WINDOW_WORDS
    )
    is_exact_match = (text_word_count == item_word_count) & (
        bit_count(match_bits) == item_word_count
    )
    return when(item_word_count < SEED_WORDS, is_exact_match).otherwise(
        greatest(*match_counts) >= min_matches
    )


def _find_verified_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    benchmark_seeds = store(
        _extract_seeds(
            benchmark, col("item_id"), ITEM_MASKS, np.full(1, 0xFF, np.uint8)
        ).distinct(),
        light=count_if(col("n_words").between(SEED_WORDS, MIN_MATCHING_WORDS - 1)),
        whole=count_if(col("n_words") < SEED_WORDS),
    )
    masks = [
        (mask, 1, sys.maxsize)
        for mask in SEED_MASKS
        + (SHORT_ITEM_MASKS if benchmark_seeds.measures["light"] else ())
    ]
    if too_short_count := benchmark_seeds.measures["whole"]:
        log.warning(
            "%d benchmark items have under %d words and match only whole documents",
            too_short_count,
            SEED_WORDS,
        )
        masks += WHOLE_TEXT_MASKS

    items = benchmark_seeds.select("seed", "key", "n_words", "around").renamed(
        "seed", "item_id", "item_words", "item_around"
    )
    word_matches = zip_with(
        "around",
        "item_around",
        lambda word, item_word: ((word == item_word) & (word != 0)).cast("int"),
    )
    match_bits = aggregate(word_matches, lit(0), lambda acc, bit: 2 * acc + bit)
    hits = salted_join(
        _extract_seeds(
            docs, document_key(), masks, _build_seed_bitmap(benchmark_seeds)
        ),
        items,
        "seed",
    )
    return hits.filter(
        let(
            match_bits,
            lambda bits: _is_overlap(bits, col("n_words"), col("item_words")),
        )
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a `contaminated` flag, the sorted `item_ids` that each document overlaps, and the `first_hit_word` index.

    `benchmark` has columns (item_id, text). Words are runs of letters and digits. Items of 11 to 15 words allow two
    substitutions, and items of 7 to 10 allow one. Shorter items could appear in a text by chance, so they match only
    documents with exactly the same words; their count is logged as a warning. Null and empty texts never match. An item
    with a null id sets `contaminated` but is omitted from `item_ids`. All rows are checked, including duplicates.
    Long texts are not truncated, empty input yields empty output, and existing output columns are overwritten.
    """
    hit_summary = struct(
        sort_array(collect_set("item_id")).alias("items"),
        F.min("position").alias("first"),
    )
    with tidy_step(docs.sparkSession) as store_result:
        overlaps = store_result(
            _find_verified_hits(docs, benchmark)
            .groupBy("key")
            .agg(hit_summary.alias("finding"))
        )

    def derive_columns(overlap: Column) -> dict[str, Column]:
        item_ids = coalesce(overlap["items"], array())
        return {
            "contaminated": overlap.isNotNull(),
            "item_ids": item_ids,
            "first_hit_word": overlap["first"],
        }

    return join_document_results(docs, overlaps, derive_columns)
