"""A Bloom filter that drops, at scan time, most rows of a large table that have no match in a smaller one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from lakewright.functions.names import unique_column_name
from lakewright.workspace import Stored

KEYS_PER_WORD = 2
BITS_PER_KEY = 5
# At 16 bytes per word, this caps the filter at 32 MiB.
MAX_WORDS = 1 << 21


def _word_and_bits(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    key_hash, bitmask = xxhash64(*keys), lit(0)
    for i in range(1, BITS_PER_KEY + 1):
        bit_index = shiftrightunsigned(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    return key_hash.bitwiseAND(0xFFFFFFFF) % num_words, bitmask


def bloom_prefilter(
    df: DataFrame, build_side: Stored, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in `build_side` (null-safe), plus a few false positives. Key types must match.

    Uses a blocked Bloom filter, stored as a table of 64-bit words with all bits of a key in one word. The false
    positive rate is below 0.1% for up to four million keys and rises beyond that. `df` is not shuffled.
    """
    word_index, bitmask = _word_and_bits(
        keys, min(build_side.row_count // KEYS_PER_WORD + 1, MAX_WORDS)
    )
    index_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bloom_df = build_side.rows.groupBy(word_index.alias(index_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    has_all_bits = bitmask.bitwiseAND(col(bits_col)) == bitmask
    return df.join(
        broadcast(bloom_df), (word_index == col(index_col)) & has_all_bits, "left_semi"
    )
