"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Each task pre-tokenizes a chunk of texts into pieces and buckets the distinct pieces by length. Each bucket is a
padded matrix with one row per piece. On each iteration, every row merges its leftmost lowest-rank pair; the matrix
then shrinks by one column and finished rows are dropped. No shuffle is required.
"""

import heapq
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakewright.llm.batches import (
    binary_array,
    chunked_udf,
    decoded,
    flat_bytes,
    concat_ranges,
    list_array,
    lengths_to_offsets,
)
from lakewright.llm.columns import text_bytes, with_derived_columns
from lakewright.llm.hashing import GOLDEN_GAMMA
from lakewright.llm.tokenizer_files import (
    SINGLE_BYTES,
    SPLIT_PATTERN,
    compile_split_pattern,
)

PAD = -1
NO_MERGE = np.iinfo(np.int32).max
MergeRankTable = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


class PairTable:
    """Hash table mapping pairs of adjacent token ids to merge ranks, with vectorized linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.bits = max(4 * len(ranks), 1).bit_length()
        self.keys = np.zeros(1 << self.bits, np.int64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self.ranks[slots] == NO_MERGE
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - self.bits)).astype(
            np.int64
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or NO_MERGE if the pair does not form a token or contains padding."""
        keys, slots = self._hashed(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self.keys[probe_slots] != keys[pending])
                & (self.ranks[probe_slots] != NO_MERGE)
            ]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


def merge_rows(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Apply BPE merges to each row of a token id matrix until none remain. The last column must be padding."""
    result = np.full_like(tokens, PAD)
    row_ids = np.arange(len(tokens))
    ranks = pair_table.rank(tokens, np.roll(tokens, -1, axis=1))
    while True:
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        is_active = min_ranks != NO_MERGE
        result[row_ids[~is_active], : tokens.shape[1]] = tokens[~is_active]
        if not is_active.any():
            return result

        keep_mask = is_active[:, None] & (
            np.arange(tokens.shape[1]) != merge_pos[:, None] + 1
        )
        row_ids = row_ids[is_active]
        merge_pos = merge_pos[is_active]
        min_ranks = min_ranks[is_active]
        tokens = tokens[keep_mask].reshape(len(merge_pos), -1)
        ranks = ranks[keep_mask].reshape(len(merge_pos), -1)
        rows = np.arange(len(merge_pos))
        tokens[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos] = pair_table.rank(min_ranks, tokens[rows, merge_pos + 1])
        # At position 0 the index wraps around to the last column, which is padding and never merges.
        ranks[rows, merge_pos - 1] = pair_table.rank(
            tokens[rows, merge_pos - 1], min_ranks
        )


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply merges in the same order as `merge_rows`, using a heap to avoid the matrix's O(n^2) cost for n bytes."""
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and ends[start] < len(piece)
            and (pair := piece[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, ends[start], start + len(pair)))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(start)
            push_candidate(prev_starts[start])
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays. Each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(token in ranks for token in SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.splitter = compile_split_pattern(pattern)
        self.byte_ids = np.array([ranks[token] for token in SINGLE_BYTES], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pieces and return (ids, starts, counts). Each piece's ids start at its byte offset."""
        data, offsets = flat_bytes(pieces)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        vocab_ids = (
            pc.index_in(pieces.cast(pa.large_binary()), self.tokens)
            .fill_null(PAD)
            .to_numpy()
        )
        is_token = vocab_ids != PAD
        ids[starts[is_token]], counts[is_token] = vocab_ids[is_token], 1

        buckets = np.where(counts > 1, np.searchsorted(MergeRankTable, counts), -1)
        for bucket, width in enumerate(MergeRankTable):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width + 1), PAD, np.int32)
            matrix[np.arange(width + 1) < counts[rows, None]] = ids[
                concat_ranges(starts[rows], counts[rows])
            ]
            matrix = merge_rows(matrix, self.pairs)
            counts[rows] = (matrix != PAD).sum(axis=1)
            ids[concat_ranges(starts[rows], counts[rows])] = matrix[matrix != PAD]
        for row in np.flatnonzero(buckets == len(MergeRankTable)):
            merged = merge_long_piece(
                data[offsets[row] : offsets[row + 1]].tobytes(), self.ranks
            )
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return ids, starts, counts

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        pieces_per_text = [
            self.splitter.findall(text, concurrent=False) for text in decoded(texts)
        ]
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.large_string()
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts[piece_indices])[
            lengths_to_offsets(list(map(len, pieces_per_text)))
        ]
        return list_array(
            ids[concat_ranges(starts[piece_indices], counts[piece_indices])],
            text_offsets,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(PAD).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        data, offsets = flat_bytes(tokens)
        list_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_counts = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                list_offsets
            ]
        )
        return pc.if_else(
            unknown_counts == 0, binary_array(data, offsets[list_offsets]), None
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of its token ids and decoded bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column with the encoded text. Special token strings are treated as ordinary text.

    Null or empty text yields an empty array. All rows are encoded, including duplicates, and only `text` is read.
    Long texts are not truncated, empty input yields empty output, and an existing `token_ids` column is overwritten.
    """
    ids = chunked_udf(lambda: codec.encode, "array<int>")(text_bytes())
    return with_derived_columns(docs, ids, lambda value: {"token_ids": value})


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A null array yields empty bytes; an unknown id yields null."""
    decoded_bytes = chunked_udf(lambda: codec.decode, "binary")(col("token_ids"))
    return with_derived_columns(df, decoded_bytes, lambda value: {"decoded": value})


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run `encode` and `decode` in a single pass, for checking that a vocabulary round-trips a corpus losslessly."""
    round_trip = chunked_udf(
        lambda: codec.round_trip, "token_ids array<int>, decoded binary"
    )(text_bytes())
    return with_derived_columns(
        docs,
        round_trip,
        lambda value: {"token_ids": value["token_ids"], "decoded": value["decoded"]},
    )
