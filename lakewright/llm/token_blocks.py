"""Pack a corpus into blocks of tokenized documents, for models that exchange counts through `all_reduce.py`."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lakewright.llm.all_reduce import (
    PAYLOAD_SCHEMA,
    pack_arrays,
    build_payload_row,
    unpack_arrays,
)
from lakewright.llm.batches import (
    Batches,
    binary_array,
    cache_sized_slices,
    chunk_slices,
    flat_bytes,
    map_batches,
    run_start_mask,
)
from lakewright.llm.columns import text_bytes
from lakewright.llm.hashing import combine_hashes, group_hashes, mix64, word_hashes
from lakewright.workspace import Stored, store_bulky

# Words never contain spaces, so this cannot collide with one. It is also the context of the next text's first word.
END_TOKEN = b"end of text"
BLOCK_METRICS = ("words", "tokens", "train_tokens")


def bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed key per pair of word hashes. The lowest bit is reserved for a flag during sorts."""
    return mix64(combine_hashes(contexts, words)) << 1


class Bigrams(NamedTuple):
    """A block's distinct bigrams as vocabulary indices, sorted by key, and the bigram index of each token."""

    keys: np.ndarray
    context: np.ndarray
    word: np.ndarray
    of_token: np.ndarray


@dataclass(frozen=True)
class TokenBlock:
    """A block of whole documents. `tokens` indexes into `words`, the sorted 64-bit hashes of the distinct words."""

    words: np.ndarray
    tokens: np.ndarray
    doc_ids: np.ndarray
    has_id: np.ndarray
    lengths: np.ndarray
    training: np.ndarray

    @classmethod
    def read(cls, payload: np.ndarray) -> "TokenBlock":
        """Deserialize a block from a packed payload."""
        return cls(**unpack_arrays(payload))

    def training_tokens(self) -> np.ndarray:
        """Return a boolean mask of the tokens in the training set."""
        return np.repeat(self.training, self.lengths)

    def _key_of_each_token(self) -> np.ndarray:
        hashes = self.words.take(np.append(self.tokens[-1], self.tokens))
        keys = np.empty(len(self.tokens), np.uint64)
        for rows in cache_sized_slices(len(keys)):
            keys[rows] = bigram_keys(hashes[:-1][rows], hashes[1:][rows])
        return keys

    def distinct_keys(self) -> np.ndarray:
        """Return the sorted distinct bigram keys."""
        keys = self._key_of_each_token()
        keys.sort()
        return keys.compress(run_start_mask(keys))

    def bigram_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct bigram keys and their counts among the training tokens."""
        keys = self._key_of_each_token()
        keys |= self.training_tokens()
        keys.sort()
        train_cumsum = np.zeros(len(keys) + 1, np.int32)
        np.cumsum(keys.astype(np.uint8) & 1, dtype=np.int32, out=train_cumsum[1:])
        keys &= ~np.uint64(1)
        starts = np.flatnonzero(run_start_mask(keys))
        return keys.take(starts), np.diff(
            train_cumsum.take(starts), append=train_cumsum[-1]
        )

    def bigrams(self) -> Bigrams:
        """Return the distinct bigrams formed by pairing each token with the previous one."""
        keys, starts, order, bigram_indices = group_hashes(self._key_of_each_token())
        context, word = (
            np.column_stack([np.roll(self.tokens, 1), self.tokens])
            .take(order.take(starts), axis=0)
            .T
        )
        return Bigrams(keys, context, word, bigram_indices)


def _tokenize_block(docs: pa.RecordBatch) -> TokenBlock:
    """Tokenize a batch of documents. Only the distinct words are converted to Python objects and hashed."""
    data, offsets = flat_bytes(docs["bytes"])
    lowercased = binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    token_lists = pc.ascii_split_whitespace(lowercased.view(pa.string()))
    encoded = token_lists.flatten().view(pa.binary()).dictionary_encode()
    # Leading or trailing whitespace produces an empty token, which is not a word.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    vocabulary = np.where(
        is_word, encoded.dictionary.to_numpy(zero_copy_only=False), END_TOKEN
    )
    words, _, _, word_indices = group_hashes(word_hashes([*vocabulary, END_TOKEN]))
    codes = encoded.indices.to_numpy()
    ends = token_lists.offsets.to_numpy()[1:]
    empty_positions = np.flatnonzero(~is_word.take(codes))
    ends = ends - np.searchsorted(empty_positions, ends)
    return TokenBlock(
        words,
        np.insert(
            word_indices.take(np.delete(codes, empty_positions)), ends, word_indices[-1]
        ),
        doc_ids=docs["doc_id"].fill_null(0).to_numpy(),
        has_id=docs["doc_id"].is_valid().to_numpy(zero_copy_only=False),
        lengths=np.diff(ends, prepend=0) + 1,
        training=docs["training"].to_numpy(zero_copy_only=False),
    )


def _generate_block_rows(block_bytes: int, batches: Batches) -> Batches:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["bytes"], block_bytes)
    )
    for block_id, block in enumerate(
        map(_tokenize_block, chunks), TaskContext.get().partitionId() << 32
    ):
        metrics = (
            len(block.words),
            len(block.tokens),
            block.lengths[block.training].sum(),
        )
        yield build_payload_row(
            block_id,
            pack_arrays(**vars(block)),
            **dict(zip(BLOCK_METRICS, metrics, strict=True)),
        )


def payload_schema_with_metrics(*names: str) -> str:
    """Return the DDL schema of a `build_payload_row` row with the given metric columns."""
    return ", ".join([PAYLOAD_SCHEMA, *(f"{name} bigint" for name in names)])


def sum_metrics(*names: str) -> dict[str, Column]:
    """Return aggregate expressions that sum the given metrics over all blocks."""
    return {name: coalesce(F.sum(name), lit(0)) for name in names}


def build_token_blocks(docs: DataFrame, training: Column, block_bytes: int) -> Stored:
    """Materialize the documents as blocks of about `block_bytes` of text, with totals for the BLOCK_METRICS.

    ASCII letters are lowercased, words are split on ASCII whitespace, and END_TOKEN is appended to every text.
    """
    is_training = coalesce(training, lit(False)).alias("training")
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        is_training,
        text_bytes().alias("bytes"),
    )
    blocks_df = map_batches(
        texts_df,
        partial(_generate_block_rows, block_bytes),
        payload_schema_with_metrics(*BLOCK_METRICS),
    )
    return store_bulky(blocks_df, **sum_metrics(*BLOCK_METRICS))
