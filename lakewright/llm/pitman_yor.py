"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each table adds one customer to a shared parent (unigram) restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word. Gibbs sweeps resample the table counts at both levels (`seating.py`), and a token's
probability is the mean of its predictive probabilities across samples.

The model is sharded and never collected. Each bigram and each word is owned by one block of documents, which resamples
its table counts, and blocks get the global totals through `all_reduce.py`. All counts are resampled in parallel from
the previous sweep's totals. Random numbers are derived from a hash of the word or bigram key and the sweep, so scores
are deterministic under repartitioning and task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewright.llm.all_reduce import (
    Exchange,
    map_blocks,
    pack_arrays,
    build_payload_row,
    read_totals,
    unpack_arrays,
)
from lakewright.llm.batches import cache_sized_slices, lengths_to_offsets
from lakewright.llm.hashing import uniform_from_keys
from lakewright.llm.seating import PitmanYorProcess, estimate_discount
from lakewright.llm.token_blocks import (
    TokenBlock,
    bigram_keys,
    sum_metrics,
    build_token_blocks,
    payload_schema_with_metrics,
)
from lakewright.workspace import Stored, store_bulky, tidy_step

BLOCK_BYTES = 8 * 1024**2
SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. The discounts are estimated from the corpus."""

    burn_in: int = 3
    samples: int = 3
    context_strength: float = 10.0
    parent_strength: float = 10.0
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1 or self.seed < 0:
            raise ValueError(
                "at least one sample is needed, and neither burn_in nor seed may be negative"
            )


class ParentTotals(NamedTuple):
    """Total customer and table counts of the parent process in one sampler state."""

    customers: int
    tables: int


class Model(NamedTuple):
    """Global model parameters shared by all contexts."""

    contexts: PitmanYorProcess
    parent: PitmanYorProcess
    vocabulary: int

    def word_probability(
        self, customers: np.ndarray, tables: np.ndarray, totals: ParentTotals
    ) -> np.ndarray:
        """Return each word's predictive probability under the parent process, given its customer and table counts."""
        return self.parent.predictive(
            customers,
            tables,
            totals.customers,
            totals.tables,
            1 / (self.vocabulary + 1),
        )


@dataclass(frozen=True)
class Share:
    """The shard of the sampler state owned by one block.

    Bigrams that occur at least twice ("dishes") are stored as indexes into `words`. A singleton bigram always has one
    table, so singletons are only counted: `fixed` holds each word's token count and its singleton counts as context
    and as target. Only a word's owner stores its `fixed`, `parent_tables` and `samples`; other blocks store zeros.
    """

    words: np.ndarray
    fixed: np.ndarray
    parent_tables: np.ndarray
    samples: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    sampled_tables: np.ndarray

    @classmethod
    def read(cls, payload: np.ndarray) -> "Share":
        """Deserialize a shard from a packed payload."""
        return cls(**unpack_arrays(payload))

    def dish_keys(self) -> np.ndarray:
        """Return the keys of the stored bigrams, in ascending order."""
        return bigram_keys(self.words[self.context], self.words[self.word])

    def dish_tables(self) -> np.ndarray:
        """Sum the stored bigrams' table counts by context word and by target word."""
        sums = [
            np.bincount(indexes, self.tables, len(self.words))
            for indexes in (self.context, self.word)
        ]
        return np.column_stack(sums).astype(np.int64)


def _count_bigrams(
    exchange: Exchange, number: int, tokens: np.ndarray
) -> pa.RecordBatch:
    return exchange.send(number, *TokenBlock.read(tokens).bigram_counts())


def _init_bigram_tables(
    number: int, tokens: np.ndarray, answers: np.ndarray
) -> pa.RecordBatch:
    """Initialize the block's shard with one table for each bigram it owns."""
    block, (sums, is_owner) = TokenBlock.read(tokens), read_totals(answers, 1)
    bigrams = block.bigrams()
    counts = sums[:, 0] * is_owner
    n_words = len(block.words)
    singletons = np.flatnonzero(counts == 1)
    repeated = np.flatnonzero(counts > 1)
    word_indexes = (
        block.tokens[block.training_tokens()],
        bigrams.context[singletons],
        bigrams.word[singletons],
    )
    shard = Share(
        block.words,
        fixed=np.column_stack(
            [np.bincount(indexes, minlength=n_words) for indexes in word_indexes]
        ),
        parent_tables=np.zeros(n_words, np.int64),
        samples=np.zeros((n_words, 0), np.int64),
        context=bigrams.context[repeated],
        word=bigrams.word[repeated],
        customers=counts[repeated],
        tables=np.ones(len(repeated), np.int64),
        sampled_tables=np.zeros(len(repeated), np.int64),
    )
    metrics = {"once": counts == 1, "twice": counts == 2, "tables": counts > 0}
    return build_payload_row(
        number,
        pack_arrays(**vars(shard)),
        **{name: mask.sum() for name, mask in metrics.items()}
    )


def _count_words(exchange: Exchange, number: int, seated: np.ndarray) -> pa.RecordBatch:
    shard = Share.read(seated)
    return exchange.send(number, shard.words, shard.fixed, shard.dish_tables()[:, 1])


def _init_parent_tables(
    number: int, seated: np.ndarray, answers: np.ndarray
) -> pa.RecordBatch:
    """Assign each word's fixed counts and one parent table to its owning block, and prune unused words."""
    shard, (sums, is_owner) = Share.read(seated), read_totals(answers, 4)
    is_owner &= sums[:, 0] > 0
    is_used = is_owner | shard.dish_tables().any(axis=1)
    new_index = np.cumsum(is_used, dtype=np.int32) - 1
    parent_customers = sums[is_owner, 2] + sums[is_owner, 3]
    shard = replace(
        shard,
        words=shard.words[is_used],
        fixed=(sums[:, :3] * is_owner[:, None])[is_used],
        parent_tables=is_owner[is_used].astype(np.int64),
        samples=shard.samples[is_used],
        context=new_index[shard.context],
        word=new_index[shard.word],
    )
    metrics = {
        "once": parent_customers == 1,
        "twice": parent_customers == 2,
        "vocabulary": is_owner,
        "words": is_used,
    }
    return build_payload_row(
        number,
        pack_arrays(**vars(shard)),
        **{name: mask.sum() for name, mask in metrics.items()}
    )


def _count_tables(
    exchange: Exchange, number: int, seated: np.ndarray
) -> pa.RecordBatch:
    shard = Share.read(seated)
    return exchange.send(
        number,
        shard.words,
        shard.fixed[:, 1:] + shard.dish_tables(),
        shard.parent_tables,
    )


@dataclass(frozen=True)
class GibbsSweep:
    """One Gibbs sweep over a block's shard: resamples the parent table counts, then the context table counts."""

    model: Model
    parent: ParentTotals
    seed: int
    is_sample: bool

    def _draw(
        self,
        process: PitmanYorProcess,
        keys: np.ndarray,
        customers,
        other_tables,
        base_probs,
    ) -> np.ndarray:
        tables = np.minimum(customers, 1)
        repeated = np.flatnonzero(customers > 1)
        uniforms = uniform_from_keys(keys[repeated], 2 * self.seed), uniform_from_keys(
            keys[repeated], 2 * self.seed + 1
        )
        base_probs = np.broadcast_to(base_probs, len(keys))[repeated]
        tables[repeated] = process.draw_tables(
            customers[repeated], other_tables[repeated], base_probs, *uniforms
        )
        return tables

    def __call__(
        self, number: int, seated: np.ndarray, answers: np.ndarray
    ) -> pa.RecordBatch:
        model, shard = self.model, Share.read(seated)
        context_tables, parent_customers, parent_tables = read_totals(answers, 3).sums.T
        is_owner = shard.parent_tables > 0
        other_tables = self.parent.tables - parent_tables
        new_parent_tables = self._draw(
            model.parent,
            shard.words,
            parent_customers * is_owner,
            other_tables,
            1 / (model.vocabulary + 1),
        )
        if self.is_sample:
            samples = np.column_stack(
                [
                    shard.samples,
                    context_tables * is_owner,
                    parent_customers * is_owner,
                    new_parent_tables,
                ]
            )
            shard = replace(
                shard,
                samples=samples,
                sampled_tables=shard.sampled_tables + shard.tables,
            )

        parent_probs = model.word_probability(
            parent_customers, np.minimum(parent_tables, parent_customers), self.parent
        )
        other_tables = context_tables[shard.context] - shard.tables
        tables = self._draw(
            model.contexts,
            shard.dish_keys(),
            shard.customers,
            other_tables,
            parent_probs[shard.word],
        )
        payload = pack_arrays(
            **vars(replace(shard, tables=tables, parent_tables=new_parent_tables))
        )
        return build_payload_row(
            number,
            payload,
            tables=tables.sum() + shard.fixed[:, 2].sum(),
            parent_tables=new_parent_tables.sum(),
        )


def _request_word_counts(
    exchange: Exchange, number: int, tokens: np.ndarray
) -> pa.RecordBatch:
    return exchange.send(number, TokenBlock.read(tokens).words)


def _publish_word_counts(
    exchange: Exchange, number: int, seated: np.ndarray
) -> pa.RecordBatch:
    shard = Share.read(seated)
    is_owner = shard.parent_tables > 0
    return exchange.send(
        number,
        shard.words[is_owner],
        shard.fixed[is_owner, 0],
        shard.samples[is_owner],
        asks=False,
    )


def _request_dish_counts(
    exchange: Exchange, number: int, tokens: np.ndarray
) -> pa.RecordBatch:
    return exchange.send(number, TokenBlock.read(tokens).distinct_keys())


def _publish_dish_counts(
    exchange: Exchange, number: int, seated: np.ndarray
) -> pa.RecordBatch:
    shard = Share.read(seated)
    return exchange.send(number, shard.dish_keys(), shard.sampled_tables, asks=False)


@dataclass(frozen=True)
class Scorer:
    """Scores a block's documents from the all-reduced bigram counts, table counts and word statistics."""

    model: Model
    parents: Sequence[ParentTotals]
    train_tokens: int

    def __call__(
        self, _: int, tokens, bigram_totals, table_totals, word_totals
    ) -> pa.RecordBatch:
        block, model = TokenBlock.read(tokens), self.model
        _, context, word, token_to_bigram = block.bigrams()
        customers = read_totals(bigram_totals, 1).sums[:, 0]
        sampled_tables = read_totals(table_totals, 1).sums[:, 0]
        word_sums = np.ascontiguousarray(
            read_totals(word_totals, 1 + 3 * len(self.parents)).sums.T, np.float64
        )
        counts = word_sums[0]
        samples = word_sums[1:].reshape(len(self.parents), 3, -1)
        # Store each word's values in one row so a single lookup covers all samples.
        context_totals = np.column_stack([counts, *samples[:, 0]])
        parent_probs = np.column_stack(
            list(
                map(model.word_probability, samples[:, 1], samples[:, 2], self.parents)
            )
        )

        log_probs = np.empty(len(customers))
        for rows in cache_sized_slices(len(customers)):
            # The predictive probability is linear in the bigram's table count, so the mean can be used for all samples.
            mean_tables = (customers[rows] == 1) + sampled_tables[rows] / len(
                self.parents
            )
            totals = context_totals.take(context[rows], axis=0).T.copy()
            base_probs = parent_probs.take(word[rows], axis=0).T
            probs = model.contexts.predictive(
                customers[rows], mean_tables, totals[0], totals[1:], base_probs
            )
            log_probs[rows] = np.log10(sum(probs) / len(self.parents))

        doc_offsets = lengths_to_offsets(block.lengths)[:-1]
        unigram_log_probs = np.log10(
            (counts + 1) / (self.train_tokens + model.vocabulary + 1)
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(block.doc_ids, mask=~block.has_id),
                "held_out": ~block.training,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    (counts > 0).take(block.tokens), doc_offsets, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    unigram_log_probs.take(block.tokens), doc_offsets
                ),
                "score": np.add.reduceat(log_probs.take(token_to_bigram), doc_offsets),
            }
        )


class ChainState(NamedTuple):
    """Sampler state between sweeps: the per-block shards, the current parent totals, and those of each sample so far."""

    model: Model
    shares: DataFrame
    words_held: int
    parent: ParentTotals
    sampled_parents: tuple[ParentTotals, ...] = ()


def _update_seating(
    write: Callable[..., Stored],
    update_fn: Callable,
    inputs: list[DataFrame],
    *metrics: str
) -> Stored:
    """Apply `update_fn` to each block's inputs, write the resulting shards and sum their metrics."""
    return write(
        map_blocks(update_fn, inputs, payload_schema_with_metrics(*metrics)),
        **sum_metrics(*metrics)
    )


def _init_chain(
    blocks: Stored, bigram_counts: DataFrame, config: SamplerConfig
) -> ChainState:
    with tidy_step(bigram_counts.sparkSession) as materialize:
        bigram_shards = _update_seating(
            store_bulky,
            _init_bigram_tables,
            [blocks.rows, bigram_counts],
            "once",
            "twice",
            "tables",
        )
        word_counts = Exchange(blocks.row_count, blocks.measures["words"], 4).run(
            (_count_words, bigram_shards.rows)
        )
        shards = _update_seating(
            materialize,
            _init_parent_tables,
            [bigram_shards.rows, word_counts],
            "once",
            "twice",
            "vocabulary",
            "words",
        )
    bigram_stats = bigram_shards.measures
    word_stats = shards.measures
    model = Model(
        PitmanYorProcess(
            estimate_discount(bigram_stats["once"], bigram_stats["twice"]),
            config.context_strength,
        ),
        PitmanYorProcess(
            estimate_discount(word_stats["once"], word_stats["twice"]),
            config.parent_strength,
        ),
        word_stats["vocabulary"],
    )
    return ChainState(
        model,
        shards.rows,
        word_stats["words"],
        ParentTotals(bigram_stats["tables"], model.vocabulary),
    )


def _run_sweeps(
    n_sweeps: int, blocks: Stored, bigram_counts: DataFrame, config: SamplerConfig
) -> ChainState:
    """Run Gibbs sweeps recursively in nested `tidy_step` scopes, so each sweep cleans up the previous state on exit."""
    if not n_sweeps:
        return _init_chain(blocks, bigram_counts, config)
    with tidy_step(bigram_counts.sparkSession) as materialize:
        chain = _run_sweeps(n_sweeps - 1, blocks, bigram_counts, config)
        seed = config.seed * (config.burn_in + config.samples) + n_sweeps - 1
        sweep = GibbsSweep(
            chain.model, chain.parent, seed, is_sample=n_sweeps > config.burn_in
        )
        table_counts = Exchange(blocks.row_count, chain.words_held, 3).run(
            (_count_tables, chain.shares)
        )
        shards = _update_seating(
            materialize, sweep, [chain.shares, table_counts], "tables", "parent_tables"
        )
    # Samples are taken between the two halves of a sweep, when the parent's table and customer counts are consistent.
    new_samples = (
        [ParentTotals(chain.parent.customers, shards.measures["parent_tables"])]
        if sweep.is_sample
        else []
    )
    parent_totals = ParentTotals(
        shards.measures["tables"], shards.measures["parent_tables"]
    )
    return chain._replace(
        shares=shards.rows,
        parent=parent_totals,
        sampled_parents=(*chain.sampled_parents, *new_samples),
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    config: SamplerConfig = SamplerConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `training` is true, and score every row.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity). `score` is the text's
    log10 probability under the model, and `base_score` is the same under an add-one smoothed unigram baseline.
    A null or empty text has only the end token, and rows are not deduplicated. With no training data,
    every token maps to the unknown word and all scores are 0. No other columns of `docs` are read.
    Long texts are not truncated, null IDs are preserved, and empty input gives empty output.
    """
    with tidy_step(docs.sparkSession) as materialize:
        blocks = build_token_blocks(docs, training, block_bytes)
        corpus_stats = blocks.measures
        bigram_exchange = Exchange(blocks.row_count, corpus_stats["tokens"], 1)
        word_exchange = Exchange(
            blocks.row_count, 2 * corpus_stats["words"], 1 + 3 * config.samples
        )
        bigram_counts = bigram_exchange.run((_count_bigrams, blocks.rows))
        chain = _run_sweeps(
            config.burn_in + config.samples, blocks, bigram_counts, config
        )

        table_counts = bigram_exchange.run(
            (_request_dish_counts, blocks.rows), (_publish_dish_counts, chain.shares)
        )
        word_samples = word_exchange.run(
            (_request_word_counts, blocks.rows), (_publish_word_counts, chain.shares)
        )
        scorer = Scorer(
            chain.model, chain.sampled_parents, corpus_stats["train_tokens"]
        )
        scores_df = materialize(
            map_blocks(
                scorer,
                [blocks.rows, bigram_counts, table_counts, word_samples],
                SCORE_SCHEMA,
            )
        ).rows

    train_tokens = (
        lit(corpus_stats["train_tokens"]).cast("bigint").alias("train_tokens")
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )
