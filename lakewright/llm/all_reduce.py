"""All-reduce over blocks of documents: corpus-wide sums without a row per token or a broadcast.

A block's numpy arrays are serialized into one payload in a (block, part, payload) DataFrame. To get global totals,
the block sends its distinct keys and partial sums to shards, which are range-partitioned by key. Each shard
aggregates its messages and responds to every block with the totals for that block's keys. A key is therefore sent
once per block, regardless of its frequency.

Blocks are hash-partitioned into groups (`teams`), each with its own shards. With multiple groups, those shards
become the senders of a parent exchange, as in a tree aggregation. Block size, shard size and fan-in per shard are
all bounded, so neither task memory nor the number of messages per block grows with the corpus.
"""

import math
import pickle
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewright.llm.batches import (
    Batches,
    binary_array,
    flat_bytes,
    map_batches,
    map_groups,
    run_start_mask,
)
from lakewright.llm.hashing import group_hashes
from lakewright.operators.layout import union_all
from lakewright.workspace import store_bulky, tidy_step

PAYLOAD_SCHEMA = "block bigint, part bigint, payload binary"
MESSAGE_SCHEMA = "shard bigint, block bigint, asks boolean, keys binary, numbers binary"
TEAM_SIZE = 1024
NUMBERS_PER_SHARD = 2_000_000
# Cost of storing and sorting one key in a shard, in the same units as NUMBERS_PER_SHARD.
KEY_WEIGHT = 3


class Totals(NamedTuple):
    """Sums for a block's keys, one row per key. `owns` is true for exactly one of the blocks that sent each key."""

    sums: np.ndarray
    owns: np.ndarray


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into one payload, splitting them into byte planes for better compression."""
    packed = {}
    for name, values in arrays.items():
        flat = values.astype(values.dtype.newbyteorder("<"), copy=False).ravel()
        byte_width = (
            int(flat.view(f"<u{flat.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        planes = (
            flat.view(np.uint8)[i :: flat.itemsize].copy() for i in range(byte_width)
        )
        packed[name] = (
            flat.dtype.str,
            values.shape,
            [zstandard.compress(plane, 1) for plane in planes],
        )
    return pickle.dumps(packed)


def unpack_arrays(payload: np.ndarray) -> dict[str, np.ndarray]:
    """Deserialize a payload produced by `pack_arrays`."""
    arrays = {}
    for name, (dtype, shape, planes) in pickle.loads(payload).items():
        values = arrays[name] = np.zeros(shape, dtype)
        for i, plane in enumerate(planes):
            values.ravel().view(np.uint8)[i :: values.itemsize] = np.frombuffer(
                zstandard.decompress(plane), np.uint8
            )
    return arrays


def build_payload_row(block: int, payload: bytes, **metrics: Any) -> pa.RecordBatch:
    """Build a block's payload row, with optional integer metrics that the job sums across blocks."""
    columns = {"block": [block], "part": [0], "payload": [payload]}
    return pa.record_batch(
        columns | {name: [int(value)] for name, value in metrics.items()}
    )


def to_varints(numbers: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Varint-encode the rows between each pair of consecutive `boundaries` as one binary value.

    Each byte holds seven data bits, with the high bit as the continuation flag. Most values are small, so the final
    byte of every value is written first and the continuation bytes are inserted afterwards.
    """
    flat = numbers.ravel()
    data = flat.astype(np.uint8)
    positions = []
    continuation_bytes = []
    indices = np.flatnonzero(flat > 0x7F)
    remaining = flat[indices]
    while len(indices) or not positions:
        positions.append(indices)
        continuation_bytes.append(remaining.astype(np.uint8) | 0x80)
        data[indices] = remaining = remaining >> 7
        indices, remaining = indices[remaining > 0x7F], remaining[remaining > 0x7F]
    boundaries = boundaries * numbers.shape[1]
    offsets = boundaries + sum(
        np.searchsorted(indices, boundaries) for indices in positions
    )
    return binary_array(
        np.insert(data, np.concatenate(positions), np.concatenate(continuation_bytes)),
        offsets,
    )


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode concatenated `to_varints` output into a flat integer array."""
    numbers = data[data <= 0x7F].astype(np.int64)
    continuation_pos = np.flatnonzero(data > 0x7F)
    is_penultimate = data[continuation_pos + 1] <= 0x7F
    byte_pos = continuation_pos[is_penultimate]
    indices = (continuation_pos - np.arange(len(continuation_pos)))[is_penultimate]
    while len(byte_pos):
        numbers[indices] = numbers[indices] << 7 | data[byte_pos] & 0x7F
        has_more = data[byte_pos - 1] > 0x7F
        byte_pos = byte_pos[has_more] - 1
        indices = indices[has_more]
    return numbers


def map_blocks(
    func: Callable[..., pa.RecordBatch], inputs: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Call `func(block, *payloads)` for each block, with one payload per input (its parts concatenated in order)."""
    input_ids_after_first = np.arange(1, len(inputs))

    def map_single_input(batches: Batches) -> Batches:
        for batch in batches:
            for i, block in enumerate(batch["block"].to_pylist()):
                yield func(block, flat_bytes(batch["payload"][i : i + 1])[0])

    def map_cogrouped_inputs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("input", "ascending"), ("part", "ascending")])
        data, offsets = flat_bytes(rows["payload"].combine_chunks())
        boundaries = offsets[
            np.searchsorted(rows["input"].to_numpy(), input_ids_after_first)
        ]
        return pa.Table.from_batches(
            [func(rows["block"][0].as_py(), *np.split(data, boundaries))]
        )

    if len(inputs) == 1:
        return map_batches(
            inputs[0].select("block", "payload"), map_single_input, schema
        )
    tagged_dfs = (
        df.select("block", "part", "payload", lit(i).alias("input"))
        for i, df in enumerate(inputs)
    )
    return map_groups(union_all(tagged_dfs), "block", map_cogrouped_inputs, schema)


class _ShardAggregator:
    """Aggregates one shard's messages by key. Messages are sorted so that a retried task assigns the same owners."""

    def __init__(self, messages: pa.Table):
        self.messages = messages.sort_by(
            [("block", "ascending"), ("asks", "ascending")]
        )
        data, offsets = flat_bytes(self.messages["keys"].combine_chunks())
        keys = data.view(np.uint64)
        self.cuts = offsets // keys.itemsize
        self.keys, self.starts, self.order, self.key_of = group_hashes(keys)

    def sums(self) -> np.ndarray:
        numbers = from_varints(
            flat_bytes(self.messages["numbers"].combine_chunks())[0]
        ).reshape(len(self.order), -1)
        sums = np.zeros((numbers.shape[1], len(self.keys)), np.int64)
        key_indices = self.key_of.astype(np.intp)
        for total, column in zip(sums, numbers.T, strict=True):
            np.add.at(total, key_indices, column)
        return sums.T

    def answers(self, totals: Totals) -> pa.Table:
        """Build responses for senders that requested totals, assigning each key the shard owns to one sender."""
        num_senders = np.diff(self.starts, append=len(self.order))
        totals_by_key = np.zeros(
            (len(self.keys), totals.sums.shape[1] + 1),
            np.min_scalar_type(totals.sums.max()),
        )
        totals_by_key[:, :-1] = totals.sums
        numbers = totals_by_key.take(self.key_of, axis=0)
        numbers[:, -1][
            self.order.take(self.starts + (self.keys >> 8).view(np.int64) % num_senders)
        ] = totals.owns
        columns = (
            self.messages["block"],
            self.messages["shard"],
            to_varints(numbers, self.cuts),
        )
        return pa.table(list(columns), ["block", "part", "payload"]).filter(
            self.messages["asks"]
        )


def _reduce_and_respond(messages: pa.Table) -> pa.Table:
    aggregator = _ShardAggregator(messages)
    return aggregator.answers(
        Totals(aggregator.sums(), np.ones(len(aggregator.keys), bool))
    )


def _send_partial_sums(above: "Exchange", messages: pa.Table) -> pa.Table:
    aggregator = _ShardAggregator(messages)
    return pa.Table.from_batches(
        [above.send(messages["shard"][0].as_py(), aggregator.keys, aggregator.sums())]
    )


def _relay_parent_totals(width: int, rows: pa.Table) -> pa.Table:
    parent_payloads = (
        rows.filter(rows["payload"].is_valid())
        .sort_by("part")["payload"]
        .combine_chunks()
    )
    return _ShardAggregator(rows.filter(rows["keys"].is_valid())).answers(
        read_totals(flat_bytes(parent_payloads)[0], width)
    )


class Exchange:
    """All-reduce sum across `num_senders` senders, sized for about `keys` total keys with `width` values each.

    Each sender spans `stride` consecutive block ids. In a parent exchange, these are one group's shard ids.
    """

    def __init__(self, num_senders: int, keys: int, width: int, stride: int = 1):
        self.keys = keys
        self.width = width
        self.stride = stride
        self.teams = max(math.ceil(num_senders / TEAM_SIZE), 1)
        self.shards_per_team = (
            keys * (width + KEY_WEIGHT) // (self.teams * NUMBERS_PER_SHARD) + 1
        )

    def send(
        self, block: int, keys: np.ndarray, *columns: np.ndarray, asks: bool = True
    ) -> pa.RecordBatch:
        """Build MESSAGE_SCHEMA rows for sorted, uniformly distributed keys. Values are zero if `columns` is empty."""
        numbers = (
            np.column_stack(columns)
            if columns
            else np.zeros((len(keys), self.width), np.uint8)
        )
        group_id = xxhash.xxh3_64_intdigest(str(block // self.stride)) % self.teams
        shard_ids = ((keys >> 32) * np.uint64(self.shards_per_team) >> 32).astype(
            np.int64
        )
        boundaries = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
        return pa.record_batch(
            {
                "shard": group_id * self.shards_per_team + shard_ids[boundaries[:-1]],
                "block": np.full(len(boundaries) - 1, block),
                "asks": np.full(len(boundaries) - 1, asks),
                "keys": binary_array(
                    np.ascontiguousarray(keys).view(np.uint8),
                    boundaries * keys.itemsize,
                ),
                "numbers": to_varints(numbers, boundaries),
            }
        )

    def _answers(self, messages: DataFrame) -> DataFrame:
        if self.teams == 1:
            return map_groups(messages, "shard", _reduce_and_respond, PAYLOAD_SCHEMA)
        messages = store_bulky(messages).rows
        parent = Exchange(self.teams, self.keys, self.width, self.shards_per_team)
        totals_df = parent._answers(
            map_groups(
                messages, "shard", partial(_send_partial_sums, parent), MESSAGE_SCHEMA
            )
        )
        combined_df = messages.unionByName(
            totals_df.withColumnRenamed("block", "shard"), allowMissingColumns=True
        )
        return map_groups(
            combined_df,
            "shard",
            partial(_relay_parent_totals, self.width),
            PAYLOAD_SCHEMA,
        )

    def run(self, *senders: tuple) -> DataFrame:
        """Run the exchange and materialize the responses as an input for `map_blocks`.

        Each sender is (func, *inputs), where `func(exchange, block, *payloads)` returns the block's `send` output.
        """
        messages = union_all(
            map_blocks(partial(func, self), inputs, MESSAGE_SCHEMA)
            for func, *inputs in senders
        )
        with tidy_step(messages.sparkSession) as materialize:
            return materialize(self._answers(messages)).rows


def read_totals(responses: np.ndarray, width: int) -> Totals:
    """Decode a block's responses from an exchange of the given `width`, in the order its keys were sent."""
    numbers = from_varints(responses).reshape(-1, width + 1)
    return Totals(numbers[:, :-1], numbers[:, -1] > 0)
