"""Vectorized NumPy hash functions that are deterministic across processes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from lakewright.llm.batches import run_start_mask

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    result = first * GOLDEN_GAMMA
    result ^= result >> 29
    result += second
    return result


class HashGroups(NamedTuple):
    """Sorted `distinct` hashes, their offsets (`starts`) in the stable sort `order`, and each input's `group` index."""

    distinct: np.ndarray
    starts: np.ndarray
    order: np.ndarray
    group: np.ndarray


def group_hashes(hashes: np.ndarray) -> HashGroups:
    """Group equal hashes by sorting.

    `sort` is several times faster than `argsort`, so the original indices are packed into the hashes' low bits.
    A second sort fixes the order in the rare case that hashes differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order.take(permutation)
        sorted_hashes = sorted_hashes.take(permutation)
    is_group_start = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    starts = np.flatnonzero(is_group_start)
    return HashGroups(sorted_hashes.take(starts), starts, order, inverse)


def uniform_from_keys(keys: np.ndarray, draw_index: int) -> np.ndarray:
    """Return a uniform random number in the open interval (0, 1) per key, determined only by the key and `draw_index`."""
    bits = mix64(combine_hashes(mix64(keys), np.uint64(draw_index)))
    return ((bits >> 12) + 0.5) / 2.0**52
