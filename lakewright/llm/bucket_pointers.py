"""NumPy routines for suffix-array deduplication: window anchoring with minimizers and fixed-depth suffix sorting.

A window is a fixed-length substring starting at any byte offset of a text.
"""

from typing import NamedTuple

import numpy as np

from lakewright.llm.batches import concat_ranges, run_start_mask
from lakewright.llm.hashing import GOLDEN_GAMMA, combine_hashes

SLAB_WINDOWS = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows, each with its text index, start offset in that text, window count and anchor.

    A run can contain duplicate windows only if its anchor repeats within it, as flagged by `recurs`.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _pack_qgrams(data: np.ndarray, max_q: int) -> tuple[np.ndarray, int]:
    """Pack the q bytes at each position into an order-preserving integer. Return the integers and q (8, 4, 2 or 1)."""
    q = min(8, 1 << max_q.bit_length() - 1)
    return (
        np.ndarray(len(data) - q + 1, f">u{q}", data, strides=(1,)).astype(np.uint64),
        q,
    )


def _doubling_steps(span: int, target_span: int) -> list[int]:
    """Return the prefix-doubling offsets that extend `span` positions to exactly `target_span`."""
    steps = []
    while span < target_span:
        steps.append(min(span, target_span - span))
        span += steps[-1]
    return steps


def _find_anchor_changes(
    data: np.ndarray, window_size: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the new anchors, and the windows ending in their anchor."""
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    anchor_at_end = [np.empty(0, np.int64)]
    for slab_start in range(0, len(data) - window_size + 1, SLAB_WINDOWS):
        hashes, q = _pack_qgrams(
            data[slab_start : slab_start + SLAB_WINDOWS + window_size - 1], gram_size
        )
        for step in _doubling_steps(q, gram_size):
            hashes = combine_hashes(hashes[:-step], hashes[step:])
        minimizers = hashes = hashes * GOLDEN_GAMMA
        for step in _doubling_steps(1, window_size - gram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        changes.append(slab_start + run_starts)
        anchors.append(minimizers[run_starts])
        anchor_at_end.append(
            slab_start + np.flatnonzero(hashes[window_size - gram_size :] == minimizers)
        )
    changes, anchors, anchor_at_end = map(
        np.concatenate, (changes, anchors, anchor_at_end)
    )
    is_new_anchor = run_start_mask(anchors)
    return changes[is_new_anchor], anchors[is_new_anchor].view(np.int64), anchor_at_end


def split_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> Runs:
    """Split the windows of concatenated texts into runs of at most `window_size` windows that share an anchor.

    A window's anchor is its minimizer: the smallest hash of its `gram_size`-byte substrings. Identical windows share
    an anchor, as do most adjacent windows. Each text's runs are independent of the other texts.
    """
    changes, anchors, anchor_at_end = _find_anchor_changes(data, window_size, gram_size)
    boundaries = np.sort(np.concatenate([changes, offsets]))
    text_indices = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[text_indices + 1] - window_size + 1)
    run_counts = np.maximum(ends - boundaries[:-1] + window_size - 1, 0) // window_size

    text_indices = np.repeat(text_indices, run_counts)
    starts = np.repeat(boundaries[:-1], run_counts) + window_size * concat_ranges(
        np.zeros_like(run_counts), run_counts
    )
    ends = np.minimum(np.repeat(ends, run_counts), starts + window_size)
    anchor_recurs = np.searchsorted(anchor_at_end, ends) > np.searchsorted(
        anchor_at_end, starts, "right"
    )
    run_anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return Runs(
        text_indices,
        starts - offsets[text_indices],
        ends - starts,
        run_anchors,
        anchor_recurs,
    )


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in a suffix array sorted by the first `depth` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007), vectorized over all unresolved buckets. Suffixes are
    initially bucketed by their first q bytes. Each bucket with multiple suffixes is then sorted by the pointers of
    the suffixes at a later offset and split where those differ. Each iteration uses the updated pointers, doubling
    the sorted prefix length. The data is zero-padded at the end.
    """
    keys, q = _pack_qgrams(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)
    size = len(keys)
    pointers = np.empty(size, np.int64)
    suffixes = slots = np.arange(size)
    for offset in [0, *_doubling_steps(q, depth)]:
        if offset:
            keys = pointers[suffixes] * size + pointers.take(
                suffixes + offset, mode="clip"
            )
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(np.where(is_bucket_start, slots, 0))
        is_unresolved = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        suffixes = suffixes[is_unresolved]
        slots = slots[is_unresolved]
    return pointers[: len(data)]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag windows of concatenated texts that duplicate an earlier one. Each text needs at least `window_size` bytes."""
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    buckets = compute_bucket_pointers(data, window_size)[starts]
    first_occurrence = np.full(buckets.max() + 1, len(data))
    np.minimum.at(first_occurrence, buckets, starts)
    return first_occurrence[buckets] < starts
