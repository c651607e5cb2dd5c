"""The exact token count of every prefix of a text, so that truncation and budgets need no second encoding.

A sequence of tokens is the BPE encoding of its bytes exactly if no two neighbours would have been merged across
their border. So of all tokens that end at a position, just one fits the last token of the prefix before it, and
the count there is that prefix's count plus one. Counts can fall as a prefix grows. Nothing is shuffled.
"""

import math
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    least,
    lit,
    make_valid_utf8,
    nullifzero,
    reverse,
    transform,
    when,
)

from lakewright.llm.batches import (
    chunked_udf,
    decoded,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)
from lakewright.llm.columns import text_bytes, text_or_empty, with_derived_columns
from lakewright.llm.tokenizer_files import (
    SINGLE_BYTES,
    MergeList,
    compile_split_pattern,
)

CHUNK_BYTES = 4 * 1024**2
MAX_CACHE_ENTRIES = 500_000
# Few pieces are longer, and too few for a step on whole arrays to pay. They fill their table one by one.
COLUMNS = 64
# The pieces that the split pattern takes apart when their last letter is missing.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class _BoundedCache(dict):
    """The results of a function of whole numbers, all forgotten whenever there are too many."""

    def __init__(self, function: Callable[[int], int]):
        self.function = function

    def __missing__(self, key: int) -> int:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.function(key)
        return value

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        distinct, index = np.unique(keys, return_inverse=True)
        return np.fromiter(
            map(self.__getitem__, distinct.tolist()), np.int64, len(distinct)
        )[index]


class MergeHistory:
    """How each token is made. Tokens are numbered in the order in which they arise: the bytes, then the merges."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.numbers = {token: number for number, token in enumerate(SINGLE_BYTES)}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        listed = set(SINGLE_BYTES)
        for left, right in merges:
            if left not in listed or right not in listed or left + right in listed:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is out of order or repeats a token"
                )
            listed.add(left + right)
            pair = (self.numbers.get(left), self.numbers.get(right))
            # A merge whose halves never stand side by side makes no token.
            if None not in pair and self.stay_apart(pair):
                number = self.numbers[left + right] = len(self.numbers)
                self.parts[number], self.merged[pair] = pair, number

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether the bytes of two tokens encode to those two. Their merges are undone, the latest first."""
        (left, right), deadline = pair, math.inf
        while self.merged.get((left, right), math.inf) >= deadline:
            if max(left, right) < len(SINGLE_BYTES):
                return True
            # Of two merges of one rank, the one further left comes first.
            if left > right:
                deadline, left = left, self.parts[left][1]
            else:
                deadline, right = right + 1, self.parts[right][0]
        return False


class PieceTables:
    """The dynamic programme within pieces.

    A prefix's state is its longest end that begins a token. The tokens that end there are tried from the `longest`
    to ever `shorter` ones.
    """

    def __init__(self, history: MergeHistory):
        numbers = history.numbers
        tails = [
            b"",
            *{token[: end + 1] for token in numbers for end in range(len(token))},
        ]
        states = {tail: state for state, tail in enumerate(tails)}

        def longest_end(data: bytes, known: dict[bytes, int]) -> int:
            while data and data not in known:
                data = data[1:]
            return known.get(data, 0)

        self.sizes = np.array(list(map(len, numbers)))
        self.shorter = np.array([longest_end(token[1:], numbers) for token in numbers])
        self.longest = np.array([longest_end(tail, numbers) for tail in tails])
        self.next_state = _BoundedCache(
            lambda key: longest_end(tails[key >> 8] + SINGLE_BYTES[key & 0xFF], states)
        )
        self.fits = _BoundedCache(lambda key: history.stay_apart(divmod(key, 1 << 32)))

    def _one_by_one(self, piece: bytes) -> list[int]:
        state, last_tokens, totals = 0, [], [0]
        for value in piece:
            state = self.next_state[state << 8 | value]
            token = self.longest.item(state)
            while (size := self.sizes.item(token)) < len(totals) and not self.fits[
                last_tokens[-size] << 32 | token
            ]:
                token = self.shorter.item(token)
            last_tokens.append(token)
            totals.append(totals[-size] + 1)
        return totals[1:]

    def totals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For pieces that lie end to end, the tokens of each up to every byte. Equal prefixes are counted once."""
        last_tokens, totals = np.zeros((2, len(data)), np.int64)
        lengths = np.diff(offsets)
        rows = np.flatnonzero(lengths <= COLUMNS)
        prefix = np.zeros_like(rows)
        states = np.zeros(1, np.int64)
        for column in range(lengths[rows].max(initial=0)):
            reaches = lengths[rows] > column
            rows, prefix = rows[reaches], prefix[reaches]
            at = offsets[rows] + column
            distinct, prefix = np.unique(prefix << 8 | data[at], return_inverse=True)
            states = self.next_state.of_all(
                states[distinct >> 8] << 8 | distinct & 0xFF
            )
            tokens = self.longest[states]
            ends = np.empty_like(distinct)
            trying = np.arange(len(distinct))
            ends[prefix] = at
            while len(trying := trying[self.sizes[tokens[trying]] <= column]):
                before = last_tokens[ends[trying] - self.sizes[tokens[trying]]]
                trying = trying[self.fits.of_all(before << 32 | tokens[trying]) == 0]
                tokens[trying] = self.shorter[tokens[trying]]
            earlier = np.where(
                self.sizes[tokens] > column, 0, totals[ends - self.sizes[tokens]]
            )
            last_tokens[at], totals[at] = tokens[prefix], earlier[prefix] + 1
        for row in np.flatnonzero(lengths > COLUMNS):
            totals[offsets[row] : offsets[row + 1]] = self._one_by_one(
                data[offsets[row] : offsets[row + 1]].tobytes()
            )
        return totals


class PrefixCounter:
    """Counts the prefixes of whole texts within one task."""

    def __init__(
        self, history: MergeHistory, special_strings: list[str], splitter: regex.Pattern
    ):
        self.tables = PieceTables(history)
        self.splitter = splitter
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, special_strings)) or '(?!)'})"
        )
        self.gaps = regex.compile(r"\s\s+")

    def _running_counts(self, pieces: list[str]) -> np.ndarray:
        """The tokens in the first 0, 1, 2 and so on characters of a sequence of pieces."""
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        data, offsets = flat_bytes(coded.dictionary)
        totals = self.tables.totals(data, offsets)
        for row in (
            coded.dictionary.index(piece).as_py() for piece in LONG_CONTRACTIONS
        ):
            if row >= 0:
                totals[offsets[row] + 1] = 2
        ends_character = np.roll(data >> 6 != 0b10, -1)
        totals = totals[ends_character].astype(np.int32)
        offsets = lengths_to_offsets(ends_character)[offsets]
        steps = totals - np.roll(totals, 1)
        steps[offsets[:-1]] = totals[offsets[:-1]]
        in_order = list_array(steps, offsets).take(coded.indices).flatten().to_numpy()
        return np.cumulative_sum(in_order, dtype=np.int32, include_initial=True)

    def _stretches(self, text: str) -> list[tuple[str, int]]:
        """A text cut at the last character of each special string, until which that string is ordinary text too.

        Each stretch comes with its length before the special string.
        """
        parts = [*self.special.split(text), ""]
        return [
            (plain + special[:-1], len(plain))
            for plain, special in zip(parts[::2], parts[1::2], strict=True)
        ]

    def _gap_tokens(self, stretches: list[str]) -> dict[str, int]:
        gaps = list(set(chain.from_iterable(map(self.gaps.findall, stretches))))
        return dict(
            zip(
                gaps,
                np.diff(
                    self._running_counts(gaps)[lengths_to_offsets(list(map(len, gaps)))]
                ),
                strict=True,
            )
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """For each UTF-8 text, the tokens in its first 0, 1, 2 and so on characters."""
        strings = decoded(texts)
        cut = list(map(self._stretches, strings))
        stretches = [stretch for of_text in cut for stretch, _ in of_text]
        split = (
            self.splitter.findall(stretch, concurrent=False) for stretch in stretches
        )
        running = self._running_counts(list(chain.from_iterable(split)))
        gap_tokens = self._gap_tokens(stretches)

        results, start = [], 0
        for of_text in cut:
            before = 0
            for stretch, plain_length in of_text:
                counts = running[start : start + len(stretch) + 1] + (
                    before - running[start]
                )
                # White space gives its last character to the next piece, but stays whole where a prefix ends with it.
                for gap in self.gaps.finditer(stretch) if gap_tokens else ():
                    counts[gap.end()] = counts[gap.start()] + gap_tokens[gap[0]]
                results.append(counts)
                start = start + len(stretch)
                before = counts[plain_length] + 1
        return list_array(
            np.concatenate(results),
            lengths_to_offsets([len(text) + 1 for text in strings]),
        )


def count_prefixes(docs: DataFrame, tokenizer: MergeList) -> DataFrame:
    """Add `n_tokens` and `prefix_tokens`, whose element i counts the tokens of the first i characters on their own.

    A special string in a text is one token, and none is added. A null or empty text has 0 and [0]. Every row is
    counted, repeated ones too, and only `text` is read. The time is linear in the length of a text.
    Long texts are taken whole, no rows give no rows, and a column with the name of an added one is replaced.
    """
    history = MergeHistory(tokenizer.merges)
    specials = tokenizer.special_strings
    splitter = compile_split_pattern()
    if any(inner in outer[:-1] for inner in specials for outer in specials):
        raise ValueError("no special string may lie inside another")
    counts = chunked_udf(
        lambda: PrefixCounter(history, specials, splitter), "array<int>", CHUNK_BYTES
    )(text_bytes())
    return with_derived_columns(
        docs,
        counts,
        lambda value: {
            "n_tokens": element_at(value, -1).cast("bigint"),
            "prefix_tokens": value,
        },
    )


def tokens_in_prefix(chars: Column | int) -> Column:
    """After `count_prefixes`: the tokens of the text cut to `chars` characters."""
    counts = col("prefix_tokens")
    return get(counts, least(lit(chars).cast("int"), F.size(counts) - 1))


def chars_within_budget(budget: Column | int) -> Column:
    """After `count_prefixes`: the length of the longest prefix of at most `budget` tokens; null if there is none."""
    counts = col("prefix_tokens")
    from_end = array_position(
        transform(reverse(counts), lambda count: count <= lit(budget)), True
    )
    from_end = when(element_at(counts, -1) <= lit(budget), 1).otherwise(from_end)
    return F.size(counts) - nullifzero(from_end)


def truncate_to_budget(budget: Column | int) -> Column:
    """After `count_prefixes`: the longest prefix of the text that has at most `budget` tokens."""
    return F.left(
        make_valid_utf8(text_or_empty()), chars_within_budget(budget).cast("int")
    )
