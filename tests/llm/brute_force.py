"""Brute-force reference implementations of the corpus operators."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
import regex
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def base_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: list[int], labels: list[int], max_distance: int = 3
) -> list[int]:
    """Return the smallest label in each unsigned fingerprint's cluster, using all-pairs Hamming distance."""
    values = np.array(fingerprints, np.uint64)
    cluster_labels = [None] * len(labels)
    for start in sorted(range(len(labels)), key=labels.__getitem__):
        stack = [start]
        while stack:
            if cluster_labels[node := stack.pop()] is None:
                cluster_labels[node] = labels[start]
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[node]) <= max_distance
                ).tolist()
    return cluster_labels


def find_repeated_spans(
    texts: list[str | None], min_length: int = 100
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans that duplicate earlier substrings. `texts` must be in corpus order."""
    seen, result = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
            seen.add(window)
        result.append(spans)
    return result


def segments_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    return [
        data[prev_span[1] : next_span[0]]
        for prev_span, next_span in pairwise([(0, 0), *spans, (len(data), 0)])
    ]


def add_one_unigram_scores(
    texts: list[str | None], train_mask: list[bool]
) -> list[tuple]:
    """Return (token count, in-vocabulary token count, total training tokens, add-one unigram score) per text."""
    tokenized_texts = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_texts, train_mask, strict=True)
        if is_train
        for token in tokens
    )
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in tokenized_texts
    ]


def split_normalized_words(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", text or "").casefold()
    )


def overlaps(text: str | None, item: str | None) -> bool:
    """Return whether at least 13 of 16 consecutive words match at some offset.

    Shorter items need the same match ratio. Items under 7 words must equal the whole text after normalization.
    """
    words = np.array(split_normalized_words(text), object)
    item_words = split_normalized_words(item)
    if len(item_words) < 7 or not len(words):
        return bool(item_words) and list(words) == item_words
    matches = np.zeros((len(item_words) + 16, len(words) + len(item_words)), np.int32)
    for position, word in enumerate(item_words):
        matches[
            16 + position,
            len(item_words) - position : len(item_words) - position + len(words),
        ] = (
            words == word
        )
    prefix_sums = matches.cumsum(axis=0)
    return bool(
        (prefix_sums[16:] - prefix_sums[:-16]).max() * 16
        >= 13 * min(16, len(item_words))
    )
