"""Sliding-window license matching over words, independent of the text's layout.

A hit is a position where the text contains a template bigram. Adding an adjacent hit or trimming a non-matching bigram
from the edge never lowers a window's Dice coefficient. So only windows from the start of one run of hits to the end of
another are scored, up to the maximum length at which a window of distinct bigrams could still match.

Fragments of one-line notices are ambiguous: "released under the" also starts unrelated sentences. So a window is scored
as at least as long as its notice, and must contain bigrams that distinguish it from every template of another license.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    element_at,
    exists,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lakewright.functions.numbers import nested_literal
from lakewright.llm.columns import let
from lakewright.llm.license_templates import FAMILIES, Template

# Templates with at most this many bigrams are one-line notices, and are never treated as part of another license.
NOTICE_BIGRAMS = 20
TEMPLATE_ARRAY_TYPE = """array<struct<
    license: string, strictness: int, bigrams: array<string>,
    min_shared: int, min_size: int, max_length: int, telling: array<array<string>>
>>"""


def build_template_array(
    bigram_sequences: Mapping[Template, list[str]], min_dice: float
) -> Column:
    """Build a TEMPLATE_ARRAY_TYPE literal from a mapping of each template to its bigrams in text order."""
    bigram_sets = {
        template: frozenset(bigrams) for template, bigrams in bigram_sequences.items()
    }

    def get_distinguishing_bigrams(template: Template) -> list[list[str]]:
        diffs = {
            bigram_sets[template] - bigram_sets[other]
            for other in bigram_sets
            if other.license != template.license
        }
        diffs.discard(frozenset())
        return sorted(
            sorted(diff) for diff in diffs if not any(other < diff for other in diffs)
        )

    def to_record(template: Template) -> dict:
        size = len(bigram_sets[template])
        return {
            "license": template.license,
            "strictness": FAMILIES.index(template.family),
            "bigrams": sorted(bigram_sets[template]),
            "min_shared": next(
                shared
                for shared in range(1, size + 1)
                if 2 * shared / (shared + size) >= min_dice
            ),
            "min_size": size if size <= NOTICE_BIGRAMS else 0,
            "max_length": math.ceil(
                len(bigram_sequences[template]) * (2 - min_dice) / min_dice
            ),
            "telling": (
                get_distinguishing_bigrams(template) if size <= NOTICE_BIGRAMS else []
            ),
        }

    return nested_literal(list(map(to_record, bigram_sequences)), TEMPLATE_ARRAY_TYPE)


def _indexes(values: Column) -> Column:
    return transform(values, lambda _, i: i)


def _score_window(bigrams: Column, hits: Column, template: Column) -> Column:
    """Score the window spanning `hits`. `evidence` is the number of shared bigrams minus the number that differ."""
    first = hits[0]
    last = element_at(hits, -1)
    template_size = F.size(template["bigrams"])
    window_bigrams = F.slice(bigrams, first + 1, last - first + 1)

    def build_window(shared: Column, window_size: Column) -> Column:
        fields = {
            "evidence": 3 * shared - window_size - template_size,
            "dice": 2 * shared / (window_size + template_size),
            "strictness": template["strictness"],
            "license": template["license"],
            "size": template_size,
            "first": first,
            "last": last,
            "hits": hits,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    n_shared = F.size(array_intersect(window_bigrams, template["bigrams"]))
    effective_size = greatest(
        F.size(array_distinct(window_bigrams)), template["min_size"]
    )
    return let(
        n_shared,
        lambda shared: let(
            effective_size, lambda window_size: build_window(shared, window_size)
        ),
    )


def _candidate_windows(bigrams: Column, hits: Column, template: Column) -> Column:
    """Return the scored windows that span runs of one template's `hits` and contain enough hits to match."""

    def fits_max_length(start: Column, end: Column) -> Column:
        return get(hits, end) - hits[start] < template["max_length"]

    def is_valid_start(start: Column) -> Column:
        return ~get(hits, start - 1).eqNullSafe(hits[start] - 1) & fits_max_length(
            start, start + template["min_shared"] - 1
        )

    def score_windows_from(start: Column) -> Column:
        max_end = least(start + template["max_length"], F.size(hits)) - 1

        def is_valid_end(end: Column) -> Column:
            return fits_max_length(start, end) & (
                (end == max_end) | (get(hits, end + 1) != hits[end] + 1)
            )

        ends = F.filter(
            sequence(start + template["min_shared"] - 1, max_end), is_valid_end
        )
        spans = transform(ends, lambda end: F.slice(hits, start + 1, end - start + 1))
        return transform(spans, lambda span: _score_window(bigrams, span, template))

    return flatten(
        transform(F.filter(_indexes(hits), is_valid_start), score_windows_from)
    )


def _group_overlapping_windows(windows: Column) -> Column:
    """Group overlapping windows into disjoint ranges, so each notice in a text is resolved independently."""

    def build_groups(sorted_windows: Column) -> Column:
        def make_state(last: Column, starts: Column) -> Column:
            return struct(last.alias("last"), starts.alias("starts"))

        def merge_window(acc: Column, i: Column) -> Column:
            is_new_group = sorted_windows[i]["first"] > acc["last"]
            starts = when(is_new_group, concat(acc["starts"], array(i))).otherwise(
                acc["starts"]
            )
            return make_state(greatest(acc["last"], sorted_windows[i]["last"]), starts)

        def split_groups(acc: Column) -> Column:
            def slice_group(start: Column, i: Column) -> Column:
                return F.slice(
                    sorted_windows,
                    start + 1,
                    coalesce(get(acc["starts"], i + 1), F.size(sorted_windows)) - start,
                )

            return transform(acc["starts"], slice_group)

        return aggregate(
            _indexes(sorted_windows),
            make_state(lit(-1), array().cast("array<int>")),
            merge_window,
            split_groups,
        )

    keyed_windows = transform(
        windows,
        lambda window: struct(window["first"].alias("first"), window.alias("window")),
    )
    return let(sort_array(keyed_windows)["window"], build_groups)


def _select_best_windows(windows: Column) -> Column:
    """Greedily select windows by descending `evidence`, skipping any that shares most hits with a selected competitor.

    Two windows compete if their licenses differ or their templates are the same size.
    """

    def add_unless_suppressed(acc: Column, window: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            is_competing = (other["license"] != window["license"]) | (
                other["size"] == window["size"]
            )
            return is_competing & (
                2 * F.size(array_intersect(window["hits"], other["hits"]))
                > F.size(window["hits"])
            )

        return when(exists(acc, is_suppressed_by), acc).otherwise(
            concat(acc, array(window))
        )

    return aggregate(
        sort_array(windows, asc=False), F.slice(windows, 1, 0), add_unless_suppressed
    )


def find_window_matches(
    words: Column,
    bigrams: Column,
    templates: Column,
    vocabulary: list[str],
    min_dice: float,
) -> Column:
    """Return (dice, strictness, license, size, passage) for each selected window of `words` that reaches `min_dice`.

    `bigrams` holds the bigrams of `words` in order, including duplicates. `vocabulary` holds all template bigrams.
    """

    def match_templates(positions: Column, doc_bigrams: Column) -> Column:
        def is_unambiguous(template: Column, observed_bigrams: Column) -> Column:
            return forall(
                template["telling"],
                lambda distinguishing: arrays_overlap(distinguishing, observed_bigrams),
            )

        def may_match(template: Column) -> Column:
            has_min_overlap = (
                F.size(array_intersect(template["bigrams"], doc_bigrams))
                >= template["min_shared"]
            )
            return (
                (F.size(doc_bigrams) >= template["min_shared"])
                & is_unambiguous(template, doc_bigrams)
                & has_min_overlap
            )

        def find_template_windows(template: Column) -> Column:
            def is_match(window: Column) -> Column:
                return (window["dice"] >= min_dice) & is_unambiguous(
                    template, get_bigrams_at(window["hits"])
                )

            template_hits = F.filter(
                positions, lambda i: array_contains(template["bigrams"], bigrams[i])
            )
            return F.filter(
                let(
                    template_hits,
                    lambda hits: _candidate_windows(bigrams, hits, template),
                ),
                is_match,
            )

        return flatten(transform(F.filter(templates, may_match), find_template_windows))

    def get_bigrams_at(positions: Column) -> Column:
        return array_distinct(transform(positions, lambda i: bigrams[i]))

    def to_match(window: Column) -> Column:
        passage = array_join(
            F.slice(words, window["first"] + 1, window["last"] - window["first"] + 2),
            " ",
        )
        fields = (
            window[name].alias(name)
            for name in ("dice", "strictness", "license", "size")
        )
        return struct(*fields, concat(lit(" "), passage, lit(" ")).alias("passage"))

    all_hits = F.filter(_indexes(bigrams), lambda i: bigrams[i].isin(vocabulary))
    windows = let(
        all_hits,
        lambda hits: let(
            get_bigrams_at(hits), lambda doc_bigrams: match_templates(hits, doc_bigrams)
        ),
    )
    return transform(
        flatten(transform(_group_overlapping_windows(windows), _select_best_windows)),
        to_match,
    )
