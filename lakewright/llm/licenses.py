"""Finding licences in documents by the Dice coefficient of word bigrams, in built-in functions only.

A licence is seldom a whole document, so the passages of a text are compared: its sentences, its lines, its runs of
paragraphs, and all of it. Exact bounds spare most comparisons. A passage with a bigrams, k of which occur in any
template, scores 2 * min(k, b) / (a + b) at most against a template of b, which rules out those of another size. And
a match shares so many of its template's bigrams that it holds one of a few cue words. The templates are part of the
plan, and nothing is shuffled. A licence that does not fill a passage is found by `license_windows.py`.
"""

from collections.abc import Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from lakewright.functions.numbers import nested_literal
from lakewright.llm.columns import let, text_or_empty, with_derived_columns
from lakewright.llm.license_templates import FAMILIES, TEMPLATES, Template
from lakewright.llm.license_windows import (
    NOTICE_BIGRAMS,
    build_template_array,
    find_window_matches,
)

MIN_DICE = 0.8
PARAGRAPHS_PER_PASSAGE = 4
MAX_TEMPLATE_CHARS = 10_000_000

# Words of licences that most English texts have too.
STOP_WORDS = frozenset(
    "a all and any as by for in is it of or that the this to with you".split()
)
WORD_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_BREAK_PATTERN = r"\s(?<=[.!?]\s)"
# A line without a word, which in a comment still has its marker.
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
MATCH_ARRAY_TYPE = "array<struct<dice: double, strictness: int, license: string, size: int, passage: string>>"


def _tokenize_template(text: str) -> list[str]:
    return regex.findall(WORD_PATTERN, text.lower().replace("licenc", "licens"))


def template_bigrams(text: str) -> set[tuple[str, str]]:
    """The bigrams of a text, normalised as `_words` does it."""
    return set(pairwise(_tokenize_template(text)))


def select_prefilter_words(
    templates: Sequence[set[tuple[str, str]]], min_dice: float
) -> set[str]:
    """Words without which no passage reaches `min_dice` with any template, chosen to be rare in other texts."""

    def rarity(word: str) -> tuple:
        return word not in STOP_WORDS, len(word), word

    cues = set()
    for bigrams in sorted(templates, key=len):
        words = sorted({word for bigram in bigrams for word in bigram}, key=rarity)
        while (
            2
            * (uncued := sum(cues.isdisjoint(bigram) for bigram in bigrams))
            / (uncued + len(bigrams))
            >= min_dice
        ):
            cues.add(words.pop())
    return cues


def _tokenize(text: Column) -> Column:
    """Letters and digits in lower case and one spelling. Punctuation, comment markers and line breaks go."""
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    following = F.slice(words, 2, F.size(words))
    return transform(following, lambda word, at: concat_ws(" ", words[at], word))


def _split_passages(text: Column) -> Column:
    def runs(paragraphs: Column) -> Column:
        def from_here(_: Column, at: Column) -> Column:
            counts = range(1, PARAGRAPHS_PER_PASSAGE + 1)
            return array(
                *(
                    array_join(F.slice(paragraphs, at + 1, count), " ")
                    for count in counts
                )
            )

        return flatten(transform(paragraphs, from_here))

    parts = (
        split(text, SENTENCE_BREAK_PATTERN),
        split(text, "\n"),
        let(split(text, PARAGRAPH_BREAK_PATTERN), runs),
    )
    return array_distinct(concat(*parts, array(text)))


def _best_match(
    words: Column, templates: Column, all_bigrams: list[str], min_dice: float
) -> Column:
    """The one of MATCHES with the highest score for a passage; null if the sizes rule out every template."""

    def best(bigrams: Column, known: Column) -> Column:
        def dice(shared: Column, size: Column) -> Column:
            return try_divide(2 * shared, F.size(bigrams) + size)

        def may_match(template: Column) -> Column:
            size = F.size(template["bigrams"])
            return dice(least(F.size(known), size), size) >= min_dice

        def scored(template: Column) -> Column:
            size = F.size(template["bigrams"])
            score = dice(F.size(array_intersect(known, template["bigrams"])), size)
            named = (template[name].alias(name) for name in ("strictness", "license"))
            return struct(score.alias("dice"), *named, size.alias("size"))

        scores = transform(F.filter(templates, may_match), scored)
        return when(dice(F.size(known), F.size(known)) >= min_dice, array_max(scores))

    def with_known(bigrams: Column) -> Column:
        return let(
            F.filter(bigrams, lambda bigram: bigram.isin(all_bigrams)),
            lambda known: best(bigrams, known),
        )

    passage = concat(lit(" "), array_join(words, " "), lit(" "))
    return let(
        let(array_distinct(_bigrams(words)), with_known),
        lambda match: match.withField("passage", passage),
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Without the matches that lie in a longer version of their licence, as two BSD clauses do in three."""

    def is_inside(inner: Column, outer: Column) -> Column:
        is_longer_version = outer["size"].between(inner["size"] + 1, 2 * inner["size"])
        length = F.length(inner["passage"])
        middle = substr(inner["passage"], shiftright(length, 2), shiftright(length, 1))
        return (
            is_longer_version
            & (outer["license"] != inner["license"])
            & outer["passage"].contains(middle)
        )

    def stands(inner: Column) -> Column:
        return (inner["size"] <= NOTICE_BIGRAMS) | ~exists(
            matches, lambda outer: is_inside(inner, outer)
        )

    return F.filter(matches, stands)


def _build_license_columns(matches: Column) -> dict[str, Column]:
    def by_precedence(match: Column) -> Column:
        grants = match["strictness"] != FAMILIES.index("proprietary")
        ranks = (match[name].alias(name) for name in ("strictness", "dice", "license"))
        return struct(grants.alias("grants"), *ranks)

    binding = array_max(transform(matches, by_precedence))
    return {
        "license": binding["license"],
        "license_family": get(lit(list(FAMILIES)), binding["strictness"]),
        "license_dice": binding["dice"],
        "licenses": sort_array(array_distinct(matches["license"])),
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add a text's sorted `licenses`, and the binding `license` with its `license_family` and `license_dice`.

    Each passage counts for its best template, from a score of `min_dice` on, and so does each run of words that no
    other licence explains better. The strictest licence binds, but a mere reservation of rights yields to any grant;
    ties go to the higher score and then to the name that sorts last. A text without a licence, such as a null or empty
    one, has an empty list and nulls. Only `text` is read, of every row.
    Long texts are taken whole, no rows give no rows, and a column with the name of an added one is replaced.
    """
    if (
        not 0 < min_dice <= 1
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"min_dice must lie in (0, 1], and the templates may have {MAX_TEMPLATE_CHARS} characters"
        )
    usable = {
        template: bigrams
        for template in templates
        if (bigrams := template_bigrams(template.text))
    }
    wordings = {
        template: list(map(" ".join, pairwise(_tokenize_template(template.text))))
        for template in usable
    }
    known = build_template_array(wordings, min_dice)
    all_bigrams = sorted({pair for one in wordings.values() for pair in one})
    cues = nested_literal(
        sorted(select_prefilter_words(list(usable.values()), min_dice)), "array<string>"
    )

    passages = F.filter(
        transform(_split_passages(text_or_empty()), _tokenize),
        lambda words: arrays_overlap(words, cues),
    )
    best = transform(
        passages, lambda words: _best_match(words, known, all_bigrams, min_dice)
    )

    def matches(words: Column) -> Column:
        in_windows = let(
            _bigrams(words),
            lambda bigrams: find_window_matches(
                words, bigrams, known, all_bigrams, min_dice
            ),
        )
        found = array_distinct(
            concat(F.filter(best, lambda match: match["dice"] >= min_dice), in_windows)
        )
        return when(
            arrays_overlap(words, cues), let(found, _drop_nested_matches)
        ).otherwise(array().cast(MATCH_ARRAY_TYPE))

    return with_derived_columns(
        docs, let(_tokenize(text_or_empty()), matches), _build_license_columns
    )
