"""Tests for license detection, including candidate pruning against exhaustive template scoring."""

import math
import re
import textwrap
from itertools import pairwise
from random import Random

import pytest

from lakewright.llm import license_templates as wordings
from lakewright.llm import queries
from lakewright.llm.license_templates import FAMILIES, TEMPLATES
from lakewright.llm.license_windows import NOTICE_BIGRAMS
from lakewright.llm.licenses import scan_licenses, template_bigrams
from lakewright.llm.tables import DOCUMENTS
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
TEMPLATE_BIGRAMS = {template: template_bigrams(template.text) for template in TEMPLATES}


def format_as_comment(*paragraphs):
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), " * ") for paragraph in paragraphs
    )


def bigrams_in_order(text):
    return list(pairwise(re.findall(r"[a-z0-9]+", text.lower())))


def find_matching_windows(text, min_dice):
    """Score every window of the text against every template and yield the matches."""
    bigrams = bigrams_in_order(text)
    for (name, family, template_text), target_bigrams in TEMPLATE_BIGRAMS.items():
        size, max_window = len(target_bigrams), math.ceil(
            len(bigrams_in_order(template_text)) * (2 - min_dice) / min_dice
        )
        is_notice, other_license_bigrams = size <= NOTICE_BIGRAMS, [
            TEMPLATE_BIGRAMS[other]
            for other in TEMPLATE_BIGRAMS
            if other.license != name
        ]
        hits = [
            position
            for position, bigram in enumerate(bigrams)
            if bigram in target_bigrams
        ]
        for first, last in (
            (first, last)
            for first in hits
            for last in hits
            if 0 <= last - first < max_window
        ):
            window_bigrams = set(bigrams[first : last + 1])
            shared, window_size = window_bigrams & target_bigrams, max(
                len(window_bigrams), size * is_notice
            )
            dice = 2 * len(shared) / (window_size + size)
            if dice >= min_dice and not (
                is_notice
                and any(
                    shared <= other_bigrams for other_bigrams in other_license_bigrams
                )
            ):
                window_hits = {
                    position for position in hits if first <= position <= last
                }
                yield 3 * len(shared) - window_size - size, dice, FAMILIES.index(
                    family
                ), name, size, window_hits


def effective_license_score(text, min_dice):
    """Return the Dice score of the effective license for a single-sentence text."""
    selected = []
    text_bigrams = template_bigrams(text)
    for _, dice, strictness, name, size, hits in sorted(
        find_matching_windows(text, min_dice), reverse=True
    ):
        competing_hits = (
            other_hits
            for *_, other_name, other_size, other_hits in selected
            if other_name != name or other_size == size
        )
        if not any(
            2 * len(hits & other_hits) > len(hits) for other_hits in competing_hits
        ):
            selected.append((dice, strictness, name, size, hits))
    full_text_match = max(
        (
            2
            * len(text_bigrams & target_bigrams)
            / (len(text_bigrams) + len(target_bigrams)),
            FAMILIES.index(template.family),
        )
        for template, target_bigrams in TEMPLATE_BIGRAMS.items()
    )
    candidates = [
        (FAMILIES[rank] != "proprietary", rank, dice)
        for dice, rank, *_ in [full_text_match, *selected]
        if dice >= min_dice
    ]
    return max(candidates)[2] if candidates else None


def test_detects_licenses_in_long_texts_without_blank_lines(docs_of):
    bsd_2_clause = wordings.BSD_GRANT
    bsd_3_clause = f"{wordings.BSD_GRANT} {wordings.BSD_THIRD_CLAUSE}"
    cases = {
        textwrap.fill(bsd_2_clause, 72): ["BSD-2-Clause"],
        textwrap.fill(bsd_3_clause, 72): ["BSD-3-Clause"],
        textwrap.fill(bsd_3_clause.replace("the copyright holder", "our club"), 72): [
            "BSD-3-Clause"
        ],
        f"\n{bsd_2_clause}\n{wordings.BSD_THIRD_CLAUSE}\n{wordings.BSD_DISCLAIMER}": [
            "BSD-3-Clause"
        ],
        textwrap.fill(f"{wordings.MIT_GRANT} {bsd_2_clause}", 72): [
            "BSD-2-Clause",
            "MIT",
        ],
        "this code, like the rest, is released under the MIT License by its authors": [
            "MIT"
        ],
        "it is released under the MIT License or licensed under the GPLv3 and "
        * 300: ["GPL-3.0", "MIT"],
        "and this work is licensed under the laws of the land": [],
        "the food was distributed under the terms of the new treaty": [],
        **{
            textwrap.fill(template.text, 30): [template.license]
            for template in TEMPLATES
        },
    }
    texts = [
        f"{generate_prose(1, 250)} As we said before {case} as you all know {generate_prose(2, 250)}"
        for case in cases
    ]
    assert [row.licenses for row in in_id_order(scan_licenses(docs_of(texts)))] == list(
        cases.values()
    )


def test_detects_licenses_regardless_of_formatting(docs_of):
    prefix = generate_prose(1, 400)
    suffix = generate_prose(2, 400)
    clauses = re.split(r" (?=[12]\. )", wordings.BSD_GRANT)
    cases = {
        f"{prefix}\nRELEASED under the *MIT* licence\n{suffix}": ("MIT", ["MIT"]),
        f"{prefix} Licensed under CC BY-NC-SA 4.0. {suffix}": (
            "CC-BY-NC-SA-4.0",
            ["CC-BY-NC-SA-4.0"],
        ),
        f"// SPDX-License-Identifier: GPL-2.0\n{suffix}": ("GPL-2.0", ["GPL-2.0"]),
        format_as_comment(
            prefix, wordings.MIT_GRANT.replace("this software", "this tool"), suffix
        ): ("MIT", ["MIT"]),
        format_as_comment(wordings.BSD_GRANT, suffix): (
            "BSD-2-Clause",
            ["BSD-2-Clause"],
        ),
        format_as_comment(
            "All rights reserved.", *clauses, wordings.BSD_THIRD_CLAUSE, suffix
        ): (
            "BSD-3-Clause",
            ["All-Rights-Reserved", "BSD-3-Clause"],
        ),
        "Released under the MIT License.\nLicensed under the GPLv3.": (
            "GPL-3.0",
            ["GPL-3.0", "MIT"],
        ),
        "He studied at MIT and was released under the terms of his bail. All rights are precious.": (
            None,
            [],
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, [])),
    }
    results = in_id_order(scan_licenses(docs_of(list(cases))))
    assert [(row.license, row.licenses) for row in results] == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.6, 0.8, 1.0])
def test_pruned_search_matches_brute_force(docs_of, min_dice):
    rng = Random(1)

    def mutate_template(template):
        words = "".join(
            filter(lambda character: character not in ".!?", template.text)
        ).split()
        return " ".join(
            rng.choice(["", "xx", f"{word} yy"]) if rng.random() < 0.08 else word
            for word in words
        )

    texts = [
        mutate_template(template)
        for template in [*TEMPLATES[:14] * 5, *rng.sample(TEMPLATES, 120)]
    ]
    results = in_id_order(scan_licenses(docs_of(texts), min_dice=min_dice))
    assert [row.license_dice for row in results] == [
        effective_license_score(text, min_dice) for text in texts
    ]


def test_query_detects_all_notices_without_false_positives(spark, sample_dir):
    rows = (
        queries.license_findings(spark, sample_dir)
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.licenses == sorted(
            name for notice, name in NOTICES.items() if notice in row.text
        )
    assert {row.license for row in rows} == {None, *NOTICES.values()}
