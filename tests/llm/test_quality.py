"""Test quality metrics against brute force, the label model against known accuracies, and verdicts against labels."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from lakewright.llm import queries
from lakewright.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from lakewright.llm.quality import (
    BASE_METRICS,
    RULES,
    judge_quality,
    compute_text_metrics,
)
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose


def test_base_metrics_match_brute_force(docs_of):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("ab", k=length)) for length in range(5, 60, 3)),
    ]
    texts += [
        f"{generate_prose(1, 15)} {generate_prose(2, filler_words)}\n{generate_prose(1, 15)}"
        for filler_words in (69, 70)
    ]
    texts += ["#*$%&|<>! " * 9, generate_prose(3, 20)]
    actual = in_id_order(
        judge_quality(docs_of(texts)).select("doc_id", *BASE_METRICS, "base_failed")
    )
    assert [row[1:] for row in actual] == list(map(brute_force.base_measures, texts))


def test_label_model_recovers_accuracies_without_labels():
    rng = Random(2)
    accuracies_on_good = [0.99, 0.97, 0.9, 0.95, 0.88]
    accuracies_on_bad = [0.85, 0.6, 0.8, 0.3, 0.7]

    def sample_votes(true_label):
        accuracies = accuracies_on_good if true_label == GOOD else accuracies_on_bad
        return tuple(
            rng.choices(
                [ABSTAIN, true_label, -true_label], [0.25, accuracy, 1 - accuracy]
            )[0]
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(map(sample_votes, rng.choices([GOOD, BAD], [7, 3], k=50_000))), rules=5
    )
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracies_on_good, *accuracies_on_bad], abs=0.02
    )


@pytest.mark.parametrize("junk_copies", [0, 1, 200])
def test_keeps_clean_documents_regardless_of_junk_ratio(docs_of, junk_copies):
    clean_texts = [generate_prose(seed, 30 + 3 * seed) for seed in range(100)]
    # These texts are corrupted on purpose.
    junk_texts = [
        generate_prose(7, 90).replace(" ", filler)
        for filler in (" | ", "### ", " 0417 93 ")
    ] * junk_copies
    verdicts = in_id_order(judge_quality(docs_of([*clean_texts, *junk_texts])))
    assert [row.kept for row in verdicts] == [True] * len(clean_texts) + [False] * len(
        junk_texts
    )


def test_single_rule_violation_is_reported_without_rejecting_document(docs_of):
    # The insult is synthetic test data.
    texts = [
        generate_prose(1, 22),
        generate_prose(2, 80) + " You idiot!",
        *(generate_prose(seed, 80) for seed in range(3, 40)),
    ]
    verdicts = in_id_order(judge_quality(docs_of(texts)))
    assert [row.rules_against for row in verdicts[:3]] == [["length"], ["insults"], []]
    assert all(row.kept for row in verdicts)


def test_insults_rule_abstains_without_blocklist_match(docs_of):
    # The insults are synthetic test data.
    metrics_df = docs_of(
        ["You idiot!", "Du Trottel!", generate_prose(1, 80)]
    ).withColumn("counts", compute_text_metrics(col("text")))
    (rule,) = (rule for rule in RULES if rule.name == "insults")
    votes = in_id_order(metrics_df.withColumn("vote", rule.vote("counts")))
    assert [row.vote for row in votes] == [BAD, ABSTAIN, ABSTAIN]


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept and row.base_failed for row in rows)
    for label in (0, 1):
        matches = [
            row.kept == label
            for row in rows
            if row.quality == label and not row.base_failed
        ]
        assert sum(matches) / len(matches) >= 0.95
