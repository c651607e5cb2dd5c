"""Estimate rule accuracies from agreement between rules, without ground-truth labels (Dawid and Skene, 1979).

Each document is either good or bad. Each rule has a separate accuracy for each class, since a rule that targets one
kind of low-quality text passes the other kinds. Abstentions contribute no evidence.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
TOLERANCE = 1e-9
MAX_ITERATIONS = 500

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Prior:
    """Prior for a rate: its initial value, its weight as a pseudo-count of documents, and its bounds."""

    rate: float
    weight: float
    lowest: float
    highest: float

    def updated(self, successes: float, trials: float) -> float:
        """Return the MAP estimate of the rate given `successes` out of `trials`, clipped to the bounds."""
        return min(
            max(
                (successes + self.rate * self.weight) / (trials + self.weight),
                self.lowest,
            ),
            self.highest,
        )


# The bounds keep every rule better than chance. Without them, an entirely clean corpus would be split into two
# classes, and a mostly low-quality corpus could have its class labels swapped.
GOOD_RATE_PRIOR = Prior(0.8, 20, 0.01, 0.99)
GOOD_ACCURACY_PRIOR = Prior(0.99, 100, 0.85, 0.9995)
BAD_ACCURACY_PRIOR = Prior(0.35, 20, 0.2, 0.9)


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    def _prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[tuple[float, float, float]]:
        """Return each rule's log-likelihood ratios (good vs. bad) for BAD, ABSTAIN and GOOD votes."""
        accuracies = zip(self.on_good, self.on_bad, strict=True)
        return [
            (
                math.log((1 - good_acc) / bad_acc),
                0.0,
                math.log(good_acc / (1 - bad_acc)),
            )
            for good_acc, bad_acc in accuracies
        ]

    def posteriors(self, patterns: Sequence[Votes]) -> list[float]:
        """Return the posterior probability that a document is good for each vote pattern."""
        prior, evidence = self._prior(), self._evidence()
        log_odds = (
            prior + sum(evidence[rule][vote - BAD] for rule, vote in enumerate(votes))
            for votes in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Build the Column expression equivalent of `posteriors`, given one vote column per rule."""
        terms = (
            lit(list(weights))[vote - BAD]
            for weights, vote in zip(self._evidence(), votes, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self._prior()))))


def _maximization_step(
    counts: Mapping[Votes, int], posteriors: Sequence[float], rules: int
) -> LabelModel:
    good_counts = {
        votes: count * posterior
        for (votes, count), posterior in zip(counts.items(), posteriors, strict=True)
    }
    bad_counts = {votes: count - good_counts[votes] for votes, count in counts.items()}

    def estimate_accuracy(
        prior: Prior, class_counts: Mapping[Votes, float], rule: int, label: int
    ) -> float:
        n_correct = sum(
            count for votes, count in class_counts.items() if votes[rule] == label
        )
        return prior.updated(
            n_correct,
            sum(
                count for votes, count in class_counts.items() if votes[rule] != ABSTAIN
            ),
        )

    return LabelModel(
        GOOD_RATE_PRIOR.updated(sum(good_counts.values()), sum(counts.values())),
        [
            estimate_accuracy(GOOD_ACCURACY_PRIOR, good_counts, rule, GOOD)
            for rule in range(rules)
        ],
        [
            estimate_accuracy(BAD_ACCURACY_PRIOR, bad_counts, rule, BAD)
            for rule in range(rules)
        ],
    )


def fit_label_model(counts: Mapping[Votes, int], rules: int) -> LabelModel:
    """Fit the model to document counts per vote pattern using expectation-maximization, initialized from the priors."""
    counts = dict(sorted(counts.items()))
    model = _maximization_step({}, [], rules)
    posteriors = model.posteriors(list(counts))
    for _ in range(MAX_ITERATIONS):
        model = _maximization_step(counts, posteriors, rules)
        prev_posteriors, posteriors = posteriors, model.posteriors(list(counts))
        if all(
            abs(new - old) < TOLERANCE
            for new, old in zip(posteriors, prev_posteriors, strict=True)
        ):
            break
    return model
