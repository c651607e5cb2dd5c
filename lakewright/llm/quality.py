"""Quality filtering by weak supervision, in built-in functions only.

Each rule votes for a document, against it, or abstains. The rules' accuracies are learnt from all votes of the
corpus, and a document stays if its posterior probability of being good is high enough. So one odd figure does not
cost a good document its place, as it does where all rules must pass.

The texts are measured once. The only shuffle counts the patterns of votes, of which there are 3^rules at most.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewright.functions.names import quoted, unique_column_name
from lakewright.llm.columns import let, text_or_empty
from lakewright.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from lakewright.workspace import store_bulky

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Common English terms of abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# The measures that count the matches of a pattern in the text.
COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_letterless_words": r"(?<!\S)[^\p{L}\s]++(?!\S)",
    "n_punctuation_runs": r"[!?#*$%&|<>~^=]{2,}",
    "n_closed_lines": r"""(?md)[.!?"”»。！？][^\S\n]*+$""",
}


@dataclass(frozen=True)
class Rule:
    """Votes GOOD or BAD where its SQL condition on the measures holds, and abstains where neither does."""

    name: str
    good: str
    bad: str

    def vote(self, measures: str) -> Column:
        """The vote on a struct column of measures, which the conditions call `m`."""
        verdict = f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        return expr(f"transform(array({quoted(measures)}), m -> {verdict})[0]")


def ratio_rule(
    name: str, part: str, whole: str, good_below: float, bad_above: float
) -> Rule:
    """A rule that wants one measure to be a small share of another. It abstains if both are zero."""
    return Rule(
        name,
        f"m.{part} < {good_below} * m.{whole}",
        f"m.{part} > {bad_above} * m.{whole}",
    )


RULES = (
    Rule("length", "m.n_words >= 50", "m.n_words < 25"),
    Rule(
        "word_length",
        "try_divide(m.word_chars, m.n_words) BETWEEN 3 AND 10",
        "try_divide(m.word_chars, m.n_words) NOT BETWEEN 2.5 AND 12",
    ),
    Rule(
        "vocabulary",
        "m.n_distinct_words > pow(m.n_words, 0.8)",
        "m.n_distinct_words < pow(m.n_words, 0.65)",
    ),
    Rule(
        "closed_lines",
        "m.n_closed_lines > 0.6 * m.n_lines",
        "m.n_closed_lines < 0.12 * m.n_lines",
    ),
    ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1, 0.4),
    ratio_rule("repeated_words", "n_repeat_words", "n_words", 0.1, 0.25),
    ratio_rule("non_letters", "n_non_letters", "word_chars", 0.1, 0.3),
    ratio_rule("capitals", "n_capitals", "word_chars", 0.1, 0.4),
    ratio_rule("digits", "n_digits", "word_chars", 0.05, 0.25),
    ratio_rule("letterless_words", "n_letterless_words", "n_words", 0.05, 0.2),
    ratio_rule("punctuation_runs", "n_punctuation_runs", "n_words", 0.01, 0.1),
    # The list is short and English, so finding none of its words says nothing for a text.
    Rule("insults", "false", "m.n_insults > 0"),
)


def _positions(last: Column) -> Column:
    """1 to `last`, or nothing."""
    return when(last > 0, sequence(lit(1), last)).otherwise(array())


def _repeated_starts(windows: Column) -> Column:
    """Of sorted (words, start), the starts of those whose words equal a neighbour's."""

    def has_twin(window: Column, index: Column) -> Column:
        return window["words"].isin(
            get(windows, index - 1)["words"], get(windows, index + 1)["words"]
        )

    return F.filter(windows, has_twin)["start"]


def _count_covered_words(starts: Column) -> Column:
    """The words in the windows with these sorted starts."""
    own = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(own, lit(0), lambda total, count: total + count)


def _count_repeated_words(words: Column) -> Column:
    """The words in windows that occur twice. Hashes clear most texts; the rest are settled on the words themselves."""
    starts = _positions(size(words) - (WINDOW_WORDS - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    repeated = let(sort_array(transform(starts, window)), _repeated_starts)
    all_differ = size(array_distinct(hashes)) == size(starts)
    return when(all_differ, 0).otherwise(
        let(sort_array(repeated), _count_covered_words)
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of all the counts that the rules vote on."""

    def measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_insults": size(
                array_intersect(
                    split(lower(text), r"[\s\p{Punct}]+"), lit(list(INSULTS))
                )
            ),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in COUNTED_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: measures(words, lines))
    )


def _fails_base_checks(measures: Column) -> Column:
    words = measures["n_words"]
    return (words < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * words
    )


def _fit_rule_accuracies(judged: DataFrame, votes: Sequence[Column]) -> LabelModel:
    patterns = judged.groupBy(array(*votes).alias("votes")).count().collect()
    return fit_label_model(
        {tuple(pattern): count for pattern, count in patterns}, len(votes)
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the BASE_MEASURES, `base_failed`, `kept`, `quality_probability` and `rules_against`.

    A text of under 20 words, or with over 30% of them in repeated 8-word windows, fails outright and teaches the
    model nothing; null and empty texts are such. Any other is kept from `min_probability` on. Every row is judged
    and counted, repeated ones too. `carry` names the columns of `docs` to return, by default all. They are stored
    with the measures, so leave out the text unless it is needed.
    Long texts are taken whole, no rows give no rows, and a column with the name of an added one is replaced.
    """
    name = unique_column_name(docs, "_measures")
    carried = map(quoted, docs.columns if carry is None else carry)
    measured = store_bulky(
        docs.select(*carried, compute_text_metrics(text_or_empty()).alias(name))
    ).rows

    measures = col(name)
    votes = [rule.vote(name) for rule in rules]
    probability = _fit_rule_accuracies(
        measured.filter(~_fails_base_checks(measures)), votes
    ).posterior(votes)
    against = [
        when(vote == BAD, rule.name) for rule, vote in zip(rules, votes, strict=True)
    ]
    verdicts = {
        **{measure: measures[measure] for measure in BASE_METRICS},
        "base_failed": _fails_base_checks(measures),
        "kept": ~_fails_base_checks(measures) & (probability >= min_probability),
        "quality_probability": probability,
        "rules_against": array_compact(array(*against)),
    }
    return measured.withColumns(verdicts).drop(name)
