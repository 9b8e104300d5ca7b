"""Score document quality with weak supervision, without labelled data.

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation
estimates each rule's accuracy on good and bad documents from the agreement between rules. Votes
weighted by those accuracies give the probability that a document is good, so a single unreliable
rule cannot reject a document that the other rules accept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.text_statistics import with_text_statistics

MAX_RULES = 12

# Priors: the fraction of good documents, and a non-abstaining rule's accuracy on good and on bad
# documents. Each rule detects a single defect, so it misses many bad documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_RIGHT_ON_GOOD = 0.98
_PRIOR_RIGHT_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on the text statistics.

    It abstains if neither holds, or if the text is too short to assess (under ``min_words`` words).
    """

    name: str
    good: str
    bad: str
    min_words: int = 10

    def vote(self) -> Column:
        """Return 1 for a good document, -1 for a bad one and 0 to abstain."""
        return (
            F.when(F.col("n_words") < max(1, self.min_words), 0)
            .when(F.expr(self.bad), -1)
            .when(F.expr(self.good), 1)
            .otherwise(0)
        )


def _upper_bound_rule(
    name: str, metric: str, good: float, bad: float, min_words: int = 10
) -> Rule:
    return Rule(name, f"{metric} <= {good}", f"{metric} > {bad}", min_words)


RULES = (
    _upper_bound_rule("symbols", "n_symbols / n_words", good=0.1, bad=0.25),
    _upper_bound_rule("non_letters", "1 - n_letters / word_chars", good=0.15, bad=0.25),
    _upper_bound_rule(
        "digits", "n_digits / word_chars", good=0.15, bad=0.3, min_words=20
    ),
    _upper_bound_rule("capitals", "n_capitals / word_chars", good=0.2, bad=0.4),
    _upper_bound_rule("exclamations", "n_exclamations / n_words", good=0.1, bad=0.3),
    _upper_bound_rule(
        "letterless_words", "n_letterless_words / n_words", good=0.15, bad=0.25
    ),
    _upper_bound_rule(
        "repeated_phrases", "n_repeat_words / n_words", good=0.1, bad=0.2
    ),
    _upper_bound_rule("repeated_lines", "n_dup_lines / n_lines", good=0.15, bad=0.3),
    _upper_bound_rule(
        "dominant_word", "n_top_word / n_words", good=0.2, bad=0.3, min_words=20
    ),
    _upper_bound_rule(
        "small_vocabulary", "pow(n_words, 0.7) / n_distinct_words", good=0.8, bad=1.2
    ),
    Rule(
        "word_length",
        good="word_chars / n_words BETWEEN 3 AND 10",
        bad="word_chars / n_words NOT BETWEEN 2 AND 15",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def vote_log_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-rule contributions of positive and negative votes to the log odds of being good."""
        return (
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for index, (positive_weight, negative_weight) in enumerate(
            zip(*self.vote_log_odds)
        ):
            log_odds += F.lit([float(negative_weight), 0.0, float(positive_weight)])[
                votes[index] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, model: LabelModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add the text statistics, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A text fails the base filter if it is null, has fewer than ten words, or has over 20% of its
    words in repeated phrases. Any other text is kept if its probability is at least
    ``min_probability``. If no model is given, one is fitted on all of ``docs``. All input rows and
    their other columns are preserved, and each row is scored on its text only.
    """
    model = model or fit_label_model(docs)
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return (
        with_text_statistics(docs)
        .withColumn("votes", _vote_array(model.rules))
        .withColumn("quality_probability", model.probability(F.col("votes")))
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~base_failed & (F.col("quality_probability") >= min_probability)
        )
    )


def fit_label_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracies of the rules from their votes on all distinct texts.

    Duplicates are counted once, so a heavily duplicated text cannot dominate the model. Only the
    count of each vote pattern is collected to the driver, and there are at most
    ``3 ** MAX_RULES`` patterns. Empty input yields the prior.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    doc_votes = with_text_statistics(docs.select("text")).select(
        _vote_array(rules).alias("votes"), F.xxhash64("text").alias("text_hash")
    )
    pattern_counts = sorted(
        doc_votes.groupBy("votes").agg(F.count_distinct("text_hash")).collect()
    )
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    return run_expectation_maximisation(
        rules, votes, np.array([count for _, count in pattern_counts], float)
    )


def run_expectation_maximisation(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on distinct vote patterns and their counts."""

    def smoothed_rate(
        successes: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)

    is_positive = votes > 0
    is_negative = votes < 0
    has_vote = votes != 0
    n_good = n_bad = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        accuracy_on_good = smoothed_rate(
            n_good @ is_positive, n_good @ has_vote, _PRIOR_RIGHT_ON_GOOD
        )
        accuracy_on_bad = smoothed_rate(
            n_bad @ is_negative, n_bad @ has_vote, _PRIOR_RIGHT_ON_BAD
        )
        model = LabelModel(
            rules,
            smoothed_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE),
            accuracy_on_good,
            # Clamp so that a worse-than-random rule is ignored rather than inverted.
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
        )
        positive_weights, negative_weights = model.vote_log_odds
        log_odds = (
            model.prior_log_odds
            + is_positive @ positive_weights
            + is_negative @ negative_weights
        )
        expected_counts = counts * np.exp(-np.logaddexp(0, [-log_odds, log_odds]))
        if np.allclose(expected_counts, [n_good, n_bad], rtol=1e-9):
            break
        n_good, n_bad = expected_counts
    return model


def _vote_array(rules: Sequence[Rule]) -> Column:
    return F.array(*[rule.vote() for rule in rules])
