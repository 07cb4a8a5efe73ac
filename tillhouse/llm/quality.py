"""Document quality scoring with weak supervision.

Each rule votes *good*, votes *bad* or abstains. No labels are needed: expectation-maximisation uses the agreement
between rules to estimate each rule's accuracy on good and bad documents (Dawid and Skene, 1979). Documents are
scored by their posterior probability of being good, so a single unreliable rule cannot reject one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import text_or_empty, with_computed_columns
from tillhouse.llm.text_measures import MEASURES, measure_texts
from tillhouse.sources.scratch import Scratch

# Bounds the data collected to the driver: one count for each of at most 3 ** 13 vote patterns.
MAX_RULES = 13

# Priors, which determine which class is "good". The data dominates once the corpus exceeds their pseudo-count.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.35

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class Rule(NamedTuple):
    """A labelling function with a SQL predicate on ``MEASURES`` for each vote. It abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain. Every rule abstains on texts with no words."""
        return F.expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols >= 0.2 * n_words"),
    Rule("letters", "n_letters >= 0.9 * word_chars", "n_letters <= 0.75 * word_chars"),
    Rule("capitals", "n_capitals <= 0.15 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule(
        "shouting",
        "n_exclamations <= 0.05 * n_words",
        "n_exclamations >= 0.3 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.15 * n_words",
        "n_short_words <= 0.08 * n_words",
    ),
    Rule("non_words", "n_non_words <= 0.1 * n_words", "n_non_words >= 0.3 * n_words"),
    Rule(
        "dominant_word",
        "n_top_word <= 0.15 * n_words",
        "n_top_word >= 0.3 * n_words AND n_top_word > 3",
    ),
    Rule("stutter", "n_stutters <= 0.05 * n_words", "n_stutters >= 0.2 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines >= 0.3 * n_lines"
    ),
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 3 AND 8",
        "word_chars / n_words NOT BETWEEN 2.5 AND 12",
    ),
    Rule(
        "sentences",
        "n_sentences >= 0.02 * n_words",
        "n_sentences + 1 <= 0.01 * n_words",
    ),
)


class LabelModel(NamedTuple):
    """Label model parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of *good* and the log-odds weights of each rule's good and bad votes.

        Weights are clipped to zero for rules no better than chance, so a vote never supports the opposite class.
        """
        good_weights = np.maximum(
            np.log(self.right_on_good / (1 - self.right_on_bad)), 0
        )
        bad_weights = np.minimum(
            np.log((1 - self.right_on_good) / self.right_on_bad), 0
        )
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            good_weights,
            bad_weights,
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.weights()
        log_odds = F.lit(prior)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            log_odds += (
                F.when(votes[i] > 0, good_weight)
                .when(votes[i] < 0, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(votes_df: DataFrame, rule_count: int) -> LabelModel:
    """Fit the label model to the ``votes`` column, after aggregating it to counts per vote pattern in Spark."""
    if not 0 < rule_count <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, rule_count)
    )
    order = np.lexsort(votes.T)
    is_good_vote = votes[order] > 0
    is_bad_vote = votes[order] < 0
    counts = patterns["count"].to_numpy()[order]

    def smooth_rate(successes, trials, prior: float):
        return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

    model = LabelModel(
        _PRIOR_GOOD_FRACTION,
        np.full(rule_count, _PRIOR_ACCURACY_ON_GOOD),
        np.full(rule_count, _PRIOR_ACCURACY_ON_BAD),
    )
    for _ in range(_MAX_ITERATIONS):
        prior, good_weights, bad_weights = model.weights()
        expected_good = counts / (
            1
            + np.exp(-(prior + is_good_vote @ good_weights + is_bad_vote @ bad_weights))
        )
        expected_bad = counts - expected_good
        previous_model = model
        model = LabelModel(
            smooth_rate(expected_good.sum(), counts.sum(), _PRIOR_GOOD_FRACTION),
            smooth_rate(
                expected_good @ is_good_vote,
                expected_good @ (is_good_vote | is_bad_vote),
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            smooth_rate(
                expected_bad @ is_bad_vote,
                expected_bad @ (is_good_vote | is_bad_vote),
                _PRIOR_ACCURACY_ON_BAD,
            ),
        )
        if np.abs(np.hstack(model) - np.hstack(previous_model)).max() < _TOLERANCE:
            break
    return model


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``MEASURES``, ``votes``, ``objections``, ``quality`` and ``good``.

    ``objections`` lists the rules that voted bad, ``quality`` is the posterior probability, and ``good`` is true
    if it is at least ``min_probability``. Null or empty texts have all-zero measures and are never good. Duplicate
    rows each contribute votes and each get a result. The texts are read once and never shuffled.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    measures_df = with_computed_columns(
        texts, measure_texts, schema, F.col("text")
    ).drop("text")
    votes = F.array([rule.vote().cast("byte") for rule in rules])
    votes_df = Scratch(docs.sparkSession).stage(measures_df.withColumn("votes", votes))
    model = fit_label_model(votes_df, len(rules))
    failed_rules = F.array(
        [F.when(F.col("votes")[i] < 0, rule.name) for i, rule in enumerate(rules)]
    )
    scored_df = votes_df.withColumns(
        {
            "objections": F.array_compact(failed_rules),
            "quality": model.probability(votes_df.votes),
        }
    )
    return scored_df.withColumn(
        "good", (F.col("n_words") > 0) & (F.col("quality") >= min_probability)
    )
