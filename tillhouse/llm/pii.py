"""PII detection and redaction.

Generators propose overlapping candidate spans, boosted trees score each by its format and context, and a threshold
per kind, calibrated on holdout examples, selects the redactions. Spans in a base format are always redacted.
"""

from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tillhouse.llm.frames import text_or_empty, temp_column_name, with_computed_columns
from tillhouse.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    candidate_spans,
    span_features,
)
from tillhouse.llm.pii_examples import generate_synthetic_examples

# Cost of a false negative (leaked PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0

_HOLDOUT_INTERVAL = 4
_SCORING_BATCH_SIZE = 8192
_SPAN_TYPE = (
    "struct<kind: string, start: int, end: int, base: boolean, probability: double>"
)


class PiiModel(NamedTuple):
    """Calibrated boosted trees and the probability threshold for redacting each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    examples: Iterable[tuple[str, Iterable[Span]]],
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiModel:
    """Fit a model on fully labelled texts, holding out every fourth for calibration and threshold selection."""
    features, metadata = [], []
    for index, (text, true_spans) in enumerate(examples):
        true_spans = {Span(*span) for span in true_spans}
        for span in dict.fromkeys(candidate_spans(text)):
            features.append(span_features(text, span))
            metadata.append(
                (span in true_spans, index % _HOLDOUT_INTERVAL == 0, span.kind)
            )
    if len({entry[:2] for entry in metadata}) < 4:
        raise ValueError(
            "too few examples: both parts need marked and unmarked candidates"
        )
    features, (labels, is_holdout, kinds) = np.array(features, np.float32), map(
        np.array, zip(*metadata)
    )
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    features, labels, kinds = (
        features[is_holdout],
        labels[is_holdout],
        kinds[is_holdout],
    )
    trees = trees.calibrated(features, labels)
    probabilities = trees.probability(features)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return PiiModel(trees, thresholds)


def train_pii_model(
    docs: DataFrame,
    n_examples: int = 6000,
    max_docs: int = 200,
    max_chars: int = 1000,
    seed: int = 0,
    text_column: str = "text",
) -> PiiModel:
    """Train a model on ``n_examples`` synthetic examples embedded in text sampled from the corpus.

    The sample is seeded and bounded to the first ``max_chars`` characters of at most ``max_docs`` documents.
    """
    text = text_or_empty(text_column)
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(max(docs.count(), 1)))
    sampled_docs = (
        docs.filter(hash_bucket < max_docs)
        .select(F.substring(text, 1, max_chars).alias("prose"))
        .distinct()
    )
    sample_texts = [
        row.prose for row in sampled_docs.orderBy(F.xxhash64("prose")).take(max_docs)
    ]
    return fit_pii_model(generate_synthetic_examples(sample_texts, n_examples, seed))


def redact_personal_data(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each span is replaced by ``[KIND]``. Requires no shuffle.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``base`` flag and a ``probability``.
    Spans are sorted by kind, in ``KINDS`` order, then by start. Overlapping candidates are resolved by highest
    probability, then longest span, and those fully covered by base spans are dropped. Texts without spans, including
    nulls, are unchanged.
    """
    temp_column = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        candidate_texts = texts.take(row_indices).to_pylist()
        for row, text, accepted in zip(
            row_indices.to_pylist(),
            candidate_texts,
            _accepted_candidates(candidate_texts, model),
        ):
            spans[row] = _select_spans(base_spans(text), accepted, len(text))
            redacted[row] = _redact(text, spans[row]) if spans[row] else None
        return {"pii_spans": spans, temp_column: redacted}

    annotated = with_computed_columns(
        docs,
        redact_batch,
        f"pii_spans array<{_SPAN_TYPE}>, {temp_column} string",
        text_or_empty(text_column),
    )
    return annotated.withColumn(
        "redacted_text", F.coalesce(temp_column, text_column)
    ).drop(temp_column)


def _select_threshold(
    chance: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold. Ties go to the one nearest the optimum for a perfectly calibrated model."""
    bayes_threshold = 1 / (1 + false_negative_cost)

    def cost(threshold: float) -> tuple[float, float]:
        false_negatives = (chance[labels] < threshold).sum()
        false_positives = (chance[~labels] >= threshold).sum()
        return false_negative_cost * false_negatives + false_positives, abs(
            threshold - bayes_threshold
        )

    return float(min([bayes_threshold, *np.linspace(0.1, 0.9, 17)], key=cost))


def _accepted_candidates(texts: list[str], model: PiiModel) -> list[dict[Span, float]]:
    """Return each text's candidate spans that meet their threshold, mapped to their probabilities."""
    accepted = [{} for _ in texts]
    candidates = (
        (row, span) for row, text in enumerate(texts) for span in candidate_spans(text)
    )
    while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
        features = np.array(
            [span_features(texts[row], span) for row, span in batch], np.float32
        )
        for (row, span), probability in zip(
            batch, model.trees.probability(features).tolist()
        ):
            if probability >= model.thresholds[span.kind]:
                accepted[row][span] = probability
    return accepted


def _select_spans(
    base: list[Span], accepted: dict[Span, float], text_length: int
) -> list[tuple]:
    base_mask = bytearray(text_length)
    candidate_mask = bytearray(text_length)
    selected = [(*span, True, 1.0) for span in base]
    for _, start, end in base:
        base_mask[start:end] = b"\1" * (end - start)
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span.start - span.end, span)
    ):
        if (
            0 in base_mask[span.start : span.end]
            and 1 not in candidate_mask[span.start : span.end]
        ):
            candidate_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append((*span, False, accepted[span]))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1:]))


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = end
    return "".join([*parts, text[cursor:]])
