"""Test PII detection against reference regexes and held-out examples. All values here are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents, prose
from tillhouse.llm.boosting import fit_boosted_trees
from tillhouse.llm.pii import fit_pii_model, redact_personal_data
from tillhouse.llm.pii_candidates import BASE_KINDS, base_spans, candidate_spans
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.queries import personal_data


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit << index % 2)))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_pii_model(generate_synthetic_examples([prose(0, 2000)], 6000, seed=0))


def test_base_spans_match_reference_regexes(spark, tables, corpus):
    expected = Counter()
    for row in corpus.to_pylist():
        spans = reference_spans(row["text"] or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[
            (
                row["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
                digest,
            )
        ] += 1
    result_rows = personal_data(spark, tables).collect()
    assert Counter(tuple(row)[:6] for row in result_rows) == expected
    assert all(
        row.spans.count(f"{kind}:") >= row[f"n_{kind}"]
        for row in result_rows
        for kind in BASE_KINDS
    )


def test_base_spans_match_reference_on_fuzzed_input():
    rng = random.Random(0)
    fragments = [
        *"@@..+- ()aZé_019",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0255",
        "4111111111111111",
        "+49 30 1234567",
        "x.y",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert base_spans(text) == reference_spans(text), text


@pytest.mark.parametrize(
    "unit", ["a", "9", "a@", "a.", "1.", "+1 ", "a1", ":", "key=", " dot ", "AB12"]
)
def test_scans_long_adversarial_texts_in_linear_time(unit):
    text = unit * (200_000 // len(unit))
    start_time = time.process_time()
    base_spans(text)
    assert sum(1 for _ in candidate_spans(text)) < 5 * len(text)
    assert time.process_time() - start_time < 10


def test_model_redacts_pii_missed_by_regexes_without_false_positives(stored, model):
    cases = {
        "Write to jane [at] example [dot] org soon": "Write to [EMAIL] soon",
        "call (415) 555-0134 today": "call [PHONE] today",
        "from 10.0.0.12 4111 1111 1111 1111 was used": "from [IP] [CARD] was used",
        "Her SSN is 078-05-1120.": "Her SSN is [NATIONAL_ID].",
        "born on 1984-03-12 and published 1999-04-15 there": "born on [BIRTH_DATE] and published 1999-04-15 there",
        'set token = "0123abcd4567ef89a0b1c2d3e4f5a6b7c8d9e0f1" first': 'set token = "[SECRET]" first',
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "😀 jo@example.com, +1 (202) 555-0175": "😀 [EMAIL], [PHONE]",
    }
    non_pii_texts = [
        "see commit 0123abcd4567ef89a0b1c2d3e4f5a6b7c8d9e0f1 too",
        "order 8837461920 of 2024",
    ]
    non_pii_texts += ["version 2.10.3", "", None]
    result_rows = redact_personal_data(
        stored(make_documents([*cases, *non_pii_texts])), model
    ).collect()
    assert {row.text: row.redacted_text for row in result_rows} == cases | {
        text: text for text in non_pii_texts
    }


def test_precision_and_recall_on_unseen_examples(stored, model):
    texts, true_spans = zip(
        *generate_synthetic_examples([prose(1, 2000, "bb")], 1500, seed=1)
    )
    rows = sorted(
        redact_personal_data(stored(make_documents(texts)), model)
        .select("doc_id", "pii_spans")
        .collect()
    )
    redacted_offsets = [
        {offset for span in row.pii_spans for offset in range(span.start, span.end)}
        for row in rows
    ]
    is_recalled = [
        {*range(span.start, span.end)} <= redacted_offsets[n]
        for n, spans in enumerate(true_spans)
        for span in spans
    ]
    model_spans = [
        (n, span)
        for n, row in enumerate(rows)
        for span in row.pii_spans
        if not span.base
    ]
    is_true_positive = [
        any(
            true_span.start < span.end and span.start < true_span.end
            for true_span in true_spans[n]
        )
        for n, span in model_spans
    ]
    assert np.mean(is_recalled) > 0.95 and np.mean(is_true_positive) > 0.95


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(9000, 4)).astype(float)
    true_probabilities = np.where((features[:, 0] > 3) ^ (features[:, 1] > 5), 0.9, 0.2)
    labels = rng.random(len(true_probabilities)) < true_probabilities
    trees = fit_boosted_trees(features[:6000], labels[:6000], trees=10, depth=3)
    trees = trees.calibrated(features[6000:], labels[6000:])
    assert np.abs(trees.probability(features) - true_probabilities).mean() < 0.03
