"""Test quality counts against SQL, and the label model against known accuracies and ground-truth labels."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_matches_definition,
    make_documents,
    prose,
    sample_documents,
)
from tests.support import collect_sorted_rows, sample_data_dir
from tillhouse.llm.quality import RULES, Rule, fit_label_model, judge_quality
from tillhouse.llm.queries import quality_rules


def test_counts_match_sql_definition(spark, tables, corpus):
    result = quality_rules(spark, tables)
    assert_matches_definition(result, "quality_base_counts", corpus)
    assert result.filter(
        "kept AND base_failed OR kept IS NULL OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels(stored):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.7, 0.99])
    specificity = np.array([0.9, 0.6, 0.85, 0.7, 0.4])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, sensitivity, specificity
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(stored(pa.table({"votes": votes.tolist()})), 5)
    assert np.hstack(model) == pytest.approx(
        [0.7, *sensitivity, *specificity], abs=0.02
    )


def test_predictions_match_labels_despite_noisy_rule(stored):
    noisy_rule = Rule("guess", "word_chars % 2 = 0", "word_chars % 2 = 1")
    scored_rows = (
        judge_quality(stored(sample_documents("sf0.01")), [*RULES, noisy_rule])
        .filter("n_words >= 50")
        .collect()
    )
    labels = dict(
        collect_sorted_rows(
            pq.read_table(
                f"{sample_data_dir('sf0.01')}/labels.parquet",
                columns=["doc_id", "quality"],
            )
        )
    )
    assert (
        np.mean(
            [
                row.good == labels[row.doc_id]
                for row in scored_rows
                if row.doc_id in labels
            ]
        )
        > 0.99
    )
    assert sum(row.good and "guess" in row.objections for row in scored_rows) > 300


def test_keeps_clean_documents_and_rejects_null_text(stored):
    scored_df = judge_quality(
        stored(
            make_documents(
                [None, *(prose(n, 60 + n) for n in range(200)), prose("long", 300_000)]
            )
        )
    )
    assert [
        row.doc_id for row in scored_df.filter("NOT good AND doc_id <= 200").collect()
    ] == [0]
    assert scored_df.filter("doc_id = 201").first().n_words == 300_000
