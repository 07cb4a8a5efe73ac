"""Test the word-level CRF against brute force, and language identification on held-out and code-switched texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, make_documents, prose, sample_documents
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.crf import split_chains, forward_backward
from tillhouse.llm.language import identify_language, train_language_model
from tillhouse.llm.queries import language_id


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    transitions = rng.random((3, 3))
    potentials = rng.random((4, 3))
    word_ids = rng.integers(4, size=lengths.sum())
    marginals = np.zeros((len(word_ids), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(word_ids)), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = [
            potentials[word_ids[positions], path].prod()
            * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, weight in zip(paths, np.array(weights) / sum(weights)):
            marginals[positions, path] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    actual = forward_backward(potentials[word_ids], lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )
    for max_length in (1, 2, 9):
        split_potentials = potentials[word_ids]
        split_lengths = split_chains(split_potentials, lengths, transitions, max_length)
        assert split_lengths.max() <= max_length and forward_backward(
            split_potentials, split_lengths, transitions
        )[0] == pytest.approx(marginals)


def test_held_out_predictions_are_accurate_without_label_leakage(spark, stored):
    docs = stored(sample_documents("sf0.01"))
    result_df = language_id(spark, {"documents": docs})
    assert (
        result_df.filter("held_out")
        .join(docs, "doc_id")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.99
    )
    corrupted_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(F.col("lang"))
    assert collect_sorted_rows(
        language_id(spark, {"documents": docs.withColumn("lang", corrupted_lang)})
    ) == collect_sorted_rows(result_df)


def test_predicts_known_language_unless_text_has_no_letters(spark, tables, corpus):
    predictions = language_id(spark, tables).collect()
    ids_without_letters = [
        row["doc_id"]
        for row in corpus.to_pylist()
        if not any(map(str.isalpha, row["text"] or ""))
    ]
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(
        str(row.doc_id) for row in predictions if row.lang_pred == "und"
    ) == sorted(map(str, ids_without_letters))
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *corpus["lang"].to_pylist(),
    }


def test_detects_code_switching_at_word_level(stored):
    training_docs = make_documents(
        [(n, prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(30)]
    )
    model = train_language_model(stored(training_docs))
    mixed_text = f"{prose('a', 20)} 42 {prose('b', 49, 'bb')}\n{prose('c', 10, 'cc')}"
    late_switch_text = f"{prose('d', 30_000)} {prose('e', 50_000, 'cc')}"
    result_df = identify_language(
        stored(make_documents([mixed_text, late_switch_text])), model
    )
    short_doc, long_doc = sorted(result_df.collect())
    assert list(map(tuple, short_doc.lang_spans)) == [
        (0, 20, "aa"),
        (21, 70, "bb"),
        (70, 80, "cc"),
    ]
    assert (short_doc.lang_pred, long_doc.lang_pred) == ("bb", "cc")
    assert (short_doc.score, long_doc.score) == pytest.approx(
        (49 / 79, 5 / 8), abs=0.02
    )
    assert (np.diag(model.transitions) > model.transitions.mean() + 1).all()
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_handles_fewer_than_two_languages(stored, label, expected):
    docs = stored(
        make_documents([(1, "some words", label), (2, "1" * 5000 + " a", label)])
    )
    assert set(
        collect_sorted_rows(
            identify_language(docs, train_language_model(docs)).select(
                "lang_pred", "score"
            )
        )
    ) == {expected}
