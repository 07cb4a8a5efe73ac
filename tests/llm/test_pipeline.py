"""Tests for the corpus pipeline stages run in sequence. All PII is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    make_documents,
    replace_random_words,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.sources.scratch import Scratch


def test_each_stage_applies_its_transformation(spark, stored):
    clean_rows = [
        (100 + n, prose(n + 100, 120, lang), lang, f"source {n % 2}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    multilingual_text = " ".join(prose("babel", 40, lang) for lang in SYLLABLES)
    dirty_rows = [
        (200, replace_random_words(clean_rows[0][1], 0, 1)),
        (201, multilingual_text, None),
        (202, f"{prose(202, 60)} jo@example.com"),
    ]
    docs = with_conflicting_columns(
        stored(
            make_documents(
                [*clean_rows, *dirty_rows, *collect_sorted_rows(edge_case_documents())]
            )
        )
    )
    columns, stage_outputs = docs.columns, []
    with Scratch(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns
            docs = scratch.stage(stage(spark, docs, ""))
            stage_outputs.append(docs.collect())
    language_filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert not {1, 2, 3, 11, 201} & language_filtered.keys() and language_filtered[200]
    assert language_filtered - deduplicated == Counter([5, 7, None, 200]) and all(
        deduplicated[row[0]] for row in clean_rows
    )
    [pii_row] = [row for row in stage_outputs[2] if row.doc_id == 202]
    assert (
        redacted == deduplicated
        and pii_row.text.endswith(" [EMAIL]")
        and pii_row.n_chars == len(pii_row.text)
    )
    assert mixed.total() > redacted.total() and encoded == mixed
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in stage_outputs[4]
    )
    assert all(
        row.size == row.copies == str(row.doc_id)
        for row in stage_outputs[4]
        if row.doc_id is not None
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, stored, output, monkeypatch
):
    tables, (_, _, redact, _, tokenize) = {
        "documents": stored(edge_case_documents())
    }, corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.filter(
            F.assert_true(F.isnotnull("doc_id"), "failed on purpose").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [redact, (tokenize[0], failing_stage)]
    )
    with pytest.raises(Exception, match="failed on purpose"):
        corpus_pipeline.run(spark, tables, output=output)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(redact[0], failing_stage), tokenize]
    )
    resumed_df = corpus_pipeline.run(spark, tables, output=output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [redact, tokenize])
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        corpus_pipeline.run(spark, tables)
    )


def test_cli_prints_parquet_path_for_each_stage(
    spark, tmp_path, output, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    pq.write_table(
        make_documents([(1, "words", None), (2, "123", None)]),
        tmp_path / "documents.parquet",
    )
    corpus_pipeline.main(["--data", str(tmp_path), "--output", output])
    stage_name, row_count, stage_dir = capsys.readouterr().out.strip().split("\t")
    assert (stage_name, row_count, pq.read_table(stage_dir)["doc_id"].to_pylist()) == (
        "language_id",
        "1",
        [1],
    )


def test_empty_corpus_returns_empty_result(spark, stored):
    result = corpus_pipeline.run(spark, {"documents": stored(DOCUMENTS.empty_table())})
    assert (
        result.columns == [*DOCUMENTS.names, "n_tokens", "token_ids", "round_trip"]
        and result.isEmpty()
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark, stored):
    docs = stored(
        make_documents([(1, "words", None), (2, "123", None), (3, None, None)])
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]
