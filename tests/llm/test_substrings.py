"""Test substring deduplication against a brute-force SQL comparison of all word windows."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_definition,
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.recompression import window_anchors
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.operators import lookups


def test_dedup_matches_sql_definition(spark, tables, corpus):
    assert_matches_definition(
        substring_dedup(spark, tables), "words_outside_repeats", corpus
    )


def test_dedup_handles_boundary_lengths_runs_and_small_alphabets(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_FILTERED_KEYS", 0)
    rng = random.Random(0)
    base_text = prose("common", 90)
    texts = [
        f"{prose(n, n % 7)} {prose(f'p{n // 2}', 33 + n // 2 % 5)} {prose(-n, n % 5, 'bb')}"
        for n in range(200)
    ]
    texts += [" ".join([f"run{n}"] * n) for n in range(33, 39)]
    texts += [
        " ".join(f"{period}.{n % period}" for n in range(34 + period + period % 2))
        for period in range(2, 40)
    ]
    texts += [" ".join(rng.choices("ab", [12, 1], k=150)) for _ in range(40)]
    texts += [" ".join("xy"[n.bit_count() % 2] for n in range(300))]
    texts += [replace_random_words(base_text, n, 1) for n in range(100)]
    table = make_documents(texts)
    assert_matches_definition(
        substring_dedup(spark, {"documents": stored(table)}),
        "words_outside_repeats",
        table,
    )


@pytest.mark.parametrize(
    "alphabet, width", [(2, 1), (2, 12), (3, 7), (3, 35), (50, 35), (1000, 60)]
)
def test_identical_windows_share_anchor_regardless_of_context(alphabet, width):
    rng = np.random.default_rng(alphabet)
    passages = rng.integers(alphabet, size=(150, width))
    parts = [
        part
        for passage in [*passages] * 4
        for part in (passage, rng.integers(alphabet, size=9))
    ]
    word_hashes = splitmix64(
        np.concatenate(parts[:-1]).astype(np.uint64) + np.uint64(1)
    )
    anchor_by_window = {}
    for start, (anchor_id, anchor_pos) in enumerate(
        zip(*window_anchors(word_hashes, width))
    ):
        assert 0 <= anchor_pos - start < width
        assert anchor_by_window.setdefault(
            word_hashes[start : start + width].tobytes(),
            (anchor_id, anchor_pos - start),
        ) == (anchor_id, anchor_pos - start)


def test_dedup_reports_spans_and_preserves_whitespace_and_extra_columns(stored):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    texts = [
        " Dear all,\n\nsee you soon\tBye\n",
        "see  you\nsoon",
        "Hello see you soon",
    ]
    texts.append(f"{long_text} see you soon w7 w8 w9")
    rows = (
        remove_repeated_passages(
            with_conflicting_columns(stored(make_documents(texts))), 3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows[:3]] == [" Dear all,\n\nBye\n", "", "Hello "]
    expected_spans = [[(2, 5)], [(0, 3)], [(1, 4)], [(7, 10), (300_000, 300_006)]]
    assert [list(map(tuple, row.removed)) for row in rows] == expected_spans
    assert (
        len(split_words(rows[3].kept_text))
        == rows[3].n_words - rows[3].n_removed
        == 299_997
    )
    assert [row.places for row in rows] == ["0", "1", "2", "3"]
