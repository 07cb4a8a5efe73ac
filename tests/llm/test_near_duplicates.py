"""Test near-duplicate grouping against an all-pairs comparison in SQL."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_matches_definition,
    make_documents,
    replace_random_words,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillhouse.llm import near_duplicates
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import MinHash, count_signature_matches, intersection_sizes
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import minhash_dedup
from tillhouse.operators import lookups
from tillhouse.sources.scratch import Scratch


def test_groups_match_sql_definition(spark, tables, corpus):
    assert_matches_definition(
        minhash_dedup(spark, tables), "similar_text_groups", corpus
    )


def test_finds_all_near_duplicates_in_skewed_buckets(spark, stored, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 20)
    monkeypatch.setattr(lookups, "MAX_FILTERED_KEYS", 0)
    base_text = prose("base", 150)
    shared_passage = prose("passage", 100)
    edit_chain = [prose("drift", 120)]
    for step in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    unique_words = [f"w{n}" for n in range(44)]
    texts = [
        *(replace_random_words(base_text, n, 2 + n % 4) for n in range(150)),
        *(f"{shared_passage} {prose(n, 12 + n % 40)}" for n in range(120)),
        *edit_chain,
        *[
            " ".join(unique_words),
            " ".join(unique_words[:34]),
            " ".join(unique_words[11:]),
        ],
        *[prose("copied", 30)] * 100,
    ]
    random.Random(0).shuffle(texts)
    table = make_documents(texts)
    assert_matches_definition(
        minhash_dedup(spark, {"documents": stored(table)}), "similar_text_groups", table
    )


def test_keeps_one_row_per_group_and_preserves_columns(stored):
    docs = with_conflicting_columns(stored(edge_case_documents()))
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and "row_number(), 1, Partial" in get_physical_plan(deduped_df)
    )
    assert sorted(str(row.doc_id) for row in docs.exceptAll(deduped_df).collect()) == [
        "5",
        "7",
        "None",
    ]


def test_signatures_estimate_jaccard_similarity_of_long_texts():
    minhash, text = MinHash(), prose("long", 200_000)
    texts = pa.array([text, replace_random_words(text, 0, 6000)])
    shingles_a, shingles_b = minhash.shingle_sets(texts)
    overlap = intersection_sizes([shingles_a], [shingles_b]).item()
    signatures = np.array(minhash.sign(texts)["signature"].to_pylist())
    estimate = count_signature_matches(signatures[:1], signatures[1:]).item() / (
        4 * minhash.bands
    )
    assert estimate == pytest.approx(
        overlap / (len(shingles_a) + len(shingles_b) - overlap), abs=0.12
    )


def test_connected_components_of_long_path_star_and_self_loop(spark, stored):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    with Scratch(spark) as scratch:
        actual = connected_components(
            stored(pa.table(dict(zip("ab", zip(*edges))))), scratch
        ).collect()
    expected = (
        {2: 1}
        | dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(201, 500), 999], 200)
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())
