"""Test approximate nearest neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, sample_data_dir
from tillhouse.llm import neighbours
from tillhouse.llm.kdtree import KdTree
from tillhouse.llm.neighbours import chi_square_quantile
from tillhouse.llm.queries import embedding_neighbours

EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_embeddings(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS.names, row)) for row in rows], EMBEDDINGS
    )


def assert_search_quality(result_rows: list[tuple], vectors: np.ndarray) -> None:
    """Assert exact scores, correct ranking and mean recall@20 of at least 0.95. A vector's ID is its row index."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        expected_scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_scores[query_id] = -np.inf
        _, ranks, ids, scores = zip(*(row for row in result_rows if row[0] == query_id))
        assert ranks == tuple(range(1, 21)) and scores == pytest.approx(
            expected_scores[list(ids)], rel=1e-12
        )
        assert list(zip(scores, ids)) == sorted(
            zip(scores, ids), key=lambda hit: (-hit[0], hit[1])
        )
        recalls.append(
            len({*ids} & {*np.argsort(-expected_scores, kind="stable")[:20]}) / 20
        )
    assert np.mean(recalls) >= 0.95


def test_recall_on_sample_data(spark):
    table = pq.read_table(f"{sample_data_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    result_df = embedding_neighbours(spark, sample_data_dir("sf0.1"))
    assert_search_quality(
        collect_sorted_rows(result_df), np.array(table["embedding"].to_pylist())
    )


def test_recall_with_many_cells_unequal_norms_and_duplicate_vectors(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 2000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 60)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=3000)] + 0.3 * rng.normal(
        size=(3000, 24)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[::3] = 2 * vectors[0] / np.abs(vectors[0]).mean()
    result_df = embedding_neighbours(
        spark, {"embeddings": stored(make_embeddings(enumerate(vectors.tolist())))}
    )
    assert_search_quality(collect_sorted_rows(result_df), vectors.astype(float))


def test_recall_with_outlier_norm_and_query_with_only_negative_scores(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 40_000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 29)).astype(np.float32)
    vectors[:, 0] = np.abs(vectors[:, 0]) + 0.1
    vectors[0], vectors[1] = -np.eye(29)[0], 1000 * vectors[1]
    result_rows = collect_sorted_rows(
        embedding_neighbours(
            spark, {"embeddings": stored(make_embeddings(enumerate(vectors.tolist())))}
        )
    )
    assert_search_quality(result_rows, vectors.astype(float))
    assert (
        len(
            {row[2] for row in result_rows if row[0] == 0}
            & {*np.argsort(vectors[:, 0])[1:21]}
        )
        >= 18
    )


def test_handles_invalid_vectors_duplicate_ids_and_ties(spark, stored):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (1, [-1, 0]),
        (1, [9, 9]),
        (None, [5, 5]),
    ]
    table = make_embeddings(
        [*rows, *((20 * n + 20, vector) for n, vector in enumerate(invalid_vectors))]
    )
    result_df = embedding_neighbours(
        spark, {"embeddings": with_conflicting_columns(stored(table))}
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0]), (2, [2.0])]], ids=["no vector", "no query"]
)
def test_returns_empty_result_without_vectors_or_queries(spark, stored, rows):
    result_df = embedding_neighbours(
        spark, {"embeddings": stored(make_embeddings(rows))}
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert result_df.isEmpty()


def test_kdtree_yields_all_points_nearest_first():
    rng = np.random.default_rng(0)
    points = rng.integers(30, size=(5000, 3)).astype(float)
    query = np.array([3.2, 40.1, 17.7])
    distances = ((points - query) ** 2).sum(axis=1)
    batches, max_distances = zip(*KdTree(points).outwards_from(query))
    assert sorted(np.concatenate(batches)) == list(range(5000))
    assert np.concatenate(
        [np.sort(distances[batch]) for batch in batches]
    ) == pytest.approx(np.sort(distances))
    assert (
        max_distances == pytest.approx([distances[batch].max() for batch in batches])
        and len(batches[0]) < 300
    )


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.95, 2),
        chi_square_quantile(0.99, 16),
    ] == pytest.approx([5.9915, 31.9999], abs=1e-3)
