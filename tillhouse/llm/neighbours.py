"""Approximate maximum inner product search using a kd-tree over stable random projections (Sun et al., 2014).

The tree indexes unit vectors after a low-dimensional Gaussian projection, which scales their squared distances by a
chi-square variable. Among vectors of similar norm (a *norm bucket*), only those at a small angle to the query can have
a large inner product (Yan et al., 2018). Each query visits the buckets in descending norm order and scores candidates
by increasing projected distance, until any vector better than its worst result would have been found with the
requested confidence.

The top of the tree partitions the vectors across Spark tasks, which build the subtrees. A query first searches its own
cell, then only those cells that the chi-square test cannot prune given the initial results.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import list_array, counts_to_offsets
from tillhouse.llm.frames import with_computed_columns
from tillhouse.llm.kdtree import KdTree, Splits, box_distances
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.sources.tables import empty_table

# Approximate number of indexed vector components, and of queries, per task.
SHARD_COMPONENTS = 1 << 20
BLOCK_QUERIES = 1024

# Approximate number of projected vectors sampled to fit the top of the tree. All vectors are still indexed.
SAMPLE_ROWS = 200_000
_MAX_TOP_DEPTH = 14

_CANDIDATE_SCHEMA = "query_id long, ids array<long>, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    dimensions: int = 16,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` inner products found per query.

    Each true neighbour is found with probability at least ``confidence``. Scores are exact, in double precision, and
    ties go to the smaller id. A query never matches its own id. Both inputs are filtered to exclude null ids and
    vectors that are null, are zero, contain a null or non-finite component, or differ from the most common indexed
    length. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1 or dimensions < 2 or dimensions % 2 or not 0 < confidence < 1:
        raise ValueError(
            "count must be positive, dimensions positive and even, and confidence between 0 and 1"
        )
    spark = vectors.sparkSession
    workspace = Workspace(vectors.sparkSession)
    queries, vectors = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    length_counts = vectors.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows")
    )
    most_common = length_counts.orderBy(F.desc("rows"), "length").first()
    if most_common is None:
        return empty_table(spark, StructType.fromDDL(_RESULT_SCHEMA))
    length, n_rows = most_common
    queries, vectors = (
        deduplicate_by_key(df.filter(F.size("vector") == length), ["id"])
        for df in (queries, vectors)
    )

    # Fetch one extra result, since a query may match itself. Duplicates of a vector beyond that limit can never rank.
    limit = k + 1
    points = top_n_per_group(vectors, ["vector"], ["id"], limit, "copy").groupBy(
        "vector"
    )
    points = workspace.stage(
        points.agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    matrix = np.random.default_rng(seed).standard_normal((length, dimensions))
    space = _ProjectedSpace(matrix, chi_square_quantile(confidence, dimensions), limit)
    index = _PartitionedIndex(points, n_rows, space, workspace)

    queries = workspace.stage(
        index.with_home(queries.select(F.col("id").alias("query_id"), "vector"))
    )
    initial_matches = workspace.stage(
        index.search(
            queries.withColumns({"cell": F.col("home"), "floor": F.lit(-math.inf)})
        )
    )
    min_scores = top_n_per_group(
        initial_matches, ["query_id"], [F.desc("score")], limit, "place"
    ).filter(F.col("place") == limit)
    bounded_queries = queries.join(
        min_scores.select("query_id", F.col("score").alias("floor")), "query_id", "left"
    )
    other_cell_matches = index.search(
        index.with_other_cells(
            bounded_queries.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
        )
    )

    matches = initial_matches.union(other_cell_matches).select(
        "query_id", F.explode("ids").alias("vec_id"), "score"
    )
    ranked = top_n_per_group(
        matches.filter("vec_id != query_id"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection. The degrees of freedom, ``dof``, must be even."""

    def cdf(value: float) -> float:
        half = value / 2
        return 1 - sum(
            math.exp(n * math.log(half) - half - math.lgamma(n + 1))
            for n in range(dof // 2)
        )

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select rows with a non-null id and a positive, finite norm, which rules out null or non-finite components."""
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return vectors.filter(F.col("id").isNotNull() & (norm > 0) & (norm < math.inf))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


@dataclass(frozen=True)
class _ProjectedSpace:
    """Holds the random projection and runs the search within a single task."""

    matrix: np.ndarray
    quantile: float
    wanted: int

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections of the normalized vectors, and the original norms."""
        norms = np.linalg.norm(vectors, axis=1)
        return vectors / norms[:, None] @ self.matrix, norms

    def reach(self, score: float, norm: float, min_norm, max_norm):
        """Return the squared projected radius containing a vector scoring at least ``score``, at the set confidence.

        ``norm`` is the query norm. ``min_norm`` and ``max_norm`` bound the vector's norm and may be arrays. The
        result is negative if those bounds make the score unattainable.
        """
        min_cosine = score / norm / (max_norm if score > 0 else min_norm)
        return self.quantile * (2 - 2 * min_cosine + 1e-12)

    def search(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Return each query's top matches in a shard that score at least the query's ``floor``."""
        query_indices = []
        point_indices = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        if len(queries) and len(points):
            shard = _Shard(self, points)
            query_vectors = _to_matrix(queries["vector"].combine_chunks())
            for row, query in enumerate(
                zip(
                    query_vectors,
                    *self.project(query_vectors),
                    queries["floor"].to_numpy(),
                )
            ):
                top_indices, top_scores = shard.search(*query)
                query_indices += [row] * len(top_indices)
                point_indices.append(top_indices)
                scores.append(top_scores)
        query_ids = queries["query_id"].take(np.array(query_indices, np.int64))
        ids = points["ids"].take(np.concatenate(point_indices))
        return pa.table(
            {"query_id": query_ids, "ids": ids, "score": np.concatenate(scores)}
        )


class _NormBucket(NamedTuple):
    """Indices of points with similar norms, their minimum and maximum norm, and a kd-tree of their projections."""

    points: np.ndarray
    norms: tuple[float, float]
    tree: KdTree


class _Shard:
    """One task's points, with a subtree per norm bucket. Each bucket spans a factor of two in norm."""

    def __init__(self, space: _ProjectedSpace, points: pa.Table):
        self._space = space
        self._vectors = _to_matrix(points["vector"].combine_chunks())
        self._least_id = pc.list_element(points["ids"], 0).to_numpy()
        projections, norms = space.project(self._vectors)
        bucket_ids = np.floor(np.log2(norms.max() / norms))
        buckets = (
            np.flatnonzero(bucket_ids == bucket_id)
            for bucket_id in np.unique(bucket_ids)
        )
        self._rings = [
            _NormBucket(
                idx, (norms[idx].min(), norms[idx].max()), KdTree(projections[idx])
            )
            for idx in buckets
        ]
        # A float32 prefilter with a bounded rounding error prunes most points at half the memory traffic.
        self._norms, self._directions = norms, (self._vectors / norms[:, None]).astype(
            np.float32
        )
        self._rounding = (self._vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def search(
        self, target: np.ndarray, projected: np.ndarray, norm: float, floor: float
    ):
        """Return the indices and exact scores of the top points found before the stopping criteria are met."""
        space = self._space
        unit_query = (target / norm).astype(np.float32)
        top_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        for bucket in self._rings:
            if space.reach(floor, norm, *bucket.norms) < 0:
                break
            for local_indices, searched_sq_radius in bucket.tree.outwards_from(
                projected
            ):
                batch = bucket.points[local_indices]
                max_cosine = (
                    self._directions.take(batch, axis=0) @ unit_query + self._rounding
                )
                batch = batch[max_cosine * self._norms[batch] >= floor / norm]
                exact_scores = np.einsum(
                    "ij,j->i", self._vectors.take(batch, axis=0), target
                )
                if (meets_floor := exact_scores >= floor).any():
                    top_indices = np.append(top_indices, batch[meets_floor])
                    scores = np.append(scores, exact_scores[meets_floor])
                    order = np.lexsort([self._least_id[top_indices], -scores])[
                        : space.wanted
                    ]
                    top_indices = top_indices[order]
                    scores = scores[order]
                    floor = scores[-1] if len(top_indices) == space.wanted else floor
                if searched_sq_radius > space.reach(floor, norm, *bucket.norms):
                    break
        return top_indices, scores


class _PartitionedIndex:
    """Points partitioned by top-level tree ``cell``. Cells too large for one task are split into shards."""

    def __init__(
        self, points: DataFrame, rows: int, space: _ProjectedSpace, workspace: Workspace
    ):
        shard_rows = max(SHARD_COMPONENTS // len(space.matrix), 1)
        depth = min(((rows - 1) // shard_rows).bit_length(), _MAX_TOP_DEPTH)
        dimensions = space.matrix.shape[1]

        def project(vectors: pa.Array) -> dict:
            projections, _ = space.project(_to_matrix(vectors))
            return {
                "projection": list_array(
                    dimensions * np.arange(len(vectors) + 1), projections.ravel()
                )
            }

        sampled_points = points.filter(
            F.pmod(F.xxhash64("vector"), F.lit(rows)) < min(SAMPLE_ROWS, 256 << depth)
        )
        sample = with_computed_columns(
            sampled_points, project, "projection array<double>", F.col("vector")
        ).drop("vector", "ids")
        splits = Splits.fit(
            sample.toArrow()[0]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions),
            depth,
        )

        def assign_cells(vectors: pa.Array) -> dict:
            projections, norms = space.project(_to_matrix(vectors))
            return {"cell": splits.leaf_of(projections), "norm": norms}

        self._space = space
        self._top = splits
        self._scratch = workspace
        assigned = workspace.stage(
            with_computed_columns(
                points, assign_cells, "cell long, norm double", F.col("vector")
            )
        )
        # Minimum and maximum norm per cell. Empty cells keep NaN bounds, so every query prunes them.
        self._norms = np.full((2, 1 << depth), np.nan)
        for cell, *norms in (
            assigned.groupBy("cell").agg(F.min("norm"), F.max("norm")).collect()
        ):
            self._norms[:, cell] = norms
        self._points = assigned.drop("norm")
        self._shards = self._points.groupBy("cell").agg(
            F.ceil(F.count("*") / (2 * shard_rows)).alias("shards")
        )

    def with_home(self, queries: DataFrame) -> DataFrame:
        """Add ``home``, the cell that contains each query's projection."""
        space, splits = self._space, self._top

        def assign_cells(vectors: pa.Array) -> dict:
            return {"home": splits.leaf_of(space.project(_to_matrix(vectors))[0])}

        return with_computed_columns(
            queries, assign_cells, "home long", F.col("vector")
        )

    def with_other_cells(self, queries: DataFrame) -> DataFrame:
        """Explode each query to one row per ``cell``, other than ``home``, where a score may reach its ``floor``."""
        space = self._space
        norms = self._norms
        boxes = self._top.leaf_boxes(self._space.matrix.shape[1])

        def find_candidate_cells(vectors: pa.Array, floors: pa.Array) -> dict:
            cells = [
                np.flatnonzero(
                    box_distances(projected, *boxes) <= space.reach(floor, norm, *norms)
                )
                for projected, norm, floor in zip(
                    *space.project(_to_matrix(vectors)), floors.to_numpy()
                )
            ]
            return {
                "cells": list_array(
                    counts_to_offsets([len(cell_ids) for cell_ids in cells]),
                    np.concatenate(cells),
                )
            }

        inputs = F.col("vector"), F.col("floor")
        assigned = with_computed_columns(
            queries,
            find_candidate_cells,
            "cells array<long>",
            *inputs,
            slice_size=256 * len(space.matrix),
        )
        return (
            self._scratch.stage(assigned)
            .withColumn("cell", F.explode("cells"))
            .filter("cell != home")
        )

    def search(self, requests: DataFrame) -> DataFrame:
        """Search each query's ``cell`` by cogrouping every query block with every shard of that cell's points."""
        block_counts = requests.groupBy("cell").agg(
            F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
        )
        # Safe to broadcast: at most 2 ** _MAX_TOP_DEPTH rows.
        layout = F.broadcast(
            self._scratch.stage(block_counts.join(self._shards, "cell"))
        )

        def salt_and_replicate(
            rows: DataFrame, key: str, salt_column: str, replica_column: str
        ) -> DataFrame:
            salt = F.pmod(F.xxhash64(key), F.col(f"{salt_column}s"))
            replica = F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{replica_column}s") - 1)
            )
            return rows.join(layout, "cell").select(
                *rows.columns, salt.alias(salt_column), replica.alias(replica_column)
            )

        tile_key = ["cell", "shard", "block"]
        queries = salt_and_replicate(
            requests.select("cell", "query_id", "vector", "floor"),
            "query_id",
            "block",
            "shard",
        )
        points = salt_and_replicate(self._points, "ids", "shard", "block")
        search = self._space.search
        return (
            queries.groupBy(*tile_key)
            .cogroup(points.groupBy(*tile_key))
            .applyInArrow(lambda a, b: search(a, b), _CANDIDATE_SCHEMA)
        )
