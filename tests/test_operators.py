"""Test the generic operators against brute force, on data with nulls, ties and a hot key in a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.operators import graph, itemsets, lookups
from tillhouse.operators.dedup import deduplicate_by_key, mark_duplicates, row_digest
from tillhouse.operators.ordering import (
    with_preceding_max,
    assign_range_slices,
    with_sequential_index,
    with_running_sums,
    top_n_per_group,
    with_previous_row,
)
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.operators.rollup import rollup
from tillhouse.operators.skew import find_hot_keys
from tillhouse.sources.scratch import Scratch


@pytest.fixture
def scratch(spark, settings):
    """Yield scratch space, with AQE partition coalescing disabled so small shuffles still span several tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with Scratch(spark) as scratch_space:
        yield scratch_space


def skewed_rows(count=600) -> list[tuple]:
    rng = random.Random(5)
    keys = ["hot"] * 12 + [None, "", *map(str, range(22))]
    values = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-5, 5),
        *[rng.randint(-(2**45), 2**45) for _ in range(40)],
    ]
    return [
        (rng.choice(keys), rng.choice(values), rng.choice(["a", "b", None]))
        for _ in range(count)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key string, value long, label string")


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("hot_key_rows", [1, 100, 10_000])
def test_deduplication_keeps_minimum_row_per_key(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr("tillhouse.operators.skew.HOT_KEY_ROWS", hot_key_rows)
    rows = skewed_rows()
    expected = Counter(
        min(group, key=lambda row: [(v is None, v) for v in row])
        for group in group_by_key(rows).values()
    )
    assert (
        Counter(collect_sorted_rows(deduplicate_by_key(make_df(spark, rows), ["key"])))
        == expected
    )

    marked = collect_sorted_rows(
        mark_duplicates(make_df(spark, rows * 2), ["key"], "repeat")
    )
    assert Counter(row[:-1] for row in marked) == Counter(rows * 2)
    assert Counter(row[:-1] for row in marked if not row[-1]) == expected


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = list(product([None, "", "a", "aa"], repeat=3))
    digests = spark.createDataFrame(rows * 2, "x string, y string, z string").select(
        row_digest(["x", "y", "z"])
    )
    assert list(Counter(collect_sorted_rows(digests)).values()) == [2] * len(rows)


def test_percentiles_are_exact_over_full_int64_range(spark):
    rows = [row for row in skewed_rows() if row[1] is not None]
    percents = [1, 50, 99, 100]
    expected = {
        (
            key,
            percent,
            sorted(row[1] for row in group)[math.ceil(len(group) * percent / 100) - 1],
        )
        for key, group in group_by_key(rows).items()
        for percent in percents
    }
    assert Counter(
        collect_sorted_rows(
            exact_percentiles(make_df(spark, rows), "key", "value", percents)
        )
    ) == Counter(expected)


@pytest.mark.parametrize(
    "count, first_step", [(1000, "1000, Partial"), (1001, "SPARK_PARTITION_ID")]
)
def test_top_n_prunes_hot_group_before_ranking_for_any_limit(spark, count, first_step):
    df = spark.range(9000, numPartitions=3).select(
        (F.col("id") >= 10).alias("is_hot"), "id"
    )
    top_df = top_n_per_group(df, ["is_hot"], ["id"], count, "rank")
    assert first_step in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [(False, n, n + 1) for n in range(10)] + [
        (True, n + 10, n + 1) for n in range(count)
    ]


def test_running_aggregates_span_partitions(spark, scratch):
    values = random.Random(1).choices(range(-50, 50), k=300)
    df = spark.createDataFrame(list(enumerate(values)), "place long, value long")
    running_sums = with_running_sums(
        assign_range_slices(df, ["place"], scratch),
        F.col("slice"),
        ["place"],
        {"sum": "value"},
    )
    assert collect_sorted_rows(running_sums.select("place", "sum")) == list(
        enumerate(accumulate(values))
    )
    preceding_max = with_preceding_max(
        df, F.floor(F.col("place") / 7), "place", "value", "high"
    )
    assert collect_sorted_rows(preceding_max.select("place", "high")) == list(
        enumerate([None, *accumulate(values[:-1], max)])
    )
    assert collect_sorted_rows(
        with_sequential_index(df, "place", "number").select("number")
    ) == [(n,) for n in range(300)]


def test_previous_row_crosses_slice_boundaries(spark, scratch):
    rows = [
        (key, index, label)
        for index, (key, _, label) in enumerate(skewed_rows())
        if key is not None
    ]
    expected = {
        row[1]: previous and previous[1]
        for group in group_by_key(rows).values()
        for previous, row in zip([None, *group], group)
    }
    lagged_df = with_previous_row(make_df(spark, rows), "key", ["value"], scratch)
    assert collect_sorted_rows(
        lagged_df.select("value", F.col("previous.value").alias("before"))
    ) == sorted(expected.items())


def test_rollup_matches_builtin_cube(spark):
    df = (
        make_df(spark, skewed_rows())
        .dropna(subset="key")
        .withColumn("value", F.col("value") % 3)
    )
    df = df.withColumn("length", F.length("key"))
    grouping_sets = [["value", "label"], ["value"], ["label"], []]
    actual = rollup(
        df, ["value", "label"], grouping_sets, ("keys", "key"), {"total": "length"}
    )
    expected = df.cube("value", "label").agg(
        F.grouping_id().alias("rolled_up"),
        F.count_distinct("key").alias("keys"),
        F.sum("length").alias("total"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        expected.select(*actual.columns)
    )


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_dimension_is_broadcast_only_within_size_limit(
    spark, scratch, settings, monkeypatch, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    names = {"hot": "Hot", "": "Empty", "3": None, "unused": "Unused"}
    rows = skewed_rows()
    dimension = spark.createDataFrame(list(names.items()), "key string, name string")
    joined = lookups.join_dimension(make_df(spark, rows), dimension, "key")
    assert join in get_physical_plan(joined)
    assert Counter(collect_sorted_rows(joined)) == Counter(
        (*row, names.get(row[0])) for row in rows
    )


@pytest.mark.parametrize("tasks", [6, 60])
def test_only_hot_keys_are_salted_in_proportion_to_row_share(spark, settings, tasks):
    settings({"spark.sql.shuffle.partitions": str(tasks)})
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert list(find_hot_keys(df, ["key"]).values()) == [2 * tasks // 3]


def test_time_range_filter_excludes_long_gaps_when_batch_spans_many_hours(spark):
    hours = spark.range(100_000).select(
        "id", F.timestamp_seconds(F.col("id") * 3600).alias("time")
    )
    batch = hours.filter("id = 7 OR id BETWEEN 90000 AND 91000 AND id % 2 = 0")
    time_filter = lookups.build_time_range_filter(batch, "time")
    assert (
        batch.filter(time_filter).count() == 502
        and hours.filter(time_filter).count() < 1000
    )
    assert hours.filter(
        lookups.build_time_range_filter(batch.limit(0), "time")
    ).isEmpty()


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    stored_df = spark.range(50_000).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit("x").alias("name")
    )
    keys_df = stored_df.filter("id IS NULL OR id < 2000").withColumn(
        "id", F.col("id").cast("int")
    )
    retained_keys = {
        key
        for key, _ in collect_sorted_rows(
            lookups.prefilter_by_keys(stored_df, keys_df, ["id", "name"], 2000)
        )
    }
    assert retained_keys >= {None, *range(1, 2000)}
    assert len(retained_keys) < 2000 + 0.05 * 48_000
    assert (
        lookups.prefilter_by_keys(
            stored_df, keys_df, ["id"], lookups.MAX_FILTERED_KEYS + 1
        )
        is stored_df
    )


@pytest.mark.parametrize("large_basket", [256, 4])
def test_frequent_sets_match_brute_force_counts(
    spark, scratch, monkeypatch, large_basket
):
    monkeypatch.setattr(itemsets, "LARGE_BASKET", large_basket)
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(-2, 12), rng.choice([1, 2, 3, 3, 7])))
        for _ in range(60)
    ]
    baskets += [[-2, 0, 3, 5, 8]] * 3 + [list(range(-2, 14))]
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 9)
        for itemset in combinations(items, size)
    )
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    basket_data = itemsets.build_baskets(
        spark.createDataFrame(rows, "basket string, item long"), 4, scratch
    )
    actual = [
        (tuple(items), count)
        for items, count in collect_sorted_rows(
            itemsets.frequent_sets(basket_data, 4, scratch)
        )
    ]
    assert actual == sorted(
        (itemset, count) for itemset, count in itemset_counts.items() if count >= 4
    )


def test_connected_components_handle_long_chains(spark, scratch):
    chain = random.Random(4).sample(range(-30, 70), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 450)],
        (900, 901),
        (901, 902),
        (900, 902),
    ]
    edges_df = graph.symmetrise_edges(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    components = [chain, [500, *range(400, 450)], [900, 901, 902]]
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        collect_sorted_rows(graph.connected_components(edges_df, scratch)) == expected
    )


@pytest.mark.parametrize("broadcast_nodes", [1000, 0])
def test_page_rank_converges_to_exact_solution(
    spark, scratch, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", broadcast_nodes)
    # Use star and path graphs because PageRank converges most slowly on them.
    edges = [
        *[(0, leaf, leaf) for leaf in range(1, 10)],
        *[(node, node + 1, 2) for node in range(10, 29)],
    ]
    weights = np.zeros((30, 30))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * weights / weights.sum(axis=0), np.full(30, 0.15 / 30)
    )
    edges_df = graph.symmetrise_edges(
        spark.createDataFrame(edges, "a long, b long, weight long"), "a", "b", "weight"
    )
    ranks = graph.page_rank(scratch.stage(edges_df), 0.85, 1e-4, scratch)
    assert [row[-1] for row in collect_sorted_rows(ranks)] == pytest.approx(
        expected, rel=1e-4
    )
