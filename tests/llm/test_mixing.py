"""Test mixing targets against iterative redistribution, flows against brute force, and sampling against the targets."""

import random
import time
from collections import Counter, defaultdict
from itertools import cycle, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import split_words
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm import mixing, quotas
from tillhouse.llm.mixing import mix_sources, repeat_documents
from tillhouse.llm.queries import source_mix


def expected_capped_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, tables, corpus):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in corpus.to_pylist():
        sizes[row["source"]] += len(split_words(row["text"]))
    result_df = source_mix(spark, tables)
    for row in (result_rows := result_df.collect()):
        rows_by_source[row.source].append(row)
    expected_word_counts = [
        (row["doc_id"], len(split_words(row["text"]))) for row in corpus.to_pylist()
    ]
    assert Counter(row[:2] for row in result_rows) == Counter(expected_word_counts)
    for source, target in expected_capped_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
    assert ") Exchange" not in get_physical_plan(result_df)


def test_solver_finds_min_cost_max_flow(monkeypatch):
    monkeypatch.setattr(quotas, "STEPS_PER_EPOCH", 1)
    rng = random.Random(0)
    patterns = [("a",), ("a", "b"), ("b", "c"), ("c",)]
    arcs = [(source, pattern) for pattern in patterns for source in pattern]

    def score_flow(amounts) -> tuple | None:
        pattern_totals = Counter()
        source_totals = Counter()
        for (source, pattern), amount in zip(arcs, amounts):
            pattern_totals[pattern] += amount
            source_totals[source] += amount
        if all(
            pattern_totals[pattern] <= 2 * sizes[pattern] for pattern in sizes
        ) and source_totals <= Counter(targets):
            return pattern_totals.total(), -sum(
                max(pattern_totals[pattern] - sizes[pattern], 0) for pattern in sizes
            )
        return None

    for _ in range(40):
        sizes = {pattern: rng.randrange(4) for pattern in rng.sample(patterns, 4)}
        targets = {source: rng.randrange(5) for source in "abc"}
        flows = quotas.solve_token_flows(sizes, targets, 2)
        candidate_flows = product(*(range(targets[source] + 1) for source, _ in arcs))
        best_score = max(filter(None, map(score_flow, candidate_flows)))
        assert (
            score_flow([flows[source].get(pattern, 0) for source, pattern in arcs])
            == best_score
        )


def test_solver_scales_to_thousands_of_overlapping_patterns():
    rng = random.Random(0)
    patterns = (
        tuple(sorted(rng.sample(range(30), rng.randint(1, 5)))) for _ in range(20_000)
    )
    sizes = {pattern: rng.randint(1, 10**6) for pattern in patterns}
    targets = {
        source: weight * sum(sizes.values()) // 60
        for source, weight in zip(range(30), cycle([5, 2, 1]))
    }
    start_time = time.process_time()
    flows = quotas.solve_token_flows(sizes, targets, 2)
    assert time.process_time() - start_time < 20
    assert {
        source: sum(allocations.values()) for source, allocations in flows.items()
    } == targets
    assert all(
        sum(flows[source].get(pattern, 0) for source in pattern) <= 2 * size
        for pattern, size in sizes.items()
    )


def test_solver_handles_long_augmenting_paths(monkeypatch):
    monkeypatch.setattr(quotas, "STEPS_PER_EPOCH", 1)
    sizes = {(source, source + 1): 7 for source in range(3000)} | {(3000,): 7}
    flows = quotas.solve_token_flows(sizes, dict.fromkeys(range(3001), 7), 1)
    assert flows == {pattern[0]: {pattern: 7} for pattern in sizes}


def test_overlapping_sources_meet_targets_without_unnecessary_upsampling(
    stored, monkeypatch
):
    tags = [["news"], ["science", "news", "news"], ["science"], None, ["unwanted"]]
    table = pa.table(
        {"doc_id": range(5000), "text": ["ten words"] * 5000, "source": tags * 1000}
    )

    def run_mix(num_files: int, seed: int = 0):
        return mix_sources(
            stored(table, num_files),
            {"news": 11, "science": 19, None: 15},
            0.9,
            seed=seed,
            size=F.lit(10),
        )

    result_df = run_mix(2)
    source_totals = dict(
        result_df.select(F.inline("shares"))
        .groupBy("source")
        .agg(F.sum("copies") * 10)
        .collect()
    )
    assert source_totals == {
        "news": 11_000,
        "science": 19_000,
        None: 15_000,
        "unwanted": 0,
    }
    copies = collect_sorted_rows(result_df.select("doc_id", "copies"))
    assert {count for doc_id, count in copies if doc_id % 5 < 3} == {1}
    expected_rows = [
        (doc_id, copy) for doc_id, count in copies for copy in range(count)
    ]
    assert (
        collect_sorted_rows(repeat_documents(result_df).select("doc_id", "copy"))
        == expected_rows
    )
    assert collect_sorted_rows(run_mix(2, seed=1).select("doc_id", "copies")) != copies
    monkeypatch.setattr(mixing, "SORTED_DOCUMENTS", 0)
    assert collect_sorted_rows(run_mix(7).select("doc_id", "copies")) == copies
