"""Test that the models beat their baselines on holdout data, avoid data leakage, and handle edge-case rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    sample_data_dir,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.models import recommendations
from tillhouse.models.churn import customer_churn_scores
from tillhouse.models.forecast import forecast_revenue, store_sales_forecast
from tillhouse.models.metrics import read_metrics
from tillhouse.models.segments import SegmentModel, customer_segments
from tillhouse.reports.baskets import product_anchor_rank
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import read_tables

FACTS = f"({load_sql_definition('dated_facts')})"


@pytest.fixture(scope="module")
def large_tables():
    return sample_data_dir("sf0.1")


def with_changed_facts(spark, tables, after: dt.date, column: str, value) -> dict:
    """Return the fact and date tables, overwriting non-null `column` values in facts dated later than `after`."""
    facts, dates = read_tables(spark, tables, "fact_sales", "dim_date")
    later_date_keys = [
        key for key, day, *_ in collect_sorted_rows(dates) if day and day > after
    ]
    updated_col = F.when(
        F.col("date_key").isin(later_date_keys) & F.col(column).isNotNull(), value
    ).otherwise(F.col(column))
    return {"fact_sales": facts.withColumn(column, updated_col), "dim_date": dates}


def roc_auc(scores, labels) -> float:
    differences = scores[labels][:, None] - scores[~labels]
    return float(np.mean(np.sign(differences)) + 1) / 2


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables, output):
    daily_sales_sql = (
        f"SELECT store_id, full_date, sum(amount) FROM {FACTS} GROUP BY ALL"
    )
    amounts = defaultdict(
        int,
        {
            (store, day): amount
            for store, day, amount in collect_sorted_rows(
                run_sql(daily_sales_sql, large_tables)
            )
        },
    )
    rows = collect_sorted_rows(store_sales_forecast(spark, large_tables, output=output))
    assert [row[2] for row in rows] == [amounts[row[:2]] for row in rows]

    holdout_start = rows[0][1]
    actual, forecast = np.array([row[2:] for row in rows], float).T
    last_week = [
        amounts[store, holdout_start + dt.timedelta((day - holdout_start).days % 7 - 7)]
        for store, day, *_ in rows
    ]
    errors = {
        "model_squared_error": np.sum((forecast - actual) ** 2),
        "repeated_week_squared_error": np.sum(
            (np.array(last_week, float) - actual) ** 2
        ),
    }
    assert errors["model_squared_error"] < errors["repeated_week_squared_error"]
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert read_metrics(spark, output) == pytest.approx(errors)


def test_holdout_amounts_do_not_leak_into_forecast(spark, odd_tables):
    forecasts = collect_sorted_rows(
        store_sales_forecast(spark, odd_tables).drop("actual_amount")
    )
    assert set(Counter(row[0] for row in forecasts).values()) == {28}
    assert all(0 <= row[2] < float("inf") for row in forecasts)
    changed_tables = with_changed_facts(
        spark, odd_tables, forecasts[0][1] - dt.timedelta(1), "total_amount", 5000
    )
    assert (
        collect_sorted_rows(
            store_sales_forecast(spark, changed_tables).drop("actual_amount")
        )
        == forecasts
    )


def test_forecast_is_robust_to_single_day_outlier(spark):
    daily_rows = [(1, day, 1_000_000 if day == 190 else 100, 10) for day in range(210)]
    history = spark.createDataFrame(
        daily_rows, "store_id long, day int, amount long, facts long"
    )
    assert [
        row[-1] for row in collect_sorted_rows(forecast_revenue(history, 209, 7))
    ] == pytest.approx([100] * 7, rel=0.1)


def test_churn_scores_beat_recency_and_base_rate_baselines(spark, large_tables, output):
    scores = customer_churn_scores(spark, large_tables, output=output)
    _, recency, churned, probability = map(np.array, zip(*collect_sorted_rows(scores)))
    assert roc_auc(probability, churned) > roc_auc(recency, churned)
    assert np.mean((probability - churned) ** 2) < np.var(churned)
    metrics = read_metrics(spark, output)
    assert metrics["model_auc"] == pytest.approx(
        roc_auc(probability, churned), abs=0.001
    )
    assert metrics["recency_auc"] == pytest.approx(roc_auc(recency, churned), abs=0.001)
    assert metrics["model_squared_error"] == pytest.approx(
        np.mean((probability - churned) ** 2)
    )


def test_data_after_cutoff_does_not_leak_into_churn_model(spark, odd_tables):
    customer_facts_sql = f"(SELECT *, max(full_date) OVER () - 60 AS cut_off FROM {FACTS} WHERE customer_id IS NOT NULL)"
    expected_sql = f"""
        SELECT customer_id, (min(cut_off - full_date) FILTER (full_date <= cut_off))::INT AS recency_days,
               NOT bool_or(full_date > cut_off) AS churned
        FROM {customer_facts_sql} GROUP BY ALL HAVING bool_or(full_date <= cut_off)"""
    scores = customer_churn_scores(spark, odd_tables)
    assert_matches_sql(scores.drop("churn_probability"), expected_sql, odd_tables)

    [(cutoff,)] = collect_sorted_rows(
        run_sql(f"SELECT max(cut_off) FROM {customer_facts_sql}", odd_tables)
    )
    recomputed_scores = customer_churn_scores(
        spark, with_changed_facts(spark, odd_tables, cutoff, "customer_id", "other")
    )
    assert [row[-1] for row in collect_sorted_rows(recomputed_scores)] == pytest.approx(
        [row[-1] for row in collect_sorted_rows(scores)]
    )


def test_segments_are_compact_and_reproducible_from_saved_model(spark, output):
    segmented = customer_segments(spark, sample_data_dir("sf0.01"), output=output)
    rows = collect_sorted_rows(segmented)
    log_features = np.log1p(np.maximum(np.array([row[1:4] for row in rows], float), 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert np.sum((points - centroids[segments]) ** 2) <= 0.35 * np.sum(points**2)
    assert (
        collect_sorted_rows(
            SegmentModel.load(spark, output).assign(segmented.drop("segment"))
        )
        == rows
    )


def test_every_edge_case_customer_is_assigned_a_segment(spark, odd_tables):
    segmented = (
        customer_segments(spark, odd_tables)
        .filter("segment BETWEEN 0 AND 4")
        .drop("segment")
    )
    expected_sql = f"SELECT customer_id, recency_days, sale_count, amount FROM ({load_sql_definition('customer_rfm_scores')})"
    assert_matches_sql(segmented, expected_sql, odd_tables)


def split_purchases(tables) -> tuple[dict, dict]:
    """Return the products each customer bought in the training period and in the holdout period."""
    purchases_sql = f"""SELECT full_date > max(full_date) OVER () - 60, customer_id, product_id
                 FROM {FACTS} WHERE quantity_sold > 0 AND customer_id IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_holdout, customer, product in collect_sorted_rows(
        run_sql(purchases_sql, tables)
    ):
        (holdout if is_holdout else train)[customer].add(product)
    return train, holdout


def collect_recommendations(df) -> dict:
    recommended = defaultdict(list)
    for customer, rank, product in collect_sorted_rows(df):
        recommended[customer].append(product)
        assert rank == len(set(recommended[customer]))
    return recommended


def test_recommendations_beat_best_seller_baseline(spark, large_tables, output):
    recommended = collect_recommendations(
        recommendations.product_recommendations(spark, large_tables, output=output)
    )
    train, holdout = split_purchases(large_tables)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning_customers = train.keys() & holdout.keys()
    model_hits = sum(
        not holdout[customer].isdisjoint(recommended[customer])
        for customer in returning_customers
    )
    baseline_hits = 0
    for customer in returning_customers:
        baseline_hits += not holdout[customer].isdisjoint(
            islice((p for p in best_sellers if p not in train[customer]), 10)
        )
    assert model_hits > baseline_hits
    assert read_metrics(spark, output) == pytest.approx(
        {
            "returning_customers": len(returning_customers),
            "model_hit_rate": model_hits / len(returning_customers),
            "best_seller_hit_rate": baseline_hits / len(returning_customers),
        }
    )


def test_recommendations_exclude_past_purchases_and_backfill_from_catalogue(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_TASTE", 1)
    recommended = collect_recommendations(
        recommendations.product_recommendations(spark, odd_tables)
    )
    train, _ = split_purchases(odd_tables)
    catalogue = set().union(*train.values())
    assert recommended.keys() <= train.keys()
    for customer, purchased in train.items():
        assert set(recommended[customer]) <= catalogue - purchased
        assert len(recommended[customer]) == min(10, len(catalogue - purchased))


def test_candidates_per_customer_are_bounded_for_large_catalogue(spark):
    factors = F.array(
        [F.hash("id", F.lit(factor)).cast("float") for factor in range(8)]
    )
    users = spark.range(50).select(
        F.col("id").cast("int").alias("user"), factors.alias("tastes")
    )
    items = spark.range(100_000).select(
        F.col("id").cast("int").alias("item"), factors.alias("appeal")
    )
    purchases = users.select(
        "user", F.explode(F.sequence(F.lit(0), "user")).alias("item")
    )
    with Scratch(spark) as scratch:
        candidate_counts = (
            recommendations.generate_candidates(
                users, items, 100_000, purchases, 10, scratch
            )
            .groupBy("user")
            .count()
        )
        assert [
            20 <= count <= 80 for _, count in collect_sorted_rows(candidate_counts)
        ] == [True] * 50


@pytest.mark.parametrize("purchases_per_block, product_blocks", [(None, 8), (4000, 10)])
def test_als_item_blocks_scale_with_purchases_not_shuffle_partitions(
    spark, shop, settings, monkeypatch, purchases_per_block, product_blocks
):
    settings({"spark.sql.shuffle.partitions": "32"})
    append_parquet_file(
        shop,
        "dim_date",
        [(year, dt.date(year, 1, 1), None, None, year) for year in (2024, 2025)],
    )
    facts = [
        (str(n), 2024 if n else 2025, 1, n % 100, f"card-{n}", 1, None, None)
        for n in range(40_001)
    ]
    append_parquet_file(shop, "fact_sales", facts)
    if purchases_per_block:
        monkeypatch.setattr(
            recommendations, "_PURCHASES_PER_BLOCK", purchases_per_block
        )

    def interrupt_fit(als, _):
        raise InterruptedError(als.getNumUserBlocks(), als.getNumItemBlocks())

    monkeypatch.setattr(recommendations.ALS, "fit", interrupt_fit)
    with pytest.raises(InterruptedError) as exc_info:
        recommendations.product_recommendations(spark, shop)
    assert exc_info.value.args == (32, product_blocks)


def test_anchor_scores_match_exact_page_rank(spark, odd_tables):
    pairs_sql = f"SELECT product_a, product_b, basket_count FROM ({load_sql_definition('product_pairs')}) WHERE basket_count >= 2"
    edges = collect_sorted_rows(run_sql(pairs_sql, odd_tables))
    products = sorted({edge[0] for edge in edges})
    num_products = len(products)
    weights = np.zeros((num_products, num_products))
    for a, b, basket_count in edges:
        weights[products.index(a), products.index(b)] = basket_count
    expected = np.linalg.solve(
        np.eye(num_products) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_products, 0.15 / num_products),
    )
    ranks = collect_sorted_rows(product_anchor_rank(spark, odd_tables))
    assert [row[:3] for row in ranks] == list(
        zip(products, (weights > 0).sum(axis=0), weights.sum(axis=0))
    )
    assert [row[3] for row in ranks] == pytest.approx(expected, rel=1e-8)
