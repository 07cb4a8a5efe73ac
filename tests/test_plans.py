"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, sample_data_dir
from tillhouse.jobs import JOBS
from tillhouse.plans.sales import enrich_lines, message_lines
from tillhouse.plans.star import read_facts_with_attributes
from tillhouse.sources.tables import read_tables


def test_parsing_and_enrichment_avoid_shuffles_and_python_udfs(spark, odd_tables):
    messages, stores, products = read_tables(
        spark, odd_tables, "till_messages", "dim_stores", "dim_products"
    )
    plan = get_physical_plan(enrich_lines(message_lines(messages), stores, products))
    assert ") Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_filtering_lines_does_not_reparse_messages(spark, odd_tables):
    lines = message_lines(*read_tables(spark, odd_tables, "till_messages"))
    assert get_physical_plan(lines.dropna().filter("store_id = 1")).count(
        "from_json"
    ) == get_physical_plan(lines).count("from_json")


def test_partial_deduplication_precedes_single_shuffle(spark, odd_tables):
    plan = get_physical_plan(JOBS["silver_dedup"](spark, odd_tables))
    assert plan.count(") Exchange") == 1
    assert plan.index("row_number(), 1, Partial") < plan.index(") Exchange")


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "sales_by_category_month",
            {"sale_id", "date_key", "product_id", "quantity_sold", "total_amount"},
        ),
        ("store_daily_trend", {"date_key", "store_id", "total_amount"}),
        ("basket_size_distribution", {"sale_id", "total_amount"}),
        ("price_elasticity", {"product_id", "quantity_sold", "unit_price"}),
    ],
)
def test_reports_scan_facts_once_with_column_pruning(spark, odd_tables, name, columns):
    plan = get_physical_plan(JOBS[name](spark, odd_tables))
    [schema] = re.findall(r"fact_sales\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert ("CartesianProduct" in plan or "NestedLoop" in plan) == (
        name == "store_daily_trend"
    )


def test_filters_push_down_to_facts_through_non_broadcast_joins(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.lookups.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tillhouse.operators.skew.HOT_KEY_ROWS", 5)
    plan = get_physical_plan(
        read_facts_with_attributes(spark, odd_tables, "join_date", "city").filter(
            "date_key = 20250214"
        )
    )
    assert "EqualTo(date_key,20250214)" in plan


def test_products_below_min_support_are_pruned_before_pair_generation(
    spark, monkeypatch
):
    tables, captured = sample_data_dir("sf0.001"), {}

    def fake_frequent_sets(baskets, threshold, _):
        input_items = baskets.contents.select(F.explode("items").alias("item")).join(
            baskets.item_counts, "item"
        )
        captured.update(
            threshold=threshold, rarest=input_items.agg(F.min("baskets")).first()[0]
        )
        return baskets.item_counts.select(F.array("item").alias("items"), "baskets")

    monkeypatch.setattr("tillhouse.reports.baskets.frequent_sets", fake_frequent_sets)
    JOBS["frequent_product_sets"](spark, tables, min_support=0.015)
    assert captured["rarest"] >= captured["threshold"] > 5
