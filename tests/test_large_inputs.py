"""Test that the fallback plans for hot keys and inputs too large to broadcast or filter give the same results."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.definitions import load_sql_definition
from tillhouse.jobs import JOBS


@pytest.mark.parametrize(
    "name",
    [
        "sales_stream_job",
        "silver_fresh_products_stream",
        "store_silences_stream",
        "fact_sales_restate",
        "gold_rejects",
        "wide_sales_export",
        "silver_reenrich",
        "product_pair_rules",
        "checkout_offers_stream",
        "lapsed_customer_erasure",
    ],
)
def test_job_matches_sql_when_all_size_thresholds_are_exceeded(
    spark, odd_tables, settings, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillhouse.operators.lookups.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tillhouse.operators.lookups.MAX_FILTERED_KEYS", 0)
    monkeypatch.setattr("tillhouse.operators.skew.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("tillhouse.operators.itemsets.LARGE_BASKET", 3)
    assert_matches_sql(
        JOBS[name](spark, odd_tables), load_sql_definition(name), odd_tables
    )
