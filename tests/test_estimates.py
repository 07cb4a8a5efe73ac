"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, run_sql, sample_data_dir
from tillhouse.definitions import load_sql_definition
from tillhouse.reports.estimates import (
    approx_customers_rollup,
    approx_frequent_customers,
    approx_sale_value_percentiles,
)
from tillhouse.streaming.totals import approx_live_shoppers_stream


@pytest.fixture(params=["odd", "sf0.1"])
def tables(request, odd_tables):
    """Provide the edge-case tables, or a sample large enough that the sketches are no longer exact."""
    return odd_tables if request.param == "odd" else sample_data_dir(request.param)


def assert_close_counts(estimated, exact):
    """Assert that the last column, a distinct count, is within 3% or 1 and all other columns match exactly."""
    actual_rows = collect_sorted_rows(estimated)
    expected_rows = collect_sorted_rows(exact)
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        [row[-1] for row in expected_rows], rel=0.03, abs=1
    )


def test_distinct_customers(spark, tables):
    exact_sql = f"""
        SELECT ['store_month', 'store', 'month', 'all'][1 + grouping(store_id, month_start)],
               store_id, month_start, count(*), count(DISTINCT customer_id)
        FROM ({load_sql_definition("dated_facts")})
        WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY CUBE (store_id, month_start)"""
    assert_close_counts(
        approx_customers_rollup(spark, tables), run_sql(exact_sql, tables)
    )


def test_live_shoppers(spark, tables):
    exact_sql = f"""
        SELECT date_trunc('hour', sale_timestamp), city, count(*), count(DISTINCT customer_id)
        FROM ({load_sql_definition("message_sales")}) LEFT JOIN dim_stores USING (store_id)
        WHERE sale_timestamp IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL"""
    assert_close_counts(
        approx_live_shoppers_stream(spark, tables), run_sql(exact_sql, tables)
    )


def test_sale_value_percentiles(spark, tables):
    exact_sql = """SELECT store_id, list(amount ORDER BY amount)
               FROM (SELECT store_id, coalesce(sum(total_amount), 0) AS amount FROM fact_sales GROUP BY 1, sale_id)
               GROUP BY ALL"""
    amounts_by_store = dict(collect_sorted_rows(run_sql(exact_sql, tables)))
    actual_rows = collect_sorted_rows(approx_sale_value_percentiles(spark, tables))
    assert [row[:2] for row in actual_rows] == [
        (store_id, len(amounts)) for store_id, amounts in amounts_by_store.items()
    ]
    for store_id, count, *estimates in actual_rows:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            lower_rank = bisect_left(amounts_by_store[store_id], estimate)
            upper_rank = bisect_right(amounts_by_store[store_id], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def test_frequent_customers(spark, tables):
    exact_sql = """SELECT store_id, customer_id, sum(count(*)) OVER (PARTITION BY store_id)::BIGINT, count(*)
               FROM fact_sales WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2"""
    exact_counts = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(exact_sql, tables))
    }
    estimated_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_frequent_customers(spark, tables))
    }
    assert estimated_counts.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * key[2]
    }
    for key, estimate in estimated_counts.items():
        assert abs(estimate - exact_counts[key]) <= 0.005 * key[2] <= exact_counts[key]
