"""Tests for the shuffle volume of load jobs. All sales data is synthetic."""

import hashlib

import pytest

from tests.support import (
    append_parquet_file,
    collect_sorted_rows,
    measure_shuffle_write,
    make_silver_row,
)
from tillhouse.jobs import JOBS
from tillhouse.plans.facts import deduplicate_lines, deduplicate_lines_by_sale
from tillhouse.sources.tables import read_table


@pytest.mark.parametrize("name", ["daily_store_summary_merge"])
def test_large_load_does_not_shuffle_sale_id_per_line(
    spark, shop, settings, monkeypatch, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    monkeypatch.setattr("tillhouse.operators.lookups.MAX_FILTERED_KEYS", 0)
    sale_ids = [hashlib.sha512(str(n).encode()).hexdigest() for n in range(1000)]
    keys = [
        (sale_id, product_id) for sale_id in sale_ids for product_id in range(10, 20)
    ]
    append_parquet_file(
        shop, "dim_products", [(product_id, None, None) for product_id in range(12, 20)]
    )
    append_parquet_file(shop, "silver_sales", [make_silver_row(*key) for key in keys])
    append_parquet_file(
        shop,
        "fact_sales",
        [
            (sale_id, 20250331, 1, product_id, None, 1, None, None)
            for sale_id, product_id in keys
        ],
    )
    shuffle_bytes, _ = measure_shuffle_write(spark, lambda: JOBS[name](spark, shop))
    assert 0 < shuffle_bytes < sum(len(sale_id) for sale_id, _ in keys)


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, shop):
    hot_key_rows = [
        make_silver_row(sale_id, 10 + n % 2, amount=f"{2000 - n}.00")
        for sale_id in ("hot", None)
        for n in range(2000)
    ]
    append_parquet_file(
        shop,
        "silver_sales",
        [
            *hot_key_rows,
            make_silver_row("a"),
            make_silver_row("a", customer=None),
            make_silver_row("a", None),
        ],
    )
    silver_df = read_table(spark, shop, "silver_sales")
    deduplicated_df = deduplicate_lines_by_sale(silver_df)
    _, shuffle_records = measure_shuffle_write(spark, deduplicated_df.collect)
    assert 0 < shuffle_records < 20
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        deduplicate_lines(silver_df)
    )
