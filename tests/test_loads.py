"""Tests for ordering, idempotency and quarantine in the warehouse and lake jobs. All sales data is synthetic."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    utc_datetime,
    list_parquet_files,
    collect_sorted_rows,
    make_silver_row,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.jobs import JOBS
from tillhouse.lake.maintenance import compacted_silver, reenrich
from tillhouse.lake.replay import replay_folder
from tillhouse.models.metrics import read_metrics
from tillhouse.quality.silver import open_screened_lines_table
from tillhouse.schemas import SILVER_SCHEMA
from tillhouse.sources.tables import read_silver_since, read_table, read_tables


@pytest.mark.parametrize(
    "name",
    [
        "gold_open_tables",
        "daily_store_summary_merge",
    ],
)
def test_rerun_writes_no_new_files(spark, odd_tables, output, name):
    JOBS[name](spark, odd_tables, output=output)
    initial_files = list_parquet_files(output)
    JOBS[name](spark, odd_tables, output=output)
    assert initial_files and list_parquet_files(output) == initial_files


@pytest.mark.parametrize(
    "name",
    [
        "silver_compaction",
        "wide_sales_export",
        "dim_products_upsert",
        "silver_replay_messages",
    ],
)
def test_rerun_replaces_published_output(spark, odd_tables, output, name):
    JOBS[name](spark, odd_tables, output=output)
    assert_matches_sql(
        JOBS[name](spark, odd_tables, output=output),
        load_sql_definition(name),
        odd_tables,
    )


def test_catalog_tables_have_no_duplicates_after_rerun(spark, shop, output):
    for run_index in range(2):
        append_parquet_file(shop, "silver_sales", [make_silver_row(str(run_index))])
        append_parquet_file(
            shop, "fact_sales", [(str(run_index), 20250331, 1, 10, None, 1, None, None)]
        )
        for name in ("silver_compaction", "wide_sales_export"):
            JOBS[name](spark, shop, output=output, database="published")
    reader_session = spark.newSession()
    assert collect_sorted_rows(
        reader_session.sql("SELECT sale_id FROM published.wide_sales")
    ) == [("0",), ("1",)]
    assert collect_sorted_rows(
        reader_session.sql("SELECT transaction_id FROM published.silver_by_date")
    ) == [("0",), ("1",)]


def test_erasure_output_contains_no_lapsed_customer_ids(spark, shop, output):
    lapsed_row = make_silver_row(
        "a", time=utc_datetime("23:59:59", "2024-12-31"), customer="lapsed"
    )
    append_parquet_file(
        shop, "silver_sales", [lapsed_row, lapsed_row, make_silver_row("b")]
    )
    append_parquet_file(shop, "dim_customers", [("lapsed", None), ("card-1", None)])
    first_run, second_run = (
        collect_sorted_rows(JOBS["lapsed_customer_erasure"](spark, shop, output=output))
        for _ in range(2)
    )
    assert first_run == second_run and ("silver_sales", None, 2, 2) in first_run
    assert not any(
        "lapsed" in str(pq.ParquetFile(path).read().to_pylist())
        for path in list_parquet_files(output)
    )
    assert read_metrics(spark, output) == {
        "customers_erased": 1,
        "silver_sales_rows_changed": 2,
        "fact_sales_rows_changed": 0,
        "dim_customers_rows_changed": 1,
    }
    with pytest.raises(ValueError, match="another cut-off"):
        JOBS["lapsed_customer_erasure"](
            spark, shop, output=output, cut_off=dt.date(2026, 1, 1)
        )


def test_replayed_messages_round_trip_through_bronze_stream(spark, odd_tables, output):
    replayed_count = JOBS["silver_replay_messages"](
        spark, odd_tables, output=output
    ).count()
    bronze_df = JOBS["bronze_stream"](
        spark, {"till_messages": replay_folder(spark, output)}
    ).drop("line_item_total")
    expected_sql = f"SELECT {', '.join(bronze_df.columns)} FROM ({load_sql_definition('silver_replay_messages')})"
    assert_matches_sql(bronze_df, expected_sql, odd_tables)
    assert (
        read_metrics(spark, output)["rows_left_out"]
        == read_table(spark, odd_tables, "silver_sales").count() - replayed_count
    )


def test_summary_merges_each_line_exactly_once_across_loads(spark, shop, output):
    def append_and_merge(*rows):
        append_parquet_file(shop, "silver_sales", list(rows))
        summary_df = JOBS["daily_store_summary_merge"](spark, shop, output=output)
        return collect_sorted_rows(
            summary_df.select("store_id", "line_count", "merge_action")
        )

    assert append_and_merge(make_silver_row("a")) == [(1, 1, "inserted")]
    assert append_and_merge(make_silver_row("b"), make_silver_row("c", store=2)) == [
        (1, 2, "updated"),
        (2, 1, "inserted"),
    ]
    # Simulate the previous run failing after recording its lines but before committing the merge.
    next(Path(output, "daily_store_summary/batch=1").rglob("_SUCCESS")).unlink()
    assert append_and_merge() == [(1, 2, "updated"), (2, 1, "inserted")]
    assert append_and_merge() == [(1, 2, "unchanged"), (2, 1, "unchanged")]


def test_summary_includes_facts_loaded_between_merges(spark, shop, output):
    append_parquet_file(shop, "silver_sales", [make_silver_row("a")])
    JOBS["daily_store_summary_merge"](spark, shop, output=output)
    append_parquet_file(shop, "silver_sales", [make_silver_row("b")])
    append_parquet_file(
        shop,
        "fact_sales",
        [(sale_id, 20250331, 1, 10, None, 1, None, Decimal(1)) for sale_id in "abc"],
    )
    assert collect_sorted_rows(
        JOBS["daily_store_summary_merge"](spark, shop, output=output)
    ) == [(20250331, 1, 3, 3, "updated")]


def test_union_of_staging_and_quarantine_equals_silver(spark, odd_tables, output):
    JOBS["gold_rejects"](spark, odd_tables, output=output)
    screened_df = open_screened_lines_table(spark, output).read()
    assert_matches_sql(
        screened_df.select(*SILVER_SCHEMA.names), "FROM silver_sales", odd_tables
    )
    keys = collect_sorted_rows(
        screened_df.filter("table = 'staging'").select("transaction_id", "product_id")
    )
    assert len(keys) == len(set(keys)) > 0


def test_compaction_writes_one_file_per_date_partition(spark, odd_tables, output):
    JOBS["silver_compaction"](spark, odd_tables, output=output)
    for path in list_parquet_files(output):
        if path.parent.name != "sale_date=2025-02-14":
            path.write_text("made up for the test: reading this file would fail")
    partition_df = (
        compacted_silver(spark, output)
        .read()
        .filter("sale_date = '2025-02-14'")
        .drop("sale_date")
    )
    assert_matches_sql(
        partition_df,
        "FROM silver_sales WHERE sale_timestamp::DATE = '2025-02-14'",
        odd_tables,
    )
    assert partition_df.selectExpr("input_file_name()").distinct().count() == 1


def test_read_silver_since_prunes_earlier_partitions(spark, shop, output):
    append_parquet_file(
        shop,
        "silver_sales",
        [
            make_silver_row("old", time=utc_datetime("23:59:59", "2025-03-30")),
            make_silver_row("new"),
        ],
    )
    JOBS["silver_compaction"](spark, shop, output=output)
    next(Path(output).rglob("sale_date=2025-03-30/*.parquet")).write_text(
        "made up for the test: not Parquet"
    )
    tables = {"silver_sales": compacted_silver(spark, output).read()}
    assert collect_sorted_rows(
        read_silver_since(spark, tables, dt.date(2025, 3, 31))
    ) == [make_silver_row("new")]


def test_reenrich_is_idempotent(spark, odd_tables):
    silver_df, *dimensions = read_tables(
        spark, odd_tables, "silver_sales", "dim_stores", "dim_products"
    )
    second_pass_df = reenrich(
        reenrich(silver_df, *dimensions).select(*SILVER_SCHEMA.names), *dimensions
    )
    assert collect_sorted_rows(
        second_pass_df.groupBy("store_changed", "product_changed").count()
    ) == [(False, False, silver_df.count())]


def test_rebuild_filters_by_arrival_date_range(spark, odd_tables):
    day = dt.date(2025, 4, 1)
    rebuilt_df = JOBS["silver_rebuild_from_archive"](
        spark, odd_tables, first_day=day, last_day=day
    )
    expected_sql = f"SELECT transaction_id FROM ({load_sql_definition('message_lines')}) WHERE arrived_at::DATE = '{day}'"
    assert_matches_sql(rebuilt_df.select("transaction_id"), expected_sql, odd_tables)
    assert not rebuilt_df.isEmpty()


def test_single_day_rebuild_preserves_other_days(spark, odd_tables, output):
    name = "silver_rebuild_from_archive"
    day = dt.date(2025, 4, 1)
    JOBS[name](spark, odd_tables, output=output)
    rebuilt_df = JOBS[name](
        spark, odd_tables, output=output, first_day=day, last_day=day
    )
    assert_matches_sql(rebuilt_df, load_sql_definition(name), odd_tables)
