"""Tests for streaming behaviour across micro-batches. All sales data is synthetic."""

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_parquet_file,
    append_messages,
    utc_datetime,
    list_parquet_files,
    collect_sorted_rows,
    make_sale_payload,
    make_silver_row,
)
from tillhouse.plans.sales import message_lines
from tillhouse.sources import folders
from tillhouse.sources.tables import read_table, stream_messages
from tillhouse.streaming.alerts import card_in_two_cities_stream, store_silences_stream
from tillhouse.streaming.layers import bronze_stream, silver_fresh_products_stream
from tillhouse.streaming.live import (
    live_metrics_upsert_stream,
    open_live_table,
    sales_stream_job,
)
from tillhouse.streaming.offers import checkout_offers_stream
from tillhouse.streaming.redelivery import deduplicated_totals_stream
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.serving import sales_to_date_stream
from tillhouse.streaming.totals import (
    live_totals_update_feed,
    store_minute_totals_stream,
)
from tillhouse.streaming.visits import customer_visits_stream
from tillhouse.streaming.windows import aggregate_minute_totals
from tillhouse.warehouse.merges import gold_continuous_load_stream


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_drops_late_lines_behind_ten_minute_watermark(spark, shop, output, caplog):
    caplog.set_level("INFO", "tillhouse")
    append_messages(
        shop, 0, make_sale_payload("a", "10:00:30"), make_sale_payload("b", "10:11:00")
    )
    store_minute_totals_stream(spark, shop, output=output)
    append_messages(
        shop,
        2,
        make_sale_payload("too late", "10:00:59"),
        make_sale_payload("just in time", "10:01:00"),
        make_sale_payload("c", "10:11:30"),
    )
    totals_df = store_minute_totals_stream(spark, shop, output=output).select(
        "window_start", "total_sales"
    )
    assert collect_sorted_rows(totals_df) == [
        (utc_datetime("10:00:00"), 1),
        (utc_datetime("10:01:00"), 1),
        (utc_datetime("10:11:00"), 2),
    ]
    assert (
        "3 rows read" in caplog.messages[-1]
        and "1 late groups dropped" in caplog.messages[-1]
    )


def test_evicts_closed_windows_from_state(spark, shop, output):
    append_messages(
        shop,
        0,
        *[make_sale_payload(str(minute), f"10:{minute:02}:00") for minute in range(60)],
    )
    totals_df = aggregate_minute_totals(
        message_lines(stream_messages(spark, shop)), "store_id"
    )
    writer = (
        totals_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", output).start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 11


def test_live_upsert_ignores_older_windows_and_unknown_stores(spark, shop, output):
    expected = [("live_metrics:store:Harbour", "2025-03-31 10:06:00", "1.00")]
    append_messages(shop, 0, make_sale_payload("a", "10:05:00"))
    assert (
        collect_sorted_rows(live_metrics_upsert_stream(spark, shop, output=output))
        == expected
    )
    append_messages(
        shop, 1, make_sale_payload("b", "10:03:00", products=[(10, 9, 1.0)])
    )
    assert (
        collect_sorted_rows(live_metrics_upsert_stream(spark, shop, output=output))
        == expected
    )

    files_before = list_parquet_files(output)
    append_messages(
        shop, 2, make_sale_payload("of an unknown store", "10:07:00", store=404)
    )
    assert (
        collect_sorted_rows(live_metrics_upsert_stream(spark, shop, output=output))
        == expected
    )
    assert list_parquet_files(output) == files_before


def test_sales_stream_processes_new_messages_and_stops_all_queries_together(
    spark, shop, output
):
    def read_live_totals():
        return collect_sorted_rows(
            open_live_table(spark, output).read().select("total_sales_last_minute")
        )

    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            sales_stream_job, spark, shop, output=output, interval="1 second"
        )
        try:
            for offset in (1, 2):
                append_messages(
                    shop, offset, make_sale_payload(str(offset), "10:00:00")
                )
                wait_until(
                    lambda expected=[(f"{offset}.00",)]: future.done()
                    or read_live_totals() == expected
                )
            assert len(spark.streams.active) == 3
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        summary_df = future.result(timeout=60)
    assert not spark.streams.active
    assert collect_sorted_rows(summary_df) == [
        (1, "Harbour", 2, 2, 2, 2, utc_datetime("10:01:00"), 2)
    ]


def test_query_failure_stops_other_queries_and_fails_job(spark, shop, output):
    def failing_sink(*_):
        raise OSError("the sink is down")

    append_messages(shop, 0, make_sale_payload("a", "10:00:00"))
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        with StreamJob(spark, "failing", output, "1 second") as job:
            job.append_files(stream_messages(spark, shop), "healthy")
            job.each_batch(stream_messages(spark, shop), "broken", failing_sink)
    assert not spark.streams.active


def test_update_feed_emits_only_changed_totals_and_matches_replay(spark, shop, output):
    zero_price_sale = make_sale_payload("d", "10:00:40", store=2, products=[(10, 1, 0)])
    payloads_by_arrival = {
        "10:00:05": [
            make_sale_payload("a", "10:00:00"),
            make_sale_payload("b", "10:00:00", store=2),
        ],
        "10:01:05": [
            make_sale_payload("c", "10:00:30"),
            zero_price_sale,
            make_sale_payload("e", "10:11:00"),
        ],
        "10:12:00": [
            make_sale_payload("too late", "10:00:59"),
            make_sale_payload("f", "10:11:30"),
        ],
    }
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            live_totals_update_feed,
            spark,
            shop,
            output=output,
            interval="100 milliseconds",
        )
        try:
            for batch_id, (arrival_time, payloads) in enumerate(
                payloads_by_arrival.items()
            ):
                append_messages(shop, 10 * batch_id, *payloads, arrived=arrival_time)
                commit_path = Path(
                    output, f"checkpoints/totals_feed/commits/{batch_id}"
                )
                wait_until(lambda path=commit_path: future.done() or path.exists())
        finally:
            for query in spark.streams.active:
                query.stop()
        feed_df = future.result(timeout=60)
    assert collect_sorted_rows(
        feed_df.select(
            "trigger_time",
            "window_start",
            "store_name",
            "previous_total",
            "total_sales",
        )
    ) == [
        (utc_datetime("10:01:00"), utc_datetime("10:00:00"), "Harbour", None, 1),
        (utc_datetime("10:01:00"), utc_datetime("10:00:00"), "Market", None, 1),
        (utc_datetime("10:02:00"), utc_datetime("10:00:00"), "Harbour", 1, 2),
        (utc_datetime("10:02:00"), utc_datetime("10:11:00"), "Harbour", None, 1),
        (utc_datetime("10:13:00"), utc_datetime("10:11:00"), "Harbour", 1, 2),
    ]
    assert collect_sorted_rows(
        live_totals_update_feed(spark, shop)
    ) == collect_sorted_rows(feed_df)


def test_reads_restored_files_regardless_of_age(spark, shop, output):
    jobs_by_table = {
        "till_messages": bronze_stream,
        "silver_sales": gold_continuous_load_stream,
    }
    for i in range(2):
        append_messages(shop, i, make_sale_payload(str(i), "10:00:00"))
        append_parquet_file(shop, "silver_sales", [make_silver_row(str(i))])
        for table, job in jobs_by_table.items():
            mtime = time.time() - i * dt.timedelta(days=8).total_seconds()
            os.utime(max(list_parquet_files(shop / f"{table}.parquet")), (mtime, mtime))
            assert job(spark, shop, output=output).count() == i + 1


def test_deduplication_keeps_lowest_offset_across_batches(spark, shop, output):
    def collect_totals():
        return collect_sorted_rows(
            deduplicated_totals_stream(spark, shop, output=output).drop("window_start")
        )

    unpriced_products = [(10, 1, None)]
    append_messages(
        shop,
        5,
        make_sale_payload("a", "10:00:00", products=[(10, 1, 9)]),
        make_sale_payload("b", "10:00:00", store=2),
    )
    append_messages(
        shop, 7, make_sale_payload(None, "10:00:00", products=unpriced_products)
    )
    assert collect_totals() == [(1, 2, 9), (2, 1, 1)]
    append_messages(
        shop,
        1,
        make_sale_payload("a", "10:00:00", store=3),
        make_sale_payload("b", None),
    )
    assert collect_totals() == [(1, 1, None), (3, 1, 1)]
    state_df = spark.read.format("statestore").load(
        f"{output}/checkpoints/deduplicated_totals"
    )
    assert collect_sorted_rows(state_df.select("key.transaction_id")) == [
        ("a",),
        ("b",),
    ]


def test_serving_view_ignores_warehouse_load_between_runs(spark, shop, output):
    append_messages(shop, 0, make_sale_payload("a", "10:00:00", store=2))
    assert collect_sorted_rows(sales_to_date_stream(spark, shop, output=output)) == [
        (20250331, 2, 0, 0, 1, 1)
    ]
    append_parquet_file(
        shop,
        "fact_sales",
        [
            (transaction_id, 20250331, 1, 10, None, 1, None, None)
            for transaction_id in "ab"
        ],
    )
    append_messages(
        shop,
        1,
        make_sale_payload("a", "2025-03-30T10:00:00"),
        make_sale_payload("b", "10:00:00"),
    )
    view_df = sales_to_date_stream(spark, shop, output=output)
    assert collect_sorted_rows(view_df) == [
        (20250330, 1, 0, 0, 1, 1),
        (20250331, 1, 0, 0, 1, 1),
    ]


def test_offers_reuse_association_rules_from_first_run(spark, shop, output):
    append_parquet_file(
        shop,
        "fact_sales",
        [(str(n // 2), None, 1, 10 + n % 2, None, 1, None, None) for n in range(10)],
    )
    checkout_offers_stream(spark, shop, output=output)
    append_parquet_file(
        shop,
        "fact_sales",
        [(f"alone {n}", None, 1, 10, None, 1, None, None) for n in range(5)],
    )
    append_messages(
        shop,
        0,
        make_sale_payload("a", None),
        make_sale_payload("both", None, products=[(10, 1, 1), (11, 1, 1)]),
        b"{",
    )
    assert collect_sorted_rows(checkout_offers_stream(spark, shop, output=output)) == [
        (0, "a", 10, 11, 1.0)
    ]


def test_applies_product_changes_without_restart(spark, shop, output):
    def drain_stream():
        wait_until(lambda: future.done() or spark.streams.active)
        spark.streams.active[0].processAllAvailable()

    append_messages(
        shop,
        0,
        make_sale_payload("before", "10:00:00", products=[(12, 1, 1.0)]),
        arrived="10:00:00",
    )
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            silver_fresh_products_stream,
            spark,
            shop,
            output=output,
            interval="100 milliseconds",
        )
        try:
            drain_stream()
            append_parquet_file(
                shop,
                "product_changes",
                [(1, 12, "Rice", "Pantry", utc_datetime("10:30:00"))],
            )
            append_messages(
                shop,
                1,
                make_sale_payload("later", "10:00:00", products=[(12, 1, 1.0)]),
                arrived="10:30:00",
            )
            wait_until(lambda: list_parquet_files(f"{output}/fresh_silver/batch=1"))
            drain_stream()
        finally:
            for query in spark.streams.active:
                query.stop()
        silver_df = future.result(timeout=60)
    assert collect_sorted_rows(silver_df.select("transaction_id", "product_name")) == [
        ("before", None),
        ("later", "Rice"),
    ]


def test_deduplicates_redeliveries_within_retention_period(spark, shop, output):
    def count_lines():
        totals_df = deduplicated_totals_stream(
            spark, shop, output=output, remember=dt.timedelta(hours=1)
        )
        return sum(
            count for (count,) in collect_sorted_rows(totals_df.select("line_count"))
        )

    append_messages(
        shop,
        0,
        make_sale_payload("a", "10:59:00"),
        make_sale_payload(None, "10:59:00"),
        arrived="10:59:00",
    )
    assert count_lines() == 2
    append_messages(
        shop,
        2,
        make_sale_payload("a", "10:59:00"),
        make_sale_payload(None, "10:59:00"),
        arrived="11:59:00",
    )
    assert count_lines() == 3
    append_messages(shop, 4, make_sale_payload("a", "10:59:00"), arrived="15:00:00")
    assert count_lines() == 4


def test_late_line_merges_two_visit_sessions(spark, shop, output):
    append_messages(
        shop,
        0,
        make_sale_payload("a", "10:00:00"),
        make_sale_payload("b", "11:00:00"),
        make_sale_payload("c", "11:30:00.000001"),
    )
    assert customer_visits_stream(spark, shop, output=output).count() == 3
    append_messages(shop, 3, make_sale_payload("d", "10:30:00"))
    assert collect_sorted_rows(customer_visits_stream(spark, shop, output=output)) == [
        (
            "card-1",
            1,
            utc_datetime("10:00:00"),
            utc_datetime("11:00:00"),
            3,
            Decimal(3),
        ),
        (
            "card-1",
            1,
            utc_datetime("11:30:00.000001"),
            utc_datetime("11:30:00.000001"),
            1,
            Decimal(1),
        ),
    ]


def test_inactivity_alert_opens_once_and_closes_on_next_message(spark, shop, output):
    def send_and_collect_alerts(offset, store_id, arrival_time):
        append_messages(
            shop, offset, make_sale_payload("a", None, store_id), arrived=arrival_time
        )
        return collect_sorted_rows(store_silences_stream(spark, shop, output=output))

    append_messages(
        shop,
        0,
        make_sale_payload("a", None, 1),
        make_sale_payload("a", None, 2),
        arrived="10:00:00",
    )
    assert send_and_collect_alerts(2, 2, "10:30:00") == []
    assert send_and_collect_alerts(3, 2, "10:30:01") == [
        (1, utc_datetime("10:00:00"), None, 1801)
    ]
    assert send_and_collect_alerts(4, 1, "10:40:00") == [
        (1, utc_datetime("10:00:00"), utc_datetime("10:40:00"), 2400)
    ]


def test_late_card_transaction_updates_alert(spark, shop, output):
    def collect_alerts():
        return collect_sorted_rows(
            card_in_two_cities_stream(spark, shop, output=output).select(
                "msg_offset", "previous_offset"
            )
        )

    append_messages(
        shop,
        0,
        make_sale_payload("a", "09:55:00", store=1),
        make_sale_payload("b", "10:05:00", store=2),
    )
    assert collect_alerts() == [(1, 0)]
    append_messages(shop, 2, make_sale_payload("c", "09:59:00", store=2))
    assert collect_alerts() == [(2, 0)]


def test_dimension_snapshot_is_isolated_and_deleted_on_job_exit(spark, shop, output):
    with StreamJob(spark, "frozen", output, None) as job:
        stores_df = job.freeze(shop, "dim_stores")
        append_parquet_file(shop, "dim_stores", [(3, "Station", "Cole", "East")])
        snapshot_files = stores_df.inputFiles()
        assert snapshot_files and stores_df.count() == 2
    assert not any(folders.exists(spark, path) for path in snapshot_files)
    assert read_table(spark, shop, "dim_stores").count() == 3
