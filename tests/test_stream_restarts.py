"""Test that streams fed incrementally and restarted after a crash produce the same output as an uninterrupted run."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.jobs import JOBS
from tillhouse.session import SETTINGS
from tillhouse.sources.batches import BatchTable

# Watermarked windows need messages in event-time order, otherwise some would be treated as late data.
BY_SALE_TIME = "sale_timestamp"
BY_ARRIVAL = "msg_offset"
ANY_ORDER = "hash(msg_offset)"

DELIVERY_ORDER_BY_JOB = {
    "sales_stream_job": BY_SALE_TIME,
    "store_minute_totals_stream": BY_SALE_TIME,
    "live_metrics_upsert_stream": BY_SALE_TIME,
    "messages_to_dashboard_stream": BY_SALE_TIME,
    "category_sliding_sales_stream": BY_SALE_TIME,
    "store_silences_stream": BY_ARRIVAL,
    "hourly_top_products_stream": ANY_ORDER,
    "deduplicated_totals_stream": ANY_ORDER,
    "sales_to_date_stream": ANY_ORDER,
    "checkout_offers_stream": ANY_ORDER,
    "bronze_stream": ANY_ORDER,
    "silver_stream": ANY_ORDER,
    "raw_message_archive_stream": ANY_ORDER,
    "message_quarantine_stream": ANY_ORDER,
    "silver_fresh_products_stream": ANY_ORDER,
    "customer_visits_stream": ANY_ORDER,
    "card_in_two_cities_stream": ANY_ORDER,
}


def committed_batches(output: str) -> dict[Path, int]:
    return {
        checkpoint_dir: len(list(checkpoint_dir.glob("commits/[0-9]*")))
        for checkpoint_dir in Path(output).glob("checkpoints/*")
    }


def simulate_crash_before_commit(batch_id_by_checkpoint: dict[Path, int]) -> None:
    """Roll back each checkpoint as if its query had crashed after writing the given batch but before committing it."""
    for checkpoint_dir, batch_id in batch_id_by_checkpoint.items():
        for log_name, truncate_from in [
            ("commits", batch_id),
            ("offsets", batch_id + 1),
        ]:
            for entry in (checkpoint_dir / log_name).iterdir():
                if (
                    int(entry.name.removeprefix(".").removesuffix(".crc"))
                    >= truncate_from
                ):
                    entry.unlink()


def run_with_restarts(
    spark, job_name, source_dir: Path, table: str, rows, output: str, split_points=None
):
    """Run a job three times, appending a chunk of rows before each run and simulating a crash in the second."""
    tables_dir = Path(output).with_name("tables")
    shutil.copytree(
        source_dir, tables_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    first_split, second_split = split_points or (len(rows) // 3, len(rows) // 3 * 2)
    append_parquet_file(tables_dir, table, rows[:first_split])
    JOBS[job_name](spark, tables_dir, output=output)
    commit_counts = committed_batches(output)
    append_parquet_file(tables_dir, table, rows[first_split:second_split])
    JOBS[job_name](spark, tables_dir, output=output)
    simulate_crash_before_commit(commit_counts)
    append_parquet_file(tables_dir, table, rows[second_split:])
    return JOBS[job_name](spark, tables_dir, output=output)


def messages(tables_dir: Path, order_by: str):
    columns = "msg_offset, arrived_at, value"
    return run_sql(
        f"SELECT {columns} FROM ({load_sql_definition('message_sales')}) ORDER BY {order_by}",
        tables_dir,
    )


def test_update_feed_matches_sql_after_restarts(spark, odd_tables, output):
    job_name = "live_totals_update_feed"
    rows = messages(odd_tables, "arrived_at")
    minutes = [
        timestamp.replace(second=0, microsecond=0)
        for timestamp in rows["arrived_at"].to_pylist()
    ]
    split_points = [minutes.index(minutes[len(rows) * third // 3]) for third in (1, 2)]
    result = run_with_restarts(
        spark, job_name, odd_tables, "till_messages", rows, output, split_points
    )
    assert_matches_sql(result, load_sql_definition(job_name), odd_tables)


@pytest.mark.parametrize("delivery_complete", [True, False])
def test_schema_upgrade_recovers_from_crash_between_runs(
    spark, odd_tables, output, monkeypatch, delivery_complete
):
    job_name = "bronze_schema_upgrade_stream"
    original_write = BatchTable.write

    def write_and_crash(table, df, number):
        batch = original_write(table, df, number)
        if number == 1:
            if not delivery_complete:
                Path(batch.folder, "_SUCCESS").unlink()
            raise ConnectionError
        return batch

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(BatchTable, "write", write_and_crash)
        JOBS[job_name](spark, odd_tables, output=output)
    assert_matches_sql(
        JOBS[job_name](spark, odd_tables, output=output),
        load_sql_definition(job_name),
        odd_tables,
    )


def test_continuous_load_matches_sql_after_restarts(spark, odd_tables, output):
    job_name = "gold_continuous_load_stream"
    lines = run_sql("FROM silver_sales", odd_tables)
    result = run_with_restarts(
        spark, job_name, odd_tables, "silver_sales", lines, output
    )
    assert_matches_sql(result, load_sql_definition(job_name), odd_tables)


def test_sketches_survive_restarts_with_cluster_state_store_config(
    spark, odd_tables, output, settings
):
    job_name = "approx_live_shoppers_stream"
    expected = collect_sorted_rows(JOBS[job_name](spark, odd_tables))
    settings(
        {
            setting: value
            for setting, value in SETTINGS.items()
            if ".stateStore." in setting
        }
    )
    result = run_with_restarts(
        spark,
        job_name,
        odd_tables,
        "till_messages",
        messages(odd_tables, BY_SALE_TIME),
        output,
    )
    assert collect_sorted_rows(result) == expected
    assert list(Path(output).rglob("*.changelog"))
