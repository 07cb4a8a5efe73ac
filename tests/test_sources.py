"""Test idempotent sinks, shared scratch storage, and the Kafka and Redis adapters."""

import json
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, call, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support import utc_datetime, list_parquet_files, collect_sorted_rows
from tillhouse.operators.lookups import build_time_range_filter
from tillhouse.reports.dashboard import fetch_dashboard
from tillhouse.schemas import LONG, TEXT, TIME, build_schema
from tillhouse.session import TIMESTAMP_TYPE_CONF
from tillhouse.sources.batches import BatchTable, SnapshotTable, UpsertTable
from tillhouse.sources.redis_mirror import mirror_to_redis, redis_connection_factory
from tillhouse.sources.scratch import Scratch, get_shared_root
from tillhouse.sources.tables import literal_table
from tillhouse.sources.topic import kafka_options, records_to_messages

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=LONG)


def make_key_value_df(spark, *rows):
    return literal_table(spark, KEY_VALUE_SCHEMA, rows)


def test_batch_writes_are_idempotent_and_incomplete_writes_are_ignored(spark, output):
    table = BatchTable(spark, output, KEY_VALUE_SCHEMA)
    table.write(make_key_value_df(spark, ("a", 1)), 0)
    table.write(make_key_value_df(spark, ("a", 2)), 0)
    incomplete_batch = table.write(make_key_value_df(spark, ("half", 3)), 1)
    Path(incomplete_batch.folder, "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(make_key_value_df(spark, ("b", 4)), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 4)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


def test_replacing_snapshot_does_not_affect_existing_readers(spark, output):
    table = SnapshotTable(spark, output, KEY_VALUE_SCHEMA)
    table.write(make_key_value_df(spark, ("old", 1)))
    old_snapshot = table.read()
    table.write(make_key_value_df(spark, ("new", 2)))
    assert collect_sorted_rows(table.read()) == [("new", 2)]
    assert collect_sorted_rows(old_snapshot) == [("old", 1)]


def test_upserts_keep_latest_row_per_key_and_compact_batches(
    spark, output, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.batches.FOLDED_AT_ONCE", 2)
    table = UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    changes = {
        0: "a",
        1: None,
        2: "gone",
        9: "a",
        15: None,
        19: "gone",
        40: "b",
        99: "",
        101: "b",
    }
    for batch_id, key in changes.items():
        table.upsert(
            make_key_value_df(spark, (key, batch_id)),
            batch_id,
            remove=F.col("value") == 19,
        )
        expected[key] = batch_id
        assert dict(collect_sorted_rows(table.read())) == {
            key: value for key, value in expected.items() if value != 19
        }
    assert [batch.number for batch in table.batches()] == [101, 99]
    assert dict(collect_sorted_rows(table.read(before=15))) == {
        "a": 9,
        None: 1,
        "gone": 2,
    }


def test_compaction_handles_gaps_in_batch_ids(spark, output):
    table = UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    for batch_id in range(0, 24, 2):
        table.upsert(make_key_value_df(spark, (str(batch_id % 3), batch_id)), batch_id)
    assert [batch.number for batch in table.batches()] == [22, 20, 18]
    assert collect_sorted_rows(table.read()) == [("0", 18), ("1", 22), ("2", 20)]


def test_read_prunes_date_partitions_outside_batch_time_range(
    spark, output, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.batches.FOLDED_AT_ONCE", 2)
    schema = build_schema(since=TIME, until=TIME)
    table = UpsertTable(spark, output, schema, schema.names, dated_by=schema.names)
    old_interval = utc_datetime("10:00:00", "2025-01-05"), utc_datetime(
        "11:00:00", "2025-01-05"
    )
    long_interval = utc_datetime("10:00:00", "2025-03-01"), utc_datetime(
        "10:00:00", "2025-04-09"
    )
    recent_interval = utc_datetime("23:00:00", "2025-03-30"), utc_datetime(
        "23:50:00", "2025-03-30"
    )
    for rows in ([old_interval], [long_interval], [recent_interval], [], []):
        table.upsert(literal_table(spark, schema, rows))
    # Corrupt the old partition's files so the read fails unless they are pruned.
    old_files = [
        path
        for path in list_parquet_files(Path(output))
        if "since_date=2025-01-05" in path.parts
    ]
    for path in old_files:
        path.write_bytes(b"not Parquet")
    batch = literal_table(spark, build_schema(time=TIME), [(utc_datetime("00:00:00"),)])
    time_filter = build_time_range_filter(batch, "time", 600, schema.names, dated=True)
    assert old_files and collect_sorted_rows(
        table.read(narrow=lambda df: df.filter(time_filter))
    ) == [long_interval, recent_interval]


def test_parquet_timestamps_have_statistics_with_default_session_config(
    spark, settings, output
):
    settings({TIMESTAMP_TYPE_CONF: "INT96"})
    spark.conf.unset(TIMESTAMP_TYPE_CONF)
    df = literal_table(
        spark, build_schema(time=TIME), [(utc_datetime("10:00:00"),)]
    ).coalesce(1)
    BatchTable(spark, output, df.schema).write(df)
    [file] = list_parquet_files(Path(output))
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max == utc_datetime(
        "10:00:00"
    )
    assert spark.conf.get(TIMESTAMP_TYPE_CONF, None) is None


def test_scratch_tables_are_staged_in_checkpoint_dir_and_cleaned_up(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    (tmp_path / "other.txt").write_text("not ours")
    with Scratch(spark) as scratch:
        staged, count = scratch.stage_counted(spark.range(5))
        assert count == staged.count() == 5
        assert list_parquet_files(tmp_path)
    assert not list_parquet_files(tmp_path)
    assert (tmp_path / "other.txt").exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_kafka_records_convert_to_messages_with_unique_increasing_offsets(spark):
    records = [
        (partition, offset, utc_datetime("12:00:00"), bytes([partition, offset]))
        for offset in (0, 1)
        for partition in (0, 7)
    ]
    kafka_df = spark.createDataFrame(
        records, "partition int, offset long, timestamp timestamp, value binary"
    )
    messages = collect_sorted_rows(records_to_messages(kafka_df))
    assert [message[1:] for message in messages] == [row[2:] for row in records]
    assert len({message[0] for message in messages}) == 4
    assert kafka_options("broker.invalid:9092")["startingOffsets"] == "earliest"


def test_live_metrics_are_written_as_redis_hashes():
    rows = [
        Row(metric_key="a", last_updated=None, total="1.00"),
        Row(metric_key="b", last_updated=None, total=None),
    ]
    redis = MagicMock()
    with patch.dict("sys.modules", redis=redis):
        mirror_to_redis(
            SimpleNamespace(foreachPartition=lambda write: write(rows)),
            "redis://cache.invalid",
        )
    pipeline = (
        redis.Redis.from_url.return_value.__enter__.return_value.pipeline.return_value
    )
    assert pipeline.mock_calls == [
        call.hset("a", mapping={"total": "1.00"}),
        call.execute(),
    ]


def test_each_dashboard_refresh_reads_a_new_redis_snapshot(spark, tmp_path):
    state_file = tmp_path / "store.json"
    stores = literal_table(
        spark, build_schema(store_name=TEXT), [("A",), ("A",), ("B",), ("C",), (None,)]
    )

    def connect():
        hashes = json.loads(state_file.read_text())
        keys = []
        pipeline = SimpleNamespace(
            hgetall=keys.append,
            execute=lambda: [hashes.get(key[-1], {}) for key in keys],
        )
        return nullcontext(SimpleNamespace(pipeline=lambda transaction: pipeline))

    state_file.write_text(
        json.dumps(
            {
                "A": {"total_sales_last_minute": "2.00"},
                "B": {"total_sales_last_minute": "2"},
            }
        )
    )
    first_snapshot = fetch_dashboard(stores, connect)
    state_file.write_text("{}")
    assert collect_sorted_rows(first_snapshot) == [
        ("A", "shown", 1, 2, "N/A", 2, 1),
        ("B", "no_total", None, None, None, 2, 1),
        ("C", "no_entry", None, None, None, 2, 1),
    ]
    assert {
        row[1:] for row in collect_sorted_rows(fetch_dashboard(stores, connect))
    } == {("no_entry", None, None, None, 0, 0)}
    with pytest.raises(ConnectionError, match="key-value store cannot be read"):
        fetch_dashboard(stores, redis_connection_factory("redis://cache.invalid"))
