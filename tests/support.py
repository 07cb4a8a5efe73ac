"""Helpers for comparing jobs with their SQL definitions and for building small input tables."""

import datetime as dt
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import TABLE_SCHEMAS


def sample_data_dir(scale: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the query result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}\nunexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
        )


def _rows_match(found: tuple, wanted: tuple) -> bool:
    return found == wanted or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(found, wanted)
    )


def utc_datetime(time: str, day: str = "2025-03-31") -> dt.datetime:
    """Build a UTC datetime from ISO time and date strings."""
    return dt.datetime.fromisoformat(f"{day}T{time}+00:00")


def append_parquet_file(
    data_dir: Path, table_name: str, rows: list[tuple] | pa.Table
) -> None:
    """Append one Parquet file to a table, simulating a producer writing between streaming runs."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{part_number:04}.parquet")


def make_sale_payload(
    transaction, time, store=1, customer="card-1", products=((10, 1, 1.0),), **overrides
) -> bytes:
    """Build a synthetic sale's JSON payload. A time without a date uses the :func:`utc_datetime` default date."""
    payload = {
        "transaction_id": transaction,
        "timestamp_utc": f"2025-03-31T{time}" if time and time[2] == ":" else time,
        "store_id": store,
        "customer_id": customer,
        "products": [
            line and dict(zip(("product_id", "quantity", "unit_price"), line))
            for line in products
        ],
    }
    return json.dumps(payload | overrides).encode()


def list_parquet_files(root_dir: Path) -> set[Path]:
    """Recursively list all Parquet files under ``root_dir``."""
    return {path for path in Path(root_dir).rglob("*.parquet") if path.is_file()}


def append_messages(
    data_dir: Path,
    first_offset: int,
    *payloads: bytes | None,
    arrived: str = "12:00:00",
) -> None:
    """Append payloads to ``till_messages`` with consecutive offsets."""
    append_parquet_file(
        data_dir,
        "till_messages",
        [
            (first_offset + n, utc_datetime(arrived), payload)
            for n, payload in enumerate(payloads)
        ],
    )


def make_silver_row(
    transaction, product=10, time=None, store=1, customer="card-1", amount="1.00"
) -> tuple:
    """Build a synthetic line item with quantity 1. ``time`` defaults to noon on the :func:`utc_datetime` default date."""
    price = Decimal(amount) if abs(Decimal(amount)) < 10**8 else None
    sale_time = time or utc_datetime("12:00:00")
    return (
        transaction,
        sale_time,
        store,
        None,
        None,
        customer,
        product,
        None,
        None,
        1,
        price,
        Decimal(amount),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle bytes and records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteBytes() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )
