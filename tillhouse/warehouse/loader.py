"""Idempotent loading of silver lines into a warehouse.

A load is not atomic across tables, and does not need to be. Dates and customers are written before the
facts that reference them, and every step appends only keys missing from its table. Rerunning a load that
failed at any point completes it, and rerunning a successful load is a no-op.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookups import prefilter_by_keys, find_missing_rows
from tillhouse.plans.catalogue import get_current_products
from tillhouse.plans.facts import (
    get_accepted_facts,
    to_fact_columns,
    build_customer_dimension,
    build_date_dimension,
    deduplicate_lines,
    deduplicate_lines_by_sale,
    reuse_sale_partitioning,
    filter_rejected,
    with_loaded_flag,
    with_reject_reason,
)
from tillhouse.schemas import (
    FACT_KEY,
    PRIMARY_KEYS,
    REJECTED_LINE_SCHEMA,
    SILVER_SCHEMA,
    STAR_SCHEMAS,
)
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.catalog import CatalogWarehouse
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, empty_table, read_silver_since, read_table
from tillhouse.sources.warehouse import ParquetWarehouse, Warehouse

# Default join date for new customers, fixed so reruns are deterministic. Jobs accept another date, or None for today.
LOAD_DATE = dt.date(2025, 4, 2)

LOADED_TABLES = ("dim_date", "dim_customers", "fact_sales")

_READ_FAILURES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CountedRows:
    """A staged DataFrame and its row count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ValidatedLines:
    """Silver lines, validated once and reused by every step of a load."""

    sightings: CountedRows
    """``sale_timestamp`` and ``customer_id`` of every line, used to build the dimensions."""
    rejects: CountedRows
    """Lines that violate a constraint, with the rejection ``reason``."""
    new_facts: CountedRows
    """Valid lines converted to facts, excluding those already loaded."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of the rows a load read and wrote. If the load was skipped, ``skipped`` holds the reason."""

    inserted: dict[str, CountedRows]
    rows_read: int = 0
    rows_kept: int = 0
    rows_rejected: int = 0
    skipped: str | None = None
    unreadable: bool = False

    def __str__(self) -> str:
        if self.skipped:
            return f"nothing loaded: {self.skipped}"
        inserted = ", ".join(
            f"{name} {increment.count}" for name, increment in self.inserted.items()
        )
        return f"{self.rows_read} rows read, {self.rows_kept} kept, {self.rows_rejected} rejected; inserted: {inserted}"


def open_gold(
    spark: SparkSession, tables: Tables, job_name: str, output: str | None
) -> tuple[ParquetWarehouse, BatchTable]:
    """Return a job's copy of the warehouse in ``tables`` and its quarantine table for rejected lines."""
    folder = resolve_output_folder(spark, job_name, output)
    return ParquetWarehouse(spark, f"{folder}/gold", base=tables), open_line_quarantine(
        spark, folder
    )


def open_line_quarantine(spark: SparkSession, folder: str) -> BatchTable:
    """Return the quarantine table for rejected silver lines in an output folder."""
    return BatchTable(spark, f"{folder}/rejected_lines", REJECTED_LINE_SCHEMA)


def load_gold(
    spark: SparkSession,
    tables: Tables,
    warehouse: Warehouse,
    quarantine: BatchTable,
    load_date: dt.date | None = None,
    since: dt.date | None = None,
    scratch: Scratch | None = None,
) -> LoadReport:
    """Deduplicate ``silver_sales``, then append its new dates, customers and facts, in that order.

    Lines that violate a constraint are quarantined. If silver is empty or unreadable, nothing is written
    and the report gives the reason. If ``since`` is set, only lines sold on or after that UTC date are read.
    The report's rows are staged in ``scratch``, which by default lasts for the lifetime of the application.
    """
    try:
        silver = (
            read_silver_since(spark, tables, since)
            if since
            else read_table(spark, tables, "silver_sales")
        )
        rows_read = silver.count()
    except (PySparkException, Py4JJavaError) as error:
        causes = [
            line
            for line in str(error).splitlines()
            if any(code in line for code in _READ_FAILURES)
        ]
        if not causes:
            raise
        return _report_skipped_load(
            spark, f"silver is unreadable: {causes[0].lstrip(': ')}", unreadable=True
        )
    if not rows_read:
        return _report_skipped_load(
            spark, f"silver has no sale since {since}" if since else "silver is empty"
        )

    scratch = scratch or Scratch(spark)
    loaded_keys = get_loaded_keys(warehouse.read("fact_sales"), silver, rows_read)
    # Facts bucketed by their full key avoid a shuffle only if the lines are partitioned the same way.
    deduplicated = (
        deduplicate_lines(silver)
        if isinstance(warehouse, CatalogWarehouse)
        else deduplicate_lines_by_sale(silver)
    )
    validated = validate_lines(deduplicated, loaded_keys, warehouse, scratch)
    inserted = load_dimensions(validated.sightings.rows, warehouse, load_date, scratch)
    inserted["fact_sales"] = load_facts(validated, warehouse, quarantine)
    report = LoadReport(
        inserted, rows_read, validated.sightings.count, validated.rejects.count
    )
    log.info("%s", report)
    return report


def get_loaded_keys(
    facts: DataFrame,
    silver: DataFrame,
    silver_count: int,
    key_columns: Sequence[str] = FACT_KEY,
) -> DataFrame:
    """Return the distinct fact keys that could match the silver rows, reading only the key columns."""
    keys = prefilter_by_keys(
        facts.select(*key_columns), to_fact_columns(silver), key_columns, silver_count
    )
    return keys if tuple(key_columns) == FACT_KEY else keys.distinct()


def validate_lines(
    lines: DataFrame, loaded_keys: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> ValidatedLines:
    """Validate deduplicated lines against ``loaded_keys`` and the warehouse's constraints in a single pass.

    The lines are already partitioned by sale or key, so joining the loaded keys does not shuffle them again.
    The results are staged, so a retried task never reads a table that is being written.
    Most lines were loaded by earlier runs; only their timestamp and customer ID are staged.
    """
    stores = warehouse.read("dim_stores")
    products = warehouse.read("dim_products")
    dimension_columns = ["sale_timestamp", "customer_id"]
    is_valid = F.col("reason").isNull()
    is_loaded = F.col("loaded")
    null_if_loaded = {
        name: F.when(~(is_valid & is_loaded), F.col(name))
        for name in SILVER_SCHEMA.names
        if name not in dimension_columns
    }
    with reuse_sale_partitioning(lines.sparkSession):
        validated = with_reject_reason(
            with_loaded_flag(lines, loaded_keys), stores, products
        )
        staged, (total_count, rejected_count, new_count) = scratch.stage_measured(
            validated.withColumns(null_if_loaded),
            F.array(F.count("*"), F.count("reason"), F.count_if(is_valid & ~is_loaded)),
        )
    return ValidatedLines(
        CountedRows(staged.select(*dimension_columns), total_count),
        CountedRows(filter_rejected(staged).drop("loaded"), rejected_count),
        CountedRows(get_accepted_facts(staged.filter(~is_loaded)), new_count),
    )


def load_dimensions(
    lines: DataFrame, warehouse: Warehouse, load_date: dt.date | None, scratch: Scratch
) -> dict[str, CountedRows]:
    """Append new dates and then new customers from all lines, including rejected ones."""
    candidates = {
        "dim_date": build_date_dimension(lines),
        "dim_customers": build_customer_dimension(lines, load_date),
    }
    return {
        name: append_missing(warehouse, name, df, scratch)
        for name, df in candidates.items()
    }


def load_facts(
    validated: ValidatedLines, warehouse: Warehouse, quarantine: BatchTable
) -> CountedRows:
    """Quarantine the rejected lines and append the new facts."""
    quarantine_rejects(validated, quarantine)
    return append_new(warehouse, "fact_sales", validated.new_facts)


def append_missing(
    warehouse: Warehouse, table_name: str, df: DataFrame, scratch: Scratch
) -> CountedRows:
    """Append the rows whose primary key is not yet in the table. ``df`` must have one row per key."""
    missing_rows = find_missing_rows(
        df, warehouse.read(table_name), PRIMARY_KEYS[table_name]
    )
    return append_new(
        warehouse, table_name, CountedRows(*scratch.stage_counted(missing_rows))
    )


def append_new(
    warehouse: Warehouse, table_name: str, new_rows: CountedRows
) -> CountedRows:
    """Append rows known to be new and log their count, skipping the write if there are none."""
    if new_rows.count:
        warehouse.append(table_name, new_rows.rows)
    log.info("%s: %d rows inserted", table_name, new_rows.count)
    return new_rows


def update_products(warehouse: ParquetWarehouse, changes: DataFrame) -> None:
    """Apply valid catalogue changes to the product dimension, skipping the write if nothing changes."""
    existing_products = warehouse.read("dim_products")
    updated_products = get_current_products(existing_products, changes)
    if not updated_products.subtract(existing_products).isEmpty():
        warehouse.replace("dim_products", updated_products)


def quarantine_rejects(validated: ValidatedLines, quarantine: BatchTable) -> None:
    """Append the rejected lines that are not already in the quarantine table."""
    if not validated.rejects.count:
        return
    rejects = validated.rejects.rows
    if quarantine.exists():
        rejects = rejects.subtract(quarantine.read())
        if rejects.isEmpty():
            return
    quarantine.write(rejects)


def _report_skipped_load(
    spark: SparkSession, reason: str, unreadable: bool = False
) -> LoadReport:
    empty_inserts = {
        name: CountedRows(empty_table(spark, STAR_SCHEMAS[name]), 0)
        for name in LOADED_TABLES
    }
    report = LoadReport(empty_inserts, skipped=reason, unreadable=unreadable)
    log.warning("%s", report)
    return report
