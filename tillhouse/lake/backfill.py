"""Batch backfill jobs that recompute streaming outputs from the upstream layer.

Each job writes to ``output`` (a new folder by default); a rerun overwrites the previous result.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import MINUTE, period_end, period_start
from tillhouse.plans.catalogue import get_current_products
from tillhouse.plans.sales import message_lines, with_product, with_store
from tillhouse.schemas import DATE, SILVER_SCHEMA, extend_schema
from tillhouse.sources.batches import WHOLE, BatchTable, SnapshotTable
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import (
    Tables,
    read_table,
    read_tables,
    repartition_for_parsing,
)
from tillhouse.streaming.layers import archive_messages


def silver_rebuild_from_archive(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Rebuild silver from the raw message archive using the current product catalogue, e.g. after a parsing fix.

    The archive in ``output`` is updated first. If ``first_day`` or ``last_day`` is set, only the arrival date
    partitions in that range are read and replaced. Returns the full ``silver_rebuilt`` table.
    """
    output_folder = resolve_output_folder(spark, "rebuild", output)
    messages = archive_messages(spark, tables, output_folder)
    range_label = (
        f"{first_day or ''}_{last_day or ''}" if first_day or last_day else WHOLE
    )
    stores, products, product_changes = read_tables(
        spark, tables, "dim_stores", "dim_products", "product_changes"
    )
    rebuilt_table = BatchTable(
        spark,
        f"{output_folder}/silver_rebuilt",
        extend_schema(SILVER_SCHEMA, arrival_date=DATE),
        ["arrival_date"],
    )
    with Scratch(spark) as scratch:
        lines = message_lines(
            repartition_for_parsing(messages.filter(_in_backfill_range(range_label))),
            ["arrival_date"],
        )
        lines_with_store = with_store(lines, stores, "store_name", "city")
        current_products = scratch.stage(
            get_current_products(products, product_changes)
        )
        rebuilt_table.write(
            with_product(
                lines_with_store, current_products, "product_name", "category"
            ),
            label=range_label,
        )
    batches = list(rebuilt_table.batches())
    silver = rebuilt_table.scan(batches)
    for batch in batches:
        silver = silver.filter(
            (F.col("batch") >= batch.number) | ~_in_backfill_range(batch.label)
        )
    return silver.select(*SILVER_SCHEMA.names)


def _in_backfill_range(range_label: str) -> Column:
    """Return a predicate for rows whose ``arrival_date`` is in the inclusive range encoded in ``range_label``."""
    first_day, last_day = ("", "") if range_label == WHOLE else range_label.split("_")
    arrival_date = F.col("arrival_date")
    return (arrival_date >= first_day if first_day else F.lit(True)) & (
        arrival_date <= last_day if last_day else F.lit(True)
    )


def minute_totals_backfill(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Recompute one-minute sales totals per store over all of silver, including late data the stream dropped.

    As in the streaming job, duplicates are included and stores are grouped by the name and city on each line item.
    Writes and returns ``minute_totals_history``.
    """
    window_start = period_start("sale_timestamp", MINUTE)
    window_end = period_end("sale_timestamp", MINUTE)
    totals = (
        read_table(spark, tables, "silver_sales")
        .filter(F.col("sale_timestamp").isNotNull())
        .groupBy(
            window_start.alias("window_start"),
            window_end.alias("window_end"),
            "store_name",
            "city",
        )
        .agg(total("line_item_total").alias("total_sales"))
    )
    history_table = SnapshotTable(
        spark,
        f"{resolve_output_folder(spark, 'backfill', output)}/minute_totals_history",
        totals.schema,
    )
    history_table.write(totals)
    return history_table.read()
