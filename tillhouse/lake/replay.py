"""Rebuild sale messages from silver line items to replay history that the topic no longer retains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import MICROS_PER_SECOND, format_utc_timestamp
from tillhouse.models.metrics import report_metrics
from tillhouse.plans.facts import deduplicate_lines
from tillhouse.plans.sales import parse_sales
from tillhouse.schemas import MESSAGE_SCHEMA, PRICE, SALE_SCHEMA, SALE_PRODUCT_SCHEMA
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.catalog import Publisher
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, read_table

_SALE_KEY = ("transaction_id", "sale_timestamp", "store_id", "customer_id")


def silver_replay_messages(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write deduplicated silver as a JSON message log and return the line items parsed back from it.

    A rerun overwrites the log. Messages are ordered by sale time, which is also their arrival time, so a replay
    has no late data. Streams can use :func:`replay_folder` as their ``till_messages`` source, and SQL can query
    ``replayed_messages`` in ``database``. The reported ``metrics`` are the number of messages written and the
    number of rows dropped as duplicates or for a missing transaction id.
    """
    output_folder = resolve_output_folder(spark, "replay", output)
    silver = read_table(spark, tables, "silver_sales")
    log_table = _replay_log(spark, output_folder)
    with Scratch(spark) as scratch:
        messages = to_sale_messages(
            deduplicate_lines(silver.dropna(subset="transaction_id"))
        )
        messages, (message_count, lines) = scratch.stage_measured(
            messages, F.array(F.count("*"), F.sum("lines"))
        )
        log_table.write(
            messages.orderBy("arrived_at", "value").withColumn(
                "msg_offset", F.monotonically_increasing_id()
            )
        )
    report_metrics(
        spark,
        output_folder,
        {
            "messages_written": message_count,
            "rows_left_out": silver.count() - (lines or 0),
        },
    )
    parsed_sales = parse_sales(
        Publisher(spark, output_folder, database).publish(log_table)
    )
    lines = parsed_sales.select(
        *_SALE_KEY, "total_amount", F.posexplode("products").alias("place", "product")
    )
    return lines.select(
        *_SALE_KEY,
        "total_amount",
        (F.col("place") + 1).alias("line_number"),
        "product.*",
    )


def replay_folder(spark: SparkSession, output: str) -> str:
    """Return the message folder written by the latest run under ``output``."""
    return next(_replay_log(spark, output).batches()).folder


def to_sale_messages(lines: DataFrame) -> DataFrame:
    """Aggregate line items into one message per sale, with ``arrived_at``, a JSON ``value`` and a ``lines`` count.

    Products must be unique within each sale.
    """
    sortable_product = F.struct(
        F.isnull("product_id"), F.struct(*SALE_PRODUCT_SCHEMA.names).alias("product")
    )
    sales = lines.groupBy(*_SALE_KEY).agg(
        F.sort_array(F.collect_list(sortable_product))["product"].alias("products"),
        F.sum(F.col("quantity") * F.col("unit_price"))
        .try_cast(PRICE)
        .alias("total_amount"),
    )
    micros_suffix = F.format_string(
        ".%06dZ", F.pmod(F.unix_micros("sale_timestamp"), F.lit(MICROS_PER_SECOND))
    )
    sales_with_timestamp = sales.withColumn(
        "timestamp_utc",
        F.concat(
            F.translate(format_utc_timestamp("sale_timestamp"), " ", "T"), micros_suffix
        ),
    )
    return sales_with_timestamp.select(
        F.coalesce("sale_timestamp", F.timestamp_seconds(F.lit(0))).alias("arrived_at"),
        F.to_json(F.struct(*SALE_SCHEMA.names), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value"),
        F.size("products").alias("lines"),
    )


def _replay_log(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/replayed_messages", MESSAGE_SCHEMA)
