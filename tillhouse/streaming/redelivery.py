"""Deduplicated one-minute totals that count each sale once, even if the topic redelivers it."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import MINUTE, period_start
from tillhouse.operators.lookups import prefilter_by_keys, build_time_range_filter
from tillhouse.plans.sales import sum_line_amounts, parse_sales, prune_sale_schema
from tillhouse.schemas import LONG, TEXT, TIME, TOTAL, build_schema
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, stream_messages
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.sums import add_to_totals
from tillhouse.streaming.windows import WATERMARK_DELAY

# ``priced_sales`` distinguishes a true zero total from one whose amounts have all been retracted.
TOTALS_SCHEMA = build_schema(
    window_start=TIME,
    store_id=LONG,
    line_count=LONG,
    total_sales=TOTAL,
    priced_sales=LONG,
)

_TRACKED_MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG,
    batch_time=TIME,
    window_start=TIME,
    store_id=LONG,
    lines=LONG,
    amount=TOTAL,
)


def deduplicated_totals_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    remember: dt.timedelta | None = None,
) -> DataFrame:
    """Maintain line counts and sales per minute and store, counting only each transaction's lowest-offset message.

    Messages without a transaction id are always counted and use no state. Seen ids are held in the state store,
    so the cost of a batch does not grow over time. A counted message is looked up and retracted only if a lower
    offset arrives in a later batch. Ids are retained indefinitely unless ``remember`` sets the maximum delay
    between a message's arrival and its redelivery; state is then evicted after twice that duration.
    """
    with StreamJob(spark, "deduplicated-totals", output, interval) as job:
        totals = UpsertTable(
            spark,
            job.path("deduplicated_totals"),
            TOTALS_SCHEMA,
            ["window_start", "store_id"],
        )
        schema = build_schema(transaction_id=TEXT, message=_TRACKED_MESSAGE_SCHEMA)
        counted_messages = UpsertTable(
            spark, job.path("counted_messages"), schema, ["transaction_id"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(spark) as scratch:
                deduplicated = _deduplicate_deliveries(
                    _merge_sale_windows(batch_df) if remember else batch_df,
                    counted_messages,
                    batch_id,
                    scratch,
                )
                counted_messages.upsert(
                    deduplicated.dropna(subset="transaction_id"), batch_id
                )
                deltas = deduplicated.select(
                    F.inline(
                        F.array(
                            _totals_delta("message", 1), _totals_delta("replaced", -1)
                        )
                    )
                )
                deltas = deltas.filter("window_start IS NOT NULL AND line_count != 0")
                add_to_totals(
                    totals,
                    deltas,
                    batch_id,
                    build_time_range_filter(deltas, "window_start"),
                    F.col("line_count") == 0,
                )

        job.each_batch(
            _track_deliveries(stream_messages(spark, tables), remember),
            "deduplicated_totals",
            process_batch,
        )
    total_or_null = F.when(F.col("priced_sales") > 0, F.col("total_sales"))
    return totals.read().withColumn("total_sales", total_or_null).drop("priced_sales")


def _track_deliveries(messages: DataFrame, remember: dt.timedelta | None) -> DataFrame:
    """Return each sale's lowest-offset message and the timestamps of the first and last batch containing the sale.

    Uses an aggregation because ``dropDuplicates`` would keep whichever message it sees first in a batch.
    """
    sales = parse_sales(
        messages,
        prune_sale_schema("transaction_id", "timestamp_utc", "store_id", "products"),
    )
    message = F.struct(
        "msg_offset",
        # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
        F.current_timestamp(),
        period_start("sale_timestamp", MINUTE),
        "store_id",
        F.array_size("products"),
        sum_line_amounts(F.col("products")),
    )
    sales = sales.select(
        "transaction_id",
        "arrived_at",
        message.cast(_TRACKED_MESSAGE_SCHEMA).alias("message"),
    )
    sales_with_id = sales.dropna(subset="transaction_id")
    group_keys = ["transaction_id"]
    if remember:
        # Each message falls into two sliding windows; the earlier one looks back at least ``remember``.
        retention_seconds = int(remember.total_seconds())
        sales_with_id = sales_with_id.withWatermark("arrived_at", WATERMARK_DELAY)
        group_keys.append(
            F.window(
                "arrived_at",
                f"{2 * retention_seconds} seconds",
                f"{retention_seconds} seconds",
            )
        )
    batch_time = F.col("message.batch_time")
    tracked_sales = sales_with_id.groupBy(*group_keys).agg(
        F.min("message").alias("message"),
        F.min(batch_time).alias("first_batch"),
        F.max(batch_time).alias("last_batch"),
    )
    sales_without_id = sales.filter("transaction_id IS NULL").select(
        "transaction_id", "message", batch_time, batch_time
    )
    return tracked_sales.drop("window").union(sales_without_id)


def _merge_sale_windows(deliveries: DataFrame) -> DataFrame:
    """Merge the rows from each sale's two sliding windows into one."""
    by_transaction = deliveries.dropna(subset="transaction_id").groupBy(
        "transaction_id"
    )
    merged = by_transaction.agg(
        F.min("message"), F.min("first_batch"), F.max("last_batch")
    )
    return deliveries.filter("transaction_id IS NULL").union(merged)


def _deduplicate_deliveries(
    deliveries: DataFrame,
    counted_messages: UpsertTable,
    batch_id: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each ``message`` to count from this batch, with the previously counted one it ``replaced``, if any."""
    candidates = deliveries.filter("message.batch_time = last_batch")
    replacements = candidates.filter("first_batch != last_batch")
    new_sales = candidates.filter("first_batch = last_batch").withColumn(
        "replaced", F.lit(None).cast(_TRACKED_MESSAGE_SCHEMA)
    )
    if not (replacement_count := replacements.count()):
        return new_sales
    existing = counted_messages.read(
        batch_id,
        lambda df: prefilter_by_keys(
            df, replacements, ["transaction_id"], replacement_count
        ),
    )
    matched = replacements.join(
        existing.withColumnRenamed("message", "replaced"), "transaction_id"
    )
    return new_sales.unionByName(
        scratch.stage(matched.filter("message.msg_offset < replaced.msg_offset"))
    )


def _totals_delta(message_column: str, sign: int) -> Column:
    """Build the delta to the totals from adding (``sign=1``) or retracting (``sign=-1``) a message."""
    sale = F.col(message_column)
    measures = sale["lines"], sale["amount"], sale["amount"].isNotNull().cast("int")
    return F.struct(
        sale["window_start"],
        sale["store_id"],
        *[measure * sign for measure in measures],
    ).cast(TOTALS_SCHEMA)
