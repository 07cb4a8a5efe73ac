"""Audits of late-arriving sales and ingestion latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_end,
)
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.plans.lateness import is_late, trigger_time, with_max_event_time
from tillhouse.plans.sales import message_lines, parse_sales, prune_sale_schema
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_messages

_MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND


def late_lines_audit(
    spark: SparkSession, tables: Tables, *, allowed_minutes: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Report the line count and amount that each lateness threshold would drop from each store's live totals.

    Messages arriving in the same minute form one micro-batch. A line is late if its one-minute window ended
    at least the threshold before the maximum event time of all earlier batches. Lines are pre-aggregated by
    batch, window and store, so the log is parsed once and later steps do not grow with sales volume.
    """
    lines = message_lines(read_messages(spark, tables), keep=["arrived_at"]).dropna(
        subset="sale_timestamp"
    )
    window_totals = Scratch(spark).stage(
        lines.groupBy(
            trigger_time(),
            period_end("sale_timestamp", MINUTE).alias("window_end"),
            "store_id",
        ).agg(
            F.count("*").alias("lines"),
            F.sum("line_item_total").alias("amount"),
            F.max("sale_timestamp").alias("newest"),
        )
    )
    is_late_window = is_late("window_end", F.col("allowed_minutes"))
    return (
        with_max_event_time(window_totals, "newest")
        .withColumn("allowed_minutes", F.explode(F.lit(list(allowed_minutes))))
        .groupBy("allowed_minutes", "store_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(is_late_window, F.col("lines")).otherwise(0)).alias(
                "late_lines"
            ),
            sum_or_zero(F.when(is_late_window, F.col("amount"))).alias("late_amount"),
        )
    )


def arrival_delay_by_store(
    spark: SparkSession, tables: Tables, *, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the sale-to-arrival delay per store, in microseconds.

    Also report the maximum delay and the counts of negative delays (clock skew) and delays over ten minutes.
    """
    sales = parse_sales(
        read_messages(spark, tables), prune_sale_schema("timestamp_utc", "store_id")
    )
    raw_delays = sales.select(
        "store_id", micros_between("sale_timestamp", "arrived_at").alias("delay")
    )
    delays = Scratch(spark).stage(raw_delays.filter(F.col("delay").isNotNull()))
    percentiles = exact_percentiles(
        delays, "store_id", "delay", percents
    ).withColumnRenamed("delay", "found")
    return (
        delays.unionByName(percentiles, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(
            F.count("delay").alias("message_count"),
            *[
                F.max(F.when(F.col("percent") == p, F.col("found"))).alias(f"p{p}_us")
                for p in percents
            ],
            F.max("delay").alias("max_us"),
            F.count_if(F.col("delay") < 0).alias("ahead_count"),
            F.count_if(F.col("delay") > 10 * _MICROS_PER_MINUTE).alias(
                "over_ten_minutes"
            ),
        )
    )
