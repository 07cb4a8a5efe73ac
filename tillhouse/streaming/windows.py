"""Event-time window aggregations that use a watermark to bound state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import DAY, MICROS_PER_SECOND, period_number
from tillhouse.plans.lateness import ALLOWED_LATENESS_MINUTES

WATERMARK_DELAY = f"{ALLOWED_LATENESS_MINUTES} minutes"


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_duration: str,
    slide_duration: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate rows with a non-null ``sale_timestamp`` by ``window_start``, ``window_end`` and ``keys``.

    Once the maximum event time is ``lateness`` past a window's end, that window's state is evicted and
    further rows for it are dropped. The slide duration must divide a day evenly.

    Spark's watermark starts at the epoch, so pre-epoch timestamps (from a reset till clock) would be late even in
    the first batch. They are shifted forward by whole days, and their window bounds are shifted back afterwards.
    """
    shift_days = F.greatest(-period_number("sale_timestamp", DAY), F.lit(0))
    watermarked = (
        df.filter(F.col("sale_timestamp").isNotNull())
        .withColumn("_shift", shift_days * (DAY * MICROS_PER_SECOND))
        .withColumn(
            "sale_timestamp",
            F.timestamp_micros(F.unix_micros("sale_timestamp") + F.col("_shift")),
        )
        .withWatermark("sale_timestamp", lateness)
    )
    aggregated = watermarked.groupBy(
        F.window("sale_timestamp", window_duration, slide_duration), "_shift", *keys
    ).agg(*aggregates)
    bounds = [
        F.timestamp_micros(F.unix_micros(f"window.{bound}") - F.col("_shift")).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    ]
    return aggregated.select(*bounds, "*").drop("window", "_shift")


def aggregate_minute_totals(
    lines: DataFrame, *keys: str, lateness: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute ``total_sales`` per one-minute window and ``keys``."""
    return aggregate_by_window(
        lines,
        keys,
        [total("line_item_total").alias("total_sales")],
        "1 minute",
        lateness=lateness,
    )
