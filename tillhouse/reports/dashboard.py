"""Metrics for the live dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.times import MINUTE, period_end, utc_date, format_utc_timestamp
from tillhouse.operators.ordering import with_running_sums
from tillhouse.plans.live import (
    filter_dashboard_lines,
    has_valid_total,
    metric_key,
    get_dashboard_entries,
)
from tillhouse.plans.sales import message_lines
from tillhouse.schemas import TOTAL
from tillhouse.sources.redis_mirror import ConnectionFactory, fetch_entries
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_messages, read_table, read_tables


def dashboard_kpis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the dashboard KPIs: total sales, active stores and the time of day of the last update.

    The result is empty if no known store has a valid entry.
    """
    entries = get_dashboard_entries(
        *read_tables(spark, tables, "live_metrics", "dim_stores")
    )
    time_of_day = F.substring_index(
        format_utc_timestamp(F.max("last_updated")), " ", -1
    )
    kpis = entries.agg(
        total("total_sales").alias("total_sales"),
        F.format_number(total("total_sales"), 2).alias("total_sales_text"),
        F.count("*").alias("active_stores"),
        F.coalesce(time_of_day, F.lit("N/A")).alias("last_update"),
    )
    return kpis.filter(F.col("active_stores") > 0)


def dashboard_store_ranking(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank known stores for the chart by latest one-minute total, descending, breaking ties by name.

    The live table has one row per store name regardless of sales volume, so a single-partition window is safe.
    """
    entries = get_dashboard_entries(
        *read_tables(spark, tables, "live_metrics", "dim_stores")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("total_sales"), "store_name"))
    return entries.select(rank.cast("long").alias("store_rank"), "*").orderBy(
        "store_rank"
    )


def fetch_dashboard(
    stores: DataFrame, connection_factory: ConnectionFactory
) -> DataFrame:
    """Build the dashboard from a single fresh read of the key-value store, with one row per known store name.

    ``status`` is ``shown``, ``no_total`` or ``no_entry``. Shown stores have a rank, total and timestamp, and every
    row includes the overall KPIs. As in :func:`dashboard_store_ranking`, ranking uses a single partition.
    """
    store_keys = (
        stores.select("store_name", metric_key("store_name")).dropna().distinct()
    )
    entries = store_keys.join(
        fetch_entries(store_keys, connection_factory, Scratch(stores.sparkSession)),
        "metric_key",
    )
    entries = entries.withColumn(
        "total_sales",
        F.when(has_valid_total(), F.col("total_sales_last_minute").try_cast(TOTAL)),
    )
    is_shown = F.col("total_sales").isNotNull()
    rank_window = Window.orderBy(F.desc("total_sales"), "store_name")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.select(
        "store_name",
        F.when(is_shown, "shown")
        .when(F.col("exists"), "no_total")
        .otherwise("no_entry")
        .alias("status"),
        F.when(is_shown, F.row_number().over(rank_window).cast("long")).alias(
            "store_rank"
        ),
        "total_sales",
        F.when(is_shown, F.coalesce("last_updated", F.lit("N/A"))).alias(
            "last_updated"
        ),
        zero_if_null(F.sum("total_sales").over(full_window)).alias("chain_sales"),
        F.count("total_sales").over(full_window).alias("active_stores"),
    )


def dashboard_kpi_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare the actual KPIs for each minute with sales to those the dashboard would have shown.

    The dashboard shows a store's last total until a newer one replaces it. To avoid forward-filling
    every store for every minute, this takes a running sum of the deltas between each store's totals.
    """
    lines = filter_dashboard_lines(
        message_lines(read_messages(spark, tables)),
        read_table(spark, tables, "dim_stores"),
    )
    prev_total = F.lag("sales").over(
        Window.partitionBy("store_name").orderBy("window_end")
    )
    minute_totals = Scratch(spark).stage(
        lines.groupBy(
            "store_name", period_end("sale_timestamp", MINUTE).alias("window_end")
        )
        .agg(total("line_item_total").alias("sales"))
        .withColumn("replaced", prev_total)
        .groupBy("window_end")
        .agg(
            total("sales").alias("minute_sales"),
            F.count("*").alias("minute_stores"),
            total(F.col("sales") - zero_if_null("replaced")).alias("shift"),
            F.count_if(F.col("replaced").isNull()).alias("newcomers"),
        )
    )
    running_sum_cols = {"shown_sales": "shift", "shown_stores": "newcomers"}
    return with_running_sums(
        minute_totals, utc_date("window_end"), ["window_end"], running_sum_cols
    ).select(
        "window_end",
        "minute_sales",
        "minute_stores",
        F.col("shown_sales").cast(TOTAL),
        "shown_stores",
    )
