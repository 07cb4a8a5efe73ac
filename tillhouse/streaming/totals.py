"""Running totals over event-time windows.

Spark partially aggregates each batch before the shuffle, so a skewed store, category or city sends one row per
window and task to the state store. See :mod:`tillhouse.streaming.runner` for ``output`` and ``interval``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import HOUR, MINUTE, period_end, period_start
from tillhouse.operators.lookups import build_time_range_filter
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.plans.lateness import is_late, trigger_time, with_max_event_time
from tillhouse.plans.sales import (
    message_lines,
    parse_sales,
    prune_sale_schema,
    with_product,
    with_store,
)
from tillhouse.schemas import BRONZE_SCHEMA, INT, LONG, TEXT, TIME, TOTAL, build_schema
from tillhouse.sources.batches import SnapshotTable, UpsertTable
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_table, stream_messages
from tillhouse.streaming.replay import EVENING, MIDDAY, replay_deliveries
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.sums import add_to_totals
from tillhouse.streaming.windows import (
    WATERMARK_DELAY,
    aggregate_minute_totals,
    aggregate_by_window,
)

STORE_MINUTE_KEY = ("window_start", "store_name", "city")

CHANGE_FEED_SCHEMA = build_schema(
    trigger_time=TIME,
    window_start=TIME,
    window_end=TIME,
    store_name=TEXT,
    city=TEXT,
    total_sales=TOTAL,
    previous_total=TOTAL,
)

PRODUCT_HOUR_SCHEMA = build_schema(
    hour_start=TIME, product_id=LONG, units=LONG, amount=TOTAL
)

LEADERBOARD_SCHEMA = build_schema(
    hour_start=TIME,
    product_rank=INT,
    product_id=LONG,
    product_name=TEXT,
    units=LONG,
    amount=TOTAL,
)


def aggregate_store_minute_totals(messages: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate streaming or batch messages into ``total_sales`` per minute, store name and city."""
    return aggregate_minute_totals(
        with_store(message_lines(messages), stores, "store_name", "city"),
        "store_name",
        "city",
    )


def store_minute_totals_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return sales totals per minute, store name and city, including open windows."""
    with StreamJob(spark, "minute-totals", output, interval) as job:
        totals = aggregate_store_minute_totals(
            stream_messages(spark, tables), job.freeze(tables, "dim_stores")
        )
        totals_table = job.upsert(totals, "minute_totals", STORE_MINUTE_KEY)
    return totals_table.read()


def live_totals_update_feed(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish new or changed one-minute store totals every 60 seconds.

    Returns the change feed, where each row has its ``trigger_time`` and the ``previous_total`` it replaces. A message
    is assigned to the trigger at the end of its arrival minute, or to the next unpublished trigger. As in the live
    totals, lines may be up to ten minutes late. A backlog whose triggers are all computed in a single batch therefore
    produces the same feed as a continuously running job.
    """
    with StreamJob(spark, "totals-feed", output, interval) as job:
        feed_table = UpsertTable(
            spark,
            job.path("totals_feed"),
            CHANGE_FEED_SCHEMA,
            [*STORE_MINUTE_KEY, "trigger_time"],
        )
        progress_table = SnapshotTable(
            spark,
            job.path("feed_progress"),
            build_schema(last_trigger=LONG, newest_sale=LONG),
        )

        def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
            last_progress = progress_table.read(batch_id).first() or (None, None)
            last_trigger, max_event_time = (
                F.timestamp_micros(F.lit(micros).cast(LONG)) for micros in last_progress
            )
            trigger = F.greatest(
                trigger_time(), period_end(last_trigger, MINUTE)
            ).alias("trigger_time")
            window_start = period_start("sale_timestamp", MINUTE).alias("window_start")
            aggregates = total("line_item_total").alias("amount"), F.max(
                "sale_timestamp"
            ).alias("newest")
            with Scratch(spark) as scratch:
                deltas = scratch.stage(
                    batch_df.groupBy(trigger, window_start, "store_name", "city").agg(
                        *aggregates
                    )
                )
                with_event_time = with_max_event_time(deltas, "newest").withColumn(
                    "clock", F.greatest("clock", max_event_time)
                )
                published = feed_table.read(
                    batch_id,
                    lambda df: df.filter(
                        build_time_range_filter(deltas, "window_start")
                    ),
                )
                on_time_deltas = with_event_time.filter(
                    ~is_late(period_end("window_start", MINUTE))
                )
                feed_table.upsert(
                    _build_change_feed(on_time_deltas, published), batch_id
                )
                high_water_marks = F.max("trigger_time"), F.greatest(
                    F.max("newest"), max_event_time
                )
                progress_table.write(
                    deltas.agg(*map(F.unix_micros, high_water_marks)).toDF(
                        *progress_table.schema.names
                    ),
                    batch_id,
                )

        lines = message_lines(stream_messages(spark, tables), ["arrived_at"]).dropna(
            subset="sale_timestamp"
        )
        enriched_lines = with_store(
            lines, job.freeze(tables, "dim_stores"), "store_name", "city"
        )
        feed_input = enriched_lines.select(
            "arrived_at", "sale_timestamp", "store_name", "city", "line_item_total"
        )
        job.each_batch(feed_input, "totals_feed", publish_changes)
    return feed_table.read()


def _build_change_feed(deltas: DataFrame, published: DataFrame) -> DataFrame:
    """Build change feed rows from the ``amount`` that each trigger adds to each one-minute store total."""
    latest_published = top_n_per_group(
        published, STORE_MINUTE_KEY, [F.desc("trigger_time")], 1, "published"
    )
    combined = deltas.unionByName(
        latest_published.withColumnRenamed("total_sales", "amount"),
        allowMissingColumns=True,
    )
    history_window = Window.partitionBy(*STORE_MINUTE_KEY).orderBy("trigger_time")
    return (
        combined.withColumn(
            "total_sales", F.sum("amount").over(history_window).cast(TOTAL)
        )
        .withColumns(
            {
                "previous_total": F.lag("total_sales").over(history_window),
                "step": F.row_number().over(history_window),
            }
        )
        .filter(
            "published IS NULL AND (step = 1 OR total_sales IS DISTINCT FROM previous_total)"
        )
        .withColumn("window_end", period_end("window_start", MINUTE))
    )


def late_lines_dropped_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    cuts: Sequence[str] = (MIDDAY, EVENING),
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Replay a message log in batches split at ``cuts`` and report what the watermark drops.

    Bronze keeps every line, while the totals ignore lines whose window has closed. Returns, per minute,
    store name and city, the bronze line count alongside the line count and sales included in the totals.
    """
    job = StreamJob(spark, "late-lines", output, None)
    # The returned DataFrame also reads this staged copy, so it must outlive the job.
    stores = Scratch(spark).stage(read_table(spark, tables, "dim_stores"))
    aggregates = [
        F.count("*").alias("counted_lines"),
        total("line_item_total").alias("total_sales"),
    ]
    for _, messages in replay_deliveries(job, tables, cuts):
        with job:
            job.append_files(message_lines(messages), "bronze")
            enriched_lines = with_store(
                job.follow_files("bronze", BRONZE_SCHEMA), stores, "store_name", "city"
            )
            totals = aggregate_by_window(
                enriched_lines,
                ["store_name", "city"],
                aggregates,
                "1 minute",
                lateness=lateness,
            )
            totals_table = job.upsert(totals, "counted_totals", STORE_MINUTE_KEY)

    bronze = with_store(
        job.read_files("bronze", BRONZE_SCHEMA), stores, "store_name", "city"
    )
    bronze_lines = bronze.filter(F.col("sale_timestamp").isNotNull()).select(
        period_start("sale_timestamp", MINUTE).alias("window_start"),
        "store_name",
        "city",
        F.lit(1).alias("line"),
    )
    return (
        bronze_lines.unionByName(totals_table.read(), allowMissingColumns=True)
        .groupBy(*STORE_MINUTE_KEY)
        .agg(
            F.count("line").alias("bronze_lines"),
            F.coalesce(F.sum("counted_lines"), F.lit(0)).alias("counted_lines"),
            total("total_sales").alias("total_sales"),
        )
    )


def category_sliding_sales_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain line count, units and amount per category over 15-minute windows sliding every 5 minutes."""
    aggregates = [
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        total("line_item_total").alias("amount"),
    ]
    with StreamJob(spark, "category-sales", output, interval) as job:
        lines = message_lines(stream_messages(spark, tables))
        enriched_lines = with_product(
            lines, job.freeze(tables, "dim_products"), "category"
        )
        totals = aggregate_by_window(
            enriched_lines, ["category"], aggregates, "15 minutes", "5 minutes"
        )
        totals_table = job.upsert(
            totals, "category_sales", ["window_start", "category"]
        )
    return totals_table.read()


def hourly_top_products_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Maintain an hourly leaderboard of the top products by amount, breaking ties by lowest product ID.

    All product totals are stored, since a product return can move a lower-ranked product back into the top N.
    Each batch is added to the totals regardless of lateness, and only the affected hours are re-ranked.
    """
    lines = message_lines(stream_messages(spark, tables)).select(
        period_start("sale_timestamp", HOUR),
        "product_id",
        "quantity",
        "line_item_total",
    )
    product_sales = lines.toDF(*PRODUCT_HOUR_SCHEMA.names).dropna(
        subset=["hour_start", "product_id", "amount"]
    )
    with StreamJob(spark, "top-products", output, interval) as job:
        products = job.freeze(tables, "dim_products")
        totals_table = UpsertTable(
            spark,
            job.path("product_hours"),
            PRODUCT_HOUR_SCHEMA,
            ["hour_start", "product_id"],
        )
        leaderboard_table = UpsertTable(
            spark,
            job.path("leaderboard"),
            LEADERBOARD_SCHEMA,
            ["hour_start", "product_rank"],
        )

        def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
            time_filter = build_time_range_filter(batch_df, "hour_start")
            add_to_totals(totals_table, batch_df, batch_id, time_filter)
            affected_totals = totals_table.read(
                batch_id + 1, lambda df: df.filter(time_filter)
            )
            top_products = top_n_per_group(
                affected_totals,
                ["hour_start"],
                [F.desc("amount"), "product_id"],
                top,
                "product_rank",
            )
            leaderboard_table.upsert(
                with_product(top_products, products, "product_name"), batch_id
            )

        job.each_batch(product_sales, "leaderboard", update_leaderboard)
    return leaderboard_table.read()


def approx_live_shoppers_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Estimate distinct loyalty cards per city and hour, using one fixed-size HLL sketch per open window."""
    sales = parse_sales(
        stream_messages(spark, tables),
        prune_sale_schema("timestamp_utc", "store_id", "customer_id"),
    )
    aggregates = [
        F.count("*").alias("message_count"),
        F.hll_sketch_estimate(distinct_sketch("customer_id")).alias(
            "shoppers_estimate"
        ),
    ]
    with StreamJob(spark, "shoppers", output, interval) as job:
        loyalty_sales = with_store(
            sales.dropna(subset="customer_id"), job.freeze(tables, "dim_stores"), "city"
        )
        shoppers_table = job.upsert(
            aggregate_by_window(loyalty_sales, ["city"], aggregates, "1 hour"),
            "shoppers",
            ["window_start", "city"],
        )
    return (
        shoppers_table.read()
        .drop("window_end")
        .withColumnRenamed("window_start", "hour_start")
    )
