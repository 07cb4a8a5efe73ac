"""The speed layer: each store's latest one-minute total, and the application that writes it alongside the lake.

See :mod:`tillhouse.streaming.runner` for the options ``output`` and ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import MINUTE, gap_exceeds
from tillhouse.plans.live import (
    filter_dashboard_lines,
    parse_entries,
    merge_entries,
    get_latest_entries,
)
from tillhouse.plans.sales import enrich_lines, message_lines
from tillhouse.schemas import BRONZE_SCHEMA, LIVE_METRIC_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.batches import SEED_BATCH, SnapshotTable
from tillhouse.sources.redis_mirror import mirror_to_redis
from tillhouse.sources.tables import Tables, read_table, stream_messages
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.windows import aggregate_minute_totals

FRESHNESS_SECONDS = 10 * MINUTE

# How often the silver and live table queries poll for newly committed bronze batches.
_DOWNSTREAM_TRIGGER_INTERVAL = "2 seconds"


def open_live_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Open the live table in a job's output folder. It has one row per store name."""
    return SnapshotTable(spark, f"{output}/live_metrics", LIVE_METRIC_SCHEMA)


def run_sales_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None,
    interval: str | None,
    redis_url: str | None = None,
) -> StreamJob:
    """Run the streaming application, which loads messages into ``bronze``, ``silver`` and ``live_metrics``.

    At each trigger the topic is read and parsed once, into bronze. Silver and the live table stream from
    bronze's committed files, so they never include a line item missing from bronze. When one query terminates,
    the others are stopped. If ``redis_url`` is set, the live table is mirrored to Redis after each batch.
    """
    with StreamJob(spark, "sales", output, interval) as job:
        job.append_files(message_lines(stream_messages(spark, tables)), "bronze")
        stores = job.freeze(tables, "dim_stores")
        products = job.freeze(tables, "dim_products")
        lines = job.follow_files("bronze", BRONZE_SCHEMA)
        _start_live_table_merge(
            job, lines, stores, _DOWNSTREAM_TRIGGER_INTERVAL, redis_url
        )
        job.append_files(
            enrich_lines(lines, stores, products),
            "silver",
            interval=_DOWNSTREAM_TRIGGER_INTERVAL,
        )
    return job


def sales_stream_job(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the streaming application and return a per-store summary of bronze, silver and the live table."""
    job = run_sales_stream(spark, tables, output, interval)
    entries = open_live_table(spark, job.output).read()
    return _summarise_layers(
        job.read_files("bronze", BRONZE_SCHEMA),
        job.read_files("silver", SILVER_SCHEMA),
        entries,
    )


def live_metrics_upsert_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Seed the live table from ``live_metrics``, upsert entries from the stream, and return the result.

    An older window never replaces a newer one, and entries for stores without sales are left unchanged.
    """
    with StreamJob(spark, "live-metrics", output, interval) as job:
        lines = message_lines(stream_messages(spark, tables))
        open_live_table(spark, job.output).write(
            read_table(spark, tables, "live_metrics"), SEED_BATCH
        )
        live_table = _start_live_table_merge(
            job, lines, job.freeze(tables, "dim_stores")
        )
    return live_table.read()


def messages_to_dashboard_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Populate an empty live table from the stream and return the dashboard metrics computed from it.

    Entries never expire, so metrics are reported for two scopes: ``all``, and ``fresh``, which excludes
    stores whose latest window is more than ten minutes behind the latest across all stores.
    """
    with StreamJob(spark, "dashboard", output, interval) as job:
        lines = message_lines(stream_messages(spark, tables))
        live_table = _start_live_table_merge(
            job, lines, job.freeze(tables, "dim_stores")
        )
    entries = parse_entries(live_table.read())
    is_stale = gap_exceeds(
        "last_updated", entries.agg(F.max("last_updated")).scalar(), FRESHNESS_SECONDS
    )
    return (
        entries.withColumn(
            "scopes",
            F.when(is_stale, F.lit(["all"])).otherwise(F.lit(["all", "fresh"])),
        )
        .withColumn("scope", F.explode("scopes"))
        .groupBy("scope")
        .agg(
            total("total_sales").alias("total_sales"),
            F.count("*").alias("active_stores"),
            F.max("last_updated").alias("last_updated"),
            F.min_by("store_name", F.struct(-F.col("total_sales"), "store_name")).alias(
                "top_store"
            ),
        )
    )


def _start_live_table_merge(
    job: StreamJob,
    lines: DataFrame,
    stores: DataFrame,
    interval: str | None = None,
    redis_url: str | None = None,
) -> SnapshotTable:
    """Start a query that merges each batch's latest one-minute total per store name into the job's live table."""
    live_table = open_live_table(job.spark, job.output)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        live_table.write(
            merge_entries(
                live_table.read(before=batch_id), get_latest_entries(updated_totals)
            ),
            batch_id,
        )
        if redis_url:
            mirror_to_redis(live_table.read(before=batch_id + 1), redis_url)

    job.each_batch(
        aggregate_minute_totals(filter_dashboard_lines(lines, stores), "store_name"),
        "live_metrics",
        process_batch,
        interval,
    )
    return live_table


def _summarise_layers(
    bronze: DataFrame, silver: DataFrame, entries: DataFrame
) -> DataFrame:
    bronze_counts = bronze.groupBy(F.col("store_id").alias("bronze_store")).agg(
        F.count("*").alias("bronze_lines")
    )
    silver_totals = silver.groupBy("store_id", "store_name").agg(
        F.count("*").alias("lines"),
        F.count("product_name").alias("named"),
        total("line_item_total").alias("amount"),
    )
    # A store that was renamed between runs has line items under both names.
    silver_per_store = silver_totals.groupBy("store_id").agg(
        F.max("store_name").alias("store_name"),
        F.sum("lines").alias("silver_lines"),
        F.sum("named").alias("named_lines"),
        total("amount").alias("silver_amount"),
    )
    return (
        bronze_counts.join(
            silver_per_store,
            F.col("bronze_store").eqNullSafe(F.col("store_id")),
            "left",
        )
        .join(parse_entries(entries), "store_name", "left")
        .fillna(0, ["silver_lines", "named_lines"])
        .select(
            F.col("bronze_store").alias("store_id"),
            "store_name",
            "bronze_lines",
            "silver_lines",
            "named_lines",
            "silver_amount",
            "last_updated",
            F.col("total_sales").alias("last_minute_sales"),
        )
    )
