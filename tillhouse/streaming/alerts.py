"""Streaming alerts for store inactivity and suspicious card use.

See :mod:`tillhouse.streaming.runner` for the options ``output`` and ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    gap_exceeds,
    period_number,
)
from tillhouse.operators.lookups import (
    join_dimension,
    prefilter_by_keys,
    build_time_range_filter,
)
from tillhouse.operators.ordering import with_previous_row
from tillhouse.plans.sales import parse_sales, prune_sale_schema, with_store
from tillhouse.schemas import LONG, TEXT, TIME, extend_schema, build_schema
from tillhouse.sources.batches import SnapshotTable, UpsertTable
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, stream_messages
from tillhouse.streaming.runner import StreamJob

SILENCE_SECONDS = 30 * MINUTE
TRAVEL_SECONDS = 10 * MINUTE

LAST_ACTIVITY_SCHEMA = build_schema(store_id=LONG, last=TIME, alerted=BooleanType())
SILENCE_SCHEMA = build_schema(store_id=LONG, silent_from=TIME, silent_until=TIME)

CARD_USE_SCHEMA = build_schema(
    msg_offset=LONG, customer_id=TEXT, sale_timestamp=TIME, city=TEXT
)
CARD_ALERT_SCHEMA = extend_schema(
    CARD_USE_SCHEMA, previous_offset=LONG, previous_timestamp=TIME, previous_city=TEXT
)


def store_silences_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    silence_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Alert when no message arrives from a known store for longer than ``silence_seconds``.

    The latest arrival across all stores serves as the current time. An alert is written once, with a null
    ``silent_until``, and closed by the store's next message. Returns all alerts with their duration so far.
    """
    with StreamJob(spark, "silences", output, interval) as job:
        last_activity = SnapshotTable(
            spark, job.path("last_signs"), LAST_ACTIVITY_SCHEMA
        )
        alerts = UpsertTable(
            spark, job.path("silences"), SILENCE_SCHEMA, ["store_id", "silent_from"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_state = last_activity.read(before=batch_id)
            last_activity.write(
                _get_last_activity(batch_df, previous_state, silence_seconds), batch_id
            )
            new_alerts = (
                last_activity.read(batch_id + 1)
                .filter("alerted")
                .join(previous_state, LAST_ACTIVITY_SCHEMA.names, "left_anti")
            )
            changes = _find_ended_silences(
                batch_df, previous_state, silence_seconds
            ).unionByName(
                new_alerts.select(
                    "store_id",
                    F.col("last").alias("silent_from"),
                    F.lit(False).alias("withdrawn"),
                ),
                allowMissingColumns=True,
            )
            alerts.upsert(changes, batch_id, remove=F.col("withdrawn"))

        sales = parse_sales(
            stream_messages(spark, tables), prune_sale_schema("store_id")
        )
        stores = job.freeze(tables, "dim_stores").withColumn("known", F.lit(True))
        known_store_sales = with_store(sales, stores, "known").filter("known")
        job.each_batch(
            known_store_sales.select("store_id", "arrived_at"),
            "silences",
            process_batch,
        )

    latest_arrival = last_activity.read().agg(F.max("last")).scalar()
    duration_micros = micros_between(
        "silent_from", F.coalesce("silent_until", latest_arrival)
    )
    whole_seconds = (
        duration_micros - duration_micros % MICROS_PER_SECOND
    ) / MICROS_PER_SECOND
    return alerts.read().withColumn("silent_seconds", whole_seconds.cast("long"))


def _get_last_activity(
    batch_df: DataFrame, previous_state: DataFrame, silence_seconds: int
) -> DataFrame:
    """Return each store's ``last`` arrival, flagged ``alerted`` if it lags the latest by over ``silence_seconds``."""
    arrivals = batch_df.toDF("store_id", "last").unionByName(
        previous_state.drop("alerted")
    )
    latest_per_store = arrivals.groupBy("store_id").agg(F.max("last").alias("last"))
    latest_arrival = arrivals.agg(F.max("last")).scalar()
    return latest_per_store.withColumn(
        "alerted", gap_exceeds("last", latest_arrival, silence_seconds)
    )


def _find_ended_silences(
    batch_df: DataFrame, previous_state: DataFrame, silence_seconds: int
) -> DataFrame:
    """Return the silences ended by this batch, flagging open alerts as ``withdrawn`` if the gap proves too short.

    Arrivals are grouped into time buckets of ``silence_seconds``. A silence cannot fit inside one bucket, so
    only each bucket's first and last arrival are needed.
    """
    new_arrivals = join_dimension(batch_df, previous_state, "store_id").filter(
        "last IS NULL OR arrived_at > last"
    )
    time_buckets = new_arrivals.groupBy(
        "store_id", period_number("arrived_at", silence_seconds).alias("slot")
    ).agg(
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
        F.lit(False).alias("alerted"),
    )
    active_periods = time_buckets.drop("slot").unionByName(
        previous_state.withColumn("first", F.col("last"))
    )
    store_window = Window.partitionBy("store_id").orderBy("first")
    gaps = active_periods.select(
        "store_id",
        F.lag("last").over(store_window).alias("silent_from"),
        F.col("first").alias("silent_until"),
        F.lag("alerted").over(store_window).alias("alerted"),
    )
    flagged_gaps = gaps.withColumn(
        "withdrawn", ~gap_exceeds("silent_from", "silent_until", silence_seconds)
    )
    return flagged_gaps.filter(F.col("alerted") | ~F.col("withdrawn")).drop("alerted")


def card_in_two_cities_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    travel_seconds: int = TRAVEL_SECONDS,
) -> DataFrame:
    """Alert when consecutive uses of a card are in different cities and at most ``travel_seconds`` apart.

    Uses are ordered by sale time, then offset. Each batch is compared with the stored uses near its event
    times, so messages are ordered correctly however late they arrive. If a late use falls between two others,
    the later one's alert is updated or retracted. Returns all alerts.
    """
    with StreamJob(spark, "card-alerts", output, interval) as job:
        key_columns = ["sale_timestamp", "customer_id", "msg_offset"]
        card_uses = UpsertTable(
            spark,
            job.path("card_uses"),
            CARD_USE_SCHEMA,
            key_columns,
            dated_by=["sale_timestamp"],
        )
        alerts = UpsertTable(
            spark, job.path("card_alerts"), CARD_ALERT_SCHEMA, ["msg_offset"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            def prefilter_uses(stored_uses: DataFrame) -> DataFrame:
                time_filter = build_time_range_filter(
                    batch_df, "sale_timestamp", travel_seconds, dated=True
                )
                return prefilter_by_keys(
                    stored_uses.filter(time_filter),
                    batch_df,
                    ["customer_id"],
                    batch_df.count(),
                )

            card_uses.upsert(batch_df, batch_id)
            existing_uses = card_uses.read(batch_id, prefilter_uses).withColumn(
                "new", F.lit(False)
            )
            combined_uses = batch_df.withColumn("new", F.lit(True)).unionByName(
                existing_uses
            )
            with Scratch(spark) as scratch:
                paired_uses = with_previous_row(
                    combined_uses,
                    "customer_id",
                    ["sale_timestamp", "msg_offset"],
                    scratch,
                )
                alerts.upsert(
                    _compute_card_alert_changes(paired_uses, travel_seconds),
                    batch_id,
                    remove=F.col("withdrawn"),
                )

        sale_schema = prune_sale_schema("timestamp_utc", "store_id", "customer_id")
        sales = parse_sales(stream_messages(spark, tables), sale_schema)
        sales_with_city = with_store(sales, job.freeze(tables, "dim_stores"), "city")
        job.each_batch(
            sales_with_city.select(*CARD_USE_SCHEMA.names).dropna(),
            "card_alerts",
            process_batch,
        )
    return alerts.read()


def _compute_card_alert_changes(
    paired_uses: DataFrame, travel_seconds: int
) -> DataFrame:
    """Return alerts involving a new use, plus ``withdrawn`` rows for stored uses that follow a new same-city use."""
    within_travel_time = paired_uses.filter(
        ~gap_exceeds("previous.sale_timestamp", "sale_timestamp", travel_seconds)
    )
    city_changed = F.col("city") != F.col("previous.city")
    should_alert = city_changed & (F.col("new") | F.col("previous.new"))
    should_retract = ~city_changed & ~F.col("new") & F.col("previous.new")
    return within_travel_time.filter(should_alert | should_retract).select(
        *CARD_USE_SCHEMA.names,
        F.col("previous.msg_offset").alias("previous_offset"),
        F.col("previous.sale_timestamp").alias("previous_timestamp"),
        F.col("previous.city").alias("previous_city"),
        should_retract.alias("withdrawn"),
    )
