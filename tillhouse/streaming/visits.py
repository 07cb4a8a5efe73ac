"""Sessionisation of each customer's purchases at a store into visits, split by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.times import MINUTE, gap_exceeds, period_number
from tillhouse.operators.lookups import prefilter_by_keys, build_time_range_filter
from tillhouse.plans.sales import message_lines
from tillhouse.schemas import LONG, TEXT, TIME, TOTAL, build_schema
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.tables import Tables, stream_messages
from tillhouse.streaming.runner import StreamJob

VISIT_GAP_SECONDS = 30 * MINUTE

VISIT_SCHEMA = build_schema(
    customer_id=TEXT,
    store_id=LONG,
    visit_start=TIME,
    visit_end=TIME,
    line_count=LONG,
    amount=TOTAL,
)

_VISITOR_KEY = ("customer_id", "store_id")
_VISIT_BOUND_COLUMNS = ("visit_start", "visit_end")


def customer_visits_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> DataFrame:
    """Group lines into visits per customer and store; a gap longer than ``gap_seconds`` starts a new visit.

    Returns all visits, including open ones. Spark's session windows only emit a session once it has closed
    and then drop late lines, so the visits table is used as the state instead. Each batch reads the visits
    near its own time range, and an arbitrarily late line can extend a visit or merge two.
    """
    lines = message_lines(stream_messages(spark, tables)).dropna(
        subset=[*_VISITOR_KEY, "sale_timestamp"]
    )
    with StreamJob(spark, "visits", output, interval) as job:
        # Including both bounds in the key lets time filters apply before row versions are deduplicated.
        visits_table = UpsertTable(
            spark,
            job.path("visits"),
            VISIT_SCHEMA,
            [*_VISITOR_KEY, *_VISIT_BOUND_COLUMNS],
            dated_by=_VISIT_BOUND_COLUMNS,
        )

        def upsert_visits(batch_df: DataFrame, batch_id: int) -> None:
            def prefilter_visits(df: DataFrame) -> DataFrame:
                time_filter = build_time_range_filter(
                    batch_df,
                    "sale_timestamp",
                    gap_seconds,
                    _VISIT_BOUND_COLUMNS,
                    dated=True,
                )
                return prefilter_by_keys(
                    df.filter(time_filter), batch_df, _VISITOR_KEY, batch_df.count()
                )

            existing_visits = visits_table.read(batch_id, prefilter_visits).withColumn(
                "stored", F.lit(True)
            )
            partial_visits = (
                _build_partial_visits(batch_df, gap_seconds)
                .withColumn("stored", F.lit(False))
                .unionByName(existing_visits)
            )
            visits_table.upsert(
                _compute_visit_changes(partial_visits, gap_seconds),
                batch_id,
                remove=F.col("replaced"),
            )

        job.each_batch(
            lines.select(*_VISITOR_KEY, "sale_timestamp", "line_item_total"),
            "visits",
            upsert_visits,
        )
    return visits_table.read()


def _build_partial_visits(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each visitor's lines into time buckets of ``gap_seconds``, which never span two visits.

    This reduces even a hot key, such as a card shared by a whole store, to a few dozen rows a day before sorting.
    """
    time_bucket = period_number("sale_timestamp", gap_seconds).alias("slot")
    partial_visits = lines.groupBy(*_VISITOR_KEY, time_bucket).agg(
        F.min("sale_timestamp").alias("visit_start"),
        F.max("sale_timestamp").alias("visit_end"),
        F.count("*").alias("line_count"),
        sum_or_zero("line_item_total").alias("amount"),
    )
    return partial_visits.drop("slot")


def _compute_visit_changes(partial_visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the merged visits that contain new lines, plus superseded stored visits flagged as ``replaced``."""
    visitor_window = Window.partitionBy(*_VISITOR_KEY).orderBy("visit_start", "stored")
    max_previous_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*_VISITOR_KEY, "visit")
    merged = (
        partial_visits.withColumn(
            "opens", gap_exceeds(max_previous_end, "visit_start", gap_seconds)
        )
        .withColumn("visit", F.count_if("opens").over(visitor_window))
        .select(
            *_VISITOR_KEY,
            "stored",
            F.struct("visit_start", "visit_end").alias("own"),
            F.struct(
                F.min("visit_start").over(session_window).alias("visit_start"),
                F.max("visit_end").over(session_window).alias("visit_end"),
            ).alias("whole"),
            F.sum("line_count").over(session_window).alias("line_count"),
            F.sum("amount").over(session_window).cast(TOTAL).alias("amount"),
            F.min(F.when(~F.col("stored"), F.col("visit_start")))
            .over(session_window)
            .alias("first_new"),
        )
    )
    is_first_new_partial = ~F.col("stored") & (
        F.col("own.visit_start") == F.col("first_new")
    )
    is_superseded = F.col("stored") & (F.col("own") != F.col("whole"))
    bounds = F.when(F.col("stored"), F.col("own")).otherwise(F.col("whole"))
    changes = merged.filter(is_first_new_partial | is_superseded).withColumn(
        "span", bounds
    )
    return changes.select(
        *_VISITOR_KEY,
        "span.*",
        "line_count",
        "amount",
        F.col("stored").alias("replaced"),
    )
