"""The serving layer: a unified view of daily store sales across the warehouse, the lake and the live stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.lookups import build_key_prefilter, find_missing_rows
from tillhouse.plans.facts import (
    get_accepted_facts,
    find_fact_upserts,
    with_reject_reason,
)
from tillhouse.plans.sales import message_lines
from tillhouse.schemas import (
    COUNTED_LINE_SCHEMA,
    FACT_SCHEMA,
    FACT_KEY,
    LONG,
    TOTAL,
    build_schema,
)
from tillhouse.sources.batches import SEED_BATCH, BatchTable, UpsertTable
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_tables, stream_messages
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.sums import add_to_totals

SALES_TO_DATE_SCHEMA = build_schema(
    date_key=LONG,
    store_id=LONG,
    warehouse_lines=LONG,
    lake_lines=LONG,
    topic_lines=LONG,
    amount=TOTAL,
)

# Sources in order of precedence.
_SOURCES = ("warehouse", "lake", "topic")
_WAREHOUSE, _LAKE, _TOPIC = range(len(_SOURCES))


def sales_to_date_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain line counts and amounts per day and store, deduplicated on sale and product by source precedence.

    The first run seeds the view from the warehouse, then adds the valid lake lines missing from it. These lines
    are snapshotted, so later loads of either source have no effect. For any other key, the valid topic line that
    sorts first is counted, however late it arrives: a line that sorts before a counted one replaces it. The
    warehouse and lake are never modified.
    """
    with StreamJob(spark, "sales-to-date", output, interval) as job:
        view = UpsertTable(
            spark,
            job.path("sales_to_date"),
            SALES_TO_DATE_SCHEMA,
            ["date_key", "store_id"],
        )
        seed_lines = BatchTable(spark, job.path("stored_lines"), COUNTED_LINE_SCHEMA)
        topic_lines = UpsertTable(spark, job.path("topic_lines"), FACT_SCHEMA, FACT_KEY)
        stores = job.freeze(tables, "dim_stores")
        products = job.freeze(tables, "dim_products")

        def get_valid_facts(lines: DataFrame) -> DataFrame:
            return get_accepted_facts(with_reject_reason(lines, stores, products))

        if not view.exists():
            facts, silver = read_tables(spark, tables, "fact_sales", "silver_sales")
            warehouse_lines = build_key_prefilter(get_valid_facts(silver), FACT_KEY)(
                seed_lines.scan([seed_lines.write(facts, _WAREHOUSE)])
            )
            seed_lines.write(
                find_missing_rows(
                    deduplicate_by_key(get_valid_facts(silver), FACT_KEY),
                    warehouse_lines,
                    FACT_KEY,
                ),
                _LAKE,
            )
            lines = seed_lines.scan(list(seed_lines.batches())).select(
                F.struct("*").alias("line")
            )
            add_to_totals(
                view,
                _compute_deltas(lines, "line", F.col("line.batch"), 1),
                SEED_BATCH,
                F.lit(True),
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            prefilter = build_key_prefilter(batch_df, FACT_KEY)
            upserts = find_fact_upserts(
                batch_df,
                topic_lines.read(batch_id, prefilter),
                prefilter(seed_lines.read()),
            )
            date_range = F.array(
                F.min("date_key"), F.max(F.coalesce("replaced.date_key", "date_key"))
            )
            with Scratch(spark) as scratch:
                upserts, (min_date_key, max_date_key) = scratch.stage_measured(
                    upserts, date_range
                )
                if min_date_key is not None:
                    topic_lines.upsert(upserts, batch_id)
                    lines = upserts.select(
                        F.struct(*FACT_SCHEMA.names).alias("line"), "replaced"
                    )
                    deltas = _compute_deltas(lines, "line", F.lit(_TOPIC), 1).union(
                        _compute_deltas(lines, "replaced", F.lit(_TOPIC), -1)
                    )
                    is_empty = sum(F.col(f"{name}_lines") for name in _SOURCES) == 0
                    add_to_totals(
                        view,
                        deltas,
                        batch_id,
                        F.col("date_key").between(min_date_key, max_date_key),
                        is_empty,
                    )

        job.each_batch(
            get_valid_facts(message_lines(stream_messages(spark, tables))),
            "sales_to_date",
            process_batch,
        )
    return view.read()


def _compute_deltas(
    df: DataFrame, fact_column: str, source: Column, sign: int
) -> DataFrame:
    """Compute the view's deltas from adding (``sign=1``) or retracting (``sign=-1``) the facts in a struct column."""
    line = F.col(fact_column)
    counts = [
        F.when(source == index, sign).otherwise(0).alias(f"{name}_lines")
        for index, name in enumerate(_SOURCES)
    ]
    amount = zero_if_null(line["total_amount"] * sign).alias("amount")
    return df.filter(line.isNotNull()).select(
        f"{fact_column}.date_key", f"{fact_column}.store_id", *counts, amount
    )
