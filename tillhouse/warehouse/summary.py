"""Incrementally maintain a gold summary table without re-aggregating the full fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.lookups import (
    join_dimension,
    prefilter_by_keys,
    find_missing_rows,
)
from tillhouse.plans.facts import (
    get_accepted_facts,
    deduplicate_lines_by_sale,
    reuse_sale_partitioning,
    with_reject_reason,
)
from tillhouse.schemas import COUNTED_LINE_SCHEMA, FACT_KEY, LONG, TOTAL, build_schema
from tillhouse.sources.batches import SEED_BATCH, BatchTable, UpsertTable
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, read_tables
from tillhouse.warehouse.loader import get_loaded_keys

SUMMARY_SCHEMA = build_schema(
    date_key=LONG,
    store_id=LONG,
    line_count=LONG,
    amount=TOTAL,
    first_load=LONG,
    last_load=LONG,
)

_SUMMARY_KEY = ("date_key", "store_id")


def daily_store_summary_merge(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Maintain line counts and amounts per day and store: seed from the facts, then merge new silver lines.

    Every aggregated line is recorded, and incoming lines are deduplicated against that record. Reruns on the same
    ``output``, before or after any fact load, therefore count each new fact or line exactly once. Returns the summary
    with this run's ``merge_action`` for each group: ``inserted``, ``updated`` or ``unchanged``.
    """
    facts, silver, stores, products = read_tables(
        spark, tables, "fact_sales", "silver_sales", "dim_stores", "dim_products"
    )
    folder = resolve_output_folder(spark, "daily-summary", output)
    summary_table = UpsertTable(
        spark, f"{folder}/daily_store_summary", SUMMARY_SCHEMA, _SUMMARY_KEY
    )
    counted_lines_table = BatchTable(
        spark, f"{folder}/summarised_lines", COUNTED_LINE_SCHEMA
    )
    is_first_run = not counted_lines_table.exists()
    merge_into_summary(
        summary_table,
        counted_lines_table.scan([counted_lines_table.write(facts, SEED_BATCH)]),
        SEED_BATCH,
    )

    load_number = summary_table.next_number()
    counted_lines = counted_lines_table.read(before=load_number)
    valid_lines = get_accepted_facts(
        with_reject_reason(deduplicate_lines_by_sale(silver), stores, products)
    ).select(*COUNTED_LINE_SCHEMA.names)
    with Scratch(spark) as scratch, reuse_sale_partitioning(spark):
        new_lines = find_missing_rows(
            valid_lines, get_loaded_keys(facts, silver, silver.count()), FACT_KEY
        )
        if not is_first_run:
            new_lines, row_count = scratch.stage_counted(
                new_lines.unionByName(
                    _get_facts_for_changed_days(facts, counted_lines, scratch)
                )
            )
            new_lines = find_missing_rows(
                new_lines,
                prefilter_by_keys(counted_lines, new_lines, FACT_KEY, row_count),
                FACT_KEY,
            )
        new_lines, row_count = scratch.stage_counted(new_lines)
        if row_count:
            merge_into_summary(
                summary_table,
                counted_lines_table.scan(
                    [counted_lines_table.write(new_lines, load_number)]
                ),
                load_number,
            )
    merge_action = F.when(F.col("first_load") == load_number, "inserted").when(
        F.col("last_load") == load_number, "updated"
    )
    return (
        summary_table.read()
        .withColumn("merge_action", merge_action.otherwise("unchanged"))
        .drop("first_load", "last_load")
    )


def _get_facts_for_changed_days(
    facts: DataFrame, counted_lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the facts for days whose fact keys differ from those already counted.

    A per-day checksum detects these days without shuffling the fact rows.
    """
    day = F.coalesce("date_key", F.lit(0)).alias("day")
    facts = facts.select(*COUNTED_LINE_SCHEMA.names)
    checksums = (
        facts.union(counted_lines)
        .groupBy(day)
        .agg(F.bit_xor(F.xxhash64(*FACT_KEY)).alias("difference"))
    )
    flagged_facts = join_dimension(
        facts.select("*", day),
        scratch.stage(checksums.filter("difference != 0")),
        "day",
    )
    return flagged_facts.filter("difference IS NOT NULL").select(
        *COUNTED_LINE_SCHEMA.names
    )


def merge_into_summary(
    summary_table: UpsertTable, new_facts: DataFrame, load_number: int
) -> None:
    """Add one load's facts to the totals per day and store, upserting only the affected groups.

    The merge is idempotent: a load number that has already been merged is skipped.
    """
    current_load = F.lit(load_number).cast("long")
    increments = new_facts.select(
        *_SUMMARY_KEY,
        F.lit(1).alias("line_count"),
        F.col("total_amount").alias("amount"),
        current_load.alias("first_load"),
        current_load.alias("last_load"),
    )
    merged_totals = (
        increments.unionByName(summary_table.read(before=load_number))
        .groupBy(*_SUMMARY_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("amount").alias("amount"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
    summary_table.upsert(
        merged_totals.filter(F.col("last_load") == load_number), load_number
    )
