"""Upsert and restatement jobs that modify existing warehouse rows.

Each job writes its tables to ``output`` (a new folder by default) and never modifies the inputs in ``tables``.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import day_start
from tillhouse.operators.lookups import prefilter_by_keys, build_key_prefilter
from tillhouse.plans.catalogue import PRODUCT_ATTRIBUTES, validate_changes
from tillhouse.plans.facts import (
    get_accepted_facts,
    to_fact_columns,
    find_fact_upserts,
    deduplicate_lines_by_sale,
    filter_rejected,
    with_reject_reason,
)
from tillhouse.schemas import FACT_KEY, LINE_KEY, REJECTED_LINE_SCHEMA, SILVER_SCHEMA
from tillhouse.sources import folders
from tillhouse.sources.batches import BatchTable, SnapshotTable
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import (
    Tables,
    is_stream,
    resolve_table,
    read_table,
    read_tables,
    stream_parquet,
    stream_table,
)
from tillhouse.sources.warehouse import ParquetWarehouse
from tillhouse.streaming.runner import StreamJob
from tillhouse.warehouse.loader import (
    LOAD_DATE,
    validate_lines,
    load_dimensions,
    get_loaded_keys,
    open_gold,
    quarantine_rejects,
    update_products,
)


def fact_sales_restate(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    first_day: dt.date = dt.date(2025, 2, 1),
    last_day: dt.date = dt.date(2025, 2, 28),
    load_date: dt.date | None = LOAD_DATE,
) -> DataFrame:
    """Overwrite the facts in an inclusive date range with a reload from silver, and return them.

    Facts outside the period are preserved and their keys are not reloaded. The overwrite is atomic, so
    a failure leaves the fact table unchanged.
    """
    warehouse, quarantine = open_gold(spark, tables, "restate", output)
    silver = read_table(spark, tables, "silver_sales")
    start = day_start(first_day)
    end = day_start(last_day + dt.timedelta(days=1))
    date_key_range = [int(f"{day:%Y%m%d}") for day in (first_day, last_day)]
    in_period = F.col("date_key").between(*date_key_range)

    # Deduplication keeps the earliest line per key, so skip later lines and read only key and timestamp of earlier ones.
    sale_timestamp = F.col("sale_timestamp")
    candidates = silver.filter((sale_timestamp >= start) & (sale_timestamp < end))
    candidate_count = candidates.count()
    earlier_lines = prefilter_by_keys(
        silver.filter(sale_timestamp < start).select(*LINE_KEY, sale_timestamp),
        candidates,
        LINE_KEY,
        candidate_count,
    )
    deduplicated = deduplicate_lines_by_sale(
        candidates.unionByName(earlier_lines, allowMissingColumns=True)
    ).filter(sale_timestamp >= start)

    facts_outside_period = warehouse.read("fact_sales").filter(
        F.col("date_key").isNull() | ~in_period
    )
    with Scratch(spark) as scratch:
        validated = validate_lines(
            deduplicated,
            get_loaded_keys(facts_outside_period, candidates, candidate_count),
            warehouse,
            scratch,
        )
        load_dimensions(validated.sightings.rows, warehouse, load_date, scratch)
        quarantine_rejects(validated, quarantine)
        warehouse.restate_facts(*date_key_range, validated.new_facts.rows)
    return warehouse.read("fact_sales").filter(in_period)


def gold_continuous_load_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    load_date: dt.date | None = LOAD_DATE,
    backlog_batches: int = 3,
) -> DataFrame:
    """Merge silver files into the warehouse as they arrive, reading each once, and return the merged facts.

    Facts written by batch loads are never updated. For any other sale and product, the valid fact that sorts
    first across all batches is kept, so the result is independent of batch order and boundaries, and replays
    are idempotent. A backlog is processed in about ``backlog_batches`` batches. If ``load_date`` is None,
    new customers get the date their batch is processed as their join date.
    """
    job = StreamJob(spark, "continuous-load", output, interval)
    warehouse, _ = open_gold(spark, tables, "continuous-load", job.output)
    load_continuously(job, tables, warehouse, load_date, backlog_batches)
    return warehouse.merged_facts()


def load_continuously(
    job: StreamJob,
    tables: Tables,
    warehouse: ParquetWarehouse,
    load_date: dt.date | None,
    backlog_batches: int,
) -> None:
    """Run the streaming load of :func:`gold_continuous_load_stream` against the given warehouse."""
    quarantine = BatchTable(
        job.spark, job.path("rejected_stream_lines"), REJECTED_LINE_SCHEMA
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = with_reject_reason(
            batch_df, warehouse.read("dim_stores"), warehouse.read("dim_products")
        )
        with Scratch(job.spark) as scratch:
            load_dimensions(batch_df, warehouse, load_date, scratch)
            quarantine.write(filter_rejected(validated), batch_id)
            prefilter = build_key_prefilter(to_fact_columns(batch_df), FACT_KEY)
            merged_facts = warehouse.merged_facts(prefilter)
            immutable_facts = prefilter(warehouse.settled_facts())
            upserts = find_fact_upserts(
                get_accepted_facts(validated), merged_facts, immutable_facts
            )
            staged_upserts, upsert_count = scratch.stage_counted(
                upserts.withColumn("corrects", F.isnotnull("replaced"))
            )
            if upsert_count:
                warehouse.merge_facts(staged_upserts)

    with job:
        job.each_batch(
            _stream_silver_batches(job, tables, backlog_batches), "gold", load_batch
        )


def _stream_silver_batches(
    job: StreamJob, tables: Tables, num_batches: int
) -> DataFrame:
    """Stream silver. Batches consist of whole files, so a DataFrame or single-file backlog is split into files first."""
    if job.interval or is_stream(tables, "silver_sales"):
        return stream_table(job.spark, tables, "silver_sales")
    silver = read_table(job.spark, tables, "silver_sales")
    source = resolve_table(tables, "silver_sales")
    num_files = len(silver.inputFiles())
    if isinstance(source, DataFrame) or folders.is_file(job.spark, source):
        num_files = num_batches * job.spark.sparkContext.defaultParallelism
        source = (
            BatchTable(job.spark, job.path("backlog"), SILVER_SCHEMA)
            .write(silver.repartition(num_files), 0)
            .folder
        )
    return stream_parquet(
        job.spark,
        source,
        SILVER_SCHEMA,
        maxFilesPerTrigger=max(1, math.ceil(num_files / num_batches)),
    )


def dim_products_upsert(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Upsert each product's latest valid change into the product dimension.

    Invalid changes are written to ``rejected_changes`` with a reason. Returns the dimension with each product's
    ``merge_action`` relative to the input: ``inserted``, ``updated`` or ``unchanged``.
    """
    products, changes = read_tables(spark, tables, "dim_products", "product_changes")
    folder = resolve_output_folder(spark, "product-upsert", output)
    rejected_changes = filter_rejected(validate_changes(changes))
    SnapshotTable(spark, f"{folder}/rejected_changes", rejected_changes.schema).write(
        rejected_changes
    )
    warehouse, _ = open_gold(spark, tables, "product-upsert", folder)
    update_products(warehouse, changes)

    original_products = products.select(
        "product_id", F.struct(*PRODUCT_ATTRIBUTES).alias("before")
    )
    merge_action = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") != F.struct(*PRODUCT_ATTRIBUTES), "updated"
    )
    joined = warehouse.read("dim_products").join(
        original_products, "product_id", "left"
    )
    return joined.withColumn("merge_action", merge_action.otherwise("unchanged")).drop(
        "before"
    )
