"""Jobs that publish the star schema to reporting tools under stable catalog names.

The names are registered in ``database``, which defaults to a database specific to the ``output`` folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.lookups import build_key_prefilter, find_missing_rows
from tillhouse.plans.facts import get_accepted_facts, with_reject_reason
from tillhouse.plans.star import read_facts_with_attributes
from tillhouse.schemas import (
    DIMENSIONS,
    FACT_KEY,
    LONG,
    STAR_SCHEMAS,
    TEXT,
    TOTAL,
    build_schema,
)
from tillhouse.sources.batches import BatchTable, SnapshotTable
from tillhouse.sources.catalog import Publisher, database_of
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Tables, read_table
from tillhouse.sources.warehouse import ParquetWarehouse, PublishedWarehouse
from tillhouse.streaming.runner import StreamJob
from tillhouse.warehouse.loader import LOAD_DATE
from tillhouse.warehouse.merges import load_continuously

STAGE_METRICS_SCHEMA = build_schema(
    stage=TEXT, date_key=LONG, governorate=TEXT, fact_count=LONG, amount=TOTAL
)


def wide_sales_export(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish and return ``wide_sales``, the facts denormalised with all attributes of their four dimensions.

    A rerun replaces the published table. Only the customer dimension grows with the facts. When it is
    too large to broadcast, anonymous sales and shared cards are salted across several tasks.
    """
    folder = resolve_output_folder(spark, "export", output)
    wide_sales = read_facts_with_attributes(
        spark,
        tables,
        *[name for table in DIMENSIONS.values() for name in STAR_SCHEMAS[table].names],
    )
    snapshot_table = SnapshotTable(spark, f"{folder}/wide_sales", wide_sales.schema)
    snapshot_table.write(wide_sales)
    return Publisher(spark, folder, database).publish(snapshot_table)


def gold_open_tables(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    database: str | None = None,
    first_day: dt.date = dt.date(2025, 2, 1),
    last_day: dt.date = dt.date(2025, 2, 28),
    load_date: dt.date | None = LOAD_DATE,
    backlog_batches: int = 3,
) -> DataFrame:
    """Publish the five gold tables and keep them up to date through a continuous load and a period restatement.

    Returns the fact count and amount per date and governorate, queried through the catalog after each ``stage``:
    ``given``, ``loaded`` and ``restated``. A rerun with the same ``output`` resumes from the first stage that has
    no recorded metrics.
    """
    job = StreamJob(spark, "open-tables", output, None)
    warehouse = PublishedWarehouse(
        spark, job.path("gold"), database or database_of(job.output)
    )
    warehouse.start_from(tables)
    date_key_range = [int(f"{day:%Y%m%d}") for day in (first_day, last_day)]
    stages = [
        ("given", lambda: None),
        (
            "loaded",
            lambda: load_continuously(
                job, tables, warehouse, load_date, backlog_batches
            ),
        ),
        (
            "restated",
            lambda: _restate_period(
                warehouse, read_table(spark, tables, "silver_sales"), *date_key_range
            ),
        ),
    ]
    metrics_table = BatchTable(spark, job.path("stage_figures"), STAGE_METRICS_SCHEMA)
    for stage_name, run_stage in stages[metrics_table.next_number() :]:
        run_stage()
        metrics_table.write(
            _query_via_catalog(spark, warehouse.database).withColumn(
                "stage", F.lit(stage_name)
            )
        )
    return metrics_table.read()


def _restate_period(
    warehouse: ParquetWarehouse,
    silver: DataFrame,
    first_date_key: int,
    last_date_key: int,
) -> None:
    """Reload a period, keeping the valid fact that sorts first for each key, as the continuous load does."""
    valid_facts = get_accepted_facts(
        with_reject_reason(
            silver, warehouse.read("dim_stores"), warehouse.read("dim_products")
        )
    )
    in_period = F.col("date_key").between(first_date_key, last_date_key)
    prefilter = build_key_prefilter(valid_facts.filter(in_period), FACT_KEY)
    # Facts sort by date first, so a valid fact before the period takes precedence for its key.
    facts_outside_period = warehouse.read("fact_sales").filter(
        ~in_period.eqNullSafe(True)
    )
    excluded_keys = (
        prefilter(
            facts_outside_period.unionByName(
                valid_facts.filter(F.col("date_key") < first_date_key)
            )
        )
        .select(*FACT_KEY)
        .distinct()
    )
    restated_facts = find_missing_rows(
        deduplicate_by_key(valid_facts.filter(in_period), FACT_KEY),
        excluded_keys,
        FACT_KEY,
    )
    warehouse.restate_facts(first_date_key, last_date_key, restated_facts)


def _query_via_catalog(spark: SparkSession, database: str) -> DataFrame:
    return (
        spark.table(f"{database}.fact_sales")
        .groupBy("date_key", "store_id")
        .agg(F.count("*").alias("facts"), F.sum("total_amount").alias("amount"))
        .join(spark.table(f"{database}.dim_stores"), "store_id", "left")
        .groupBy("date_key", "governorate")
        .agg(F.sum("facts").alias("fact_count"), sum_or_zero("amount").alias("amount"))
    )
