"""Validate the silver layer against warehouse constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checks import (
    any_null,
    any_of,
    any_too_long,
    first_failed_check,
    is_non_empty,
)
from tillhouse.functions.money import overflows_price, sum_or_zero
from tillhouse.functions.times import date_key, utc_date
from tillhouse.operators.dedup import mark_duplicates, row_digest
from tillhouse.plans.facts import with_reject_reason
from tillhouse.quality import foreign_keys
from tillhouse.schemas import (
    LINE_KEY,
    REJECTED_LINE_SCHEMA,
    SILVER_SCHEMA,
    TEXT,
    extend_schema,
)
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Tables, read_table, read_tables


def silver_key_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find (sale, product) primary key violations: ``null_key``, ``exact_copies`` or ``conflict``."""
    key_counts = (
        read_table(spark, tables, "silver_sales")
        .groupBy(*LINE_KEY, *row_digest(SILVER_SCHEMA.names))
        .agg(F.count("*").alias("copies"))
        .groupBy(*LINE_KEY)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
    )
    checks = {
        "null_key": any_null(*LINE_KEY),
        "conflict": F.col("versions") > 1,
        "exact_copies": F.col("row_count") > 1,
    }
    return key_counts.withColumn("violation", first_failed_check(checks)).filter(
        F.col("violation").isNotNull()
    )


def silver_orphan_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find date, store, product and customer keys in silver that are missing from the warehouse dimensions.

    Each key includes its line count, amount and earliest sale time. Null keys are not treated as orphans.
    """
    lines = read_table(spark, tables, "silver_sales").withColumn(
        "date_key", date_key(utc_date("sale_timestamp"))
    )
    usage = foreign_keys.key_usage(
        lines,
        F.count("*").alias("line_count"),
        sum_or_zero("line_item_total").alias("amount"),
        F.min("sale_timestamp").alias("first_sale"),
    )
    non_null_keys = usage.filter(F.col("key_value").isNotNull())
    return non_null_keys.join(
        foreign_keys.known_keys(spark, tables), foreign_keys.KEY, "left_anti"
    )


def open_screened_lines_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Open the output of :func:`gold_rejects`, partitioned into ``table=staging`` and ``table=quarantine``."""
    return SnapshotTable(
        spark,
        f"{output}/screened_lines",
        extend_schema(REJECTED_LINE_SCHEMA, table=TEXT),
        ["table"],
    )


def gold_rejects(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Route all silver rows, including duplicates, to staging or quarantine and return the quarantined rows.

    Staged rows meet all of the warehouse's key, length, precision and foreign-key constraints. Both
    tables are written in one pass and published atomically.
    """
    silver, stores, products = read_tables(
        spark, tables, "silver_sales", "dim_stores", "dim_products"
    )
    flagged = mark_duplicates(silver, LINE_KEY, "repeat")
    validated = with_reject_reason(flagged, stores, products, duplicate=F.col("repeat"))
    output_table = open_screened_lines_table(
        spark, resolve_output_folder(spark, "rejects", output)
    )
    output_table.write(
        validated.withColumn(
            "table", F.nvl2("reason", F.lit("quarantine"), F.lit("staging"))
        )
    )
    return output_table.read().filter(F.col("table") == "quarantine").drop("table")


def silver_quality_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report failure counts for five checks, the overall pass rate and exact duplicates per UTC sale date."""
    checks = {
        "missing_key": any_null(*LINE_KEY),
        "unnamed": ~(is_non_empty("store_name") & is_non_empty("product_name")),
        "missing_measure": any_null("quantity", "unit_price", "line_item_total"),
        "not_positive": any_of([F.col("quantity") <= 0, F.col("unit_price") <= 0]),
        "over_limit": any_of(
            [
                any_too_long("transaction_id", "customer_id"),
                overflows_price(F.col("line_item_total")),
            ]
        ),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        read_table(spark, tables, "silver_sales")
        .withColumns({"sale_date": utc_date("sale_timestamp"), **checks})
        .groupBy("sale_date", *checks, *row_digest(SILVER_SCHEMA.names))
        .agg(F.count("*").alias("copies"))
        .groupBy("sale_date")
        .agg(
            F.sum("copies").alias("line_count"),
            *[count_rows_where(F.col(name)).alias(name) for name in checks],
            (count_rows_where(~any_of(map(F.col, checks))) / F.sum("copies")).alias(
                "clean_share"
            ),
            (F.sum("copies") - F.count("*")).alias("extra_copies"),
        )
    )
