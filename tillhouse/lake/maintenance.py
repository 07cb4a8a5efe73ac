"""Deduplication, compaction and repair of the silver layer.

Jobs that rewrite data write to ``output`` (a new folder by default) and never modify their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import utc_date
from tillhouse.operators.lookups import join_dimension
from tillhouse.plans.facts import deduplicate_lines
from tillhouse.schemas import DATE, SILVER_SCHEMA, extend_schema
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.catalog import Publisher
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Tables, read_table, read_tables


def silver_dedup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deterministically deduplicate silver to one complete row per sale and product, treating null keys as equal."""
    return deduplicate_lines(read_table(spark, tables, "silver_sales"))


def compacted_silver(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table written by :func:`silver_compaction`, which supports partition pruning on ``sale_date``."""
    return SnapshotTable(
        spark,
        f"{output}/silver_by_date",
        extend_schema(SILVER_SCHEMA, sale_date=DATE),
        ["sale_date"],
    )


def silver_compaction(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Compact the stream's small files into a table partitioned by UTC sale date; a rerun overwrites the result.

    Rebalancing writes one file per small partition and splits large partitions across tasks according to size.
    The table is published as ``silver_by_date`` in ``database``, which defaults to the database for ``output``.
    Returns the line count, sale count, total amount and first and last sale time for each date in the new table.
    """
    silver_with_date = read_table(spark, tables, "silver_sales").withColumn(
        "sale_date", utc_date("sale_timestamp")
    )
    output_folder = resolve_output_folder(spark, "compaction", output)
    compacted_table = compacted_silver(spark, output_folder)
    compacted_table.write(silver_with_date.hint("rebalance", "sale_date"))
    return (
        Publisher(spark, output_folder, database)
        .publish(compacted_table)
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_id").alias("sale_count"),
            total("line_item_total").alias("amount"),
            F.min("sale_timestamp").alias("first_sale"),
            F.max("sale_timestamp").alias("last_sale"),
        )
    )


def reenrich(silver: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Refresh dimension attributes for matched ids and add the ``store_changed`` and ``product_changed`` flags."""
    refreshed = _refresh_dimension_attributes(
        silver, stores, "store_id", ["store_name", "city"], "store_changed"
    )
    refreshed = _refresh_dimension_attributes(
        refreshed,
        products,
        "product_id",
        ["product_name", "category"],
        "product_changed",
    )
    return refreshed.select(*SILVER_SCHEMA.names, "store_changed", "product_changed")


def silver_reenrich(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Refresh attributes that the stream joined from stale dimensions; unmatched ids keep their existing values.

    Writes the full table to ``silver_repaired`` and returns only the changed rows.
    """
    enriched = reenrich(
        *read_tables(spark, tables, "silver_sales", "dim_stores", "dim_products")
    )
    repaired_table = SnapshotTable(
        spark,
        f"{resolve_output_folder(spark, 'reenrich', output)}/silver_repaired",
        enriched.schema,
    )
    repaired_table.write(enriched)
    return repaired_table.read().filter(
        F.col("store_changed") | F.col("product_changed")
    )


def _refresh_dimension_attributes(
    lines: DataFrame,
    dimension: DataFrame,
    join_key: str,
    attributes: list[str],
    flag_column: str,
) -> DataFrame:
    joined = join_dimension(
        lines,
        dimension.select(join_key, F.struct(*attributes).alias("current")),
        join_key,
    )
    current_values = F.coalesce("current", F.struct(*attributes))
    updates = {
        flag_column: current_values != F.struct(*attributes),
        **{name: current_values[name] for name in attributes},
    }
    return joined.withColumns(updates).drop("current")
