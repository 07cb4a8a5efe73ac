"""Star schema views shared by reports and models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.lookups import join_dimension
from tillhouse.schemas import DIMENSIONS, PRIMARY_KEYS, STAR_SCHEMAS
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_table


def read_facts_with_attributes(
    spark: SparkSession, tables: Tables, *attributes: str
) -> DataFrame:
    """Read all facts with the given dimension attributes, which are null for null or unmatched foreign keys.

    Only dimensions that contain a requested attribute are read and joined.
    """
    facts = joined = read_table(spark, tables, "fact_sales")
    extra_cols = [name for name in attributes if name not in facts.columns]
    for dimension in DIMENSIONS.values():
        if dim_cols := [
            name for name in extra_cols if name in STAR_SCHEMAS[dimension].names
        ]:
            (key,) = PRIMARY_KEYS[dimension]
            joined = join_dimension(
                joined, read_table(spark, tables, dimension).select(key, *dim_cols), key
            )
    return joined.select(*facts.columns, *extra_cols)


def dated_facts(spark: SparkSession, tables: Tables, *required_cols: str) -> DataFrame:
    """Read the facts that have a ``full_date`` in the date dimension and no nulls in ``required_cols``."""
    facts = read_facts_with_attributes(spark, tables, "full_date")
    for name in ("full_date", *required_cols):
        facts = facts.filter(F.col(name).isNotNull())
    return facts


def sales_measures() -> list[Column]:
    """Return aggregate expressions for the distinct sale count, units sold and total amount."""
    return [
        F.count_distinct("sale_id").alias("sale_count"),
        F.sum("quantity_sold").alias("units"),
        total("total_amount").alias("amount"),
    ]


def aggregate_sales_by(
    spark: SparkSession, tables: Tables, *attributes: str
) -> DataFrame:
    """Aggregate sale count, units and amount by the given fact or dimension attributes."""
    return (
        read_facts_with_attributes(spark, tables, *attributes)
        .groupBy(*attributes)
        .agg(*sales_measures())
    )


def aggregate_daily_store_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the total ``amount`` per store and ``full_date``, omitting days without facts."""
    facts = dated_facts(spark, tables, "store_id")
    return facts.groupBy("store_id", "full_date").agg(
        sum_or_zero("total_amount").alias("amount")
    )


def compute_customer_rfm(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each customer's ``recency_days``, ``sale_count`` and ``amount``, staged for reuse.

    Recency is relative to the latest purchase date across all customers.
    """
    customers = (
        dated_facts(spark, tables, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("full_date")).alias("last_day"),
            F.count_distinct("sale_id").alias("sale_count"),
            sum_or_zero("total_amount").alias("amount"),
        )
    )
    staged, reference_day = Scratch(spark).stage_measured(customers, F.max("last_day"))
    recency = F.lit(reference_day).cast("int") - F.col("last_day")
    return staged.select(
        "customer_id", recency.alias("recency_days"), "sale_count", "amount"
    )
