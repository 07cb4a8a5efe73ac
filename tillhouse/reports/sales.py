"""Star schema rollups. Returns are netted against sales, and unknown attributes are grouped under null."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.rollup import rollup
from tillhouse.plans.sales import with_store
from tillhouse.plans.star import read_facts_with_attributes, aggregate_sales_by
from tillhouse.schemas import TOTAL
from tillhouse.sources.tables import Tables, read_table


def build_sales_rollup(
    spark: SparkSession, tables: Tables, attributes: list[str], groupings: list
) -> DataFrame:
    """Aggregate distinct sales, units and amount for each grouping set, identified by ``rolled_up``."""
    sums = {"units": "quantity_sold", "amount": "total_amount"}
    totals = rollup(
        read_facts_with_attributes(spark, tables, *attributes),
        attributes,
        groupings,
        ("sale_count", "sale_id"),
        sums,
    )
    return totals.withColumn("amount", F.col("amount").cast(TOTAL))


def star_cube(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return totals for every combination of governorate, category and year.

    ``rolled_up`` is a grouping ID bitmask of the attributes aggregated over (4, 2 and 1 respectively).
    It distinguishes a subtotal from a group whose attribute is null.
    """
    attributes = ["governorate", "category", "year"]
    grouping_sets = [
        subset
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]
    return build_sales_rollup(spark, tables, attributes, grouping_sets)


def sales_by_place(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return totals per store, with subtotals per city and governorate and a grand total."""
    attributes = ["governorate", "city", "store_id"]
    levels = ["store", "city", "governorate", "all"]
    totals = build_sales_rollup(
        spark, tables, attributes, [attributes[:depth] for depth in range(len(levels))]
    )
    return with_store(
        totals, read_table(spark, tables, "dim_stores"), "store_name"
    ).select(
        F.lit(levels)[F.bit_count("rolled_up")].alias("place_level"),
        *attributes,
        "store_name",
        "sale_count",
        "units",
        "amount",
    )


def sales_by_category_month(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return totals per category and month, with each category's share of monthly revenue."""
    month_amount = F.sum("amount").over(Window.partitionBy("year", "month"))
    totals = aggregate_sales_by(spark, tables, "year", "month", "category")
    return totals.withColumn("month_share", safe_divide(F.col("amount"), month_amount))
