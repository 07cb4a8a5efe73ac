"""Product reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, safe_divide, sum_or_zero
from tillhouse.operators.ordering import (
    assign_range_slices,
    with_running_sums,
    top_n_per_group,
)
from tillhouse.plans.sales import with_product
from tillhouse.plans.star import dated_facts
from tillhouse.schemas import TOTAL
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_tables


def top_products_per_store(
    spark: SparkSession, tables: Tables, *, top: int = 10
) -> DataFrame:
    """Return each store's top products by revenue, with their revenue share. Ties go to the lower product ID."""
    facts, products = read_tables(spark, tables, "fact_sales", "dim_products")
    product_sales = Scratch(spark).stage(
        facts.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(
            F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("units"),
            sum_or_zero("total_amount").alias("amount"),
        )
    )
    store_totals = product_sales.groupBy("store_id").agg(
        F.sum("amount").alias("store_amount")
    )
    top_products = top_n_per_group(
        product_sales,
        ["store_id"],
        [F.desc("amount"), "product_id"],
        top,
        "product_rank",
    )
    joined = top_products.join(store_totals, "store_id")
    share = F.when(
        F.col("store_amount") > 0, safe_divide(F.col("amount"), F.col("store_amount"))
    )
    return with_product(joined, products, "product_name").select(
        "store_id",
        "product_rank",
        "product_id",
        "product_name",
        "units",
        "amount",
        share.alias("store_share"),
    )


def product_abc_classes(
    spark: SparkSession, tables: Tables, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative revenue share: A until ``a_percent`` is reached, B until ``b_percent``, then C.

    Products with zero or negative revenue get class ``none`` and a null rank.
    """
    facts, products = read_tables(spark, tables, "fact_sales", "dim_products")
    revenue = facts.groupBy("product_id").agg(F.sum("total_amount").alias("amount"))
    has_revenue = F.col("amount") > 0
    scratch = Scratch(spark)
    product_revenue, positive_revenue = scratch.stage_measured(
        products.join(revenue, "product_id", "left").select(
            "product_id", zero_if_null("amount").alias("amount")
        ),
        F.sum(F.when(has_revenue, F.col("amount"))),
    )
    order_by = [F.desc("amount"), "product_id"]
    sliced = assign_range_slices(product_revenue, order_by, scratch).withColumn(
        "one", F.lit(1)
    )
    ranked = with_running_sums(
        sliced, F.col("slice"), order_by, {"product_rank": "one", "reached": "amount"}
    )
    total = F.lit(positive_revenue).cast(TOTAL)
    prior = (F.col("reached").cast(TOTAL) - F.col("amount")) * 100
    abc_class = (
        F.when(~has_revenue, "none")
        .when(prior < total * a_percent, "A")
        .when(prior < total * b_percent, "B")
    )
    return ranked.select(
        "product_id",
        "amount",
        F.when(has_revenue, F.col("product_rank")).alias("product_rank"),
        F.when(has_revenue, safe_divide(F.col("reached"), total)).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_price_periods(spark: SparkSession, tables: Tables) -> DataFrame:
    """Derive each product's price history from its sales, since the product dimension has no prices.

    The weekly price is the most frequent unit price in the product's fact rows, with ties going to the lowest.
    A period is a run of weeks with the same price; weeks without sales do not end it.
    """
    week_start = F.date_sub("full_date", F.weekday("full_date")).alias("week")
    price_counts = (
        dated_facts(spark, tables)
        .filter(F.col("unit_price") > 0)
        .groupBy("product_id", week_start, "unit_price")
        .agg(F.count("*").alias("facts"))
    )
    weekly_prices = top_n_per_group(
        price_counts, ["product_id", "week"], [F.desc("facts"), "unit_price"], 1, "rank"
    )
    product_window = Window.partitionBy("product_id").orderBy("week")
    previous_price = F.lag("unit_price").over(product_window)
    return (
        weekly_prices.withColumn(
            "changed_from", F.nullif(previous_price, F.col("unit_price"))
        )
        .withColumn("period", F.count("changed_from").over(product_window))
        .groupBy("product_id", "period")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.min("unit_price").alias("price"),
            F.count("*").alias("week_count"),
            F.min("changed_from").alias("previous_price"),
        )
        .drop("period")
    )


def store_stalled_products(
    spark: SparkSession,
    tables: Tables,
    *,
    usual_gaps: int = 3,
    min_selling_days: int = 3
) -> DataFrame:
    """Find products that a store has not sold for more than ``usual_gaps`` times their mean gap between sales.

    Such a gap suggests a stockout. It is measured up to the latest sale date across all stores and products.
    """
    sales_activity = (
        dated_facts(spark, tables, "store_id")
        .filter(F.col("quantity_sold") > 0)
        .groupBy("store_id", "product_id")
        .agg(
            F.count_distinct("full_date").alias("selling_days"),
            F.max("full_date").alias("last_sold"),
            F.datediff(F.max("full_date"), F.min("full_date")).alias("span"),
        )
    )
    staged, as_of_day = Scratch(spark).stage_measured(
        sales_activity, F.unix_date(F.max("last_sold"))
    )
    gap_count = F.col("selling_days") - 1
    idle_days = F.lit(as_of_day).cast("int") - F.unix_date("last_sold")
    is_stalled = (F.col("selling_days") >= min_selling_days) & (
        idle_days * gap_count > F.col("span") * usual_gaps
    )
    return staged.filter(is_stalled).select(
        "store_id",
        "product_id",
        "selling_days",
        "last_sold",
        safe_divide(F.col("span"), gap_count).alias("mean_gap_days"),
        idle_days.alias("idle_days"),
    )
