"""Approximate reports with bounded error, using fixed-size sketches that each task builds independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, to_cents, sum_or_zero
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.plans.star import dated_facts
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Tables, read_table

# Reciprocal of the relative rank error of an approximate quantile.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch of this size has an error of at most 0.1% of a store's line count.
_TRACKED_CARDS = 3000
_REPORTED_SHARE = 0.0075


def approx_customers_rollup(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers, within about 1%, per store and month, per store, per month and overall.

    One HyperLogLog sketch per store and month is written to ``customer_sketches``. All four grains are
    computed by merging these sketches, without rescanning the facts.
    """
    sketches = (
        dated_facts(spark, tables, "store_id", "customer_id")
        .groupBy("store_id", F.trunc("full_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("fact_count"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    sketch_table = SnapshotTable(
        spark,
        f"{resolve_output_folder(spark, 'sketches', output)}/customer_sketches",
        sketches.schema,
    )
    sketch_table.write(sketches)
    return (
        sketch_table.read()
        .cube("store_id", "month_start")
        .agg(
            F.lit(["store_month", "store", "month", "all"])[F.grouping_id()].alias(
                "grain"
            ),
            F.sum("fact_count").alias("fact_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
        .select("grain", "store_id", "month_start", "fact_count", "customers_estimate")
    )


def approx_sale_value_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale value per store, with at most 0.1% rank error.

    Each result is an observed sale value. Amounts are converted to whole cents because the sketch uses floating point.
    """
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "cents", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, tables, "fact_sales")
        .groupBy("store_id", "sale_id")
        .agg(to_cents(sum_or_zero("total_amount")).alias("cents"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("sale_count"),
            *[
                from_cents(quantiles[index]).alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )


def approx_frequent_customers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find heavy-hitter customer cards per store, such as a card shared at checkout.

    Among a store's lines with a customer ID, every card with at least 1% is reported, and none with less than 0.5%.
    """
    top_k = int(2 / _REPORTED_SHARE)
    top_cards_by_store = (
        read_table(spark, tables, "fact_sales")
        .filter(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("store_facts"),
            F.expr(f"approx_top_k(customer_id, {top_k}, {_TRACKED_CARDS})").alias(
                "cards"
            ),
        )
    )
    cards = top_cards_by_store.select(
        "*", F.inline("cards").alias("customer_id", "facts_estimate")
    )
    frequent_cards = cards.filter(
        F.col("facts_estimate") >= F.col("store_facts") * _REPORTED_SHARE
    )
    return frequent_cards.select(
        "store_id", "customer_id", "store_facts", "facts_estimate"
    )
