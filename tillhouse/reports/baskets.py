"""Market basket analysis reports. A basket is the set of products in one sale, excluding returns."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.graph import symmetrise_edges, connected_components, page_rank
from tillhouse.operators.itemsets import (
    Baskets,
    find_frequent_pairs,
    frequent_sets,
    build_baskets,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_table


def basket_size_distribution(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report sale count, value and cumulative share of sales by basket size (distinct products per sale).

    A trillion facts yield fewer than 1.5 million distinct sizes, so a single-partition window is safe.
    """
    sizes = (
        read_table(spark, tables, "fact_sales")
        .groupBy("sale_id")
        .agg(F.count("*").alias("basket_size"), F.sum("total_amount").alias("value"))
        .groupBy("basket_size")
        .agg(F.count("*").alias("sale_count"), sum_or_zero("value").alias("amount"))
    )
    running_window = Window.orderBy("basket_size")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sizes.withColumns(
        {
            "mean_value": safe_divide(F.col("amount"), F.col("sale_count")),
            "cumulative_share": safe_divide(
                F.sum("sale_count").over(running_window),
                F.sum("sale_count").over(full_window),
            ),
        }
    )


def product_pair_rules(
    spark: SparkSession, tables: Tables, *, min_baskets: int = 5
) -> DataFrame:
    """Compute support, confidence in both directions and lift for pairs in at least ``min_baskets`` baskets."""
    baskets = build_product_baskets(spark, tables, min_baskets, Scratch(spark))
    count_ab, count_a, count_b = (
        F.col(name).cast("double")
        for name in ("baskets", "item_baskets", "partner_baskets")
    )
    return count_product_pairs(baskets, min_baskets).select(
        F.col("item").alias("product_a"),
        F.col("partner").alias("product_b"),
        F.col("baskets").alias("basket_count"),
        safe_divide(count_ab, F.lit(baskets.total)).alias("support"),
        safe_divide(count_ab, count_a).alias("confidence_a_to_b"),
        safe_divide(count_ab, count_b).alias("confidence_b_to_a"),
        safe_divide(count_ab * baskets.total, count_a * count_b).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    tables: Tables,
    *,
    min_baskets: int = 5,
    min_support: float = 0.0005
) -> DataFrame:
    """Find frequent itemsets of any size that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    scratch = Scratch(spark)
    basket_count = _read_basket_items(spark, tables).select("basket").distinct().count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    baskets = build_product_baskets(spark, tables, threshold, scratch)
    return frequent_sets(baskets, threshold, scratch).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        safe_divide(F.col("baskets"), F.lit(baskets.total)).alias("support"),
    )


def product_affinity_groups(
    spark: SparkSession, tables: Tables, *, min_baskets: int = 3, min_percent: int = 10
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, for shelf placement and bundles.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and ``min_percent`` percent of
    the more frequent one's baskets. A group's ID is its lowest product ID; isolated products form their own groups.
    """
    scratch = Scratch(spark)
    baskets = build_product_baskets(spark, tables, min_baskets, scratch)
    is_strong = (
        F.col("baskets") * 100
        >= F.greatest("item_baskets", "partner_baskets") * min_percent
    )
    edges = scratch.stage(
        symmetrise_edges(
            count_product_pairs(baskets, min_baskets).filter(is_strong),
            "item",
            "partner",
        )
    )
    components = connected_components(edges, scratch)
    return (
        baskets.item_counts.select(F.col("item").alias("node"))
        .join(components, "node", "left")
        .join(
            edges.groupBy("node").agg(F.count("*").alias("link_count")), "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
        .join(
            components.groupBy("component").agg(F.count("*").alias("group_size")),
            "component",
            "left",
        )
        .fillna({"group_size": 1, "link_count": 0})
        .select(
            F.col("node").alias("product_id"),
            F.col("component").alias("group_id"),
            "group_size",
            "link_count",
        )
    )


def product_anchor_rank(
    spark: SparkSession,
    tables: Tables,
    *,
    min_baskets: int = 2,
    damping: float = 0.85,
    tolerance: float = 1e-8
) -> DataFrame:
    """Rank products by weighted PageRank over pairs that co-occur in at least ``min_baskets`` baskets.

    High scores identify anchor products, which are central to the co-purchase graph. Scores sum to 1.
    """
    scratch = Scratch(spark)
    pairs = find_frequent_pairs(
        build_product_baskets(spark, tables, min_baskets, scratch), min_baskets
    )
    edges = scratch.stage(
        symmetrise_edges(
            pairs.withColumnRenamed("baskets", "weight"), "item", "partner", "weight"
        )
    )
    ranks = page_rank(edges, damping, tolerance, scratch)
    return ranks.toDF("product_id", "neighbour_count", "total_weight", "score")


def build_product_baskets(
    spark: SparkSession, tables: Tables, min_baskets: int, scratch: Scratch
) -> Baskets:
    """Build baskets from all sales, excluding products that appear in fewer than ``min_baskets`` baskets."""
    return build_baskets(_read_basket_items(spark, tables), min_baskets, scratch)


def count_product_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return frequent pairs with basket counts for the pair and for each of its products."""
    return (
        find_frequent_pairs(baskets, min_baskets)
        .join(baskets.item_counts.toDF("item", "item_baskets"), "item")
        .join(baskets.item_counts.toDF("partner", "partner_baskets"), "partner")
    )


def _read_basket_items(spark: SparkSession, tables: Tables) -> DataFrame:
    purchases = read_table(spark, tables, "fact_sales").filter(
        F.col("quantity_sold") > 0
    )
    return purchases.select("sale_id", "product_id").toDF("basket", "item")
