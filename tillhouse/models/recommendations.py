"""Recommend new products to each customer using matrix factorisation of purchase history."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models.metrics import report_metrics
from tillhouse.operators.lookups import join_dimension
from tillhouse.operators.ordering import (
    assign_range_slices,
    with_sequential_index,
    with_running_sums,
    top_n_per_group,
)
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.plans.star import dated_facts
from tillhouse.schemas import INT, LONG, TEXT, build_schema
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, empty_table

HOLDOUT_DAYS = 60

RECOMMENDATION_SCHEMA = build_schema(
    customer_id=TEXT, product_rank=INT, product_id=LONG
)

# A "taste" is a latent factor. Candidates are the top products for a customer's strongest factors, plus best-sellers.
TASTES_PER_CUSTOMER = 3
PRODUCTS_PER_TASTE = 20

_LATENT_FACTORS = 32
_REGULARISATION = 0.25
_PURCHASE_CONFIDENCE = 2.0
_POPULARITY_WEIGHT = 0.4
_CUSTOMERS_PER_BLOCK = 1024

# Each ALS iteration shuffles a customer's factors to every product block they purchased from, so use more
# blocks than this only when a block's purchases would not fit in a single task.
_PRODUCT_BLOCKS = 8
_PURCHASES_PER_BLOCK = 16_000_000


def product_recommendations(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    top: int = 10,
    held_out_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return each customer's ``top`` ranked products, excluding those they purchased before the holdout period.

    The model is trained only on purchases before the holdout. The hit rate (the share of returning customers
    who then bought a recommended product) is published to ``metrics``, along with a best-seller baseline.
    """
    scratch = Scratch(spark)
    day = F.unix_date("full_date")
    purchases = dated_facts(spark, tables, "customer_id").filter(
        F.col("quantity_sold") > 0
    )
    interactions, last_day = scratch.stage_measured(
        purchases.groupBy("customer_id", "product_id").agg(
            F.min(day).alias("first"), F.max(day).alias("last")
        ),
        F.max("last"),
    )
    cutoff_day = (last_day or 0) - held_out_days
    interactions = interactions.withColumns(
        {"known": F.col("first") <= cutoff_day, "later": F.col("last") > cutoff_day}
    )
    history = interactions.filter("known")
    products, product_count = scratch.stage_counted(
        _rank_by_popularity(history, scratch)
    )
    recommendations = empty_table(spark, RECOMMENDATION_SCHEMA)
    if product_count:
        recommendations = scratch.stage(
            _recommend(history, products, product_count, top, scratch)
        )
    report_metrics(
        spark,
        resolve_output_folder(spark, "recommendations", output),
        _compute_hit_rates(interactions, products, recommendations, top),
    )
    return recommendations


def _rank_by_popularity(history: DataFrame, scratch: Scratch) -> DataFrame:
    """Count ``buyers`` per product and assign a zero-based popularity rank as ``item``, breaking ties by lowest id."""
    order = [F.desc("buyers"), "product_id"]
    buyer_counts = history.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("one")
    )
    ranked = with_running_sums(
        assign_range_slices(buyer_counts, order, scratch),
        F.col("slice"),
        order,
        {"place": "one"},
    )
    return ranked.select(
        "product_id", "buyers", (F.col("place") - 1).cast("int").alias("item")
    )


def _recommend(
    history: DataFrame,
    products: DataFrame,
    product_count: int,
    top: int,
    scratch: Scratch,
) -> DataFrame:
    customers, customer_count = scratch.stage_counted(
        with_sequential_index(
            history.select("customer_id").distinct(), "customer_id", "user"
        )
    )
    purchases = join_dimension(
        history.join(customers, "customer_id"), products, "product_id"
    )
    purchases, purchase_count = scratch.stage_counted(
        purchases.select(F.col("user").cast("int"), "item")
    )
    customer_blocks = min(
        get_shuffle_partitions(history.sparkSession),
        math.ceil(customer_count / _CUSTOMERS_PER_BLOCK),
    )
    product_blocks = max(
        min(customer_blocks, _PRODUCT_BLOCKS),
        math.ceil(purchase_count / _PURCHASES_PER_BLOCK),
    )
    model = ALS(
        rank=_LATENT_FACTORS,
        maxIter=4,
        regParam=_REGULARISATION,
        alpha=_PURCHASE_CONFIDENCE,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=customer_blocks,
        numItemBlocks=min(product_blocks, product_count),
        seed=1,
    ).fit(purchases.withColumn("rating", F.lit(1.0)))

    user_factors = scratch.stage(model.userFactors.toDF("user", "tastes"))
    item_factors = scratch.stage(
        model.itemFactors.toDF("item", "appeal").join(products, "item")
    )
    candidates = join_dimension(
        generate_candidates(
            user_factors, item_factors, product_count, purchases, top, scratch
        ),
        item_factors,
        "item",
    )
    dot_product_sql = " + ".join(
        f"tastes[{factor}] * appeal[{factor}]" for factor in range(_LATENT_FACTORS)
    )
    # The popularity term dominates when a customer's purchase history is sparse.
    score = (
        F.expr(dot_product_sql) + _POPULARITY_WEIGHT * F.col("buyers") / customer_count
    )
    candidates = candidates.select("user", "item", "product_id", score.alias("score"))
    top_products = top_n_per_group(
        candidates, ["user"], [F.desc("score"), "item"], top, "product_rank"
    )
    return top_products.join(customers, "user").select(*RECOMMENDATION_SCHEMA.names)


def generate_candidates(
    user_factors: DataFrame,
    item_factors: DataFrame,
    item_count: int,
    purchases: DataFrame,
    top: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``user``, ``tastes`` (the user's factors) and each candidate ``item`` the user has not purchased.

    The number of candidates per user does not grow with the catalogue. The best-seller list is extended to offset a
    user's purchases, so it alone provides ``top`` candidates as long as the catalogue has enough unpurchased items.
    """
    item_weights = item_factors.select(
        "item", F.posexplode("appeal").alias("taste", "weight")
    )
    top_items = top_n_per_group(
        item_weights, ["taste"], [F.desc("weight"), "item"], PRODUCTS_PER_TASTE, "place"
    )
    ranked_factors = F.sort_array(
        F.transform("tastes", lambda weight, i: F.struct(-weight, i.alias("taste")))
    )["taste"]
    top_factors = user_factors.select(
        "user",
        F.explode(F.slice(ranked_factors, 1, TASTES_PER_CUSTOMER)).alias("taste"),
    )
    factor_candidates = join_dimension(
        top_factors,
        scratch.stage(top_items.select("taste", F.col("item").alias("liked"))),
        "taste",
    )
    user_items = factor_candidates.unionByName(
        purchases, allowMissingColumns=True
    ).groupBy("user")
    user_items = user_items.agg(
        F.collect_list("liked").alias("liked"), F.collect_list("item").alias("owned")
    )
    best_sellers = F.sequence(
        F.lit(0), F.least(F.size("owned") + 2 * top, F.lit(item_count)) - 1
    )
    popular_candidates = F.slice(F.array_except(best_sellers, "owned"), 1, 2 * top)
    candidates = F.array_union(F.array_except("liked", "owned"), popular_candidates)
    return user_items.join(user_factors, "user").select(
        "user", "tastes", F.explode(candidates).alias("item")
    )


def _compute_hit_rates(
    interactions: DataFrame, products: DataFrame, recommendations: DataFrame, top: int
) -> dict[str, float | None]:
    """Compute hit rates among returning customers for the model and the best-seller baseline.

    The baseline recommends each customer's ``top`` most popular unpurchased products. A window partition holds one
    row per product the customer bought, so its size is bounded by the catalogue. Recommendations are joined as one
    array per customer so that the join, window and aggregation share a shuffle.
    """
    recommendation_lists = recommendations.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("offered")
    )
    running_purchased_count = F.count_if("known").over(
        Window.partitionBy("customer_id").orderBy("item")
    )
    customer_hits = (
        join_dimension(interactions, products, "product_id")
        .join(recommendation_lists, "customer_id", "left")
        .withColumn("offered", F.array_contains("offered", F.col("product_id")))
        .withColumn(
            "best_seller",
            ~F.col("known") & (F.col("item") - running_purchased_count < top),
        )
        .groupBy("customer_id")
        .agg(
            (F.bool_or("known") & F.bool_or("later")).alias("judged"),
            (F.count_if("offered") > 0).cast("double").alias("model_hit"),
            (F.count_if("best_seller") > 0).cast("double").alias("best_seller_hit"),
        )
    )
    hit_rates = customer_hits.filter("judged").agg(
        F.count("*").alias("returning_customers"),
        F.avg("model_hit").alias("model_hit_rate"),
        F.avg("best_seller_hit").alias("best_seller_hit_rate"),
    )
    return hit_rates.first().asDict()
