"""Checkout offers for incoming sales, based on association rules mined from historical baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillhouse.functions.money import safe_divide
from tillhouse.operators.lookups import join_dimension
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.plans.sales import with_pushdown_barrier, parse_sales, prune_sale_schema
from tillhouse.reports.baskets import count_product_pairs, build_product_baskets
from tillhouse.schemas import LONG, TEXT, build_schema
from tillhouse.sources.batches import SEED_BATCH, BatchTable
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, stream_messages
from tillhouse.streaming.runner import StreamJob

# Association rules per antecedent product, highest confidence first. The catalogue size bounds the array length.
RULES_SCHEMA = build_schema(
    basket_product_id=LONG,
    rules=ArrayType(build_schema(offered_product_id=LONG, confidence=DoubleType())),
)

OFFER_SCHEMA = build_schema(
    msg_offset=LONG,
    transaction_id=TEXT,
    basket_product_id=LONG,
    offered_product_id=LONG,
    confidence=DoubleType(),
)


def checkout_offers_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None,
    min_baskets: int = 5
) -> DataFrame:
    """For each message, recommend the highest-confidence associated product that is not already in its basket.

    A rule needs a support of at least ``min_baskets`` historical baskets. Ties are broken by lowest offered
    product id, then lowest purchased product id. Rules are mined on the first run and reused afterwards.
    Appends to ``offers`` and returns that table.
    """
    with StreamJob(spark, "checkout-offers", output, interval) as job:
        rules_table = BatchTable(spark, job.path("offer_rules"), RULES_SCHEMA)
        offers_table = BatchTable(spark, job.path("offers"), OFFER_SCHEMA)
        if not rules_table.exists():
            with Scratch(spark) as scratch:
                baskets = build_product_baskets(spark, tables, min_baskets, scratch)
                rules_table.write(
                    _rank_rules(count_product_pairs(baskets, min_baskets)), SEED_BATCH
                )
        rules = rules_table.read()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            offers_table.write(select_best_offers(batch_df, rules), batch_id)

        job.each_batch(
            stream_messages(spark, tables), "offers", process_batch, cache=False
        )
    return offers_table.read()


def select_best_offers(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence offer for each message that has an applicable rule.

    A basket of ``n`` products can exclude at most ``n - 1`` rules per product, so only the top ``n`` are checked.
    """
    sales = parse_sales(messages, prune_sale_schema("transaction_id", "products"))
    purchased_ids = F.array_distinct(
        F.array_compact(
            F.filter("products", lambda line: line["quantity"] > 0)["product_id"]
        )
    )
    baskets = sales.select(
        "msg_offset",
        "transaction_id",
        with_pushdown_barrier(purchased_ids).alias("basket"),
    )
    items_with_rules = join_dimension(
        baskets.withColumn("basket_product_id", F.explode("basket")),
        rules,
        "basket_product_id",
    )
    top_rules = F.slice("rules", 1, F.size("basket"))
    best_rule = F.slice(
        F.filter(
            top_rules,
            lambda rule: ~F.array_contains("basket", rule["offered_product_id"]),
        ),
        1,
        1,
    )
    candidates = items_with_rules.select(
        "msg_offset", "transaction_id", "basket_product_id", F.inline(best_rule)
    )
    order_by = [F.desc("confidence"), "offered_product_id", "basket_product_id"]
    return top_n_per_group(candidates, ["msg_offset"], order_by, 1, "rank").drop("rank")


def _rank_rules(pairs: DataFrame) -> DataFrame:
    reversed_pairs = pairs.select("partner", "item", "baskets", "partner_baskets")
    directed_pairs = pairs.select("item", "partner", "baskets", "item_baskets").union(
        reversed_pairs
    )
    confidence = safe_divide(F.col("baskets"), F.col("item_baskets")).alias(
        "confidence"
    )
    rule = F.struct(F.col("partner").alias("offered_product_id"), confidence).alias(
        "rule"
    )
    ranked_rules = F.sort_array(F.collect_list(F.struct(-F.col("baskets"), rule)))[
        "rule"
    ]
    return directed_pairs.groupBy(F.col("item").alias("basket_product_id")).agg(
        ranked_rules.alias("rules")
    )
