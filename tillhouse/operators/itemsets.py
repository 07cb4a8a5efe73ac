"""Frequent itemset mining with exact support counts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookups import join_dimension
from tillhouse.sources.scratch import Scratch

# A basket with more frequent items than this is never expanded in a single task.
LARGE_BASKET = 256


@dataclass(frozen=True)
class Baskets:
    """Staged baskets, filtered to the items that meet the minimum support."""

    contents: DataFrame
    """``basket`` and its ``items`` in ascending order, for baskets with at least two frequent items."""
    item_counts: DataFrame
    """Every ``item`` and the number of ``baskets`` that contain it."""
    total: int
    """The total number of baskets."""
    large: int
    """The number of baskets with more than ``LARGE_BASKET`` frequent items."""


def build_baskets(basket_items: DataFrame, min_count: int, scratch: Scratch) -> Baskets:
    """Group distinct (``basket``, ``item``) rows by basket, dropping items in fewer than ``min_count`` baskets.

    Infrequent items are dropped first, so the number of frequent items bounds even an oversized basket.
    """
    item_counts = scratch.stage(
        basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    )
    frequent_items = item_counts.filter(F.col("baskets") >= min_count).select(
        "item", F.col("item").alias("kept")
    )
    joined = join_dimension(basket_items, frequent_items, "item")
    grouped = joined.groupBy("basket").agg(
        F.sort_array(F.collect_list("kept")).alias("items")
    )
    metrics = F.array(F.count("*"), F.count_if(F.size("items") > LARGE_BASKET))
    contents, (total_count, large_count) = scratch.stage_measured(grouped, metrics)
    return Baskets(
        contents.filter(F.size("items") > 1), item_counts, total_count, large_count
    )


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return the pairs ``item`` < ``partner`` whose support count, ``baskets``, is at least ``min_count``.

    Candidates are generated only from frequent items and feed directly into partial aggregation, so
    per-basket pair rows are never materialised or shuffled.

    Large baskets get two further optimisations. A frequent pair cannot occur only in the ``min_count - 1``
    largest baskets, so those generate no candidates and are only probed for candidates from other baskets.
    The remaining large baskets are split into tiles and distributed across the cluster.
    """
    is_large = F.size("items") > LARGE_BASKET
    tiles = baskets.contents.filter(~is_large).select(
        "items", F.col("items").alias("partners")
    )
    if not baskets.large:
        return _count_tile_pairs(tiles).filter(F.col("baskets") >= min_count)

    large_baskets = baskets.contents.filter(is_large)
    largest = large_baskets.orderBy(F.size("items").desc(), "basket").limit(
        min_count - 1
    )
    counts = _count_tile_pairs(
        tiles.unionByName(
            _split_into_tiles(large_baskets.join(largest, "basket", "left_anti"))
        )
    )
    item_index = (
        largest.select(F.explode("items").alias("item"), "basket")
        .groupBy("item")
        .agg(F.collect_list("basket").alias("holders"))
    )
    probed = counts.join(item_index, "item", "left").join(
        item_index.toDF("partner", "others"), "partner", "left"
    )
    extra_support = F.coalesce(
        F.array_size(F.array_intersect("holders", "others")), F.lit(0)
    )
    totals = probed.select(
        "item", "partner", (F.col("baskets") + extra_support).alias("baskets")
    )
    return totals.filter(F.col("baskets") >= min_count)


def frequent_sets(baskets: Baskets, min_count: int, scratch: Scratch) -> DataFrame:
    """Return every itemset (``items``, ascending) whose support count, ``baskets``, is at least ``min_count``.

    Itemsets grow by one item per pass. Each basket is projected once per frequent prefix it contains, keeping
    only the later items known to extend that prefix, and identical projections are merged into one weighted
    row. All steps are joins and aggregations that can spill to disk, so no task needs an in-memory FP-tree.
    """
    frequent_items = baskets.item_counts.filter(F.col("baskets") >= min_count)
    levels = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    extensions, extension_count = scratch.stage_counted(
        find_frequent_pairs(baskets, min_count).select(
            F.array("item").alias("stem"), "partner", "baskets"
        )
    )
    projections = baskets.contents.select(
        "items", F.posexplode("items").alias("place", "item")
    ).selectExpr(
        "array(item) AS stem",
        "slice(items, place + 2, size(items)) AS rest",
        "1 AS weight",
    )
    while extension_count:
        levels.append(
            extensions.select(
                F.array_append("stem", F.col("partner")).alias("items"), "baskets"
            )
        )
        # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent subsets of size k.
        if extension_count <= len(levels):
            break
        projections = scratch.stage(_extend_prefixes(projections, extensions, scratch))
        extensions, extension_count = scratch.stage_counted(
            projections.select("stem", F.explode("rest").alias("partner"), "weight")
            .groupBy("stem", "partner")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
    return reduce(DataFrame.unionByName, levels)


def _extend_prefixes(
    projections: DataFrame, extensions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Extend each prefix (``stem``) by one item from its suffix (``rest``).

    An item stays in the suffix only if it is a frequent extension of both the old prefix and the new prefix's tail.
    """
    by_prefix = scratch.stage(
        extensions.groupBy("stem")
        .agg(F.collect_list("partner"))
        .toDF("known", "followers")
    )

    def prune_suffixes(df: DataFrame, prefix: Column) -> DataFrame:
        joined = join_dimension(
            df.withColumn("known", prefix), by_prefix, "known"
        ).filter(F.col("followers").isNotNull())
        return joined.select(
            "stem", F.array_intersect("followers", "rest").alias("rest"), "weight"
        )

    extended = (
        prune_suffixes(projections, F.col("stem"))
        .withColumn("item", F.explode("rest"))
        .withColumn("stem", F.array_append("stem", F.col("item")))
    )
    pruned = prune_suffixes(extended, F.slice("stem", 2, F.size("stem"))).filter(
        F.size("rest") > 0
    )
    return pruned.groupBy("stem", F.sort_array("rest").alias("rest")).agg(
        F.sum("weight").alias("weight")
    )


def _split_into_tiles(contents: DataFrame) -> DataFrame:
    """Split each basket into chunks of ``LARGE_BASKET`` items and pair each chunk with itself and all later ones."""

    def explode_chunk_offsets(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("items"), F.lit(LARGE_BASKET)))

    n_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        contents.withColumn("row", explode_chunk_offsets(F.lit(1)))
        .withColumn("column", explode_chunk_offsets(F.col("row")))
        .withColumn("partners", F.slice("items", F.col("column"), LARGE_BASKET))
        .withColumn("items", F.slice("items", F.col("row"), LARGE_BASKET))
        .repartition(n_partitions, "basket", "row", "column")
        .select("items", "partners")
    )


def _count_tile_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.select(F.explode("items").alias("item"), "partners")
        .select("item", F.explode("partners").alias("partner"))
        .filter(F.col("item") < F.col("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("baskets"))
    )
