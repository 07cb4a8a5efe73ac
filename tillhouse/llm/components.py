"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join. Neither collects adjacency lists, so a component can
span any fraction of the graph. The number of iterations is logarithmic in the size of the largest component.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import skew_join_aggregate
from tillhouse.sources.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id reachable via undirected (``a``, ``b``) edges.

    The minimum node of each component is omitted from the result.
    """
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, edge_count = scratch.stage_counted(
        oriented_edges.filter(F.col("high") != F.col("low"))
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while edge_count and unchanged_steps < 2:
        edges, changed_count = scratch.stage_measured(
            next(steps)(edges), F.count_if("moved")
        )
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = skew_join_aggregate(edges, min_neighbours, "low", "left")
    return joined.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join_aggregate(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    needs_rewiring = F.col("low") != F.col("least")
    rewired_edges = joined.select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        needs_rewiring.alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
