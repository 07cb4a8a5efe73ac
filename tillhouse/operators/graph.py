"""Connected components and PageRank for undirected graphs, implemented as iterative joins.

A graph is a DataFrame of ``node`` and ``neighbour`` that lists each edge in both directions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import Scratch

# The score state is three numbers per node, so the node count bounds the broadcast size.
MAX_BROADCAST_NODES = 500_000

_EDGES_PER_TASK = 50_000
_ITERATIONS_PER_STAGE = 6


def symmetrise_edges(
    edges: DataFrame, src_col: str, dst_col: str, *keep: str
) -> DataFrame:
    """Build a graph by emitting each edge in both directions, retaining the ``keep`` columns."""
    directions = [(src_col, dst_col), (dst_col, src_col)]
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(F.inline(F.array(*directed_edges)), *keep)


def connected_components(graph: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    This is the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves long paths, until every component is a star.
    """
    edges = graph.filter(F.col("neighbour") < F.col("node")).select(
        "node", F.col("neighbour").alias("lower")
    )
    while True:
        edges = scratch.stage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    roots = edges.select("lower", "lower").distinct()
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "least")
    return edges.join(min_neighbours, "lower", "left").select(
        "node", F.coalesce("least", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    src = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(src.alias("node"), F.col("least").alias("lower"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    by_node = symmetrise_edges(edges, "node", "lower").groupBy("node")
    inner_flags = by_node.agg(
        ((F.min("neighbour") < F.col("node")) & (F.count("*") > 1)).alias("inner")
    )
    return inner_flags.filter("inner").isEmpty()


def page_rank(
    graph: DataFrame, damping: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Compute ``degree``, ``strength`` and PageRank ``score`` per ``node`` of a staged graph with edge ``weight``.

    Iteration stops once every score is provably within relative ``tolerance`` of the exact solution,
    which holds when no node's residual exceeds ``tolerance`` times its teleport probability.

    Plain power iteration is fastest on a well-connected graph. If it converges slowly, later steps use over-relaxation
    (second-order Richardson iteration), which is safe because an undirected random walk has only real eigenvalues.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    nodes, (n_nodes, n_edges, total_weight) = scratch.stage_measured(
        graph.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        ),
        F.struct(F.count("*"), F.sum("degree"), F.sum("strength")),
    )
    if not n_nodes:
        return nodes.withColumn("score", F.lit(0.0))
    teleport = (1 - damping) / n_nodes
    probs = graph.join(nodes, "node").select(
        "node", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
    )
    # Zero-weight self-loops carry each node's own scores forward, so each iteration reads the previous state only once.
    transitions = scratch.stage(probs.union(nodes.select("node", "node", F.lit(0.0))))
    # Partition and cache the edges once; only the scores are shuffled or broadcast.
    use_broadcast = n_nodes <= MAX_BROADCAST_NODES
    tasks = min(
        math.ceil(n_edges / _EDGES_PER_TASK),
        int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    transitions = transitions.repartition(
        tasks, "neighbour" if use_broadcast else "node"
    ).persist()

    initial_score = teleport + damping * F.col("strength") / total_weight
    state = nodes.select(
        "node", initial_score.alias("score"), initial_score.alias("before")
    )
    residuals = F.array(
        _max_abs_difference("plain", "before"), _max_abs_difference("before", "older")
    )
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    score_aggs = _next_score_aggregates(damping, teleport, boost=1.0)
    # Each iteration shrinks the error by at least the damping factor, so after this many only rounding error remains.
    max_iterations = math.log(tolerance * teleport / 2, damping)
    try:
        for _ in range(math.ceil(max_iterations / _ITERATIONS_PER_STAGE)):
            for _ in range(_ITERATIONS_PER_STAGE):
                messages = transitions.join(
                    F.broadcast(state) if use_broadcast else state, "node"
                )
                state = (
                    messages.groupBy("neighbour")
                    .agg(*score_aggs)
                    .withColumnRenamed("neighbour", "node")
                )
            state, (residual, previous_residual) = scratch.stage_measured(
                state, residuals
            )
            if residual <= tolerance * teleport:
                break
            if residual > previous_residual * math.sqrt(relaxation_factor - 1):
                score_aggs = _next_score_aggregates(
                    damping, teleport, boost=relaxation_factor
                )
    finally:
        transitions.unpersist()
    return nodes.join(state.select("node", F.col("plain").alias("score")), "node")


def _next_score_aggregates(
    damping: float, teleport: float, boost: float
) -> list[Column]:
    """Build one iteration's aggregates: ``plain`` is the power iteration result, ``score`` its accelerated form."""
    is_self_loop = F.col("node") == F.col("neighbour")
    power_score = teleport + damping * F.sum(F.col("score") * F.col("share"))
    previous_score, older_score = (
        F.max(F.when(is_self_loop, F.col(name))) for name in ("score", "before")
    )
    score = older_score + boost * (power_score - older_score)
    return [
        power_score.alias("plain"),
        score.alias("score"),
        previous_score.alias("before"),
        older_score.alias("older"),
    ]


def _max_abs_difference(left_col: str, right_col: str) -> Column:
    return F.max(F.abs(F.col(left_col) - F.col(right_col)))
