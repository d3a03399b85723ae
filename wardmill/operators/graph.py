"""Iterative graph algorithms on edge tables. Each pass is materialized in the shared directory."""

from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from wardmill.operators.groups import union_all
from wardmill.operators.skew import ROWS_PER_SHARD, lookup
from wardmill.session import materialize


def connected_components(
    edges: DataFrame, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Find the connected components of an undirected graph of ``src`` and ``dst`` edges.

    Returns ``node`` and ``component``, the component's minimum node ID, for every node with an edge
    to another node. Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each
    component to a star centered on that ID. A path converges in a logarithmic number of passes,
    and the edge count never grows.
    """
    oriented_edges = edges.select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("neighbor")
    ).where(col("node") != col("neighbor"))
    links = materialize(oriented_edges.distinct(), "components")
    while True:
        unconverged_count, max_degree = _convergence_stats(links)
        if not unconverged_count:
            centers = links.select(col("neighbor").alias("node"), "neighbor").distinct()
            return links.union(centers).withColumnRenamed("neighbor", "component")
        with_min_node = partial(
            _with_neighborhood_min, max_degree=max_degree, rows_per_shard=rows_per_shard
        )
        links = _large_star(with_min_node(_symmetrize_edges(links)))
        links = materialize(_small_star(with_min_node(links)).distinct(), "components")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("neighbor", "node"))


def _convergence_stats(links: DataFrame) -> Row:
    """Return the number of non-leaf nodes with a smaller neighbor, and the maximum degree."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbor").alias("least"))
    )
    is_unconverged = (col("degree") > 1) & (col("least") < col("node"))
    return degrees.agg(count_if(is_unconverged), F.max("degree")).first()


def _with_neighborhood_min(
    links: DataFrame, max_degree: int, rows_per_shard: int
) -> DataFrame:
    """Add each neighborhood's minimum node ID, using a window or, if skewed, a salted join."""
    min_node = F.min(least("node", "neighbor"))
    if max_degree <= rows_per_shard:
        return links.withColumn("least", min_node.over(Window.partitionBy("node")))
    neighborhood_mins = links.groupBy("node").agg(min_node.alias("least"))
    return lookup(
        links.distinct(),
        neighborhood_mins,
        "node",
        ["neighbor"],
        "inner",
        rows_per_shard,
    )


def _large_star(neighborhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node of its neighborhood."""
    larger_neighbors = neighborhoods.where(col("neighbor") > col("node"))
    return larger_neighbors.select("neighbor", "least").toDF("node", "neighbor")


def _small_star(neighborhoods: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    source_node = when(col("neighbor") == col("least"), col("node")).otherwise(
        col("neighbor")
    )
    return neighborhoods.select(source_node, "least").toDF("node", "neighbor")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Return the PageRank ``score`` per ``node`` for distinct ``src``, ``dst``, ``weight`` edges.

    Runs until the L1 change of an iteration is below ``tolerance``. Teleportation and dangling-node
    scores are routed through a virtual node, so each iteration is one join and one aggregation,
    with no global sum in between. The result excludes the virtual node, and scores sum to 1.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    transitions = materialize(_transition_weights(edges, damping), "page_rank")
    is_real_node = col("node").isNotNull()
    # The virtual node starts with all the score. Iterations are linear, so propagating the first
    # iteration's delta in the same way as the scores always gives the latest iteration's delta.
    scores = (
        transitions.where(col("src").isNull())
        .select(col("dst").alias("node"), col("share").alias("score"))
        .withColumn("change", col("score") - when(is_real_node, 0).otherwise(1))
    )
    weighted_sums = [
        F.sum(col(name) * col("share")).alias(name) for name in ("score", "change")
    ]
    while True:
        for _ in range(checkpoint_interval):
            contributions = scores.join(transitions, col("node").eqNullSafe(col("src")))
            scores = contributions.groupBy(col("dst").alias("node")).agg(*weighted_sums)
        scores = materialize(scores, "page_rank")
        real_score = when(is_real_node, col("score"))
        l1_delta, total_score = scores.agg(
            F.sum(F.abs("change")), F.sum(real_score)
        ).first()
        if total_score is None or l1_delta < tolerance:
            return scores.where(is_real_node).select(
                "node", (real_score / lit(total_score)).alias("score")
            )


def _transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability ``share`` from ``src`` to ``dst``.

    The virtual node has a null ID. Its self-loop stops scores from oscillating between it and the
    dangling nodes.
    """
    endpoints = [edges.select("src", "weight"), edges.select(col("dst").alias("src"))]
    nodes = union_all(endpoints).groupBy("src").agg(F.sum("weight").alias("outgoing"))
    virtual_node = lit(None).cast(edges.schema["src"].dataType)
    teleport_prob = 1 - damping
    edge_transitions = edges.join(nodes, "src").select(
        "src", "dst", (damping * col("weight") / col("outgoing")).alias("share")
    )
    to_virtual = nodes.select(
        "src", virtual_node, when(col("outgoing") > 0, teleport_prob).otherwise(1.0)
    )
    from_virtual = nodes.select(
        virtual_node, "src", lit(damping / max(nodes.count(), 1))
    )
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        virtual_node, virtual_node, lit(teleport_prob)
    )
    return edge_transitions.union(to_virtual).union(from_virtual).union(self_loop)
