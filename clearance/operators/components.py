"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the *large-star* and *small-star* steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): every step is one aggregation and one join, the number of rounds grows with log² of the
component size (not with its diameter, which matters for long road chains), and at convergence every node points at
the smallest node id of its component. Each round's edges are checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearance.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src"), F.col("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # for every node u and each larger neighbour v: edge (v, min(u, neighbours of u))
    m = e.groupBy("src").agg(F.min("dst").alias("m"))
    out = e.join(m, "src").where(F.col("dst") > F.col("src"))
    out = out.select(F.col("dst").alias("src"), F.least(F.col("src"), F.col("m")).alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    # for every node u and its smaller-or-equal neighbourhood N: edges (v, min(N ∪ {u})) for v in N ∪ {u}
    lower = e.where(F.col("dst") < F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("m"))
    out = lower.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    out = out.unionByName(m.select(F.col("src"), F.col("m").alias("dst")))
    return _undirected(out)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", out: str = "component") -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``src`` and ``dst`` of the same type. Edges to unknown
    nodes add those nodes to the component. Returns (``node``, ``out``).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    e = _undirected(edges).checkpoint()
    while True:
        e2 = _small_star(_large_star(e)).checkpoint()
        # converged when the graph is a set of stars: every node has one smaller neighbour at most, and that one has
        # none. A node between two roots still has to merge them.
        children = e2.where(F.col("dst") < F.col("src")).groupBy("src").agg(
            F.min("dst").alias("low"), F.max("dst").alias("high")
        )
        above = children.select(F.col("src").alias("n"))
        unsettled = children.join(above, F.col("low") == F.col("n"), "left").where("low != high or n is not null")
        e = e2
        if unsettled.isEmpty():
            break
    root = e.groupBy("src").agg(F.min("dst").alias("_root"))
    res = nodes.select(F.col(node)).distinct().join(root, F.col(node) == F.col("src"), "left")
    return res.select(F.col(node), F.least(F.col(node), F.coalesce(F.col("_root"), F.col(node))).alias(out))
