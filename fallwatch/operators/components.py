"""Connected components of a large undirected graph, as Spark jobs.

Alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds on any graph, however long its chains.  Each step is a
grouped minimum and a join, so no node's neighbourhood is ever collected in
one place: a hub with millions of neighbours is a skewed join key that AQE
splits, never a list.  Every round's edges are checkpointed to the session's
checkpoint folder, which keeps the plan small and survives lost executors.

At convergence every component is a star around its smallest node, so the
label of a node is the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.session import checkpoint_root


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without self loops or repeats."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return (e.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest neighbour."""
    sym = _both_ways(e)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (sym.where(F.col("v") > F.col("u")).join(low, "u")
           .select(F.col("v").alias("src"), F.col("m").alias("dst")))
    return _normalise(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = e.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = down.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    selves = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _normalise(neighbours.unionByName(selves))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node; ``component`` is the smallest node of it.

    ``edges`` has columns ``src, dst`` (undirected; loops and repeats are
    fine).  ``nodes`` (column ``node``) adds isolated nodes, which form their
    own components.  Node values may be of any orderable type.
    """
    checkpoint_root(edges.sparkSession)
    e = _normalise(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        # converged when no edge was added or removed: one job per round
        changed = (nxt.withColumn("_new", F.lit(True))
                   .join(e.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull()))
        same = changed.isEmpty()
        e = nxt
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    roots = e.select(F.col("a").alias("node")).distinct().join(
        labels.select("node"), "node", "left_anti").withColumn("component", F.col("node"))
    labelled = labels.unionByName(roots)
    if nodes is None:
        return labelled
    missing = (nodes.select("node").distinct().join(labelled.select("node"), "node", "left_anti")
               .withColumn("component", F.col("node")))
    return labelled.unionByName(missing)
