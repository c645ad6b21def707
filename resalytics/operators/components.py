"""Connected components of an undirected graph held as an edge DataFrame.

The graph is reduced with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Every node ends up linked to the smallest node of its component, in
O(log^2 n) rounds however long the paths are (plain minimum-label
propagation needs as many rounds as the graph's diameter).

Each round is a few aggregations and joins keyed by node id: neighbour
minima are partial aggregates, so a node touching a third of all edges costs
one combined row per map task, and the join that hands that minimum back to
the node's edges is split by adaptive skew handling. No neighbourhood is ever
gathered into one row. Every round's edges are written as Parquet to the
cluster's checkpoint folder (`session.materialize`), so the plan and the
recovery lineage stay one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.session import materialize, remove_scratch, scratch_folder

SRC, DST = "src", "dst"


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(SRC, DST).unionByName(edges.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's closed neighbourhood."""
    directed = _both_ways(edges)
    smallest = directed.groupBy(SRC).agg(F.min(DST).alias("_m")).select(SRC, F.least(SRC, "_m").alias("_m"))
    return (
        directed.where(F.col(DST) > F.col(SRC))
        .join(smallest, SRC)
        .select(F.col(DST).alias(SRC), F.col("_m").alias(DST))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = _both_ways(edges).where(F.col(DST) < F.col(SRC))
    smallest = lower.groupBy(SRC).agg(F.min(DST).alias("_m"))
    to_node = smallest.select(SRC, F.col("_m").alias(DST))
    to_neighbours = (
        lower.join(smallest, SRC).where(F.col(DST) != F.col("_m")).select(F.col(DST).alias(SRC), F.col("_m").alias(DST))
    )
    return to_node.unionByName(to_neighbours)


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller).

    The star steps may emit an edge several times (at most once per edge
    they read); this is the one place a round removes the repeats.
    """
    return edges.select(F.greatest(SRC, DST).alias(SRC), F.least(SRC, DST).alias(DST)).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether canonical edges (larger, smaller) form stars around each component's smallest node.

    That holds when no node links to two smaller nodes and no node that a
    larger one links to has a smaller neighbour itself: every edge then joins
    a leaf to a centre that is smaller than all its leaves. The rounds keep
    the components unchanged, so the centre is the component's smallest
    node. Checked on the edges alone, so a graph that is already a set of
    stars (a pair of users, say) needs no round at all.
    """
    twice = edges.groupBy(SRC).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(SRC)
    centre_with_lower = edges.select(F.col(DST).alias(SRC)).join(edges.select(SRC), SRC, "left_semi")
    return twice.unionByName(centre_with_lower).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node of `edges` (columns `src`, `dst`, comparable ids).

    NULL ends make no edge; an edge from a node to itself only adds the node.
    Returns `node` and `component`, the smallest node id of its component.
    The edges of each round are written to the session's checkpoint folder.
    """
    # Written once: the node list and the first round both read the edges.
    edges = materialize(edges.where(F.col(SRC).isNotNull() & F.col(DST).isNotNull()).select(SRC, DST))
    nodes = edges.select(F.col(SRC).alias("node")).unionByName(edges.select(F.col(DST).alias("node"))).distinct()
    spark = edges.sparkSession
    folder = scratch_folder(spark)
    current = materialize(_canonical(edges.where(F.col(SRC) != F.col(DST))), folder)
    rounds = 0
    while not _settled(current):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        used, folder = folder, scratch_folder(spark)
        current = materialize(_canonical(_small_star(_large_star(current))), folder)
        remove_scratch(spark, used)
        rounds += 1
    # Settled: every edge links a node to its component's smallest node.
    linked = current.select(F.col(SRC).alias("node"), F.col(DST).alias("component"))
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
