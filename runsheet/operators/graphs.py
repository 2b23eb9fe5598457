"""Graph traversal over paths of any length in a logarithmic number of joins.

Each iteration is checkpointed to shared scratch space, which truncates the query plan and limits
recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.operators.frames import join_summary
from runsheet.runtime import IterationCheckpointer


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``(source, target)`` links, at most one per source, to their terminal targets.

    Returns each ``source`` with its final ``target`` and the number of ``hops``; both are null if
    the chain enters a cycle. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    non_terminal_nodes = links.select(
        F.col("source").alias("target"), F.lit(True).alias("open")
    )
    chains = links.join(non_terminal_nodes, "target", "left").withColumn(
        "hops", F.lit(1)
    )
    checkpointer = IterationCheckpointer()
    prev_unresolved_count = None
    while True:
        chains = checkpointer.keep(chains)
        unresolved_count = chains.filter("open").count()
        # An unchanged count means only chains that enter a cycle remain: any unresolved acyclic
        # chain passes through a source that this iteration would have resolved.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        next_hops = chains.select(
            F.col("source").alias("target"), F.struct("*").alias("next")
        )
        chains = chains.join(next_hops, "target", "left").select(
            "source",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            "next.open",
        )
    is_resolved = F.isnull("open")
    return chains.select(
        "source", *(F.when(is_resolved, F.col(c)).alias(c) for c in ("target", "hops"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, of: DataFrame) -> DataFrame:
    return join_summary(
        edges, of.groupBy("node").agg(F.min("other").alias("least")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = _symmetrize_edges(edges)
    ascending_edges = _with_min_neighbour(
        symmetric_edges.filter(F.col("other") > F.col("node")), of=symmetric_edges
    )
    return ascending_edges.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum.

    Edges must be directed from the larger node to the smaller one.
    """
    new_source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    edges_with_min = _with_min_neighbour(edges, of=edges)
    return edges_with_min.select(
        new_source.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected ``(node, other)`` edge list with its ``component``.

    The label is the component's minimum node. Implements the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    high-degree nodes are processed only in aggregations and joins, where Spark can handle the skew.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.keep(edges)
    while True:
        edges = checkpointer.keep(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    members = edges.select("node", F.col("other").alias("component"))
    return members.union(members.select("component", "component").distinct())
