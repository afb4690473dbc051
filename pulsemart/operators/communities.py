"""Community detection in a weighted graph using the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain, then each community
is contracted to a single node. This repeats until no two communities are connected clearly more
strongly than expected by chance. The graph remains a DataFrame throughout, and the number of
communities is determined by the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, islice, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, try_divide, xxhash64

from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime.scratch import materialize, release
from pulsemart.runtime.threads import map_concurrently

SWEEPS_PER_LEVEL = 3

MIN_LIFT = 1.5
"""Nodes merge when the ratio of observed to expected edge weight exceeds this threshold."""

_INITIAL_LIFTS = (4.0, 2.0)
"""Stricter thresholds for the first levels, so that a hub does not absorb the whole graph."""


def find_communities(edges: DataFrame) -> DataFrame:
    """Return the ``community``, ``degree`` and ``loyalty`` of each ``node`` that has an edge.

    Loyalty is 1 if all of a node's edges are within its community, 0 if the internal share equals
    that expected by chance, and null if there is only one community. The result is independent of
    input partitioning.

    Args:
        edges: bigint nodes ``a`` and ``b`` and an integer ``weight``, each edge in one direction.
    """
    original = materialize(
        _sum_edge_weights(edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight"))
    )
    total_weight = float(original.agg(F.sum("weight")).first()[0] or 1)
    sweeps = count()
    lifts = chain(_INITIAL_LIFTS, repeat(MIN_LIFT))
    graph = original
    nodes = materialize(_init_singleton_communities(original), "nodes")
    members = materialize(nodes, "members")
    while _can_merge(graph, nodes, MIN_LIFT / total_weight):
        nodes = _run_local_moves(graph, nodes, next(lifts) / total_weight, sweeps)
        contracted = _map_to_communities(
            _map_to_communities(graph, nodes, "a"), nodes, "b"
        )
        stale_dfs = [nodes, members] if graph is original else [nodes, members, graph]
        tables = [
            _sum_edge_weights(contracted),
            _map_to_communities(members, nodes, "community"),
        ]
        graph, members = map_concurrently(edges.sparkSession, materialize, tables)
        nodes = materialize(_init_singleton_communities(graph), "nodes")
        release(*stale_dfs)

    members = _run_local_moves(original, members, MIN_LIFT / total_weight, sweeps)
    internal_weights = _compute_community_weights(original, members).where(
        "community = own"
    )
    share = col("weight") / col("degree")
    expected_share = col("volume") / total_weight
    loyalty = try_divide(share - expected_share, 1 - expected_share).alias("loyalty")
    return internal_weights.select("node", "community", "degree", loyalty)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    degrees = graph.groupBy("a").agg(F.sum("weight").alias("degree"))
    return degrees.selectExpr("a AS node", "a AS community", "degree")


def _map_to_communities(df: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Replace the node ids in a column with their community ids."""
    labels = Lookup(
        nodes.selectExpr(f"node AS {column}", "community AS _label"), [column]
    )
    labelled = join_lookups(df, labels, spread_by=df.columns)
    return labelled.withColumn(column, col("_label")).drop("_label")


def _can_merge(graph: DataFrame, nodes: DataFrame, penalty: float) -> bool:
    """Check whether any edge weight exceeds ``penalty`` times the product of its nodes' degrees."""
    degree_lookups = (
        Lookup(nodes.selectExpr(f"node AS {e}", f"degree AS of_{e}"), [e]) for e in "ab"
    )
    edges = join_lookups(graph.where("a < b"), *degree_lookups, spread_by=["a", "b"])
    return not edges.where(
        col("weight") > penalty * col("of_a") * col("of_b") + 1e-6
    ).isEmpty()


def _compute_community_weights(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum each node's edge ``weight`` to its ``own`` and each neighbouring ``community``."""
    community_edges = _map_to_communities(graph.where("a != b"), nodes, "b")
    candidates = _sum_edge_weights(
        community_edges.union(nodes.selectExpr("node", "community", "0L"))
    )
    volumes = materialize(
        nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    )
    return join_lookups(
        candidates.toDF("node", "community", "weight"),
        Lookup(nodes.withColumnRenamed("community", "own"), ["node"]),
        Lookup(volumes, ["community"]),
        spread_by=["node", "community"],
    )


def _run_local_moves(
    graph: DataFrame, nodes: DataFrame, penalty: float, sweeps: Iterator[int]
) -> DataFrame:
    """Run ``SWEEPS_PER_LEVEL`` sweeps of local moves, updating all nodes simultaneously.

    Nodes may only move to lower-ranked communities, which prevents two nodes from swapping. The
    ranking is reversed or reseeded on each sweep.
    """
    other_volume = expr("volume - IF(community = own, degree, 0)")
    gain = col("weight") - penalty * col("degree") * other_volume
    best = F.max(struct(gain, expr("community = own"), "community"))["community"]
    for sweep in islice(sweeps, SWEEPS_PER_LEVEL):
        src_rank, dst_rank = (
            xxhash64(lit(sweep // 2), name) for name in ("own", "community")
        )
        candidates = _compute_community_weights(graph, nodes).where(
            dst_rank <= src_rank if sweep % 2 else dst_rank >= src_rank
        )
        updated = materialize(
            candidates.groupBy("node", "degree").agg(best.alias("community")), "nodes"
        )
        release(nodes)
        nodes = updated
    return nodes
