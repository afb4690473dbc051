"""Connected components of a graph given as an edge list of bigint node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime.scratch import materialize, release
from pulsemart.runtime.threads import map_concurrently


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` that is connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-ranked node among itself and its neighbours, with ranks rehashed on every iteration. Each
    iteration removes a constant fraction of the nodes in expectation, so the iteration count is
    logarithmic in component size, regardless of diameter.

    Args:
        edges: node pairs ``a`` and ``b``, in either direction. Duplicates are allowed.
    """
    edges = materialize(_deduplicate_edges(edges), "links")
    labels = None
    seed = 0
    while not edges.isEmpty():
        seed += 1
        merges = materialize(_find_merge_targets(edges, seed), "merges")
        contracted = _deduplicate_edges(_relabel_nodes(edges, merges, "a", "b"))
        if labels is None:
            stale_dfs = [edges]
            edges = materialize(contracted, "links")
            labels = merges
        else:
            stale_dfs = [edges, merges, labels]
            relabelled = _relabel_nodes(labels, merges, "component")
            edges, labels = map_concurrently(
                edges.sparkSession, materialize, [contracted, relabelled]
            )
        release(*stale_dfs)
    return edges.toDF("node", "component") if labels is None else labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        .groupBy("node")
        .agg(expr(f"min_by(near, xxhash64({seed}, near)) AS component"))
    )


def _relabel_nodes(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their merge targets, leaving unmatched ids unchanged."""
    lookups = [Lookup(merges.toDF(name, f"_merged_{name}"), [name]) for name in columns]
    merged = {name: coalesce(f"_merged_{name}", name) for name in columns}
    return (
        join_lookups(df, *lookups, spread_by=df.columns)
        .withColumns(merged)
        .select(df.columns)
    )
