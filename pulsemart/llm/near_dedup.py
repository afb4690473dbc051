"""Cluster near duplicates with b-bit MinHash, without enumerating all pairs in a cluster.

Documents that match in a band share an LSH *bucket*. Candidates are assigned to *comparison groups*
(``arena``), where each *probe* document (``is_guest``) is compared with all other members. A group
is split into *tiles* of two blocks: Spark groups of bounded size that return only connectivity.

1. Each document is grouped under its *leader*, the most central member of its buckets and the
   group's only probe. This pass is linear, and connects even a very large cluster of duplicates.
2. A bucket whose members are now all connected is resolved. Every other bucket is assigned to the
   group of its largest component, with all members outside that component as probes. No candidate
   edge is missed, regardless of bucket size.

A group with many probes usually indicates boilerplate shared by unrelated documents. An exact
linear-time prefilter first prunes documents that share too few shingles with the rest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct

from pulsemart.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    select_texts_by_id,
)
from pulsemart.llm.minhash import MinHash
from pulsemart.llm.sieve import prefilter_by_keys, prefiltered_join
from pulsemart.llm.workers import Columns, map_groups, map_slices
from pulsemart.operators.components import connected_components
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    short_lived_shuffles,
)

BLOCK_DOCS = 256
"""Documents per block. Long documents count as several, which also bounds a block's text size."""

CROWD_BLOCKS = 4
"""Number of probe blocks above which the linear prefilter is cheaper than pairwise comparison."""

_SHINGLES_PER_DOC = 2048


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in a connected component of verified matches, and that
    document is the one kept. The similarity threshold is inclusive. Texts of any length are
    compared in full; null texts and those without words never match. Rows with a null id are
    dropped, and the rest are deduplicated by id. Empty input returns no rows.
    """
    texts = select_texts_by_id(docs)
    sketches = _compute_sketches(texts, minhash)
    components = _find_components(texts, sketches, minhash)
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all columns."""
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs)

    def find_duplicate_ids() -> DataFrame:
        components = _find_components(texts, _compute_sketches(texts, minhash), minhash)
        return components.where("doc_id != component_id").select("doc_id")

    duplicate_ids = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_ids, "dropped"
    )
    return prefiltered_join(docs, duplicate_ids, "doc_id", "left_anti")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"])
        return batch["doc_id"], list(map(len, sets)), *map(list, minhash.sketch(sets))

    ddl = "doc_id long, n_shingles long, bands array<long>, signature array<long>"
    return materialize(map_slices(texts, sketch_batch, ddl), "sketches")


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents that have a near duplicate."""
    with short_lived_shuffles(texts.sparkSession):
        nodes = connected_components(_find_duplicate_edges(texts, sketches, minhash))
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labeled_nodes = join_lookups(
        nodes, Lookup(min_ids, ["component"]), spread_by=["node"]
    )
    return labeled_nodes.selectExpr("node AS doc_id", "component_id")


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to span every component of verified matches."""
    members = _bucket_members(sketches)
    assignments = materialize(
        _select_leaders(members).join(sketches.hint("merge"), "doc_id"), "followers"
    )
    candidate_docs = materialize(
        prefiltered_join(texts, assignments, "doc_id"), "suspects"
    )
    release(assignments)

    candidates = _build_leader_candidates(candidate_docs)
    edges = _compare(
        candidates, _find_oversized_groups(candidates), candidate_docs, minhash
    )

    candidates = _find_unresolved_candidates(
        members, edges.where("NOT is_guest").select("doc_id", "root")
    )
    if not candidates.isEmpty():
        group_sizes = _find_oversized_groups(candidates)
        skewed_groups = group_sizes.where(col("guest_blocks") > CROWD_BLOCKS)
        if not skewed_groups.isEmpty():
            candidates = _prune_unmatchable_docs(
                candidates, skewed_groups, candidate_docs, minhash
            )
            group_sizes = _find_oversized_groups(candidates)
        edges = edges.union(_compare(candidates, group_sizes, candidate_docs, minhash))
    release(members, candidate_docs)
    return edges.selectExpr("label AS a", "root AS b")


def _join_key_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Left join ``summary`` on ``key``, salting hot keys."""
    return join_lookups(df, Lookup(summary, [key]), spread_by=["doc_id"])


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and ``bucket``, for buckets with at least two members.

    ``centrality`` is the total size of a document's buckets. It is highest for the original of many
    near duplicates.
    """
    members = sketches.where("n_shingles > 0").withColumn("bucket", explode("bands"))
    sizes = materialize(members.groupBy("bucket").count().where("count > 1"), "buckets")
    filtered, _ = prefilter_by_keys(members, sizes, ["bucket"])
    shared = join_lookups(
        filtered, Lookup(sizes, ["bucket"], demand=sizes), spread_by=["doc_id"]
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    shared = shared.where("count > 1").select(
        "bucket", "doc_id", "n_shingles", centrality
    )
    return materialize(shared, "members")


def _select_leaders(members: DataFrame) -> DataFrame:
    most_central = F.max(struct("centrality", "doc_id")).alias("best")
    bucket_leaders = _join_key_summary(
        members,
        materialize(members.groupBy("bucket").agg(most_central), "best"),
        "bucket",
    )
    return bucket_leaders.groupBy("doc_id").agg(F.max("best")["doc_id"].alias("leader"))


def _build_leader_candidates(assignments: DataFrame) -> DataFrame:
    """Build the first-pass candidates, with each document starting in its own component."""
    members = assignments.where("doc_id != leader").selectExpr(
        "leader AS arena", "doc_id", "n_shingles", "FALSE AS is_guest"
    )
    leaders = (
        members.select("arena").distinct().selectExpr("arena", "arena", "0L", "TRUE")
    )
    return members.union(leaders).withColumn("label", col("doc_id"))


def _find_unresolved_candidates(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the second-pass candidates: members of buckets that span multiple components."""
    members = members.join(roots.hint("merge"), "doc_id", "left")
    members = materialize(
        members.withColumn("label", coalesce("root", "doc_id")), "members"
    )
    bucket_groups = (
        members.groupBy("bucket", "label")
        .agg(count("*").alias("size"), F.max("centrality").alias("centrality"))
        .groupBy("bucket")
        .agg(
            expr(
                "IF(COUNT(*) > 1, MAX(struct(size, centrality, label)).label, NULL) AS arena"
            )
        )
        .where("arena IS NOT NULL")
    )
    candidates = (
        _join_key_summary(members, materialize(bucket_groups, "arenas"), "bucket")
        .where("arena IS NOT NULL")
        .selectExpr(
            "arena", "doc_id", "n_shingles", "label != arena AS is_guest", "label"
        )
    )
    return materialize(candidates.distinct(), "entrants")


def _find_oversized_groups(candidates: DataFrame) -> DataFrame:
    """Return the probe and non-probe block counts of groups that need more than one of either."""
    block_fraction = f"greatest(n_shingles / {_SHINGLES_PER_DOC}, 1) / {BLOCK_DOCS}"
    group_sizes = candidates.groupBy("arena").agg(
        expr(f"ceil(SUM(IF(is_guest, {block_fraction}, 0))) AS guest_blocks"),
        expr(f"ceil(SUM(IF(is_guest, 0, {block_fraction}))) AS host_blocks"),
    )
    return materialize(
        group_sizes.where("guest_blocks > 1 OR host_blocks > 1"), "sizes"
    )


def _compare(
    candidates: DataFrame,
    group_sizes: DataFrame,
    candidate_docs: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Compare each probe block with its group's other blocks and return each label's ``root``."""
    id_hash = "xxhash64(doc_id)"
    tile_assignments = (
        _join_key_summary(candidates, group_sizes, "arena")
        .selectExpr(
            "*", "greatest(guest_blocks, 1) AS g", "greatest(host_blocks, 1) AS h"
        )
        .selectExpr(
            "*", f"IF(is_guest, pmod({id_hash}, g), g + pmod({id_hash}, h)) AS block"
        )
        .selectExpr("*", "explode(sequence(0, IF(is_guest, g + h, g) - 1)) AS other")
        .where("other != block")
        .withColumn("tile", expr("greatest(block, other) * g + least(block, other)"))
        .select("arena", "tile", "doc_id", "label", "is_guest")
    )
    doc_lookup = Lookup(
        candidate_docs.select("doc_id", "text", "bands", "signature"), ["doc_id"]
    )
    tiles = join_lookups(tile_assignments, doc_lookup, spread_by=["arena", "tile"])
    ddl = "doc_id long, is_guest boolean, label long, root long"
    connect = partial(_connect_tile, minhash=minhash)
    return materialize(map_groups(tiles, ["arena", "tile"], connect, ddl), "links")


def _connect_tile(tile: pa.Table, minhash: MinHash) -> Columns:
    """Find a tile's components. Probes sort first so that a leader is the root in all its tiles."""
    sorted_tile = tile.sort_by([("is_guest", "descending"), ("doc_id", "ascending")])
    (batch,) = sorted_tile.combine_chunks().to_batches()
    bands, signatures = (
        batch[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "signature")
    )
    labels = batch["label"].to_numpy()
    roots = minhash.connect(
        minhash.shingle_sets(batch["text"]), bands, signatures, labels
    )
    return batch["doc_id"], batch["is_guest"], labels, labels[roots]


def _prune_unmatchable_docs(
    candidates: DataFrame,
    skewed_groups: DataFrame,
    candidate_docs: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Drop documents from skewed groups if they cannot match another component in those groups.

    A match must contain at least ``min_percent`` of a document's shingles, so at least that many
    shingles of the document's component must also occur in other components of the skewed groups.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), list(map(len, sets)))
        return labels, np.concatenate(sets).view(np.int64)

    with_sizes = _join_key_summary(candidates, skewed_groups, "arena")
    skewed = with_sizes.where("guest_blocks IS NOT NULL")
    texts = (
        skewed.select("doc_id", "label")
        .distinct()
        .join(candidate_docs.hint("merge"), "doc_id")
    )
    shingles = map_slices(
        texts.select("label", "text"), explode_shingles, "label long, shingle long"
    )
    shingles = materialize(shingles.distinct(), "shingles")
    counts = shingles.groupBy("shingle").agg(
        F.min("label").alias("label"), count("*").alias("n")
    )
    overlap = (
        shingles.selectExpr("label", "1 AS n")
        .union(counts.where("n = 1").selectExpr("label", "-1"))
        .groupBy("label")
        .agg(F.sum("n").alias("n_shared"))
    )
    overlap = materialize(overlap, "shared")
    release(shingles)
    can_match = 100 * col("n_shared") >= minhash.min_percent * col("n_shingles")
    retained = _join_key_summary(with_sizes, overlap, "label").where(
        col("guest_blocks").isNull() | can_match
    )
    return materialize(retained.select(candidates.columns), "entrants")
