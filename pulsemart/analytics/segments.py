"""K-means segmentation of respondents by their scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pulsemart.operators.conform import INDEX_SCORES, score_responses
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.runtime.scratch import materialize
from pulsemart.surveys import ROW_IDX

RESTARTS = 20

_SCORE_DIRECTIONS = np.array([-1, 1, 1])

_SEGMENTS_DDL = (
    "stress int, balance int, productivity int, segment int, "
    "centre_stress double, centre_balance double, centre_productivity double"
)


class _Clustering(NamedTuple):
    """A k-means result: cluster labels, centroids, and the weighted sum of squared distances."""

    clusters: np.ndarray
    centres: np.ndarray
    spread: float


def segment_respondents(
    responses: DataFrame, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each response's scores, its k-means ``segment`` and that segment's centroid.

    Segment 1 has the lowest wellbeing. Three scores from 1 to 5 allow 125 distinct points, so Spark
    counts the responses per point and the driver clusters those weighted points. This is equivalent
    to k-means on all responses but needs only one pass.
    """
    score_cols = list(INDEX_SCORES)
    scored_df = materialize(
        score_responses(responses, ROW_IDX).select(ROW_IDX, *score_cols), "scores"
    )
    counts = sorted(scored_df.groupBy(*score_cols).count().collect())

    assignments = []
    if counts:
        points = np.array(counts)[:, :-1]
        weights = np.array(counts)[:, -1]
        best = _find_best_clustering(
            points, weights, min(n_segments, len(points)), seed
        )
        cluster_order = list(
            np.argsort(best.centres @ _SCORE_DIRECTIONS, kind="stable")
        )
        for point, cluster in zip(points, best.clusters, strict=True):
            assignments.append(
                (*point, cluster_order.index(cluster) + 1, *best.centres[cluster])
            )
    segments_df = create_small_dataframe(
        responses.sparkSession, assignments, _SEGMENTS_DDL
    )
    return scored_df.join(broadcast(segments_df), score_cols).select(
        ROW_IDX, *segments_df.columns
    )


def _find_best_clustering(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> _Clustering:
    rng = np.random.default_rng(seed)
    initial_centres = (
        rng.choice(points, n_clusters, replace=False).astype(float)
        for _ in range(RESTARTS)
    )
    return min(
        (_run_kmeans(points, weights, centres) for centres in initial_centres),
        key=lambda run: run.spread,
    )


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> _Clustering:
    """Run Lloyd's algorithm to convergence, reseeding any empty cluster at the farthest point."""
    labels = None
    while True:
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        new_labels = distances.argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return _Clustering(labels, centres, weights @ distances.min(axis=1))
        member_weights = (new_labels == np.arange(len(centres))[:, None]) * weights
        sizes = member_weights.sum(axis=1)
        if sizes.all():
            labels = new_labels
            centres = member_weights @ points / sizes[:, None]
        else:
            labels, centres[sizes.argmin()] = (
                None,
                points[distances.min(axis=1).argmax()],
            )
