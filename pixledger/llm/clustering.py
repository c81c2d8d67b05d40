"""Exact k-means that prunes distance computations with tight geometric bounds (Ryšavý and Hamerly 2016).

Each vector stores an upper bound on the distance to its assigned centroid and a lower bound for every other centroid.
When a centroid moves, the triangle inequality would reduce all of its lower bounds by the full drift. However, each
cluster lies within a bounding sphere, and unless the centroid moves directly toward that sphere, no point in it gets
closer by the full drift. Each (cluster, centroid) pair therefore gets its own, smaller decrement. Distances are
computed, in integer arithmetic, only for vectors whose bounds then overlap.

Each iteration reads the vectors and their bounds and checkpoints them to the shared directory, along with per-batch
partial sums. Vectors are never shuffled, and losing an executor only loses its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2

from pixledger.llm import lattice
from pixledger.llm.arrays import to_binary_array, from_binary_array
from pixledger.llm.lattice import squared_norms
from pixledger.sources.scratch import RollingCheckpoint

# Bounds are widened by this relative margin, which far exceeds any floating-point rounding error.
_MARGIN = 2.0**-20
_LOWER = np.dtype("<f4")
_BOUNDS_PER_BATCH = 2**22
_STATE = (
    "vec_id long, point binary, cluster int, upper double, lower binary, "
    f"distance long, measured int, tallies {lattice.CLUSTER_STATS_SCHEMA}"
)


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids`, and `assignments` of (vec_id, cluster, distance) with squared distances.

    `measured` holds the number of distances computed per iteration. Without pruning, this would be the number of
    vectors times the number of centroids.
    """

    centroids: np.ndarray
    assignments: DataFrame
    measured: tuple[int, ...]


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = lattice.SCALE,
) -> ClusteringResult:
    """Run Lloyd's algorithm on the output of `quantize_embeddings`, followed by a final assignment step.

    The initial centroids are the points with the smallest SHA-256 of '<seed>:<vec_id>', so there are fewer than
    `clusters` if there are too few points. Ties go to the lower cluster id, and an empty cluster keeps its centroid.
    Invalid vectors and those whose length differs from `dimensions` are dropped. All other rows are clustered,
    including duplicates and rows with a null id; null ids are chosen last as initial centroids. Only `vec_id` and
    `embedding` are read, and empty input produces no centroids.
    """
    if clusters < 1 or dimensions < 1:
        raise ValueError("clusters and dimensions must be at least 1")
    checkpoint = RollingCheckpoint("cluster-bounds")
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    points = lattice.quantize_embeddings(vectors, "vec_id", scale=scale)
    state = checkpoint.store(
        points.filter(lattice.num_dimensions("point") == dimensions)
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    centroids = lattice.collect_first_points(state, sample_key, clusters, dimensions)

    initial_columns = {
        "cluster": lit(0),
        "upper": lit(np.inf),
        "lower": lit(bytes(len(centroids) * _LOWER.itemsize)),
    }
    state = state.withColumns(initial_columns)
    prev_centroids = centroids
    radii = np.zeros(len(centroids))
    distance_counts = []
    for _ in range(rounds if len(centroids) else 0):
        state = checkpoint.store(
            _update_assignments(state, prev_centroids, centroids, radii).drop(
                "distance"
            )
        )
        cluster_stats = state.groupBy("cluster").agg(
            F.max("upper").alias("radius"), F.sum("measured").alias("work")
        )
        cluster_stats = cluster_stats.toArrow()
        radii = np.zeros(len(centroids))
        radii[cluster_stats["cluster"].to_numpy()] = cluster_stats["radius"].to_numpy()
        distance_counts.append(int(cluster_stats["work"].to_numpy().sum()))
        prev_centroids = centroids
        centroids = lattice.update_centroids(centroids, state)
        if np.array_equal(prev_centroids, centroids):
            break
    assignments = _update_assignments(
        state, prev_centroids, centroids, radii, all_distances=True
    ).select("vec_id", "cluster", "distance")
    return ClusteringResult(
        centroids, checkpoint.store(assignments), tuple(distance_counts)
    )


def greatest_approach(
    before: np.ndarray, after: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a matrix whose [i, j] entry bounds how much closer centroid j got to a point within `radii[i]` of `before[i]`.

    Take the midpoint of j's displacement as the origin and its direction as an axis. For a point at coordinate `a` on
    that axis, the distance decreases by 2 * a * drift / s, where s is the sum of its distances to j's old and new
    positions. Since s is at least the drift and at least twice the distance to the origin, the decrease is at most
    2 * a, and at most the drift times the cosine of the point's angle with the axis. Over a sphere, that angle is
    smallest at a tangent in the plane through the axis and the centre.
    """
    max_decrease = np.zeros((len(before), len(before)))
    for centroid_id in np.flatnonzero((before != after).any(axis=1)):
        displacement = (after[centroid_id] - before[centroid_id]).astype(np.float64)
        drift = np.linalg.norm(displacement)
        centres = before - (before[centroid_id] + after[centroid_id]) / 2
        parallel = centres @ displacement / drift
        perpendicular = np.linalg.norm(
            centres - np.outer(parallel, displacement / drift), axis=1
        )
        padded_radii = radii * (1 + _MARGIN)
        distance = np.hypot(parallel, perpendicular)

        origin_outside = distance > padded_radii
        angle = np.zeros(len(before))
        angle[origin_outside] = np.arctan2(perpendicular, parallel)[
            origin_outside
        ] - np.arcsin(padded_radii[origin_outside] / distance[origin_outside])
        decrease = np.minimum(
            2 * (parallel + padded_radii), drift * np.cos(np.maximum(angle, 0))
        )
        max_decrease[:, centroid_id] = np.maximum(decrease, 0) + drift * _MARGIN
    return max_decrease


def _update_assignments(
    state: DataFrame,
    prev_centroids: np.ndarray,
    centroids: np.ndarray,
    radii: np.ndarray,
    all_distances: bool = False,
) -> DataFrame:
    """Update assignments and bounds after the centroids move. `distance` is -1 if pruned; `all_distances` fills it in."""
    num_clusters, dimensions = centroids.shape
    drifts = np.sqrt(squared_norms(centroids - prev_centroids)) * (1 + _MARGIN)
    max_decrease = greatest_approach(prev_centroids, centroids, radii)
    batch_rows = max(_BOUNDS_PER_BATCH // max(num_clusters, dimensions), 1)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, batch_rows)
            for batch in batches
            for start in range(0, len(batch), batch_rows)
        ):
            points = lattice.to_point_matrix(rows["point"], dimensions)
            cluster = rows["cluster"].to_numpy().copy()
            upper = rows["upper"].to_numpy() + drifts[cluster]
            lower = (
                from_binary_array(rows["lower"], _LOWER)[0].reshape(-1, num_clusters)
                - max_decrease[cluster]
            )
            distance, distance_counts = _reassign_ambiguous_points(
                points, centroids, cluster, upper, lower, all_distances
            )

            lower_float32 = (np.maximum(lower, 0) * (1 - _MARGIN)).astype(_LOWER)
            partial_sums = lattice.tallies(points, cluster)
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "point": rows["point"],
                    "cluster": cluster,
                    "upper": upper,
                    "lower": to_binary_array(
                        lower_float32.ravel(), np.arange(len(rows) + 1) * num_clusters
                    ),
                    "distance": distance,
                    "measured": distance_counts,
                    # Store the partial sums for the whole batch in its first row.
                    "tallies": pa.ListArray.from_arrays(
                        np.minimum(np.arange(len(rows) + 1), 1) * len(partial_sums),
                        partial_sums,
                    ),
                }
            )

    return state.select("vec_id", "point", "cluster", "upper", "lower").mapInArrow(
        assign_clusters, _STATE
    )


def _reassign_ambiguous_points(
    points: np.ndarray,
    centroids: np.ndarray,
    cluster: np.ndarray,
    upper: np.ndarray,
    lower: np.ndarray,
    all_distances: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Update `cluster` and both bounds in place. Return each point's squared distance and number of distances computed."""
    is_candidate = (lower <= upper[:, None]) & (
        np.arange(len(centroids)) != cluster[:, None]
    )
    ambiguous = np.flatnonzero(is_candidate.any(axis=1) | all_distances)
    distance = np.full(len(points), -1)
    distance_counts = np.zeros(len(points), np.int32)

    def compute_distances(
        rows: np.ndarray, centroid_ids: np.ndarray | int
    ) -> np.ndarray:
        squared = squared_norms(points[rows] - centroids[centroid_ids])
        lower[rows, centroid_ids] = np.sqrt(squared)
        distance_counts[rows] += 1
        return squared

    def set_best_distance(rows: np.ndarray, squared: np.ndarray) -> None:
        distance[rows], upper[rows] = squared, np.sqrt(squared) * (1 + _MARGIN)

    set_best_distance(ambiguous, compute_distances(ambiguous, cluster[ambiguous]))
    for candidate in range(len(centroids)):
        rows = np.flatnonzero(
            is_candidate[:, candidate] & (lower[:, candidate] <= upper)
        )
        squared = compute_distances(rows, candidate)
        is_better = (squared < distance[rows]) | (
            (squared == distance[rows]) & (candidate < cluster[rows])
        )
        cluster[rows[is_better]] = candidate
        set_best_distance(rows[is_better], squared[is_better])
    return distance, distance_counts
