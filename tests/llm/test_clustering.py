"""Tests that k-means with bound-based pruning exactly matches brute-force Lloyd's algorithm."""

import hashlib

import numpy as np
import pytest

from pixledger.llm import clustering
from pixledger.llm.clustering import cluster_vectors, greatest_approach
from pixledger.llm.queries import embedding_clusters
from tests.comparing import sort_rows, rows
from tests.llm.vectors import (
    make_blobs,
    embeddings,
    run_lloyd_kmeans,
    make_edge_case_vectors,
    quantize_vectors,
    read_sample_vectors,
    write_embeddings,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_kmeans(table, dimensions=64, clusters=8, iterations=10):
    quantized = sorted(
        quantize_vectors(table, dimensions),
        key=lambda row: (row[0] is None, digest(f"3:{row[0]}")),
    )
    ids, points, _ = zip(*quantized)
    centroids, assignments, distances = run_lloyd_kmeans(
        points, points[:clusters], iterations
    )
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    return sort_rows(
        (
            vec_id,
            cluster_id,
            distance,
            distances[assignments == cluster_id].sum(),
            distances.sum(),
            digests[cluster_id],
        )
        for vec_id, cluster_id, distance in zip(ids, assignments, distances)
    )


def test_matches_brute_force_on_sample(spark, sample):
    assert rows(embedding_clusters(spark, sample)) == brute_force_kmeans(
        read_sample_vectors(sample)
    )


def test_handles_edge_case_vectors_ties_and_duplicates(strained, tmp_path):
    table = make_edge_case_vectors(64)
    assert rows(
        embedding_clusters(strained, write_embeddings(strained, tmp_path, table))
    ) == brute_force_kmeans(table)


def test_handles_fewer_vectors_than_clusters_and_duplicate_initial_centroids(
    spark, tmp_path
):
    table = [(1, [0.5] * 64, 0), (2, [0.5] * 64, 0), (3, [-0.5] * 64, 0)]
    assert rows(
        embedding_clusters(spark, write_embeddings(spark, tmp_path, table))
    ) == brute_force_kmeans(table)


@pytest.mark.parametrize("table", [[], [(1, None, None)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, table):
    assert (
        rows(embedding_clusters(spark, write_embeddings(spark, tmp_path, table))) == []
    )


def test_rejects_vector_whose_distances_would_overflow(spark):
    with pytest.raises(Exception, match="smaller scale"):
        cluster_vectors(
            embeddings(spark, [(1, [1e30, 0.0], 0)]), dimensions=2, clusters=1
        )


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
def test_distance_decrease_is_bounded_within_cluster_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    before = rng.integers(-60, 60, (40, dimensions))
    after = before + rng.integers(-9, 10, before.shape) * rng.choice(
        [0, 1, 1, 12], (40, 1)
    )
    radii = rng.choice([0, 1, 10, 40, 300], 40).astype(float)
    bounds = greatest_approach(before, after, radii)

    directions = rng.normal(size=(2000, dimensions))
    offsets = (
        directions
        / np.linalg.norm(directions, axis=1, keepdims=True)
        * rng.choice([1, 1, 0.5], (2000, 1))
    )
    for centroid, radius, bound in zip(before, radii, bounds):
        points = (centroid + radius * offsets)[:, None]
        assert (
            np.linalg.norm(points - before, axis=2)
            - np.linalg.norm(points - after, axis=2)
            <= bound
        ).all()
    drifts = np.linalg.norm(after - before, axis=1)
    assert (bounds <= drifts * 1.00001).all() and bounds.mean() < 0.7 * drifts.mean()


def test_geometric_bound_computes_fewer_distances_than_full_drift_bound(
    spark, monkeypatch
):
    def count_distance_computations():
        result = cluster_vectors(
            embeddings(spark, table), dimensions=3, clusters=12, rounds=4, seed=3
        )
        assert rows(result.assignments) == [
            row[:3] for row in brute_force_kmeans(table, 3, 12, 4)
        ]
        return sum(result.measured[1:])

    def full_drift_bound(before, after, radii):
        return np.tile(np.linalg.norm(after - before, axis=1), (len(radii), 1))

    table = make_blobs(3000, dimensions=3, centres=30, spread=0.1)
    geometric_count = count_distance_computations()
    monkeypatch.setattr(clustering, "greatest_approach", full_drift_bound)
    assert geometric_count < 0.9 * count_distance_computations() < 3 * 3000 * 12 / 4
