"""Tests that saved centroids and codebooks reproduce training results and match brute-force search on new vectors."""

import numpy as np
import pytest

from pixledger.llm import vector_models
from pixledger.llm.clustering import cluster_vectors
from pixledger.llm.vector_codes import Codebooks, compress_vectors
from tests.comparing import plan_of, rows

INVALID_VECTORS = [None, [], [0.5, None, 0.0, 0.0], [float("nan")] * 4, [1.0] * 6]


def embeddings(spark, points):
    vectors = [*(points / 4).tolist(), *INVALID_VECTORS]
    records = [(vec_id, vector, "clash") for vec_id, vector in enumerate(vectors)]
    return spark.createDataFrame(
        records, "vec_id long, embedding array<double>, point string"
    )


def make_grid_points(seed):
    """Return random points on a small integer grid, so that ties and duplicates are common."""
    return np.random.default_rng(seed).integers(-2, 3, (200, 4))


def squared_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def test_assigns_clusters_with_saved_centroids(spark, tmp_path):
    train_df = embeddings(spark, make_grid_points(0))
    new_points = make_grid_points(1)
    clustering = cluster_vectors(train_df, dimensions=4, clusters=7, rounds=1, scale=4)
    vector_models.save_centroids(
        spark, clustering.centroids, f"{tmp_path}/model", scale=4
    )
    centroids, scale = vector_models.load_centroids(spark, f"{tmp_path}/model")
    assert rows(vector_models.assign_clusters(train_df, centroids, scale)) == rows(
        clustering.assignments
    )

    assigned_df = vector_models.assign_clusters(
        embeddings(spark, new_points), centroids, scale, block=3
    )
    assert "Exchange" not in plan_of(assigned_df)
    assert rows(assigned_df) == [
        (n, dists.argmin(), dists.min())
        for n, dists in enumerate(squared_distances(new_points, clustering.centroids))
    ]


def test_encodes_vectors_with_saved_codebooks(spark, tmp_path):
    train_df = embeddings(spark, make_grid_points(0))
    new_points = make_grid_points(1)
    trained_codebooks, encoded_df = compress_vectors(
        train_df, parts=2, entries=9, rounds=1, scale=4
    )
    vector_models.save_codebooks(spark, trained_codebooks, f"{tmp_path}/model")
    loaded_codebooks = vector_models.load_codebooks(spark, f"{tmp_path}/model")
    assert rows(vector_models.encode_vectors(train_df, loaded_codebooks)) == rows(
        encoded_df
    )

    subspace_dists = np.stack(
        [
            squared_distances(*pair)
            for pair in zip(np.hsplit(new_points, 2), trained_codebooks.entries)
        ],
        axis=1,
    )
    expected = [
        (n, bytes(dists.argmin(axis=1).tolist()), dists.min(axis=1).sum())
        for n, dists in enumerate(subspace_dists)
    ]
    assert (
        rows(
            vector_models.encode_vectors(
                embeddings(spark, new_points), loaded_codebooks
            )
        )
        == expected
    )


def test_handles_empty_models(spark, tmp_path):
    vectors_df = embeddings(spark, make_grid_points(0))
    codebooks = Codebooks(np.zeros((2, 0, 2), np.int64), 4)
    assert rows(vector_models.encode_vectors(vectors_df, codebooks)) == []
    assert (
        rows(vector_models.assign_clusters(vectors_df, np.zeros((0, 4), np.int64)))
        == []
    )
    with pytest.raises(ValueError, match="nothing was learned"):
        vector_models.save_codebooks(spark, codebooks, f"{tmp_path}/model")
