"""Synthetic test embeddings and a reference implementation of Lloyd's k-means algorithm."""

import math

import numpy as np
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "point",
    "row",
    "cluster",
    "distance",
    "code",
    "error",
    "upper",
    "tallies",
)


def make_edge_case_vectors(dimensions):
    """Return (vec_id, embedding, label) rows with invalid and duplicate vectors, ties, duplicate rows and null ids."""
    rng = np.random.default_rng(5)
    grid_vectors = (rng.integers(-1, 2, (330, dimensions)) / 1024).tolist()
    rows = [
        (n - 20, grid_vectors[n if n % 3 else 0], [None, 1, 2][n % 5 % 3])
        for n in range(330)
    ]
    ones = [1.0] * (dimensions - 1)
    invalid = [
        None,
        [],
        ones,
        [*ones, 1.0] * 2,
        [*ones, None],
        [*ones, math.nan],
        [*ones, -math.inf],
    ]
    extreme = [[0.0] * dimensions, [-1e-30] * dimensions, [*ones, 1e6]]
    rows += [(1000 + n, vector, 3) for n, vector in enumerate(invalid + extreme)]
    return [
        *rows,
        *rows[:5],
        (None, grid_vectors[7], None),
        (2**63 - 1, grid_vectors[8], 1),
    ]


def make_blobs(count, dimensions, centres, spread):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(centres, dimensions))[rng.integers(centres, size=count)]
    vectors += rng.normal(scale=spread, size=vectors.shape)
    return [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))


def write_embeddings(spark, folder, rows):
    embeddings(spark, rows).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def read_sample_vectors(location):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{location}/embeddings.parquet").to_pylist()
    ]


def quantize_vectors(rows, dimensions):
    return [
        (vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def run_lloyd_kmeans(points, centres, iterations):
    """Run brute-force k-means and return the final centres, cluster assignments and squared distances."""
    points = np.array(points)
    centres = np.array(centres)
    for remaining in reversed(range(iterations + 1)):
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster in set(assignments) if remaining else ():
            centres[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return centres, assignments, distances.min(axis=1)
