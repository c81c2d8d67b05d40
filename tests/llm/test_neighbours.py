"""Tests for multi-index hashing against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixledger.llm.neighbours import (
    CODE_BITS,
    MultiIndex,
    binary_codes,
    learn_rotation,
    nearest_neighbours,
)
from pixledger.llm.queries import embedding_neighbours
from tests.comparing import rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, ids, vectors, k):
    row_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    hits = 0
    for query_id, _, vec_id, score in neighbours:
        scores = vectors @ vectors[row_by_id[query_id]]
        assert vec_id != query_id and score == pytest.approx(
            scores[row_by_id[vec_id]], rel=1e-12
        )
        scores[row_by_id[query_id]] = -math.inf
        hits += (scores > scores[row_by_id[vec_id]]).sum() < k
    assert [row[:2] for row in neighbours] == [
        (n, rank) for n in sorted(ids) if n % 20 == 0 for rank in range(1, k + 1)
    ]
    return hits / len(neighbours)


def test_probing_retrieves_all_codes_within_radius():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 24)) + np.linspace(-4, 4, 900)[:, None]
    codes = binary_codes(vectors, learn_rotation(vectors))
    index = MultiIndex(codes)
    seen_distances = np.full(900, -1, np.int16)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in range(CODE_BITS + 1):
        assert (
            index.widen(codes[0], seen_distances, radius - 1, radius).tolist()
            == np.flatnonzero(distances == radius).tolist()
        )
        assert radius > 10 or (seen_distances < 0).mean() > 0.4


def test_recall_on_sample(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet").to_pydict()
    neighbours = rows(embedding_neighbours(spark, large_sample))
    assert (
        compute_recall(neighbours, table["vec_id"], np.array(table["embedding"]), 20)
        > 0.93
    )


def test_recall_with_clusters_and_varying_norms_across_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 32))[rng.integers(6, size=1500)]
    vectors = (1 + 2 * centres + rng.standard_normal((1500, 32))) * rng.lognormal(
        0, 0.5, (1500, 1)
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        queries_df, vectors_df, 10, sample_rows=300, shard_rows=400
    )
    assert compute_recall(rows(neighbours_df), range(1500), vectors, 10) > 0.93


def test_breaks_ties_by_id_across_search_rounds_and_skips_empty_shards(spark):
    vectors_df = spark.createDataFrame(
        [(n, [1.0, 2.0] if n % 2 else [0.5, 1.0]) for n in range(-9, 21)], SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id IN (-7, 20)"), vectors_df, 3, shard_rows=1
    )
    expected = [
        (-7, 1, -9),
        (-7, 2, -5),
        (-7, 3, -3),
        (20, 1, -9),
        (20, 2, -7),
        (20, 3, -5),
    ]
    assert rows(neighbours_df, "query_id", "rank", "vec_id") == expected


def test_handles_edge_cases_and_ties(spark):
    invalid_rows = [
        (None, [9.0, 9.0]),
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
    ]
    invalid_rows += [(14, [1.0, math.nan]), (15, [-math.inf, 1.0])]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 2.0]),
        (1, [-1.0]),
    ]
    valid_rows += [(4, [1.0, 0.0]), (4, [3.0, 0.0])]
    vectors_df = spark.createDataFrame(invalid_rows + valid_rows, SCHEMA).selectExpr(
        "*", "1 score", "1 rank", "1 shard"
    )
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id NOT BETWEEN 1 AND 4")
    expected = [(0, 1, 4, 3.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -1.0)]
    assert rows(nearest_neighbours(queries_df, vectors_df, shard_rows=2)) == expected
    assert rows(nearest_neighbours(queries_df, vectors_df, 2)) == expected[:2]
    assert rows(nearest_neighbours(queries_df, vectors_df.limit(0))) == []
