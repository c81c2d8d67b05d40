"""Tests for Orchard's algorithm and product quantization against brute-force search."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pixledger.llm.orchard import OrchardIndex
from pixledger.llm.queries import embedding_codes
from pixledger.llm.vector_codes import compress_vectors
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


def brute_force_quantization(table, dimensions):
    ids, points, labels = zip(
        *sorted(
            quantize_vectors(table, dimensions),
            key=lambda row: (row[0] is None, row[0]),
        )
    )
    codebooks, indexes, distances = zip(
        *(
            run_lloyd_kmeans(subvectors, subvectors[:256], 4)
            for subvectors in np.split(np.array(points), 4, axis=1)
        )
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    errors, error_by_label = sum(distances), Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    codes = [
        "".join(f"{index:02x}" for index in vector_indexes)
        for vector_indexes in zip(*indexes)
    ]
    return sort_rows(
        (*row, error_by_label[label], digest)
        for *row, label in zip(ids, codes, errors, labels)
    )


@pytest.mark.parametrize("size", [1, 2, 15, 16, 17, 256])
@pytest.mark.parametrize(
    ("dimensions", "spread"),
    [(1, 300), (2, 3), (2, 10**9), (3, 10**6), (16, 2), (16, 500)],
)
def test_search_is_exact_and_breaks_ties_by_index(size, dimensions, spread):
    rng = np.random.default_rng(size)
    entries, points = (
        rng.integers(-spread, spread, (count, dimensions)) for count in (size, 1500)
    )
    _, nearest, distances = run_lloyd_kmeans(points, entries, 0)
    actual = OrchardIndex(entries).nearest(points)
    assert (actual.entry.tolist(), actual.distance.tolist()) == (
        nearest.tolist(),
        distances.tolist(),
    )


def test_search_does_not_prune_equidistant_entries():
    assert OrchardIndex(np.array([[0], [10]])).nearest(
        np.array([[5]])
    ).entry.tolist() == [0]


def test_search_terminates_early_on_clustered_points():
    points = np.array(
        [
            row[1]
            for row in quantize_vectors(
                make_blobs(3000, dimensions=16, centres=40, spread=0.1), 16
            )
        ]
    )
    assert OrchardIndex(points[:256]).nearest(points).measured.mean() < 256 / 3


def test_sample_matches_brute_force(spark, sample):
    assert rows(embedding_codes(spark, sample)) == brute_force_quantization(
        read_sample_vectors(sample), 64
    )


@pytest.mark.parametrize(
    "table", [make_edge_case_vectors(8), make_edge_case_vectors(8)[:3]]
)
def test_handles_edge_cases_ties_duplicates_and_small_codebooks(
    strained, tmp_path, table
):
    assert rows(
        embedding_codes(strained, write_embeddings(strained, tmp_path, table))
    ) == brute_force_quantization(table, 8)


@pytest.mark.parametrize("table", [[], [(1, None, None), (2, [1.0] * 3, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, table):
    assert rows(embedding_codes(spark, write_embeddings(spark, tmp_path, table))) == []


def test_reported_error_matches_reconstruction_error(spark):
    table = make_blobs(500, dimensions=6, centres=5, spread=0.05)
    codebooks, encoded_df = compress_vectors(
        embeddings(spark, table), parts=3, entries=16, rounds=1
    )
    decoded = rows(
        encoded_df.select(
            "vec_id", codebooks.decode(col("code")).alias("vector"), "error"
        )
    )
    for (_, point, _), (_, vector, error) in zip(
        quantize_vectors(table, 6), decoded, strict=True
    ):
        assert ((1024 * np.array(vector) - point) ** 2).sum() == error
    assert rows(spark.range(1).select(codebooks.decode(lit(None).cast("binary")))) == [
        (None,)
    ]
