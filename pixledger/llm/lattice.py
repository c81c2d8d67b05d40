"""Embeddings quantized to integer points, so that sums and distances are exact.

Exact sums do not depend on task completion order, so the centroids computed from them are reproducible on any
cluster. Each point is serialized as a single binary value of little-endian 32-bit integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    inline,
    octet_length,
    posexplode,
)

from pixledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    segment_sums,
)

SCALE = 1024
COMPONENT_DTYPE = np.dtype("<i4")
# The squared distance between two points with at most this norm fits in a signed 64-bit integer.
MAX_NORM = 1.5e9

CLUSTER_STATS_SCHEMA = "array<struct<centre:int,members:long,sums:array<long>>>"


def quantize_embeddings(
    embeddings: DataFrame, *columns: str, scale: int = SCALE
) -> DataFrame:
    """Return `columns` plus `point`, the `embedding` with each component x quantized to floor(scale * x).

    Rows are dropped if their vector is null, empty, or contains a null or non-finite value. A point whose norm exceeds
    `MAX_NORM` raises an error, since its distances could overflow; such vectors need a smaller scale.
    """

    @arrow_udf("binary")
    def to_points(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        offsets = lengths_to_offsets(lengths)
        is_valid = segment_sums(~np.isfinite(values), offsets, np.int64) == 0
        values = np.floor(scale * values[np.repeat(is_valid, lengths)])
        offsets = lengths_to_offsets(lengths * is_valid)
        if (segment_sums(values * values, offsets) > MAX_NORM**2).any():
            raise ValueError(
                f"a vector is longer than {MAX_NORM / scale:g}; choose a smaller scale"
            )
        return to_binary_array(values.astype(COMPONENT_DTYPE), offsets)

    # The explode blocks predicate pushdown, so the UDF is not evaluated a second time for the filter.
    points_df = embeddings.select(
        *columns, explode(array(to_points("embedding"))).alias("point")
    )
    return points_df.filter(num_dimensions("point") > 0)


def num_dimensions(point: Column | str) -> Column:
    """Return the number of components in a serialized point."""
    return (octet_length(point) / COMPONENT_DTYPE.itemsize).cast("int")


def to_point_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    """Deserialize points of equal dimensionality into an int64 matrix with one row per point."""
    return (
        from_binary_array(points, COMPONENT_DTYPE)[0]
        .reshape(-1, dimensions)
        .astype(np.int64)
    )


def collect_first_points(
    points_df: DataFrame, sort_key: Column, count: int, dimensions: int
) -> np.ndarray:
    """Collect the first `count` points by `sort_key` into a matrix. Nulls sort last, and ties are broken by `point`."""
    rows = (
        points_df.orderBy(sort_key.asc_nulls_last(), "point")
        .limit(count)
        .select("point")
        .collect()
    )
    return to_point_matrix(
        pa.array([row.point for row in rows], pa.binary()), dimensions
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norms along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def tallies(points: np.ndarray, assignments: np.ndarray) -> pa.StructArray:
    """Return the point count and component-wise sums of each non-empty cluster."""
    cluster_ids, counts = np.unique(assignments, return_counts=True)
    sums = segment_sums(points[np.argsort(assignments)], lengths_to_offsets(counts))
    cluster_sums = pa.ListArray.from_arrays(
        np.arange(len(cluster_ids) + 1) * points.shape[1], sums.ravel()
    )
    return pa.StructArray.from_arrays(
        [cluster_ids.astype(np.int32), counts, cluster_sums],
        ["centre", "members", "sums"],
    )


def update_centroids(centroids: np.ndarray, stats_df: DataFrame) -> np.ndarray:
    """Recompute each centroid as the floored mean of its cluster from the `tallies` arrays. Empty clusters keep theirs.

    The aggregation runs in Spark, so the driver collects one row per centroid component regardless of the point count.
    """
    totals_df = (
        stats_df.select(inline("tallies"))
        .select("centre", "members", posexplode("sums").alias("position", "sum"))
        .groupBy("centre", "position")
        .agg(F.sum(col("sum").cast("decimal(28)")), F.sum("members"))
    )
    new_centroids = centroids.copy()
    for cluster_id, position, total, count in totals_df.collect():
        new_centroids[cluster_id, position] = int(total) // count
    return new_centroids
