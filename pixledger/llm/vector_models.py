"""Save and load centroids and codebooks, and apply them to new vectors.

Codes cannot be decoded without their codebooks, and a corpus keeps growing after it is clustered. Both model types are
stored as a small Parquet table with one row per entry, which can be joined to clusters or codes in SQL. Applying a
model takes a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from pixledger.llm import lattice
from pixledger.llm.orchard import OrchardIndex
from pixledger.llm.vector_codes import Codebooks
from pixledger.sources.filesystem import literal

# Neighbour lists need memory quadratic in the number of entries, so centroids are searched in blocks of this size.
BLOCK_CENTROIDS = 1024


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write (part, entry, components, scale) to a new path. Raise ValueError if the codebooks are empty."""
    num_parts, num_entries, subvector_dim = codebooks.entries.shape
    if not num_entries:
        raise ValueError("nothing was learned, as there were no usable vectors")
    part_ids, entry_ids = np.divmod(
        np.arange(num_parts * num_entries, dtype=np.int32), num_entries
    )
    components = pa.ListArray.from_arrays(
        np.arange(num_parts * num_entries + 1) * subvector_dim,
        codebooks.entries.ravel(),
    )
    table = pa.table({"part": part_ids, "entry": entry_ids, "components": components})
    spark.createDataFrame(table).withColumn("scale", lit(codebooks.scale)).coalesce(
        1
    ).write.parquet(path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load the codebooks written by `save_codebooks`. The round trip is lossless."""
    table = (
        spark.read.parquet(literal(path))
        .toArrow()
        .sort_by([("part", "ascending"), ("entry", "ascending")])
    )
    num_parts, num_entries = (table[name][-1].as_py() + 1 for name in ("part", "entry"))
    entries = (
        table["components"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(num_parts, num_entries, -1)
    )
    return Codebooks(entries.copy(), table["scale"][0].as_py())


def save_centroids(
    spark: SparkSession, centroids: np.ndarray, path: str, scale: int = lattice.SCALE
) -> None:
    """Write centroids as a single-part codebook whose entry ids are the cluster ids."""
    save_codebooks(spark, Codebooks(centroids[None], scale), path)


def load_centroids(spark: SparkSession, path: str) -> tuple[np.ndarray, int]:
    """Load the centroids and scale written by `save_centroids`."""
    codebooks = load_codebooks(spark, path)
    (centroids,) = codebooks.entries
    return centroids, codebooks.scale


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode vectors with existing codebooks, returning (vec_id, code, error) like `compress_vectors`.

    Invalid vectors and vectors with mismatched dimensions are dropped; every other input row yields one output row.
    Empty codebooks produce an empty result. Only `vec_id` and `embedding` are read.
    """
    num_parts, num_entries, subvector_dim = codebooks.entries.shape
    points_df = _points_with_dimensions(
        embeddings, num_parts * subvector_dim if num_entries else 0, codebooks.scale
    )
    return points_df.select(
        "vec_id", codebooks.encode(col("point")).alias("coded")
    ).select("vec_id", "coded.*")


def assign_clusters(
    embeddings: DataFrame,
    centroids: np.ndarray,
    scale: int = lattice.SCALE,
    block: int = BLOCK_CENTROIDS,
) -> DataFrame:
    """Assign vectors to existing centroids, returning (vec_id, cluster, distance) for the same rows as `cluster_vectors`.

    New vectors have no distance bounds yet, so Orchard's algorithm finds their nearest centroid. Ties go to the lowest
    cluster id, and `block` does not affect the result. The result is empty if there are no centroids.
    """
    num_centroids, dimensions = centroids.shape

    @arrow_udf("cluster int, distance long")
    def find_nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = [
            OrchardIndex(centroids[start : start + block])
            for start in range(0, num_centroids, block)
        ]
        for batch in batches:
            points = lattice.to_point_matrix(batch, dimensions)
            cluster = np.zeros(len(points), np.int32)
            distance = np.full(len(points), np.iinfo(np.int64).max)
            for block_id, index in enumerate(indexes):
                nearest = index.nearest(points)
                is_closer = nearest.distance < distance
                cluster[is_closer], distance[is_closer] = (
                    block_id * block + nearest.entry[is_closer],
                    nearest.distance[is_closer],
                )
            yield pa.StructArray.from_arrays(
                [cluster, distance], ["cluster", "distance"]
            )

    points_df = _points_with_dimensions(
        embeddings, dimensions if num_centroids else 0, scale
    )
    return points_df.select(
        "vec_id", find_nearest_centroid("point").alias("found")
    ).select("vec_id", "found.*")


def _points_with_dimensions(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    return lattice.quantize_embeddings(embeddings, "vec_id", scale=scale).filter(
        lattice.num_dimensions("point") == dimensions
    )
