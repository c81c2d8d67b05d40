"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest centroid
in its subspace's codebook, found with Orchard's algorithm. The codebooks are trained on all vectors. Each training
iteration is a single scan in which every batch emits partial sums per centroid, so no vectors are shuffled and only the
codebooks are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, struct

from pixledger.llm import lattice
from pixledger.llm.arrays import to_binary_array, flatten_bytes
from pixledger.llm.corpus import materialize_and_cleanup
from pixledger.llm.orchard import OrchardIndex
from pixledger.sources.scratch import keeping_scratch, releasing_scratch

MAX_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) indexed by subspace, code and component, for vectors multiplied by `scale`."""

    entries: np.ndarray
    scale: int

    def encode(self, point: Column) -> Column:
        """Encode a quantized embedding as a struct of its `code` (one byte per subvector) and squared `error`."""

        @arrow_udf("code binary, error long")
        def encode_points(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, indices, errors in self._search(batches):
                codes = to_binary_array(
                    indices.astype(np.uint8).ravel(),
                    np.arange(len(indices) + 1) * len(self.entries),
                )
                yield pa.StructArray.from_arrays([codes, errors], ["code", "error"])

        return encode_points(point)

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, at the original embedding scale. A null code decodes to null."""

        @arrow_udf("array<double>")
        def decode_codes(codes: pa.Array) -> pa.Array:
            (indices, offsets), (parts, _, sub_dim) = (
                flatten_bytes(codes),
                self.entries.shape,
            )
            values = (
                self.entries[np.arange(len(indices)) % parts, indices].ravel()
                / self.scale
            )
            return pa.ListArray.from_arrays(
                offsets * sub_dim, values, mask=codes.is_null()
            )

        return decode_codes(code)

    def refined(self, points: DataFrame) -> Codebooks:
        """Run one k-means iteration and return the updated codebooks.

        Each centroid moves to the mean of its assigned subvectors, rounded down. Unused centroids are unchanged.
        """
        parts, num_entries, sub_dim = self.entries.shape

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for subvectors, indices, _ in self._search(
                batch["point"] for batch in batches
            ):
                stats = lattice.tallies(
                    subvectors.reshape(-1, sub_dim),
                    (indices + np.arange(parts) * num_entries).ravel(),
                )
                yield pa.record_batch(
                    {"tallies": pa.ListArray.from_arrays([0, len(stats)], stats)}
                )

        stats_df = points.select("point").mapInArrow(
            compute_partial_stats, f"tallies {lattice.CLUSTER_STATS_SCHEMA}"
        )
        centroids = lattice.update_centroids(
            self.entries.reshape(-1, sub_dim), stats_df
        )
        return Codebooks(centroids.reshape(self.entries.shape), self.scale)

    def _search(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's subvectors, their nearest centroid indices, and the squared error per point."""
        parts, _, sub_dim = self.entries.shape
        search_indexes = None
        for batch in batches:
            search_indexes = search_indexes or [
                OrchardIndex(entries) for entries in self.entries
            ]
            subvectors = lattice.to_point_matrix(batch, parts * sub_dim).reshape(
                -1, parts, sub_dim
            )
            matches = [
                index.nearest(np.ascontiguousarray(subvectors[:, part]))
                for part, index in enumerate(search_indexes)
            ]
            yield subvectors, np.column_stack([match.entry for match in matches]), sum(
                match.distance for match in matches
            )


def compress_vectors(
    embeddings: DataFrame,
    *columns: str,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = lattice.SCALE,
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on the `quantize_embeddings` output and return them with (vec_id, *columns, code, error) rows.

    The codebooks are initialized from the vectors with the smallest ids, nulls last, and have fewer than `entries`
    centroids if there are too few vectors. Distance ties go to the lower index.

    Codebooks support a single dimensionality, so the most common one divisible by `parts` is used, with ties going to
    the smallest. Invalid vectors and those of any other dimensionality are dropped. All other rows are included, even
    duplicates and rows with a null id. Only `vec_id`, `embedding` and `columns` are read. Empty input yields empty
    codebooks.
    """
    if parts < 1 or not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"expected at least one part and 1 to {MAX_ENTRIES} entries")
    vectors = embeddings.select(struct("vec_id", *columns).alias("row"), "embedding")
    with releasing_scratch():
        points = materialize_and_cleanup(
            lattice.quantize_embeddings(vectors, "row", scale=scale), "points"
        )
        dimensions = _most_common_dimensions(points, parts)
        points = points.filter(lattice.num_dimensions("point") == dimensions)
        seeds = lattice.collect_first_points(
            points, col("row.vec_id"), entries, dimensions
        )
        codebooks = Codebooks(
            seeds.reshape(len(seeds), parts, dimensions // parts).swapaxes(0, 1).copy(),
            scale,
        )
        for _ in range(rounds if len(seeds) else 0):
            codebooks = codebooks.refined(points)
        encoded_df = points.select("row", codebooks.encode(col("point")).alias("coded"))
        with keeping_scratch():
            return codebooks, materialize_and_cleanup(
                encoded_df.select("row.*", "coded.*"), "vector-codes"
            )


def _most_common_dimensions(points: DataFrame, parts: int) -> int:
    counts_df = points.groupBy(
        lattice.num_dimensions("point").alias("dimensions")
    ).count()
    most_common = (
        counts_df.filter(col("dimensions") % parts == 0)
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    return most_common.dimensions if most_common else parts
