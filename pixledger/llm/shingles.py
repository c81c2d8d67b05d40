"""Build the set of word shingles for each text, sorted rarest first.

A shingle is a 64-bit integer. The high bits hold its frequency rank in the corpus and the remaining bits hold its
hash, so sorting the integers gives a global order that is consistent across documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixledger.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    text_slices,
    hash_words,
)

# Words and shingles are each counted in this many hash buckets, regardless of corpus size.
_NUM_BUCKETS = 2**18
_RANK_BITS = 10


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_BUCKETS - 1)


def _hash_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, shingle start indices, shingle hashes and per-text shingle counts, including duplicates."""
    unpadded_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, size), 0)
    padded_offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = unpadded_hashes

    counts = np.maximum(padded_lengths - size + 1, 0)
    shingle_starts = concat_ranges(padded_offsets[:-1], counts)
    shingle_hashes = word_hashes[shingle_starts]
    for step in range(1, size):
        shingle_hashes = extend_hashes(
            shingle_hashes, word_hashes[step:][shingle_starts]
        )
    return word_hashes, shingle_starts, shingle_hashes, counts


@dataclass(frozen=True)
class Shingler:
    """Builds sets of `size`-word shingles for one corpus. The order within a set does not affect similarity."""

    size: int
    word_ranks: np.ndarray
    shingle_ranks: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, size: int) -> Shingler:
        """Estimate word and shingle frequencies from all texts.

        A shingle ranks as rare if its words are rare, unless its bucket count is unusually high, as with boilerplate.
        """

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, _NUM_BUCKETS), np.int64)
            for chunk in (
                chunk for batch in batches for chunk in text_slices(batch["text"])
            ):
                word_hashes, _, shingle_hashes, _ = _hash_shingles(chunk, size)
                np.add.at(counts[0], _bucket_indices(word_hashes), 1)
                np.add.at(counts[1], _bucket_indices(shingle_hashes), 1)
            buckets = np.flatnonzero(counts)
            yield pa.record_batch({"bucket": buckets, "count": counts.ravel()[buckets]})

        totals_df = (
            texts.select("text")
            .mapInArrow(count_buckets, "bucket long, count long")
            .groupBy("bucket")
            .sum("count")
        )
        buckets, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
        word_counts, shingle_counts = np.bincount(
            buckets, sums, 2 * _NUM_BUCKETS
        ).reshape(2, _NUM_BUCKETS)
        frequency_penalty = np.ceil(
            np.log2(
                np.maximum(shingle_counts / (1.25 * np.median(shingle_counts) + 8), 1)
            )
        )
        return cls(
            size,
            np.log2(word_counts + 1).astype(np.uint16),
            (8 * size * frequency_penalty).astype(np.uint16),
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as one flat array, along with per-text offsets.

        A text with fewer than `size` words yields a single shingle of all its words. A text with no words yields none.
        """
        word_hashes, shingle_starts, shingle_hashes, counts = _hash_shingles(
            texts, self.size
        )
        ranks = self.shingle_ranks[_bucket_indices(shingle_hashes)]
        word_ranks = self.word_ranks[_bucket_indices(word_hashes)]
        for step in range(self.size):
            ranks += word_ranks[step:][shingle_starts]
        shingles = (
            np.minimum(ranks, 2**_RANK_BITS - 1).astype(np.uint64) << 64 - _RANK_BITS
            | shingle_hashes >> _RANK_BITS
        )

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = run_offsets(segment_ids(counts), shingles)[:-1]
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)
