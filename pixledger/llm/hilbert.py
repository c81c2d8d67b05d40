"""Hilbert curve sort keys for bags of tokens, so that documents with similar vocabulary sort close together."""

from __future__ import annotations

import numpy as np

from pixledger.llm.arrays import mix64, segment_ids, run_offsets, segment_sums

# A token's 64-bit hash encodes its projection direction, with 16 bits per axis.
AXES, BITS = 4, 9
_DIRECTION_DTYPE = np.dtype("<i2")
_DIRECTION_STDDEV = 2**16 / np.sqrt(12)
# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702


def project_documents(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Project each document's square-root token frequencies onto `AXES` hash-derived random directions.

    The frequency vectors have unit norm, so each coordinate is approximately standard normal. Documents without
    tokens map to the origin.
    """
    lengths = np.diff(offsets)
    doc_token_pairs = np.sort(segment_ids(lengths) << 32 | tokens)
    pair_offsets = run_offsets(doc_token_pairs)
    distinct_pairs = doc_token_pairs[pair_offsets[:-1]]
    directions = (
        mix64((distinct_pairs & (2**32 - 1)).astype(np.uint64))
        .view(_DIRECTION_DTYPE)
        .reshape(-1, AXES)
    )
    doc_offsets = np.searchsorted(distinct_pairs, np.arange(len(offsets)) << 32)
    sums = segment_sums(
        directions * np.sqrt(np.diff(pair_offsets))[:, None], doc_offsets
    )
    return sums / (_DIRECTION_STDDEV * np.sqrt(np.maximum(lengths, 1)))[:, None]


def quantize_to_grid(coordinates: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Quantize standard normal coordinates to approximately uniform `bits`-bit integers."""
    cdf = (1 + np.tanh(_LOGISTIC_SLOPE * coordinates / 2)) / 2
    return np.minimum((cdf * 2**bits).astype(np.int64), 2**bits - 1)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling 2004). Consecutive indices are adjacent cells."""
    axes = list(cells.T.copy())
    # From the coarsest level down, invert or swap the low bits to match the curve's orientation in that cell.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            high_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - high_bit))
            axes[0] ^= low_mask * high_bit | swap_mask
            axis ^= swap_mask

    # Interleaved level by level, the bits now form the Gray code of the index.
    keys, bit = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit = bit ^ (axis >> level & 1)
            keys = keys << 1 | bit
    return keys
