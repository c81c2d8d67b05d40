"""Order-independent document fingerprints that can be updated incrementally, without the full text.

Each non-empty line is a paragraph and is hashed to a wide vector. A fingerprint is the sum of its paragraph vectors,
with each lane taken modulo a power of two, so inserting or deleting a paragraph adds or subtracts its vector. Four
uniform lanes modulo 2**64 form a multiset hash. The other 256, modulo 2**16, accumulate +1 or -1, so their inner
products estimate how many paragraphs two texts share. The sums resist accidental collisions, but not adversarial input.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from pixledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    run_offsets,
    text_slices,
)

_LANES_DTYPE = np.dtype([("uniform", "<u8", 4), ("signs", "<i2", 256)])
_DIGEST_DTYPE = np.dtype([("uniform", "<u8", 4), ("bits", "u1", 32)])
_PARAGRAPH_BATCH_SIZE = 2**11


def _encode_lanes(sums: np.ndarray) -> pa.Array:
    return to_binary_array(sums, np.arange(len(sums) + 1))


def _decode_lanes(fingerprints: pa.Array) -> np.ndarray:
    return from_binary_array(
        fingerprints.fill_null(bytes(_LANES_DTYPE.itemsize)), _LANES_DTYPE
    )[0]


def _sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
    sums = np.zeros(len(texts), _LANES_DTYPE)
    indexed_texts = enumerate(texts.cast(pa.large_binary()).fill_null(b"").to_pylist())
    paragraph_hashes = (
        (row, blake2b(line).digest())
        for row, text in indexed_texts
        for line in text.split(b"\n")
        if line
    )
    for batch in batched(paragraph_hashes, _PARAGRAPH_BATCH_SIZE):
        rows, digests = zip(*batch)
        rows = np.array(rows)
        vectors = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
        offsets = run_offsets(rows)
        # Add four 16-bit counters at a time as one 64-bit integer. Batches are too small for a counter to overflow.
        bits = np.unpackbits(vectors["bits"], axis=1).astype(np.int16)
        bit_counts = np.add.reduceat(bits.view(np.int64), offsets[:-1]).view(np.int16)
        sums["signs"][rows[offsets[:-1]]] += (
            2 * bit_counts - np.diff(offsets).astype(np.int16)[:, None]
        )
        sums["uniform"][rows[offsets[:-1]]] += np.add.reduceat(
            vectors["uniform"], offsets[:-1]
        )
    return _encode_lanes(sums)


@arrow_udf(BinaryType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the 544-byte fingerprint of each text. Null texts and texts without paragraphs yield all zeros."""
    return (
        _sum_paragraph_hashes(texts)
        for batch in batches
        for texts in text_slices(batch)
    )


@arrow_udf(BinaryType())
def _apply_delta(start: pa.Array, plus: pa.Array, minus: pa.Array) -> pa.Array:
    sums = _decode_lanes(start).copy()
    for field in _LANES_DTYPE.names:
        sums[field] += _decode_lanes(plus)[field] - _decode_lanes(minus)[field]
    return _encode_lanes(sums)


def update_fingerprint(stored: Column, inserted: Column, deleted: Column) -> Column:
    """Update a stored fingerprint by adding the paragraphs of `inserted` and removing those of `deleted`.

    A null in any of the three arguments is treated as empty text.
    """
    return _apply_delta(stored, fingerprint(inserted), fingerprint(deleted))


@arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimate the paragraph-level Jaccard similarity, from 0 to 1, of two fingerprints.

    Equal fingerprints, including those of empty texts, score exactly 1. Otherwise the standard error is about 0.04.
    """
    left = _decode_lanes(left)
    right = _decode_lanes(right)
    a, b = left["signs"], right["signs"]
    intersection, left_size, right_size = (
        np.einsum("ij,ij->i", x, y, dtype=np.int64) for x, y in ((a, b), (a, a), (b, b))
    )
    estimate = np.maximum(intersection, 0) / np.maximum(
        left_size + right_size - intersection, 1
    )
    return pa.array(
        np.where((left["uniform"] == right["uniform"]).all(axis=1), 1.0, estimate)
    )
