"""Pack related documents into the same training sequences, without padding.

Each document gets a Hilbert curve key computed from its tokens. All tokens are concatenated in key order into one
stream, which is split into sequences. Documents are range-partitioned along the curve so that partitions have roughly
equal token counts. Only the per-range totals are collected to the driver; their prefix sums give each task its start
offset in the stream. The result therefore matches a sequential run, regardless of the number of ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, shiftleft, xxhash64

from pixledger.llm import hilbert
from pixledger.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    bounded_slices,
    from_binary_array,
)
from pixledger.llm.corpus import materialize_and_cleanup, shuffle_partitions
from pixledger.llm.tokenizing import ID, Tokenizer

CAPACITY = 2048
RANGE_TOKENS = 2**25

# The `place` column is the curve key followed by salt bits that spread out duplicate keys. It fits exactly in a double.
_SALT_BITS = 53 - hilbert.AXES * hilbert.BITS
_SAMPLES_PER_RANGE = 64
_DOCUMENT_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"


def pack_along_curve(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = CAPACITY,
    range_tokens: int = RANGE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the documents into pieces that exactly fill sequences.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset, curve_key), the input to `assemble_sequences`.
    Sequences are numbered in curve order. The remainder after the last full sequence is split into sequences with
    power-of-two lengths, so it needs no padding either.

    A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Documents with the same key, such as duplicates, end up
    adjacent in an order determined by their ids and tokens, so deduplicate first. Only `doc_id` and `text` are read,
    empty input produces no pieces, and `range_tokens` does not affect the result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    # Most vocabularies need only two bytes per token, which halves storage and shuffle size.
    token_dtype = np.min_scalar_type(max(tokenizer.greatest_id, end_id))
    keyed_df = materialize_and_cleanup(
        _tokenize_with_curve_key(docs, tokenizer, end_id, token_dtype), "keyed-tokens"
    )
    total_tokens = keyed_df.agg(F.sum("doc_tokens")).first()[0] or 1
    num_ranges = max(
        shuffle_partitions(docs.sparkSession), math.ceil(total_tokens / range_tokens)
    )

    ranged_df = _assign_ranges(keyed_df, num_ranges, total_tokens)
    token_counts = np.zeros(num_ranges + 1, np.int64)
    for range_id, num_tokens in ranged_df.groupBy("range").sum("doc_tokens").collect():
        token_counts[range_id + 1] = num_tokens
    sorted_df = ranged_df.repartitionById(num_ranges, "range").sortWithinPartitions(
        "place", "doc_id", "ids"
    )
    return _split_into_pieces(sorted_df, np.cumsum(token_counts), capacity, token_dtype)


def _tokenize_with_curve_key(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = from_binary_array(
                tokenizer.encode_batch(batch["text"]), ID
            )
            for rows in bounded_slices(offsets, SLICE_BYTES // ID.itemsize):
                bounds = offsets[rows.start : rows.stop + 1]
                ids = tokens[bounds[0] : bounds[-1]]
                bounds = bounds - bounds[0]
                terminated_ids = np.insert(ids.astype(token_dtype), bounds[1:], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "curve_key": hilbert.hilbert_keys(
                            hilbert.quantize_to_grid(
                                hilbert.project_documents(ids, bounds)
                            )
                        ),
                        "doc_tokens": np.diff(bounds) + 1,
                        "ids": to_binary_array(
                            terminated_ids, bounds + np.arange(len(bounds))
                        ),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _DOCUMENT_SCHEMA)


def _assign_ranges(
    keyed_df: DataFrame, num_ranges: int, total_tokens: int
) -> DataFrame:
    """Add each document's salted sort key (`place`) and its `range` id, using at most `num_ranges` ranges.

    Range boundaries come from a deterministic, hash-based sample weighted by token count. `repartitionByRange` is not
    suitable: it balances row counts and its boundaries vary between actions, whereas the per-range totals and the sort
    must use the same boundaries.
    """
    salt = pmod(xxhash64("doc_id"), lit(2**_SALT_BITS))
    salted_df = keyed_df.withColumn("place", shiftleft("curve_key", _SALT_BITS) + salt)
    sample_hash = pmod(
        xxhash64("place", "doc_id"),
        lit(math.ceil(total_tokens / (num_ranges * _SAMPLES_PER_RANGE))),
    )
    sample = (
        salted_df.filter(sample_hash < col("doc_tokens"))
        .groupBy("place")
        .count()
        .toArrow()
        .sort_by("place")
    )
    sort_keys = sample["place"].to_numpy()
    cumulative_counts = np.cumsum(sample["count"].to_numpy())
    boundaries = (
        sort_keys[
            np.searchsorted(
                cumulative_counts,
                np.arange(1, num_ranges) * cumulative_counts[-1] / num_ranges,
            )
        ]
        if len(sort_keys)
        else sort_keys
    )

    # Bucketizer requires at least two buckets. The first is always empty because `place` is never negative.
    splits = [-math.inf, -1.0, *map(float, np.unique(boundaries)), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="range"
    ).transform(salted_df)
    return bucketed_df.withColumn("range", col("range").cast("int") - 1)


def _split_into_pieces(
    sorted_df: DataFrame,
    range_offsets: np.ndarray,
    capacity: int,
    token_dtype: np.dtype,
) -> DataFrame:
    """Split range-partitioned documents at sequence boundaries, given each range's start offset and the stream's end."""
    num_full_sequences, remainder = divmod(int(range_offsets[-1]), capacity)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    tail_offsets = num_full_sequences * capacity + np.cumsum([0, *tail_lengths])

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_seen = 0
        for batch in batches:
            ids, offsets = from_binary_array(batch["ids"], token_dtype)
            doc_bounds = (
                range_offsets[batch["range"][0].as_py()] + tokens_seen + offsets
            )
            tokens_seen += len(ids)
            sequence_bounds = np.concatenate(
                [
                    np.arange(
                        doc_bounds[0] // capacity * capacity, doc_bounds[-1], capacity
                    ),
                    tail_offsets,
                ]
            )
            piece_bounds = np.union1d(
                doc_bounds,
                sequence_bounds[
                    (doc_bounds[0] < sequence_bounds)
                    & (sequence_bounds < doc_bounds[-1])
                ],
            )

            piece_starts = piece_bounds[:-1]
            doc_index = np.searchsorted(doc_bounds, piece_starts, "right") - 1
            tail_index = np.searchsorted(tail_offsets, piece_starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": piece_starts - doc_bounds[doc_index],
                    "length": np.diff(piece_bounds),
                    "ids": to_binary_array(
                        ids.astype(ID), piece_bounds - piece_bounds[0]
                    ),
                    "doc_tokens": batch["doc_tokens"].take(doc_index),
                    "sequence_id": piece_starts // capacity + np.maximum(tail_index, 0),
                    "offset": np.where(
                        tail_index < 0,
                        piece_starts % capacity,
                        piece_starts - tail_offsets[tail_index],
                    ),
                    "curve_key": batch["curve_key"].take(doc_index),
                }
            )

    return sorted_df.mapInArrow(split_batches, _PIECE_SCHEMA)
