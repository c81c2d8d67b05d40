"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that do not fit.

Pieces longer than a third of the capacity are paired greedily, since no sequence can hold three of them. The rest are
placed using best-fit decreasing. Both steps depend only on the number of pieces of each length, so the plan is computed
from the length histogram, and each piece is assigned a position by its rank among pieces of the same length. The result
is therefore identical to a single sequential pass over the whole corpus, at any scale.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from pixledger.llm.corpus import materialize_and_cleanup, shuffle_partitions
from pixledger.llm.tokenizing import ID, Tokenizer, token_count

CAPACITY = 2048


class Placement(NamedTuple):
    """A rank range of equal-length pieces, placed `each` per sequence starting at `first_offset`."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of sequences with consecutive ids and the same layout."""

    first: int
    count: int
    used: int


class PackingPlan:
    """An assignment of pieces to sequences, computed from the piece count per length.

    Each length creates or splits only a few runs of sequences, and filling a run at least halves its free space. The
    plan therefore has O(capacity * log(capacity)) placements, regardless of the number of pieces.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        if not all(length and 0 < length <= capacity for length in counts):
            raise ValueError(f"pieces must have 1 to {capacity} tokens")
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._waiting = Counter(counts)
        self._by_gap: dict[int, list[_SequenceRun]] = defaultdict(list)

        lengths = sorted(counts, reverse=True)
        large_lengths = [length for length in lengths if 3 * length > capacity]
        for length in large_lengths:
            self._match(
                length,
                [
                    other
                    for other in large_lengths
                    if other <= min(length, capacity - length)
                ],
            )
        for length in lengths[len(large_lengths) :]:
            self._fit(length)

    def _match(self, length: int, pair_lengths: list[int]) -> None:
        for pair_length in pair_lengths:
            remaining = self._waiting[length]
            if num_pairs := (
                remaining // 2
                if pair_length == length
                else min(remaining, self._waiting[pair_length])
            ):
                self._shelve(
                    self._put(pair_length, self._put(length, self._open(num_pairs)))
                )
        if num_unpaired := self._waiting[length]:
            self._shelve(self._put(length, self._open(num_unpaired)))

    def _fit(self, length: int) -> None:
        gap = length
        while remaining := self._waiting[length]:
            while gap < self._capacity and not self._by_gap[gap]:
                gap += 1
            # Adding a piece makes a sequence an even tighter fit, so fill it with as many pieces as possible.
            per_sequence = min(gap // length, remaining)
            run = (
                self._by_gap[gap].pop()
                if gap < self._capacity
                else self._open(remaining // per_sequence)
            )
            num_filled = min(run.count, remaining // per_sequence)
            self._shelve(
                _SequenceRun(run.first + num_filled, run.count - num_filled, run.used)
            )
            self._shelve(
                self._put(length, run._replace(count=num_filled), per_sequence)
            )

    def _open(self, count: int) -> _SequenceRun:
        self.sequences += count
        return _SequenceRun(self.sequences - count, count, 0)

    def _put(
        self, length: int, run: _SequenceRun, per_sequence: int = 1
    ) -> _SequenceRun:
        rank = self._counts[length] - self._waiting[length]
        self._waiting[length] -= run.count * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                rank + run.count * per_sequence,
                run.first,
                per_sequence,
                run.used,
            )
        )
        return run._replace(used=run.used + length * per_sequence)

    def _shelve(self, run: _SequenceRun) -> None:
        if run.count:
            self._by_gap[self._capacity - run.used].append(run)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` are split, and every piece except the first is then full. A null or empty
    text yields one piece containing only `end_id`. Duplicate rows yield duplicate pieces.
    """
    token_ids = concat(
        tokenizer.encode(col("text")), lit(np.array(end_id, ID).tobytes())
    )
    num_tokens = token_count("ids")
    piece = col("piece")
    last_piece = floor((num_tokens - 1) / capacity)
    end = num_tokens - (last_piece - piece) * capacity
    start = greatest(end - capacity, lit(0))
    piece_tokens = substring(
        "ids",
        (start * ID.itemsize + 1).cast("int"),
        ((end - start) * ID.itemsize).cast("int"),
    )
    return (
        docs.select("doc_id", token_ids.alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece.cast("int"))))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            piece_tokens.alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or overwrite the `sequence_id` and `offset` columns on rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are placed in a
    deterministic order based on their column values.
    """
    spark = pieces.sparkSession
    pieces = materialize_and_cleanup(pieces.drop("sequence_id", "offset"), "pieces")
    plan = PackingPlan(
        dict(pieces.groupBy("length").count().take(capacity + 1)), capacity
    )
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements_df = spark.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_by_length(pieces)
        .join(broadcast(placements_df), "length")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (col("first_sequence") + floor(relative_rank / col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + relative_rank % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Salted buckets avoid skew, since one length may dominate the corpus."""
    bucket = pmod(
        xxhash64("doc_id", "piece"), lit(shuffle_partitions(pieces.sparkSession))
    )
    salted_df = pieces.select(
        "length", bucket.alias("bucket"), struct("*").alias("row")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    )
    return salted_df.join(offsets_df, ["length", "bucket"]).select(
        "length", "row", (col("earlier") + local_rank).alias("rank")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, offsets). `offsets` marks piece starts for attention masks."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return parts_df.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )
