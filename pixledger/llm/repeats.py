"""Exact substring deduplication: find and remove every passage that occurs more than once, using suffix arrays.

A window is a substring of `length` bytes within one text. A byte is a duplicate if a window covering it also occurs at
any other position, including in the same text. The cost is linear in the corpus size:

1. Count anchors across all texts. Segments whose anchors occur only once contain no duplicates and are filtered out.
2. Sort the remaining segments by their rarest anchor to co-locate duplicates, and split them into shards.
3. Within each shard, group equal windows using a suffix array and its longest common prefix (LCP) array.
4. If an anchor also occurs in other shards, emit the 128-bit digest of one window per group, and merge the digests
   across shards by binary search. A passage found in a third of all texts is thus shuffled once per shard rather than
   once per text.

The minimum passage length can also be given in words. Every sequence of that many words is then a window too, unless
byte windows already cover it. Both window types share the same segments, suffix arrays and merge step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pixledger.llm.anchors import (
    MAX_RUN_WINDOWS,
    find_anchor_runs,
    find_word_anchor_runs,
)
from pixledger.llm.arrays import (
    to_binary_array,
    bounded_slices,
    find_sorted,
    flatten_bytes,
    from_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    word_bounds,
)
from pixledger.llm.corpus import (
    document_key,
    with_document_key,
    materialize_and_cleanup,
    with_text,
)
from pixledger.llm.suffix_arrays import lcp_array, group_equal_strings, suffix_array
from pixledger.operators.skew import salted_join
from pixledger.sources.scratch import keeping_scratch, releasing_scratch

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 2**19

# To limit skew, an anchor's segments are salted into groups of about this size, as are its windows in the shard merge.
_MAX_COLOCATED_COPIES = 128
_WINDOWS_PER_MERGE = 2**20

_RUN_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in (
            "start",
            "windows",
            "anchor",
            "weight",
            "word_bytes",
            "occurrences",
        )
    ]
)
_WINDOW_DTYPE = np.dtype(
    [("digest", "S16"), ("document", "S16"), ("start", "<u4"), ("size", "<u4")]
)
_SEGMENT_SCHEMA = "document binary, start long, bytes binary, runs binary, home long, occurrences long"
_MATCH_SCHEMA = "document binary, start long, end long, in_words boolean"
_SHARD_RESULT_SCHEMA = f"part long, windows binary, {_MATCH_SCHEMA}"
_SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Find the maximal duplicate spans of UTF-8 bytes, returning (doc_id, n_bytes, spans, kept, passages) per row.

    Spans are zero-based (start, end) offsets with exclusive ends, and `kept` holds the bytes outside them. Every
    occurrence is marked, including the first, so two identical rows are both marked. A text that is null or shorter
    than `length` has no spans, and a very long text is searched in chunks. `shard_bytes` does not affect the result.

    `passages` is the union of the spans and every sequence of `words` words that has a byte-for-byte duplicate,
    regardless of its byte length. Words are separated by ASCII whitespace.
    """
    annotated_df = _with_spans(
        docs.select("doc_id", "text"), length, shard_bytes, words
    )
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long").alias("n_bytes")
    remaining_text = _text_without_spans("spans", whole_characters=False).alias("kept")
    return annotated_df.select(
        "row.doc_id", n_bytes, "spans", remaining_text, "passages"
    )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Remove the `passages` reported by `find_repeats` from each document, preserving all columns.

    A character that partly overlaps a passage is removed entirely, so texts remain valid UTF-8. Rows left with only
    whitespace are dropped. Rows without duplicates, including those with null or empty text, are unchanged.
    """
    annotated_df = _with_spans(docs, length, shard_bytes, words)
    has_repeats = size("passages") > 0
    text = when(
        has_repeats,
        _text_without_spans("passages", whole_characters=True).cast("string"),
    ).otherwise(col("row.text"))
    # The explode blocks predicate pushdown, so the UDF is not evaluated a second time for the filter.
    deduped_df = annotated_df.select(
        has_repeats.alias("touched"),
        explode(array(col("row").withField("text", text))).alias("row"),
    )
    return with_text(
        deduped_df.filter(~col("touched") | col("row.text").rlike(r"\S")).select(
            "row.*"
        ),
        col("text"),
    )


def _text_without_spans(spans_col: str, whole_characters: bool) -> Column:
    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for text, text_spans in zip(texts, spans.to_pylist()):
            data = text.as_py() or b""
            bounds = [
                0,
                *(
                    offset
                    for span in text_spans
                    for offset in (span["start"], span["end"])
                ),
                len(data),
            ]
            parts = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
            results.append(
                b"".join(
                    part.decode(errors="ignore").encode() if whole_characters else part
                    for part in parts
                )
            )
        return pa.array(results, pa.binary())

    has_spans = size(spans_col) > 0
    data = coalesce(col("row.text").cast("binary"), lit(b""))
    return when(has_spans, remove_spans(when(has_spans, data), spans_col)).otherwise(
        data
    )


def _with_spans(
    docs: DataFrame, length: int, shard_bytes: int, words: int | None = None
) -> DataFrame:
    """Return each input row as a `row` struct with its duplicate `spans` and `passages`."""
    if not 0 < length <= SHARD_BYTES:
        raise ValueError(f"length must be 1 to {SHARD_BYTES}")
    if words is not None and words < 1:
        raise ValueError("words must be at least 1")
    min_bytes = min(length, 2 * words - 1) if words else length
    texts = docs.select(document_key().alias("document"), col("text").cast("binary"))
    texts = texts.filter(octet_length("text") >= min_bytes)
    with releasing_scratch():
        runs = _runs_with_repeated_anchors(texts, length, words)
        num_partitions = math.ceil(
            (runs.agg(F.sum("windows")).first()[0] or 1) / _WINDOWS_PER_MERGE
        )
        shard_results = _search_shards(
            _extract_segments(texts, runs, length),
            length,
            words,
            shard_bytes,
            num_partitions,
        )
        with keeping_scratch():
            spans = materialize_and_cleanup(
                _merge_overlapping_spans(_merge_shards(shard_results, length)),
                "repeated-spans",
            )
    span_cols = (
        coalesce(name, array().cast(_SPANS_SCHEMA)).alias(name)
        for name in ("spans", "passages")
    )
    return (
        with_document_key(docs)
        .join(spans, "document", "left")
        .select("row", *span_cols)
    )


@releasing_scratch()
def _runs_with_repeated_anchors(
    texts: DataFrame, length: int, words: int | None
) -> DataFrame:
    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_bytes(batches, "text", SHARD_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            run_chunks = [
                runs | {"word_bytes": np.zeros_like(runs["start"])}
                for runs in find_anchor_runs(data, offsets, length)
            ]
            run_chunks += (
                find_word_anchor_runs(data, offsets, words, length) if words else ()
            )
            if run_chunks:
                runs = pa.concat_batches([pa.record_batch(runs) for runs in run_chunks])
                yield runs.set_column(
                    0, "document", batch["document"].take(runs["row"])
                )

    runs = texts.mapInArrow(
        extract_runs,
        "document binary, "
        + ", ".join(f"{name} long" for name in _RUN_DTYPE.names[:-1]),
    )
    runs = materialize_and_cleanup(runs, "anchors")
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("weight").alias("occurrences"))
        .filter("occurrences > 1")
    )
    with keeping_scratch():
        return materialize_and_cleanup(
            salted_join(runs, repeated_anchors, ["anchor"], spread_by=["document"]),
            "repeated-anchors",
        )


def _extract_segments(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by overlapping runs as size-bounded segments. `home` is a segment's rarest anchor."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_bytes(batches, "text", SHARD_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            row_idx = segment_ids(batch["runs"].value_lengths().to_numpy())
            runs = np.rec.fromarrays(
                [field.to_numpy() for field in batch["runs"].flatten().flatten()],
                _RUN_DTYPE,
            )
            ends = runs["start"] + np.where(
                runs["word_bytes"] > 0, runs["word_bytes"], runs["windows"] + length - 1
            )
            prev_max_end = (
                np.maximum.accumulate(np.append(0, offsets[row_idx] + ends))[:-1]
                - offsets[row_idx]
            )
            bounds = run_offsets(
                row_idx,
                np.cumsum(runs["start"] >= prev_max_end),
                runs["start"] // MAX_RUN_WINDOWS,
            )
            first_idx = bounds[:-1]
            starts = runs["start"][first_idx]
            sizes = np.maximum.reduceat(ends, first_idx) - starts
            rarest_runs = runs[
                np.lexsort(
                    (runs["anchor"], runs["occurrences"], segment_ids(np.diff(bounds)))
                )[first_idx]
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx[first_idx]),
                    "start": starts,
                    "bytes": to_binary_array(
                        data[
                            concat_ranges(offsets[row_idx[first_idx]] + starts, sizes)
                        ],
                        lengths_to_offsets(sizes),
                    ),
                    "runs": to_binary_array(np.asarray(runs), bounds),
                    "home": rarest_runs["anchor"],
                    "occurrences": rarest_runs["occurrences"],
                }
            )

    runs_by_doc = runs.groupBy("document").agg(
        sort_array(collect_set(struct(*_RUN_DTYPE.names))).alias("runs")
    )
    return texts.join(runs_by_doc, "document").mapInArrow(
        build_segments, _SEGMENT_SCHEMA
    )


def _limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in bounded_slices(flatten_bytes(batch[column])[1], max_bytes)
    )


def _search_shards(
    segments: DataFrame,
    length: int,
    words: int | None,
    shard_bytes: int,
    num_partitions: int,
) -> DataFrame:
    """Search each shard. A result row holds either a span duplicated within it or `windows` for one merge `part`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _limit_batch_bytes(batches, "bytes", shard_bytes):
            yield from _search_shard(shard, length, words, num_partitions)

    salt = pmod(
        xxhash64("document", "start"), ceil(col("occurrences") / _MAX_COLOCATED_COPIES)
    )
    # The sort order is total, so a retried task produces the same shards.
    sorted_df = segments.repartition("home", salt).sortWithinPartitions(
        "home", "document", "start"
    )
    return sorted_df.mapInArrow(search_partition, _SHARD_RESULT_SCHEMA)


def _group_equal_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    runs: np.ndarray,
    run_starts: np.ndarray,
    length: int,
    words: int | None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (run indices, shard positions, sizes, group ids) per window type. Equal windows share a group id."""
    order = suffix_array(data, length)
    lcp = lcp_array(data, order, length)
    group_ids = np.empty(len(data), np.int64)
    group_ids[order] = np.cumsum(lcp < length)

    counts = np.where(runs["word_bytes"] > 0, 0, runs["windows"])
    positions = concat_ranges(run_starts, counts)
    yield segment_ids(counts), positions, np.full(len(positions), length), group_ids[
        positions
    ]
    if words:
        (starts, ends), counts = word_bounds(data, offsets), runs["windows"] - counts
        word_idx, inverse = np.unique(
            concat_ranges(np.searchsorted(starts, run_starts), counts),
            return_inverse=True,
        )
        positions = starts[word_idx]
        sizes = ends[word_idx + words - 1] - starts[word_idx]
        group_ids = len(data) + 1 + group_equal_strings(order, lcp, positions, sizes)
        yield segment_ids(counts), positions[inverse], sizes[inverse], group_ids[
            inverse
        ]


def _search_shard(
    shard: pa.RecordBatch, length: int, words: int | None, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    # Deduplicate identical segments before building the suffix array, where they would need the most sorting passes.
    dict_encoded = shard["bytes"].dictionary_encode()
    data, offsets = flatten_bytes(dict_encoded.dictionary)
    (runs, run_bounds), documents = (
        from_binary_array(shard["runs"], _RUN_DTYPE),
        from_binary_array(shard["document"], "S16")[0],
    )
    segment_idx = segment_ids(np.diff(run_bounds))
    shifts = (offsets[dict_encoded.indices.to_numpy()] - shard["start"].to_numpy())[
        segment_idx
    ]
    windows_by_type = _group_equal_windows(
        data, offsets, runs, runs["start"] + shifts, length, words
    )
    run_idx, positions, sizes, group_ids = map(np.concatenate, zip(*windows_by_type))
    segment_idx = segment_idx[run_idx]
    starts = positions - shifts[run_idx]

    is_duplicate = np.bincount(group_ids)[group_ids] > 1
    spans = _windows_to_spans(
        documents,
        segment_idx[is_duplicate],
        starts[is_duplicate],
        sizes[is_duplicate],
        length,
    )
    span_partitions = (
        shard["home"][0].as_py() % num_partitions + np.arange(len(spans["start"]))
    ) % num_partitions
    yield pa.record_batch(
        {
            "part": span_partitions,
            "windows": pa.nulls(len(span_partitions), pa.binary()),
            **spans,
        }
    )

    anchor_idx = np.unique(runs["anchor"], return_inverse=True)[1]
    in_other_shards = (
        np.bincount(anchor_idx, runs["weight"])[anchor_idx] < runs["occurrences"]
    )
    candidates = np.flatnonzero(in_other_shards[run_idx])
    candidates = candidates[np.unique(group_ids[candidates], return_index=True)[1]]

    text, bounds = data.tobytes(), zip(
        positions[candidates].tolist(), (positions + sizes)[candidates].tolist()
    )
    digests = b"".join([xxh3_128_digest(text[start:end]) for start, end in bounds])
    fields = (
        np.frombuffer(digests, "S16"),
        documents[segment_idx[candidates]],
        starts[candidates],
        sizes[candidates],
    )
    windows = np.rec.fromarrays(fields, _WINDOW_DTYPE)
    salt = np.frombuffer(digests, "<i8")[::2] % -(
        -runs["occurrences"][run_idx[candidates]] // _MAX_COLOCATED_COPIES
    )
    partition_ids = (
        runs["anchor"][run_idx[candidates]] % num_partitions + salt
    ) % num_partitions
    order = np.argsort(partition_ids, kind="stable")
    bounds = run_offsets(partition_ids[order])
    packed_windows = to_binary_array(np.asarray(windows).take(order), bounds)
    null_spans = {
        name: pa.nulls(len(packed_windows), column.type)
        for name, column in spans.items()
    }
    yield pa.record_batch(
        {
            "part": partition_ids[order][bounds[:-1]],
            "windows": packed_windows,
            **null_spans,
        }
    )


def _windows_to_spans(
    documents: np.ndarray,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    length: int,
) -> dict[str, pa.Array]:
    """Merge overlapping windows into spans. Windows must be grouped by type and `doc_idx`, then sorted by start."""
    ends = starts + sizes
    is_word_window = sizes < length
    bounds = run_offsets(doc_idx, is_word_window, np.cumsum(starts > np.roll(ends, 1)))
    return {
        "document": to_binary_array(
            documents[doc_idx[bounds[:-1]]], np.arange(len(bounds))
        ),
        "start": pa.array(starts[bounds[:-1]]),
        "end": pa.array(ends[bounds[1:] - 1]),
        "in_words": pa.array(is_word_window[bounds[:-1]]),
    }


def _merge_shards(shard_results: DataFrame, length: int) -> DataFrame:
    """Return the spans found within shards, plus the spans of windows that occur in multiple shards."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, _WINDOW_DTYPE)
        for batch in _limit_batch_bytes(batches, "windows", 4 * SHARD_BYTES):
            yield batch.drop_columns(["part", "windows"]).drop_null()
            incoming = from_binary_array(batch["windows"], _WINDOW_DTYPE)[0]
            digests, first_idx, counts = np.unique(
                incoming["digest"], return_index=True, return_counts=True
            )
            seen_idx = find_sorted(seen["digest"], digests)
            is_duplicate = ((seen_idx >= 0) | (counts > 1))[
                np.searchsorted(digests, incoming["digest"])
            ]
            duplicates = np.concatenate(
                [seen[seen_idx[seen_idx >= 0]], incoming[is_duplicate]]
            )
            unseen = incoming[first_idx[seen_idx < 0]]
            seen = np.insert(
                seen, np.searchsorted(seen["digest"], unseen["digest"]), unseen
            )

            documents, doc_idx = np.unique(duplicates["document"], return_inverse=True)
            starts = duplicates["start"].astype(np.int64)
            sizes = duplicates["size"]
            order = np.argsort((2 * doc_idx + (sizes < length)) << 32 | starts)
            yield pa.record_batch(
                _windows_to_spans(
                    documents, doc_idx[order], starts[order], sizes[order], length
                )
            )

    return shard_results.groupBy("part").applyInArrow(merge_partition, _MATCH_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping intervals into `spans` (byte windows only) and `passages` (all windows)."""
    target_lists = when(col("in_words"), lit(["passages"])).otherwise(
        lit(["spans", "passages"])
    )
    window_spec = Window.partitionBy("document", "list").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )

    def collect_spans(name: str) -> Column:
        return sort_array(
            collect_list(when(col("list") == name, struct("start", "end")))
        ).alias(name)

    return (
        spans.repartition("document")
        .withColumn("list", explode(target_lists))
        .withColumn("apart", col("start") > prev_max_end)
        .withColumn("span", count_if("apart").over(window_spec))
        .groupBy("document", "list", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(collect_spans("spans"), collect_spans("passages"))
    )
