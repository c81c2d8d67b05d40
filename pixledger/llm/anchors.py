"""Winnowing (Schleimer, Wilkerson and Aiken 2003): a compact fingerprint for every sliding window of a text.

A window's anchor is the minimum hash of its k-grams, where k is half the window length. Equal windows have equal
anchors, and adjacent windows usually share one. With 400-byte windows, a corpus therefore has about 1% as many anchors
as windows, and a window whose anchor occurs only once is guaranteed to be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from pixledger.llm.arrays import (
    bounded_slices,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    hash_spans,
    word_bounds,
)

MAX_RUN_WINDOWS = 2**16

_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values with `combine`, in a logarithmic number of passes."""
    covered = 1
    while step := min(covered, window_size - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * np.uint64(0x9E3779B97F4A7C15)
    combined ^= combined >> np.uint64(29)
    combined += right
    return combined


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group each text's windows of `window_size` bytes into consecutive runs that share an anchor.

    Each run has the text's `row` index, the `start` of its first window within that text, its number of `windows`, its
    `anchor`, and a `weight`. The weight is the number of positions at which the run selects that anchor, and exceeds 1
    only in periodic text. A text's runs do not depend on any other text.
    """
    gram_size = (window_size + 1) // 2
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    chunk_counts = -(-window_counts // MAX_RUN_WINDOWS)
    chunk_rows = segment_ids(chunk_counts)
    chunk_starts = (
        offsets[chunk_rows] + concat_ranges(0, chunk_counts) * MAX_RUN_WINDOWS
    )
    chunk_ends = np.minimum(
        chunk_starts + MAX_RUN_WINDOWS, offsets[chunk_rows] + window_counts[chunk_rows]
    )

    for batch in bounded_slices(np.append(chunk_starts, len(data)), MAX_RUN_WINDOWS):
        batch_start = chunk_starts[batch.start]
        batch_end = chunk_ends[batch.stop - 1] + window_size - 1
        hashes = _sliding_reduce(
            mix64(data[batch_start:batch_end].astype(np.uint64)),
            gram_size,
            _combine_hashes,
        )
        minima = _sliding_reduce(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            window_size - gram_size + 1,
            np.minimum,
        )

        splits = np.sort(
            np.concatenate(
                [
                    run_offsets(minima) + batch_start,
                    chunk_starts[batch],
                    chunk_ends[batch],
                ]
            )
        )
        chunk_ids = np.searchsorted(chunk_starts, splits[:-1], "right") - 1
        is_valid = (splits[:-1] < splits[1:]) & (splits[:-1] < chunk_ends[chunk_ids])
        chunk_ids = chunk_ids[is_valid]
        starts = splits[:-1][is_valid]
        stops = splits[1:][is_valid]
        anchors = hashes[minima[starts - batch_start] & _POSITION_MASK].view(np.int64)

        run_bounds = run_offsets(chunk_ids, anchors)
        run_starts = run_bounds[:-1]
        run_rows = chunk_rows[chunk_ids[run_bounds[:-1]]]
        yield {
            "row": run_rows,
            "start": starts[run_starts] - offsets[run_rows],
            "windows": stops[run_bounds[1:] - 1] - starts[run_starts],
            "anchor": anchors[run_starts],
            "weight": np.diff(run_bounds),
        }


def find_word_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_words: int, byte_limit: int
) -> Iterator[dict[str, np.ndarray]]:
    """Apply `find_anchor_runs` to word hashes, keeping the windows of `window_words` words under `byte_limit` bytes.

    `start` is still a byte offset, and `word_bytes` is the number of bytes that a run's windows cover.
    """
    starts, ends = word_bounds(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    for runs in find_anchor_runs(
        hash_spans(data, starts, ends - starts), word_offsets, window_words
    ):
        run_ids, word_indices = segment_ids(runs["windows"]), concat_ranges(
            word_offsets[runs["row"]] + runs["start"], runs["windows"]
        )
        is_short = (
            ends[word_indices + window_words - 1] - starts[word_indices] < byte_limit
        )
        run_ids, word_indices = run_ids[is_short], word_indices[is_short]
        window_starts = starts[word_indices] - offsets[runs["row"]][run_ids]
        bounds = run_offsets(
            run_ids,
            word_indices - np.arange(len(word_indices)),
            window_starts // MAX_RUN_WINDOWS,
        )
        first, last = bounds[:-1], bounds[1:] - 1
        yield {name: values[run_ids[first]] for name, values in runs.items()} | {
            "start": window_starts[first],
            "windows": np.diff(bounds),
            "word_bytes": ends[word_indices[last] + window_words - 1]
            - starts[word_indices[first]],
        }
