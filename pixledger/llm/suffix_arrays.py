"""Depth-limited suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np

from pixledger.llm.arrays import sliding_uint64, run_offsets

# Two ranks and a position fit in one 64-bit integer, so each refinement pass is a plain integer sort.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1
_INITIAL_DEPTH = 4


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all suffixes, sorted by their first `depth` bytes and then by position.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with equal prefixes so far form a group, and each pass
    sorts a group by the rank of the bytes that follow, doubling the sorted depth. Later passes skip singleton groups.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    sorted_depth = min(depth, _INITIAL_DEPTH)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for step in range(sorted_depth):
        keys = keys << 9 | symbols[step : step + size]

    order = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    ranks = np.zeros(size + depth, np.int32)
    while len(slots):
        keys = keys << _POSITION_BITS | suffixes
        keys.sort()
        order[slots] = suffixes = keys & MAX_SHARD_BYTES
        if sorted_depth == depth:
            break
        group_offsets = run_offsets(keys >> _POSITION_BITS)
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = group_ranks = np.repeat(
            slots[group_offsets[:-1]] + 1, group_sizes
        )
        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[unsorted] << _POSITION_BITS | ranks[step:][suffixes]
        sorted_depth += step
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the length of the common prefix of each suffix in `order` and its predecessor, capped at `depth`.

    Follows Kasai et al. (2001) in processing suffixes in text order: as long as a suffix and its predecessor both
    advance by one byte, their LCP shrinks by exactly one. Bytes are therefore compared only once per such chain,
    vectorized across all chains.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    predecessor = np.empty(size, np.int64)
    predecessor[order] = np.concatenate([[size], order[:-1]])
    continues_chain = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(np.append(~continues_chain, True))

    blocks = sliding_uint64(data, depth)
    lcp = np.zeros(len(chain_ends), np.int64)
    active = np.arange(len(chain_ends))
    for step in range(0, depth, 8):
        diff_bits = (
            blocks[chain_ends[active] + step]
            ^ blocks[predecessor[chain_ends[active]] + step]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        active = active[diff_bits == 0]
    lcp = np.minimum(lcp, size - np.maximum(chain_ends, predecessor[chain_ends]))

    match_ends = np.repeat(chain_ends + lcp, np.diff(chain_ends, prepend=-1))
    return np.minimum(match_ends[order] - order, depth)


def group_equal_strings(
    order: np.ndarray, lcp: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign group ids to the substrings at distinct `positions`, so that two share an id exactly when they are equal.

    Among substrings of the same length, equal ones are adjacent in suffix array order. Two are equal if the minimum
    LCP between them is at least their length. These range minimum queries use ranges of doubling width.
    """
    if not len(positions):
        return np.zeros(0, np.int64)
    id_by_position = np.full(len(order), -1, np.int32)
    id_by_position[positions] = np.arange(len(positions))
    ranks = np.flatnonzero((sorted_ids := id_by_position[order]) >= 0)
    sorted_ids = sorted_ids[ranks]
    min_lcp = np.minimum.reduceat(np.append(lcp, 0), ranks + 1)

    length_order = np.argsort(lengths[sorted_ids], kind="stable")
    left = length_order[:-1]
    right = length_order[1:]
    sizes = lengths[sorted_ids[length_order]]
    is_equal = np.zeros(len(left), bool)
    pending = np.flatnonzero(sizes[:-1] == sizes[1:])
    width = 1
    while len(pending := pending[min_lcp[left[pending]] >= sizes[pending]]):
        is_covered = right[pending] - left[pending] < 2 * width
        is_equal[pending[is_covered]] = (
            min_lcp[right[pending[is_covered]] - width] >= sizes[pending[is_covered]]
        )
        pending = pending[~is_covered]
        min_lcp = np.minimum(min_lcp[:-width], min_lcp[width:])
        width = 2 * width

    group_ids = np.empty(len(positions), np.int64)
    group_ids[sorted_ids[length_order]] = np.cumsum(np.append(False, ~is_equal))
    return group_ids
