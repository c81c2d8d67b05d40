"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
The encoder therefore proposes a greedy longest-match tokenization, verifies all adjacent pairs, and falls back to
step-by-step merging only for words with an invalid pair. Words and their tokens are stored as ragged arrays: a flat
array of values plus per-word offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from pixledger.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

# Bit width of ids, ranks and trie nodes, chosen so that a key pair and its value pack into one 64-bit integer.
_ID_BITS = 21
_NOT_FOUND = 2**_ID_BITS - 1


class _PairHashTable:
    """An immutable hash table from integer pairs to integers, with vectorized lookups. Missing keys return `_NOT_FOUND`.

    Each slot packs the key above its value, so a probe needs one memory access. Empty slots have all bits set.
    """

    def __init__(self, entries: Mapping[tuple[int, int], int]) -> None:
        self.bits = (4 * len(entries) + 1).bit_length()
        self.table = np.full(2**self.bits, -1)
        firsts, seconds = np.array(list(entries), np.int64).reshape(-1, 2).T
        packed = (firsts << _ID_BITS | seconds) << _ID_BITS | np.fromiter(
            entries.values(), np.int64
        )
        slots = self._slots(packed >> _ID_BITS)
        while len(packed):
            is_empty = self.table[slots] < 0
            self.table[slots[is_empty]] = packed[is_empty]
            collided = self.table[slots] != packed
            packed = packed[collided]
            slots = (slots[collided] + 1) % len(self.table)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to slot indices using Fibonacci hashing."""
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts << _ID_BITS | seconds
        slots = self._slots(keys)
        packed = self.table.take(slots)
        pending = np.flatnonzero((packed >> _ID_BITS != keys) & (packed >= 0))
        while len(pending):
            slots[pending] += 1
            probed = packed[pending] = self.table.take(slots[pending], mode="wrap")
            pending = pending[(probed >> _ID_BITS != keys[pending]) & (probed >= 0)]
        return packed & _NOT_FOUND


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.intp) << 8 | data[1:]


class MergeTables:
    """Lookup tables for BPE encoding, built from the token ids and the merge pairs in rank order."""

    def __init__(
        self, ids: Mapping[bytes, int], pairs: Sequence[tuple[bytes, bytes]]
    ) -> None:
        if max(max(ids.values()), sum(map(len, ids))) >= _NOT_FOUND:
            raise ValueError(
                f"ids and the total length of all tokens must stay below {_NOT_FOUND}"
            )
        self.byte_tokens = np.array([ids[bytes([value])] for value in range(256)])
        self.results = np.array([ids[left + right] for left, right in pairs], np.int64)
        self.ranks = _PairHashTable(
            {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        )

        merge_ranks = np.arange(len(pairs))
        self.made_at, self.left_part, self.right_part = np.full(
            (3, max(ids.values()) + 1), -1
        )
        self.made_at[self.results] = merge_ranks
        left_ids = self.left_part[self.results] = np.array(
            [ids[left] for left, _ in pairs], np.int64
        )
        right_ids = self.right_part[self.results] = np.array(
            [ids[right] for _, right in pairs], np.int64
        )
        inputs_defined = (
            np.maximum(self.made_at[left_ids], self.made_at[right_ids]) < merge_ranks
        )
        if not (inputs_defined & (self.made_at[self.results] == merge_ranks)).all():
            raise ValueError("every merge must make a new token out of earlier ones")

        # Never propose a token that is not the encoding of its own bytes: a single-token word has no pair to verify.
        reachable = np.zeros(len(self.made_at), bool)
        reachable[self.byte_tokens] = True
        for rank in np.flatnonzero(self._stay_apart(left_ids, right_ids, merge_ranks)):
            reachable[self.results[rank]] = (
                reachable[left_ids[rank]] and reachable[right_ids[rank]]
            )

        edges, terminal_nodes = {}, {}
        for token, token_id in ids.items():
            if reachable[token_id]:
                node = 0
                for value in token:
                    node = edges.setdefault((node, value), len(edges) + 1)
                terminal_nodes[node] = token_id
        self.trie = _PairHashTable(edges)
        self.trie_tokens = np.array(
            [terminal_nodes.get(node, -1) for node in range(len(edges) + 1)]
        )

        # Most lookups are for pairs of single bytes, so precompute those in dense arrays.
        firsts, seconds = np.divmod(np.arange(2**16), 256)
        self.byte_pair_nodes = self.trie(
            self.trie(np.zeros_like(firsts), firsts), seconds
        )
        self.byte_pair_ranks = self.ranks(
            self.byte_tokens[firsts], self.byte_tokens[seconds]
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the token ids and per-word offsets."""
        proposed, proposed_offsets = self.speculate(data, offsets)
        failed = np.flatnonzero(~self.verify(proposed, proposed_offsets))
        lengths = np.diff(offsets)[failed]
        exact, exact_offsets = self.merge_exactly(
            data[concat_ranges(offsets[failed], lengths)], lengths_to_offsets(lengths)
        )
        starts = proposed_offsets[:-1].copy()
        counts = np.diff(proposed_offsets)
        starts[failed], counts[failed] = len(proposed) + exact_offsets[:-1], np.diff(
            exact_offsets
        )
        return np.concatenate([proposed, exact])[
            concat_ranges(starts, counts)
        ], lengths_to_offsets(counts)

    def speculate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word from left to right by greedy longest match."""
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        match_tokens = self.byte_tokens.take(data)
        match_lengths = np.ones(len(data), np.int64)
        active = np.flatnonzero(remaining_bytes > 1)
        depth = 2
        nodes = self.byte_pair_nodes[_byte_pairs(data)[active]]
        while len(active):
            keep = np.flatnonzero(nodes != _NOT_FOUND)
            active, nodes = active[keep], nodes[keep]
            tokens = self.trie_tokens[nodes]
            matched = np.flatnonzero(tokens >= 0)
            match_tokens[active[matched]], match_lengths[active[matched]] = (
                tokens[matched],
                depth,
            )
            keep = np.flatnonzero(remaining_bytes[active] > depth)
            active = active[keep]
            nodes = self.trie(nodes[keep], data[active + depth])
            depth = depth + 1

        is_token_start = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = (positions + match_lengths[positions])[
                match_lengths[positions] < remaining_bytes[positions]
            ]
        positions = np.flatnonzero(is_token_start)
        return match_tokens[positions], np.searchsorted(positions, offsets)

    def verify(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return whether each word's tokens match its exact BPE encoding."""
        pair_starts = concat_ranges(offsets[:-1], np.diff(offsets) - 1)
        is_invalid = np.zeros(len(tokens), bool)
        is_invalid[pair_starts] = ~self._stay_apart(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _NOT_FOUND),
        )
        return ~segment_sums(is_invalid, offsets)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return, for each token pair, whether no merge with a rank below `rank_limit` crosses its boundary.

        Undoing the merges that built the two tokens, latest first, visits every pair that was ever adjacent at the
        boundary. Merges of equal rank apply from left to right.
        """
        boundary_intact = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self.ranks(left, right) < rank_limit
            boundary_intact[pending[crosses_boundary]] = False
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            undo_left = left_rank > right_rank
            keep = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[keep]
            left = np.where(undo_left, self.right_part[left], left)[keep]
            right = np.where(undo_left, right, self.left_part[right])[keep]
            pending = pending[keep]
        return boundary_intact

    def merge_exactly(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run standard BPE from single bytes, merging the lowest-rank pair of every unfinished word in each pass."""
        tokens = self.byte_tokens[data]
        ranks = np.full(len(data), _NOT_FOUND, np.int32)
        ranks[:-1] = self.byte_pair_ranks[_byte_pairs(data)]
        ranks[offsets[1:] - 1] = _NOT_FOUND
        active = np.arange(len(data))
        counts = np.diff(offsets)
        word_ids = segment_ids(counts)
        while len(active):
            active_offsets = lengths_to_offsets(counts)
            active_ranks = ranks[active]
            min_ranks = np.minimum.reduceat(active_ranks, active_offsets[:-1])
            unfinished = min_ranks != _NOT_FOUND
            to_merge = np.flatnonzero(
                active_ranks == np.repeat(np.where(unfinished, min_ranks, -1), counts)
            )
            # Pairs overlap in a run of identical tokens, so merge only every other one.
            run_start = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - run_start) % 2 == 0]
            tokens[active[to_merge]], tokens[active[to_merge + 1]] = (
                self.results[active_ranks[to_merge]],
                -1,
            )
            ranks[active[to_merge]] = _NOT_FOUND

            keep_mask = np.repeat(unfinished, counts)
            keep_mask[to_merge + 1] = False
            merged = active[to_merge]
            active = active[keep_mask]
            counts = (counts - np.diff(np.searchsorted(to_merge, active_offsets)))[
                unfinished
            ]
            indices = np.searchsorted(active, merged)
            affected_pairs = np.concatenate(
                [indices[indices > 0] - 1, indices[indices < len(active) - 1]]
            )
            left = active[affected_pairs]
            right = active[affected_pairs + 1]
            ranks[left] = np.where(
                word_ids[left] == word_ids[right],
                self.ranks(tokens[left], tokens[right]),
                _NOT_FOUND,
            )
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions], np.searchsorted(positions, offsets)
