"""Distributed counting of integer tuples into sorted hash arrays that workers memory-map.

Rows are stored in a columnar integer matrix: the first `key_width` entries along axis 0 are the key columns and the
rest are counters. Tasks pre-aggregate by key before the shuffle and send each shard one sorted, compressed packet.
This takes a few bytes per key, whereas one Spark row per key would take several times the size of the corpus.

The number of shards grows with the corpus, but a task's work per row does not. Each task sends a bounded number of
packets, which are routed over multiple hops if there are more shards than that, and searches a bounded number of
files (volumes) that each hold many shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from pixledger.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
)
from pixledger.llm.shared_files import open_file, publishing

PACKET_SCHEMA = "shard int, packet binary"

_KEYS_PER_BUCKET = 8
_MAX_OPEN_VOLUMES = 2**14


def hash_keys(key_columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one 64-bit hash per row from the integer key columns."""
    return reduce(
        extend_hashes,
        (column.astype(np.uint64) for column in key_columns),
        np.zeros(1, np.uint64),
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each hash, which is the hash modulo `num_shards`."""
    # In NumPy, division by a constant is much faster than modulo.
    return (hashes - hashes // np.uint64(num_shards) * np.uint64(num_shards)).view(
        np.int64
    )


def _pack_radix_digits(
    key_columns: np.ndarray | list[np.ndarray], max_bits: int
) -> Iterator[np.ndarray]:
    """Bit-pack the key columns into radix digits of at most `max_bits` bits, starting from the last column."""
    digit, used_bits = 0, 0
    for column in reversed(key_columns):
        bits = int(column.max(initial=0)).bit_length()
        if used_bits + bits > max_bits:
            yield digit
            digit, used_bits = 0, 0
        digit |= column.astype(np.uint64) << used_bits
        used_bits += bits
    yield digit


def _radix_argsort(key_columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Stably argsort by columns of up to 32 bits. Sorting packed (value, index) integers is faster than `np.lexsort`."""
    order = None
    indices = np.arange(len(key_columns[0]), dtype=np.uint64)
    index_bits = len(key_columns[0]).bit_length()
    for digit in _pack_radix_digits(key_columns, 64 - index_bits):
        packed = digit if order is None else digit.take(order)
        packed <<= index_bits
        packed |= indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = (
            packed.view(np.int64)
            if order is None
            else order.take(packed.view(np.int64))
        )
    return order


def _group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct group id with its indices. Ids should be small: NumPy radix-sorts dtypes of up to 16 bits."""
    sizes = np.bincount(group_ids)
    order = np.argsort(group_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    bounds = lengths_to_offsets(sizes)
    return (
        (group_id, order[bounds[group_id] : bounds[group_id + 1]])
        for group_id in np.flatnonzero(sizes).tolist()
    )


def sum_by_key(rows: np.ndarray, key_width: int) -> np.ndarray:
    """Sum the counters by key and return one row per key, sorted by key."""
    rows = rows.take(_radix_argsort(rows[:key_width]), axis=1)
    group_starts = run_offsets(*rows[:key_width])[:-1]
    sums = rows.take(group_starts, axis=1)
    np.add.reduceat(rows[key_width:], group_starts, axis=1, out=sums[key_width:])
    return sums


def encode_packets(
    rows: np.ndarray, key_width: int, num_shards: int, shards_per_packet: int = 1
) -> pa.RecordBatch:
    """Sum the rows by key and partition them by shard into compressed packets.

    The first column is delta-encoded, and all columns are split into byte planes. Each packet covers
    `shards_per_packet` consecutive shards and is addressed to the first of them.
    """
    rows = sum_by_key(rows, key_width)
    compressor = zstandard.ZstdCompressor(1)
    packets = {}
    for packet_id, indices in _group_indices(
        assign_shards(hash_keys(rows[:key_width]), num_shards) // shards_per_packet
    ):
        packet_rows = rows.take(indices, axis=1).astype("<i8", copy=False)
        packet_rows[0, 1:] = np.diff(packet_rows[0])
        byte_widths = [
            (int(max_value).bit_length() + 7) // 8 or 1
            for max_value in packet_rows.max(axis=1)
        ]
        stream = compressor.compressobj()
        blocks = [bytes([len(byte_widths), *byte_widths])]
        for column, byte_width in zip(packet_rows, byte_widths):
            for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
                blocks += stream.compress(plane.tobytes()), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
        packets[packet_id * shards_per_packet] = b"".join([*blocks, stream.flush()])
    return pa.record_batch(
        {
            "shard": pa.array(list(packets), "int32"),
            "packet": pa.array(packets.values(), "binary"),
        }
    )


def merge_packets(packets: Iterable[pa.Scalar], key_width: int) -> np.ndarray:
    """Decode one shard's packets and sum their rows by key."""
    decompressor = zstandard.ZstdDecompressor()

    def decode_packet(packet: bytes) -> np.ndarray:
        byte_widths = list(packet[1 : 1 + packet[0]])
        planes = np.frombuffer(
            decompressor.decompressobj().decompress(packet[1 + len(byte_widths) :]),
            np.uint8,
        )
        planes = planes.reshape(sum(byte_widths), -1)
        packet_rows = np.zeros((len(byte_widths), planes.shape[1]), "<i8")
        for column, column_planes in zip(
            packet_rows, np.split(planes, np.cumsum(byte_widths[:-1]))
        ):
            column.view(np.uint8).reshape(-1, 8).T[: len(column_planes)] = column_planes
        np.cumsum(packet_rows[0], out=packet_rows[0])
        return packet_rows

    return sum_by_key(
        np.hstack([decode_packet(packet.as_py()) for packet in packets]), key_width
    )


def deduplicate_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a matrix and the inverse indices that map each input column to one of them."""
    order = _radix_argsort([hash_keys(values) >> 32])
    bounds = run_offsets(*(row.take(order) for row in values))
    inverse = np.empty(len(order), np.int64)
    inverse[order] = segment_ids(np.diff(bounds))
    return values[:, order[bounds[:-1]]], inverse


def deduplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated hashes in bucket order and their inverse indices. A few duplicates may remain."""
    order = _radix_argsort([hashes >> 32])
    sorted_hashes = hashes.take(order)
    bounds = run_offsets(sorted_hashes)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = segment_ids(np.diff(bounds))
    return sorted_hashes.take(bounds[:-1]), inverse


def _bucket_index(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


class Shard(NamedTuple):
    """A static hash table whose entries are bucketed by the high bits of their hash and sorted within each bucket.

    `checks` holds the low bits of each hash as a fingerprint. Most keys share the same few counters, so the counters
    are dictionary-encoded: `choices` indexes into the table of distinct `values`.
    """

    buckets: np.ndarray
    checks: np.ndarray
    choices: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls,
        hashes: np.ndarray,
        values: np.ndarray,
        choices: np.ndarray,
        check_dtype: type = np.uint32,
    ) -> Shard:
        """Build a shard. With 32-bit `checks`, the false positive rate is about two per billion lookups."""
        num_buckets = len(hashes) // _KEYS_PER_BUCKET + 1
        buckets = _bucket_index(hashes, num_buckets)
        checks = hashes.astype(check_dtype)
        order = _radix_argsort(
            [
                buckets,
                *checks.view("<u4").reshape(len(checks), checks.itemsize // 4).T[::-1],
            ]
        )
        bucket_offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=num_buckets)
        ).astype(np.uint32)
        return cls(
            bucket_offsets,
            checks[order],
            choices[order].astype(np.min_scalar_type(values.shape[1])),
            values,
        )


class _ArrayLayout(NamedTuple):
    """The byte offset, item size and shape of one `Shard` array, with one entry per shard in the volume."""

    start: np.ndarray
    itemsize: np.ndarray
    lines: np.ndarray
    columns: np.ndarray


class Volume(NamedTuple):
    """A file of shards that are searched in one vectorized pass. Their arrays are column-major and 8-byte aligned."""

    words: np.ndarray
    buckets: _ArrayLayout
    checks: _ArrayLayout
    choices: _ArrayLayout
    values: _ArrayLayout

    def shards(self) -> Iterator[Shard]:
        """Yield the shards in order as zero-copy views."""
        for shard_index in range(len(self.buckets.start)):
            layouts = ([field[shard_index] for field in layout] for layout in self[1:])
            *flat_arrays, values = (
                np.ndarray(shape, f"<u{itemsize}", self.words, offset, order="F")
                for offset, itemsize, *shape in layouts
            )
            yield Shard(*(array[0] for array in flat_arrays), values.view(np.int64))

    def find(
        self, shard_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary-search each hash in its bucket of the given shard. Return the matches' indices, choices and counters."""
        bucket_offsets = self.words.view("<u4")
        checks = self.words.view(f"<u{self.checks.itemsize[0]}")
        bucket = (self.buckets.start // 4).take(shard_indices) + _bucket_index(
            hashes, (self.buckets.columns - 1).take(shard_indices)
        )
        base = (self.checks.start // checks.itemsize).take(shard_indices)
        targets = hashes.astype(checks.dtype)
        position = base + bucket_offsets.take(bucket)
        last = base + bucket_offsets[1:].take(bucket) - 1
        for bit in reversed(range(int((last - position).max()).bit_length())):
            probe = np.minimum(position + (1 << bit), last)
            position = np.maximum(position, probe * (checks.take(probe) <= targets))
        matches = np.flatnonzero(
            (position <= last) & (checks.take(position) == targets)
        )

        shard_indices = shard_indices.take(matches)
        itemsize = self.choices.itemsize.take(shard_indices)
        byte_offset = (
            self.choices.start.take(shard_indices)
            + (position - base).take(matches) * itemsize
        )
        choices = (self.words.take(byte_offset >> 3) >> ((byte_offset & 7) << 3)) & (
            (1 << (itemsize << 3)) - 1
        )
        num_counters = self.values.lines[0]
        value_offset = (self.values.start // 8).take(
            shard_indices
        ) + choices * num_counters
        return (
            matches,
            choices,
            self.words.take(value_offset + np.arange(num_counters)[:, None]),
        )


@contextmanager
def writing_volume(uri: str) -> Iterator[Callable[[Shard], None]]:
    """Yield a function that appends a shard to the file. The footer holds the array layouts and their count."""
    layouts = []

    def append_shard(shard: Shard) -> None:
        for array in shard:
            layouts.append((file.tell(), array.itemsize, *np.atleast_2d(array).shape))
            file.write(array.tobytes("F"))
            file.write(bytes(-array.nbytes % 8))

    with publishing(uri) as file:
        yield append_shard
        file.write(np.append(layouts, len(layouts)).astype("<i8").tobytes())


@lru_cache(_MAX_OPEN_VOLUMES)
def open_volume(uri: str) -> Volume:
    """Memory-map a volume. Its pages are loaded on demand and shared by all workers on the same host."""
    with open_file(uri) as file:
        words = np.frombuffer(file.read_buffer(), "<i8")
    num_fields = len(_ArrayLayout._fields)
    layouts = words[-1 - num_fields * words[-1] : -1].reshape(
        -1, len(Shard._fields), num_fields
    )
    return Volume(
        words, *(_ArrayLayout(*layout) for layout in layouts.transpose(1, 2, 0).copy())
    )


class CountTable(NamedTuple):
    """A table whose shards are distributed round-robin across volumes in a directory shared by all workers."""

    folder: str
    shards: int
    volumes: int

    def path(self, volume: int) -> str:
        """Return the path of a volume file."""
        return f"{self.folder}/volume-{volume:06d}"

    def spans(self) -> list[int]:
        """Return the shards per packet at each hop, ending at 1, so that no hop's fan-out exceeds the volume count."""
        spans = [1]
        while spans[0] * self.volumes < self.shards:
            spans.insert(0, spans[0] * self.volumes)
        return spans

    def search(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Look up the hashes and yield, per volume, the matches' indices, shard ids, choices and counter columns."""
        volume_ids = assign_shards(
            assign_shards(hashes, self.shards).view(np.uint64), self.volumes
        )
        for volume_id, indices in _group_indices(volume_ids):
            volume_hashes = hashes.take(indices)
            shard_ids = assign_shards(volume_hashes, self.shards)
            matches, choices, counters = open_volume(self.path(volume_id)).find(
                shard_ids // self.volumes, volume_hashes
            )
            yield indices.take(matches), shard_ids.take(matches), choices, counters
