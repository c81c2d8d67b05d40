"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998), trained in Spark and memory-mapped to score.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. No n-grams are pruned. The first
pass counts words and assigns ids by frequency. The second counts the highest-order n-grams, and each lower order is
derived from the one above: an n-gram adds a continuation count to its suffix and its own count to its prefix's totals.
Every shuffle partitions by the hash of the whole n-gram, so frequent words and contexts do not cause skew.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, expr, least, lit, octet_length

from pixledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_slices,
    hash_words,
)
from pixledger.llm.corpus import materialize_and_cleanup, shuffle_partitions
from pixledger.llm.count_tables import (
    PACKET_SCHEMA,
    CountTable,
    Shard,
    deduplicate_columns,
    deduplicate_hashes,
    merge_packets,
    hash_keys,
    open_volume,
    encode_packets,
    writing_volume,
)
from pixledger.llm.shared_files import make_folder, open_file, publishing
from pixledger.sources.filesystem import qualify_path
from pixledger.sources.scratch import releasing_scratch

ORDER = 3

_BEGIN, _UNKNOWN, _FIRST_WORD = range(3)
_END_HASH = 0
# Per n-gram: its count and, as a context, its continuations' total count and how many have count 1, 2 and 3+.
_NUM_COUNTERS = 5
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_SLICE_BYTES, _ROWS_PER_PACKETS = 2**22, 2**21
_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "unigram_score": "double",
    "score": "double",
    "perplexity": "double",
}


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes as 32-bit halves, each token's index into them, and the token count per text."""
    word_hashes, offsets = hash_words(texts)
    tokens = pa.array(
        np.insert(word_hashes, offsets[1:], _END_HASH)
    ).dictionary_encode()
    return (
        tokens.dictionary.to_numpy().view("<u4").reshape(-1, 2).T,
        tokens.indices.to_numpy(),
        np.diff(offsets) + 1,
    )


@dataclass(frozen=True)
class NgramModel:
    """A handle to a stored model. Only this metadata is serialized with tasks."""

    folder: str
    order: int
    shards: int
    volumes: int
    tokens: int = 0
    words: int = 0
    discounts: list[list[float]] | None = None
    root: list[int] | None = None

    @classmethod
    def load(cls, folder: str) -> NgramModel:
        """Load the model that `train_model` wrote to `folder`."""
        with open_file(f"{folder}/model.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def score(self, text: Column) -> Column:
        """Return a struct column of each text's `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity`.

        `score` is the text's log10 probability under this model, and `unigram_score` is the same under a unigram model
        with add-one smoothing. All out-of-vocabulary words map to a single unknown token. A null or empty text is
        scored as just the end token. A model trained on an empty corpus scores every text 0.
        """

        @arrow_udf(
            ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_COLUMN_TYPES.items())
        )
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._score(texts)
                for batch in batches
                for texts in text_slices(batch, _SLICE_BYTES)
            )

        return score_texts(text.cast("binary"))

    def table(self, length: int) -> CountTable:
        """Return the count table for n-grams of the given length, or the vocabulary if `length` is 0."""
        return CountTable(
            f"{self.folder}/{f'{length}-grams' if length else 'words'}",
            self.shards,
            self.volumes,
        )

    def number_tokens(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as token ids, left-padding each text with `order` - 1 begin tokens.

        Return the padded ids, each token's position in them, each token's corpus count, and the per-text offsets.
        """
        unique_hashes, inverse, lengths = _hash_tokens(texts)
        ids = np.full(unique_hashes.shape[1], _UNKNOWN)
        counts = np.zeros(unique_hashes.shape[1], np.int64)
        for hits, shard, ranks, counters in self.table(0).search(
            hash_keys(unique_hashes)
        ):
            ids[hits], counts[hits] = (
                _FIRST_WORD + ranks * self.shards + shard,
                counters[0],
            )
        if ids.max() >= 2**32:
            raise OverflowError("the vocabulary needs more than 32 bits")
        padded_offsets = lengths_to_offsets(lengths + self.order - 1)
        positions = concat_ranges(padded_offsets[:-1] + self.order - 1, lengths)
        token_ids = np.full(padded_offsets[-1], _BEGIN, np.uint32)
        token_ids[positions] = ids[inverse]
        return token_ids, positions, counts[inverse], lengths_to_offsets(lengths)

    def _score(self, texts: pa.Array) -> pa.StructArray:
        token_ids, positions, counts, offsets = self.number_tokens(texts)
        probs = np.full(len(positions), 1 / (self.words + 1))
        total = np.float64(self.root[0])
        backoff_mass = np.dot(self.discounts[0], self.root[1:])
        for length in range(1, self.order + 1):
            discounted_counts, context_totals, backoff_masses = self._look_up(
                token_ids, length
            )
            np.divide(
                discounted_counts[positions - length + 1] + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
            total = context_totals[positions - length]
            backoff_mass = backoff_masses[positions - length]

        lengths = np.diff(offsets)
        score = segment_sums(np.log10(probs), offsets)
        unigram_score = segment_sums(
            np.log10((counts + 1) / (self.tokens + self.words + 1)), offsets
        )
        columns = (
            lengths,
            segment_sums(counts > 0, offsets, np.int64),
            unigram_score,
            score,
            10 ** (-score / lengths),
        )
        return pa.StructArray.from_arrays(columns, list(_SCORE_COLUMN_TYPES))

    def _look_up(self, token_ids: np.ndarray, length: int) -> np.ndarray:
        """Return the discounted count, context total and backoff mass of the n-gram starting at each position."""
        ngrams, inverse = deduplicate_hashes(
            hash_keys(np.lib.stride_tricks.sliding_window_view(token_ids, length).T)
        )
        discounts = np.array([0, *self.discounts[length - 1]])
        context_discounts = self.discounts[min(length, self.order - 1)]
        stats = [np.zeros((1, 3))]
        stat_indices = np.zeros(len(ngrams), np.int32)
        num_rows = 1
        for hits, _, _, (count, total, *continuation_counts) in self.table(
            length
        ).search(ngrams):
            backoff_mass = sum(map(np.multiply, context_discounts, continuation_counts))
            stats.append(
                np.column_stack(
                    [count - discounts.take(count, mode="clip"), total, backoff_mass]
                )
            )
            stat_indices[hits], num_rows = np.arange(
                num_rows, num_rows + len(hits), dtype=np.int32
            ), num_rows + len(hits)
        return np.vstack(stats).take(stat_indices.take(inverse), axis=0).T


@releasing_scratch()
def train_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    shard_bytes: int = 2**22,
    volumes: int = 256,
) -> NgramModel:
    """Eagerly train on every row's `text`, including duplicates, and write the model to `folder`.

    `folder` must be a new directory that all workers can access. There is one shard per `shard_bytes` of text. Each
    table's shards are stored in at most `volumes` files, each written by a single task, one shard at a time. More
    volumes make writing faster and scoring slower. Workers memory-map the files on a mounted filesystem and have to
    load them from any other storage.
    """
    if volumes < 2:
        raise ValueError("volumes must be at least 2")
    texts_df = docs.select(col("text").cast("binary"))
    num_shards = math.ceil(
        (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    model = NgramModel(
        qualify_path(docs.sparkSession, folder),
        order,
        num_shards,
        min(num_shards, volumes),
    )
    for length in range(order + 1):
        make_folder(model.table(length).folder)

    def count_words(texts: pa.Array) -> np.ndarray:
        unique_hashes, inverse, _ = _hash_tokens(texts)
        return np.vstack([unique_hashes, np.bincount(inverse)])

    def extract_ngrams(texts: pa.Array) -> np.ndarray:
        ids, positions, _, _ = model.number_tokens(texts)
        return np.stack(
            [
                *(ids[positions - lag] for lag in reversed(range(order))),
                np.ones_like(ids[positions]),
            ]
        )

    materialize_and_cleanup(
        _write_count_table(
            _count_into_packets(texts_df, count_words, 2, model.table(0)), model, 0
        ),
        "words-stored",
    )
    packets_df = _count_into_packets(
        texts_df, extract_ngrams, order, model.table(order)
    )
    for length in range(order, 0, -1):
        packets_df = _write_count_table(packets_df, model, length)
    materialize_and_cleanup(packets_df, "grams-stored")

    model = _with_totals(model, docs)
    with publishing(f"{model.folder}/model.json") as file:
        file.write(json.dumps(asdict(model)).encode())
    return model


def _count_into_packets(
    texts_df: DataFrame,
    extract_rows: Callable[[pa.Array], np.ndarray],
    key_width: int,
    table: CountTable,
) -> DataFrame:
    """Extract count rows and encode them as packets, pre-aggregating a few million at a time before the shuffle."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            extract_rows(texts)
            for batch in batches
            for texts in text_slices(batch["text"], _SLICE_BYTES)
        )
        return (
            encode_packets(rows, key_width, table.shards, table.spans()[0])
            for rows in _coalesce_batches(chunks)
        )

    return texts_df.mapInArrow(encode_partition, PACKET_SCHEMA)


def _coalesce_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(rows.shape[1] for rows in buffer) >= _ROWS_PER_PACKETS:
            rows, buffer = np.hstack(buffer), []
            yield rows
    if buffer:
        yield np.hstack(buffer)


def _repartition_packets(
    packets_df: DataFrame, key_width: int, num_shards: int, span: int, next_span: int
) -> DataFrame:
    """Split packets covering `span` shards into packets covering `next_span`, merging in roughly shard-sized groups."""

    def split_packets(group: pa.Table) -> pa.Table:
        return pa.table(
            encode_packets(
                merge_packets(group["packet"], key_width),
                key_width,
                num_shards,
                next_span,
            )
        )

    return (
        packets_df.withColumn("group", crc32("packet") % span)
        .groupBy("shard", "group")
        .applyInArrow(split_packets, PACKET_SCHEMA)
    )


def _write_count_table(
    packets_df: DataFrame, model: NgramModel, length: int
) -> DataFrame:
    """Write every shard of one table, including empty ones, and return the packets for the next lower order."""
    table = model.table(length)
    key_width, build_shard = (
        (length, _build_ngram_shard) if length else (2, _build_word_shard)
    )
    for span_pair in pairwise(table.spans()):
        packets_df = _repartition_packets(
            packets_df, key_width, table.shards, *span_pair
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            pair
            for batch in batches
            for pair in zip(batch["shard"].to_pylist(), batch["packet"])
        )
        for volume, volume_records in groupby(
            records, lambda pair: pair[0] % table.volumes
        ):
            with writing_volume(table.path(volume)) as write_shard:
                for _, shard_records in groupby(volume_records, itemgetter(0)):
                    packets = [packet for _, packet in shard_records if packet.is_valid]
                    rows = (
                        merge_packets(packets, key_width)
                        if packets
                        else np.zeros((key_width + 1, 0), np.int64)
                    )
                    write_shard(
                        build_shard(hash_keys(rows[:key_width]), rows[key_width:])
                    )
                    for lower_rows in (
                        _lower_order_counts(rows, length) if length > 1 else ()
                    ):
                        yield encode_packets(
                            lower_rows, length - 1, table.shards, table.spans()[0]
                        )

    spark = packets_df.sparkSession
    volume_col = col("shard") % table.volumes
    all_shards_df = spark.range(table.shards).select(
        col("id").cast("int"), lit(None).cast("binary")
    )
    partitioned_df = packets_df.union(all_shards_df).repartitionById(
        min(table.volumes, shuffle_partitions(spark)), volume_col
    )
    return partitioned_df.sortWithinPartitions(volume_col, "shard").mapInArrow(
        write_partition, PACKET_SCHEMA
    )


def _build_word_shard(hashes: np.ndarray, counts: np.ndarray) -> Shard:
    """Build a vocabulary shard. A word's id derives from its frequency rank in the shard; small ids compress well."""
    by_count = np.argsort(-counts[0], kind="stable")
    return Shard.build(hashes, counts[:, by_count], np.argsort(by_count), np.uint64)


def _build_ngram_shard(hashes: np.ndarray, counters: np.ndarray) -> Shard:
    values, value_indices = deduplicate_columns(counters)
    return Shard.build(
        hashes,
        np.pad(values, [(0, _NUM_COUNTERS - len(values)), (0, 0)]),
        value_indices,
    )


def _lower_order_counts(rows: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield the counts that n-grams contribute to their suffixes, then those they contribute to their prefixes."""
    count = rows[length]
    lower_rows = np.zeros((length - 1 + _NUM_COUNTERS, len(count)), np.int64)
    # Only begin tokens can precede the start of a text, so n-grams there use raw counts, not continuation counts.
    lower_rows[: length - 1], lower_rows[length - 1] = rows[1:length], np.where(
        rows[1] == _BEGIN, count, 1
    )
    yield lower_rows
    lower_rows[: length - 1], lower_rows[length - 1] = rows[: length - 1], 0
    lower_rows[length:] = count, count == 1, count == 2, count > 2
    yield lower_rows


def _with_totals(model: NgramModel, docs: DataFrame) -> NgramModel:
    """Aggregate counts of counts across shards and return the model with its totals and discounts set."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        volumes = (volume for batch in batches for volume in batch["id"].to_pylist())
        for volume, length in product(volumes, range(model.order + 1)):
            for shard in open_volume(model.table(length).path(volume)).shards():
                key_counts = np.bincount(
                    shard.choices.astype(np.intp), minlength=shard.values.shape[1]
                )
                yield pa.record_batch(
                    {
                        "length": np.full(len(key_counts), length),
                        "count": shard.values[0],
                        "keys": key_counts,
                    }
                )

    histogram_df = docs.sparkSession.range(model.volumes).mapInArrow(
        compute_histograms, "length long, count long, keys long"
    )
    histogram_df = histogram_df.groupBy("length", least("count", lit(5))).agg(
        F.sum("keys"), F.sum(expr("keys * count"))
    )
    counts_of_counts = np.zeros((model.order + 1, 6), np.int64)
    totals = [0] * (model.order + 1)
    for length, count, num_keys, total in histogram_df.collect():
        counts_of_counts[length, count], totals[length] = (
            num_keys,
            totals[length] + total,
        )
    return replace(
        model,
        tokens=totals[0],
        words=int(counts_of_counts[0].sum()),
        discounts=[
            estimate_discounts(*histogram[1:5].tolist())
            for histogram in counts_of_counts[1:]
        ],
        root=[
            totals[1],
            *counts_of_counts[1, 1:3].tolist(),
            int(counts_of_counts[1, 3:].sum()),
        ],
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to defaults for tiny corpora.

    `n1` to `n4` are the numbers of n-grams with a count of exactly 1 to 4.
    """
    if not (n1 and n2 and n3):
        return _FALLBACK_DISCOUNTS
    base_discount = n1 / (n1 + 2 * n2)
    discounts = [
        1 - 2 * base_discount * n2 / n1,
        2 - 3 * base_discount * n3 / n2,
        3 - 4 * base_discount * n4 / n3,
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS
