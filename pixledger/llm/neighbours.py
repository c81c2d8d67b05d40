"""Approximate nearest neighbour search by inner product, using multi-index hashing.

A learned rotation maps each vector's direction to a binary code, so that Hamming distance approximates angular
distance. The code is split into substrings, each indexed separately. Two codes within a Hamming radius must be close in
at least one substring, so probing the buckets near the query's substrings retrieves every such code (Norouzi, Punjani
and Fleet 2012). The retrieved rows are then rescored using their original float vectors.

Rows are hash-partitioned into shards of bounded size. Each shard is shuffled and indexed once and written to shared
storage; after that only queries are shuffled to the shards. The search runs in rounds that cover more and more shards.
Each query carries its current k-th best match, which sets the radius for the next round and filters out weaker
matches. Nothing that grows with the data is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.window import Window

from pixledger.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from pixledger.llm.corpus import materialize_and_cleanup, shuffle_partitions
from pixledger.llm.shared_files import make_folder, open_file, publishing
from pixledger.sources.filesystem import qualify_path
from pixledger.sources.scratch import RollingCheckpoint, new_scratch_path

SUBSTRINGS, SUBSTRING_BITS = 16, 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_ROTATION_STEPS = 20
# Each round multiplies the total rows searched by this factor, so it returns about (factor - 1) * k matches per query.
_WAVE_GROWTH = 4
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Learn a rotation by iterative quantization (Gong and Lazebnik 2011), alternating binarization and refitting."""
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = np.random.default_rng(0).standard_normal((sample.shape[1], CODE_BITS))
    for _ in range(_ROTATION_STEPS):
        # Adding the previous rotation keeps the result well defined in directions that the sample does not span.
        u, _, vh = np.linalg.svd(
            directions.T @ np.sign(directions @ rotation) + rotation,
            full_matrices=False,
        )
        rotation = u @ vh
    return rotation


def binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return each vector's binary code as one integer per substring."""
    bits = (vectors @ rotation > 0).reshape(len(vectors), SUBSTRINGS, SUBSTRING_BITS)
    return bits @ (1 << np.arange(SUBSTRING_BITS, dtype=np.uint16))


@cache
def _build_probe_sequence() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all (substring, flip mask) probes, sorted by the first radius that needs them, and each radius's offset.

    If every substring i differed in enough bits that `SUBSTRINGS * bits + i` exceeds r, the codes would differ in
    more than r bits. The probes up to that value therefore find all codes within radius r.
    """
    substrings, flip_masks = np.divmod(
        np.arange(SUBSTRINGS << SUBSTRING_BITS), 1 << SUBSTRING_BITS
    )
    min_radius = SUBSTRINGS * np.bitwise_count(flip_masks).astype(np.int64) + substrings
    order = np.argsort(min_radius, kind="stable")
    return (
        substrings[order],
        flip_masks[order],
        np.searchsorted(min_radius[order], np.arange(CODE_BITS + 2)),
    )


class MultiIndex:
    """An index over a shard's binary codes, with one hash table per substring."""

    def __init__(self, codes: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Build the index. Pass `rows` from an earlier index of the same codes to skip sorting rows by bucket."""
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        buckets = (codes + (np.arange(SUBSTRINGS) << SUBSTRING_BITS)).ravel()
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._sizes)
        self.rows = (
            np.argsort(buckets, kind="stable") // SUBSTRINGS
            if rows is None
            else rows.astype(np.intp)
        )

    def widen(
        self, code: np.ndarray, distances: np.ndarray, prev_radius: int, radius: int
    ) -> np.ndarray:
        """Return the rows whose Hamming distance is greater than `prev_radius` and at most `radius`.

        `distances` is updated in place and caches the distance of every row probed so far. On the first call, fill it
        with -1 and pass -1 as `prev_radius`.
        """
        substrings, flip_masks, offsets = _build_probe_sequence()
        probes = slice(offsets[prev_radius + 1], offsets[radius + 1])
        buckets = (
            substrings[probes] << SUBSTRING_BITS
            | code[substrings[probes]] ^ flip_masks[probes]
        )
        is_hit = np.zeros(len(distances), bool)
        is_hit[
            self.rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        new_rows = np.flatnonzero(is_hit & (distances < 0))
        differing_bits = np.bitwise_count(
            self._words.take(new_rows, axis=1) ^ code.view(np.uint64)[:, None]
        )
        distances[new_rows] = differing_bits.sum(axis=0, dtype=np.int16)
        return np.flatnonzero((distances > prev_radius) & (distances <= radius))


class _QueryState(NamedTuple):
    """A query and its current k-th best match. `floor` is that match's score, or -inf with fewer than k matches."""

    own_id: int
    vector: np.ndarray
    code: np.ndarray
    floor: float
    floor_id: int


class _Shard:
    """A shard of indexed vectors, sorted by id."""

    @staticmethod
    def write(rows: pa.Table, rotation: np.ndarray, uri: str) -> None:
        rows = rows.sort_by("vec_id")
        codes = binary_codes(_to_matrix(rows, len(rotation)), rotation)
        for name, values in {
            "code": codes.ravel(),
            "rows": MultiIndex(codes).rows.astype(np.uint32),
        }.items():
            rows = rows.append_column(
                name, pa.FixedSizeListArray.from_arrays(values, SUBSTRINGS)
            )
        with publishing(uri) as file, pa.ipc.new_stream(file, rows.schema) as writer:
            writer.write_table(rows)

    def __init__(self, uri: str, dim: int) -> None:
        with open_file(uri) as file:
            rows = pa.ipc.open_stream(file).read_all()
        codes, bucket_rows = (
            rows[name].combine_chunks().flatten().to_numpy()
            for name in ("code", "rows")
        )
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows, dim)
        self.index = MultiIndex(codes.reshape(-1, SUBSTRINGS), bucket_rows)
        self.longest = np.linalg.norm(self.vectors, axis=1).max(initial=0)

    def search(
        self, query: _QueryState, k: int, z_score: float
    ) -> dict[str, np.ndarray]:
        """Expand the radius until rows outside it are unlikely to beat the k-th best, even with the largest norm."""
        distances = np.full(len(self.ids), -1, np.int16)
        top_rows = np.empty(0, np.int64)
        top_scores = np.empty(0)
        prev_radius = -1
        threshold = query.floor
        max_score = self.longest * np.linalg.norm(query.vector)
        while len(self.ids) and prev_radius < (
            target_radius := _hamming_radius(threshold / max_score, z_score)
        ):
            radius = min(target_radius, prev_radius + SUBSTRINGS)
            rows = self.index.widen(query.code, distances, prev_radius, radius)
            rows = rows[self.ids[rows] != query.own_id]
            prev_radius = radius
            # Unlike a matrix product, this gives equal vectors bit-identical scores regardless of row position.
            scores = (self.vectors[rows] * query.vector).sum(axis=1)
            is_better = np.where(
                self.ids[rows] < query.floor_id,
                scores >= query.floor,
                scores > query.floor,
            )
            top_rows = np.append(top_rows, rows[is_better])
            top_scores = np.append(top_scores, scores[is_better])
            top_k = np.lexsort((top_rows, -top_scores))[:k]
            top_rows = top_rows[top_k]
            top_scores = top_scores[top_k]
            if len(top_rows) == k:
                threshold = top_scores[-1]
        return {
            "query_id": np.full(len(top_rows), query.own_id),
            "vec_id": self.ids[top_rows],
            "score": top_scores,
        }


def _hamming_radius(cosine: float, z_score: float) -> int:
    """Return the expected Hamming distance at this cosine similarity plus `z_score` standard deviations."""
    p_flip = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return min(
        CODE_BITS,
        math.ceil(
            CODE_BITS * p_flip + z_score * math.sqrt(CODE_BITS * p_flip * (1 - p_flip))
        ),
    )


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    embeddings = rows["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(rows), dim))
    vectors[segment_ids(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return vectors


def _clean_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.9,
    sample_rows: int = 8192,
    shard_rows: int = 16384,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` matches by inner product.

    Both inputs need `vec_id` and `embedding` columns. Every candidate is indexed; `sample_rows` only limits the sample
    used to learn the rotation. The radius is chosen per query, so that a row as close as the k-th match is retrieved
    with probability `recall`, and closer rows with higher probability. Scores are exact, in double precision, and ties
    go to the smaller id.

    A query never matches its own id, and gets all candidates if there are fewer than `k`. Rows are dropped if the id
    is null or the vector is null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    queries = materialize_and_cleanup(_clean_embeddings(queries), "queries")
    candidates = materialize_and_cleanup(_clean_embeddings(candidates), "candidates")
    aggs = count("*"), F.max(size("embedding"))
    (num_queries, query_dim), (num_candidates, dim) = (
        queries.agg(*aggs).first(),
        candidates.agg(*aggs).first(),
    )
    top_k_df = _rank_top_k(
        queries.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0), k
    )
    if not num_queries or not num_candidates:
        return top_k_df
    sample = candidates.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    rotation = learn_rotation(
        np.unique(_to_matrix(sample, max(dim, query_dim)), axis=0)
    )
    num_shards = math.ceil(num_candidates / shard_rows)
    index_dir = _index_shards(candidates, num_shards, rotation)

    shard_ids = range(1)
    checkpoint = RollingCheckpoint("best-matches")
    while shard_ids:
        thresholds_df = (
            top_k_df.filter(col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "floor_id", "floor")
        )
        query_state_df = queries.join(thresholds_df, "vec_id", "left").fillna(
            {"floor_id": 0, "floor": -math.inf}
        )
        matches_df = _search_shards(
            query_state_df,
            index_dir,
            shard_ids,
            rotation,
            k,
            NormalDist().inv_cdf(recall),
        )
        top_k_df = checkpoint.store(
            _rank_top_k(top_k_df.drop("rank").union(matches_df), k)
        )
        shard_ids = range(
            shard_ids.stop, min(shard_ids.stop * _WAVE_GROWTH, num_shards)
        )
    return top_k_df


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _index_shards(candidates: DataFrame, num_shards: int, rotation: np.ndarray) -> str:
    """Write each shard, including empty ones, to a file named after its id, and return the output directory."""
    spark = candidates.sparkSession
    make_folder(
        index_dir := qualify_path(spark, new_scratch_path(spark, "indexed-vectors"))
    )

    def write_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        _Shard.write(
            rows.select(["vec_id", "embedding"]).drop_null(),
            rotation,
            f"{index_dir}/{key[0].as_py()}",
        )
        return rows.select(["shard"]).slice(0, 1)

    sharded_df = candidates.withColumn("shard", pmod(F.hash("vec_id"), lit(num_shards)))
    sharded_df = sharded_df.unionByName(
        spark.range(num_shards).toDF("shard"), allowMissingColumns=True
    )
    materialize_and_cleanup(
        sharded_df.groupBy("shard").applyInArrow(write_shard, "shard long"),
        "indexed-shards",
    )
    return index_dir


def _search_shards(
    queries: DataFrame,
    index_dir: str,
    shard_ids: range,
    rotation: np.ndarray,
    k: int,
    z_score: float,
) -> DataFrame:
    """Return each query's top matches per shard that beat its current k-th best. A task loads each shard only once."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_shard = lru_cache(1)(
            lambda shard_id: _Shard(f"{index_dir}/{shard_id}", len(rotation))
        )
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
                group = pa.table(batch[start:end])
                shard, vectors = load_shard(group["shard"][0].as_py()), _to_matrix(
                    group, len(rotation)
                )
                ids, *thresholds = (
                    group[name].to_numpy() for name in ("vec_id", "floor", "floor_id")
                )
                query_states = map(
                    _QueryState,
                    ids,
                    vectors,
                    binary_codes(vectors, rotation),
                    *thresholds,
                )
                results = [shard.search(query, k, z_score) for query in query_states]
                yield pa.record_batch(
                    {
                        name: np.concatenate([res[name] for res in results])
                        for name in results[0]
                    }
                )

    # With fewer shards than partitions, salt each shard's queries across several partitions.
    num_partitions = shuffle_partitions(queries.sparkSession)
    num_salts = math.ceil(num_partitions / len(shard_ids))
    exploded_df = queries.withColumn(
        "shard", explode(sequence(lit(shard_ids[0]), lit(shard_ids[-1])))
    )
    partition_id = col("shard") * num_salts + pmod(F.hash("vec_id"), lit(num_salts))
    return (
        exploded_df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("shard")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )
