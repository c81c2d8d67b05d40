"""Skew-aware partitioning that balances groups of rows across tasks by weight.

Hash partitioning gives every task about the same number of groups. When most groups are pairs and a few have hundreds
of rows, a task that receives several large groups becomes a straggler.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from pixledger.llm.arrays import run_offsets
from pixledger.llm.corpus import shuffle_partitions

# Weights are aggregated into this many hash buckets, which bounds the collected and broadcast data for any input size.
_NUM_BUCKETS = 2**18
# Use more tasks than the session's shuffle partitions once each would exceed the weight of this many full groups.
_GROUPS_PER_TASK = 64


def repartition_by_weight(df: DataFrame, key: str, group_weight: int) -> DataFrame:
    """Repartition into partitions of roughly equal total `weight`, co-locating rows with the same `key`.

    `group_weight` is the approximate weight of the heaviest group, and serves as the minimum target partition weight.
    """
    bucketed_df = df.withColumn("bucket", pmod(xxhash64(key), lit(_NUM_BUCKETS)))
    loads = bucketed_df.groupBy("bucket").agg(F.sum("weight").alias("load")).toArrow()
    loads = loads.sort_by([("load", "descending"), ("bucket", "ascending")])
    num_full_groups = int(loads["load"].to_numpy().sum()) // group_weight
    num_tasks = max(
        min(num_full_groups, shuffle_partitions(df.sparkSession)),
        math.ceil(num_full_groups / _GROUPS_PER_TASK),
        1,
    )

    assignments = pa.table(
        {
            "bucket": loads["bucket"],
            "task": _assign_to_least_loaded(loads["load"].to_pylist(), num_tasks),
        }
    )
    assigned_df = bucketed_df.join(
        broadcast(df.sparkSession.createDataFrame(assignments)), "bucket", "left"
    )
    return assigned_df.repartitionById(num_tasks, "task").select(df.columns)


def apply_to_groups(
    df: DataFrame,
    key: str,
    group_weight: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run the equivalent of `df.groupBy(key).applyInArrow`, balanced by weight. The key must be a non-null integer."""

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[start:end]
                for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_by_key(batches), lambda run: run[key][0].as_py()):
            yield from func(pa.Table.from_batches(group)).to_batches()

    return (
        repartition_by_weight(df, key, group_weight)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _assign_to_least_loaded(loads: list[int], num_tasks: int) -> np.ndarray:
    """Greedily assign each load, in order, to the least-loaded task (Graham 1969)."""
    heap = [(0, task) for task in range(num_tasks)]
    assignments = np.empty(len(loads), np.int32)
    for i, load in enumerate(loads):
        total, task = heap[0]
        heapq.heapreplace(heap, (total + load, task))
        assignments[i] = task
    return assignments
