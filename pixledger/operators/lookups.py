"""Broadcast helpers for joining full tables to a run's changed keys without shuffling the tables.

Spark estimates a filtered DataFrame's size from all of its source files, and the default broadcast threshold is low.
On a large library, deleting a few paths would therefore shuffle and sort every table. These helpers measure the
actual size of the keys and compare it with the driver and executor heap sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from pixledger.session import is_local_mode

# A commit builds several hash tables concurrently, each a few times the size of its input rows.
_HEAP_SHARE = 1 / 48
_MOST_BYTES = 2**28
_ROW_BYTES = 32


def _get_broadcast_limit_bytes(spark: SparkSession) -> float:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not is_local_mode(spark):
        heap_bytes = min(heap_bytes, spark._jsc.sc().executorMemory() * 2**20)
    return min(heap_bytes * _HEAP_SHARE, _MOST_BYTES)


def can_broadcast(keys: DataFrame) -> bool:
    """Check whether the string keys are safe to broadcast. Runs a Spark job; always False if broadcasts are off."""
    if not (max_bytes := _get_broadcast_limit_bytes(keys.sparkSession)):
        return False
    return (
        keys.agg(
            F.sum(octet_length(concat_ws("", *keys.columns)) + _ROW_BYTES)
        ).first()[0]
        or 0
    ) <= max_bytes


def broadcast_if_small(rows: DataFrame, *string_cols: str) -> DataFrame:
    """Add a broadcast hint to a join's materialized right side if the string columns the join uses are small enough."""
    return broadcast(rows) if can_broadcast(rows.select(*string_cols)) else rows
