"""Context managers that simulate scale and failure conditions that small tests would not otherwise hit."""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from pixledger.operators import ordered, skew
from pixledger.sources import filesystem
from pixledger.sources.warehouse import TableChange, Warehouse
from tests.comparing import plan_of


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration settings."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


@contextmanager
def under_strain(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables in a non-UTC time zone: hot keys are split and automatic broadcasts are disabled."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(skew, "MIN_SLICE_ROWS", 3)
        patch.setattr(ordered, "STRETCH_POINTS", 8)
        yield


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[dict[str, set[bool]]]:
    """Suppress automatic broadcasts and record, per table, whether its write plans contain a shuffle join."""
    original_write = Warehouse._write
    shuffles_by_table = {}

    def record_and_write(warehouse: Warehouse, change: TableChange) -> list:
        if change.rows is not None:
            shuffle_join = re.search(
                "SortMergeJoin|ShuffledHashJoin", plan_of(change.rows)
            )
            shuffles_by_table.setdefault(change.table.name, set()).add(
                bool(shuffle_join)
            )
        return original_write(warehouse, change)

    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        patch.setattr(Warehouse, "_write", record_and_write)
        yield shuffles_by_table


@contextmanager
def stopped_after(commits: int) -> Iterator[None]:
    """Allow the given number of commits, then fail the next after it writes its files but before it publishes them."""
    original_publish = filesystem.publish_bytes
    attempts = count()

    def publish_or_fail(*args) -> None:
        if next(attempts) >= commits:
            raise InterruptedError("stopped by the test")
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "publish_bytes", publish_or_fail)
        yield
