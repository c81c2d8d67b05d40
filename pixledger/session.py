"""SparkSession setup for the CLI. These settings affect performance only, not results."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from pixledger.sources.filesystem import publish_bytes, qualify_path
from pixledger.sources.scratch import new_scratch_path

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default cache size of 100, and the next refresh reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-scoped artifacts. With isolation, compiling generated code makes an RPC per unknown class.
    "spark.sql.artifact.isolation.enabled": "false",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default of 4096 rows would put nearly a gigabyte of large previews into one batch.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Allow runtime Bloom filters of up to about ten million paths when scanning an input table for previews.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**24),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**24),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**27),
    # Streaming queries keep state for every key seen, so the state store must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# AQE coalesces small partitions but cannot split those of an aggregation, so start with a high count on clusters.
_PARTITIONS_PER_CORE = 8
_MIN_CLUSTER_PARTITIONS = 2048


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors. No-op if it was already shipped or was submitted as a zip."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    zip_suffix = f"/{package_dir.name}-sources.zip"
    if not package_dir.is_dir() or any(
        file.endswith(zip_suffix) for file in sc.listFiles
    ):
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(spark, new_scratch_path(spark, "library") + zip_suffix)
    publish_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Values from `settings` or spark-submit override this module's defaults."""
    builder = SparkSession.builder.appName("pixledger").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = (
        cores
        if is_local_mode(spark)
        else max(cores * _PARTITIONS_PER_CORE, _MIN_CLUSTER_PARTITIONS)
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in {
        **_DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }.items():
        if not existing_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark
