"""Spark helpers shared by the operators: reading tables, building row keys and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    unhex,
    xxhash64,
)

from pixledger.session import distribute_package
from pixledger.sources.filesystem import literal
from pixledger.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def prepare_session(spark: SparkSession) -> None:
    """Distribute the package to the executors and set a small Arrow batch size, unless one is already configured.

    Several copies of a batch are held off-heap at once, which at Spark's default size adds up to hundreds of
    megabytes per task.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_SIZE, None) is None:
        spark.conf.set(_BATCH_SIZE, _BATCH_BYTES)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Prepare the session for the operators and read the Parquet table `<location>/<name>.parquet`."""
    prepare_session(spark)
    return spark.read.parquet(literal(f"{location}/{name}.parquet"))


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a 16-byte join key derived from `doc_id` and `text`, which is robust to null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    key_parts = coalesce(doc_id, lit(0)), xxhash64(doc_id, "text")
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the `document` key and nest the original columns in a `row` struct to avoid column name collisions."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, which is assumed to be tuned for the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame and delete its upstream shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
