"""Streaming table sources that combine externally written files with the rows that jobs publish to a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators.listings import union_zone_listings
from pixledger.schemas import LISTINGS, Table
from pixledger.sources.filesystem import literal
from pixledger.sources.warehouse import Warehouse

# By default, a file stream skips files a week older than the newest it has seen. Late files must still be processed.
_MAX_FILE_AGE = "36500d"
# Split a large backlog into several batches, so that an interruption does not lose all progress.
_MAX_BATCH_BYTES = 2**40


def stream_table(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's new rows as a stream with its declared schema. Only `CHANGES` reports deletes."""
    warehouse = Warehouse(spark, location)
    parent_dir, _, name = warehouse.given_path(table).rpartition("/")
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge=_MAX_FILE_AGE, **batch_limit
    )
    # Use a glob so the path can be a single file or not exist yet, both of which a file stream otherwise rejects.
    external = reader.parquet(f"{literal(parent_dir)}/{{{name}}}")
    return external.unionByName(
        reader.parquet(f"{literal(warehouse.feed_path(table))}/*")
    )


def stream_listings(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the listing tables of all three zones as one stream."""
    streams = {
        zone: stream_table(spark, location, table, files_per_batch)
        for zone, table in LISTINGS.items()
    }
    return union_zone_listings(**streams)
