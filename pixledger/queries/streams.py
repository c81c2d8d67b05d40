"""Streaming jobs, each run until it has processed all available data at a warehouse location."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixledger import schemas
from pixledger.operators.reports import CAPTION_TERM
from pixledger.queries.inputs import read, create_scratch_warehouse
from pixledger.queries.subqueries import (
    COLLECTION_FILES,
    LATEST_VALID_METADATA_REPLIES,
    MEDIA_ROWS,
    latest_captions_sql,
)
from pixledger.schemas import CAPTIONS, CATALOG, LOG, METADATA, SERVICE_REPLIES, Table
from pixledger.sources.scratch import new_scratch_path
from pixledger.streaming import monitors
from pixledger.streaming.sink import Sink
from pixledger.streaming.source import stream_listings, stream_table


def _run_stream_to_completion(
    spark: SparkSession,
    output_table: Table,
    start_query: Callable[..., StreamingQuery],
    *inputs: object,
) -> DataFrame:
    sink = Sink(create_scratch_warehouse(spark), new_scratch_path(spark, "progress"))
    start_query(*inputs, sink).awaitTermination()
    return sink.tables[output_table]


def stream_new_files(spark: SparkSession, location: str) -> DataFrame:
    """Return media files that appear in any listing but are not in the catalog."""
    inputs = (stream_listings(spark, location), *read(spark, location, CATALOG))
    return _run_stream_to_completion(
        spark, schemas.UNKNOWN_FILES, monitors.watch_new_files, *inputs
    )


STREAM_NEW_FILES_SQL = f"""
SELECT abs_filename, min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen, max(size) AS max_size
FROM {MEDIA_ROWS} ANTI JOIN core_tree USING (abs_filename) GROUP BY ALL
"""


def stream_metadata_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert each path's metadata from its latest valid reply, handling late and duplicate replies."""
    replies = stream_table(spark, location, SERVICE_REPLIES)
    return _run_stream_to_completion(
        spark, schemas.REPLIED_METADATA, monitors.watch_metadata_replies, replies
    )


STREAM_METADATA_UPSERT_SQL = f"""
SELECT abs_filename, reply_id, replied_at, hash, exif, preview FROM {LATEST_VALID_METADATA_REPLIES}
"""


def stream_duplicate_hashes(spark: SparkSession, location: str) -> DataFrame:
    """Return the collection's duplicate counts per hash, updated incrementally as metadata rows arrive."""
    inputs = (stream_table(spark, location, METADATA), *read(spark, location, CATALOG))
    return _run_stream_to_completion(
        spark, schemas.DUPLICATE_COUNTS, monitors.watch_duplicates, *inputs
    )


STREAM_DUPLICATE_HASHES_SQL = f"""
SELECT hash, count(*) AS cnt, min(abs_filename) AS first_filename, (sum(size) - max(size))::BIGINT AS extra_bytes
FROM {COLLECTION_FILES} NATURAL JOIN core_metadata GROUP BY ALL HAVING cnt > 1
"""


def stream_saved_search(
    spark: SparkSession, location: str, term: str = CAPTION_TERM
) -> DataFrame:
    """Return the album of collection files whose latest caption contains `term`, updated as captions arrive."""
    inputs = (
        stream_table(spark, location, CAPTIONS),
        *read(spark, location, CATALOG, METADATA),
        term,
    )
    return _run_stream_to_completion(
        spark, schemas.ALBUM, monitors.watch_saved_search, *inputs
    )


STREAM_SAVED_SEARCH_SQL = f"""
SELECT abs_filename, hash, caption, create_ts
FROM {COLLECTION_FILES} NATURAL JOIN core_metadata NATURAL JOIN {latest_captions_sql()}
WHERE contains(lower(caption), 'bird')
"""


def stream_service_health(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly call counts, error counts and response times for both external services."""
    replies = stream_table(spark, location, SERVICE_REPLIES)
    return _run_stream_to_completion(
        spark, schemas.SERVICE_HEALTH, monitors.watch_service_health, replies
    )


STREAM_SERVICE_HEALTH_SQL = """
SELECT service, date_trunc('hour', replied_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS calls,
       count(*) - count(status) AS timeouts, count(*) FILTER (status >= 400) AS errors,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * FROM service_replies) GROUP BY ALL
"""


def stream_caption_delay(spark: SparkSession, location: str) -> DataFrame:
    """Join the log and caption streams to measure the delay between each file's metadata and its caption."""
    inputs = (
        stream_table(spark, location, LOG),
        stream_table(spark, location, CAPTIONS),
    )
    return _run_stream_to_completion(
        spark, schemas.CAPTION_DELAYS, monitors.watch_caption_delay, *inputs
    )


STREAM_CAPTION_DELAY_SQL = """
SELECT abs_filename, hash, metadata_add_ts, min(create_ts) AS caption_ts, min(delay) AS delay_us
FROM (SELECT *, epoch_us(create_ts) - epoch_us(metadata_add_ts) AS delay FROM core_log JOIN core_caption USING (hash))
WHERE delay BETWEEN 0 AND 86400000000 GROUP BY ALL
"""
