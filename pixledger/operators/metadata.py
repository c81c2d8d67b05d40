"""Giving each file its content hash, EXIF tags and preview, which an outside service works out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from pixledger.functions import messages
from pixledger.functions.jsontext import json_equals
from pixledger.functions.times import instant
from pixledger.operators.skew import get_max_row_per_key
from pixledger.schemas import METADATA
from pixledger.sources.services import Service

# Files of this many bytes or more are never sent to the service.
SIZE_LIMIT = 1_000_000_000
PAGE_SIZE = 100

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def metadata_replies(replies: DataFrame) -> DataFrame:
    """The recorded replies that came from the metadata service, with their subject as `abs_filename`."""
    return replies.filter(
        col("service") == messages.METADATA_SERVICE
    ).withColumnRenamed("subject", "abs_filename")


def find_rejected_paths(calls: DataFrame) -> DataFrame:
    """A skip list: the paths of the earlier calls that the service answered with an error status."""
    return (
        calls.filter(messages.is_http_error(col("status")))
        .select("abs_filename")
        .distinct()
    )


def metadata_backlog(
    catalog: DataFrame,
    metadata: DataFrame,
    skip: DataFrame | None = None,
    size_limit: int = SIZE_LIMIT,
) -> DataFrame:
    """Files of any zone that are under the size limit, have no metadata row and are not in `skip`."""
    backlog = catalog.filter(col("size") < size_limit).join(
        metadata, "abs_filename", "left_anti"
    )
    if skip is not None:
        backlog = backlog.join(skip, "abs_filename", "left_anti")
    return backlog.select("abs_filename", "type", "size")


def metadata_backlog_page(backlog: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The greatest paths of the backlog. `has_more_pages` tells that the page is full, so another may follow."""
    page = backlog.select("abs_filename").orderBy(desc("abs_filename")).limit(page_size)
    return page.agg(collect_list("abs_filename").alias("page")).select(
        explode(sort_array("page", asc=False)).alias("abs_filename"),
        (size("page") >= page_size).alias("has_more_pages"),
    )


def build_metadata_requests(backlog: DataFrame) -> DataFrame:
    """The questions for a metadata service, with the path as subject."""
    path = col("abs_filename")
    return backlog.select(
        path.alias("subject"), messages.build_metadata_request(path).alias("request")
    )


def extract_metadata(backlog: DataFrame, service: Service) -> DataFrame:
    """Ask the service about each path, giving (subject, status, body). Every action asks again, so store the result."""
    return service(build_metadata_requests(backlog))


def decode_metadata(answers: DataFrame) -> DataFrame:
    """Add to each answer its `outcome` and, if that is 'ok', the hash, EXIF text and preview bytes that it holds."""
    decoded = messages.parse_metadata_response(col("status"), col("body"))
    return answers.withColumnRenamed("subject", "abs_filename").select("*", decoded)


def last_reply_per_path(replies: DataFrame) -> DataFrame:
    """Of the decoded replies about each path, the last by time and then by id."""
    return get_max_row_per_key(
        replies, ["abs_filename"], ["replied_at", "reply_id", "hash", "exif", "preview"]
    )


def classify_updates(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """The updates, one per path, with the `action` that each calls for. EXIF compares by content, not by spelling."""
    stored = metadata.select(
        "abs_filename", struct("hash", "exif", "preview").alias("stored")
    )
    same = (
        (col("hash") == col("stored.hash"))
        & col("preview").eqNullSafe(col("stored.preview"))
        & json_equals(col("exif"), col("stored.exif"))
    )
    action = (
        when(col("stored").isNull(), INSERTED).when(same, UNCHANGED).otherwise(UPDATED)
    )
    return updates.join(stored, "abs_filename", "left").select(
        *METADATA.columns, action.alias("action")
    )


def upsert_metadata(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge one update per path into the metadata. An update replaces all values, even with nulls."""
    others = metadata.join(updates.select("abs_filename"), "abs_filename", "left_anti")
    return others.unionByName(updates.select(METADATA.columns))


def set_log_metadata_timestamps(
    log: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Record the time and the hash on the log rows of the updated paths. No row is added."""
    fresh_hash = col("fresh_hash")
    stamp = when(fresh_hash.isNotNull(), instant(run_time)).otherwise(
        col("metadata_add_ts")
    )
    return (
        log.join(
            updates.select("abs_filename", col("hash").alias("fresh_hash")),
            "abs_filename",
            "left",
        )
        .withColumns({"metadata_add_ts": stamp, "hash": coalesce(fresh_hash, "hash")})
        .select(log.columns)
    )
