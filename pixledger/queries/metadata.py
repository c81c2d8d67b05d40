"""Metadata backlog queries and enrichment dry runs. Service calls replay recorded replies unless stated otherwise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col, json_object_keys

from pixledger.functions.messages import METADATA_SERVICE, OK, call_error_label
from pixledger.operators import metadata
from pixledger.operators.answers import summarize_run, filter_valid_responses
from pixledger.plans import enrich
from pixledger.queries.inputs import (
    RUN_TIME,
    read,
    create_scratch_branch,
    create_scratch_warehouse,
)
from pixledger.queries.subqueries import (
    DECODED_METADATA_REPLIES,
    LATEST_METADATA_REPLIES,
    LATEST_VALID_METADATA_REPLIES,
    RUN_TIME_SQL,
)
from pixledger.schemas import CATALOG, LOG, METADATA, SERVICE_REPLIES
from pixledger.sources.scratch import materialize
from pixledger.sources.services import Service, live_service, recorded_service
from pixledger.sources.transports import offline_metadata_service

_FILES_WITHOUT_METADATA = "(FROM core_tree ANTI JOIN core_metadata USING (abs_filename) WHERE size < 1000000000)"


def metadata_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the files that still need metadata, excluding oversized files and those rejected in a recorded reply."""
    catalog, existing_metadata, replies = read(
        spark, location, CATALOG, METADATA, SERVICE_REPLIES
    )
    return metadata.metadata_backlog(
        catalog,
        existing_metadata,
        skip=metadata.find_rejected_paths(metadata.metadata_replies(replies)),
    )


METADATA_BACKLOG_SQL = f"""
SELECT abs_filename, type, size FROM {_FILES_WITHOUT_METADATA}
WHERE abs_filename NOT IN (SELECT subject FROM service_replies WHERE service = 'metadata' AND status >= 400)
"""


def metadata_backlog_page(
    spark: SparkSession, location: str, page_size: int = metadata.PAGE_SIZE
) -> DataFrame:
    """Return the next page of files to enrich."""
    return metadata.metadata_backlog_page(metadata_backlog(spark, location), page_size)


METADATA_BACKLOG_PAGE_SQL = f"""
WITH waiting AS ({METADATA_BACKLOG_SQL})
SELECT abs_filename, (SELECT count(*) FROM waiting) >= 100 AS has_more_pages FROM waiting ORDER BY 1 DESC LIMIT 100
"""


def extract_metadata(
    spark: SparkSession, location: str, service: Service | None = None
) -> DataFrame:
    """Call a service (offline by default) once per file without metadata, and return each response or error."""
    backlog = metadata.metadata_backlog(*read(spark, location, CATALOG, METADATA))
    responses = metadata.extract_metadata(
        backlog, service or live_service(offline_metadata_service, calls_per_task=1)
    )
    decoded = metadata.decode_metadata(materialize(responses, "answers"))
    return decoded.select(
        "abs_filename",
        "hash",
        "preview",
        call_error_label(col("outcome"), col("body")).alias("error"),
    )


EXTRACT_METADATA_SQL = f"""
SELECT abs_filename, if(error IS NULL, sha256(abs_filename), NULL) AS hash,
       if(error IS NULL, encode(abs_filename), NULL) AS preview, error
FROM (
    SELECT abs_filename, CASE sha256(abs_filename)[1] WHEN '0' THEN 'http_error' WHEN '1' THEN 'timeout' END AS error
    FROM {_FILES_WITHOUT_METADATA}
)
"""


def decode_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Decode every recorded metadata reply into a typed row with its outcome. Invalid replies are also quarantined."""
    decoded = enrich.validate_recorded_replies(
        create_scratch_warehouse(spark), *read(spark, location, SERVICE_REPLIES)
    )
    exif_key_count = array_size(array_distinct(json_object_keys("exif"))).alias(
        "exif_keys"
    )
    return decoded.select(
        "reply_id", "abs_filename", "outcome", "hash", "exif", exif_key_count, "preview"
    )


DECODE_METADATA_SQL = f"""
SELECT reply_id, abs_filename, outcome, hash, exif, list_unique(json_keys(exif))::INT AS exif_keys, preview
FROM {DECODED_METADATA_REPLIES}
"""


def metadata_upsert(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run upserting the recorded replies, and return every metadata row with its action and audit timestamp."""
    warehouse = create_scratch_branch(spark, location)
    upserted = enrich.merge_recorded_replies(
        warehouse, warehouse[SERVICE_REPLIES], run_time
    )
    return warehouse.previews.fetch(
        warehouse.light(METADATA)
        .join(upserted.select("abs_filename", "action"), "abs_filename", "left")
        .join(
            warehouse[LOG].select("abs_filename", "metadata_add_ts"),
            "abs_filename",
            "left",
        )
        .select("abs_filename", "action", "hash", "exif", "preview", "metadata_add_ts")
        .fillna({"action": metadata.UNCHANGED})
    )


_SORTED_JSON_LEAVES = (
    "(SELECT list((fullkey, atom) ORDER BY fullkey) FROM json_tree(try({exif}::JSON)))"
)
METADATA_UPSERT_SQL = f"""
WITH fresh AS (FROM {LATEST_VALID_METADATA_REPLIES} SEMI JOIN core_tree USING (abs_filename)),
merged AS (
    SELECT abs_filename, fresh.hash, fresh.exif, fresh.preview, true AS applied,
           CASE WHEN stored.hash IS NULL THEN 'inserted'
                WHEN fresh.hash = stored.hash AND fresh.preview IS NOT DISTINCT FROM stored.preview
                    AND (fresh.exif IS NULL) = (stored.exif IS NULL)
                    AND {_SORTED_JSON_LEAVES.format(exif="fresh.exif")}
                        IS NOT DISTINCT FROM {_SORTED_JSON_LEAVES.format(exif="stored.exif")} THEN 'unchanged'
                ELSE 'updated' END AS action,
           stored.exif AS stored_exif
    FROM fresh LEFT JOIN core_metadata AS stored USING (abs_filename)
    UNION ALL BY NAME
    SELECT *, false AS applied, 'unchanged' AS action, exif AS stored_exif
    FROM core_metadata ANTI JOIN fresh USING (abs_filename)
)
SELECT abs_filename, action, merged.hash, if(action = 'unchanged', stored_exif, exif) AS exif, preview,
       if(applied AND tree_add_ts IS NOT NULL, {RUN_TIME_SQL}, metadata_add_ts) AS metadata_add_ts
FROM merged LEFT JOIN core_log USING (abs_filename)
"""


def _get_metadata_attempts(spark: SparkSession, location: str) -> DataFrame:
    catalog, existing_metadata, replies = read(
        spark, location, CATALOG, METADATA, SERVICE_REPLIES
    )
    service = recorded_service(replies, METADATA_SERVICE)
    return metadata.decode_metadata(
        metadata.extract_metadata(
            metadata.metadata_backlog(catalog, existing_metadata), service
        )
    )


_METADATA_ATTEMPTS = f"""(
    SELECT abs_filename, coalesce(outcome, 'no_reply') AS outcome, hash, exif, preview
    FROM {_FILES_WITHOUT_METADATA} LEFT JOIN {LATEST_METADATA_REPLIES} USING (abs_filename)
)"""


def log_stamp_metadata(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full live audit log as it would be after a metadata run."""
    valid_responses = filter_valid_responses(_get_metadata_attempts(spark, location))
    return metadata.set_log_metadata_timestamps(
        *read(spark, location, LOG), valid_responses, run_time
    )


LOG_STAMP_METADATA_SQL = f"""
SELECT abs_filename, tree_add_ts, if(outcome = 'ok', {RUN_TIME_SQL}, metadata_add_ts) AS metadata_add_ts,
       caption_add_ts, coalesce(attempt.hash, core_log.hash) AS hash
FROM core_log LEFT JOIN {_METADATA_ATTEMPTS} AS attempt USING (abs_filename)
"""


def metadata_run_summary(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the attempted, stored and failed file counts that a metadata run would produce."""
    return summarize_run(_get_metadata_attempts(spark, location), run_time)


METADATA_RUN_SUMMARY_SQL = f"""
SELECT {RUN_TIME_SQL} AS run_ts, count(*) AS attempts, count(hash) AS stored, count(*) - count(hash) AS failed
FROM {_METADATA_ATTEMPTS}
"""


def update_metadata(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the metadata job, and return each backlog path's outcome with its resulting metadata and log values."""
    warehouse = create_scratch_branch(spark, location)
    attempts = enrich.update_metadata(
        warehouse,
        recorded_service(warehouse[SERVICE_REPLIES], METADATA_SERVICE),
        run_time,
    )
    join_key = "abs_filename"
    return warehouse.previews.fetch(
        attempts.select(join_key, "outcome")
        .replace(OK, "stored", "outcome")
        .join(
            warehouse.light(METADATA).join(attempts, join_key, "left_semi"),
            join_key,
            "left",
        )
        .join(
            warehouse[LOG].select(
                join_key, "metadata_add_ts", col("hash").alias("log_hash")
            ),
            join_key,
            "left",
        )
    )


UPDATE_METADATA_SQL = f"""
SELECT abs_filename, if(outcome = 'ok', 'stored', outcome) AS outcome, attempt.hash, exif, preview,
       metadata_add_ts, stamped.hash AS log_hash
FROM {_METADATA_ATTEMPTS} AS attempt LEFT JOIN ({LOG_STAMP_METADATA_SQL}) AS stamped USING (abs_filename)
"""
