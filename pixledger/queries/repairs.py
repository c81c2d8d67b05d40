"""Dry runs of the optional jobs that repair warehouse state or avoid service calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixledger.operators.metadata import SIZE_LIMIT
from pixledger.plans import repair
from pixledger.plans.ingest import read_listings
from pixledger.plans.sync import SyncOptions, sync_catalog
from pixledger.queries.inputs import RUN_TIME, create_scratch_branch
from pixledger.queries.subqueries import LATEST_MEDIA_ROWS, RUN_TIME_SQL
from pixledger.queries.sync import (
    ADDED_ROWS,
    METADATA_CASCADE_SQL,
    PENDING_MOVES_SQL,
    SYNCED_CATALOG,
    SYNCED_LOG,
)
from pixledger.schemas import CARRIED_MOVES, CATALOG, LOG, METADATA
from pixledger.sources.warehouse import Warehouse, clear_table


def _get_file_state(warehouse: Warehouse) -> DataFrame:
    """Join each catalogued path with its metadata and audit log row, and flag whether it is in the backlog."""
    return (
        warehouse[CATALOG]
        .join(warehouse.light(METADATA), "abs_filename", "left")
        .join(
            warehouse[LOG].withColumnRenamed("hash", "log_hash"), "abs_filename", "left"
        )
        .withColumn("in_backlog", (col("size") < SIZE_LIMIT) & col("hash").isNull())
    )


def reuse_moved_metadata(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run a sync that reuses metadata for moved files, and return each file's final state and previous path."""
    warehouse = create_scratch_branch(spark, location)
    warehouse.commit(clear_table(CARRIED_MOVES))
    sync_catalog(
        warehouse, read_listings(warehouse), run_time, SyncOptions(reuse_moves=True)
    )
    files = warehouse.previews.fetch(
        _get_file_state(warehouse).join(
            warehouse[CARRIED_MOVES], "abs_filename", "left"
        )
    )
    log_columns = "tree_add_ts", "metadata_add_ts", "log_hash"
    return files.select(
        "abs_filename",
        "moved_from",
        "hash",
        "exif",
        "preview",
        *log_columns,
        "in_backlog",
    )


REUSE_MOVED_METADATA_SQL = f"""
WITH carried AS (
    SELECT new_filename AS abs_filename, old_filename AS moved_from, earlier.hash, exif, preview
    FROM ({PENDING_MOVES_SQL}) JOIN core_metadata AS earlier ON earlier.abs_filename = old_filename
    WHERE new_filename IN (SELECT abs_filename FROM {ADDED_ROWS})
), described AS (
    FROM carried UNION ALL BY NAME FROM ({METADATA_CASCADE_SQL}) ANTI JOIN carried USING (abs_filename)
)
SELECT abs_filename, moved_from, described.hash, exif, preview, tree_add_ts,
       if(moved_from IS NULL, metadata_add_ts, {RUN_TIME_SQL}) AS metadata_add_ts,
       if(moved_from IS NULL, logged.hash, described.hash) AS log_hash,
       size < 1000000000 AND described.hash IS NULL AS in_backlog
FROM {SYNCED_CATALOG} LEFT JOIN described USING (abs_filename) LEFT JOIN {SYNCED_LOG} AS logged USING (abs_filename)
"""


def renew_modified_files(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run requeuing modified files in the metadata backlog, and return each file's action and final state."""
    warehouse = create_scratch_branch(spark, location)
    actions = repair.requeue_modified_files(
        warehouse, read_listings(warehouse), run_time
    )
    log_columns = "tree_add_ts", "metadata_add_ts", "caption_add_ts", "log_hash"
    files = actions.join(_get_file_state(warehouse), "abs_filename")
    return files.select(
        "abs_filename",
        "action",
        "size",
        "last_modified_ts",
        "hash",
        *log_columns,
        "in_backlog",
    )


RENEW_MODIFIED_FILES_SQL = f"""
WITH listed AS (
    SELECT abs_filename, list(DISTINCT [size, last_modified_ts]) AS versions FROM {LATEST_MEDIA_ROWS} GROUP BY ALL
), judged AS (
    SELECT abs_filename,
           CASE WHEN versions IS NULL THEN 'unlisted' WHEN len(versions) > 1 THEN 'ambiguous'
                WHEN versions[1] = [size, last_modified_ts] THEN 'unchanged' ELSE 'renewed' END AS action,
           if(action = 'renewed', versions[1], [size, last_modified_ts]) AS version,
           if(action = 'renewed', NULL, abs_filename) AS untouched
    FROM core_tree LEFT JOIN listed USING (abs_filename)
)
SELECT judged.abs_filename, action, version[1] AS size, version[2] AS last_modified_ts, described.hash,
       opened.tree_add_ts, stamped.metadata_add_ts, stamped.caption_add_ts, stamped.hash AS log_hash,
       version[1] < 1000000000 AND described.hash IS NULL AS in_backlog
FROM judged
LEFT JOIN core_metadata AS described ON described.abs_filename = untouched
LEFT JOIN core_log AS stamped ON stamped.abs_filename = untouched
LEFT JOIN core_log AS opened ON opened.abs_filename = judged.abs_filename
"""


def repair_audit_log(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run reconciling the live audit log, and return each path's action and resulting log row."""
    return repair.repair_audit_log(create_scratch_branch(spark, location), run_time)


REPAIR_AUDIT_LOG_SQL = f"""
SELECT abs_filename, 'closed' AS action, {RUN_TIME_SQL} AS tree_del_ts, core_log.* EXCLUDE (abs_filename)
FROM core_log ANTI JOIN core_tree USING (abs_filename)
UNION ALL
SELECT abs_filename,
       CASE WHEN tree_add_ts IS NULL THEN 'opened'
            WHEN logged.hash IS DISTINCT FROM held.hash OR (held.hash IS NULL) != (metadata_add_ts IS NULL)
            THEN 'corrected' ELSE 'unchanged' END,
       NULL, coalesce(tree_add_ts, {RUN_TIME_SQL}),
       if(held.hash IS NULL, NULL, coalesce(metadata_add_ts, {RUN_TIME_SQL})), caption_add_ts, held.hash
FROM core_tree LEFT JOIN core_log AS logged USING (abs_filename) LEFT JOIN core_metadata AS held USING (abs_filename)
"""


def fill_metadata_from_copies(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run backfilling metadata from files with the same hash, and return the result with each value's source."""
    warehouse = create_scratch_branch(spark, location)
    backfill_sources = repair.fill_metadata_from_copies(warehouse)
    return warehouse.previews.fetch(
        warehouse.light(METADATA).join(backfill_sources, "abs_filename", "left")
    )


FILL_METADATA_FROM_COPIES_SQL = """
WITH chosen AS (
    SELECT *, if(exif != '{}', NULL, max(abs_filename) FILTER (exif != '{}') OVER copies) AS exif_from,
           if(octet_length(preview) >= 100, NULL,
              max(abs_filename) FILTER (octet_length(preview) >= 100) OVER copies) AS preview_from
    FROM core_metadata WINDOW copies AS (PARTITION BY hash)
)
SELECT chosen.* REPLACE (coalesce(tagged.exif, chosen.exif) AS exif, coalesce(shown.preview, chosen.preview) AS preview)
FROM chosen
LEFT JOIN core_metadata AS tagged ON tagged.abs_filename = exif_from
LEFT JOIN core_metadata AS shown ON shown.abs_filename = preview_from
"""
