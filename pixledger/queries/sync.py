"""Dry-run queries for a sync with the latest snapshot: overall result, per-table effects and undetected changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pixledger.operators import sync
from pixledger.operators.history import union_audit_logs
from pixledger.plans import sync as job
from pixledger.plans.ingest import read_listings
from pixledger.queries.inputs import (
    RUN_TIME,
    read_latest_media,
    read,
    create_scratch_branch,
)
from pixledger.queries.subqueries import FILE_NAME, LATEST_MEDIA_ROWS, RUN_TIME_SQL
from pixledger.schemas import (
    CATALOG,
    DELETED_LOG,
    LOG,
    METADATA,
    SYNC_JOURNAL,
    SYNC_QUARANTINE,
)
from pixledger.sources.scratch import materialize
from pixledger.sources.warehouse import Warehouse, clear_table


def change_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count new and removed files to show whether a sync is needed."""
    return sync.change_summary(
        read_latest_media(spark, location), *read(spark, location, CATALOG)
    )


CHANGE_SUMMARY_SQL = f"""
WITH listed AS (SELECT abs_filename FROM {LATEST_MEDIA_ROWS}), known AS (SELECT abs_filename FROM core_tree)
SELECT *, n_new > 0 AS has_new FROM (
    SELECT (SELECT count(*) FROM (FROM listed EXCEPT FROM known)) AS n_new,
           (SELECT count(*) FROM (FROM known EXCEPT FROM listed)) AS n_removed
)
"""


def new_files(spark: SparkSession, location: str) -> DataFrame:
    """The distinct media rows of the newest snapshot whose path is not catalogued."""
    return sync.new_files(
        read_latest_media(spark, location).distinct(), *read(spark, location, CATALOG)
    )


NEW_FILES_SQL = (
    f"SELECT * FROM {LATEST_MEDIA_ROWS} ANTI JOIN core_tree USING (abs_filename)"
)


def removed_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog rows for files that the latest snapshot no longer lists as media."""
    return sync.find_removed_files(
        *read(spark, location, CATALOG), read_latest_media(spark, location)
    )


REMOVED_FILES_SQL = (
    f"SELECT * FROM core_tree ANTI JOIN {LATEST_MEDIA_ROWS} USING (abs_filename)"
)


def _get_added_files(spark: SparkSession, location: str) -> DataFrame:
    media = read_latest_media(spark, location)
    changed_paths = materialize(
        sync.changed_paths(media, *read(spark, location, CATALOG)), "changed-paths"
    )
    actions = sync.sync_actions(changed_paths, media)
    return materialize(sync.filter_by_action(actions, sync.ADDED), "added-files")


ADDED_ROWS = f"""(
    SELECT * EXCLUDE (snapshot_time) FROM ({NEW_FILES_SQL}) QUALIFY count(*) OVER (PARTITION BY abs_filename) = 1
)"""
_NEW_LOG_ROWS = f"SELECT abs_filename, {RUN_TIME_SQL} AS tree_add_ts FROM {ADDED_ROWS}"


def catalog_delete(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog with only a sync's deletes applied."""
    return sync.delete_from_catalog(
        *read(spark, location, CATALOG), removed_files(spark, location)
    )


CATALOG_DELETE_SQL = (
    f"SELECT * FROM core_tree SEMI JOIN {LATEST_MEDIA_ROWS} USING (abs_filename)"
)


def catalog_insert(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog with only a sync's inserts applied."""
    return sync.insert_into_catalog(
        *read(spark, location, CATALOG), _get_added_files(spark, location)
    )


CATALOG_INSERT_SQL = f"SELECT * FROM core_tree UNION ALL BY NAME FROM {ADDED_ROWS}"


def metadata_cascade(spark: SparkSession, location: str) -> DataFrame:
    """Return the metadata that remains after a sync's cascading delete of removed files."""
    return sync.cascade_delete_metadata(
        Warehouse(spark, location)[METADATA], removed_files(spark, location)
    )


METADATA_CASCADE_SQL = (
    f"SELECT * FROM core_metadata ANTI JOIN ({REMOVED_FILES_SQL}) USING (abs_filename)"
)


def deleted_log_append(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the deleted log after a sync appends the log rows of removed files."""
    return sync.append_to_deleted_log(
        *read(spark, location, DELETED_LOG, LOG),
        removed_files(spark, location),
        run_time,
    )


DELETED_LOG_APPEND_SQL = f"""
SELECT * FROM core_deleted_log UNION ALL BY NAME
SELECT *, {RUN_TIME_SQL} AS tree_del_ts FROM core_log SEMI JOIN ({REMOVED_FILES_SQL}) USING (abs_filename)
"""


def log_delete(spark: SparkSession, location: str) -> DataFrame:
    """Return the live log with only a sync's deletes applied."""
    return sync.delete_from_log(
        *read(spark, location, LOG), removed_files(spark, location)
    )


LOG_DELETE_SQL = (
    f"SELECT * FROM core_log ANTI JOIN ({REMOVED_FILES_SQL}) USING (abs_filename)"
)


def log_insert(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the live log with only a sync's upserts of added files applied."""
    return sync.upsert_into_log(
        *read(spark, location, LOG), _get_added_files(spark, location), run_time
    )


LOG_INSERT_SQL = f"""
SELECT * FROM core_log ANTI JOIN {ADDED_ROWS} USING (abs_filename) UNION ALL BY NAME {_NEW_LOG_ROWS}
"""


def _dry_run_sync(spark: SparkSession, location: str, run_time: datetime) -> Warehouse:
    warehouse = create_scratch_branch(spark, location)
    warehouse.commit(clear_table(SYNC_JOURNAL), clear_table(SYNC_QUARANTINE))
    job.sync_catalog(warehouse, read_listings(warehouse), run_time)
    return warehouse


SYNCED_CATALOG = f"({CATALOG_DELETE_SQL} UNION ALL BY NAME FROM {ADDED_ROWS})"
SYNCED_LOG = f"({LOG_DELETE_SQL} ANTI JOIN {ADDED_ROWS} USING (abs_filename) UNION ALL BY NAME {_NEW_LOG_ROWS})"


def sync_catalog(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run a sync and return each path's action (kept, added, removed or rejected) and post-sync state."""
    warehouse = _dry_run_sync(spark, location, run_time)
    path_col = "abs_filename"
    rejected = (
        warehouse[SYNC_QUARANTINE]
        .select(path_col, lit(sync.REJECTED).alias("action"))
        .distinct()
    )
    actions = warehouse[SYNC_JOURNAL].select(path_col, "action").unionByName(rejected)
    return (
        warehouse[CATALOG]
        .unionByName(
            sync.filter_by_action(actions, sync.REMOVED, sync.REJECTED).select(
                path_col
            ),
            allowMissingColumns=True,
        )
        .join(actions, path_col, "left")
        .join(warehouse.light(METADATA).select(path_col, "hash"), path_col, "left")
        .join(warehouse[LOG].select(path_col, "tree_add_ts"), path_col, "left")
        .select(
            path_col,
            "action",
            "type",
            "size",
            "last_modified_ts",
            "base_path",
            "relative_path",
            "hash",
            "tree_add_ts",
        )
        .fillna({"action": sync.KEPT})
    )


SYNC_CATALOG_SQL = f"""
WITH versions AS (SELECT abs_filename, count(*) AS n FROM {LATEST_MEDIA_ROWS} GROUP BY ALL),
actions AS (
    SELECT abs_filename, CASE WHEN n IS NULL THEN 'removed' WHEN type IS NOT NULL THEN 'kept'
                              WHEN n > 1 THEN 'rejected' ELSE 'added' END AS action
    FROM core_tree FULL JOIN versions USING (abs_filename)
)
SELECT abs_filename, action, type, size, last_modified_ts, base_path, relative_path, surviving.hash, tree_add_ts
FROM actions
LEFT JOIN {SYNCED_CATALOG} USING (abs_filename)
LEFT JOIN ({METADATA_CASCADE_SQL}) AS surviving USING (abs_filename)
LEFT JOIN {SYNCED_LOG} USING (abs_filename)
"""


def sync_audit_trail(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run a sync and return the union of the live and deleted logs; live rows have a null `tree_del_ts`."""
    warehouse = _dry_run_sync(spark, location, run_time)
    return union_audit_logs(warehouse[LOG], warehouse[DELETED_LOG])


SYNC_AUDIT_TRAIL_SQL = f"{DELETED_LOG_APPEND_SQL} UNION ALL BY NAME FROM {SYNCED_LOG}"


def mass_deletion_guard(spark: SparkSession, location: str) -> DataFrame:
    """Count a sync's deletes per library root, flagging roots that would lose more than half of their files."""
    return sync.mass_deletion_guard(
        read_latest_media(spark, location), *read(spark, location, CATALOG, METADATA)
    )


MASS_DELETION_GUARD_SQL = f"""
SELECT base_path, count(*) AS files, count(*) FILTER (gone) AS removed,
       count(hash) FILTER (gone) AS metadata_lost, removed / files AS removed_share, 2 * removed > files AS alarm
FROM (SELECT *, abs_filename NOT IN (SELECT abs_filename FROM {LATEST_MEDIA_ROWS}) AS gone FROM core_tree)
LEFT JOIN core_metadata USING (abs_filename) GROUP BY base_path
"""


def modified_files(spark: SparkSession, location: str) -> DataFrame:
    """Return catalog files that have changed on disk and therefore have stale metadata."""
    return sync.modified_files(
        read_latest_media(spark, location), *read(spark, location, CATALOG, METADATA)
    )


MODIFIED_FILES_SQL = f"""
SELECT DISTINCT abs_filename, seen.type AS listed_type, seen.size AS listed_size,
       seen.last_modified_ts AS listed_modified_ts, known.type, known.size, known.last_modified_ts, hash
FROM {LATEST_MEDIA_ROWS} AS seen JOIN core_tree AS known USING (abs_filename)
LEFT JOIN core_metadata USING (abs_filename)
WHERE seen.type != known.type OR seen.size != known.size OR seen.last_modified_ts != known.last_modified_ts
"""


def pending_moves(spark: SparkSession, location: str) -> DataFrame:
    """Detect moved files by matching removed and new paths on file name, size and modification time."""
    return sync.pending_moves(
        read_latest_media(spark, location), *read(spark, location, CATALOG, METADATA)
    )


_UNIQUE_MOVE_CANDIDATES = f"""(
    SELECT {FILE_NAME} AS name, size, last_modified_ts, min(abs_filename) AS path
    FROM ({{files}}) GROUP BY ALL HAVING count(DISTINCT abs_filename) = 1
)"""
PENDING_MOVES_SQL = f"""
SELECT gone.path AS old_filename, come.path AS new_filename, size, hash
FROM {_UNIQUE_MOVE_CANDIDATES.format(files=REMOVED_FILES_SQL)} AS gone
JOIN {_UNIQUE_MOVE_CANDIDATES.format(files=NEW_FILES_SQL)} AS come USING (name, size, last_modified_ts)
LEFT JOIN core_metadata ON abs_filename = gone.path
"""
