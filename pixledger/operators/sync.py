"""Diff a snapshot's media rows against the catalog and apply the changes to each table.

Only paths are compared. A file whose size, timestamp or zone changed keeps its existing catalog row, and a move is
treated as a delete plus an insert. `modified_files` and `pending_moves` report what this misses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from pixledger.functions import paths
from pixledger.functions.times import instant
from pixledger.schemas import CATALOG, DELETED_LOG

ADDED = "added"
REMOVED = "removed"
REJECTED = "rejected"
KEPT = "kept"
MASS_DELETION_THRESHOLD = 0.5


def _get_listed_paths(media: DataFrame) -> DataFrame:
    return media.select("abs_filename").distinct()


def _exclude_paths(df: DataFrame, excluded: DataFrame) -> DataFrame:
    return df.join(excluded.select("abs_filename"), "abs_filename", "left_anti").select(
        df.columns
    )


def new_files(media: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the media rows whose path is not in the catalog."""
    return _exclude_paths(media, catalog)


def find_removed_files(catalog: DataFrame, media: DataFrame) -> DataFrame:
    """Return the catalog rows whose path is no longer listed as media, including files truncated to 0 bytes."""
    return _exclude_paths(catalog, _get_listed_paths(media))


def _union_media_and_catalog(
    media: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    media_rows = media.select("abs_filename", *columns, lit(True).alias("listed"))
    return media_rows.unionByName(
        catalog.select("abs_filename", *columns, lit(False).alias("listed"))
    )


def _find_unmatched_paths(combined: DataFrame) -> DataFrame:
    path_flags = combined.groupBy("abs_filename").agg(
        bool_and("listed").alias("is_new"), bool_or("listed").alias("seen")
    )
    return path_flags.filter(col("is_new") | ~col("seen")).drop("seen")


def changed_paths(media: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (abs_filename, is_new) for paths only in the listing or only in the catalog. Shuffles just paths, once."""
    return _find_unmatched_paths(_union_media_and_catalog(media, catalog))


def change_summary(media: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a single row with the new and removed path counts, showing whether a sync is needed."""
    n_new = count_if("is_new")
    n_removed = count_if(~col("is_new"))
    return (
        changed_paths(media, catalog)
        .agg(n_new, n_removed, n_new > 0)
        .toDF("n_new", "n_removed", "has_new")
    )


def sync_actions(path_changes: DataFrame, media: DataFrame) -> DataFrame:
    """Return each of the `changed_paths` with its `action` and, for added paths, its catalog columns.

    A new path with conflicting rows is rejected, as none of them can be trusted. Only new paths' values are compared.
    """
    values = struct(*(column for column in CATALOG.columns if column != "abs_filename"))
    new_paths = (
        media.join(path_changes.filter("is_new"), "abs_filename", "left_semi")
        .groupBy("abs_filename")
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
        .withColumn(
            "action", when(col("least") == col("greatest"), ADDED).otherwise(REJECTED)
        )
    )
    removed_paths = path_changes.filter(~col("is_new")).select(
        "abs_filename", lit(REMOVED).alias("action")
    )
    return new_paths.select("abs_filename", "action", "least.*").unionByName(
        removed_paths, allowMissingColumns=True
    )


def filter_by_action(actions: DataFrame, *action_types: str) -> DataFrame:
    """Return the rows whose action is one of `action_types`."""
    return actions.filter(col("action").isin(*action_types))


def delete_from_catalog(catalog: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the catalog without the removed paths."""
    return _exclude_paths(catalog, removed)


def insert_into_catalog(catalog: DataFrame, added: DataFrame) -> DataFrame:
    """Return the catalog with the added files. Unions by name, as listings order size and timestamp differently."""
    return catalog.unionByName(added.select(CATALOG.columns))


def cascade_delete_metadata(metadata: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the metadata without the removed paths. Deletes do not cascade to captions, so moved files keep theirs."""
    return _exclude_paths(metadata, removed)


def build_deleted_log_rows(
    log: DataFrame, removed: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the deleted-log rows for the removed paths. Paths without a row in the live log are not recorded."""
    deleted_rows = log.join(removed.select("abs_filename"), "abs_filename", "left_semi")
    return deleted_rows.withColumn("tree_del_ts", instant(run_time)).select(
        DELETED_LOG.columns
    )


def append_to_deleted_log(
    deleted_log: DataFrame, log: DataFrame, removed: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the deleted log with this run's removals appended."""
    return deleted_log.unionByName(build_deleted_log_rows(log, removed, run_time))


def delete_from_log(log: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the live log without the removed paths."""
    return _exclude_paths(log, removed)


def upsert_into_log(log: DataFrame, added: DataFrame, run_time: datetime) -> DataFrame:
    """Return the live log with a new row for each added path, replacing any stale rows for that path."""
    new_rows = added.select("abs_filename", instant(run_time).alias("tree_add_ts"))
    return _exclude_paths(log, added).unionByName(new_rows, allowMissingColumns=True)


def mass_deletion_guard(
    media: DataFrame,
    catalog: DataFrame,
    metadata: DataFrame,
    alarm_threshold: float = MASS_DELETION_THRESHOLD,
) -> DataFrame:
    """Summarize what a sync would remove per library root. An offline disk looks like a deletion of all its files."""
    is_removed = col("listed").isNull()
    return (
        catalog.join(
            _get_listed_paths(media).withColumn("listed", lit(True)),
            "abs_filename",
            "left",
        )
        .join(
            metadata.select("abs_filename", lit(True).alias("enriched")),
            "abs_filename",
            "left",
        )
        .groupBy("base_path")
        .agg(
            count("*").alias("files"),
            count_if(is_removed).alias("removed"),
            count_if(is_removed & col("enriched")).alias("metadata_lost"),
        )
        .withColumn("removed_share", col("removed") / col("files"))
        .withColumn("alarm", col("removed_share") > alarm_threshold)
    )


def modified_files(
    media: DataFrame, catalog: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return catalog files now listed with a different size, timestamp or zone, whose hash may therefore be stale."""
    column_mapping = {
        "type": "listed_type",
        "size": "listed_size",
        "last_modified_ts": "listed_modified_ts",
    }
    compared_columns = ["abs_filename", *column_mapping]
    return (
        media.select(compared_columns)
        .distinct()
        .withColumnsRenamed(column_mapping)
        .join(catalog.select(compared_columns), "abs_filename")
        .filter(struct(*column_mapping.values()) != struct(*column_mapping))
        .join(metadata.select("abs_filename", "hash"), "abs_filename", "left")
    )


def detect_moves(
    media: DataFrame, catalog: DataFrame, path_changes: DataFrame | None = None
) -> DataFrame:
    """Pair removed and new paths that match uniquely on file name, size and timestamp, and so are very likely moves.

    Both tables are scanned once. Passing materialized `changed_paths` as `path_changes` also avoids their shuffle.
    """
    file_versions = _union_media_and_catalog(media, catalog, "size", "last_modified_ts")
    if path_changes is None:
        path_changes = _find_unmatched_paths(file_versions := file_versions.distinct())

    def get_unique_path(is_new: bool) -> Column:
        path = when(col("is_new") == is_new, col("abs_filename"))
        return when(F.min(path) == F.max(path), F.min(path))

    return (
        file_versions.join(path_changes, "abs_filename")
        .groupBy(paths.file_name("abs_filename"), "size", "last_modified_ts")
        .agg(
            get_unique_path(False).alias("old_filename"),
            get_unique_path(True).alias("new_filename"),
        )
        .select("old_filename", "new_filename", "size")
        .dropna()
    )


def pending_moves(
    media: DataFrame, catalog: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the moves found by `detect_moves`, each with the hash that a plain sync would lose."""
    hashes = metadata.select(col("abs_filename").alias("old_filename"), "hash")
    return detect_moves(media, catalog).join(hashes, "old_filename", "left")


def carried_metadata(metadata: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the metadata rows of moved files keyed by their new path, with the old path in `moved_from`."""
    path_mapping = moves.select(
        col("new_filename").alias("abs_filename"),
        col("old_filename").alias("moved_from"),
    )
    return path_mapping.join(
        metadata.withColumnRenamed("abs_filename", "moved_from"), "moved_from"
    )
