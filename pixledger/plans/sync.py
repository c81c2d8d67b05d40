"""Sync the catalog, its metadata and both audit logs with the latest listing snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)

from pixledger.functions.times import from_micros, instant
from pixledger.operators import sync
from pixledger.operators.listings import filter_media
from pixledger.operators.lookups import broadcast_if_small
from pixledger.operators.metadata import set_log_metadata_timestamps, upsert_metadata
from pixledger.plans.changes import commit_state
from pixledger.plans.enrich import build_metadata_events
from pixledger.schemas import (
    CARRIED_MOVES,
    CATALOG,
    DELETED_LOG,
    LOG,
    MALFORMED_LISTING_ROWS,
    METADATA,
    SYNC_JOURNAL,
    SYNC_QUARANTINE,
)
from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append_rows,
    replace_table,
    upsert_rows,
)

# Each sync is recorded twice: by its run time and by the timestamp of the snapshot it applied.
SYNC_JOB = "sync"
APPLIED_SNAPSHOTS = "applied snapshots"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOptions:
    """Overrides for the default sync, which deletes every path missing from the snapshot along with its metadata.

    `alarm_share` blocks deletions under a library root that would lose more than that fraction of its files.
    `spare_malformed` protects paths whose record was quarantined during the load and either belongs to this snapshot
    or has an unparseable snapshot time. `reuse_moves` carries metadata over to the new paths of detected moves, so
    renaming a folder requires no service calls.
    """

    alarm_share: float | None = None
    spare_malformed: bool = False
    reuse_moves: bool = False


DEFAULT_SYNC_OPTIONS = SyncOptions()


@releasing_scratch()
def sync_catalog(
    state: Warehouse,
    listing: DataFrame,
    run_time: datetime,
    options: SyncOptions = DEFAULT_SYNC_OPTIONS,
) -> bool:
    """Apply the listing's latest snapshot to the state in a single commit.

    Removed paths are deleted from the catalog and metadata, and their live log rows move to the deleted log. New paths
    are inserted, except those with conflicting listing rows, which are quarantined. Only changed tables are written,
    and previews never are. Returns False only if the snapshot is ignored for being older than the last one applied.
    """
    latest_micros = listing.agg(unix_micros(F.max("snapshot_time"))).first()[0]
    runs = {SYNC_JOB: run_time}
    if latest_micros is not None:
        runs[APPLIED_SNAPSHOTS] = snapshot_time = from_micros(latest_micros)
        if snapshot_time < (state.last_run(APPLIED_SNAPSHOTS) or snapshot_time):
            _log.warning(
                "ignoring the snapshot of %s: a newer one has been applied",
                snapshot_time,
            )
            return False

    snapshot_ts = timestamp_micros(lit(latest_micros).cast("long"))
    media = filter_media(listing.filter(col("snapshot_time") == snapshot_ts))
    changed = sync.changed_paths(media, state[CATALOG])
    for protected_paths in _iter_protected_paths(state, media, snapshot_ts, options):
        is_protected = (col("abs_filename") == col("spared")) & ~col("is_new")
        changed = changed.join(
            protected_paths.select(col("abs_filename").alias("spared")),
            is_protected,
            "left_anti",
        )
    # Materialize the diff first. If it is small, the tables can be updated without a shuffle.
    changed = materialize(changed, "changed-paths")
    affected_paths = broadcast_if_small(changed, "abs_filename")
    new_media = materialize(
        media.join(affected_paths.filter("is_new"), "abs_filename", "left_semi"),
        "new-media",
    )
    commit_state(
        state,
        *_iter_table_changes(state, new_media, changed, run_time, options),
        touched=affected_paths,
        runs=runs,
    )
    return True


def _iter_protected_paths(
    state: Warehouse, media: DataFrame, snapshot_ts: Column, options: SyncOptions
) -> Iterator[DataFrame]:
    if options.spare_malformed:
        yield state[MALFORMED_LISTING_ROWS].filter(
            coalesce(col("snapshot_time") == snapshot_ts, lit(True))
        )
    if options.alarm_share is not None:
        deletion_stats = sync.mass_deletion_guard(
            media, state[CATALOG], state.light(METADATA), options.alarm_share
        )
        flagged_roots = materialize(deletion_stats.filter("alarm"), "alarmed-roots")
        if most_affected_root := flagged_roots.orderBy(desc("removed")).first():
            _log.warning(
                "sparing %d library roots, most of them under %s",
                flagged_roots.count(),
                most_affected_root.base_path,
            )
            yield state[CATALOG].join(flagged_roots, "base_path", "left_semi")


def _iter_table_changes(
    state: Warehouse,
    media: DataFrame,
    changed: DataFrame,
    run_time: datetime,
    options: SyncOptions,
) -> Iterator[TableChange]:
    """Yield the table changes for the `changed` paths. `media` only needs to contain the rows for new paths."""
    actions = materialize(sync.sync_actions(changed, media), "sync-actions")
    action_types = {
        action for (action,) in actions.select("action").distinct().collect()
    }
    added, removed, rejected = (
        sync.filter_by_action(actions, action)
        for action in (sync.ADDED, sync.REMOVED, sync.REJECTED)
    )
    if sync.REJECTED in action_types:
        yield upsert_rows(
            SYNC_QUARANTINE,
            media.join(rejected, "abs_filename", "left_semi").distinct(),
        )
    if action_types <= {sync.REJECTED}:
        return

    journal = sync.filter_by_action(actions, sync.ADDED, sync.REMOVED)
    yield append_rows(SYNC_JOURNAL, journal.withColumn("run_ts", instant(run_time)))
    removed = broadcast_if_small(removed, "abs_filename")
    log = sync.upsert_into_log(
        sync.delete_from_log(state[LOG], removed),
        broadcast_if_small(added, "abs_filename"),
        run_time,
    )
    if sync.REMOVED in action_types:
        metadata = sync.cascade_delete_metadata(state.light(METADATA), removed)
        if options.reuse_moves:
            moved_metadata = _carry_over_metadata(state, media, changed, added)
            metadata = upsert_metadata(metadata, moved_metadata)
            log = set_log_metadata_timestamps(log, moved_metadata, run_time)
            yield append_rows(
                CARRIED_MOVES, moved_metadata.withColumn("run_ts", instant(run_time))
            )
            yield from build_metadata_events(moved_metadata, log)
        yield replace_table(
            CATALOG,
            sync.insert_into_catalog(
                sync.delete_from_catalog(state[CATALOG], removed), added
            ),
        )
        yield replace_table(METADATA, metadata)
        yield append_rows(
            DELETED_LOG, sync.build_deleted_log_rows(state[LOG], removed, run_time)
        )
    else:
        yield append_rows(CATALOG, added)
    yield replace_table(LOG, log)


def _carry_over_metadata(
    state: Warehouse, media: DataFrame, changed: DataFrame, added: DataFrame
) -> DataFrame:
    moves = sync.detect_moves(media, state[CATALOG], changed)
    accepted_moves = materialize(
        moves.join(added, col("new_filename") == col("abs_filename"), "left_semi"),
        "moves",
    )
    return materialize(
        sync.carried_metadata(state.light(METADATA), accepted_moves), "carried-metadata"
    )
