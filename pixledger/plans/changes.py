"""Change data feed: the signed changes of every commit to the state, consumed by marts and streams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pixledger.operators.changes import (
    compute_caption_changes,
    compute_file_changes,
    aggregate_file_facts,
    find_missing_changes,
    build_signed_facts,
)
from pixledger.schemas import CAPTIONS, CATALOG, CHANGES, LOG, METADATA
from pixledger.sources.scratch import materialize
from pixledger.sources.tables import pad_missing_columns
from pixledger.sources.warehouse import TableChange, Warehouse, publish_rows

_FILE_TABLES = (CATALOG, METADATA, LOG)


def _get_feed_job_name(state: Warehouse) -> str:
    """Return the feed's job name. It includes the location, as a branch inherits its origin's runs but not its feed."""
    return f"change feed of {state.location}"


def has_change_feed(state: Warehouse) -> bool:
    """Return whether the change feed has been started."""
    return state.last_run(_get_feed_job_name(state)) is not None


def start_change_feed(state: Warehouse, run_time: datetime) -> None:
    """Start the feed with all current rows as inserts, unless already started. Later jobs publish their own changes.

    Files that external writers later add to the source tables bypass the feed. Load them with `import_rows` instead,
    or run `reconcile_change_feed` after they are written.
    """
    if not has_change_feed(state):
        state.commit(
            _build_feed_change([snapshot_as_changes(state)], state.version + 1),
            runs={_get_feed_job_name(state): run_time},
        )


def snapshot_as_changes(state: Warehouse) -> DataFrame:
    """Return all files and captions in the state as inserts, which equals the net result of its entire feed."""
    files = aggregate_file_facts(_read_signed_facts(state, 1))
    captions = compute_caption_changes(state[CAPTIONS])
    return files.unionByName(captions, allowMissingColumns=True)


def read_changes_since(state: Warehouse, version: int) -> DataFrame:
    """Read the feed rows of all commits after `version`. If it predates the feed, all rows count as inserts."""
    if not has_change_feed(state):
        raise FileNotFoundError(f"{state.location} has no change feed")
    return state.announcements(CHANGES, after=version)


def feed_drift(state: Warehouse) -> DataFrame:
    """Return the signed rows missing from the feed because external writers changed the tables. Normally empty."""
    snapshot = pad_missing_columns(snapshot_as_changes(state), CHANGES)
    published = read_changes_since(state, 0)
    return find_missing_changes(snapshot.drop("version"), published.drop("version"))


def reconcile_change_feed(state: Warehouse) -> DataFrame:
    """Publish the `feed_drift`, if any, as a new commit and return it.

    Marts, indexes and streams consume it like any other change, so they are repaired without a full rebuild.
    """
    drift = materialize(feed_drift(state), "feed-drift")
    if not drift.isEmpty():
        state.commit(_build_feed_change([drift], state.version + 1))
    return drift


def commit_state(
    state: Warehouse,
    *changes: TableChange,
    touched: DataFrame | None = None,
    runs: Mapping[str, datetime] | None = None,
) -> None:
    """Commit changes to the state and, if the feed has started, publish the resulting feed rows in the same commit.

    Feed rows are computed by diffing the tables before and after. A job that knows which paths it affected can pass
    them as `touched` to limit the diff to those paths.
    """
    writes_by_table = {
        change.table.name: change for change in changes if change.kind != "announce"
    }

    def generate_feed_changes(new_state: Warehouse) -> Iterator[TableChange]:
        change_dfs = []
        if any(table.name in writes_by_table for table in _FILE_TABLES):
            change_dfs.append(
                compute_file_changes(
                    [_read_signed_facts(state, -1), _read_signed_facts(new_state, 1)],
                    touched,
                )
            )
        if caption_write := writes_by_table.get(CAPTIONS.name):
            diff_inputs = (
                [caption_write.rows]
                if caption_write.kind == "append"
                else [new_state[CAPTIONS], state[CAPTIONS]]
            )
            change_dfs.append(compute_caption_changes(*diff_inputs))
        if change_dfs:
            yield _build_feed_change(change_dfs, new_state.version)

    state.commit(
        *changes,
        runs=runs,
        follow_up=lambda new_state: (
            generate_feed_changes(new_state) if has_change_feed(state) else ()
        ),
    )


def _read_signed_facts(state: Warehouse, sign: int) -> DataFrame:
    return build_signed_facts(*map(state.light, _FILE_TABLES), sign)


def _build_feed_change(change_dfs: list[DataFrame], version: int) -> TableChange:
    versioned_dfs = (
        pad_missing_columns(df.withColumn("version", lit(version)), CHANGES)
        for df in change_dfs
    )
    return publish_rows(CHANGES, reduce(DataFrame.union, versioned_dfs))
