"""Jobs that refresh the marts, fully or incrementally, and maintain their history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pixledger import schemas
from pixledger.functions.times import instant, utc_day
from pixledger.operators import mart_changes, marts
from pixledger.operators.changes import consolidate_changes, replace_contents
from pixledger.plans.changes import has_change_feed
from pixledger.schemas import (
    CAPTION_CONF,
    CAPTIONS,
    CATALOG,
    DUPLICATES,
    MART_TABLES,
    METADATA,
    Table,
)
from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.tables import empty_table
from pixledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append_rows,
    combine_rows,
    replace_table,
)

_FACT_BASED_MARTS = {
    schemas.COVERAGE_HISTORY,
    schemas.PREVIEW_HISTORY,
    schemas.CAPTION_HISTORY,
    DUPLICATES,
}


def append_history(table: Table, df: DataFrame, run_time: datetime) -> TableChange:
    """Return the change that appends rows, timestamped with the run time, to that day's history partition."""
    return append_rows(table, df.withColumn("ts", instant(run_time)))


def read_history_between(
    state: Warehouse, table: Table, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Read the history rows for an inclusive range of run times, pruning date partitions outside the range."""
    bounds = instant(start_time), instant(end_time)
    in_range = col(schemas.RUN_DATE).between(*map(utc_day, bounds)) & col(
        table.columns[0]
    ).between(*bounds)
    return state.partitioned(table).filter(in_range).drop(schemas.RUN_DATE)


def _resolve_references_for_target(
    df: DataFrame, state: Warehouse, target: Warehouse
) -> DataFrame:
    """Resolve preview references to bytes if the target is at a different location from the state."""
    return df if target.location == state.location else state.previews.fetch(df)


def find_stale_marts(
    target: Warehouse, run_time: datetime, tables: Sequence[Table] = MART_TABLES
) -> list[Table]:
    """Return the marts that have not been refreshed for this run time."""
    return [table for table in tables if not target.has_run(table.name, run_time)]


@releasing_scratch()
def refresh_marts(
    state: Warehouse,
    target: Warehouse,
    run_time: datetime,
    tables: Sequence[Table] = MART_TABLES,
) -> None:
    """Compute marts from one version of the state and commit them atomically to `target`, which may be the state.

    This run's rows are appended to the history tables, and the duplicates table is overwritten. Marts already
    refreshed for this run time are skipped, so a restart never appends twice.
    """
    stale_marts = find_stale_marts(target, run_time, tables)
    if not stale_marts:
        return
    catalog = state[CATALOG]
    metadata = state.light(METADATA)
    facts = marts.metadata_facts(metadata).join(
        catalog.select("abs_filename", "type"), "abs_filename", "left"
    )
    if len(_FACT_BASED_MARTS.intersection(stale_marts)) > 1:
        facts = materialize(facts.drop("abs_filename"), "metadata-facts")
    contents = facts.filter(col("type").isNotNull())
    builders = {
        schemas.COVERAGE_HISTORY: lambda: marts.coverage_counts(catalog, facts),
        schemas.EXTENSION_HISTORY: lambda: marts.extension_counts(catalog),
        schemas.TOTAL_HISTORY: lambda: marts.total_count_by_type(catalog),
        schemas.PREVIEW_HISTORY: lambda: marts.preview_count_by_type(contents),
        schemas.CAPTION_HISTORY: lambda: marts.caption_count_by_type(
            contents, state[CAPTIONS], state[CAPTION_CONF]
        ),
        DUPLICATES: lambda: _resolve_references_for_target(
            marts.collection_duplicates(contents, metadata), state, target
        ),
    }

    def build_change(table: Table) -> TableChange:
        df = builders[table]()
        return (
            replace_table(table, df)
            if table == DUPLICATES
            else append_history(table, df, run_time)
        )

    target.commit(
        *map(build_change, stale_marts),
        runs={table.name: run_time for table in stale_marts},
    )


@releasing_scratch()
def maintain_marts(
    source: Warehouse, target: Warehouse, run_time: datetime | None
) -> None:
    """Apply unprocessed changes from the source's feed to the marts, as an incremental version of `refresh_marts`.

    The first call loads the feed's initial snapshot. Later calls scale with the changes and the content hashes they
    affect; the catalog, metadata and captions are not read. The feed checkpoint is committed together with the marts,
    so no change is counted twice. If `run_time` is None, no history rows are appended.
    """
    if not has_change_feed(source):
        raise ValueError(f"{source.location} has no change feed")
    stale_marts = find_stale_marts(target, run_time) if run_time else []
    if run_time and not stale_marts:
        return
    checkpoint = (
        target[schemas.APPLIED_CHANGES].filter(col("source") == source.location).first()
    )
    changes = source.announcements(
        schemas.CHANGES, after=checkpoint.version if checkpoint else 0
    )

    def read_previous(table: Table) -> DataFrame:
        return target[table] if checkpoint else empty_table(target.spark, table)

    affected_entries = materialize(
        mart_changes.get_affected_entries(read_previous(schemas.MART_LEDGER), changes),
        "concerned",
    )
    totals = materialize(
        mart_changes.apply_changes_to_totals(
            read_previous(schemas.MART_TOTALS), changes, affected_entries
        ),
        "totals",
    )
    duplicates = _resolve_references_for_target(
        mart_changes.compute_affected_duplicates(affected_entries), source, target
    )
    new_entries = affected_entries.filter(col("sign") != 0)
    if checkpoint:
        table_changes = [
            append_rows(schemas.MART_LEDGER, new_entries),
            combine_rows(
                DUPLICATES, duplicates, partial(replace_contents, changes=changes)
            ),
        ]
    else:
        table_changes = [
            replace_table(schemas.MART_LEDGER, new_entries),
            replace_table(DUPLICATES, duplicates),
        ]

    def build_history_change(table: Table) -> TableChange:
        return append_history(
            table,
            mart_changes.build_history_rows(totals, table, source[CAPTION_CONF]),
            run_time,
        )

    new_checkpoint = target.spark.range(0, 1, 1, 1).select(
        lit(source.location), lit(source.version)
    )
    target.commit(
        *table_changes,
        replace_table(schemas.MART_TOTALS, totals),
        replace_table(
            schemas.APPLIED_CHANGES,
            new_checkpoint.toDF(*schemas.APPLIED_CHANGES.columns),
        ),
        *(build_history_change(table) for table in stale_marts if table != DUPLICATES),
        runs={table.name: run_time for table in stale_marts},
    )


def compact_mart_ledger(target: Warehouse) -> None:
    """Compact the incremental mart ledger so that its size depends on the library rather than its change history.

    This leaves one row per file with metadata, and one per content hash and caption configuration.
    """
    if schemas.MART_LEDGER in target:
        target.commit(
            replace_table(
                schemas.MART_LEDGER, consolidate_changes(target[schemas.MART_LEDGER])
            )
        )


def update_marts(state: Warehouse, target: Warehouse, run_time: datetime) -> None:
    """Refresh the marts incrementally if the state has a change feed, and otherwise run a full refresh."""
    (maintain_marts if has_change_feed(state) else refresh_marts)(
        state, target, run_time
    )


def append_to_imported_history(
    state: Warehouse, target: Warehouse, table: Table, run_time: datetime
) -> None:
    """Append the current metrics to an imported history table, unless it already has rows for this run time."""
    if target[table].filter(col("ts") == instant(run_time)).isEmpty():
        refresh_marts(state, target, run_time, [table])
