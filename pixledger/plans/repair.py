"""Optional jobs that repair the state. Each is idempotent, uses a single commit and makes no service calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pixledger.operators import outages, repairs
from pixledger.operators.listings import filter_media, get_latest_snapshot
from pixledger.operators.lookups import broadcast_if_small
from pixledger.operators.marts import metadata_facts
from pixledger.operators.sync import cascade_delete_metadata, filter_by_action
from pixledger.plans.changes import commit_state
from pixledger.schemas import (
    CATALOG,
    DELETED_LOG,
    LOG,
    METADATA,
    SERVICE_REPLIES,
    SKIP_LIST,
)
from pixledger.sources.scratch import materialize
from pixledger.sources.warehouse import (
    Warehouse,
    publish_rows,
    replace_table,
    upsert_rows,
)

RENEWAL_JOB = "renewal"


def requeue_modified_files(
    state: Warehouse, listing: DataFrame, run_time: datetime
) -> DataFrame:
    """Requeue files whose size or modification time changed for metadata enrichment. Returns each file's `action`.

    Their catalog rows are updated from the listing, their metadata is deleted and their downstream log timestamps are
    reset. Captions are retained.
    """
    catalog = state[CATALOG]
    classified = repairs.refresh_catalog_versions(
        filter_media(get_latest_snapshot(listing)), catalog
    )
    # Materialize only the changed files. If there are few, the tables can be updated without a shuffle.
    changed_files = classified.filter(col("action") != repairs.UNCHANGED).select(
        "abs_filename", "action", *repairs.VERSION_COLUMNS
    )
    changed_files = materialize(changed_files, "differing-files")
    if not (requeued := filter_by_action(changed_files, repairs.RENEWED)).isEmpty():
        requeued = broadcast_if_small(requeued, "abs_filename")
        commit_state(
            state,
            replace_table(
                CATALOG, repairs.apply_file_versions(catalog, requeued.distinct())
            ),
            replace_table(
                METADATA, cascade_delete_metadata(state.light(METADATA), requeued)
            ),
            replace_table(LOG, repairs.reset_log_entries(state[LOG], requeued)),
            touched=requeued,
            runs={RENEWAL_JOB: run_time},
        )
    unchanged_files = catalog.select("abs_filename").exceptAll(
        changed_files.select("abs_filename")
    )
    return changed_files.select("abs_filename", "action").union(
        unchanged_files.withColumn("action", lit(repairs.UNCHANGED))
    )


def repair_audit_log(state: Warehouse, run_time: datetime) -> DataFrame:
    """Reconcile both audit logs with the catalog and metadata, and return every path's row with its `action`."""
    log = materialize(
        repairs.repaired_log(
            state[CATALOG], state.light(METADATA), state[LOG], run_time
        ),
        "repaired-log",
    )
    if not (
        repaired_entries := log.filter(col("action") != repairs.UNCHANGED)
    ).isEmpty():
        commit_state(
            state,
            replace_table(LOG, log.filter(col("action") != repairs.CLOSED)),
            publish_rows(LOG, filter_by_action(log, repairs.OPENED, repairs.CORRECTED)),
            upsert_rows(DELETED_LOG, filter_by_action(log, repairs.CLOSED)),
            touched=repaired_entries,
        )
    return log


def fill_metadata_from_copies(state: Warehouse) -> DataFrame:
    """Backfill missing EXIF data and missing or placeholder previews from copies. Returns each filled path's sources."""
    facts = materialize(metadata_facts(state.light(METADATA)), "metadata-facts")
    sources = materialize(repairs.fill_sources(facts), "fill-sources")
    if not sources.isEmpty():
        backfilled = repairs.backfill_metadata(state.light(METADATA), sources)
        commit_state(state, replace_table(METADATA, backfilled), touched=sources)
    return sources


def refresh_skip_list(state: Warehouse) -> DataFrame:
    """Store the paths that the metadata service rejected outside an outage, and return both services' outages."""
    replies = state[SERVICE_REPLIES]
    unhealthy_hours = materialize(outages.bad_hours(replies), "bad-hours")
    outage_hours = materialize(
        outages.outage_hours(replies, unhealthy_hours), "outage-hours"
    )
    state.commit(replace_table(SKIP_LIST, outages.skip_list(replies, outage_hours)))
    return outages.service_outages(replies, outage_hours)
