"""The end-to-end pipeline from file listings to marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pixledger.plans.enrich import (
    CALLS_PER_COMMIT,
    METADATA_JOB,
    update_captions,
    update_metadata,
)
from pixledger.plans.marts import update_marts
from pixledger.plans.repair import refresh_skip_list, requeue_modified_files
from pixledger.plans.sync import DEFAULT_SYNC_OPTIONS, SyncOptions, sync_catalog
from pixledger.schemas import SKIP_LIST
from pixledger.sources.scratch import releasing_scratch
from pixledger.sources.services import Service
from pixledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stages:
    """Flags for the optional pipeline stages.

    `renew` re-enriches files that changed on disk. `skip_refused` skips paths that the metadata service rejected
    outside an outage. Disable `marts` to refresh the marts in a separate job.
    """

    renew: bool = False
    skip_refused: bool = False
    marts: bool = True


DEFAULT_STAGES = Stages()


@releasing_scratch()
def full_refresh(
    state: Warehouse,
    listing: DataFrame,
    metadata_service: Service,
    caption_model: Service,
    run_time: datetime,
    options: SyncOptions = DEFAULT_SYNC_OPTIONS,
    calls_per_commit: int = CALLS_PER_COMMIT,
    stages: Stages = DEFAULT_STAGES,
) -> None:
    """Run the sync, metadata, caption and mart stages in order, each on the state left by the previous stage.

    Each stage commits separately. Rerunning after an interruption skips completed work and produces the same tables.
    The state may be empty, but the caption stage fails without an active configuration. A service outage only defers
    that service's backlog to the next run.
    """
    if sync_catalog(state, listing, run_time, options) and stages.renew:
        requeue_modified_files(state, listing, run_time)
    if stages.skip_refused and not state.has_run(METADATA_JOB, run_time):
        refresh_skip_list(state)
    skip_list = state[SKIP_LIST] if stages.skip_refused else None
    update_metadata(state, metadata_service, run_time, skip_list, calls_per_commit)
    update_captions(state, caption_model, run_time, calls_per_commit)
    if stages.marts:
        update_marts(state, state, run_time)
