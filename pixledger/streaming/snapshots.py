"""Incremental refresh of the whole warehouse from a stream of listing snapshots."""

from __future__ import annotations

from bisect import bisect_right
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from pixledger.functions.times import from_micros, to_micros
from pixledger.plans.enrich import CALLS_PER_COMMIT, CAPTION_JOB
from pixledger.plans.marts import find_stale_marts
from pixledger.plans.refresh import DEFAULT_STAGES, Stages, full_refresh
from pixledger.plans.sync import (
    APPLIED_SNAPSHOTS,
    DEFAULT_SYNC_OPTIONS,
    SYNC_JOB,
    SyncOptions,
)
from pixledger.sources.services import Service
from pixledger.sources.warehouse import Warehouse

_SNAPSHOT_COLUMN = "snapshot_micros"


def _land_snapshots(listing: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Land the available rows exactly once, partitioned by snapshot, and return all rows landed so far."""
    landing_path = f"{checkpoint_dir}/snapshots"
    stream = listing.withColumn(_SNAPSHOT_COLUMN, unix_micros("snapshot_time"))
    writer = stream.writeStream.partitionBy(_SNAPSHOT_COLUMN).option(
        "checkpointLocation", f"{checkpoint_dir}/offsets"
    )
    writer.trigger(availableNow=True).format("parquet").start(
        landing_path
    ).awaitTermination()
    return listing.sparkSession.read.schema(stream.schema).parquet(landing_path)


def incremental_refresh(
    listing: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    metadata_service: Service,
    caption_model: Service,
    complete_through: datetime | None = None,
    options: SyncOptions = DEFAULT_SYNC_OPTIONS,
    calls_per_commit: int = CALLS_PER_COMMIT,
    stages: Stages = DEFAULT_STAGES,
) -> list[datetime]:
    """Ingest a listing stream, run the full pipeline for each new snapshot, oldest first, and return their times.

    A partial snapshot looks like a mass deletion, and a micro-batch may end mid-snapshot, so the stream only lands
    rows. Once it has caught up, snapshots are applied up to `complete_through`, the start time of the last crawl
    known to be fully delivered. If it is omitted, the latest snapshot is deferred until a later one has begun.

    The snapshot time is used as the run time. Snapshots already applied or older than the warehouse state are skipped.
    """
    landed = _land_snapshots(listing, checkpoint_dir).dropna(subset=[_SNAPSHOT_COLUMN])
    if last_synced := warehouse.last_run(APPLIED_SNAPSHOTS):
        landed = landed.filter(col(_SNAPSHOT_COLUMN) >= to_micros(last_synced))
    crawl_times = sorted(
        micros for (micros,) in landed.select(_SNAPSHOT_COLUMN).distinct().collect()
    )
    complete = (
        crawl_times[: bisect_right(crawl_times, to_micros(complete_through))]
        if complete_through
        else crawl_times[:-1]
    )

    def was_interrupted(run_ts: datetime) -> bool:
        finished = (
            not find_stale_marts(warehouse, run_ts)
            if stages.marts
            else warehouse.has_run(CAPTION_JOB, run_ts)
        )
        return warehouse.has_run(SYNC_JOB, run_ts) and not finished

    pending = [
        run_ts
        for run_ts in map(from_micros, complete)
        if run_ts != last_synced or was_interrupted(run_ts)
    ]
    for run_ts in pending:
        snapshot = landed.filter(col(_SNAPSHOT_COLUMN) == to_micros(run_ts)).drop(
            _SNAPSHOT_COLUMN
        )
        full_refresh(
            warehouse,
            snapshot,
            metadata_service,
            caption_model,
            run_ts,
            options,
            calls_per_commit,
            stages,
        )
    return pending
