"""Dry runs of the end-to-end pipeline, replaying recorded replies for both services."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pixledger.operators.captions import latest_caption
from pixledger.operators.skew import salted_join
from pixledger.operators.sync import REMOVED, filter_by_action
from pixledger.plans import refresh
from pixledger.plans.ingest import read_listings
from pixledger.queries.inputs import (
    RUN_TIME,
    build_replay_services,
    create_scratch_branch,
)
from pixledger.queries.subqueries import (
    LATEST_CAPTION_REPLIES,
    LATEST_METADATA_REPLIES,
    RUN_TIME_SQL,
    latest_captions_sql,
    uncaptioned_hashes_sql,
)
from pixledger.queries.sync import METADATA_CASCADE_SQL, SYNCED_CATALOG, SYNCED_LOG
from pixledger.schemas import CAPTIONS, CATALOG, LOG, METADATA, SYNC_JOURNAL
from pixledger.sources.scratch import new_scratch_path
from pixledger.sources.warehouse import clear_table
from pixledger.streaming import snapshots
from pixledger.streaming.source import stream_listings


def full_refresh(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the pipeline on the latest snapshot, and return the final catalog with hashes, captions and timestamps."""
    warehouse = create_scratch_branch(spark, location)
    refresh.full_refresh(
        warehouse, read_listings(warehouse), *build_replay_services(warehouse), run_time
    )
    preview_bytes = col("preview.bytes").cast("long").alias("preview_bytes")
    files = warehouse.light(METADATA).select("abs_filename", "hash", preview_bytes)
    latest_captions = latest_caption(warehouse[CAPTIONS]).select("hash", "caption")
    return (
        warehouse[CATALOG]
        .select("abs_filename", "type", "size")
        .join(
            salted_join(
                files, latest_captions, ["hash"], "left", spread_by=["abs_filename"]
            ),
            "abs_filename",
            "left",
        )
        .join(warehouse[LOG].drop("hash"), "abs_filename", "left")
    )


FULL_REFRESH_SQL = f"""
WITH synced AS {SYNCED_CATALOG},
surviving AS ({METADATA_CASCADE_SQL}),
enriched AS (
    SELECT abs_filename, hash, exif, preview, true AS fresh
    FROM synced ANTI JOIN surviving USING (abs_filename) JOIN {LATEST_METADATA_REPLIES} USING (abs_filename)
    WHERE size < 1000000000 AND outcome = 'ok'
),
described AS (FROM surviving UNION ALL BY NAME FROM enriched),
captioned AS (
    SELECT hash, abs_filename AS shown, caption AS new_caption
    FROM {uncaptioned_hashes_sql("described")} JOIN {LATEST_CAPTION_REPLIES} USING (hash) WHERE caption IS NOT NULL
)
SELECT abs_filename, type, size, hash, octet_length(preview) AS preview_bytes,
       coalesce(caption, new_caption) AS caption, tree_add_ts,
       if(fresh AND tree_add_ts IS NOT NULL, {RUN_TIME_SQL}, metadata_add_ts) AS metadata_add_ts,
       if(shown = abs_filename AND tree_add_ts IS NOT NULL, {RUN_TIME_SQL}, caption_add_ts) AS caption_add_ts
FROM synced
LEFT JOIN described USING (abs_filename)
LEFT JOIN {latest_captions_sql()} USING (hash)
LEFT JOIN captioned USING (hash)
LEFT JOIN (SELECT * EXCLUDE (hash) FROM {SYNCED_LOG}) USING (abs_filename)
"""


def incremental_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the pipeline on each snapshot in order.

    Return the removal count and final state of every path catalogued during the run.
    The listings are read as a stream, and all snapshots are treated as complete.
    """
    warehouse = create_scratch_branch(spark, location)
    warehouse.commit(clear_table(SYNC_JOURNAL))
    listing_stream = stream_listings(spark, location)
    checkpoint_path = new_scratch_path(spark, "progress")
    snapshots.incremental_refresh(
        listing_stream,
        warehouse,
        checkpoint_path,
        *build_replay_services(warehouse),
        complete_through=datetime.max,
    )

    join_key = "abs_filename"
    removals = filter_by_action(warehouse[SYNC_JOURNAL], REMOVED).select(
        join_key, "action"
    )
    return (
        warehouse[CATALOG]
        .select(join_key, "type", "size")
        .unionByName(removals, allowMissingColumns=True)
        .groupBy(join_key)
        .agg(
            (count("type") > 0).alias("catalogued"),
            count("action").alias("times_removed"),
            F.max("type").alias("type"),
            F.max("size").alias("size"),
        )
        .join(warehouse.light(METADATA).select(join_key, "hash"), join_key, "left")
        .join(warehouse[LOG].drop("hash"), join_key, "left")
    )
