"""A dry run of the full preview store lifecycle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pixledger.operators.skew import salted_join
from pixledger.plans.enrich import merge_recorded_replies
from pixledger.plans.ingest import read_listings
from pixledger.plans.previews import purge_previews, store_previews
from pixledger.plans.sync import sync_catalog
from pixledger.queries.inputs import RUN_TIME, create_scratch_branch
from pixledger.queries.metadata import METADATA_UPSERT_SQL
from pixledger.queries.sync import REMOVED_FILES_SQL
from pixledger.schemas import METADATA, SERVICE_REPLIES


def preview_store(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run storing previews, merging replies, syncing and purging. Return one row per file and per purged preview.

    A file's `status` is 'kept' if its preview was stored initially, 'appended' if added later, or 'none' if missing.
    """
    warehouse = create_scratch_branch(spark, location)
    store_previews(warehouse)
    initial_previews = warehouse.previews.stored().select(
        "preview_id", lit("kept").alias("status")
    )
    merge_recorded_replies(warehouse, warehouse[SERVICE_REPLIES], run_time)
    sync_catalog(warehouse, read_listings(warehouse), run_time)
    purged = purge_previews(warehouse, run_time).withColumns(
        {"status": lit("purged"), "files": lit(0)}
    )

    preview_columns = {
        "preview_id": col("preview.id"),
        "preview_bytes": col("preview.bytes"),
    }
    files = warehouse.light(METADATA).drop("exif").withColumns(preview_columns)
    ref_counts = (
        files.groupBy("preview_id")
        .agg(count("*").alias("files"))
        .join(initial_previews, "preview_id", "left")
    )
    files = salted_join(
        files,
        ref_counts.fillna({"status": "appended"}),
        ["preview_id"],
        "left",
        spread_by=["abs_filename"],
    )
    return (
        warehouse.previews.fetch(files.fillna({"status": "none"}))
        .unionByName(purged, allowMissingColumns=True)
        .select(
            "abs_filename",
            "hash",
            "preview",
            "status",
            "preview_bytes",
            "files",
            "preview_id",
        )
    )


PREVIEW_STORE_SQL = f"""
WITH upserted AS ({METADATA_UPSERT_SQL}),
remaining AS (FROM upserted ANTI JOIN ({REMOVED_FILES_SQL}) USING (abs_filename))
SELECT abs_filename, hash, preview,
       CASE WHEN preview IS NULL THEN 'none' WHEN preview IN (SELECT preview FROM core_metadata) THEN 'kept'
            ELSE 'appended' END AS status,
       octet_length(preview) AS preview_bytes, nullif(count(preview) OVER (PARTITION BY preview), 0) AS files,
       sha256(preview) AS preview_id
FROM remaining
UNION ALL
SELECT NULL, NULL, NULL, 'purged', octet_length(preview), 0, sha256(preview)
FROM (SELECT preview FROM core_metadata UNION SELECT preview FROM upserted EXCEPT SELECT preview FROM remaining)
WHERE preview IS NOT NULL
"""
