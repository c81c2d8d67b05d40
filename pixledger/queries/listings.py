"""Queries over the crawler's file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import listings
from pixledger.queries.inputs import listing, read
from pixledger.queries.subqueries import (
    HAS_MEDIA_EXTENSION,
    IS_LATEST_SNAPSHOT,
    LISTING_ROWS,
    MEDIA_ROWS,
)
from pixledger.schemas import CATALOG


def snapshot_union(spark: SparkSession, location: str) -> DataFrame:
    """Return all distinct listing rows with their zone, including non-media files."""
    return listings.deduplicate_listing(listing(spark, location))


SNAPSHOT_UNION_SQL = f"SELECT DISTINCT * FROM {LISTING_ROWS}"


def media_listing(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct listing rows for photos and videos across all snapshots."""
    return listings.deduplicate_listing(listings.filter_media(listing(spark, location)))


MEDIA_LISTING_SQL = f"SELECT * FROM {MEDIA_ROWS}"


def listing_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Count the listed files and bytes that the media filter keeps or drops, by reason."""
    return listings.listing_rejects(listing(spark, location))


LISTING_REJECTS_SQL = f"""
SELECT snapshot_time, type,
       CASE WHEN contains(lower(abs_filename), '/captureone/') THEN 'editor_cache'
            WHEN ends_with(lower(abs_filename), '.xmp') THEN 'sidecar'
            WHEN size = 0 THEN 'empty'
            WHEN contains(abs_filename, '/.') THEN 'hidden'
            WHEN ends_with(lower(abs_filename), '/tree.csv') THEN 'listing_file'
            WHEN {HAS_MEDIA_EXTENSION} THEN 'media'
            ELSE 'other_type' END AS reason,
       count(*) AS n_rows, sum(size)::BIGINT AS bytes
FROM ({SNAPSHOT_UNION_SQL}) GROUP BY ALL
"""


def listing_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find paths with conflicting listing rows within a snapshot."""
    return listings.listing_conflicts(
        listings.filter_media(listing(spark, location)), *read(spark, location, CATALOG)
    )


LISTING_CONFLICTS_SQL = f"""
SELECT snapshot_time, abs_filename, count(*) AS versions, count(DISTINCT type) AS zones,
       min(size) AS min_size, max(size) AS max_size, abs_filename NOT IN (SELECT abs_filename FROM core_tree) AS is_new
FROM {MEDIA_ROWS} GROUP BY snapshot_time, abs_filename HAVING versions > 1
"""


def snapshot_churn(spark: SparkSession, location: str) -> DataFrame:
    """Count the media files added, removed or changed in each zone between consecutive snapshots."""
    return listings.snapshot_churn(listing(spark, location))


SNAPSHOT_CHURN_SQL = f"""
WITH steps AS (
    SELECT snapshot_time AS later, lag(snapshot_time) OVER (ORDER BY snapshot_time) AS earlier
    FROM (SELECT DISTINCT snapshot_time FROM {LISTING_ROWS}) QUALIFY earlier IS NOT NULL
), zoned AS (
    SELECT *, unnest(['archive', 'collection', 'trash']) AS zone FROM steps
), states AS (
    SELECT later, zone, abs_filename,
           list_sort(list(DISTINCT [size, last_modified_ts]) FILTER (snapshot_time = earlier)) AS was,
           list_sort(list(DISTINCT [size, last_modified_ts]) FILTER (snapshot_time = later)) AS became
    FROM zoned LEFT JOIN {MEDIA_ROWS} ON type = zone AND snapshot_time IN (earlier, later) GROUP BY ALL
)
SELECT later AS snapshot_time, zone AS type,
       count(became) FILTER (was IS NULL) AS appeared, count(was) FILTER (became IS NULL) AS vanished,
       count(*) FILTER (was != became) AS changed, count(*) FILTER (was = became) AS unchanged
FROM states GROUP BY ALL
"""


def orphan_sidecars(spark: SparkSession, location: str) -> DataFrame:
    """Find XMP sidecars in the latest snapshot that have no matching image."""
    return listings.orphan_sidecars(
        listings.get_latest_snapshot(listing(spark, location))
    )


ORPHAN_SIDECARS_SQL = rf"""
WITH files AS (SELECT *, ends_with(lower(abs_filename), '.xmp') AS is_sidecar FROM {LISTING_ROWS} WHERE {IS_LATEST_SNAPSHOT})
SELECT abs_filename, max(size) AS size FROM files
WHERE is_sidecar AND left(abs_filename, -4) NOT IN (
    SELECT unnest([abs_filename, regexp_replace(abs_filename, '\.[^./]*$', '')]) FROM files WHERE NOT is_sidecar
)
GROUP BY abs_filename
"""
