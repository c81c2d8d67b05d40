"""Operators that union, filter and validate the crawler's file listings.

A `listing` contains the rows of all three zones, with the zone in `type`. A snapshot is the set of rows that share
a `snapshot_time`. Listings may contain duplicate rows, and every operator here tolerates them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    lower,
    struct,
    when,
)

from pixledger.file_kinds import (
    EDITOR_CACHE_MARKER,
    HIDDEN_PATH_MARKER,
    LISTING_FILE,
    MEDIA_EXTENSIONS,
    SIDECAR_EXTENSIONS,
)
from pixledger.functions import paths
from pixledger.operators.skew import salted_join
from pixledger.schemas import ARCHIVE, COLLECTION, TRASH, ZONES


def union_zone_listings(
    collection: DataFrame, archive: DataFrame, trash: DataFrame
) -> DataFrame:
    """Union the three zones' batch or streaming listings, adding the zone as `type`. Does not shuffle."""
    zones = {COLLECTION: collection, ARCHIVE: archive, TRASH: trash}
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(zone).alias("type"), "*") for zone, df in zones.items()),
    )


def deduplicate_listing(listing: DataFrame) -> DataFrame:
    """Drop exact duplicates. Rows that differ in zone or any other column are kept."""
    return listing.distinct()


def _is_media(extensions: Sequence[str]) -> Column:
    path = col("abs_filename")
    is_excluded = path.contains(HIDDEN_PATH_MARKER) | lower(path).contains(
        EDITOR_CACHE_MARKER
    )
    return (col("size") != 0) & paths.has_extension(path, extensions) & ~is_excluded


def filter_media(
    listing: DataFrame, extensions: Sequence[str] = MEDIA_EXTENSIONS
) -> DataFrame:
    """Keep the photos and videos that are not empty, hidden or in an editor's cache."""
    return listing.filter(_is_media(extensions))


def get_latest_snapshot(listing: DataFrame) -> DataFrame:
    """Return the latest snapshot. Call this before filtering, or a snapshot with no matching rows would be missed."""
    return listing.filter(
        col("snapshot_time") == listing.select(F.max("snapshot_time")).scalar()
    )


def listing_rejects(listing: DataFrame) -> DataFrame:
    """Count distinct rows and their bytes per snapshot, zone and first matching media filter rejection reason."""
    path = lower("abs_filename")
    reason = (
        when(_is_media(MEDIA_EXTENSIONS), "media")
        .when(path.contains(EDITOR_CACHE_MARKER), "editor_cache")
        .when(paths.has_extension(path, SIDECAR_EXTENSIONS), "sidecar")
        .when(col("size") == 0, "empty")
        .when(path.contains(HIDDEN_PATH_MARKER), "hidden")
        .when(path.endswith(LISTING_FILE), "listing_file")
        .otherwise("other_type")
    )
    return (
        deduplicate_listing(listing)
        .groupBy("snapshot_time", "type", reason.alias("reason"))
        .agg(count("*").alias("n_rows"), F.sum("size").alias("bytes"))
    )


def listing_conflicts(media: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find paths with conflicting rows within a snapshot. A sync rejects those not already in the catalog."""
    return (
        deduplicate_listing(media)
        .groupBy("snapshot_time", "abs_filename")
        .agg(
            count("*").alias("versions"),
            sum(F.max(col("type") == zone).cast("long") for zone in ZONES).alias(
                "zones"
            ),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
        )
        .filter(col("versions") > 1)
        .join(
            catalog.select("abs_filename", lit(False).alias("is_new")),
            "abs_filename",
            "left",
        )
        .select(
            "snapshot_time",
            "abs_filename",
            "versions",
            "zones",
            "min_size",
            "max_size",
            "is_new",
        )
        .fillna({"is_new": True})
    )


def snapshot_churn(listing: DataFrame) -> DataFrame:
    """Count media paths added, removed, changed or unchanged since the previous snapshot, per snapshot and zone.

    Each row is emitted for both its own snapshot and the next, so all consecutive pairs are compared in one pass.
    """
    snapshot_window = Window.orderBy("snapshot_time")
    snapshots = (
        listing.select("snapshot_time")
        .distinct()
        .withColumn("following", lead("snapshot_time").over(snapshot_window))
        .withColumn("compared", lag("snapshot_time").over(snapshot_window).isNotNull())
    )
    comparison_sides = array(
        struct(
            when(col("compared"), col("snapshot_time")).alias("at"),
            lit(True).alias("is_now"),
        ),
        struct(col("following").alias("at"), lit(False).alias("is_now")),
    )
    in_curr = col("now")
    in_prev = col("before")
    is_same = col("same")
    counts = (
        salted_join(
            filter_media(listing),
            snapshots,
            ["snapshot_time"],
            spread_by=["abs_filename"],
        )
        .select(
            "type", "abs_filename", "size", "last_modified_ts", inline(comparison_sides)
        )
        .dropna(subset=["at"])
        .groupBy("at", "type", "abs_filename", "size", "last_modified_ts")
        .agg(bool_or("is_now").alias("now"), bool_or(~col("is_now")).alias("before"))
        .groupBy("at", "type", "abs_filename")
        .agg(
            bool_or(in_curr).alias("now"),
            bool_or(in_prev).alias("before"),
            bool_and(in_curr & in_prev).alias("same"),
        )
        .groupBy(col("at").alias("snapshot_time"), "type")
        .agg(
            count_if(~in_prev).alias("appeared"),
            count_if(~in_curr).alias("vanished"),
            count_if(in_curr & in_prev & ~is_same).alias("changed"),
            count_if(is_same).alias("unchanged"),
        )
    )
    expected = snapshots.filter("compared").select(
        "snapshot_time", explode(lit(list(ZONES))).alias("type")
    )
    return expected.join(counts, ["snapshot_time", "type"], "left").fillna(0)


def orphan_sidecars(snapshot: DataFrame) -> DataFrame:
    """Find sidecars with no matching primary file. Both 'a.nef.xmp' and 'a.xmp' match 'a.nef'."""
    is_sidecar = paths.has_extension("abs_filename", SIDECAR_EXTENSIONS)
    match_keys = array_compact(array("abs_filename", paths.stem("abs_filename")))
    owners = (
        snapshot.filter(~is_sidecar)
        .select(explode(match_keys).alias("owner"))
        .distinct()
    )
    return (
        snapshot.filter(is_sidecar)
        .groupBy("abs_filename")
        .agg(F.max("size").alias("size"))
        .join(owners, paths.stem("abs_filename") == col("owner"), "left_anti")
    )
