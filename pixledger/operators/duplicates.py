"""Reports on duplicate files that can be deleted without losing a picture. No files are modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from pixledger.file_kinds import JPEG_EXTENSIONS, RAW_EXTENSIONS
from pixledger.functions import paths
from pixledger.operators.contents import join_catalog_metadata, filter_by_zone
from pixledger.operators.skew import compute_salt_count, salted_join
from pixledger.schemas import ARCHIVE, COLLECTION, TRASH, ZONES


def duplicate_counts(contents: DataFrame) -> DataFrame:
    """For each duplicated hash in the collection, count its copies and sum the bytes of all but the largest."""
    return (
        filter_by_zone(contents, COLLECTION)
        .groupBy("hash")
        .agg(
            count("*").alias("cnt"),
            F.min("abs_filename").alias("first_filename"),
            (F.sum("size") - F.max("size")).alias("extra_bytes"),
        )
        .filter(col("cnt") > 1)
    )


def duplicate_cleanup_plan(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the collection's duplicate files, flagging all but the oldest copy of each hash for deletion."""
    files = filter_by_zone(join_catalog_metadata(catalog, metadata), COLLECTION)
    oldest = F.min(struct("last_modified_ts", "abs_filename"))["abs_filename"]
    keepers = (
        files.groupBy("hash")
        .agg(oldest.alias("keeper"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    should_delete = col("abs_filename") != col("keeper")
    num_salts = compute_salt_count(metadata, ["hash"])
    return salted_join(
        files, keepers, ["hash"], spread_by=["abs_filename"], slices=num_salts
    ).select(
        "abs_filename",
        "hash",
        "keeper",
        should_delete.alias("delete"),
        when(should_delete, col("size")).otherwise(0).alias("freed_bytes"),
    )


def trash_copy_check(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Check whether each file in the trash still has a copy in the collection or the archive."""
    # Files without metadata are keyed by path, so key skew can be measured from the metadata alone.
    key = struct(
        coalesce("hash", "abs_filename").alias("name"), isnull("hash").alias("unknown")
    ).alias("key")
    trashed = filter_by_zone(catalog, TRASH).join(
        metadata.select("abs_filename", "hash"), "abs_filename", "left"
    )
    zone_counts = (
        count_if(col("type") == zone).alias(f"{zone}_copies")
        for zone in (COLLECTION, ARCHIVE)
    )
    copy_counts = (
        join_catalog_metadata(catalog, metadata)
        .select("type", key)
        .groupBy("key")
        .agg(*zone_counts)
    )
    verdict = (
        when(col("hash").isNull(), "unknown")
        .when(col("collection_copies") + col("archive_copies") > 0, "copy_kept")
        .otherwise("only_in_trash")
    )
    trashed = trashed.select("*", key)
    num_salts = compute_salt_count(metadata.select(key), ["key"])
    return salted_join(
        trashed,
        copy_counts,
        ["key"],
        "left",
        spread_by=["abs_filename"],
        slices=num_salts,
    ).select(
        "abs_filename",
        "size",
        "hash",
        "collection_copies",
        "archive_copies",
        verdict.alias("verdict"),
    )


def backup_gaps(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the collection folders that contain unarchived files, with the count and total size of those files.

    Files without metadata are excluded because they have no hash to match against the archive.
    """
    contents = join_catalog_metadata(catalog, metadata)
    archived = (
        filter_by_zone(contents, ARCHIVE)
        .select("hash")
        .distinct()
        .withColumn("archived", lit(True))
    )
    files = filter_by_zone(contents, COLLECTION)
    num_salts = compute_salt_count(metadata, ["hash"])
    is_unarchived = col("archived").isNull()
    return (
        salted_join(
            files,
            archived,
            ["hash"],
            "left",
            spread_by=["abs_filename"],
            slices=num_salts,
        )
        .groupBy(paths.parent_directory("abs_filename").alias("directory"))
        .agg(
            count("*").alias("files"),
            count_if(is_unarchived).alias("unarchived"),
            F.sum(when(is_unarchived, col("size"))).alias("unarchived_bytes"),
        )
        .filter(col("unarchived") > 0)
    )


def zone_overlap(contents: DataFrame) -> DataFrame:
    """Count hashes, files and bytes by the set of zones a hash appears in. `unique_bytes` counts each hash once."""
    zone_flags = {f"in_{zone}": bool_or(col("type") == zone) for zone in ZONES}
    return (
        contents.filter(col("type").isin(*ZONES))
        .groupBy("hash")
        .agg(
            *(flag.alias(name) for name, flag in zone_flags.items()),
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("unique_bytes"),
        )
        .groupBy(*zone_flags)
        .agg(
            count("*").alias("hashes"),
            *(F.sum(name).alias(name) for name in ("files", "bytes", "unique_bytes")),
        )
    )


def raw_jpeg_pairs(catalog: DataFrame) -> DataFrame:
    """Match each raw file to JPEGs with the same folder and stem, which are the same shot with a different hash."""
    files = catalog.withColumn("stem", paths.stem("abs_filename"))
    jpegs = (
        files.filter(paths.has_extension("abs_filename", JPEG_EXTENSIONS))
        .groupBy("stem")
        .agg(
            count("*").alias("twins"),
            F.min(struct("abs_filename", "size")).alias("first"),
        )
    )
    return (
        files.filter(paths.has_extension("abs_filename", RAW_EXTENSIONS))
        .join(jpegs, "stem", "left")
        .select(
            col("abs_filename").alias("raw_filename"),
            col("size").alias("raw_size"),
            coalesce("twins", lit(0)).alias("twins"),
            col("first.abs_filename").alias("jpeg_filename"),
            col("first.size").alias("jpeg_size"),
        )
    )
