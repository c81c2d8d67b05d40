"""Mart metrics recorded after each refresh, and trends derived from their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    try_divide,
)

from pixledger.functions import paths
from pixledger.functions.previews import preview_bytes
from pixledger.functions.times import utc_month
from pixledger.operators.contents import filter_by_zone
from pixledger.operators.metadata import SIZE_LIMIT
from pixledger.operators.skew import get_max_row_per_key, salted_join
from pixledger.schemas import COLLECTION, COVERAGE_HISTORY, ZONES

# Previews below this size in bytes count as missing and those above it as valid; exactly this size is neither.
PREVIEW_THRESHOLD = 100
# The value the metadata service stores for a file with no EXIF tags.
EMPTY_EXIF = "{}"


def has_exif() -> Column:
    """Return a condition that is true when `exif` is neither null nor `EMPTY_EXIF`."""
    return coalesce(col("exif") != EMPTY_EXIF, lit(False))


def metadata_facts(metadata: DataFrame) -> DataFrame:
    """Project the metadata to the flags and sizes needed for counts, dropping the large EXIF and preview columns."""
    return metadata.select(
        "abs_filename",
        "hash",
        col("preview").isNotNull().alias("has_preview"),
        coalesce(preview_bytes(metadata), lit(0)).alias("preview_bytes"),
        has_exif().alias("has_exif"),
    )


def build_coverage_conditions() -> dict[str, Column]:
    """Map each coverage metric to its condition on a catalog row's `type` or on a `metadata_facts` row."""
    preview_size = col("preview_bytes")
    has_tags = col("has_exif")
    return {
        **{f"known_files_{zone}": col("type") == zone for zone in ZONES},
        "known_files_total": col("type").isin(*ZONES),
        "metadata_total": has_tags.isNotNull(),
        "metadata_nopreview": preview_size < PREVIEW_THRESHOLD,
        "metadata_noexif": ~has_tags,
        "metadata_full": has_tags & (preview_size > PREVIEW_THRESHOLD),
    }


def with_metadata_ratio(counts: DataFrame) -> DataFrame:
    """Add `metadata_ratio`: metadata rows in all zones divided by files outside the trash. It can exceed 1."""
    ratio = try_divide(
        "metadata_total", col("known_files_archive") + col("known_files_collection")
    )
    return counts.withColumn("metadata_ratio", ratio).select(
        COVERAGE_HISTORY.columns[1:]
    )


def coverage_counts(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row with file counts per zone and `metadata_facts` completeness, scanning each table once."""
    combined = facts.select("preview_bytes", "has_exif").unionByName(
        catalog.select("type"), allowMissingColumns=True
    )
    counts = (
        count_if(cond).alias(name) for name, cond in build_coverage_conditions().items()
    )
    return with_metadata_ratio(combined.agg(*counts))


def extension_counts(catalog: DataFrame) -> DataFrame:
    """Count files per extension. Case-sensitive, so 'JPG' and 'jpg' are counted separately."""
    return catalog.groupBy(paths.file_type("abs_filename").alias("file_type")).agg(
        count("*").alias("cnt")
    )


def total_count_by_type(catalog: DataFrame) -> DataFrame:
    """Count files per zone. Empty zones are omitted."""
    return catalog.groupBy("type").count()


def preview_count_by_type(contents: DataFrame) -> DataFrame:
    """Count files per zone that have a preview of any size."""
    return contents.filter("has_preview").groupBy("type").count()


def caption_count_by_type(
    contents: DataFrame, captions: DataFrame, conf: DataFrame
) -> DataFrame:
    """Count file-caption pairs per zone and known configuration, multiplying counts to avoid a row-level join."""
    copies = contents.groupBy("hash", "type").agg(count("*").alias("copies"))
    versions = captions.groupBy("hash", "caption_conf_id").agg(
        count("*").alias("versions")
    )
    pair_count = F.sum(col("copies") * col("versions")).alias("count")
    return join_caption_model(
        copies.join(versions, "hash")
        .groupBy("type", "caption_conf_id")
        .agg(pair_count),
        conf,
    )


def join_caption_model(counts: DataFrame, conf: DataFrame) -> DataFrame:
    """Add each configuration's model to the caption counts, dropping unknown configurations."""
    models = conf.select(col("id").alias("caption_conf_id"), "model")
    return counts.join(models, "caption_conf_id").select(
        "type", "caption_conf_id", "model", "count"
    )


def collection_duplicates(contents: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return every file, in any zone, whose content hash occurs `cnt` > 1 times in the collection.

    `delete` defaults to false and is meant to be set during manual review.
    """
    duplicates = (
        filter_by_zone(contents, COLLECTION)
        .groupBy("hash")
        .agg(count("*").alias("cnt"))
        .filter(col("cnt") > 1)
    )
    return salted_join(
        metadata, duplicates, ["hash"], spread_by=["abs_filename"]
    ).select("abs_filename", "hash", "preview", "cnt", lit(False).alias("delete"))


def extension_trend(history: DataFrame) -> DataFrame:
    """Return the latest count per extension and month, and its change since the previous recorded month."""
    monthly = history.dropna().withColumn("month", utc_month("ts"))
    month_end = get_max_row_per_key(
        monthly,
        ["file_type", "month"],
        ["ts", "cnt"],
        count_distinct("ts").alias("runs"),
    )
    prev_count = lag("cnt").over(Window.partitionBy("file_type").orderBy("month"))
    return month_end.select(
        "file_type",
        "month",
        "runs",
        col("cnt").alias("closing_cnt"),
        (col("cnt") - prev_count).alias("change"),
    )


def enrichment_funnel(
    catalog: DataFrame,
    metadata: DataFrame,
    captions: DataFrame,
    size_limit: int = SIZE_LIMIT,
) -> DataFrame:
    """Count the files at each stage of the enrichment pipeline, per library root and zone."""
    captioned = captions.select("hash").distinct().withColumn("has_caption", lit(True))
    files = metadata.select(
        "abs_filename", "hash", col("preview").isNotNull().alias("has_preview")
    )
    enriched = salted_join(
        files, captioned, ["hash"], "left", spread_by=["abs_filename"]
    ).drop("hash")

    has_preview = col("has_preview")
    is_uncaptioned = col("has_caption").isNull()
    return (
        catalog.join(enriched, "abs_filename", "left")
        .groupBy("base_path", "type")
        .agg(
            count("*").alias("files"),
            count_if(has_preview.isNull() & (col("size") >= size_limit)).alias(
                "too_large"
            ),
            count_if(has_preview.isNull() & (col("size") < size_limit)).alias(
                "awaiting_metadata"
            ),
            count_if(is_uncaptioned & ~has_preview).alias("no_preview"),
            count_if(is_uncaptioned & has_preview).alias("awaiting_caption"),
            count_if(~is_uncaptioned).alias("captioned"),
        )
    )
