"""Reports for browsing the library. All are lazily evaluated, so they can be published as views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lower,
    sort_array,
    struct,
    when,
)

from pixledger.file_kinds import EXPECTED_EXTENSIONS, IMAGE_EXTENSIONS, VIDEO_EXTENSIONS
from pixledger.functions import paths
from pixledger.functions.exif import parse_camera_tags
from pixledger.functions.text import contains_ignore_case
from pixledger.operators.captions import caption_backlog, latest_caption
from pixledger.operators.contents import filter_by_catalog_zone, filter_by_zone
from pixledger.operators.skew import get_max_row_per_key, salted_join
from pixledger.schemas import COLLECTION

# Default search for bird images: an English term for captions and a Russian one for folder names.
CAPTION_TERM, PATH_TERM = "bird", "птиц"
# Index of the top-level folder segment in /<mount>/<library>/<zone>/<folder>/...
FOLDER_SEGMENT_INDEX = 5


def filter_collection_media(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Filter to collection files with one of the given extensions, ignoring the case of the path."""
    return filter_by_zone(files, COLLECTION).filter(
        lower(paths.suffix("relative_path")).isin(*extensions)
    )


def _get_collection_files(catalog: DataFrame, extensions: Sequence[str]) -> DataFrame:
    path = col("abs_filename")
    return filter_collection_media(catalog, extensions).select(
        path,
        col("relative_path").alias("rel_filename"),
        paths.file_name(path).alias("short_filename"),
        when(path.contains("/"), paths.parent_directory(path))
        .otherwise(path)
        .alias("directory"),
    )


def get_images_with_captions(
    catalog: DataFrame, metadata: DataFrame, captions: DataFrame
) -> DataFrame:
    """Return the path columns and latest caption of every image in the collection.

    Captions are resolved to paths here, so that previews and EXIF are later shuffled once, by path, and never by hash.
    """
    latest_captions = latest_caption(captions).select(
        "hash", col("caption").alias("latest_caption")
    )
    path_captions = salted_join(
        metadata.select("abs_filename", "hash"),
        latest_captions,
        ["hash"],
        spread_by=["abs_filename"],
    )
    return _get_collection_files(catalog, IMAGE_EXTENSIONS).join(
        path_captions.drop("hash"), "abs_filename", "left"
    )


def _build_gallery(images: DataFrame, metadata: DataFrame) -> DataFrame:
    path_columns = images.drop("latest_caption").columns
    return images.join(metadata, "abs_filename", "left").select(
        *path_columns, "preview", "latest_caption", "exif"
    )


def collection_images(
    catalog: DataFrame, metadata: DataFrame, captions: DataFrame
) -> DataFrame:
    """Return every collection image with its preview, latest caption and camera tags, where available."""
    gallery = _build_gallery(
        get_images_with_captions(catalog, metadata, captions), metadata
    )
    return gallery.withColumn("tags", parse_camera_tags("exif")).select(
        *gallery.columns,
        col("tags.body_sn").alias("exif_body_sn"),
        col("tags.maker").alias("exif_body_maker"),
        col("tags.model").alias("exif_body_model"),
    )


def image_search(
    catalog: DataFrame,
    metadata: DataFrame,
    captions: DataFrame,
    caption_term: str = CAPTION_TERM,
    path_term: str = PATH_TERM,
) -> DataFrame:
    """Return collection images with `caption_term` in their latest caption or `path_term` in their relative path."""
    is_match = contains_ignore_case(
        "latest_caption", caption_term
    ) | contains_ignore_case("rel_filename", path_term)
    return _build_gallery(
        get_images_with_captions(catalog, metadata, captions).filter(is_match), metadata
    )


def collection_videos(catalog: DataFrame) -> DataFrame:
    """Return every collection video with its file name and directory."""
    return _get_collection_files(catalog, VIDEO_EXTENSIONS)


def collection_missing_caption(
    catalog: DataFrame, metadata: DataFrame, captions: DataFrame
) -> DataFrame:
    """Return the caption backlog for the collection only. Duplicates in other zones never represent a hash here."""
    return caption_backlog(
        filter_by_catalog_zone(metadata, catalog, COLLECTION), captions
    )


def collection_no_preview(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return collection files that the metadata service processed but could not generate a preview for."""
    return filter_by_catalog_zone(
        metadata.filter(col("preview").isNull()), catalog, COLLECTION
    ).select("abs_filename", paths.file_type("abs_filename").alias("file_type"), "exif")


def _get_top_level_folders(catalog: DataFrame, segment_index: int) -> DataFrame:
    return filter_by_zone(catalog, COLLECTION).select(
        paths.piece("abs_filename", segment_index).alias("col_ts_dir"), "abs_filename"
    )


def directories_by_count(
    catalog: DataFrame, segment_index: int = FOLDER_SEGMENT_INDEX
) -> DataFrame:
    """Return the collection's paths and file count per top-level folder name, largest first.

    A folder's paths are collected into an array that must fit in one row. `directory_files` has no such limit.
    """
    return (
        _get_top_level_folders(catalog, segment_index)
        .groupBy("col_ts_dir")
        .agg(
            sort_array(collect_list("abs_filename")).alias("abs_filenames"),
            count("*").alias("count"),
        )
        .orderBy(desc("count"), asc_nulls_last("col_ts_dir"))
    )


def directory_files(
    catalog: DataFrame, segment_index: int = FOLDER_SEGMENT_INDEX
) -> DataFrame:
    """Return `directories_by_count` with one row per file, which scales to folders of any size."""
    files = _get_top_level_folders(catalog, segment_index).withColumn(
        "folder", struct("col_ts_dir")
    )
    files_with_counts = salted_join(
        files, files.groupBy("folder").count(), ["folder"], spread_by=["abs_filename"]
    )
    return files_with_counts.select("col_ts_dir", "count", "abs_filename")


def _find_unexpected_types(
    history: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest record per unexpected file type, and the files of such types. Null timestamps rank latest."""
    is_unexpected = ~lower("file_type").isin(*EXPECTED_EXTENSIONS)
    records = history.filter(is_unexpected).withColumn("undated", col("ts").isNull())
    latest_records = get_max_row_per_key(
        records, ["file_type"], ["undated", "ts", "cnt"]
    )
    files = catalog.select(
        paths.file_type("abs_filename").alias("file_type"), "abs_filename"
    ).filter(is_unexpected)
    return (
        latest_records.select("file_type", "cnt", col("ts").alias("last_seen")),
        files,
    )


def unexpected_file_types(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return recorded extensions that are not known media types, with their latest count and current paths.

    A type's paths are collected into an array that must fit in one row. `unexpected_files` has no such limit.
    """
    file_types, files = _find_unexpected_types(history, catalog)
    paths_by_type = files.groupBy("file_type").agg(
        sort_array(collect_list("abs_filename")).alias("abs_filenames")
    )
    return file_types.join(paths_by_type, "file_type", "left").withColumn(
        "abs_filenames", coalesce("abs_filenames", array())
    )


def unexpected_files(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the files in `unexpected_file_types` with one row each, which scales to any number of files per type."""
    file_types, files = _find_unexpected_types(history, catalog)
    return salted_join(
        files, file_types, ["file_type"], spread_by=["abs_filename"]
    ).select(*file_types.columns, "abs_filename")
