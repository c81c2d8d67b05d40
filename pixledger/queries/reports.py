"""Report queries for browsing the collection."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pixledger.operators import reports
from pixledger.plans.views import publish_views
from pixledger.queries.cameras import CAMERA_STATS_SQL, COLLECTION_CAMERA_STATS_SQL
from pixledger.queries.inputs import read, apply_and_fetch_previews
from pixledger.queries.subqueries import (
    COLLECTION_FILES,
    FILE_NAME,
    FILE_TYPE,
    PARENT_DIRECTORY,
    latest_captions_sql,
    exif_tag_sql,
    uncaptioned_hashes_sql,
)
from pixledger.schemas import CAPTIONS, CATALOG, EXTENSION_HISTORY, METADATA
from pixledger.sources.warehouse import Warehouse

_FILENAME_COLUMNS = f"""abs_filename, relative_path AS rel_filename, {FILE_NAME} AS short_filename,
    if(contains(abs_filename, '/'), {PARENT_DIRECTORY}, abs_filename) AS directory"""
_FILE_EXTENSION = "lower(string_split(relative_path, '.')[-1])"


def collection_images(spark: SparkSession, location: str) -> DataFrame:
    """Return every still image in the collection with its preview, latest caption and camera details."""
    # Most previews are needed, so filtering before fetching them would save nothing.
    warehouse = Warehouse(spark, location)
    return reports.collection_images(
        warehouse[CATALOG], warehouse[METADATA], warehouse[CAPTIONS]
    )


COLLECTION_IMAGES_SQL = f"""
SELECT {_FILENAME_COLUMNS}, preview, caption AS latest_caption, exif, {exif_tag_sql("EXIF BodySerialNumber")} AS exif_body_sn,
       {exif_tag_sql("Image Make")} AS exif_body_maker, {exif_tag_sql("Image Model")} AS exif_body_model
FROM {COLLECTION_FILES} LEFT JOIN core_metadata USING (abs_filename) LEFT JOIN {latest_captions_sql()} USING (hash)
WHERE {_FILE_EXTENSION} IN ('gif', 'heic', 'jpeg', 'jpg', 'nef', 'png', 'rw2')
"""


def image_search(
    spark: SparkSession,
    location: str,
    caption_term: str = reports.CAPTION_TERM,
    path_term: str = reports.PATH_TERM,
) -> DataFrame:
    """Find collection images whose latest caption or path contains the respective term. Defaults search for birds."""
    search = partial(
        reports.image_search, caption_term=caption_term, path_term=path_term
    )
    return apply_and_fetch_previews(
        spark, location, search, CATALOG, METADATA, CAPTIONS
    )


IMAGE_SEARCH_SQL = f"""
SELECT * EXCLUDE (exif_body_sn, exif_body_maker, exif_body_model) FROM ({COLLECTION_IMAGES_SQL})
WHERE contains(lower(latest_caption), 'bird') OR contains(lower(rel_filename), 'птиц')
"""


def collection_videos(spark: SparkSession, location: str) -> DataFrame:
    """Return the collection's videos with their file names and directories."""
    return reports.collection_videos(*read(spark, location, CATALOG))


COLLECTION_VIDEOS_SQL = f"SELECT {_FILENAME_COLUMNS} FROM {COLLECTION_FILES} WHERE {_FILE_EXTENSION} IN ('mov', 'mp4')"


def collection_missing_caption(spark: SparkSession, location: str) -> DataFrame:
    """Return the collection's content hashes that have a preview but no caption."""
    return apply_and_fetch_previews(
        spark, location, reports.collection_missing_caption, CATALOG, METADATA, CAPTIONS
    )


_COLLECTION_METADATA = (
    f"(FROM core_metadata SEMI JOIN {COLLECTION_FILES} USING (abs_filename))"
)
COLLECTION_MISSING_CAPTION_SQL = (
    f"SELECT * FROM {uncaptioned_hashes_sql(_COLLECTION_METADATA)}"
)


def collection_no_preview(spark: SparkSession, location: str) -> DataFrame:
    """Return collection files for which the metadata service could not generate a preview."""
    return reports.collection_no_preview(*read(spark, location, CATALOG, METADATA))


COLLECTION_NO_PREVIEW_SQL = f"""
SELECT abs_filename, {FILE_TYPE} AS file_type, exif FROM {_COLLECTION_METADATA} WHERE preview IS NULL
"""


def directory_files(
    spark: SparkSession,
    location: str,
    segment_index: int = reports.FOLDER_SEGMENT_INDEX,
) -> DataFrame:
    """Return each collection file with its top-level folder and that folder's file count."""
    return reports.directory_files(*read(spark, location, CATALOG), segment_index)


DIRECTORY_FILES_SQL = f"""
SELECT col_ts_dir, count(*) OVER (PARTITION BY col_ts_dir) AS count, abs_filename
FROM (SELECT abs_filename, string_split(abs_filename, '/')[5] AS col_ts_dir FROM {COLLECTION_FILES})
"""


def directories_by_count(
    spark: SparkSession,
    location: str,
    segment_index: int = reports.FOLDER_SEGMENT_INDEX,
) -> DataFrame:
    """Return the collection's top-level folders with their file lists, ordered by descending file count."""
    return reports.directories_by_count(*read(spark, location, CATALOG), segment_index)


DIRECTORIES_BY_COUNT_SQL = f"""
SELECT col_ts_dir, list_sort(list(abs_filename)) AS abs_filenames, count
FROM ({DIRECTORY_FILES_SQL}) GROUP BY ALL ORDER BY count DESC, col_ts_dir NULLS LAST
"""


def unexpected_file_types(spark: SparkSession, location: str) -> DataFrame:
    """Return recorded extensions that are not known media types, each with the list of files that still use it."""
    return reports.unexpected_file_types(
        *read(spark, location, EXTENSION_HISTORY, CATALOG)
    )


UNEXPECTED_FILE_TYPES_SQL = f"""
SELECT file_type, cnt, ts AS last_seen, ifnull(paths, []) AS abs_filenames
FROM files_and_types
LEFT JOIN (SELECT {FILE_TYPE} AS file_type, list_sort(list(abs_filename)) AS paths FROM core_tree GROUP BY ALL)
    USING (file_type)
WHERE lower(file_type) NOT IN ('avi', 'bmp', 'gif', 'heic', 'jpeg', 'jpg', 'mov', 'mp4', 'nef', 'png', 'rw2')
QUALIFY row_number() OVER (PARTITION BY file_type ORDER BY ts DESC NULLS FIRST, cnt DESC NULLS LAST) = 1
"""


def unexpected_files(spark: SparkSession, location: str) -> DataFrame:
    """Return catalog files whose extension is in the extension history but is not a known media type."""
    return reports.unexpected_files(*read(spark, location, EXTENSION_HISTORY, CATALOG))


UNEXPECTED_FILES_SQL = f"""
SELECT file_type, cnt, last_seen, unnest(abs_filenames) AS abs_filename FROM ({UNEXPECTED_FILE_TYPES_SQL})
"""


def publish_report_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the tables and the nine reports as session views, and return each report's row count."""
    row_counts = (
        spark.table(view_name).agg(
            lit(view_name).alias("view_name"), count("*").alias("n_rows")
        )
        for view_name in publish_views(Warehouse(spark, location))
    )
    return reduce(DataFrame.unionByName, row_counts)


PUBLISH_REPORT_VIEWS_SQL = f"""
SELECT 'camera_stats' AS view_name, count(*) AS n_rows FROM ({CAMERA_STATS_SQL})
UNION ALL SELECT 'collection_camera_stats', count(*) FROM ({COLLECTION_CAMERA_STATS_SQL})
UNION ALL SELECT 'directories_by_count', count(*) FROM ({DIRECTORIES_BY_COUNT_SQL})
UNION ALL SELECT 'collection_images', count(*) FROM ({COLLECTION_IMAGES_SQL})
UNION ALL SELECT 'image_search', count(*) FROM ({IMAGE_SEARCH_SQL})
UNION ALL SELECT 'collection_missing_caption', count(*) FROM ({COLLECTION_MISSING_CAPTION_SQL})
UNION ALL SELECT 'collection_no_preview', count(*) FROM ({COLLECTION_NO_PREVIEW_SQL})
UNION ALL SELECT 'collection_videos', count(*) FROM ({COLLECTION_VIDEOS_SQL})
UNION ALL SELECT 'unexpected_file_types', count(*) FROM ({UNEXPECTED_FILE_TYPES_SQL})
"""
