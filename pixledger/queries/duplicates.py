"""Queries for duplicate files, duplicate folders and storage usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import duplicates, folders
from pixledger.queries.inputs import read_contents, read
from pixledger.queries.subqueries import COLLECTION_FILES, PARENT_DIRECTORY
from pixledger.schemas import CATALOG, METADATA

_DIRECTORY_HASHES = (
    f"SELECT DISTINCT {PARENT_DIRECTORY} AS directory, hash FROM core_metadata"
)


def duplicate_cleanup_plan(spark: SparkSession, location: str) -> DataFrame:
    """Select one file to keep for each duplicated hash in the collection and flag the other copies for deletion."""
    return duplicates.duplicate_cleanup_plan(*read(spark, location, CATALOG, METADATA))


DUPLICATE_CLEANUP_PLAN_SQL = f"""
SELECT abs_filename, hash, keeper, abs_filename != keeper AS "delete",
       if(abs_filename != keeper, size, 0) AS freed_bytes
FROM (
    SELECT *, first(abs_filename) OVER (PARTITION BY hash ORDER BY last_modified_ts, abs_filename) AS keeper
    FROM {COLLECTION_FILES} JOIN core_metadata USING (abs_filename) QUALIFY count(*) OVER (PARTITION BY hash) > 1
)
"""


def trash_copy_check(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each file in the trash has a copy in the collection or archive."""
    return duplicates.trash_copy_check(*read(spark, location, CATALOG, METADATA))


TRASH_COPY_CHECK_SQL = """
SELECT abs_filename, size, hash,
       if(hash IS NULL, NULL, count(*) FILTER (type = 'collection') OVER copies) AS collection_copies,
       if(hash IS NULL, NULL, count(*) FILTER (type = 'archive') OVER copies) AS archive_copies,
       CASE WHEN hash IS NULL THEN 'unknown' WHEN collection_copies > 0 OR archive_copies > 0 THEN 'copy_kept'
            ELSE 'only_in_trash' END AS verdict
FROM core_tree LEFT JOIN core_metadata USING (abs_filename) WINDOW copies AS (PARTITION BY hash) QUALIFY type = 'trash'
"""


def backup_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find collection folders containing files that have no copy in the archive."""
    return duplicates.backup_gaps(*read(spark, location, CATALOG, METADATA))


BACKUP_GAPS_SQL = f"""
SELECT {PARENT_DIRECTORY} AS directory, count(*) AS files, count(*) FILTER (NOT archived) AS unarchived,
       (sum(size) FILTER (NOT archived))::BIGINT AS unarchived_bytes
FROM (
    SELECT *, bool_or(type = 'archive') OVER (PARTITION BY hash) AS archived FROM core_tree NATURAL JOIN core_metadata
)
WHERE type = 'collection' GROUP BY ALL HAVING unarchived > 0
"""


def zone_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate hashes, files, total bytes and deduplicated bytes by the combination of zones holding each hash."""
    return duplicates.zone_overlap(read_contents(spark, location))


ZONE_OVERLAP_SQL = """
SELECT 'collection' IN zones AS in_collection, 'archive' IN zones AS in_archive, 'trash' IN zones AS in_trash,
       count(*) AS hashes, sum(len(sizes))::BIGINT AS files, sum(list_sum(sizes))::BIGINT AS bytes,
       sum(list_max(sizes))::BIGINT AS unique_bytes
FROM (
    SELECT list(type) AS zones, list(size) AS sizes FROM core_tree JOIN core_metadata USING (abs_filename)
    WHERE type IN ('archive', 'collection', 'trash') GROUP BY hash
)
GROUP BY ALL
"""


def raw_jpeg_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Match each RAW file to the JPEG with the same path stem, if any."""
    return duplicates.raw_jpeg_pairs(*read(spark, location, CATALOG))


RAW_JPEG_PAIRS_SQL = r"""
WITH named AS (
    SELECT *, regexp_extract(abs_filename, '(?s)^(.*)\.', 1) AS stem,
           lower(regexp_extract(abs_filename, '\.([^.]*)$', 1)) AS extension
    FROM core_tree
)
SELECT raw.abs_filename AS raw_filename, raw.size AS raw_size, count(jpeg.size) AS twins,
       min(jpeg.abs_filename) AS jpeg_filename, arg_min(jpeg.size, jpeg.abs_filename) AS jpeg_size
FROM named AS raw LEFT JOIN (FROM named WHERE extension IN ('jpeg', 'jpg')) AS jpeg USING (stem)
WHERE raw.extension IN ('nef', 'rw2') GROUP BY ALL
"""


def directory_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up file counts, bytes and distinct hashes per directory, including all subdirectories."""
    return folders.directory_rollup(*read(spark, location, CATALOG, METADATA))


DIRECTORY_ROLLUP_SQL = """
SELECT array_to_string(pieces[:n], '/') AS directory, (n - 1)::INT AS depth, count(*) AS files,
       count(*) FILTER (n = len(pieces) - 1) AS direct_files, sum(size)::BIGINT AS bytes, count(DISTINCT hash) AS hashes
FROM (
    SELECT size, hash, string_split(abs_filename, '/') AS pieces, unnest(range(1, len(pieces))) AS n
    FROM core_tree LEFT JOIN core_metadata USING (abs_filename)
)
WHERE directory != '' GROUP BY ALL
"""


def identical_folders(spark: SparkSession, location: str) -> DataFrame:
    """Find folders with identical sets of content hashes, regardless of file names."""
    return folders.identical_folders(*read(spark, location, METADATA))


IDENTICAL_FOLDERS_SQL = f"""
SELECT directory, min(directory) OVER same AS group_directory, count(*) OVER same AS group_size, len(held) AS hashes
FROM (SELECT directory, list_sort(list(hash)) AS held FROM ({_DIRECTORY_HASHES}) GROUP BY directory)
WINDOW same AS (PARTITION BY held) QUALIFY group_size > 1
"""


def overlapping_folders(spark: SparkSession, location: str) -> DataFrame:
    """Find folder pairs whose content hashes have high Jaccard similarity, such as partial backups."""
    return folders.overlapping_folders(*read(spark, location, METADATA))


OVERLAPPING_FOLDERS_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY directory) AS n FROM ({_DIRECTORY_HASHES}))
SELECT a.directory AS directory_a, b.directory AS directory_b, a.n AS hashes_a, b.n AS hashes_b,
       count(*) AS shared, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.hash = b.hash AND a.directory < b.directory
GROUP BY a.directory, b.directory, a.n, b.n HAVING shared >= 3 AND similarity >= 0.5
"""


def linked_folder_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find connected components of folders linked by shared images, so each group can be cleaned up together."""
    return folders.linked_folder_groups(*read(spark, location, METADATA))
