"""Camera usage queries based on EXIF tags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import cameras
from pixledger.queries.inputs import RUN_TIME, read
from pixledger.queries.subqueries import (
    COLLECTION_FILES,
    RUN_TIME_SQL,
    json_object_sql,
    exif_tag_sql,
)
from pixledger.schemas import CATALOG, METADATA

_SHOTS = f"""(
    WITH tags AS (
        SELECT abs_filename, hash, {exif_tag_sql("EXIF BodySerialNumber")} AS body_sn, {exif_tag_sql("Image Make")} AS maker,
               {exif_tag_sql("Image Model")} AS model, {exif_tag_sql("MakerNote TotalShutterReleases")} AS releases,
               {exif_tag_sql("EXIF DateTimeOriginal")} AS written, try_strptime(written, '%Y:%m:%d %H:%M:%S') AS parsed
        FROM core_metadata
    )
    SELECT abs_filename, hash, body_sn, maker, model,
           if(regexp_full_match(releases, ' *[+-]?[0-9]+ *'), TRY_CAST(releases AS INT), NULL) AS shutter,
           if(strftime(parsed, '%Y:%m:%d %H:%M:%S') = written AND year(parsed) > 0, parsed, NULL) AS taken
    FROM tags
)"""
_BODY_STATS = """SELECT body_sn, maker, model, count(*) AS col_img_count,
    min(shutter) AS col_min_shutter_count, max(shutter) AS col_max_shutter_count"""


def camera_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return the image count and min/max shutter count per camera body, across all zones."""
    return cameras.camera_stats(*read(spark, location, METADATA))


CAMERA_STATS_SQL = f"{_BODY_STATS} FROM {_SHOTS} GROUP BY ALL"


def collection_camera_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return the image count and min/max shutter count per camera body, for the collection zone only."""
    return cameras.collection_camera_stats(*read(spark, location, CATALOG, METADATA))


COLLECTION_CAMERA_STATS_SQL = f"""
{_BODY_STATS} FROM {_SHOTS} SEMI JOIN {COLLECTION_FILES} USING (abs_filename) GROUP BY ALL
"""


def camera_usage_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Count files, distinct images and active days per camera model and month."""
    return cameras.camera_usage_by_month(*read(spark, location, METADATA))


CAMERA_USAGE_BY_MONTH_SQL = f"""
SELECT maker, model, date_trunc('month', taken)::DATE AS month, count(*) AS files,
       count(DISTINCT hash) AS pictures, count(DISTINCT taken::DATE) AS days
FROM {_SHOTS} GROUP BY ALL
"""


def exif_key_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each key in the EXIF column: how often it is populated and how many camera models write it."""
    return cameras.exif_key_profile(*read(spark, location, METADATA))


EXIF_KEY_PROFILE_SQL = f"""
SELECT member.key AS exif_key, count(*) AS files,
       count(*) FILTER (member.type != 'NULL' AND member.value::VARCHAR != '""') AS filled,
       count(DISTINCT hash) AS hashes, count(DISTINCT {exif_tag_sql("Image Model")}) AS models
FROM core_metadata, LATERAL json_each({json_object_sql("exif")}) AS member GROUP BY ALL
"""


def photo_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Sessionize each camera body's photos, starting a new session after a gap of more than 30 minutes."""
    return cameras.photo_sessions(*read(spark, location, METADATA))


PHOTO_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, ifnull(epoch(taken) - epoch(lag(taken) OVER body) > 1800, true) AS opens
    FROM {_SHOTS} WHERE body_sn != '' AND taken IS NOT NULL
    WINDOW body AS (PARTITION BY body_sn, maker, model ORDER BY taken)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY body_sn, maker, model ORDER BY taken) AS session FROM marked
)
SELECT body_sn, maker, model, min(taken) AT TIME ZONE 'UTC' AS started, max(taken) AT TIME ZONE 'UTC' AS ended,
       count(*) AS files, count(DISTINCT hash) AS pictures
FROM numbered GROUP BY body_sn, maker, model, session
"""


def shutter_wear_trend(
    spark: SparkSession, location: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Estimate each camera body's shutter releases per day and project its shutter count at `as_of`."""
    return cameras.shutter_wear_trend(*read(spark, location, METADATA), as_of)


SHUTTER_WEAR_TREND_SQL = f"""
SELECT body_sn, maker, model, count(*) AS points, 86400 * regr_slope(shutter, seconds) AS per_day,
       avg(shutter) + regr_slope(shutter, seconds) * (epoch({RUN_TIME_SQL}) - avg(seconds)) AS projected_count
FROM (SELECT DISTINCT body_sn, maker, model, epoch(taken) AS seconds, shutter FROM {_SHOTS})
WHERE body_sn != '' AND seconds IS NOT NULL AND shutter IS NOT NULL
GROUP BY body_sn, maker, model HAVING max(seconds) - min(seconds) >= 86400
"""
