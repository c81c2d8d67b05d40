"""Camera usage statistics from EXIF tags. A body is one physical camera, keyed by serial number, maker and model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from pixledger.functions import exif
from pixledger.functions.structs import expand_struct
from pixledger.functions.times import (
    instant,
    micros_between,
    period_start,
    duration_to_micros,
    utc_day,
    utc_month,
)
from pixledger.operators.contents import filter_by_catalog_zone
from pixledger.operators.skew import salted_join
from pixledger.schemas import COLLECTION
from pixledger.sources.scratch import materialize

CAMERA_BODY_KEYS = ("body_sn", "maker", "model")
SESSION_GAP = timedelta(minutes=30)

_DAY_MICROS = duration_to_micros(timedelta(days=1))


def _extract_shots(metadata: DataFrame) -> DataFrame:
    return metadata.select(
        "abs_filename", "hash", expand_struct(exif.parse_camera_tags("exif"))
    ).select(
        "abs_filename",
        "hash",
        *CAMERA_BODY_KEYS,
        exif.shutter_count(col("shutter_tag")).alias("shutter_count"),
        exif.parse_capture_time(col("capture_tag")).alias("taken"),
    )


def _get_dated_shots_with_serial(metadata: DataFrame) -> DataFrame:
    return _extract_shots(metadata).filter(
        (col("body_sn") != "") & col("taken").isNotNull()
    )


def _aggregate_by_camera_body(shots: DataFrame) -> DataFrame:
    return shots.groupBy(*CAMERA_BODY_KEYS).agg(
        count("*").alias("col_img_count"),
        F.min("shutter_count").alias("col_min_shutter_count"),
        F.max("shutter_count").alias("col_max_shutter_count"),
    )


def camera_stats(metadata: DataFrame) -> DataFrame:
    """Return the file count and shutter count range per body. Files without camera tags share one null-keyed row."""
    return _aggregate_by_camera_body(_extract_shots(metadata))


def collection_camera_stats(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return `camera_stats` for the collection zone. Tags are parsed before the join to avoid shuffling raw EXIF."""
    return _aggregate_by_camera_body(
        filter_by_catalog_zone(_extract_shots(metadata), catalog, COLLECTION)
    )


def camera_usage_by_month(metadata: DataFrame) -> DataFrame:
    """Count files, distinct pictures and active days per camera model and capture month."""
    return (
        _extract_shots(metadata)
        .select(
            "maker",
            "model",
            "hash",
            utc_month("taken").alias("month"),
            utc_day("taken").alias("day"),
        )
        .groupBy("maker", "model", "month")
        .agg(
            count("*").alias("files"),
            count_distinct("hash").alias("pictures"),
            count_distinct("day").alias("days"),
        )
    )


def exif_key_profile(metadata: DataFrame) -> DataFrame:
    """Count files, non-empty values, distinct hashes and distinct camera models per EXIF key."""
    return (
        metadata.select(
            "hash", expand_struct(struct(exif.parse_all_tags("exif").alias("tags")))
        )
        .withColumn("model", col("tags")[exif.TAGS["model"]])
        .select("hash", "model", explode("tags").alias("exif_key", "value"))
        .groupBy("exif_key")
        .agg(
            count("*").alias("files"),
            count_if(col("value") != "").alias("filled"),
            count_distinct("hash").alias("hashes"),
            count_distinct("model").alias("models"),
        )
    )


def photo_sessions(metadata: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each body's shots, starting a new session after any idle period longer than `gap`.

    A time slot of length `gap` cannot span two sessions, so the window sorts each body's slots rather than its shots,
    and the shots are then joined to their slot's session. The parsed tags are materialized because they are read twice.
    """
    shots = materialize(
        _get_dated_shots_with_serial(metadata).select(
            struct(*CAMERA_BODY_KEYS).alias("body"),
            period_start("taken", gap).alias("slot"),
            "taken",
            "hash",
            "abs_filename",
        ),
        "shots",
    )
    slot_window = Window.partitionBy("body").orderBy("slot")
    idle_micros = micros_between(lag("last").over(slot_window), "first")
    sessions = (
        shots.groupBy("body", "slot")
        .agg(F.min("taken").alias("first"), F.max("taken").alias("last"))
        .withColumn(
            "opening",
            when(
                idle_micros.isNull() | (idle_micros > duration_to_micros(gap)),
                col("first"),
            ),
        )
        .select("body", "slot", F.max("opening").over(slot_window).alias("started"))
    )
    return (
        salted_join(shots, sessions, ["body", "slot"], spread_by=["abs_filename"])
        .groupBy("body", "started")
        .agg(
            F.max("taken").alias("ended"),
            count("*").alias("files"),
            count_distinct("hash").alias("pictures"),
        )
        .select("body.*", "started", "ended", "files", "pictures")
    )


def shutter_wear_trend(metadata: DataFrame, as_of: datetime) -> DataFrame:
    """Fit a linear regression to each body's shutter counts, giving the daily rate and projected count at `as_of`.

    Bodies observed for less than a day are excluded, since a single burst is not enough to estimate a rate.
    """
    day_offset = micros_between(instant(as_of), "taken") / _DAY_MICROS
    return (
        _get_dated_shots_with_serial(metadata)
        .select(*CAMERA_BODY_KEYS, "taken", "shutter_count")
        .dropna(subset=["shutter_count"])
        .distinct()
        .groupBy(*CAMERA_BODY_KEYS)
        .agg(
            count("*").alias("points"),
            regr_slope("shutter_count", day_offset).alias("per_day"),
            regr_intercept("shutter_count", day_offset).alias("projected_count"),
            micros_between(F.min("taken"), F.max("taken")).alias("span"),
        )
        .filter(col("span") >= _DAY_MICROS)
        .drop("span")
    )
