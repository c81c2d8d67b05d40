"""Extract camera metadata from the schemaless EXIF column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, try_make_timestamp, when

from pixledger.functions.jsontext import extract_json_fields, parse_json_map

# Maps each output field to the EXIF key used by the metadata service.
TAGS = {
    "body_sn": "EXIF BodySerialNumber",
    "maker": "Image Make",
    "model": "Image Model",
    "shutter_tag": "MakerNote TotalShutterReleases",
    "capture_tag": "EXIF DateTimeOriginal",
}

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_CAPTURE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def parse_camera_tags(exif: Column | str) -> Column:
    """Parse the EXIF once into a struct with a string field per `TAGS` entry. Missing or malformed tags are null."""
    return extract_json_fields(exif, TAGS)


def parse_all_tags(exif: Column | str) -> Column:
    """Return a map of all tags to their string values, or null if the EXIF is not a JSON object."""
    return parse_json_map(exif)


def shutter_count(tag: Column) -> Column:
    """Parse the tag as a 32-bit integer. Other values that cameras write, such as '12.5' or 'n/a', become null."""
    return when(tag.rlike(_INTEGER_PATTERN), tag.try_cast("int"))


def parse_capture_time(tag: Column) -> Column:
    """Parse the tag as a UTC timestamp. Return null unless it is a valid time in exact YYYY:MM:DD HH:MM:SS format."""
    year = substring(tag, 1, 4)
    other_parts = [substring(tag, start, 2) for start in (6, 9, 12, 15, 18)]
    int_parts = [part.try_cast("int") for part in (year, *other_parts)]
    return when(
        tag.rlike(_CAPTURE_TIME_PATTERN), try_make_timestamp(*int_parts, lit("UTC"))
    )
