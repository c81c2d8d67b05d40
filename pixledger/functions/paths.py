"""Extract file path components. Paths are never trimmed or normalized, and '/' is the only separator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    coalesce,
    contains,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)


def _substring_before_last(path: Column | str, separator: str) -> Column:
    return substring(
        path, 1, length(path) - length(substring_index(path, separator, -1)) - 1
    )


def file_name(path: Column | str) -> Column:
    """Return the substring after the last '/', or the full path if there is none."""
    return substring_index(path, "/", -1)


def parent_directory(path: Column | str) -> Column:
    """Return the substring before the last '/', or an empty string if there is none."""
    return _substring_before_last(path, "/")


def stem(path: Column | str) -> Column:
    """Return the path without its file extension, or null if the file name has no dot."""
    return when(file_name(path).contains("."), _substring_before_last(path, "."))


def suffix(path: Column | str) -> Column:
    """Return the substring after the last dot, or the full path if there is none. The result may contain slashes."""
    return substring_index(path, ".", -1)


def file_type(path: Column | str) -> Column:
    """Return the marts' file type grouping key: the case-preserved suffix, or the full path if the suffix is empty."""
    return coalesce(nullif(suffix(path), lit("")), path)


def extension(path: Column | str) -> Column:
    """Return the lowercase file extension, or an empty string if the file name has no dot."""
    return when(file_name(path).contains("."), lower(suffix(path))).otherwise("")


def has_extension(path: Column | str, extensions: Sequence[str]) -> Column:
    """Return whether the path ends with a dot followed by one of the extensions, ignoring case."""
    return contains(path, lit(".")) & lower(suffix(path)).isin(
        [ext.lower() for ext in extensions]
    )


def piece(path: Column | str, position: int) -> Column:
    """Return the path segment at a 1-based position, or null if out of range. Segment 1 of an absolute path is empty."""
    return try_element_at(split(path, "/", position + 1), lit(position))


def ancestor_directories(directory: Column | str) -> Column:
    """Return an array of the directory and its ancestors, outermost first, excluding the root's empty name."""
    levels = sequence(lit(1), depth(directory) + 1)
    prefixes = transform(
        levels, lambda n: call_function("substring_index", directory, lit("/"), n)
    )
    return array_remove(prefixes, "")


def depth(path: Column | str) -> Column:
    """Count the '/' separators in the path."""
    return octet_length(path) - octet_length(replace(path, lit("/")))
