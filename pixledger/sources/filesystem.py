"""File operations not covered by the DataFrame API, for any Hadoop-compatible filesystem."""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    filesystem, hadoop_path = locate(spark, pattern)
    sorted_matches = filesystem.globStatus(hadoop_path)
    return (
        sorted_matches[len(sorted_matches) - 1].getPath().toString()
        if sorted_matches
        else None
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if the destination exists."""
    (filesystem, src), (_, dst) = locate(spark, path), locate(spark, new_path)
    filesystem.mkdirs(dst.getParent())
    if filesystem.exists(dst) or not filesystem.rename(src, dst):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Fails if the file exists."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = locate(spark, temp_path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))
    rename(spark, temp_path, path)
