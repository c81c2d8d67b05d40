"""Read media files directly, for libraries without a metadata service."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, when

from pixledger.sources.services import Service, repartition_evenly

MISSING, UNREADABLE = "missing", "unreadable"

_CHUNK_BYTES = 2**20
_STORAGE_URI_PATTERN = re.compile(r"([a-z][a-z0-9]*://[^/]*)(/.*)", re.DOTALL)


def hash_files(
    files_df: DataFrame,
    location: Column | str = "abs_filename",
    tasks: int | None = None,
) -> DataFrame:
    """Stream each file through SHA-256 on the executors and return (abs_filename, hash, n_bytes, error).

    `location` holds a path mounted on every executor, or an hdfs://, s3:// or gs:// URI. Spark's `binaryFile` source
    is unsuitable here: it skips names such as '_DSC1.NEF', fails on missing files and is limited to 2 GB per file.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache = {"": (fs.LocalFileSystem(), "")}

        def open_file(uri: str) -> pa.NativeFile:
            uri_match = _STORAGE_URI_PATTERN.fullmatch(uri)
            root, path = uri_match.groups() if uri_match else ("", uri)
            if root not in filesystem_cache:
                filesystem_cache[root] = fs.FileSystem.from_uri(f"{root}/")
            filesystem, prefix = filesystem_cache[root]
            return filesystem.open_input_stream(
                prefix.rstrip("/") + path, compression=None
            )

        def hash_file(uri: str) -> tuple[str | None, int | None, str | None]:
            sha, n_bytes = hashlib.sha256(), 0
            try:
                with open_file(uri) as stream:
                    while chunk := stream.read(_CHUNK_BYTES):
                        sha.update(chunk)
                        n_bytes += len(chunk)
            except (FileNotFoundError, NotADirectoryError):
                return None, None, MISSING
            except (OSError, pa.ArrowException):
                return None, None, UNREADABLE
            return sha.hexdigest(), n_bytes, None

        for batch in batches:
            results = [hash_file(uri) for uri in batch["location"].to_pylist()]
            string_type = batch["abs_filename"].type
            columns = [
                pa.array([row[i] for row in results], data_type)
                for i, data_type in enumerate((string_type, pa.int64(), string_type))
            ]
            yield pa.record_batch(
                [batch["abs_filename"], *columns],
                ["abs_filename", "hash", "n_bytes", "error"],
            )

    locations_df = repartition_evenly(
        files_df.select("abs_filename", location).toDF("abs_filename", "location"),
        "abs_filename",
        tasks,
    )
    return locations_df.mapInArrow(
        hash_batches, "abs_filename string, hash string, n_bytes bigint, error string"
    )


def hashing_service(tasks: int | None = None) -> Service:
    """Create a metadata service that reads files directly. It returns only hashes, enough for duplicate detection."""

    def handle_requests(requests_df: DataFrame) -> DataFrame:
        status = (
            when(col("error").isNull(), 200)
            .when(col("error") == MISSING, 404)
            .otherwise(500)
        )
        body = coalesce(
            "error",
            format_string('{"hash": "%s", "exif": null, "preview": null}', "hash"),
        )
        hashes_df = hash_files(
            requests_df.select(col("subject").alias("abs_filename")), tasks=tasks
        )
        return hashes_df.select(
            col("abs_filename").alias("subject"),
            status.alias("status"),
            body.alias("body"),
        )

    return handle_requests
