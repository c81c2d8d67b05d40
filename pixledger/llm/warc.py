"""Write pages as WARC records, make whole-file gzip archives seekable, and read them in parallel.

A single gzip stream is not splittable: one task must read it from the start. `normalize_archives` decompresses the
stream once, rewrites each record as its own gzip member, and writes a sidecar index of member offsets. This allows
random access to any record and lets many tasks read the same archive.

File names are deterministic across task retries, and files become visible only once fully written.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pixledger.llm.corpus import materialize_and_cleanup, shuffle_partitions
from pixledger.llm.shared_files import make_folder, open_file, publishing
from pixledger.operators.skew import salted_join
from pixledger.sources.filesystem import literal, qualify_path

RESPONSE, REVISIT = "response", "revisit"
INDEX_SUFFIX = ".idx"

# The WARC 1.1 revisit profile for a payload that has already been stored.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = "archive string, offset long, headers map<string,string>, http_headers map<string,string>, payload binary"


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, including the terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id_col: str) -> Column:
    md5_hex = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one binary WARC `record` per (page_id, url, html) row. The payload is the html, or empty if that is null.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response, and
    the rest become revisits with no payload. Duplicates of that row and rows with a null id are also responses.
    Null URLs are omitted, and line breaks in URLs are percent-encoded. Only digests are shuffled to find duplicates,
    and the join key for pages includes the page id, so a heavily duplicated payload causes no skew.
    """
    pages = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    pages = pages.withColumns(
        {"digest": sha2("payload", 256), "size": octet_length("payload")}
    )
    digests = materialize_and_cleanup(
        pages.filter(col("size") >= min_revisit_bytes).select("page_id", "digest"),
        "page-digests",
    )
    canonical_ids = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates = salted_join(
        digests,
        canonical_ids.filter("refers_to < last"),
        ["digest"],
        spread_by=["page_id"],
    )
    revisits = materialize_and_cleanup(
        duplicates.filter("refers_to < page_id").drop("last").distinct(), "revisits"
    )

    is_revisit = col("refers_to").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": col("size")},
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("refers_to")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    record = concat(
        _format_header("WARC/1.1", fields), http_header, body, lit(b"\r\n\r\n")
    )
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        record.alias("record")
    )


def write_archives(
    records: DataFrame, output_dir: str, archive_bytes: int = 2**30, level: int = 1
) -> DataFrame:
    """Eagerly write records to a new directory as whole-file gzip archives, and return their paths as `source`.

    An archive rolls over after the record that brings its uncompressed size to at least `archive_bytes`.
    """
    make_folder(output_dir := qualify_path(records.sparkSession, output_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_iter = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        for file_index, first_record in zip(count(), record_iter):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            with (
                publishing(path) as file,
                gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
            ):
                bytes_written = stream.write(first_record)
                while bytes_written < archive_bytes and (
                    record := next(record_iter, None)
                ):
                    bytes_written += stream.write(record)
            yield pa.record_batch({"source": [path]})

    return materialize_and_cleanup(
        records.mapInArrow(write_partition, "source string"), "archives"
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's start line, keyed by lowercase name. A repeated field keeps its last value."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    pairs = (line.split(":", 1) for line in lines[1:] if ":" in line)
    return {name.lower(): value.strip(" \t") for name, value in pairs}


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (header := bytearray(stream.readline(_CHUNK_BYTES))).isspace():
        continue
    if header and not header.startswith(b"WARC/"):
        raise ValueError("expected the start of a record")
    while header and not header.endswith((b"\n\r\n", b"\n\n")):
        if not (line := stream.readline(_CHUNK_BYTES)):
            raise EOFError("a header does not end")
        header += line
    return bytes(header)


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) per record. Records are framed by Content-Length, regardless of content."""
    while header := _read_next_header(stream):
        fields = _parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        remaining_bytes = int(fields["content-length"])
        parts = [compressor.compress(header)]
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise EOFError("a record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


def _normalize_archive(source: str, output_dir: str, level: int) -> pa.RecordBatch:
    archive_name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
    record_count, offset, error_message = 0, 0, None
    with (
        open_file(source) as source_file,
        publishing(f"{output_dir}/{archive_name}{INDEX_SUFFIX}") as index_file,
        publishing(f"{output_dir}/{archive_name}") as archive_file,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source_file, mode="rb"), level
            ):
                entry = {
                    "archive": archive_name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error_message = str(exc)
    report = {
        "source": [source],
        "archive": [f"{output_dir}/{archive_name}"],
        "records": [record_count],
    }
    return pa.record_batch(report | {"damage": pa.array([error_message], pa.string())})


def normalize_archives(
    sources: DataFrame, output_dir: str, level: int = 3
) -> DataFrame:
    """Eagerly rewrite and index the gzip archives listed in `source`. Return (source, archive, records, damage).

    A source may have any number of gzip members with arbitrary boundaries. One compressed record is held in memory at
    a time, with no size limit on its header or block. If a source is corrupt, the records before the corruption are
    kept and `damage` holds the error message; `validate_archive_report` raises on it. Null and duplicate paths are
    ignored.
    """
    spark = sources.sparkSession
    make_folder(output_dir := qualify_path(spark, output_dir))

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _normalize_archive(source, output_dir, level)
            for batch in batches
            for source in batch["source"].to_pylist()
        )

    paths = (
        sources.select("source")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(spark))
    )
    return materialize_and_cleanup(
        paths.mapInArrow(
            normalize_partition,
            "source string, archive string, records long, damage string",
        ),
        "archives",
    )


def validate_archive_report(report: DataFrame, expected_count: int) -> None:
    """Raise ValueError if the `normalize_archives` report shows corruption or an unexpected record count."""
    actual_count, error_message = report.agg(
        zeroifnull(F.sum("records")), F.max(concat("source", lit(": "), "damage"))
    ).first()
    if error_message or actual_count != expected_count:
        raise ValueError(
            f"the archives hold {actual_count} of {expected_count} records; {error_message or 'none is damaged'}"
        )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a directory's sidecar indexes, one row per record: (archive, offset, length, record_type, record_id, url)."""
    archive_dir = qualify_path(spark, archive_dir)
    entries = spark.read.json(
        literal(archive_dir),
        _INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
    )
    return entries.withColumn("archive", concat(lit(f"{archive_dir}/"), "archive"))


def _read_record_batch(archive_path: str, members: list[dict]) -> pa.RecordBatch:
    headers, http_headers, payloads = [], [], []
    with open_file(archive_path) as file:
        start = members[0]["offset"]
        data = memoryview(
            file.read_at(members[-1]["offset"] + members[-1]["length"] - start, start)
        )
    for member in members:
        header, block = _split_header_and_body(
            zlib.decompress(
                data[member["offset"] - start :][: member["length"]], _GZIP_WBITS
            )[:-4]
        )
        headers.append(fields := _parse_fields(header))
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header, payload = (
            _split_header_and_body(block) if is_http else (b"", block)
        )
        http_headers.append(_parse_fields(http_header))
        payloads.append(payload)
    string_map_type = pa.map_(pa.string(), pa.string())
    return pa.record_batch(
        {
            "archive": [archive_path] * len(members),
            "offset": [member["offset"] for member in members],
            "headers": pa.array(headers, string_map_type),
            "http_headers": pa.array(http_headers, string_map_type),
            "payload": payloads,
        }
    )


def _split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    header, *rest = re.split(rb"\n\r?\n", message, maxsplit=1)
    return header + b"\n", b"".join(rest)


def read_records(index: DataFrame, read_bytes: int = 2**20) -> DataFrame:
    """Read the records referenced by an index, returning (archive, offset, headers, http_headers, payload).

    Filter the index first to read a subset. Records that start in the same `read_bytes` range of an archive are
    fetched in one read. Header names are lowercase. The payload is the body for HTTP messages, else the whole block.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, members in zip(batch["archive"], batch["members"]):
                yield _read_record_batch(archive_path.as_py(), members.as_py())

    return (
        index.select(
            "archive",
            "offset",
            "length",
            floor(col("offset") / read_bytes).alias("part"),
        )
        .repartition(shuffle_partitions(index.sparkSession), "archive", "part")
        .groupBy("archive", "part")
        .agg(sort_array(collect_set(struct("offset", "length"))).alias("members"))
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )
