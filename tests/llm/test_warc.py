"""Round-trip tests for writing, normalizing and reading WARC archives. The pages are synthetic."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pixledger.llm import warc
from pixledger.llm.queries import ARCHIVED_PAGES_SQL, CAPTURE_TIME, archived_pages
from tests.comparing import assert_matches_sql, sort_rows, rows
from tests.llm.corpora import generate_text

SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
BODIES = [
    None,
    "",
    "é" * 50,
    "x" * 99,
    FAKE_WARC_HEADERS,
    "\n\x00😀\r\n",
    generate_text(1, 250_000),
]
URLS = [None, "", "http://example.org/a\r\nPage-ID: 5\r\n\r\n", "http://example.org/ü "]
PAGES = [(n - 4, URLS[n % 4], html) for n, html in enumerate(BODIES * 3)]


def test_sample_matches_sql(spark, sample):
    assert (
        assert_matches_sql(archived_pages(spark, sample), sample, ARCHIVED_PAGES_SQL)
        > 0
    )


@pytest.mark.parametrize("pages", [[], [*PAGES, *PAGES[:10]]])
def test_edge_case_pages_match_sql(strained, tmp_path, pages):
    pages_df = strained.createDataFrame(pages, SCHEMA).selectExpr(
        "*", "1 digest", "1 payload", "1 refers_to"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert assert_matches_sql(
        archived_pages(strained, str(tmp_path)), tmp_path, ARCHIVED_PAGES_SQL
    ) == len(pages)


def test_response_and_revisit_records_with_very_long_url(spark, tmp_path):
    pages = [
        *PAGES[:3],
        (99, "http://example.org/" + "a" * 2**21, "x" * 99),
        *PAGES[3:],
    ]
    first_id_by_payload = {}
    expected = []
    for page_id, _, html in sort_rows(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    spark.createDataFrame(pages, SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert rows(archived_pages(spark, str(tmp_path))) == expected


def test_normalization_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(None, url, html) for _, url, html in PAGES], SCHEMA
    )
    records_df = warc.build_page_records(pages_df, CAPTURE_TIME)
    sources_df = warc.write_archives(
        records_df.coalesce(1), f"{tmp_path}/whole files", archive_bytes=10**6
    )
    report = rows(warc.normalize_archives(sources_df, f"{tmp_path}/members [1]"))
    assert [row[2:] for row in report] == [(7, None)] * 3

    index_df = warc.read_index(spark, f"{tmp_path}/members [1]")
    entries = rows(index_df, "archive", "offset", "length")
    for source, archive, *_ in report:
        original, normalized = (
            Path(path.removeprefix("file:")).read_bytes() for path in (source, archive)
        )
        members = [
            zlib.decompress(normalized[start : start + size], 31)
            for name, start, size in entries
            if name == archive
        ]
        assert b"".join(members) == zlib.decompress(original, 31) and all(
            m.startswith(b"WARC/1.1\r\n") for m in members
        )

    selected_df = warc.read_records(
        index_df.filter(col("url") == URLS[3]), read_bytes=300
    )
    assert rows(selected_df, "payload") == sort_rows(
        ((html or "").encode(),) for _, url, html in PAGES if url == URLS[3]
    )


def test_handles_third_party_and_corrupt_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nCONTENT-LENGTH: 5\r\n\r\nhello\r\n\r\n"
    raw_warc = record * 3
    # The last four archives are intentionally corrupt.
    sources = [
        gzip.compress(raw_warc[:100]) + gzip.compress(raw_warc[100:]),
        b"",
        gzip.compress(raw_warc[:-7]),
    ]
    sources += [
        gzip.compress(record + b"junk\n"),
        gzip.compress(raw_warc)[:-4],
        raw_warc,
    ]
    paths = [tmp_path / f"{i}.warc.gz" for i in range(len(sources))]
    for path, content in zip(paths, sources):
        path.write_bytes(content)
    sources_df = spark.createDataFrame(
        [(None,), *((str(path),) for path in paths * 2)], "source string"
    )
    report = rows(report_df := warc.normalize_archives(sources_df, f"{tmp_path}/out"))
    for df, expected_count in ((report_df, 9), (report_df.filter("damage IS NULL"), 4)):
        with pytest.raises(ValueError, match=f"of {expected_count} records"):
            warc.validate_archive_report(df, expected_count)
    assert [count for *_, count, _ in report] == [3, 0, 2, 1, 3, 0]
    assert [error is None for *_, error in report] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    records_df = warc.read_records(warc.read_index(spark, f"{tmp_path}/out"))
    assert rows(records_df, "headers.note", "payload") == [("one two", b"hello")] * 9
