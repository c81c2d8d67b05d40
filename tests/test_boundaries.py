"""Boundary tests for reports, using synthetic rows and hand-computed expected results."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest

from pixledger import schemas
from pixledger.queries import (
    cameras,
    captions,
    duplicates,
    history,
    listings,
    quality,
    search,
    sync,
)
from pixledger.schemas import (
    CAPTIONS,
    CATALOG,
    DELETED_LOG,
    LISTINGS,
    LOG,
    METADATA,
    SERVICE_REPLIES,
)
from tests.comparing import collect_as_dict, rows
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_empty_library,
    catalogued,
    listed,
    write_library,
)

COLLECTION = LISTINGS["collection"]
TRASH = LISTINGS["trash"]
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, library, *args: query(
        spark, write_library(tmp_path, make_empty_library() | library), *args
    )


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    def make_metadata_row(time):
        tags = {
            "EXIF BodySerialNumber": "1",
            "EXIF DateTimeOriginal": f"2024:05:01 {time}",
        }
        return time, "h", json.dumps(tags), None

    sessions = run(
        cameras.photo_sessions,
        {METADATA: map(make_metadata_row, ["10:00:00", "10:30:00", "11:00:01"])},
    )
    start = datetime(2024, 5, 1, 10, tzinfo=UTC)
    later = datetime(2024, 5, 1, 11, 0, 1, tzinfo=UTC)
    assert rows(sessions, "started", "ended", "files") == [
        (start, start.replace(minute=30), 2),
        (later, later, 1),
    ]


def test_move_requires_one_to_one_signature_match(run):
    catalog = map(
        catalogued,
        [
            "/m/o/a.jpg",
            "/m/stays/a.jpg",
            "/m/o/b.jpg",
            "/m/p/b.jpg",
            "/m/o/c.jpg",
            "/m/o/d.jpg",
        ],
    )
    listing = [
        listed(f"/m/{path}.jpg", DAY_1)
        for path in ("n/a", "n/a", "stays/a", "n/b", "n/c", "q/c")
    ]
    moves = run(
        sync.pending_moves,
        {
            CATALOG: catalog,
            COLLECTION: [*listing, listed("/m/n/d.jpg", DAY_1, modified=2)],
        },
    )
    assert rows(moves) == [("/m/o/a.jpg", "/m/n/a.jpg", 10, None)]


def test_file_is_modified_if_size_mtime_or_zone_differs(run):
    a, b, c, d = paths = [f"/m/{name}.jpg" for name in "abcd"]
    listing = [
        listed(a, DAY_2),
        listed(a, DAY_1, size=1),
        listed(b, DAY_2, size=11),
        listed(c, DAY_2, modified=0),
    ]
    result = run(
        sync.modified_files,
        {
            CATALOG: map(catalogued, paths),
            COLLECTION: listing,
            TRASH: [listed(d, DAY_2)],
        },
    )
    assert rows(result, "abs_filename") == [(b,), (c,), (d,)]


def test_search_score_matches_bm25_formula(run):
    texts = {"a": "Bird, bird on a wire", "b": "blackbird", "c": ""}
    library = {
        CATALOG: map(catalogued, texts),
        METADATA: [(name, name, None, None) for name in texts],
        CAPTIONS: [(name, 1, text, DAY_1) for name, text in texts.items()],
    }
    # One of three documents contains the term, twice in five tokens. The average document length is two.
    score = math.log(1 + 2.5 / 1.5) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 5 / 2))
    assert rows(run(search.ranked_image_search, library, ["bird"])) == [
        ("a", 1, pytest.approx(score), "a")
    ]


def test_validity_interval_includes_start_and_excludes_end(run):
    active = [
        ("added", DAY_2, DAY_2, DAY_2 + TICK, "h"),
        ("added later", DAY_2 + TICK, None, None, None),
    ]
    deleted = [
        ("gone", DAY_2, DAY_1, None, None, None),
        ("gone later", DAY_2 + TICK, DAY_1, DAY_2 + TICK, DAY_2, "h"),
    ]
    df = run(history.catalog_as_of, {LOG: active, DELETED_LOG: deleted}, DAY_2)
    assert rows(df, "abs_filename", "hash", "caption_stamped") == [
        ("added", "h", False),
        ("gone later", None, True),
    ]


def test_three_failures_after_last_success_are_persistent(run):
    statuses = {
        "stuck": [200, 400, None, 500],
        "twice": [500, 399, 500, 500],
        "healed": [500, 500, 500, 200],
    }
    calls = enumerate(
        (subject, status) for subject, codes in statuses.items() for status in codes
    )
    replies = [
        (n, "metadata", subject, None, DAY_1, status, 1, None)
        for n, (subject, status) in calls
    ]
    result = run(quality.persistent_failures, {SERVICE_REPLIES: replies * 2})
    assert rows(result, "subject", "failures", "last_status") == [("stuck", 3, 500)]


def test_conf_selection_takes_effect_at_its_timestamp(run):
    caption_rows = [
        ("h", 1, "", ts) for ts in (DAY_1 - TICK, DAY_2 - TICK, DAY_2, DAY_3)
    ]
    audit = run(
        captions.caption_conf_audit,
        {CAPTIONS: caption_rows, schemas.CONF_SELECTION: [(DAY_1, 1), (DAY_2, 2)]},
    )
    assert collect_as_dict(audit, "selected_conf_id", "captions") == {
        None: 1,
        1: 1,
        2: 2,
    }


def test_churn_compares_sets_of_versions(run):
    common_rows = [
        listed(f"/m/{name}.jpg", day) for name in "ab" for day in (DAY_1, DAY_2, DAY_2)
    ]
    extra_rows = [
        listed("/m/b.jpg", DAY_2, size=11),
        listed("/m/c.jpg", DAY_1),
        listed("/m/c.jpg", DAY_2, size=0),
    ]
    churn = run(listings.snapshot_churn, {COLLECTION: common_rows + extra_rows}).filter(
        "type = 'collection'"
    )
    assert rows(churn, "appeared", "vanished", "changed", "unchanged") == [(0, 1, 1, 1)]


def test_duplicate_rows_are_not_conflicts(run):
    a = listed("/m/a.jpg", DAY_1)
    b = listed("/m/b.jpg", DAY_1)
    result = run(
        listings.listing_conflicts,
        {COLLECTION: [a, a, b, listed("/m/a.jpg", DAY_2, size=1)], TRASH: [b]},
    )
    assert rows(result, "abs_filename", "versions", "zones") == [("/m/b.jpg", 2, 2)]


def test_rejected_file_gets_first_matching_reason(run):
    sizes = {
        "/m/CaptureOne/a.xmp": 0,
        "/m/a.xmp": 0,
        "/m/.a.jpg": 0,
        "/m/.b.jpg": 5,
        "/m/c.jpg": -1,
    }
    result = run(
        listings.listing_rejects,
        {COLLECTION: [listed(path, DAY_1, size) for path, size in sizes.items()]},
    )
    assert collect_as_dict(result, "reason", "bytes") == {
        "editor_cache": 0,
        "sidecar": 0,
        "empty": 0,
        "hidden": 5,
        "media": -1,
    }


def test_sidecar_matches_image_by_name_and_folder(run):
    files = [
        listed(f"/m/{name}", DAY_1)
        for name in ("a.nef", "a.xmp", "a.nef.xmp", "A.xmp", "other/a.xmp")
    ]
    orphans = run(listings.orphan_sidecars, {COLLECTION: files})
    assert rows(orphans, "abs_filename") == [("/m/A.xmp",), ("/m/other/a.xmp",)]


def test_rollup_counts_distinct_hashes_per_directory(run):
    paths = ["/m/a.jpg", "/m/x/a.jpg", "/m/x/b.jpg"]
    library = {
        CATALOG: map(catalogued, paths),
        METADATA: [(path, "h", None, None) for path in paths[:2]],
    }
    assert rows(run(duplicates.directory_rollup, library)) == [
        ("/m", 1, 3, 1, 30, 1),
        ("/m/x", 2, 2, 2, 20, 1),
    ]


def test_copy_in_trash_does_not_count_as_backup(run):
    zones = {
        "/m/c/g": "collection",
        "/m/c/h": "collection",
        "/m/a/g": "archive",
        "/m/t/h": "trash",
    }
    library = {
        CATALOG: map(catalogued, zones, zones.values()),
        METADATA: [(p, p[-1], None, None) for p in zones],
    }
    assert rows(run(duplicates.backup_gaps, library)) == [("/m/c", 2, 1, 10)]
