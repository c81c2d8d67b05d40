"""Tests on a synthetic nine-file library with hand-computed expected results."""

import json

import pytest

from pixledger import schemas
from pixledger.operators import captions, metadata
from pixledger.operators.quality import constraint_violations
from pixledger.plans.enrich import get_active_caption_conf
from pixledger.plans.ingest import read_listings
from pixledger.plans.marts import refresh_marts
from pixledger.plans.sync import sync_catalog
from pixledger.plans.views import build_report_views, run_sql
from pixledger.queries.reports import image_search
from pixledger.schemas import CAPTIONS, CATALOG, LISTINGS, METADATA
from pixledger.sources.warehouse import Warehouse
from tests.comparing import collect_as_dict, sort_rows, rows
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    catalogued,
    create_df,
    listed,
    write_library,
)


def build_exif_json(shutter_count):
    tags = {"EXIF BodySerialNumber": "SN1", "Image Make": "Make1", "Image Model": "M1"}
    return json.dumps(tags | {"MakerNote TotalShutterReleases": str(shutter_count)})


A, B, BIRD, VIDEO, LOOSE, NEW, GONE = (
    f"/m/photos/collection/{name}"
    for name in (
        "01/a.JPG",
        "01/b.jpg",
        "Птицы/_DSC1.NEF",
        "02/v.MOV",
        "c.png",
        "02/new.HEIC",
        "01/gone.txt",
    )
)
ARCHIVED = "/m/photos/archive/old/a.JPG"
TRASHED = "/m/photos/trash/x.gif"
NON_MEDIA_PATHS = [
    "/m/captureone/p.jpg",
    "/m/a.xmp",
    "/m/.thumbs/t.jpg",
    "/m/tree.csv",
    "/m/clip.avi",
]


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    """Return the warehouse after a sync that adds NEW and removes GONE, followed by one mart refresh."""
    catalog_rows = [catalogued(path) for path in (A, B, BIRD, LOOSE, GONE)]
    catalog_rows += [
        catalogued(VIDEO, size=10**9),
        catalogued(ARCHIVED, "archive"),
        catalogued(TRASHED, "trash"),
    ]
    collection_rows = [
        listed(path, DAY_3)
        for path in (A, B, BIRD, VIDEO, LOOSE, NEW, NEW, *NON_MEDIA_PATHS)
    ]
    library = {
        LISTINGS["collection"]: [
            *collection_rows,
            listed("/m/zero.jpg", DAY_3, size=0),
        ],
        LISTINGS["archive"]: [listed(ARCHIVED, DAY_3)],
        LISTINGS["trash"]: [listed(TRASHED, DAY_3)],
        CATALOG: catalog_rows,
        schemas.LOG: [(row[0], DAY_1, None, None, None) for row in catalog_rows],
        METADATA: [
            (A, "h1", build_exif_json(100), bytes(128)),
            (B, "h1", build_exif_json(250), bytes(100)),
            (ARCHIVED, "h1", build_exif_json(900), bytes(99)),
            (BIRD, "h2", "{}", bytes(128)),
            (LOOSE, "h3", None, None),
            (TRASHED, "h4", None, bytes(128)),
            (GONE, "h5", None, None),
        ],
        CAPTIONS: [
            ("h1", 1, "a dog", DAY_1),
            ("h1", 2, "A Blackbird", DAY_2),
            ("h5", 1, "a note", DAY_1),
        ],
        schemas.CAPTION_CONF: [(1, "m1", "p1"), (2, "m2", "p2")],
        schemas.CONF_SELECTION: [(DAY_1, 2), (DAY_2, 1)],
        schemas.EXTENSION_HISTORY: [
            (DAY_1, "txt", 3),
            (DAY_2, "txt", 1),
            (DAY_2, "JPG", 2),
        ],
    }
    warehouse = Warehouse(
        spark, write_library(tmp_path_factory.mktemp("small"), library)
    )
    sync_catalog(warehouse, read_listings(warehouse), DAY_3)
    refresh_marts(warehouse, warehouse, DAY_3)
    return warehouse


def test_sync_adds_and_removes_files_and_retains_captions(state):
    assert rows(state[schemas.SYNC_JOURNAL]) == [
        (DAY_3, GONE, "removed"),
        (DAY_3, NEW, "added"),
    ]
    assert rows(state[schemas.DELETED_LOG]) == [(GONE, DAY_3, DAY_1, None, None, None)]
    assert ("h5",) not in rows(state[METADATA], "hash")
    assert ("h5",) in rows(state[CAPTIONS], "hash")


def test_backlogs(state):
    assert rows(
        metadata.metadata_backlog(state[CATALOG], state[METADATA]), "abs_filename"
    ) == [(NEW,)]
    backlog = captions.caption_backlog(state[METADATA], state[CAPTIONS])
    assert collect_as_dict(backlog, "hash", "abs_filename") == {
        "h2": BIRD,
        "h4": TRASHED,
    }


def test_active_caption_conf_is_latest_selection_not_highest_id(state):
    assert get_active_caption_conf(state) == captions.CaptionConf(1, "m1", "p1")


def test_latest_caption_per_hash_or_per_timestamp(state):
    assert collect_as_dict(
        captions.latest_caption(state[CAPTIONS]), "hash", "caption"
    ) == {"h1": "A Blackbird", "h5": "a note"}
    assert captions.latest_caption(state[CAPTIONS], per_timestamp=True).count() == 3


def test_marts(state):
    assert rows(state[schemas.COVERAGE_HISTORY]) == [
        (DAY_3, 1, 6, 1, 8, 6 / 7, 6, 2, 3, 1)
    ]
    extension_counts = {
        file_type: count
        for ts, file_type, count in rows(state[schemas.EXTENSION_HISTORY])
        if ts == DAY_3
    }
    assert extension_counts == {"JPG": 2} | dict.fromkeys(
        ["jpg", "NEF", "MOV", "png", "gif", "HEIC"], 1
    )
    assert collect_as_dict(state[schemas.TOTAL_HISTORY], "type", "count") == {
        "collection": 6,
        "archive": 1,
        "trash": 1,
    }
    assert collect_as_dict(state[schemas.PREVIEW_HISTORY], "type", "count") == {
        "collection": 3,
        "archive": 1,
        "trash": 1,
    }
    expected_caption_counts = [
        ("archive", "m1", 1),
        ("archive", "m2", 1),
        ("collection", "m1", 2),
        ("collection", "m2", 2),
    ]
    assert (
        rows(state[schemas.CAPTION_HISTORY], "type", "model", "count")
        == expected_caption_counts
    )
    assert collect_as_dict(state[schemas.DUPLICATES], "abs_filename", "cnt") == {
        A: 2,
        B: 2,
        ARCHIVED: 2,
    }


def test_refresh_marts_is_idempotent_per_run_time(spark, state, tmp_path):
    state.branch(tmp_path)
    for run_time in (DAY_3, DAY_4, DAY_4, DAY_3):
        refresh_marts(state, Warehouse(spark, tmp_path), run_time)
    marts = Warehouse(spark, tmp_path)
    assert collect_as_dict(
        marts[schemas.TOTAL_HISTORY].groupBy("ts").count(), "ts", "count"
    ) == {DAY_3: 3, DAY_4: 3}
    assert marts[schemas.EXTENSION_HISTORY].count() == 3 + 2 * 7
    assert marts[schemas.DUPLICATES].count() == 3


def test_reports(state):
    views = build_report_views(state)
    null_camera_tags = (None, None, None)
    assert rows(views["camera_stats"]) == [
        ("SN1", "Make1", "M1", 3, 100, 900),
        (*null_camera_tags, 3, None, None),
    ]
    assert rows(views["collection_camera_stats"]) == [
        ("SN1", "Make1", "M1", 2, 100, 250),
        (*null_camera_tags, 2, None, None),
    ]
    expected_directories = [
        ("01", [A, B], 2),
        ("02", [NEW, VIDEO], 2),
        ("c.png", [LOOSE], 1),
        ("Птицы", [BIRD], 1),
    ]
    assert views["directories_by_count"].collect() == expected_directories
    expected_captions = {
        A: "A Blackbird",
        B: "A Blackbird",
        BIRD: None,
        LOOSE: None,
        NEW: None,
    }
    assert (
        collect_as_dict(views["collection_images"], "abs_filename", "latest_caption")
        == expected_captions
    )
    assert rows(views["image_search"], "abs_filename") == [(A,), (B,), (BIRD,)]
    assert rows(views["collection_missing_caption"], "hash") == [("h2",)]
    assert rows(views["collection_no_preview"]) == [(LOOSE, "png", None)]
    assert rows(views["collection_videos"], "short_filename", "directory") == [
        ("v.MOV", "/m/photos/collection/02")
    ]
    assert views["unexpected_file_types"].drop("last_seen").collect() == [
        ("txt", 1, [])
    ]


def test_search_accepts_custom_terms_and_ignores_older_captions(spark, state):
    assert rows(
        image_search(spark, state.location, "dog", "C.PNG"), "abs_filename"
    ) == [(LOOSE,)]


def test_run_sql_binds_parameters_instead_of_interpolating(state):
    sql = "SELECT abs_filename, size FROM collection_videos JOIN core_tree USING (abs_filename) WHERE type = :zone"
    assert rows(run_sql(state, sql, {"zone": "collection"})) == [(VIDEO, 10**9)]
    assert rows(run_sql(state, sql, {"zone": "x' OR 'a' = 'a"})) == []
    assert rows(
        run_sql(state, "SELECT model FROM current_caption_conf WHERE id = ?", [1])
    ) == [("m1",)]


@pytest.mark.parametrize(
    ("waiting", "has_more"), [(99, False), (100, True), (101, True)]
)
def test_metadata_backlog_page_sets_has_more_when_full(spark, waiting, has_more):
    backlog = create_df(
        spark, CATALOG, [catalogued(f"/m/{n:03}") for n in range(waiting)]
    )
    expected = [(f"/m/{n:03}", has_more) for n in range(waiting)][-100:]
    assert rows(metadata.metadata_backlog_page(backlog)) == sort_rows(expected)


@pytest.mark.parametrize(("copies", "has_more"), [(4, False), (5, True)])
def test_caption_backlog_page_counts_files_with_previews(spark, copies, has_more):
    metadata_rows = [(f"/m/{n}", "h", None, bytes(n)) for n in range(copies)] + [
        ("/m/z", "h", None, None)
    ]
    page = captions.caption_backlog_page(
        create_df(spark, METADATA, metadata_rows), create_df(spark, CAPTIONS, [])
    )
    assert rows(page) == [("h", bytes(copies - 1), f"/m/{copies - 1}", has_more)]


def test_counts_every_constraint_violation_type(spark):
    rows_by_table = {
        CATALOG: [
            catalogued("a"),
            catalogued("a"),
            catalogued("a", size=None),
            (None, *catalogued("")[1:]),
        ],
        METADATA: [
            ("a", None, None, None),
            ("b", "h", None, None),
            ("b", "h", None, None),
            (None, "h", None, None),
        ],
        CAPTIONS: [("h", 1, "x", DAY_1), ("h", 2, None, DAY_1), ("h", 2, "x", DAY_2)],
        schemas.CAPTION_CONF: [(1, "m", "p"), (1, None, None)],
        schemas.CONF_SELECTION: [(DAY_1, 1), (DAY_1, None)],
        schemas.LOG: [("c", DAY_1, None, None, None), ("c", None, None, None, None)],
        schemas.DELETED_LOG: [
            ("a", day, None, None, None, None) for day in (DAY_1, DAY_1, DAY_2)
        ],
    }
    violations_df = constraint_violations(
        {
            table: create_df(spark, table, rows_by_table[table])
            for table in rows_by_table
        }
    )
    rules = ["repeated_key", "null_value", "orphan", "not_logged"]
    assert rows(violations_df.groupBy("table_name").pivot("rule", rules).sum()) == [
        ("caption_conf", 1, 1, None, None),
        ("caption_conf_selection", 1, 1, 1, None),
        ("core_caption", 1, 1, 2, None),
        ("core_deleted_log", 1, 3, None, None),
        ("core_log", 1, 1, 2, None),
        ("core_metadata", 1, 2, 3, None),
        ("core_tree", 2, 2, None, 4),
    ]
