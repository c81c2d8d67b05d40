"""Tests for preview store writes, retention and join plans. All previews are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pixledger.plans.enrich import merge_recorded_replies
from pixledger.plans.marts import refresh_marts
from pixledger.plans.previews import purge_previews, store_previews
from pixledger.plans.sync import sync_catalog
from pixledger.schemas import (
    CATALOG,
    DUPLICATES,
    METADATA,
    PURGED_PREVIEWS,
    SERVICE_REPLIES,
)
from pixledger.sources.warehouse import Warehouse, append_rows
from tests.comparing import collect_as_dict, plan_of, rows
from tests.hardships import configured, stopped_after
from tests.libraries import (
    DAY_1,
    DAY_2,
    catalogued,
    create_df,
    listed,
    create_listing_df,
    build_metadata_body,
    write_library,
)

CONTENT_BY_PATH = {
    "/m/a.jpg": b"shared",
    "/m/b.jpg": b"shared",
    "/m/c.jpg": b"own",
    "/m/d.jpg": b"",
    "/m/e.jpg": None,
}


@pytest.fixture
def folder(tmp_path):
    location = tmp_path / "odd 'name' [1] 100%"
    metadata = [(path, "h", None, preview) for path, preview in CONTENT_BY_PATH.items()]
    write_library(
        location, {CATALOG: map(catalogued, CONTENT_BY_PATH), METADATA: metadata}
    )
    return location


def read_all_written_previews(folder):
    """Return the previews in all data files written by jobs, including uncommitted and superseded files."""
    tables = (
        pq.ParquetFile(file).read().to_pydict()
        for file in (folder / "data").rglob("*.parquet")
    )
    return sorted(
        value
        for table in tables
        for value in table.get("preview", [])
        if isinstance(value, bytes)
    )


def get_previews_by_path(warehouse):
    return collect_as_dict(warehouse[METADATA], "abs_filename", "preview")


def remove(warehouse, removed_path):
    listing = create_listing_df(
        warehouse.spark,
        collection=[
            listed(path, DAY_1) for path in CONTENT_BY_PATH if path != removed_path
        ],
    )
    sync_catalog(warehouse, listing, DAY_1)


def reply(warehouse, previews):
    bodies = {
        path: build_metadata_body("h", None, preview)
        for path, preview in previews.items()
    }
    replies = [
        (1, "metadata", path, None, DAY_1, 200, 1, body)
        for path, body in bodies.items()
    ]
    merge_recorded_replies(
        warehouse, create_df(warehouse.spark, SERVICE_REPLIES, replies), DAY_1
    )


def test_jobs_on_source_tables_write_only_new_previews(spark, folder):
    warehouse = Warehouse(spark, folder)
    remove(warehouse, "/m/a.jpg")
    refresh_marts(warehouse, warehouse, DAY_1, [DUPLICATES])
    assert read_all_written_previews(folder) == []
    assert (
        collect_as_dict(warehouse[DUPLICATES], "abs_filename", "preview")
        == get_previews_by_path(warehouse)
        == dict(list(CONTENT_BY_PATH.items())[1:])
    )

    reply(warehouse, {"/m/d.jpg": b"new", "/m/e.jpg": b"new"})
    assert read_all_written_previews(folder) == [b"new"]
    assert list(get_previews_by_path(Warehouse(spark, folder)).values()) == [
        b"shared",
        b"own",
        b"new",
        b"new",
    ]


def test_store_previews_deduplicates_and_removes_dependency_on_source_table(
    spark, folder
):
    warehouse = Warehouse(spark, folder)
    for _ in range(2):
        store_previews(warehouse)
    (folder / f"{METADATA.name}.parquet" / "all.parquet").write_text(
        "made up, and no Parquet"
    )
    updated_previews = {"/m/a.jpg": b"own", "/m/e.jpg": b"new"}
    reply(warehouse, updated_previews)
    assert read_all_written_previews(folder) == [b"", b"new", b"own", b"shared"]
    assert (
        get_previews_by_path(Warehouse(spark, folder))
        == CONTENT_BY_PATH | updated_previews
    )


def test_interrupted_jobs_lose_no_previews_and_purge_removes_only_orphans(
    spark, folder
):
    for commits in (0, 1):
        with stopped_after(commits):
            store_previews(Warehouse(spark, folder))
    warehouse = Warehouse(spark, folder)
    store_previews(warehouse)
    for job in (
        lambda: reply(warehouse, {"/m/e.jpg": b"left behind"}),
        lambda: purge_previews(warehouse, DAY_1),
    ):
        with stopped_after(0):
            job()
    assert get_previews_by_path(Warehouse(spark, folder)) == CONTENT_BY_PATH

    refresh_marts(warehouse, warehouse, DAY_1, [DUPLICATES])
    remove(warehouse, "/m/c.jpg")
    assert rows(purge_previews(warehouse, DAY_1)) == [
        (hashlib.sha256(b"left behind").hexdigest(), 11)
    ]
    refresh_marts(warehouse, warehouse, DAY_2, [DUPLICATES])
    purge_previews(warehouse, DAY_2)
    assert rows(warehouse[PURGED_PREVIEWS], "run_ts", "preview_bytes") == [
        (DAY_1, 11),
        (DAY_2, 3),
    ]
    assert rows(warehouse.previews.stored(), "preview") == [(b"",), (b"shared",)]


def test_branch_does_not_write_to_origin_preview_store(spark, folder, tmp_path):
    store_previews(origin := Warehouse(spark, folder))
    branch = origin.branch(tmp_path / "branch")
    updated_previews = {"/m/d.jpg": b"own", "/m/e.jpg": b"new"}
    reply(branch, updated_previews)
    assert (
        len(read_all_written_previews(folder)),
        read_all_written_previews(tmp_path / "branch"),
    ) == (3, [b"new"])
    assert get_previews_by_path(branch) == CONTENT_BY_PATH | updated_previews


@pytest.mark.parametrize("partitions", ["2", "4", "9"])
def test_fetch_shuffles_only_requested_previews_for_any_partition_count(
    strained, tmp_path, partitions
):
    metadata_rows = [
        (f"{n:03}", "h", None, f"preview {n if n % 3 else 0}".encode())
        for n in range(300)
    ]
    warehouse = Warehouse(strained, tmp_path)
    for batch in (metadata_rows[:200], metadata_rows[200:]):
        warehouse.commit(append_rows(METADATA, create_df(strained, METADATA, batch)))
    with configured(strained, {"spark.sql.shuffle.partitions": partitions}):
        fetched_df = warehouse.previews.fetch(
            warehouse.light(METADATA).filter(col("abs_filename").between("190", "229"))
        )
        plan_tree = plan_of(fetched_df).partition("\n\n")[0]
        assert rows(fetched_df) == metadata_rows[190:230]
    assert re.search(
        r"ShuffledHashJoin LeftSemi.*\n(.*Filter.*\n)?.*Scan parquet .*previews",
        plan_tree,
    )


def test_fetch_prunes_unneeded_buckets(spark, tmp_path):
    previews_by_path = {f"/m/{n}.jpg": bytes([n]) for n in range(60)}
    location = write_library(
        tmp_path,
        {
            METADATA: [
                (path, "h", None, preview) for path, preview in previews_by_path.items()
            ]
        },
    )
    store_previews(warehouse := Warehouse(spark, location))
    assert (
        collect_as_dict(
            warehouse.previews.fetch(warehouse.light(METADATA)),
            "abs_filename",
            "preview",
        )
        == previews_by_path
    )

    files = list((tmp_path / "data/previews").rglob("*.parquet"))
    other_files = [
        file
        for file in files
        if previews_by_path["/m/7.jpg"]
        not in pq.read_table(file)["preview"].to_pylist()
    ]
    assert len(other_files) == len(files) - 1 > 0
    for file in other_files:
        file.write_bytes(b"damaged on purpose, so that opening the file fails")
    fetched_df = warehouse.previews.fetch(
        warehouse.light(METADATA).filter("abs_filename = '/m/7.jpg'")
    )
    assert rows(fetched_df, "preview") == [(previews_by_path["/m/7.jpg"],)]
    assert rows(warehouse.previews.fetch(warehouse.light(METADATA).limit(0))) == []
