"""Tests for the sync job across multiple runs and with incomplete, conflicting or malformed input."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.plans.ingest import read_listings
from pixledger.plans.sync import SyncOptions, sync_catalog
from pixledger.schemas import (
    CATALOG,
    DELETED_LOG,
    LISTINGS,
    LOG,
    MALFORMED_LISTING_ROWS,
    METADATA,
    SYNC_JOURNAL,
    SYNC_QUARANTINE,
)
from pixledger.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    catalogued,
    create_df,
    listed,
    create_listing_df,
    write_library,
)

OUTPUT_TABLES = (CATALOG, METADATA, LOG, DELETED_LOG, SYNC_JOURNAL, SYNC_QUARANTINE)
MEDIA = ["/m/a.jpg", "/m/a.JPG", "/m/b.mov"]
NO_MEDIA = ["/m/.a.jpg", "/m/a.txt"]


def sync(state, day, *paths, **options):
    listing_df = create_listing_df(
        state.spark, collection=[listed(path, day) for path in paths]
    )
    sync_catalog(state, listing_df, day, SyncOptions(**options))


def test_sync_is_idempotent(spark, awkward, tmp_path):
    state = Warehouse(spark, awkward).branch(tmp_path)
    sync_catalog(state, read_listings(state), DAY_4)
    first_run_rows = [rows(state[table]) for table in OUTPUT_TABLES]
    sync_catalog(state, read_listings(state), DAY_4)
    assert all(first_run_rows)
    assert [rows(state[table]) for table in OUTPUT_TABLES] == first_run_rows


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    snapshots=st.tuples(*[st.lists(st.sampled_from(MEDIA + NO_MEDIA), min_size=2)] * 2)
)
def test_catalog_and_log_match_listed_media_with_no_orphaned_metadata(
    spark, tmp_path_factory, snapshots
):
    library = {
        CATALOG: map(catalogued, MEDIA),
        LOG: [(path, DAY_1, None, None, None) for path in MEDIA],
        METADATA: [(path, "h", None, None) for path in MEDIA],
    }
    state = Warehouse(spark, write_library(tmp_path_factory.mktemp("state"), library))
    for day, paths in zip((DAY_2, DAY_3), snapshots):
        sync(state, day, *paths)
    catalog, log, metadata = (
        [path for (path,) in rows(state[table], "abs_filename")] for table in library
    )
    assert catalog == log == sorted(set(MEDIA).intersection(snapshots[-1]))
    assert metadata == sorted(set(MEDIA).intersection(*snapshots))


def test_path_removed_twice_has_two_deleted_log_records(spark, tmp_path):
    state = Warehouse(spark, tmp_path)
    for day, path in (
        (DAY_1, "/m/a.jpg"),
        (DAY_2, "/m/b.jpg"),
        (DAY_3, "/m/a.jpg"),
        (DAY_4, "/m/b.jpg"),
    ):
        sync(state, day, path, "/m/steady.jpg")
    expected_deletions = [
        ("/m/a.jpg", DAY_1, DAY_2),
        ("/m/a.jpg", DAY_3, DAY_4),
        ("/m/b.jpg", DAY_2, DAY_3),
    ]
    assert (
        rows(state[DELETED_LOG], "abs_filename", "tree_add_ts", "tree_del_ts")
        == expected_deletions
    )
    assert rows(state[LOG], "abs_filename", "tree_add_ts") == [
        ("/m/b.jpg", DAY_4),
        ("/m/steady.jpg", DAY_1),
    ]
    assert rows(state[CATALOG]) == [catalogued("/m/b.jpg"), catalogued("/m/steady.jpg")]


def test_conflicting_listings_quarantine_new_path_and_leave_existing_path_unchanged(
    spark, tmp_path
):
    state = Warehouse(
        spark, write_library(tmp_path, {CATALOG: [catalogued("/m/known.jpg", size=3)]})
    )
    listing_rows = [listed("/m/known.jpg", DAY_1), listed("/m/new.jpg", DAY_1)]
    sync_catalog(
        state,
        create_listing_df(spark, collection=listing_rows * 2, trash=listing_rows),
        DAY_1,
    )
    assert rows(state[CATALOG]) == [catalogued("/m/known.jpg", size=3)]
    assert rows(state[SYNC_QUARANTINE]) == [
        ("collection", *listing_rows[1]),
        ("trash", *listing_rows[1]),
    ]


def test_ignores_stale_snapshot_and_applies_amended_snapshot(spark, tmp_path):
    state = Warehouse(spark, tmp_path)
    sync(state, DAY_2, "/m/a.jpg")
    sync(state, DAY_1, "/m/old.jpg")
    sync(state, DAY_2, "/m/a.jpg", "/m/late.jpg")
    assert rows(state[SYNC_JOURNAL], "abs_filename", "action") == [
        ("/m/a.jpg", "added"),
        ("/m/late.jpg", "added"),
    ]


def test_skips_deletes_for_root_exceeding_configured_deletion_threshold(
    spark, tmp_path, caplog
):
    offline_rows = [
        (f"/disk/{n}.jpg", 1, 1, "trash", "/disk", f"{n}.jpg") for n in range(3)
    ]
    state = Warehouse(
        spark,
        write_library(
            tmp_path,
            {CATALOG: [*offline_rows, *map(catalogued, ["/m/a.jpg", "/m/b.jpg"])]},
        ),
    )
    sync(state, DAY_1, "/disk/0.jpg", "/m/a.jpg", "/m/new.jpg", alarm_share=0.5)
    assert rows(state[SYNC_JOURNAL], "abs_filename", "action") == [
        ("/m/b.jpg", "removed"),
        ("/m/new.jpg", "added"),
    ]
    assert "1 library roots, most of them under /disk" in caplog.text


def test_empty_listing_clears_catalog_without_blocking_corrected_listing(
    spark, tmp_path
):
    state = Warehouse(
        spark, write_library(tmp_path, {CATALOG: [catalogued("/m/a.jpg")]})
    )
    sync(state, DAY_2)
    assert state[CATALOG].isEmpty()
    sync(state, DAY_1, "/m/a.jpg")
    assert rows(state[CATALOG]) == [catalogued("/m/a.jpg")]


def test_retains_path_with_malformed_record_in_current_snapshot_only_when_enabled(
    spark, tmp_path
):
    snapshot_days = {"a": DAY_2, "b": DAY_1, "new": DAY_2, "ok": DAY_2}
    malformed_rows = [
        ("trash", *listed(f"/m/{name}.jpg", day, size=None), None, "file")
        for name, day in snapshot_days.items()
    ]
    library = {
        CATALOG: map(catalogued, ["/m/a.jpg", "/m/b.jpg"]),
        MALFORMED_LISTING_ROWS: malformed_rows,
    }
    state = Warehouse(spark, write_library(tmp_path, library))
    sync(state, DAY_2, "/m/ok.jpg", spare_malformed=True)
    assert rows(state[CATALOG]) == [catalogued("/m/a.jpg"), catalogued("/m/ok.jpg")]
    sync(state, DAY_2, "/m/ok.jpg")
    assert rows(state[CATALOG]) == [catalogued("/m/ok.jpg")]


def test_syncs_zone_partitioned_catalog_and_writes_no_data_when_unchanged(
    spark, tmp_path
):
    existing_rows = [catalogued("/m/a.jpg"), catalogued("/m/b.jpg", "trash")]
    create_df(spark, CATALOG, existing_rows).write.partitionBy("type").parquet(
        f"{tmp_path}/{CATALOG.name}.parquet"
    )
    state = Warehouse(spark, tmp_path)
    sync(state, DAY_1, "/m/a.jpg", "/m/b.jpg")
    assert not (tmp_path / "data").exists()
    sync(state, DAY_2, "/m/a.jpg", "/m/b.jpg", "/m/c.jpg")
    assert (
        rows(state[CATALOG]) == [*existing_rows, catalogued("/m/c.jpg")]
        and METADATA not in state
    )
    sync(state, DAY_3, "/m/b.jpg")
    assert rows(state[CATALOG]) == existing_rows[1:]


def test_missing_listing_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tree_trash"):
        read_listings(
            Warehouse(
                spark,
                write_library(
                    tmp_path, {LISTINGS["collection"]: [], LISTINGS["archive"]: []}
                ),
            )
        )
