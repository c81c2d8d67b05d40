"""Tests that marts and streams driven by the change feed match a full recomputation after any table change."""

import random
import shutil
from datetime import timedelta

import pytest

from pixledger import schemas
from pixledger.operators.contents import join_catalog_metadata
from pixledger.operators.duplicates import duplicate_counts
from pixledger.operators.history import caption_delays
from pixledger.plans import enrich, repair
from pixledger.plans.changes import commit_state, start_change_feed
from pixledger.plans.marts import compact_mart_ledger, maintain_marts, refresh_marts
from pixledger.plans.previews import purge_previews
from pixledger.plans.sync import SyncOptions, sync_catalog
from pixledger.schemas import CAPTIONS, CATALOG, CHANGES, LOG, METADATA, SERVICE_REPLIES
from pixledger.sources.folders import TableDirectory
from pixledger.sources.warehouse import Warehouse, append_rows, replace_table
from pixledger.streaming.changes import (
    compact_received_changes,
    watch_album,
    watch_changes,
)
from pixledger.streaming.sink import Sink
from pixledger.streaming.source import stream_table
from tests.comparing import rows
from tests.hardships import stopped_after
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_edge_case_library,
    catalogued,
    create_df,
    listed,
    create_listing_df,
    write_library,
)

HOUR = timedelta(hours=1)


def run_random_sync(state, day):
    rng = random.Random(day.day)
    zones = {zone: [] for zone in schemas.ZONES}
    for path, size, modified, zone, *_ in make_edge_case_library()[CATALOG]:
        if zone in zones and rng.random() < 0.7:
            listed_path = f"/m/{day.day}{path}" if rng.random() < 0.2 else path
            zones[zone].append(
                listed(listed_path, day, size, modified + (rng.random() < 0.1))
            )
    sync_catalog(
        state,
        listing := create_listing_df(state.spark, **zones),
        day,
        SyncOptions(reuse_moves=True),
    )
    repair.requeue_modified_files(state, listing, day)


def copies(spark, folder):
    """Return a warehouse with three copies of one image and two of another, and a listing without the first of each.

    Of the three copies, the one with the first path is also the largest.
    """
    sizes = {
        "/m/g1.jpg": 9,
        "/m/g2.jpg": 5,
        "/m/g3.jpg": 2,
        "/m/h1.jpg": 1,
        "/m/h2.jpg": 1,
    }
    library = {
        CATALOG: [catalogued(path, size=size) for path, size in sizes.items()],
        METADATA: [(path, path[3], None, None) for path in sizes],
        LOG: [(path, DAY_1, DAY_1, None, path[3]) for path in sizes],
        CAPTIONS: [("h", 1, "a heron", DAY_1 + HOUR)],
    }
    start_change_feed(state := Warehouse(spark, write_library(folder, library)), DAY_1)
    remaining_files = [
        listed(path, DAY_2, size) for path, size in sizes.items() if "1" not in path
    ]
    return state, create_listing_df(spark, collection=remaining_files)


def consume_change_feed(spark, folder, source, files_per_batch=None):
    sink = Sink(
        Warehouse(spark, folder / "tables", create=True), str(folder / "progress")
    )
    watch_changes(
        stream_table(spark, str(source), CHANGES, files_per_batch), sink
    ).awaitTermination()
    return [
        rows(sink.tables[table])
        for table in (schemas.DUPLICATE_COUNTS, schemas.CAPTION_DELAYS)
    ]


def test_marts_and_streams_match_recomputation_after_random_syncs_and_other_jobs(
    spark, awkward, tmp_path
):
    state = Warehouse(spark, awkward).branch(tmp_path / "state")
    incremental, recomputed = (
        Warehouse(spark, tmp_path / name, create=True)
        for name in ("maintained", "recomputed")
    )

    def refresh_and_compare(day):
        maintain_marts(state, incremental, day)
        refresh_marts(state, recomputed, day)
        assert (
            rows(incremental[schemas.DUPLICATES])
            == rows(recomputed[schemas.DUPLICATES])
            != []
        )

    start_change_feed(state, DAY_1)
    run_random_sync(state, DAY_1)
    refresh_and_compare(DAY_1)
    consume_change_feed(spark, tmp_path, state.location)

    enrich.merge_recorded_replies(state, state[SERVICE_REPLIES], DAY_2)
    run_random_sync(state, DAY_2)
    repair.fill_metadata_from_copies(state)
    repair.repair_audit_log(state, DAY_2)
    commit_state(
        state, replace_table(CAPTIONS, state[CAPTIONS].filter("length(caption) > 1"))
    )
    purge_previews(state, DAY_2)
    with stopped_after(0):
        maintain_marts(state, incremental, DAY_2)
    refresh_and_compare(DAY_2)
    maintain_marts(state, incremental, DAY_2)
    for table in schemas.MART_TABLES:
        assert rows(incremental[table]) == rows(recomputed[table]) != []

    counts = duplicate_counts(
        join_catalog_metadata(state[CATALOG], state.light(METADATA))
    )
    delays = caption_delays(state[LOG], state[CAPTIONS])
    assert consume_change_feed(spark, tmp_path, state.location) == [
        rows(counts),
        rows(delays),
    ]


def test_incremental_refresh_reads_only_changes_and_mart_state(
    spark, tmp_path, monkeypatch
):
    state, listing = copies(spark, tmp_path)
    maintain_marts(state, state, DAY_1)
    version = state.version
    with monkeypatch.context() as release_patch:
        release_patch.setattr(Warehouse, "_release_feeds", lambda _: None)
        sync_catalog(state, listing, DAY_2)
    assert rows(state.announcements(CHANGES, version), "abs_filename", "sign") == [
        ("/m/g1.jpg", -1),
        ("/m/h1.jpg", -1),
    ]

    tables_read = set()
    original_read = TableDirectory.read
    monkeypatch.setattr(
        TableDirectory,
        "read",
        lambda *args: tables_read.add(args[-1].name) or original_read(*args),
    )
    maintain_marts(state, state, DAY_2)
    assert tables_read == {
        "applied_changes",
        "mart_totals",
        "mart_ledger",
        "collection_duplicates",
    }
    assert rows(state[schemas.DUPLICATES], "abs_filename", "cnt") == [
        ("/m/g2.jpg", 2),
        ("/m/g3.jpg", 2),
    ]
    assert rows(state[schemas.TOTAL_HISTORY], "ts", "count") == [(DAY_1, 5), (DAY_2, 3)]


def test_stream_handles_out_of_order_and_duplicate_changes_across_restart(
    spark, tmp_path
):
    state, listing = copies(spark, tmp_path / "state")
    sync_catalog(state, listing, DAY_2)
    commit_state(
        state,
        append_rows(
            CAPTIONS,
            create_df(
                spark, CAPTIONS, [("h", 1, "sooner", DAY_1), ("g", 1, "", DAY_3)]
            ),
        ),
    )
    snapshot, removals, captions = sorted((tmp_path / "state/feeds/changes").iterdir())

    def deliver(**commits):
        for name, commit in commits.items():
            shutil.copytree(commit, tmp_path / "mirror/feeds/changes" / name)
        return consume_change_feed(spark, tmp_path, tmp_path / "mirror")

    assert deliver(early=removals) == [[], []]
    with stopped_after(0):
        deliver(late=snapshot)
    expected = [[("g", 2, "/m/g2.jpg", 2)], [("/m/h2.jpg", "h", DAY_1, DAY_1, 0)]]
    assert deliver(again=snapshot, last=captions) == expected


def test_compacted_mart_ledger_keeps_only_live_rows_and_supports_later_refreshes(
    spark, tmp_path
):
    state, listing = copies(spark, tmp_path)
    restore_writes = [
        replace_table(table, state.light(table)) for table in (CATALOG, METADATA)
    ]
    maintain_marts(state, state, DAY_1)
    sync_catalog(state, listing, DAY_2)
    maintain_marts(state, state, DAY_2)
    assert state[schemas.MART_LEDGER].count() == 8
    compact_mart_ledger(state)
    live_rows = [("/m/g2.jpg", 1), ("/m/g3.jpg", 1), ("/m/h2.jpg", 1), (None, 1)]
    assert rows(state[schemas.MART_LEDGER], "abs_filename", "sign") == live_rows

    commit_state(state, *restore_writes)
    maintain_marts(state, state, DAY_3)
    assert (
        rows(state[schemas.DUPLICATES], "hash", "cnt")
        == [("g", 3)] * 3 + [("h", 2)] * 2
    )
    assert rows(state[schemas.MART_TOTALS].filter("caption_conf_id = 1"), "value") == [
        (2,)
    ]


def test_compacting_received_changes_stops_at_partial_commit_and_ignores_replays(
    spark, tmp_path
):
    state, listing = copies(spark, tmp_path / "state")
    sync_catalog(state, listing, DAY_2)
    feed = state.announcements(CHANGES, after=0)

    def deliver_and_compact(name, changes):
        changes.write.parquet(str(tmp_path / "mirror/feeds/changes" / name))
        result = consume_change_feed(spark, tmp_path, tmp_path / "mirror")
        compact_received_changes(state, tables := Warehouse(spark, tmp_path / "tables"))
        return result, [
            sign for (sign,) in rows(tables[schemas.RECEIVED_CHANGES], "sign")
        ]

    assert (
        deliver_and_compact("partial", feed.filter("sign > 0 OR hash = 'g'"))[1]
        == [-1] * 2 + [1] * 11
    )
    expected = [
        [("g", 2, "/m/g2.jpg", 2)],
        [("/m/h2.jpg", "h", DAY_1, DAY_1 + HOUR, 3_600_000_000)],
    ]
    assert deliver_and_compact("whole", feed) == (expected, [1] * 7)
    assert deliver_and_compact("replay", feed.filter("sign > 0")) == (expected, [1] * 7)


def test_album_reflects_file_deletes_and_caption_updates_and_deletes(spark, tmp_path):
    state, listing = copies(spark, tmp_path / "state")

    def refresh_album(term="HERON"):
        sink = Sink(
            Warehouse(spark, tmp_path / "tables", create=True),
            str(tmp_path / "progress"),
        )
        watch_album(
            stream_table(spark, state.location, CHANGES), term, sink
        ).awaitTermination()
        return [
            path[3:5] for (path,) in rows(sink.tables[schemas.ALBUM], "abs_filename")
        ]

    assert refresh_album() == ["h1", "h2"]
    sync_catalog(state, listing, DAY_2)
    new_captions = [
        ("h", 1, "a crane", DAY_2),
        ("g", 1, "two herons", DAY_2),
        ("g", 1, "reeds", DAY_2),
    ]
    commit_state(state, append_rows(CAPTIONS, create_df(spark, CAPTIONS, new_captions)))
    assert refresh_album() == ["g2", "g3"]
    commit_state(
        state,
        replace_table(
            CAPTIONS, state[CAPTIONS].filter("caption IN ('a heron', 'reeds')")
        ),
    )
    assert refresh_album() == ["h2"]
    with pytest.raises(ValueError, match="its own location"):
        refresh_album("crane")


def test_incremental_refresh_requires_change_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="no change feed"):
        maintain_marts(state := Warehouse(spark, tmp_path), state, DAY_1)
