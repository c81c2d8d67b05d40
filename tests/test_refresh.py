"""End-to-end tests for full and incremental refresh, including a Python reference implementation and crash recovery."""

import random
from collections import Counter, defaultdict

import pytest

from pixledger import schemas
from pixledger.plans.enrich import NoCaptionConfError, set_active_caption_conf
from pixledger.plans.ingest import read_listings
from pixledger.plans.refresh import full_refresh
from pixledger.queries import refresh as queries
from pixledger.queries.subqueries import (
    LATEST_CAPTION_REPLIES,
    LATEST_METADATA_REPLIES,
    LISTING_ROWS,
    MEDIA_ROWS,
)
from pixledger.schemas import (
    CAPTIONS,
    CATALOG,
    LISTINGS,
    LOG,
    METADATA,
    SERVICE_REPLIES,
)
from pixledger.sources.services import recorded_service
from pixledger.sources.warehouse import Warehouse
from pixledger.streaming.snapshots import incremental_refresh
from pixledger.streaming.source import stream_listings
from tests.comparing import collect_as_dict, run_duckdb_query, sort_rows, rows
from tests.hardships import stopped_after
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    create_df,
    listed,
    create_listing_df,
    build_metadata_body,
    read_rows,
    write_library,
)


def build_recorded_services(replies):
    return recorded_service(replies, "metadata"), recorded_service(replies, "caption")


def collect_stored_tables(warehouse):
    tables = (*schemas.STATE_TABLES, *schemas.JOB_TABLES, *schemas.MART_TABLES)
    return {table.name: rows(warehouse[table]) for table in tables}


def refresh_in_python(location):
    """Compute the expected refresh result file by file in Python. DuckDB supplies media rows and decoded replies."""

    def fetch_rows(sql):
        return run_duckdb_query(location, sql).to_pylist()

    def index_by_path(records):
        return {record["abs_filename"]: record for record in records}

    catalog, metadata, log = (
        index_by_path(read_rows(location, table)) for table in (CATALOG, METADATA, LOG)
    )
    captioned_hashes = {row["hash"] for row in read_rows(location, CAPTIONS)}
    extracted_metadata = index_by_path(
        fetch_rows(f"FROM {LATEST_METADATA_REPLIES} WHERE outcome = 'ok'")
    )
    captionable_hashes = {
        row["hash"]
        for row in fetch_rows(
            f"FROM {LATEST_CAPTION_REPLIES} WHERE caption IS NOT NULL"
        )
    }
    media_rows = fetch_rows(f"FROM {MEDIA_ROWS}")
    removal_counts = Counter()

    for snapshot_time in sorted(
        {row["snapshot_time"] for row in fetch_rows(f"FROM {LISTING_ROWS}")}
    ):
        versions = defaultdict(list)
        for row in media_rows:
            if row["snapshot_time"] == snapshot_time:
                versions[row["abs_filename"]].append(row)
        for path in catalog.keys() - versions.keys():
            removal_counts[path] += 1
            for table in (catalog, metadata, log):
                table.pop(path, None)
        for path in versions.keys() - catalog.keys():
            if len(versions[path]) == 1:
                catalog[path], log[path] = versions[path][0], {
                    "tree_add_ts": snapshot_time
                }
        for path in (catalog.keys() - metadata.keys()) & extracted_metadata.keys():
            if catalog[path]["size"] < 10**9:
                metadata[path] = extracted_metadata[path]
                log.get(path, {})["metadata_add_ts"] = snapshot_time
        for path, row in sorted(metadata.items(), reverse=True):
            if (
                row["preview"] is not None
                and row["hash"] in captionable_hashes
                and row["hash"] not in captioned_hashes
            ):
                captioned_hashes.add(row["hash"])
                log.get(path, {})["caption_add_ts"] = snapshot_time

    output_columns = [
        (catalog, "type"),
        (catalog, "size"),
        (metadata, "hash"),
        *((log, ts_column) for ts_column in LOG.columns[1:4]),
    ]
    return [
        (
            path,
            path in catalog,
            removal_counts[path],
            *(table.get(path, {}).get(column) for table, column in output_columns),
        )
        for path in catalog.keys() | removal_counts.keys()
    ]


@pytest.mark.parametrize("library", ["sample", "awkward", "blank"])
def test_incremental_refresh_matches_python_reference(spark, request, library):
    location = request.getfixturevalue(library)
    assert rows(queries.incremental_refresh(spark, location)) == sort_rows(
        refresh_in_python(location)
    )


def test_full_refresh_recovers_from_interruption_at_every_commit(
    spark, awkward, tmp_path
):
    def run_refresh(name):
        warehouse = Warehouse(spark, tmp_path / name)
        full_refresh(
            warehouse,
            read_listings(warehouse),
            *build_recorded_services(warehouse[SERVICE_REPLIES]),
            DAY_4,
        )
        return collect_stored_tables(warehouse)

    for name in ("undisturbed", "stopped"):
        Warehouse(spark, awkward).branch(tmp_path / name)
    expected = run_refresh("undisturbed")
    # Every attempt reruns the sync, so from the third attempt onward each one advances by one commit.
    for commits in (0, 1, 2, 2, 2, 2):
        with stopped_after(commits):
            run_refresh("stopped")
    assert run_refresh("stopped") == expected
    assert run_refresh("stopped") == expected


def test_refresh_bootstraps_empty_library_and_moved_file_keeps_caption(spark, tmp_path):
    # Synthetic replies: both paths have the same content hash.
    replies = [
        (1, "metadata", "/m/a.jpg", None, DAY_1, 200, 1, build_metadata_body("h")),
        (2, "metadata", "/m/moved.jpg", None, DAY_1, 200, 1, build_metadata_body("h")),
        (3, "caption", "h", 1, DAY_1, 200, 1, '{"response": "a heron"}'),
    ]
    services = build_recorded_services(create_df(spark, SERVICE_REPLIES, replies))
    warehouse = Warehouse(spark, tmp_path / "new", create=True)

    with pytest.raises(NoCaptionConfError):
        full_refresh(
            warehouse,
            create_listing_df(spark, collection=[listed("/m/a.jpg", DAY_1)]),
            *services,
            DAY_1,
        )
    assert (warehouse[METADATA].count(), warehouse[CAPTIONS].count()) == (1, 0)
    set_active_caption_conf(warehouse, "small", "Describe.", DAY_1)
    for day, path in ((DAY_2, "/m/a.jpg"), (DAY_3, "/m/moved.jpg")):
        full_refresh(
            warehouse,
            create_listing_df(spark, collection=[listed(path, day)]),
            *services,
            day,
        )
    assert rows(warehouse[CAPTIONS]) == [("h", 1, "a heron", DAY_2)]
    assert rows(warehouse[LOG]) == [("/m/moved.jpg", DAY_3, DAY_3, None, "h")]
    assert rows(warehouse[schemas.CAPTION_HISTORY], "ts", "count") == [
        (DAY_2, 1),
        (DAY_3, 1),
    ]


def test_complete_snapshots_apply_exactly_once_in_order_regardless_of_arrival(
    spark, tmp_path
):
    def write_listing_part(part_name, collection_rows):
        listings = {table: [] for table in LISTINGS.values()} | {
            LISTINGS["collection"]: collection_rows
        }
        write_library(tmp_path / "source", listings, part_name)

    def run_refresh(complete_through=None):
        listing = stream_listings(spark, str(tmp_path / "source"), files_per_batch=1)
        warehouse = Warehouse(spark, tmp_path / "state", create=True)
        services = build_recorded_services(create_df(spark, SERVICE_REPLIES, []))
        return incremental_refresh(
            listing, warehouse, str(tmp_path / "progress"), *services, complete_through
        )

    set_active_caption_conf(
        Warehouse(spark, tmp_path / "state", create=True), "small", "Describe.", DAY_1
    )
    names_by_day = {DAY_2: "abc", DAY_3: "bcd", DAY_4: "acd"}
    *early_rows, last_row = [
        listed(f"/m/{name}.jpg", day)
        for day, names in names_by_day.items()
        for name in names
    ]
    random.Random(0).shuffle(early_rows)
    for n in range(3):
        write_listing_part(f"early {n}", early_rows[n::3])
    write_listing_part("undated", [listed("/m/undated.jpg", None)])
    with stopped_after(2):
        run_refresh(complete_through=DAY_3)
    assert run_refresh() == [DAY_2, DAY_3]

    write_listing_part(
        "rest",
        [
            last_row,
            *early_rows,
            listed("/m/older.jpg", DAY_1),
            listed("/m/straggler.jpg", DAY_3),
        ],
    )
    assert run_refresh() == []
    assert run_refresh(complete_through=DAY_4) == [DAY_4]
    assert run_refresh(complete_through=DAY_4) == []

    warehouse = Warehouse(spark, tmp_path / "state")
    added_ts_by_path = collect_as_dict(warehouse[LOG], "abs_filename", "tree_add_ts")
    assert added_ts_by_path == {"/m/a.jpg": DAY_4, "/m/c.jpg": DAY_2, "/m/d.jpg": DAY_3}
    assert rows(warehouse[schemas.DELETED_LOG], "abs_filename", "tree_del_ts") == [
        ("/m/a.jpg", DAY_3),
        ("/m/b.jpg", DAY_4),
    ]
    assert rows(warehouse[schemas.TOTAL_HISTORY], "ts", "count") == [
        (day, 3) for day in names_by_day
    ]
