"""Check that each streaming job produces the same table regardless of micro-batch boundaries and restarts."""

import pytest

from pixledger import schemas
from pixledger.plans.enrich import set_active_caption_conf
from pixledger.plans.ingest import load_listing
from pixledger.queries import streams
from pixledger.queries.subqueries import DECODED_METADATA_REPLIES
from pixledger.schemas import CAPTIONS, CATALOG, LOG, METADATA, SERVICE_REPLIES
from pixledger.sources.services import recorded_service
from pixledger.sources.warehouse import Warehouse
from pixledger.streaming import monitors
from pixledger.streaming.sink import Sink
from pixledger.streaming.snapshots import incremental_refresh
from pixledger.streaming.source import stream_listings, stream_table
from tests.comparing import assert_matches_sql, rows
from tests.hardships import stopped_after
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_edge_case_library,
    catalogued,
    create_df,
    listed,
    build_metadata_body,
    write_library,
)


class MicroBatchFeed:
    """Feeds the edge-case library to a stream in three out-of-order micro-batches, interrupting the second."""

    def __init__(self, spark, folder, full_library_path):
        self.spark = spark
        self.folder = folder
        self.whole = full_library_path
        self.source = str(folder / "source")
        self.state = Warehouse(spark, full_library_path)

    def stream(self, table):
        return stream_table(self.spark, self.source, table, files_per_batch=1)

    def check(self, start_query, reference_sql_by_table):
        def write_part(part):
            library = {
                table: table_rows[part::3]
                for table, table_rows in make_edge_case_library().items()
            }
            write_library(self.folder / "source", library, f"part {part}")

        def run_stream():
            sink = Sink(
                Warehouse(self.spark, self.folder / "tables", create=True),
                str(self.folder / "progress"),
            )
            start_query(sink).awaitTermination()
            return sink.tables

        write_part(0)
        write_part(1)
        with stopped_after(1):
            run_stream()
        write_part(2)
        tables = run_stream()
        for table, sql in reference_sql_by_table.items():
            assert assert_matches_sql(tables[table], self.whole, sql) > 0


@pytest.fixture
def feed(spark, tmp_path, awkward, monkeypatch):
    """Return a feed with each batch applied twice, simulating a crash between the commit and Spark's checkpoint."""
    original_apply = Sink._apply
    monkeypatch.setattr(
        Sink, "_apply", lambda *args: [original_apply(*args), original_apply(*args)]
    )
    return MicroBatchFeed(spark, tmp_path, awkward)


def test_new_files(spark, feed):
    feed.check(
        lambda sink: monitors.watch_new_files(
            stream_listings(spark, feed.source, 1), feed.state[CATALOG], sink
        ),
        {schemas.UNKNOWN_FILES: streams.STREAM_NEW_FILES_SQL},
    )


def test_duplicates(feed):
    feed.check(
        lambda sink: monitors.watch_duplicates(
            feed.stream(METADATA), feed.state[CATALOG], sink
        ),
        {schemas.DUPLICATE_COUNTS: streams.STREAM_DUPLICATE_HASHES_SQL},
    )


def test_service_health(feed):
    feed.check(
        lambda sink: monitors.watch_service_health(feed.stream(SERVICE_REPLIES), sink),
        {schemas.SERVICE_HEALTH: streams.STREAM_SERVICE_HEALTH_SQL},
    )


def test_saved_search(feed):
    static_dfs = feed.state[CATALOG], feed.state[METADATA]
    feed.check(
        lambda sink: monitors.watch_saved_search(
            feed.stream(CAPTIONS), *static_dfs, "bird", sink
        ),
        {schemas.ALBUM: streams.STREAM_SAVED_SEARCH_SQL},
    )


def test_metadata_replies(feed):
    unusable_replies_sql = f"""
        SELECT DISTINCT reply_id, abs_filename, replied_at, outcome, status, body
        FROM {DECODED_METADATA_REPLIES} JOIN service_replies USING (reply_id, replied_at) WHERE outcome != 'ok'
    """
    feed.check(
        lambda sink: monitors.watch_metadata_replies(
            feed.stream(SERVICE_REPLIES), sink
        ),
        {
            schemas.REPLIED_METADATA: streams.STREAM_METADATA_UPSERT_SQL,
            schemas.UNUSABLE_REPLIES: unusable_replies_sql,
        },
    )


def test_caption_delay(feed):
    feed.check(
        lambda sink: monitors.watch_caption_delay(
            feed.stream(LOG), feed.stream(CAPTIONS), sink
        ),
        {schemas.CAPTION_DELAYS: streams.STREAM_CAPTION_DELAY_SQL},
    )


def test_streams_consume_job_output(spark, tmp_path):
    # Synthetic files and replies: each filename starts with its content hash.
    paths = ["/m/g1.jpg", "/m/g2.jpg", "/m/g3.jpg", "/m/h1.jpg"]
    replies = [
        (n, "metadata", path, None, DAY_1, 200, 1, build_metadata_body(path[3]))
        for n, path in enumerate(paths)
    ]
    replies += [
        (
            ord(content_hash),
            "caption",
            content_hash,
            1,
            DAY_1,
            200,
            1,
            '{"response": "a bird"}',
        )
        for content_hash in "gh"
    ]
    services = [
        recorded_service(create_df(spark, SERVICE_REPLIES, replies), name)
        for name in ("metadata", "caption")
    ]
    warehouse = Warehouse(spark, tmp_path / "state", create=True)
    set_active_caption_conf(warehouse, "small", "Describe.", DAY_1)
    listing = stream_listings(spark, warehouse.location)
    metadata, captions, log = (
        stream_table(spark, warehouse.location, table)
        for table in (METADATA, CAPTIONS, LOG)
    )

    def run_and_collect(table, start_query, *inputs):
        sink = Sink(
            Warehouse(spark, tmp_path / table.name, create=True),
            f"{tmp_path}/{table.name}-progress",
        )
        start_query(*inputs, sink).awaitTermination()
        return rows(sink.tables[table], *table.columns[:2])

    for day, listed_paths, copy_count in ((DAY_2, paths[:2], 2), (DAY_3, paths, 3)):
        crawl_path = f"{tmp_path}/crawl-{day.day}"
        create_df(
            spark,
            schemas.LISTINGS["collection"],
            [listed(path, day) for path in listed_paths],
        ).write.parquet(crawl_path)
        load_listing(warehouse, crawl_path, "parquet", "collection")
        unknown_files = run_and_collect(
            schemas.UNKNOWN_FILES, monitors.watch_new_files, listing, warehouse[CATALOG]
        )
        assert unknown_files == list(zip(listed_paths, [DAY_2, DAY_2, DAY_3, DAY_3]))
        assert incremental_refresh(
            listing, warehouse, f"{tmp_path}/progress", *services, day
        ) == [day]

        catalog = warehouse[CATALOG]
        path_hash_pairs = [(path, path[3]) for path in listed_paths]
        assert run_and_collect(
            schemas.DUPLICATE_COUNTS, monitors.watch_duplicates, metadata, catalog
        ) == [("g", copy_count)]
        search_args = (
            monitors.watch_saved_search,
            captions,
            catalog,
            warehouse[METADATA],
            "bird",
        )
        assert run_and_collect(schemas.ALBUM, *search_args) == path_hash_pairs
        # The third copy arrives after its content hash was captioned, so it has no delay row.
        expected_delay_rows = path_hash_pairs[:2] + path_hash_pairs[3:]
        assert (
            run_and_collect(
                schemas.CAPTION_DELAYS, monitors.watch_caption_delay, log, captions
            )
            == expected_delay_rows
        )


def test_running_album_query_reflects_latest_caption(spark, tmp_path):
    source = write_library(tmp_path / "source", {CAPTIONS: []})
    static_dfs = create_df(spark, CATALOG, [catalogued("/m/a.jpg")]), create_df(
        spark, METADATA, [("/m/a.jpg", "h", None, None)]
    )
    sink = Sink(
        Warehouse(spark, tmp_path / "tables", create=True),
        str(tmp_path / "progress"),
        "100 milliseconds",
    )
    query = monitors.watch_saved_search(
        stream_table(spark, source, CAPTIONS), *static_dfs, "Heron", sink
    )
    caption_events = [
        (DAY_2, "a heron", [("a heron",)]),
        (DAY_1, "a crane", [("a heron",)]),
        (DAY_3, "a stork", []),
    ]
    try:
        for day, caption, expected_album in caption_events:
            write_library(
                tmp_path / "source", {CAPTIONS: [("h", 1, caption, day)]}, caption
            )
            query.processAllAvailable()
            assert rows(sink.tables[schemas.ALBUM], "caption") == expected_album
    finally:
        query.stop()
