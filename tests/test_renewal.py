"""Requeuing a few files must not copy the catalog to scratch space or shuffle a table. Paths are synthetic."""

from pixledger.plans.changes import read_changes_since, start_change_feed
from pixledger.plans.repair import requeue_modified_files
from pixledger.schemas import CATALOG, CHANGES, LOG, METADATA
from pixledger.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.hardships import shuffled_joins
from tests.libraries import (
    DAY_1,
    DAY_2,
    catalogued,
    listed,
    create_listing_df,
    write_library,
)


def test_requeue_with_change_feed_avoids_table_shuffles_and_preserves_duplicates(
    spark, tmp_path
):
    a, b, c = paths = ["/m/a.jpg", "/m/b.jpg", "/m/c.jpg"]
    library = {
        CATALOG: [
            catalogued(path, size=size)
            for path, size in ((a, 1), (a, 1), (a, 2), (b, 1), (c, 1))
        ],
        METADATA: [(path, "x", None, None) for path in paths],
        LOG: [(path, DAY_1, DAY_1, None, "x") for path in paths],
    }
    start_change_feed(
        warehouse := Warehouse(spark, write_library(tmp_path, library)), DAY_1
    )
    start_version = warehouse.version
    listing = create_listing_df(
        spark, collection=[listed(a, DAY_2, 2), listed(b, DAY_2, 1)]
    )
    with shuffled_joins(spark) as joins:
        actions = requeue_modified_files(warehouse, listing, DAY_2)
    assert joins == {table.name: {False} for table in (CATALOG, METADATA, LOG, CHANGES)}
    assert rows(actions) == [
        (a, "renewed"),
        (a, "renewed"),
        (a, "unchanged"),
        (b, "unchanged"),
        (c, "unlisted"),
    ]
    assert rows(warehouse[CATALOG], "abs_filename", "size") == [
        (a, 2),
        (a, 2),
        (a, 2),
        (b, 1),
        (c, 1),
    ]
    assert rows(
        read_changes_since(warehouse, start_version), "sign", "abs_filename", "hash"
    ) == [(-1, a, "x"), (1, a, None)]
