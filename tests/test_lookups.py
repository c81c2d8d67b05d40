"""Tests that a run changing few paths rewrites tables without shuffling them. Paths and responses are synthetic."""

from pixledger.operators import lookups
from pixledger.plans.ingest import read_listings
from pixledger.plans.refresh import Stages, full_refresh
from pixledger.queries.inputs import RUN_TIME, build_replay_services
from pixledger.schemas import CATALOG, DELETED_LOG, LOG, METADATA
from pixledger.sources.warehouse import Warehouse
from tests.comparing import rows, get_hash_shuffles
from tests.hardships import configured, shuffled_joins


def test_refresh_updates_tables_without_shuffle_joins(spark, awkward, tmp_path):
    state = Warehouse(spark, awkward).branch(tmp_path)
    with shuffled_joins(spark) as joins:
        full_refresh(
            state,
            read_listings(state),
            *build_replay_services(state),
            RUN_TIME,
            stages=Stages(marts=False),
        )
    assert [joins[table.name] for table in (CATALOG, METADATA, LOG, DELETED_LOG)] == [
        {False}
    ] * 4


def test_keys_over_broadcast_limit_fall_back_to_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(lookups, "_MOST_BYTES", 1000)
    paths_df = spark.range(100).selectExpr("CAST(id AS STRING) AS path", "id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for count, expect_broadcast in ((10, True), (90, False)):
            unmatched_df = paths_df.join(
                lookups.broadcast_if_small(paths_df.filter(f"id < {count}"), "path"),
                "path",
                "left_anti",
            )
            assert bool(get_hash_shuffles(unmatched_df)) != expect_broadcast
            assert rows(unmatched_df, "id") == [
                (row_id,) for row_id in range(count, 100)
            ]


def test_can_broadcast_is_false_when_broadcast_is_disabled(strained):
    assert not lookups.can_broadcast(strained.sql("SELECT '/m/a.jpg' AS path"))
