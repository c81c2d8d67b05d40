"""Tests that commits are atomic, preserve snapshot isolation for readers, and append without rewriting data."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import current_timestamp, raise_error, unix_micros

from pixledger.plans.layout import compact_table
from pixledger.plans.marts import append_history, read_history_between
from pixledger.schemas import CATALOG, LOG, TOTAL_HISTORY
from pixledger.sources.scratch import (
    RollingCheckpoint,
    materialize,
    releasing_scratch,
    new_scratch_path,
)
from pixledger.sources.warehouse import (
    Warehouse,
    publish_rows,
    append_rows,
    clear_table,
    replace_table,
    upsert_rows,
)
from tests.comparing import collect_as_dict, plan_of, rows
from tests.hardships import stopped_after
from tests.libraries import DAY_1, DAY_2, catalogued, create_df, write_library


def files(spark, **sizes):
    return create_df(
        spark, CATALOG, [catalogued(name, size=size) for name, size in sizes.items()]
    )


def get_sizes_by_path(catalog_df):
    return collect_as_dict(catalog_df, "abs_filename", "size")


def test_commits_are_visible_after_reopening_but_not_to_existing_readers(
    spark, tmp_path
):
    location = write_library(
        tmp_path / "odd [name] 100%", {CATALOG: [catalogued("a", size=1)]}
    )
    state = Warehouse(spark, location)
    snapshot_df = state[CATALOG]
    state.commit(append_rows(CATALOG, files(spark, b=2)), runs={"job": DAY_2})
    state.commit(upsert_rows(CATALOG, files(spark, a=5, c=3)))

    reopened = Warehouse(spark, location)
    assert get_sizes_by_path(reopened[CATALOG]) == {"a": 5, "b": 2, "c": 3}
    assert get_sizes_by_path(snapshot_df) == {"a": 1}
    assert [reopened.has_run("job", day) for day in (DAY_1, DAY_2)] == [False, True]
    assert (reopened.last_run("job"), reopened.last_run("other job")) == (DAY_2, None)

    reopened.commit(replace_table(CATALOG, files(spark, z=9)))
    assert get_sizes_by_path(reopened[CATALOG]) == {"z": 9}
    reopened.commit(clear_table(CATALOG))
    assert reopened[CATALOG].isEmpty()
    assert (CATALOG in reopened, LOG in reopened) == (True, False)


def test_failed_write_commits_no_changes(spark, tmp_path):
    state = Warehouse(
        spark, write_library(tmp_path, {CATALOG: [catalogued("a", size=1)]})
    )
    failing_df = create_df(spark, LOG, [("a", DAY_1, None, None, None)]).withColumn(
        "hash", raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        state.commit(
            replace_table(CATALOG, files(spark, b=2)),
            append_rows(LOG, failing_df),
            runs={"job": DAY_1},
        )
    for warehouse in (state, Warehouse(spark, tmp_path)):
        assert get_sizes_by_path(warehouse[CATALOG]) == {"a": 1}
        assert not warehouse.has_run("job", DAY_1)


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    stale_writer = Warehouse(spark, tmp_path)
    first_writer.commit(append_rows(CATALOG, files(spark, a=1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(append_rows(CATALOG, files(spark, b=2)))
    assert get_sizes_by_path(Warehouse(spark, tmp_path)[CATALOG]) == {"a": 1}


def test_append_writes_only_new_rows_and_version_pointer_lists_no_data_files(
    spark, tmp_path
):
    for i in range(200):
        write_library(tmp_path, {CATALOG: [catalogued(f"file {i}")]}, f"part {i}+%41")
    state = Warehouse(spark, tmp_path)
    state.commit(append_rows(CATALOG, files(spark, new=8)))
    _, append_dir = state.folders(CATALOG)
    assert get_sizes_by_path(spark.read.parquet(append_dir)) == {"new": 8}
    assert state[CATALOG].count() == 201
    assert "part " not in next(tmp_path.glob("versions/*.json")).read_text()


def test_uncommitted_append_stays_invisible_after_later_commit(spark, tmp_path):
    state = Warehouse(spark, tmp_path)
    state.commit(append_rows(CATALOG, files(spark, a=1)))
    with stopped_after(0):
        state.commit(append_rows(CATALOG, files(spark, lost=2)))
    earlier_snapshot = Warehouse(spark, tmp_path)
    state.commit(append_rows(CATALOG, files(spark, b=3)))
    assert get_sizes_by_path(earlier_snapshot[CATALOG]) == {"a": 1}
    assert get_sizes_by_path(Warehouse(spark, tmp_path)[CATALOG]) == {"a": 1, "b": 3}


def test_run_history_is_retained_without_growing_version_pointer(
    spark, tmp_path, monkeypatch
):
    state = Warehouse(spark, tmp_path)
    counts_df = create_df(spark, TOTAL_HISTORY, [])
    run_times = [DAY_1 + timedelta(hours=n) for n in range(50)]
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *_, **__: None)
    for run_ts in run_times:
        state.commit(
            append_history(TOTAL_HISTORY, counts_df, run_ts), runs={"job": run_ts}
        )
    assert (
        len(
            {
                re.sub(r"\d+", "0", file.read_text())
                for file in tmp_path.glob("versions/*.json")
            }
        )
        == 1
    )

    branch = state.branch(tmp_path / "branch")
    backfill_ts = run_times[7] + timedelta(minutes=1)
    state.commit(runs={"job": backfill_ts})
    assert [
        branch.has_run("job", run_ts)
        for run_ts in (run_times[7], backfill_ts, run_times[-1])
    ] == [True, False, True]
    assert (state.has_run("job", backfill_ts), state.last_run("job")) == (
        True,
        run_times[-1],
    )


def test_reading_one_month_of_history_prunes_other_partitions(strained, tmp_path):
    run_times = [
        DAY_1.replace(month=month, day=1, hour=0) - timedelta(seconds=n)
        for month in (4, 5)
        for n in (1, 0)
    ]
    seed_rows = [(run_times[1], "given", 1), (None, "given", 1)]
    state = Warehouse(strained, write_library(tmp_path, {TOTAL_HISTORY: seed_rows}))
    for run_ts in run_times:
        state.commit(
            append_history(
                TOTAL_HISTORY,
                create_df(strained, TOTAL_HISTORY, [(None, "trash", 2)]),
                run_ts,
            )
        )
    assert state[TOTAL_HISTORY].count() == 6

    for file in tmp_path.glob("data/*/*/*/run_date=2025-0[35]-*/*.parquet"):
        file.write_text("made up, and no Parquet")
    april_df = read_history_between(state, TOTAL_HISTORY, run_times[1], run_times[2])
    assert re.search(
        r"PartitionFilters: .*run_date#\d+ >= 2025-04-01.*run_date#\d+ <= 2025-04-30",
        plan_of(april_df),
    )
    assert rows(april_df) == [
        seed_rows[0],
        (run_times[1], "trash", 2),
        (run_times[2], "trash", 2),
    ]


def test_compaction_merges_files_and_sorts_rows_by_key(spark, tmp_path):
    for name in "cab":
        write_library(tmp_path, {CATALOG: [catalogued(name)]}, name)
    state = Warehouse(spark, tmp_path)
    compact_table(state, CATALOG)
    assert len(state[CATALOG].inputFiles()) == 1
    assert [row.abs_filename for row in state[CATALOG].collect()] == ["a", "b", "c"]


def test_feed_rows_are_published_exactly_once_and_only_after_commit(
    spark, tmp_path, monkeypatch
):
    with stopped_after(0):
        Warehouse(spark, tmp_path).commit(publish_rows(CATALOG, files(spark, lost=1)))
    with monkeypatch.context() as skip_release_patch:
        skip_release_patch.setattr(Warehouse, "_release_feeds", lambda _: None)
        Warehouse(spark, tmp_path).commit(publish_rows(CATALOG, files(spark, a=1)))
    state = Warehouse(spark, tmp_path)
    state.commit(publish_rows(CATALOG, files(spark, b=2)))
    assert get_sizes_by_path(spark.read.parquet(f"{state.feed_path(CATALOG)}/*")) == {
        "a": 1,
        "b": 2,
    }


def test_branch_commit_does_not_modify_origin(spark, tmp_path):
    origin = Warehouse(
        spark, write_library(tmp_path / "origin", {CATALOG: [catalogued("a", size=1)]})
    )
    original_paths = sorted((tmp_path / "origin").rglob("*"))
    origin.branch(tmp_path / "branch").commit(upsert_rows(CATALOG, files(spark, a=2)))
    assert get_sizes_by_path(Warehouse(spark, tmp_path / "branch")[CATALOG]) == {"a": 2}
    assert sorted((tmp_path / "origin").rglob("*")) == original_paths


def test_rejects_missing_location_and_multiple_changes_per_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "mistyped")
    with pytest.raises(ValueError, match="one change per table"):
        Warehouse(spark, tmp_path).commit(clear_table(LOG), clear_table(LOG))


def test_scratch_path_is_derived_from_session_config():
    def mock_cluster_session(conf):
        spark_context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    checkpoint_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert new_scratch_path(checkpoint_session, "step").startswith(
        "hdfs://cluster/shared/pixledger-app/step-"
    )
    fallback_session = mock_cluster_session(
        {"spark.sql.warehouse.dir": "hdfs://cluster/tables"}
    )
    assert new_scratch_path(fallback_session, "step").startswith(
        "hdfs://cluster/tables/scratch/pixledger-app/step-"
    )


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(1).select(unix_micros(current_timestamp()).alias("now")), "clock"
    )
    assert (
        materialized_df.select("now").first() == materialized_df.select("now").first()
    )


def get_data_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_rolling_checkpoint_keeps_only_latest_version(spark):
    with releasing_scratch():
        checkpoint = RollingCheckpoint("counter")
        first_df = checkpoint.store(spark.range(1))
        second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
        assert (get_data_dir(first_df).exists(), second_df.first().id) == (False, 1)
    assert not get_data_dir(second_df).exists()


def test_scratch_cleanup_deletes_only_results_materialized_inside_context(spark):
    before_dir = get_data_dir(materialize(spark.range(1), "before"))
    with releasing_scratch():
        inside_dir = get_data_dir(materialize(spark.range(1), "inside"))
    after_dir = get_data_dir(materialize(spark.range(1), "after"))
    assert [data_dir.exists() for data_dir in (before_dir, inside_dir, after_dir)] == [
        True,
        False,
        True,
    ]
