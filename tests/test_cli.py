"""End-to-end CLI tests, from crawler CSV files to reports, using synthetic data."""

import pytest

from pixledger import schemas
from pixledger.cli import main
from pixledger.queries import discover_queries
from pixledger.sources import services
from pixledger.sources.transports import offline_outage
from pixledger.sources.warehouse import Warehouse
from tests.comparing import rows
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_empty_library,
    listed,
    write_library,
)

RECORDED_SERVICE_ARGS = "--metadata-service recorded --caption-model recorded"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(line, *extra_args):
        main([*line.split(), *extra_args, "--state", str(tmp_path / "state")])
        return capsys.readouterr().out

    return run_command


def test_fail_on_error_exits_after_storing_successful_responses(
    spark, run, awkward, tmp_path
):
    count_before = (
        Warehouse(spark, awkward).branch(tmp_path / "state")[schemas.METADATA].count()
    )
    with pytest.raises(SystemExit, match="calls failed"):
        run("enrich --metadata-service recorded --fail-on-error")
    assert Warehouse(spark, tmp_path / "state")[schemas.METADATA].count() > count_before


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("merge-replies", schemas.METADATA),
        ("backfill-stamps", schemas.LOG),
        ("index", schemas.WORD_INDEX),
        ("fill-from-copies", schemas.METADATA),
        ("repair-log", schemas.LOG),
    ],
)
def test_each_maintenance_job_updates_its_table(
    spark, run, awkward, tmp_path, line, table
):
    rows_before = rows(Warehouse(spark, awkward).branch(tmp_path / "state")[table])
    run(line)
    assert rows(Warehouse(spark, tmp_path / "state")[table]) != rows_before


def test_catch_up_after_refresh_applies_only_new_snapshot(spark, run, tmp_path):
    def write_snapshot(day):
        library = make_empty_library() | {
            schemas.LISTINGS["trash"]: [listed(f"/m/{day.day}.jpg", day)]
        }
        return write_library(tmp_path / "source", library, str(day.day))

    run("select-model small Describe.")
    run(
        f"refresh {RECORDED_SERVICE_ARGS} --listings {write_snapshot(DAY_2)} --run-time {DAY_2.replace(hour=10).isoformat()}"
    )
    catch_up = f"catch-up {RECORDED_SERVICE_ARGS} --source {write_snapshot(DAY_3)} --progress {tmp_path}/progress"
    assert "applied 1 snapshots" in run(
        catch_up, "--complete-through", DAY_3.isoformat()
    )
    log = Warehouse(spark, tmp_path / "state")[schemas.LOG]
    assert rows(log, "abs_filename", "tree_add_ts") == [("/m/29.jpg", DAY_3)]


@pytest.mark.parametrize(
    ("monitor", "table"),
    [
        ("new-files", schemas.UNKNOWN_FILES),
        ("duplicates", schemas.DUPLICATE_COUNTS),
        ("service-health", schemas.SERVICE_HEALTH),
        ("saved-search", schemas.ALBUM),
        ("metadata-replies", schemas.REPLIED_METADATA),
        ("caption-delay", schemas.CAPTION_DELAYS),
    ],
)
def test_each_monitor_populates_its_table(
    spark, run, awkward, tmp_path, monitor, table
):
    Warehouse(spark, awkward).branch(tmp_path / "state")
    run(
        f"watch {monitor} --source {awkward} --target {tmp_path}/target --progress {tmp_path}/progress"
    )
    assert not Warehouse(spark, tmp_path / "target")[table].isEmpty()


def test_preview_feed_history_and_search_commands(spark, run, awkward, tmp_path):
    Warehouse(spark, awkward).branch(tmp_path / "state")
    for line in (
        "store-previews",
        "start-feed",
        f"marts --run-time {DAY_2.isoformat()}",
        "index",
    ):
        run(line)
    assert "purged 0 previews" in run("purge-previews")
    assert "trash" in run(
        f"history total_count_by_type {DAY_1.isoformat()} {DAY_3.isoformat()}"
    )
    assert "Birds" in run("search", "/BIRDS/")
    run(
        f"watch changes --source {tmp_path}/state --target {tmp_path}/target --progress {tmp_path}/progress"
    )
    assert not Warehouse(spark, tmp_path / "target")[schemas.DUPLICATE_COUNTS].isEmpty()


def test_album_is_maintained_and_its_ledger_compacted(spark, run, awkward, tmp_path):
    Warehouse(spark, awkward).branch(tmp_path / "state")
    run("start-feed")
    run(
        f"watch album --source {tmp_path}/state --target {tmp_path}/target --progress {tmp_path}/progress"
    )
    run(f"compact-ledgers --target {tmp_path}/target")
    target = Warehouse(spark, tmp_path / "target")
    assert (
        not target[schemas.ALBUM].isEmpty()
        and target[schemas.NETTED_CHANGES].first().version == 1
    )


def test_command_fails_on_service_outage(spark, run, awkward, tmp_path, monkeypatch):
    Warehouse(spark, awkward).branch(tmp_path / "state")
    monkeypatch.setattr(services, "http_transport", lambda *_: offline_outage)
    with pytest.raises(SystemExit, match="metadata service is down"):
        run(
            "enrich --metadata-service http://service.invalid --pause 0 --outage-calls 24"
        )


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
